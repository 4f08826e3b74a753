"""Which tokens of two tokenizers stand for the same text, and how often.

A model that moves from one vocabulary to another needs to know which new ids
take the place of the old. Every text is encoded both ways and cut where
tokens of both end. Most groups are one token on each side with the same
bytes: an array made from the vocabularies names the partner of each such id,
so they are counted in vectors as long as the vocabulary. Only the other
groups are counted as pairs, in a shuffle.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import frequent, staged, sums, text_slices, this_task
from tessera.llm.vocabularies import BYTE_IDS, PIECE_IDS, Tokens, aligner, written
from tessera.session import read_table

# Pairs whose counts every task receives; the counts of rarer ones are joined.
COMMON_PAIRS = 1_000_000

_SIZES = "n_a long, n_b long, n_groups long"


def _lists(values: np.ndarray, chosen: np.ndarray, stops: np.ndarray) -> pa.ListArray:
    """The chosen values of each run that ``stops`` closes."""
    before = np.concatenate([[0], np.cumsum(chosen)])
    return pa.ListArray.from_arrays(np.concatenate([[0], before[stops]]).astype(np.int32), pa.array(values[chosen], pa.int32()))


def _flat(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(zero_copy_only=False), offsets[1:] - offsets[0]


def _links(a: Tokens, b: Tokens, same: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The closing tokens of every group as a pair, whether it is one token each of the same bytes, and where each text's groups stop."""
    last_a, last_b = np.flatnonzero(a.closing), np.flatnonzero(b.closing)
    alone = (np.diff(last_a, prepend=-1) == 1) & (np.diff(last_b, prepend=-1) == 1)
    ids_a, ids_b = a.ids[last_a], b.ids[last_b]
    return ids_a * PIECE_IDS + ids_b, alone & (same[ids_a] == ids_b), np.searchsorted(last_a, a.stops)


def align_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizers: str | None = None, with_groups: bool = False
) -> DataFrame:
    """Every text under both vocabularies, with how usual its links are in the whole table.

    ``tokenizers`` is a folder with ``byte_bpe_50k.json`` (A) and
    ``piece_bpe_32k.model`` (B), by default the one TOKENIZER_DIR names. A text
    is encoded with a space before it. Groups lie between neighbouring places
    where tokens of both end; the two tokens that close one are linked.

    Returns ``id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_best``
    (links no other of the same id of B outnumbers), ``count_sum`` (how often
    each link occurs in the table, summed), ``groups_sha256`` and, on request,
    ``groups`` (``a1,a2|b1;a3|b2,b3``).

    A null or empty text, and one that a vocabulary does not spell out byte by
    byte, has no tokens: zeros and empty strings. Repeated rows count each on
    their own. Other columns are ignored.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    kind = docs.schema[id_col].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, row = aligner(folder), this_task() << 40
        for batch in text_slices(batches, "text", 2_000_000):
            a, b = code.align(batch.column("text"))
            pairs, direct, stops = _links(a, b, code.same)
            groups = written(a, b)
            digests = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
            sizes = (np.diff(s, prepend=0) for s in (a.stops, b.stops, stops))
            columns = [batch.column("id"), pa.array(np.arange(row, row + len(groups))), *map(pa.array, sizes), pa.array(digests, pa.string())]
            columns += [pa.array(groups if with_groups else [None] * len(groups), pa.string())]
            columns += [_lists(pairs // PIECE_IDS, direct, stops), _lists(pairs, ~direct, stops)]
            yield pa.RecordBatch.from_arrays(columns, names)
            row += len(groups)

    names = ["id", "row", "n_a", "n_b", "n_groups", "groups_sha256", "groups", "direct", "pairs"]
    table = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = f"id {kind}, row long, {_SIZES}, groups_sha256 string, groups string, direct array<int>, pairs array<int>"
    aligned = staged(table.mapInArrow(encode, schema), "aligned-texts")

    same = aligner(folder).same
    uses = _direct_uses(aligned)
    counts = staged(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n")), "pair-counts")
    partner = F.col("pair") % PIECE_IDS
    highest = np.zeros(PIECE_IDS, np.int64)
    np.maximum.at(highest, same[uses > 0], uses[uses > 0])
    for r in counts.groupBy(partner.alias("b")).agg(F.max("n").alias("n")).collect():  # at most one row per id
        highest[r["b"]] = max(highest[r["b"]], r["n"])

    limit = frequent(counts, "n", COMMON_PAIRS)
    common = counts.where(F.col("n") >= limit).toArrow().sort_by("pair")
    known = common["pair"].to_numpy(), common["n"].to_numpy()
    sent = docs.sparkSession.sparkContext.broadcast((uses, same, highest, *known))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses, same, highest, often, times = sent.value
        for batch in batches:
            direct, direct_stops = _flat(batch.column("direct"))
            pairs, stops = _flat(batch.column("pairs"))
            at = np.minimum(np.searchsorted(often, pairs), max(len(often) - 1, 0))
            found = often[at] == pairs if len(often) else np.zeros(len(pairs), bool)
            n = np.where(found, times[at], 0) if len(often) else np.zeros(len(pairs), np.int64)
            best = sums((uses[direct] == highest[same[direct]]).astype(np.int64), direct_stops)
            best += sums((found & (n == highest[pairs % PIECE_IDS])).astype(np.int64), stops)
            total = sums(uses[direct], direct_stops) + sums(n, stops)
            kept = [batch.column(c) for c in names[:7]]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(best), pa.array(total), _lists(pairs, ~found, stops)], [*names[:7], "best", "total", "rare"])

    rated = aligned.mapInArrow(
        rate, f"id {kind}, row long, {_SIZES}, groups_sha256 string, groups string, best long, total long, rare array<int>"
    )
    if limit > 1:
        rated = _with_rare(staged(rated, "rated-texts"), counts.where(F.col("n") < limit), highest)
    columns = ["id", "n_a", "n_b", "n_groups", F.col("best").alias("n_best"), F.col("total").alias("count_sum"), "groups_sha256"]
    return rated.select(*columns, *(["groups"] if with_groups else []))


def _direct_uses(aligned: DataFrame) -> np.ndarray:
    """How often each id of A stands against its partner: a vector per task, summed by id."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BYTE_IDS, np.int64)
        for batch in batches:
            total += np.bincount(_flat(batch.column("direct"))[0], minlength=BYTE_IDS)
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(total[met])], ["a", "n"])

    uses = np.zeros(BYTE_IDS, np.int64)
    for r in aligned.select("direct").mapInArrow(count, "a long, n long").groupBy("a").agg(F.sum("n").alias("n")).collect():
        uses[r["a"]] = r["n"]
    return uses


def _with_rare(rated: DataFrame, rare: DataFrame, highest: np.ndarray) -> DataFrame:
    """Adds what the links too rare to send around contribute. None of them is a hot key."""
    top = rated.sparkSession.createDataFrame(pa.table({"b": np.arange(PIECE_IDS), "highest": highest}))
    rare = rare.withColumn("b", (F.col("pair") % PIECE_IDS).cast("long")).join(F.broadcast(top), "b")
    more = (
        rated.select("row", F.explode("rare").alias("pair"))
        .join(rare, "pair")
        .groupBy("row")
        .agg(F.sum("n").alias("more"), F.sum((F.col("n") == F.col("highest")).cast("long")).alias("more_best"))
    )
    return (
        rated.join(more, "row", "left")
        .withColumn("total", F.col("total") + F.coalesce("more", F.lit(0)))
        .withColumn("best", F.col("best") + F.coalesce("more_best", F.lit(0)))
    )


def aligned_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents of the table folder under both vocabularies; each group has one link."""
    out = align_documents(read_table(spark, root, "documents"))
    return out.select(
        F.col("id").cast("long").alias("doc_id"), "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256"
    )
