"""Near duplicates by SimHash, with pigeonring filtering of the candidates.

Documents of equal fingerprint are one class from the start, so exact copies
cost nothing further. The 64 bits form a ring of four segments. Two
fingerprints that differ in at most three bits have a segment from which
every chain of 1, 2, 3 ... segments stays within its proportional share of
those bits: the first is equal, two differ in at most one bit, three in at
most two. Distinct fingerprints therefore meet by the value of one segment,
and a pair is given up at the first chain over its share, before the full
comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tessera.llm.common import others, runs, staged, text_slices, this_task, with_groups
from tessera.llm.components import components
from tessera.session import read_table, shuffle_partitions

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42

SEGMENTS = 4
_WIDTH = 64 // SEGMENTS
# Fingerprints of one segment value compared in one piece; larger groups are
# cut into blocks, and every pair of blocks is compared.
BLOCK = 8_192
# Fingerprints a task works on, about.
TASK_ROWS = 400_000


def fingerprints_of(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """SimHash of each text: a bit is set if over half of its shingle hashes set it."""
    hashes: list[int] = []
    stops = []
    digest = xxhash.xxh64_intdigest
    for text in pc.fill_null(texts.cast(pa.large_binary()), b"").to_pylist():
        words = text.lower().split()
        if words:
            joined = b" ".join(words)
            ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
            k = min(shingle_words, len(words))
            starts = np.concatenate([[0], ends[: len(ends) - k] + 1]).tolist()
            hashes += [digest(joined[a:b], SEED) for a, b in zip(starts, ends[k - 1 :].tolist(), strict=True)]
        stops.append(len(hashes))
    return _majority(np.array(hashes, np.uint64), np.array(stops, np.int64))


def _majority(hashes: np.ndarray, stops: np.ndarray) -> np.ndarray:
    starts, counts = runs(stops)
    out = np.zeros(len(stops), np.uint64)
    full = np.flatnonzero(counts)
    if len(full):
        for bit in range(64):
            ones = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(1), starts[full])
            out[full] |= (ones * 2 > counts[full]).astype(np.uint64) << np.uint64(bit)
    return out


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """Each document with its fingerprint and the smallest id it is linked to.

    Words are split at ASCII white space, A-Z lower-cased. Documents link if
    their fingerprints differ in at most ``max_bits`` bits (fewer than
    ``SEGMENTS``), and groups follow the links however far they lead. Returns
    ``id``, ``fingerprint`` (a long holding the 64 bits) and ``group`` (the
    smallest id of the group).

    A null or empty text has fingerprint zero and links like any other. A
    group whose ids are all null has a null name. Repeated rows are copies
    like others.
    """
    marked = _marked(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), shingle_words, keep_text=False)
    rooted = staged(_rooted(marked, max_bits), "rooted-fingerprints")
    names = staged(rooted.groupBy("root").agg(F.min("id").alias("group"), F.count(F.lit(1)).alias("size")), "group-names")
    return with_groups(rooted, names, "root", "size").select("id", "fingerprint", "group")


def distinct_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """The documents with one of each group of near duplicates: that with the smallest id.

    Returns ``id``, ``text`` and ``rest``, a struct of the other columns. Of
    rows that share that id, one stays.
    """
    table = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), others(docs, id_col, text_col).alias("rest")
    )
    marked = _marked(table, shingle_words, keep_text=True)
    first = F.min(F.struct(F.col("id").isNull(), "id", "row"))["row"].alias("row")
    kept = staged(_rooted(marked.select("id", "row", "fingerprint"), max_bits).groupBy("root").agg(first), "kept-rows")
    return marked.join(kept.select("row"), "row", "left_semi").select("id", "text", "rest")


def _marked(table: DataFrame, shingle_words: int, keep_text: bool) -> DataFrame:
    """The staged table with ``fingerprint`` and a number for every ``row``."""
    kept = [f for f in table.schema if keep_text or f.name != "text"]
    schema = StructType([*kept, StructField("fingerprint", LongType()), StructField("row", LongType())])

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = this_task() << 40
        for batch in text_slices(batches, "text"):
            prints = fingerprints_of(batch.column("text"), shingle_words).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in kept), pa.array(prints), pa.array(np.arange(row, row + len(prints)))],
                schema.names,
            )
            row += len(prints)

    return staged(table.mapInArrow(mark, schema), "fingerprints")


def _rooted(marked: DataFrame, max_bits: int) -> DataFrame:
    """``marked`` with ``root``, the same for all fingerprints that links connect."""
    prints = staged(marked.select("fingerprint").distinct(), "distinct-fingerprints")
    roots = components(_links(prints, max_bits))
    return marked.join(roots, F.col("fingerprint") == F.col("node"), "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )


def _links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links that connect all distinct fingerprints within ``max_bits`` of each other.

    Not every close pair: of each group compared together, only a tree.
    """
    ring = F.explode(
        F.array(
            *[
                F.struct(
                    (F.shiftrightunsigned("fingerprint", i * _WIDTH).bitwiseAND((1 << _WIDTH) - 1) + (i << _WIDTH)).alias("value"),
                    F.lit(i).alias("at"),
                )
                for i in range(SEGMENTS)
            ]
        )
    )
    by_segment = prints.select("fingerprint", ring.alias("s")).select("fingerprint", "s.value", "s.at")
    # At most SEGMENTS * 2**16 rows, however many documents there are.
    large = by_segment.groupBy("value").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks")).where("blocks > 1")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    pairs = (
        by_segment.join(F.broadcast(large), "value", "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("together", F.xxhash64("value", F.least("own", "other"), F.greatest("own", "other")))
    )
    bins = max(1, prints.count() * SEGMENTS // TASK_ROWS)
    bins = max(bins, shuffle_partitions(prints.sparkSession))
    return (
        pairs.select("fingerprint", "at", "together", F.pmod("together", F.lit(bins)).alias("bin"))
        .groupBy("bin")
        .applyInArrow(lambda table: _trees(table, max_bits), "a long, b long")
    )


def _trees(table: pa.Table, max_bits: int) -> pa.Table:
    """Compare all fingerprints that are ``together``; a tree of links for each connected lot."""
    together = table.column("together").to_numpy()
    order = np.argsort(together, kind="stable")
    together = together[order]
    prints = table.column("fingerprint").to_numpy()[order].view(np.uint64)
    turn = (table.column("at").to_numpy()[order] * _WIDTH).astype(np.uint64)
    # Turned so that the segment they share comes lowest.
    ring = (prints >> turn) | (prints << ((np.uint64(64) - turn) % np.uint64(64)))
    ends = np.searchsorted(together, together, "right")
    parent, left = np.arange(len(ring)), np.arange(len(ring))
    found: list[tuple[np.ndarray, np.ndarray]] = []
    step, waiting = 1, 0
    while True:
        left = left[left + step < ends[left]]
        if not len(left):
            break
        a = left
        apart = ring[a] ^ ring[a + step]
        for chain in range(2, SEGMENTS + 1):
            bits = apart if chain == SEGMENTS else apart & np.uint64((1 << chain * _WIDTH) - 1)
            near = np.bitwise_count(bits) <= chain * max_bits // SEGMENTS
            a, apart = a[near], apart[near]
        if len(a):
            found.append((a, a + step))
            waiting += len(a)
        if waiting > 1_000_000:
            _unite(parent, found)
            found, waiting = [], 0
        step += 1
    _unite(parent, found)
    hung = np.flatnonzero(parent != np.arange(len(parent)))
    signed = prints.view(np.int64)
    return pa.table({"a": signed[hung], "b": signed[parent[hung]]})


def _unite(parent: np.ndarray, found: list[tuple[np.ndarray, np.ndarray]]) -> None:
    """Hang linked rows on common roots; every row points at its root before and after."""
    if not found:
        return
    a, b = (np.concatenate(x) for x in zip(*found, strict=True))
    while True:
        x, y = parent[a], parent[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        parent[np.maximum(x, y)] = np.minimum(x, y)
        while (up := parent[parent]).tobytes() != parent.tobytes():
            parent[:] = up


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Per document of the table folder: its fingerprint and the smallest id of its group."""
    out = near_duplicates(read_table(spark, root, "documents"))
    return out.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("group").alias("component_id"),
    )
