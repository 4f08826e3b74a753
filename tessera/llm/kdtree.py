"""Shards of near equal bytes, cut by a k-d tree over the documents' metadata.

Each node is split at the weighted median of its widest dimension, so that
documents alike in length, source or language lie together. The median is
found by narrowing a histogram: every pass over the (narrow) table sums bytes
in a fixed number of ranges for all nodes at once, and only those sums reach
the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tessera.llm.common import LocalRank, numbered, staged, this_task
from tessera.session import read_table

RANGES = 1_024
# How far a cut may lie from its place, as a share of a shard, to keep equal
# texts together; a larger group is cut by document id.
TOLERANCE = 0.002


@dataclass
class _Node:
    """Rows still to be split, and the search for their median."""

    first: int  # number of its first shard
    shards: int
    dim: int = 0
    before: int = 0  # bytes known to lie left of the range searched
    target: float = 0.0
    # (lower, upper) per part of the sort key: dimension, text, id
    ranges: list[tuple[int, int]] = field(default_factory=list)
    cut: tuple[int, int, int] | None = None  # the last row on the left


def shard_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    dimensions: Sequence[str] = ("n_chars", "source", "lang"),
    shards: int | None = None,
    target_bytes: int | None = None,
) -> DataFrame:
    """The shard and the place in it of every document.

    Give the number of ``shards`` (up to a few thousand) or the
    ``target_bytes`` of one. Ids may be numbers or text. Returns ``id``, ``size`` (UTF-8 bytes and one),
    ``text_crc32``, ``shard`` and ``slot``, gapless from 0 in each shard.

    Documents of equal text take the smallest metadata among them and stay in
    one shard, unless a cut falls inside a group of over ``TOLERANCE`` of a
    shard. Nulls sort first in every dimension; a null text counts as empty.
    Rows of equal id and text are never parted. An empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    coordinate = [_coordinate(docs, c).alias(f"x{i}") for i, c in enumerate(dimensions)]
    numeric = isinstance(docs.schema[id_col].dataType, NumericType)
    number = F.col(id_col).cast("long") if numeric else F.shiftrightunsigned(F.xxhash64(F.col(id_col)), 1)
    number = F.when(F.col(id_col).isNotNull(), number)
    rows = staged(
        docs.select(
            F.col(id_col).alias("id"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.shiftrightunsigned(F.xxhash64(text), 1).alias("x_text"),
            F.coalesce(number, F.lit(-1)).alias("x_id"),
            *coordinate,
        ),
        "document-sizes",
    )
    names = [f"x{i}" for i in range(len(dimensions))]
    alike = rows.groupBy("x_text").agg(F.count(F.lit(1)).alias("n"), *[F.min(x).alias(f"low_{x}") for x in names])
    alike = staged(alike.where("n > 1").drop("n"), "equal-texts")
    rows = staged(
        rows.join(alike, "x_text", "left").select(
            "id", "size", "text_crc32", "x_text", "x_id", *[F.coalesce(f"low_{x}", x).alias(x) for x in names]
        ),
        "document-coordinates",
    )
    total = rows.agg(F.sum("size")).first()[0] or 0
    if shards is None:
        if not target_bytes:
            raise ValueError("give shards or target_bytes")
        shards = max(1, -(-total // target_bytes))
    open_ = [_Node(0, shards)] if total else []
    span: dict[str, int] = {}
    cuts: list[DataFrame] = []  # a table per level of the tree
    while open_ := [n for n in open_ if n.shards > 1]:
        placed = _placed(rows, cuts, names)
        _choose(placed, open_, names, span)
        while searching := [n for n in open_ if n.cut is None]:
            _narrow(placed, searching, names, TOLERANCE * total / shards)
        found = [(n.first, n.dim, *n.cut, n.first + n.shards // 2) for n in open_]
        cuts.append(docs.sparkSession.createDataFrame(found, "node int, dim int, cut0 long, cut1 long, cut2 long, right int"))
        halves = [(n.first, n.shards // 2, n.shards - n.shards // 2) for n in open_]
        open_ = [_Node(a, k) for f, x, y in halves for a, k in ((f, x), (f + x, y))]
    return _slots(_placed(rows, cuts, names).withColumnRenamed("node", "shard"))


def _coordinate(docs: DataFrame, column: str) -> Column:
    """A column as a long that keeps its order: numbers as such, else the first seven bytes."""
    if isinstance(docs.schema[column].dataType, NumericType):
        return F.coalesce(F.col(column).cast("long"), F.lit(-(2**53)))
    head = F.rpad(F.hex(F.substring(F.col(column).cast("string").cast("binary"), 1, 7)), 14, "0")
    return F.coalesce(F.conv(head, 16, 10).cast("long"), F.lit(-1))


def _choose(placed: DataFrame, nodes: list[_Node], names: list[str], span: dict[str, int]) -> None:
    """Set each node's widest dimension (against the whole table's) and its median's target."""
    sides = [f(x).alias(f"{f.__name__}_{x}") for x in [*names, "x_text", "x_id"] for f in (F.min, F.max)]
    found = {r["node"]: r for r in placed.groupBy("node").agg(F.sum("size").alias("bytes"), *sides).collect()}
    for n in list(nodes):
        r = found.get(n.first)
        if r is None:  # fewer documents than shards: nothing to split here
            nodes.remove(n)
            continue
        width = {x: r[f"max_{x}"] - r[f"min_{x}"] for x in names}
        if not span:
            span.update(width)
        n.dim = max(range(len(names)), key=lambda i: (width[names[i]] / max(1, span[names[i]]), -i))
        n.target = r["bytes"] * (n.shards // 2) / n.shards
        n.ranges = [(r[f"min_{x}"], r[f"max_{x}"]) for x in (names[n.dim], "x_text", "x_id")]


def _key(names: list[str]) -> list[Column]:
    """What a node's rows are sorted by: its dimension ``dim``, then text and id."""
    return [F.get(F.array(*names), F.col("dim")), F.col("x_text"), F.col("x_id")]


def _placed(rows: DataFrame, cuts: list[DataFrame], names: list[str]) -> DataFrame:
    """``rows`` with their ``node``, going down the tree: a row after the cut moves to the right half.

    A level's cuts are a table of at most one row per shard, which is broadcast.
    """
    out = rows.withColumn("node", F.lit(0))
    (a, b, c), (x, y, z) = _key(names), map(F.col, ("cut0", "cut1", "cut2"))
    after = (a > x) | ((a == x) & ((b > y) | ((b == y) & (c > z))))
    for level in cuts:
        node = F.when(after, F.col("right")).otherwise(F.col("node")).alias("node")
        out = out.join(F.broadcast(level), "node", "left").select(*rows.columns, node)
    return out


def _narrow(placed: DataFrame, nodes: list[_Node], names: list[str], tolerance: float) -> None:
    """One pass: sum bytes by range for each node, and keep the range that holds its median."""

    def part(n: _Node) -> int:
        """The first part of the key whose range still holds several values."""
        return next((i for i, (low, high) in enumerate(n.ranges) if low < high), 2)

    def width(n: _Node) -> int:
        low, high = n.ranges[part(n)]
        return (high - low) // RANGES + 1

    searched = placed.sparkSession.createDataFrame(
        [(n.first, n.dim, part(n), n.ranges[0][0], n.ranges[1][0], *n.ranges[part(n)], width(n)) for n in nodes],
        "node int, dim int, part int, is0 long, is1 long, low long, high long, width long",
    )
    key = _key(names)
    value = F.get(F.array(*key), F.col("part"))
    same = ((F.col("part") < 1) | (key[0] == F.col("is0"))) & ((F.col("part") < 2) | (key[1] == F.col("is1")))
    inside = placed.join(F.broadcast(searched), "node").where(same & value.between(F.col("low"), F.col("high")))
    at = F.call_function("div", value - F.col("low"), F.col("width")).alias("at")
    sums = inside.select("node", at, "size").groupBy("node", "at").agg(F.sum("size").alias("bytes"))
    found: dict[int, list[tuple[int, int]]] = {n.first: [] for n in nodes}
    for r in sums.collect():
        found[r["node"]].append((r["at"], r["bytes"]))
    for n in nodes:
        i, w = part(n), width(n)
        low = n.ranges[i][0]
        before = n.before
        for at_, size in sorted(found[n.first]):
            last = (low + (at_ + 1) * w) - 1
            if before + size >= n.target:
                break
            before += size
        n.before = before
        n.ranges[i] = (low + at_ * w, min(last, n.ranges[i][1]))
        single = n.ranges[i][0] == n.ranges[i][1]
        if size <= tolerance or (single and i == 2):
            # Cut after this range or before it, whichever is nearer.
            after = before + size - n.target <= n.target - before
            high = [2**63 - 1] * 3
            end = [r[0] for r in n.ranges[:i]] + [n.ranges[i][1] if after else n.ranges[i][0] - 1] + high[i + 1 :]
            n.cut = tuple(end)


def _slots(sharded: DataFrame) -> DataFrame:
    """Number the rows of each shard without gaps."""
    columns = ["id", "size", "text_crc32", "shard"]
    narrow = sharded.select(*columns)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in narrow.schema) + ", _part int, _rank long"

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, task = LocalRank(), this_task()
        for b in batches:
            own = ranks(b.column("shard").to_numpy())
            yield pa.RecordBatch.from_arrays(
                [*b.columns, pa.array(np.full(len(own), task), pa.int32()), pa.array(own)], [*columns, "_part", "_rank"]
            )

    return numbered(staged(narrow.mapInArrow(rank, schema), "shards"), "shard", "slot")


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents of the table folder in eight shards of near equal bytes."""
    out = shard_documents(read_table(spark, root, "documents"), shards=8)
    return out.select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
