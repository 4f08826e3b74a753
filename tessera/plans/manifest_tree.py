"""A tree of key ranges above a chunk manifest.

Chunks are put in order along a Z-order curve of place and month, so that each
run of ``fan`` chunks covers a small part of space and time. A node of level 1
holds the key ranges of one such run, a node of level 2 those of ``fan`` nodes,
and so on up to a single one. A range read starts there and opens only what lies
below nodes that overlap the range::

    <path>/level-0/    the chunks, sorted by place on the curve
    <path>/level-1/    the nodes above them, and so on

Every level is sorted by node, so the filter on the parents reaches the
statistics of its files and row groups.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.keys import curve_place, keys_inside, ranges_meet
from tessera.operators.joins import join_checked
from tessera.operators.ordering import positioned
from tessera.plans.chunk_store import ChunkStore, read_chunks, store_schema
from tessera.plans.store_jobs import canon_store

FAN = 64
# Up to this many nodes or chunks are named in a filter; more are joined.
NAMED = 1_000
KEYS = ("latitude", "longitude", "date")
RANGES = [f"{end}_{key}" for key in KEYS for end in ("min", "max")]


@dataclass(frozen=True)
class ManifestTree:
    """A written tree; level 0 holds the chunks, level ``height`` the top node."""

    path: str
    height: int

    def level(self, spark: SparkSession, number: int) -> DataFrame:
        """``node``, its ``parent`` in the level above, ``num_rows`` and the range of every key."""
        return spark.read.parquet(f"{self.path}/level-{number}")

    def chunks(self, spark: SparkSession, bounds: Mapping[str, tuple]) -> DataFrame:
        """The chunks whose ranges overlap ``bounds``, found from the top node down."""
        found = self.level(spark, self.height).where(ranges_meet(bounds))
        for number in range(self.height - 1, -1, -1):
            found = _below(self.level(spark, number), found).where(ranges_meet(bounds))
        return found


def _below(entries: DataFrame, parents: DataFrame) -> DataFrame:
    """The entries whose parent is one of ``parents``."""
    named = [r["node"] for r in parents.select("node").limit(NAMED + 1).collect()]
    if len(named) > NAMED:
        return join_checked(entries, parents.select(F.col("node").alias("parent")), ["parent"], how="left_semi")
    return entries.where(_in_runs(F.col("parent"), sorted(named)))


def _in_runs(column: Column, numbers: Sequence[int]) -> Column:
    """Membership in sorted ``numbers`` as ranges, which file statistics can answer (a long list cannot)."""
    runs: list[list[int]] = []
    for n in numbers:
        if runs and n == runs[-1][1] + 1:
            runs[-1][1] = n
        else:
            runs.append([n, n])
    return reduce(lambda a, b: a | b, [column.between(low, high) for low, high in runs], F.lit(False))


def write_tree(manifest: DataFrame, path: str, fan: int = FAN) -> ManifestTree:
    """Write the tree above a space-first manifest. Without chunks it has one empty level of nodes."""
    if fan < 2:
        raise ValueError("a node needs room for at least two entries")
    spark = manifest.sparkSession
    parent = F.floor(F.col("node") / fan).cast("long")
    placed = manifest.withColumn("place", curve_place(F.col("lat_bucket"), F.col("lng_bucket"), F.col("month")))
    with positioned(placed, [], [F.col(c).asc() for c in ("place", "source", "part")]) as ordered:
        chunks = ordered.withColumn("node", F.col("position") - 1).withColumn("parent", parent)
        chunks.drop("place", "position").write.parquet(f"{path}/level-0")
    height, nodes = 0, 2
    while nodes > 1:
        below = spark.read.parquet(f"{path}/level-{height}")
        above = below.groupBy(F.col("parent").alias("node")).agg(
            F.count(F.lit(1)).cast("int").alias("children"),
            F.sum("num_rows").alias("num_rows"),
            *[(F.min if c.startswith("min") else F.max)(c).alias(c) for c in RANGES],
        )
        height += 1
        above.withColumn("parent", parent).orderBy("node").write.parquet(f"{path}/level-{height}")
        nodes = spark.read.parquet(f"{path}/level-{height}").count()
    return ManifestTree(path, height)


def read_range(
    spark: SparkSession, store: ChunkStore, schema: T.StructType, tree: ManifestTree, bounds: Mapping[str, tuple]
) -> DataFrame:
    """Rows of a chunk store whose keys lie in ``bounds``, from the chunks that the tree finds."""
    chunks, full = tree.chunks(spark, bounds), store_schema(schema)
    named = [r["chunk"] for r in chunks.select("chunk").limit(NAMED + 1).collect()]
    if not named:
        return spark.createDataFrame([], full)
    if len(named) > NAMED:
        return read_chunks(spark, store, full, chunks).where(keys_inside(bounds))
    return read_chunks(spark, store, full).where(F.col("chunk").isin(named) & keys_inside(bounds))


def index_canon_chunks(spark: SparkSession, root: str, fan: int = FAN) -> DataFrame:
    """Write the tree above the canon's chunks, next to their manifest; one row per node."""
    store, _, manifest = canon_store(spark, root)
    tree = write_tree(manifest, f"{store.manifest_path}/tree", fan)
    names = {"latitude": "lat", "longitude": "lng", "date": "date"}
    ranges = [F.col(f"{end}_{key}").alias(f"{names[key]}_{end}") for key in KEYS for end in ("min", "max")]
    levels = [
        tree.level(spark, n).select(F.lit(n).alias("level"), "node", "children", "num_rows", *ranges)
        for n in range(1, tree.height + 1)
    ]
    return reduce(DataFrame.unionByName, levels)
