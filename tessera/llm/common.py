"""Helpers shared by the operators: staged tables, text batches, numbering.

Nulls: a null text counts as an empty one unless an operator says otherwise.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import new_work_dir

# Text handled at once inside a task, so that a batch of very long documents
# needs no more memory than one of short ones.
SLICE_BYTES = 6_000_000


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh folder under ``spark.checkpoint.dir`` and read it back.

    Cuts the lineage: a lost executor costs later steps nothing, and Spark
    knows the size of the table when it plans joins with it.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_slices(batches: Iterable[pa.RecordBatch], column: str, at_most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``at_most`` bytes of ``column`` (one row at least)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < len(ends):
            limit = (ends[start - 1] if start else 0) + at_most
            stop = max(start + 1, int(np.searchsorted(ends, limit, "right")))
            # Copied: some string functions of Arrow misread arrays that start inside a buffer.
            yield batch if stop - start == len(ends) else batch.take(pa.array(np.arange(start, stop)))
            start = stop


def runs(stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run that ``stops`` closes."""
    starts = np.concatenate([[0], stops[:-1]]).astype(np.int64)
    return starts, stops - starts


def sums(values: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over each run (0 for an empty one)."""
    if values.dtype.kind == "f":  # no differences of long running sums
        return np.bincount(np.repeat(np.arange(len(stops)), runs(stops)[1]), values, len(stops))
    total = np.concatenate([[0], np.cumsum(values)])
    starts, _ = runs(stops)
    return total[stops] - total[starts]


class LocalRank:
    """Ranks rows among those of equal key that one task has seen, from 0."""

    def __init__(self) -> None:
        self._seen: dict[int, int] = {}

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        values, codes, counts = np.unique(keys, return_inverse=True, return_counts=True)
        order = np.argsort(codes, kind="stable")
        rank = np.empty(len(keys), np.int64)
        rank[order] = np.arange(len(keys)) - np.repeat(np.cumsum(counts) - counts, counts)
        base = np.array([self._seen.get(v, 0) for v in values.tolist()], np.int64)
        self._seen.update(zip(values.tolist(), (base + counts).tolist(), strict=True))
        return rank + base[codes] if len(keys) else rank


def numbered(ranked: DataFrame, key: str, out: str) -> DataFrame:
    """Gapless numbers from 0 within each ``key``, without one task per key.

    ``ranked`` is a staged table whose rows hold ``_part`` (the task that
    wrote them) and ``_rank`` (their ``LocalRank`` there). What remains is to
    add the rows of equal key in earlier tasks: a running sum over one row
    per task and key.
    """
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        ranked.groupBy("_part", key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .select("_part", key, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    )
    return (
        ranked.join(before, ["_part", key])
        .withColumn(out, F.col("_before") + F.col("_rank"))
        .drop("_part", "_rank", "_before")
    )


def this_task() -> int:
    context = TaskContext.get()
    return context.partitionId() if context else 0


def sized(small: DataFrame, limit: int) -> DataFrame:
    """``small`` marked for broadcast if a count proves it has at most ``limit`` rows.

    For staged tables, whose count reads file footers only. A larger side is
    left to the planner, which shuffles both.
    """
    return F.broadcast(small) if small.count() <= limit else small


def frequent(counts: DataFrame, n: str, at_most: int) -> int:
    """The lowest power of two that at most ``at_most`` rows of ``counts`` reach in column ``n``."""
    steps = counts.groupBy(F.floor(F.log2(n)).cast("int").alias("step")).agg(F.count(F.lit(1)).alias("rows"))
    limit, rows = 1, 0
    for r in sorted(steps.collect(), reverse=True):  # a row per power of two
        rows += r["rows"]
        if rows > at_most:
            limit = 2 ** (r["step"] + 1)
            break
    return limit


# Groups of more than one row in this many are few enough to broadcast.
HOT_SHARE = 20_000


def with_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """``rows`` with the columns of their group (null without one), without one task per large group.

    ``groups`` has one row per ``key``, with the number of its rows in ``size``. Both
    are staged tables. Groups of more than one row in ``HOT_SHARE`` can only be
    that many, so they are broadcast and their rows stay where they are; no
    key of the others fills a task.
    """
    large = F.col(size) > F.lit(rows.count() / HOT_SHARE)
    hot = F.broadcast(groups.where(large))
    rest = rows.join(hot.select(key), key, "left_anti").join(groups.where(~large), key, "left")
    return rows.join(hot, key).unionByName(rest)


UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character kept; null: empty."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def others(df: DataFrame, *named: str) -> Column:
    """All columns but ``named`` as one struct, so that no name can clash with an operator's."""
    rest = [F.col(f"`{c}`") for c in df.columns if c not in named]
    return F.struct(*rest) if rest else F.struct(F.lit(None).cast("int").alias("_none"))
