"""Positions of rows inside groups, computed without one task per group.

A window ``row_number() OVER (PARTITION BY group ORDER BY ...)`` sends every
row of a group to one task; a hot group (one site or cell holding a large
share of all rows) then runs on a single core. Here the rows are instead
range-partitioned on (group, order, input id) so that a hot group spreads
over many partitions, including groups of identical rows, which the input id
splits. Each partition then knows its rows in order; a small table of
per-(partition, group) counts gives every partition the number of rows of the
same group that sort before it, and the position follows.

Shuffles: one range shuffle of the data, one small aggregation, and a join of
the data with the small table, broadcast when its checked size allows.

Where a count shows that no group is large, :func:`numbered` takes the window
after all: it needs neither the sampling of ranges nor a stored copy of the rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.joins import join_checked
from tessera.session import shuffle_partitions

# A group of at most this many rows is left to one task, which sorts it on disk if need be.
GROUP_ROWS = 1_000_000
# So many rows to a task can still be sorted in memory; with more rows there are more tasks.
TASK_ROWS = 250_000

_PID = "_tessera_pid"
_MID = "_tessera_mid"
_TIE = "_tessera_tie"


@contextmanager
def numbered(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    group_rows: int = GROUP_ROWS,
    task_rows: int = TASK_ROWS,
) -> Iterator[DataFrame]:
    """Yield ``df`` plus a 1-based ``position`` inside each group, by the way that suits its largest group.

    ``order`` as for :func:`positioned`. The groups are counted first, from their own columns alone.
    Where the session's shuffle partitions are too few for the rows, there are more of them.
    """
    sizes = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n"))
    largest, total = sizes.agg(F.coalesce(F.max("n"), F.lit(0)), F.coalesce(F.sum("n"), F.lit(0))).first()
    usual, tasks = shuffle_partitions(df.sparkSession), -(-total // task_rows)
    if largest > group_rows:
        with positioned(df, group_cols, order, num_partitions=max(usual, tasks)) as rows:
            yield rows
    else:
        keys = list(group_cols)
        if tasks > usual:
            # Dealt by a hash that the window names too; by fractional numbers alone, rows would be shuffled again.
            df = df.withColumn(_PID, F.xxhash64(*group_cols)).repartition(tasks, _PID)
            keys.append(_PID)
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        yield df.withColumn("position", place.cast("long")).drop(_PID)


@contextmanager
def positioned(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    position_col: str = "position",
    num_partitions: int | None = None,
) -> Iterator[DataFrame]:
    """Yield ``df`` plus a 1-based ``position`` inside each group.

    ``order`` must make rows that compare equal interchangeable (in practice
    it ends with a row fingerprint). The range-sorted rows are persisted for
    the life of the context, because the per-partition counts and the rows
    must come from the same physical partitioning; a lost block is recomputed
    from the same shuffle, which yields the same partitions.
    """
    spark = df.sparkSession
    n = num_partitions or max(shuffle_partitions(spark), 1)
    spec = [F.col(g).asc_nulls_first() for g in group_cols] + list(order) + [F.col(_TIE).asc()]
    ranged = (
        df.withColumn(_TIE, F.monotonically_increasing_id())
        .repartitionByRange(n, *spec)
        .sortWithinPartitions(*spec)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_MID, F.monotonically_increasing_id())
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        counts = ranged.groupBy(_PID, *group_cols).agg(
            F.min(_MID).alias("_first"), F.count(F.lit(1)).alias("_n")
        )
        earlier = Window.partitionBy(*group_cols).orderBy(_PID).rowsBetween(
            Window.unboundedPreceding, -1
        )
        offsets = counts.select(
            _PID,
            *group_cols,
            "_first",
            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
        )
        keys = [_PID, *group_cols]
        joined = join_checked(ranged, offsets, keys, null_safe=True)
        out = joined.withColumn(
            position_col, F.col("_before") + (F.col(_MID) - F.col("_first")) + F.lit(1)
        ).drop(_PID, _MID, _TIE, "_first", "_before")
        yield out
    finally:
        ranged.unpersist()
