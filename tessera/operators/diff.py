"""Changesets between two loads, and applying them.

Rows have no key: a row's identity is its whole value. Both sides are
unioned with a side marker and grouped on all data columns in one shuffle;
the map-side partial aggregation collapses repeated rows before they move,
so a group of many identical copies costs one row per task. Nulls equal
nulls and NaN equals NaN, as in SQL ``EXCEPT``.

Action codes: 1 addition (a row of the new side), 0 deletion (of the old).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.digest import row_digest
from tessera.operators.joins import join_checked

ADDITION = 1
DELETION = 0

# Copies emitted per generated row when replicating a counted row; bounds the
# work of one generator call whatever the copy count.
REPLICATE_BATCH = 10_000


def changeset(new: DataFrame, old: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct rows of ``new`` absent from ``old`` (action 1) and the reverse (0)."""
    cols = list(columns)
    both = new.select(*cols, F.lit(1).alias("_new"), F.lit(0).alias("_old")).unionByName(
        old.select(*cols, F.lit(0).alias("_new"), F.lit(1).alias("_old"))
    )
    seen = both.groupBy(*cols).agg(F.max("_new").alias("_new"), F.max("_old").alias("_old"))
    return seen.filter(F.col("_new") != F.col("_old")).select(
        *cols, F.col("_new").cast("int").alias("action")
    )


def bag_changeset(new: DataFrame, old: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Multiset difference: ``max(n-m, 0)`` copies added, ``max(m-n, 0)`` deleted."""
    cols = list(columns)
    both = new.select(*cols, F.lit(1).alias("_d")).unionByName(
        old.select(*cols, F.lit(-1).alias("_d"))
    )
    net = both.groupBy(*cols).agg(F.sum("_d").alias("_net")).filter(F.col("_net") != 0)
    counted = net.select(
        *cols,
        F.when(F.col("_net") > 0, F.lit(ADDITION)).otherwise(F.lit(DELETION)).alias("action"),
        F.abs("_net").alias("_copies"),
    )
    return replicate_rows(counted, "_copies")


def replicate_rows(df: DataFrame, count_col: str, batch: int = REPLICATE_BATCH) -> DataFrame:
    """Emit each row ``count_col`` times, in bounded batches spread over tasks.

    A row with a huge count first becomes ``ceil(count / batch)`` batch rows,
    which are redistributed before each expands to at most ``batch`` copies.
    """
    batches = df.withColumn(
        "_batch",
        F.explode(F.sequence(F.lit(0), F.ceil(F.col(count_col) / F.lit(batch)).cast("int") - 1)),
    ).withColumn(
        "_k", F.least(F.lit(batch), F.col(count_col) - F.col("_batch") * F.lit(batch)).cast("int")
    )
    rest = [c for c in df.columns if c != count_col]
    spread = batches.repartition(F.xxhash64(*rest, "_batch"))
    return spread.withColumn("_one", F.explode(F.array_repeat(F.lit(1), F.col("_k")))).select(*rest)


def apply_changeset(
    snapshot: DataFrame, changes: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Distinct rows of (snapshot except deletions) union additions, in one shuffle."""
    cols = list(columns)
    tagged = snapshot.select(
        *cols, F.lit(1).alias("_in"), F.lit(0).alias("_add"), F.lit(0).alias("_del")
    ).unionByName(
        changes.select(
            *cols,
            F.lit(0).alias("_in"),
            (F.col("action") == ADDITION).cast("int").alias("_add"),
            (F.col("action") == DELETION).cast("int").alias("_del"),
        )
    )
    g = tagged.groupBy(*cols).agg(
        F.max("_in").alias("_in"), F.max("_add").alias("_add"), F.max("_del").alias("_del")
    )
    keep = (F.col("_add") == 1) | ((F.col("_in") == 1) & (F.col("_del") == 0))
    return g.filter(keep).select(*cols)


def duplicate_counts(df: DataFrame, columns: Sequence[str], min_copies: int = 2) -> DataFrame:
    """Distinct rows that occur at least ``min_copies`` times, with ``copies``."""
    return (
        df.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= min_copies)
    )


def possible_repeats(df: DataFrame, columns: Sequence[str], path: str) -> DataFrame:
    """The rows whose hash occurs more than once: all repeated rows and hardly any other.

    Comparing wide rows in full then moves few of them. The repeated hashes are kept at ``path``.
    """
    hashed = df.withColumn("_hash", row_digest(columns))
    duplicate_counts(hashed, ["_hash"]).select("_hash").write.parquet(path)
    repeated = df.sparkSession.read.parquet(path)
    return join_checked(hashed, repeated, ["_hash"], how="left_semi").drop("_hash")
