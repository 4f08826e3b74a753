"""Column profiles: a new load described beside the current snapshot.

Both sides are turned into (column, value) pairs and counted in one grouping, so
repeated values collapse before they move. Everything else follows from the
counted values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.text import value_text
from tessera.plans.loading import default_stamp, load_aqs, load_canon
from tessera.plans.version_store import VersionStore
from tessera.session import new_work_dir
from tessera.spec import AQS_COLUMNS


def _value(name: str, dtype: T.DataType) -> Column:
    """One column's name and value: numbers in ``number``, others as text that sorts alike; NaN as null."""
    numeric = isinstance(dtype, T.NumericType)
    number = F.col(name).cast("double") if numeric else F.lit(None).cast("double")
    text = F.lit(None).cast("string") if numeric else F.col(name).cast("string")
    return F.struct(
        F.lit(name).alias("column_name"), F.when(~F.isnan(number), number).alias("number"), text.alias("text")
    )


def compare_columns(load: DataFrame, canon: DataFrame, columns: Sequence[str], group: str = "source") -> DataFrame:
    """One row per group and column: missing, distinct, smallest and largest values of both sides, and new ones.

    Null and NaN are missing. Extremes are written as text, doubles with six decimals.
    """
    types = {c: load.schema[c].dataType for c in columns}

    def pairs(rows: DataFrame, own: str) -> DataFrame:
        each = F.explode(F.array(*[_value(c, types[c]) for c in columns])).alias("v")
        counts = [F.lit(int(side == own)).alias(side) for side in ("load", "canon")]
        return rows.select(group, each).select(group, "v.*", *counts)

    held = pairs(load, "load").unionByName(pairs(canon, "canon")).groupBy(group, "column_name", "number", "text").agg(
        F.sum("load").alias("load"), F.sum("canon").alias("canon")
    )
    value, missing = F.struct("number", "text"), F.col("number").isNull() & F.col("text").isNull()
    found = []
    for side in ("load", "canon"):
        has = ~missing & (F.col(side) > 0)
        found += [
            F.sum(F.when(missing, F.col(side)).otherwise(0)).alias(f"{side}_missing"),
            F.count_if(has).alias(f"{side}_distinct"),
            F.min(F.when(has, value)).alias(f"{side}_min"),
            F.max(F.when(has, value)).alias(f"{side}_max"),
        ]
    new = F.count_if(~missing & (F.col("load") > 0) & (F.col("canon") == 0)).alias("new_values")
    whole = [c for c, t in types.items() if isinstance(t, T.IntegralType)]

    def text(name: str) -> Column:
        number = F.col(f"{name}.number")
        written = F.when(F.col("column_name").isin(whole), number.cast("long").cast("string"))
        return F.coalesce(f"{name}.text", written.otherwise(value_text(number, T.DoubleType()))).alias(name)

    return held.groupBy(group, "column_name").agg(*found, new).select(
        group, "column_name", "load_missing", "canon_missing", "load_distinct", "canon_distinct", "new_values",
        *[text(f"{side}_{end}") for side in ("load", "canon") for end in ("min", "max")],
    )


def profile_load_against_canon(
    spark: SparkSession, root: str, stamp: str | None = None, store: VersionStore | None = None
) -> DataFrame:
    """Every column of the new air-quality load beside the canon, per source.

    Shows a damaged delivery before it is published. The profile is kept in the
    version ``store``, with the version ``stamp`` that the load is to become.
    """
    store = store or VersionStore(new_work_dir(spark, "profiled"))
    path = store.beside(stamp or default_stamp(spark, root), "profile")
    load, canon = load_aqs(spark, root, hashed=False), load_canon(spark, root)
    compare_columns(load, canon, list(AQS_COLUMNS.values())).write.parquet(path)
    return spark.read.parquet(path)
