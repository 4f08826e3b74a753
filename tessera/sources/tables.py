"""Reading sources with a declared schema.

A declared schema keeps types from drifting between loads (drift would make
unchanged rows look changed). Spec columns missing from a file are an error,
not a column of nulls.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class MissingColumnsError(ValueError):
    pass


def scan(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str = "parquet",
    header: bool = True,
    delimiter: str = ",",
    required: Iterable[str] | None = None,
) -> DataFrame:
    """Read ``path`` (file, folder or glob) in any Spark format.

    Parquet and other self-describing formats are checked against the
    declared schema: every ``required`` column (all declared ones by default)
    must exist, and each is cast to its declared type. Text formats are read
    with the declared schema directly; CSV headers are validated against it.
    """
    required = list(required) if required is not None else schema.fieldNames()
    if fmt == "csv":
        return (
            spark.read.schema(schema)
            .option("header", header)
            .option("sep", delimiter)
            .option("enforceSchema", not header)
            .option("mode", "FAILFAST")
            .option("multiLine", True)
            .option("escape", '"')
            .csv(path)
        )
    df = spark.read.format(fmt).load(path)
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(f"{path}: missing spec columns {missing}")
    return df.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields if f.name in present]
    )
