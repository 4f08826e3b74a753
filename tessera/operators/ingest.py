"""Loading sources under their spec: project, rename, transform, fingerprint."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import row_hash
from tessera.session import table_path
from tessera.sources.tables import scan
from tessera.spec import DatasetSpec, SourceSpec


def project_rename(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Keep the mapped columns in spec order under their output names."""
    return df.select(*[F.col(f"`{src}`").alias(dst) for src, dst in columns.items()])


def load_source(
    spark: SparkSession,
    spec: SourceSpec,
    path: str,
    fmt: str = "parquet",
    with_source: bool = True,
) -> DataFrame:
    """One source: declared read, projection and renaming, then its transform.

    With ``with_source`` a leading ``source`` column names the source.
    """
    raw = scan(spark, path, spec.raw_schema, fmt=fmt, required=list(spec.columns))
    out = project_rename(raw, spec.columns)
    if spec.transform is not None:
        out = spec.transform(out)
    if with_source:
        out = out.select(F.lit(spec.name).alias("source"), *out.columns)
    return out


def load_dataset(spark: SparkSession, dataset: DatasetSpec, root: str) -> DataFrame:
    """All sources of a dataset from a table folder, as one table with ``source``.

    Each source is read from ``<root>/<table>.parquet``; sources sharing a
    definition are simply unioned.
    """
    frames = []
    for spec in dataset.sources:
        frames.append(load_source(spark, spec, table_path(root, spec.table)))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def with_row_hash(df: DataFrame, columns: list[str] | None = None, name: str = "row_hash") -> DataFrame:
    """Append the row fingerprint over ``columns`` (all columns by default)."""
    columns = list(columns) if columns is not None else list(df.columns)
    return df.withColumn(name, row_hash(df, columns))
