"""Loading the air-quality and weather datasets from a table folder.

A table folder holds one Parquet table per name (``<root>/<name>.parquet``):
the raw sources (``ozone_daily``, ``so2_daily``, ``co_daily``, ``no2_daily``,
``gsod_daily``), the current snapshot ``aqs_canon``, the changeset store
``aqs_diffs``, the ``version_log`` and a storage ``object_listing``.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.ingest import load_dataset, load_source, with_row_hash
from tessera.session import path_exists, read_table, table_path
from tessera.spec import AQS_DATA_COLUMNS, EPA_AQS, GSOD, GSOD_DATA_COLUMNS

STAMP_FORMAT = "%Y%m%d-%H%M%S"
# Without a version log: the snapshot that is there, and the first version after it.
UNLOGGED_STAMP, FIRST_STAMP = "20000101-000000", "20000101-000001"


def load_aqs(spark: SparkSession, root: str, hashed: bool = True) -> DataFrame:
    """The four air-quality sources as one table (source first), with ``row_hash``."""
    df = load_dataset(spark, EPA_AQS, root)
    return with_row_hash(df, AQS_DATA_COLUMNS) if hashed else df


def load_gsod(spark: SparkSession, root: str, with_source: bool = False) -> DataFrame:
    """Weather rows renamed, flags decoded, with ``row_hash`` over the 25 columns."""
    df = load_source(spark, GSOD, table_path(root, GSOD.table), with_source=False)
    df = with_row_hash(df, GSOD_DATA_COLUMNS)
    if with_source:
        df = df.select(F.lit(GSOD.name).alias("source"), *df.columns)
    return df


def load_canon(spark: SparkSession, root: str) -> DataFrame:
    """The current air-quality snapshot with its own schema."""
    return read_table(spark, root, "aqs_canon").select(*AQS_DATA_COLUMNS)


def default_stamp(spark: SparkSession, root: str) -> str:
    """A version stamp one second after the latest logged publish.

    Used when no stamp is given: it is newer than every logged version, and
    the same on every rerun over the same log. Without a log, or with an empty
    one, it is ``FIRST_STAMP``.
    """
    latest = None
    if path_exists(spark, table_path(root, "version_log")):
        latest = read_table(spark, root, "version_log").agg(F.max("published_at")).first()[0]
    return FIRST_STAMP if latest is None else stamp_after(latest.strftime(STAMP_FORMAT))


def stamp_after(stamp: str, seconds: int = 1) -> str:
    return (datetime.strptime(stamp, STAMP_FORMAT) + timedelta(seconds=seconds)).strftime(STAMP_FORMAT)


def latest_committed_stamp(spark: SparkSession, root: str, dataset: str = "epa_aqs") -> str:
    """Stamp of the latest committed version (the one the canon holds)."""
    from tessera.operators.versions import committed_versions

    if not path_exists(spark, table_path(root, "version_log")):
        return UNLOGGED_STAMP
    v = committed_versions(read_table(spark, root, "version_log"), dataset)
    latest = v.orderBy(F.col("rank").desc()).select("version").first()
    return latest[0] if latest else UNLOGGED_STAMP
