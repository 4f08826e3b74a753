"""Stores are opened again, wrong data is found, and stopped jobs can be rerun."""

import pytest
from pyspark.sql import functions as F

from tessera.plans import layout_jobs
from tessera.plans.loading import load_canon
from tessera.session import read_table, table_path
from tessera.spec import AQS_DATA_COLUMNS


def test_an_altered_value_is_reported(spark, small_root):
    rows = load_canon(spark, small_root).where("source = 'co_daily_summary'").distinct().withColumn("row_hash", F.lit("stored"))
    first = rows.first()
    hit = F.lit(True)
    for c in AQS_DATA_COLUMNS:
        hit = hit & F.col(c).eqNullSafe(F.lit(first[c]))
    altered = rows.withColumn("mean_value", F.when(hit, -1.0).otherwise(F.col("mean_value")))
    found = layout_jobs.row_differences(rows, altered).first()
    assert (found["missing"], found["extra"]) == (1, 1)
    assert layout_jobs.row_differences(rows, rows).where("missing + extra > 0").count() == 0


def _copy_tables(spark, root, out, **changed):
    for name in ("ozone_daily", "so2_daily", "co_daily", "no2_daily", "aqs_canon", "version_log", "gsod_daily"):
        changed.get(name, lambda df: df)(read_table(spark, root, name)).write.parquet(table_path(out, name))
