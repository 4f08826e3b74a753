"""Declared-schema scans, CSV header checks and file listings."""

import pytest
from pyspark.sql import types as T
from tessera.sources.tables import MissingColumnsError, scan

SCHEMA = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.IntegerType())])


def test_scan_fails_on_a_missing_spec_column(spark, tmp_path):
    spark.createDataFrame([("q",)], "a string").write.parquet(str(tmp_path / "t"))
    with pytest.raises(MissingColumnsError):
        scan(spark, str(tmp_path / "t"), SCHEMA)
    spark.createDataFrame([("q", 1, 2.0)], "a string, b long, c double").write.parquet(str(tmp_path / "u"))
    df = scan(spark, str(tmp_path / "u"), SCHEMA)
    assert df.schema == SCHEMA
