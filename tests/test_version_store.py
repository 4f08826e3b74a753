"""One store for all versions: digests, shared files, rival publishers, range reads.

The rows are taken from the small tables; NaN keys and altered values are made up here.
"""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tessera.functions.digest import SUMS, row_sums
from tessera.functions.keys import interleaved
from tessera.plans import diff_jobs
from tessera.plans.loading import load_canon
from tessera.session import read_table, table_path


@pytest.fixture(scope="module")
def canon(spark, small_root, tmp_path_factory):
    """Rows of the canon, a repeated one and one without a place."""
    path = str(tmp_path_factory.mktemp("canon"))
    rows = load_canon(spark, small_root).where("date < '2020-01-01'")
    lost = rows.limit(1).withColumn("latitude", F.lit(float("nan")))
    rows.union(rows.limit(1)).union(lost).write.parquet(f"{path}/t")
    return spark.read.parquet(f"{path}/t")


def names(df):
    return {r["cell"] for r in df.select("cell").distinct().collect()}


def test_drift_names_new_and_missing_columns(spark, small_root, tmp_path):
    for name in ("ozone_daily", "so2_daily", "co_daily", "no2_daily", "aqs_canon"):
        df = read_table(spark, small_root, name).limit(1)
        df = df.drop("datum").withColumn("extra", F.lit(1)) if name == "aqs_canon" else df
        df.write.parquet(table_path(str(tmp_path), name))
    drift = diff_jobs.schema_drift_check(spark, str(tmp_path)).where("not match").collect()
    assert {tuple(r)[:3] for r in drift} == {("datum", "string", None), ("extra", None, "int")}


def test_digests_tell_rows_apart(spark):
    sums = lambda sql: spark.sql(f"select * from values {sql} as t(a, b)").agg(*row_sums(["a", "b"])).select(*SUMS).first()
    assert sums("('x', 1D), (null, 0D)") == sums("(null, -0D), ('x', 1D)")
    assert sums("('x', null)") != sums("(null, 'x')")
    assert sums("('x', 1D)") != sums("('x', 1D), ('x', 1D)")


def test_curve_takes_bits_in_turn(spark):
    x, y, t = 5, 300, 24_288
    expected = sum((n >> i & 1) << (3 * i + j) for i in range(16) for j, n in enumerate((x, y, t)))
    assert spark.range(1).select(interleaved(*map(F.lit, (x, y, t)))).first()[0] == expected
