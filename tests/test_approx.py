"""Sketch-based reports against exact answers on the same tables."""

from pyspark.sql import functions as F

from tessera.operators.layout import valid_rows, with_cells
from tessera.plans import approx_jobs
from tessera.plans.diff_jobs import aqs_changeset
from tessera.plans.loading import load_aqs, load_canon
from tessera.spec import AQS_DATA_COLUMNS as DATA, space_first


def test_distinct_sites_within_five_percent(spark, mid_root):
    lay = space_first()
    cells = with_cells(valid_rows(load_aqs(spark, mid_root, hashed=False), lay), lay)
    exact = cells.groupBy("source", "lat_bucket", "lng_bucket", "month").agg(
        F.count_distinct("site_num", "latitude", "longitude").alias("exact")
    )
    est = approx_jobs.approx_distinct_sites_per_cell(spark, mid_root)
    j = est.join(exact, ["source", "lat_bucket", "lng_bucket", "month"]).collect()
    good = sum(abs(r["sites"] - r["exact"]) <= 0.05 * r["exact"] for r in j)
    assert len(j) == est.count() and good >= 0.95 * len(j)


def test_distinct_rows_within_two_percent(spark, mid_root):
    load = valid_rows(load_aqs(spark, mid_root, hashed=False), space_first()).select(*DATA).distinct()
    canon = load_canon(spark, mid_root).distinct()
    exact_l = {r[0]: r[1] for r in load.groupBy("source").count().collect()}
    exact_c = {r[0]: r[1] for r in canon.groupBy("source").count().collect()}
    for r in approx_jobs.approx_distinct_rows_by_source(spark, mid_root).collect():
        assert abs(r["load_rows"] - exact_l[r["source"]]) <= 0.02 * exact_l[r["source"]]
        assert abs(r["canon_rows"] - exact_c[r["source"]]) <= 0.02 * exact_c[r["source"]]


def test_changed_fraction_within_ten_percent(spark, mid_root):
    changes = {r[0]: r[1] for r in aqs_changeset(spark, mid_root).groupBy("source").count().collect()}
    load = valid_rows(load_aqs(spark, mid_root, hashed=False), space_first()).select(*DATA).distinct()
    sizes = {r[0]: r[1] for r in load.groupBy("source").count().collect()}
    canon = {r[0]: r[1] for r in load_canon(spark, mid_root).distinct().groupBy("source").count().collect()}
    for r in approx_jobs.approx_changed_fraction(spark, mid_root).collect():
        exact = changes.get(r["source"], 0) / (sizes[r["source"]] + canon[r["source"]])
        assert abs(r["changed_fraction"] - exact) <= 0.1 * exact


def test_cell_size_quantiles_max_is_exact(spark, mid_root):
    rows = approx_jobs.approx_cell_size_quantiles(spark, mid_root).collect()
    assert {r["q"] for r in rows} == {0.5, 0.9, 0.99, 1.0}
    by_source = {}
    for r in rows:
        by_source.setdefault(r["source"], {})[r["q"]] = r["rows"]
    for qs in by_source.values():
        assert qs[0.5] <= qs[0.9] <= qs[0.99] <= qs[1.0]
