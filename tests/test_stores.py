"""Chunk stores, versions published to a store, and streams with restarts."""

import pytest
from pyspark.sql import functions as F

from tessera.plans import layout_jobs
from tessera.session import new_work_dir


def test_roundtrip_store_is_clean(spark, small_root):
    rows = {r["source"]: r for r in layout_jobs.chunk_roundtrip_check(spark, small_root, cap=7).collect()}
    assert rows
    for r in rows.values():
        assert r["input_rows"] == r["stored_rows"] > 0
        assert (r["missing"], r["extra"], r["misordered"], r["oversized"]) == (0, 0, 0, 0)


def test_manifest_files_are_distinct_and_counts_match(spark, small_root):
    m = layout_jobs.chunk_manifest(spark, small_root).collect()
    assert len({r["filename"] for r in m}) == len(m)
    direct = layout_jobs.chunk_aqs_space_first(spark, small_root).collect()
    assert sum(r["num_rows"] for r in m) == sum(r["num_rows"] for r in direct)


def test_read_chunk_by_tag_reads_one_chunk_in_order(spark, small_root):
    rows = layout_jobs.read_chunk_by_tag(spark, small_root).collect()
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))


def test_nested_manifest_holds_every_chunk_once(spark, small_root):
    docs = layout_jobs.dataset_manifest(spark, small_root)
    chunks = docs.select("layout", F.explode("chunks").alias("c")).select("layout", "c.chunk", "c.num_rows")
    flat = layout_jobs.multi_layout_aqs(spark, small_root)
    assert chunks.count() == flat.count()
    assert chunks.select("layout", "chunk").distinct().count() == chunks.count()
    total = {r[0]: r[1] for r in chunks.groupBy("layout").agg(F.sum("num_rows")).collect()}
    expect = {r[0]: r[1] for r in flat.groupBy("layout").agg(F.sum("num_rows")).collect()}
    assert total == expect


def test_dataset_run_resumes_without_duplicates(spark, small_root):
    work = new_work_dir(spark, "test-datasets")
    first = layout_jobs.run_dataset_specs(spark, small_root, work=work)
    rows_first = sorted(map(tuple, first.collect()), key=repr)
    again = layout_jobs.run_dataset_specs(spark, small_root, work=work)
    assert sorted(map(tuple, again.collect()), key=repr) == rows_first
    keys = first.select("dataset", "layout", "source", "lat_bucket", "lng_bucket", "month", "part")
    assert keys.distinct().count() == keys.count()
    assert {r[0] for r in first.select("dataset").distinct().collect()} == {"epa_aqs", "noaa"}


def test_site_coordinate_drift_finds_a_moved_site(spark, small_root, tmp_path):
    from tessera.plans.quality_jobs import site_coordinate_drift
    from tessera.spec import AQS_SOURCE_TABLES

    # Copy the raw tables and move one site of one table by a tenth of a degree.
    for _, t in AQS_SOURCE_TABLES:
        raw = spark.read.parquet(f"{small_root}/{t}.parquet")
        if t == "so2_daily":
            first = raw.filter(F.col("latitude").isNotNull()).select("state_code", "county_code", "site_num").first()
            site = (
                (F.col("state_code") == first[0]) & (F.col("county_code") == first[1])
                & (F.col("site_num") == first[2])
            )
            since = raw.filter(site).agg(F.min("date_local")).first()[0]
            moved = site & (F.col("date_local") > F.lit(since))
            raw = raw.withColumn("latitude", F.when(moved, F.col("latitude") + 0.1).otherwise(F.col("latitude")))
        raw.write.parquet(str(tmp_path / f"{t}.parquet"))
    got = site_coordinate_drift(spark, str(tmp_path)).collect()
    assert [(r["source"], r["site_num"]) for r in got] == [("so2_daily_summary", first[2])]
    assert got[0]["positions"] >= 2 and got[0]["cells"] == 2
