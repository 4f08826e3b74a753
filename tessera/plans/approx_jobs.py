"""Approximate planning reports: cheap at any scale, with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.digest import row_digest
from tessera.operators.approx import changed_share, quantile_estimate
from tessera.operators.layout import cell_sizes, valid_rows, with_cells
from tessera.plans.loading import load_aqs, load_canon
from tessera.spec import AQS_DATA_COLUMNS, space_first

DATA = AQS_DATA_COLUMNS
QUANTILES = (0.5, 0.9, 0.99, 1.0)


def approx_distinct_sites_per_cell(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct sites (site_num, latitude, longitude) per space-first cell."""
    lay = space_first()
    cells = with_cells(valid_rows(load_aqs(spark, root, hashed=False), lay), lay)
    return cells.groupBy("source", "lat_bucket", "lng_bucket", "month").agg(
        F.approx_count_distinct(row_digest(["site_num", "latitude", "longitude"]), 0.01).alias("sites")
    )


def approx_distinct_rows_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct valid load rows and canon rows per source (HLL, rsd 0.5%)."""
    load = valid_rows(load_aqs(spark, root, hashed=False), space_first()).select(*DATA)
    canon = load_canon(spark, root)
    both = load.withColumn("_side", F.lit("load")).unionByName(canon.withColumn("_side", F.lit("canon")))
    est = both.groupBy("source").agg(
        F.approx_count_distinct(F.when(F.col("_side") == "load", row_digest(DATA)), 0.005).alias("load_rows"),
        F.approx_count_distinct(F.when(F.col("_side") == "canon", row_digest(DATA)), 0.005).alias("canon_rows"),
    )
    return est


def approx_cell_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Quantiles 0.5, 0.9, 0.99 and 1.0 of rows per space-first cell, per source."""
    sizes = cell_sizes(load_aqs(spark, root, hashed=False), space_first())
    q = sizes.groupBy("source").agg(
        quantile_estimate("num_rows", QUANTILES[:-1], 10_000).alias("qs"),
        F.max("num_rows").alias("qmax"),
    )
    pairs = F.array(
        *[F.struct(F.lit(x).alias("q"), F.element_at("qs", i + 1).alias("rows")) for i, x in enumerate(QUANTILES[:-1])],
        F.struct(F.lit(1.0).alias("q"), F.col("qmax").alias("rows")),
    )
    return q.select("source", F.explode(pairs).alias("p")).select(
        "source", F.col("p.q").cast("double").alias("q"), F.col("p.rows").cast("long").alias("rows")
    )


def approx_changed_fraction(spark: SparkSession, root: str, log_entries: int = 18) -> DataFrame:
    """Estimated share of rows that changed between canon and load, per source.

    Each side becomes one theta sketch per source, merged from the tasks'; no
    row is shuffled. A sketch keeps 2 ** ``log_entries`` digests at most (2 MB by
    default), which leaves an error of about a hundredth where a twentieth
    of the rows changed. Up to that many distinct rows the share is exact.
    """
    load = valid_rows(load_aqs(spark, root, hashed=False), space_first()).select(*DATA)
    sketch = F.theta_sketch_agg(row_digest(DATA), log_entries)
    sides = [
        df.groupBy("source").agg(sketch.alias(name)) for df, name in ((load_canon(spark, root), "old"), (load, "new"))
    ]
    none = F.lit(None).cast("binary")
    both = sides[0].withColumn("new", none).unionByName(sides[1].withColumn("old", none))
    both = both.groupBy("source").agg(*[F.theta_union_agg(c, log_entries).alias(c) for c in ("old", "new")])
    return both.select("source", changed_share(F.col("old"), F.col("new")).alias("changed_fraction"))
