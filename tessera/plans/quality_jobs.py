"""Load, fingerprint and data-quality jobs over the raw sources and the canon."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.flags import WEATHER_FLAGS, code_is_well_formed
from tessera.functions.names import clean_name, sanitized_names
from tessera.functions.text import legacy_hash, row_hash
from tessera.operators.diff import duplicate_counts, possible_repeats
from tessera.operators.layout import cell_sizes, invalid_rows, valid_key_flag
from tessera.plans.loading import load_aqs, load_canon, load_gsod
from tessera.session import new_work_dir, read_table
from tessera.sources.csv import scan_csv_by_header
from tessera.spec import (
    AQS_COLUMNS,
    AQS_CSV_HEADERS,
    AQS_DATA_COLUMNS,
    AQS_RAW_SCHEMA,
    AQS_SOURCE_TABLES,
    DEFAULT_CHUNK_CAP,
    EPA_AQS,
    space_first,
)

DATA = AQS_DATA_COLUMNS
AQS_TABLES = [t for _, t in AQS_SOURCE_TABLES]
RAW_TABLES = [*AQS_TABLES, "gsod_daily"]


def _source_names(spark: SparkSession) -> DataFrame:
    """Every declared source name (from the spec, so empty sources still show)."""
    return spark.createDataFrame([(s.name,) for s in EPA_AQS.sources], "source string")


def ingest_aqs_sources(spark: SparkSession, root: str) -> DataFrame:
    """The four sources, renamed under one definition, with ``row_hash``.

    The row count of each source is kept in a table (see :func:`record_counts`).
    """
    df = load_aqs(spark, root)
    record_counts(df, new_work_dir(spark, "ingest"))
    return df


def record_counts(df: DataFrame, work: str) -> None:
    """Write the number of rows per source to ``work/row_counts``.

    Over Parquet the count needs no column of the data.
    """
    df.groupBy("source").agg(F.count(F.lit(1)).alias("rows")).write.parquet(f"{work}/row_counts")


def ingest_aqs_csv(spark: SparkSession, folders: Mapping[str, str], work: str | None = None) -> DataFrame:
    """Load folders of the publisher's CSV files, one per source, into one typed table.

    ``folders`` maps a source name to its folder. Columns are found by header
    name. The table is written to ``work/loaded``, and the rows of each source,
    counted while they are written, to ``work/row_counts``.
    """
    work = work or new_work_dir(spark, "ingest-csv")
    fields = {AQS_CSV_HEADERS[raw]: T.StructField(name, AQS_RAW_SCHEMA[raw].dataType) for raw, name in AQS_COLUMNS.items()}
    frames = [
        scan_csv_by_header(spark, folder, fields).select(F.lit(source).alias("source"), *AQS_COLUMNS.values())
        for source, folder in folders.items()
    ]
    seen = Observation()
    counts = [F.count_if(F.col("source") == source).alias(source) for source in folders]
    reduce(DataFrame.unionByName, frames).observe(seen, *counts).write.parquet(f"{work}/loaded")
    spark.createDataFrame(list(seen.get.items()), "source string, rows bigint").write.parquet(f"{work}/row_counts")
    return spark.read.parquet(f"{work}/loaded")


def ingest_gsod(spark: SparkSession, root: str) -> DataFrame:
    """Weather rows renamed, six flags decoded, with ``row_hash``."""
    record_counts(load_gsod(spark, root, with_source=True), new_work_dir(spark, "ingest"))
    return load_gsod(spark, root)


def scan_canon_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The current snapshot as stored, repeats kept."""
    return load_canon(spark, root)


def source_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per source, all and with valid keys, in one pass."""
    df = load_aqs(spark, root, hashed=False)
    lay = space_first()

    counts = df.groupBy("source").agg(
        F.count(F.lit(1)).alias("num_rows"),
        F.sum(valid_key_flag(df, lay).cast("long")).alias("valid_rows"),
    )
    return _source_names(spark).join(counts, "source", "left").select(
        "source",
        F.coalesce("num_rows", F.lit(0)).cast("long").alias("num_rows"),
        F.coalesce("valid_rows", F.lit(0)).cast("long").alias("valid_rows"),
    )


def null_key_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Rows with a missing key set aside in their own table; counts per source."""
    df = load_aqs(spark, root, hashed=False)
    lay = space_first()
    work = new_work_dir(spark, "quarantine")
    invalid_rows(df, lay).write.parquet(f"{work}/quarantined")

    counts = df.groupBy("source").agg(
        F.sum((~valid_key_flag(df, lay)).cast("long")).alias("quarantined"),
        F.count(F.lit(1)).alias("total"),
    )
    return _source_names(spark).join(counts, "source", "left").select(
        "source",
        F.coalesce("quarantined", F.lit(0)).cast("long").alias("quarantined"),
        F.coalesce("total", F.lit(0)).cast("long").alias("total"),
    )


def duplicate_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows delivered two or more times per table, keyed by their fingerprint."""
    parts = []
    for table in AQS_TABLES:
        raw = read_table(spark, root, table)
        h = raw.select(F.lit(table).alias("table_name"), row_hash(raw, raw.columns).alias("row_hash"))
        parts.append(h)
    all_rows = parts[0]
    for p in parts[1:]:
        all_rows = all_rows.unionByName(p)
    return duplicate_counts(all_rows, ["table_name", "row_hash"])


def canon_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Canon rows stored more than once, with their copy count."""
    path = f"{new_work_dir(spark, 'canon-duplicates')}/repeated_hashes"
    return duplicate_counts(possible_repeats(load_canon(spark, root), DATA, path), DATA)


def sanitize_columns(spark: SparkSession, root: str) -> DataFrame:
    """Clean column names of every raw input; fails on a collision.

    Names come from the tables' schemas (metadata), never from data rows.
    """
    rows = []
    for table in RAW_TABLES:
        names = read_table(spark, root, table).columns
        sanitized_names(names)
        rows += [(table, i + 1, n, clean_name(n)) for i, n in enumerate(names)]
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, clean_name string"
    )


def legacy_hash_ambiguities(spark: SparkSession, root: str) -> DataFrame:
    """Legacy fingerprints shared by two or more distinct loaded rows."""
    df = load_aqs(spark, root, hashed=False).select(*DATA).distinct()
    h = df.select(legacy_hash(df, DATA).alias("legacy_hash"))
    return h.groupBy("legacy_hash").agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") >= 2)


def row_hash_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Row fingerprints shared by distinct rows of the load and canon together."""
    both = load_aqs(spark, root, hashed=False).select(*DATA).unionByName(load_canon(spark, root))
    d = both.distinct()
    h = d.select(row_hash(d, DATA).alias("row_hash"))
    return h.groupBy("row_hash").agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") >= 2)


def gsod_duplicate_station_days(spark: SparkSession, root: str) -> DataFrame:
    """Station-days delivered twice or more: row count and distinct variants."""
    raw = read_table(spark, root, "gsod_daily").filter(F.col("DATE").isNotNull())
    per_row = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_row.groupBy(F.col("STATION").alias("station"), F.col("DATE").alias("date"))
        .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("variants"))
        .filter(F.col("rows") >= 2)
    )


def decode_flags_counts(spark: SparkSession, root: str) -> DataFrame:
    """True flags per flag and year, with malformed codes counted apart."""
    g = load_gsod(spark, root)
    code = F.col("frshtt")
    malformed = code.isNotNull() & ~F.coalesce(code_is_well_formed(code, 6), F.lit(False))
    counts = [
        F.sum(F.col(f).cast("long")).alias(f.removeprefix("has_")) for f in WEATHER_FLAGS
    ]
    out = g.groupBy(F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(malformed.cast("long")).alias("malformed"), *counts
    )
    return out.select(
        "year", "rows", "malformed",
        *[F.coalesce(F.col(f.removeprefix("has_")), F.lit(0)).alias(f.removeprefix("has_")) for f in WEATHER_FLAGS],
    )


def revision_lag_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Days from reading to revision per source; late revisions over a year."""
    df = load_aqs(spark, root, hashed=False).filter(
        F.col("date").isNotNull() & F.col("date_last_changed").isNotNull()
    )
    lag = F.datediff(F.col("date_last_changed"), F.col("date"))
    late = lag > 365
    return df.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(lag).cast("int").alias("min_lag"),
        F.max(lag).cast("int").alias("max_lag"),
        F.sum(late.cast("long")).alias("late_rows"),
        F.count_distinct(F.when(late, F.date_format("date", "yyyy-MM"))).alias("months_touched"),
    )


def hot_cells_report(spark: SparkSession, root: str, cap: int = DEFAULT_CHUNK_CAP) -> DataFrame:
    """Cells above the cap and the number of chunks each needs."""
    sizes = cell_sizes(load_aqs(spark, root, hashed=False), space_first(cap=cap))
    return sizes.filter(F.col("num_rows") > cap).select(
        "source", "lat_bucket", "lng_bucket", "month", "num_rows",
        F.ceil(F.col("num_rows") / F.lit(cap)).cast("long").alias("chunks"),
    )


# Missing-value sentinels of the weather daily summary, per column.
GSOD_SENTINELS = {
    "temperature": 9999.9,
    "dew_point": 9999.9,
    "sea_level_pressure": 9999.9,
    "station_pressure": 9999.9,
    "visibility": 999.9,
    "wind_speed": 999.9,
    "max_wind_speed_sustained": 999.9,
    "max_wind_speed_gust": 999.9,
    "max_temperature": 9999.9,
    "min_temperature": 9999.9,
    "precipitation": 99.99,
    "snow_depth": 999.9,
}


def gsod_sentinel_report(spark: SparkSession, root: str) -> DataFrame:
    """Weather values that are missing-value sentinels, per column and year.

    The daily summary marks a missing reading with a sentinel (9999.9,
    999.9 or 99.99) rather than a null. Chunks keep sentinels as data; this
    report shows how much of each column is really missing. One pass: the
    per-column counts are unpivoted with ``stack`` after one aggregation.
    """
    g = load_gsod(spark, root)
    aggs = [
        F.sum((F.col(c) == F.lit(v)).cast("long")).alias(c) for c, v in GSOD_SENTINELS.items()
    ]
    per_year = g.groupBy(F.year("date").alias("year")).agg(F.count(F.lit(1)).alias("rows"), *aggs)
    pairs = ", ".join(f"'{c}', {c}" for c in GSOD_SENTINELS)
    return per_year.select(
        "year", "rows", F.expr(f"stack({len(GSOD_SENTINELS)}, {pairs}) AS (column_name, sentinels)")
    ).select("year", "column_name", "rows", F.col("sentinels").cast("long").alias("sentinels"))


def site_coordinate_drift(spark: SparkSession, root: str) -> DataFrame:
    """Monitoring sites reported at more than one position.

    A site is (state_code, county_code, site_num) in the raw tables. A site
    whose coordinates change lands in several cells, so its rows move
    between chunks on reload. Per source and site: distinct coordinate
    pairs, distinct space-first cells (latitude and longitude buckets) and
    rows. Rows with a missing coordinate are left out.
    """
    from tessera.functions.keys import bucket_latitude, bucket_longitude

    parts = []
    for name, table in [(s.name, s.table) for s in EPA_AQS.sources]:
        raw = read_table(spark, root, table).select(
            F.lit(name).alias("source"), "state_code", "county_code", "site_num", "latitude", "longitude"
        )
        parts.append(raw)
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    rows = rows.filter(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
        & ~F.isnan("latitude") & ~F.isnan("longitude")
    )
    per_position = rows.groupBy("source", "state_code", "county_code", "site_num", "latitude", "longitude").agg(
        F.count(F.lit(1)).alias("n")
    )
    cells = F.struct(bucket_latitude(F.col("latitude")), bucket_longitude(F.col("longitude")))
    out = per_position.groupBy("source", "state_code", "county_code", "site_num").agg(
        F.count(F.lit(1)).alias("positions"),
        F.count_distinct(cells).alias("cells"),
        F.sum("n").alias("rows"),
    )
    return out.filter(F.col("positions") > 1)
