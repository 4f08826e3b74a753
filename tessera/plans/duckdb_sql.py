"""DuckDB SQL that states what several jobs return, used to test them.

Tables are expected as views under their own names (``ozone_daily``,
``aqs_canon``, ...). The statements are written independently of the
DataFrame code: they spell each result out the plain way (window functions
over whole cells, set operators) on a single machine.
"""

from __future__ import annotations

from tessera.spec import AQS_COLUMNS, AQS_SOURCE_TABLES


def _text(col: str, kind: str) -> str:
    if kind == "double":
        return (
            f"CASE WHEN {col} IS NULL THEN NULL WHEN isnan({col}) THEN 'NaN' "
            f"ELSE CAST(CAST({col} AS DECIMAL(38,6)) AS VARCHAR) END"
        )
    if kind == "date":
        return f"strftime({col}, '%Y-%m-%d')"
    if kind == "bool":
        return f"CASE WHEN {col} IS NULL THEN NULL WHEN {col} THEN 'true' ELSE 'false' END"
    return f"CAST({col} AS VARCHAR)"


def hash_sql(cols: list[tuple[str, str]]) -> str:
    parts = []
    for c, kind in cols:
        t = _text(c, kind)
        parts.append(f"CASE WHEN {c} IS NULL THEN '~' ELSE CAST(length({t}) AS VARCHAR) || ':' || {t} END")
    return "sha1(" + " || ".join(parts) + ")"


_AQS_KINDS = {
    "source": "str", "date": "date", "latitude": "double", "longitude": "double", "aqi": "int",
    "mean_value": "double", "max_value": "double", "max_hour": "int", "observation_count": "int",
    "observation_percent": "double", "date_last_changed": "date",
}
AQS_OUT = ["source", *AQS_COLUMNS.values()]
AQS_HASH = hash_sql([(c, _AQS_KINDS.get(c, "str")) for c in AQS_OUT])

LOADED_AIR_QUALITY_ROWS = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS source, "
    + ", ".join(f"{src} AS {dst}" for src, dst in AQS_COLUMNS.items())
    + f" FROM {table}"
    for name, table in AQS_SOURCE_TABLES
)

VALID = "latitude IS NOT NULL AND longitude IS NOT NULL AND date IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)"
CELL = (
    "round_even(latitude, 1) + 0.0 AS lat_bucket, CAST(round_even(longitude, 0) AS INTEGER) AS lng_bucket, "
    "strftime(date, '%Y-%m') AS month"
)
DATA_LIST = ", ".join(AQS_OUT)

INGESTED_AIR_QUALITY = f"""
WITH l AS ({LOADED_AIR_QUALITY_ROWS})
SELECT *, {AQS_HASH} AS row_hash FROM l
"""


def chunks_sql(order: str, cap: int = 250_000) -> str:
    return f"""
WITH l AS ({LOADED_AIR_QUALITY_ROWS}),
h AS (SELECT *, {AQS_HASH} AS row_hash FROM l WHERE {VALID}),
c AS (SELECT *, {CELL} FROM h),
p AS (SELECT *, row_number() OVER (PARTITION BY source, lat_bucket, lng_bucket, month
                                   ORDER BY {order}, row_hash) AS position FROM c),
q AS (SELECT *, CAST((position - 1) // {cap} AS INTEGER) AS part FROM p)
SELECT source, lat_bucket, lng_bucket, month, part, count(*) AS num_rows,
       arg_min({{'latitude': latitude, 'longitude': longitude, 'date': date}}, position) AS first_label,
       arg_max({{'latitude': latitude, 'longitude': longitude, 'date': date}}, position) AS last_label
FROM q GROUP BY ALL
"""


SPACE_FIRST_CHUNKS = chunks_sql("latitude DESC, longitude DESC, date DESC")
TIME_FIRST_CHUNKS = chunks_sql("date DESC, latitude DESC, longitude DESC")

CHANGESET = f"""
WITH l AS ({LOADED_AIR_QUALITY_ROWS}),
v AS (SELECT {DATA_LIST} FROM l WHERE {VALID}),
c AS (SELECT {DATA_LIST} FROM aqs_canon)
(SELECT *, 1 AS action FROM (SELECT * FROM v EXCEPT SELECT * FROM c))
UNION ALL
(SELECT *, 0 AS action FROM (SELECT * FROM c EXCEPT SELECT * FROM v))
"""

CHANGED_CELLS = f"""
WITH d AS ({CHANGESET})
SELECT source, {CELL}, sum(CASE WHEN action = 1 THEN 1 ELSE 0 END) AS additions,
       sum(CASE WHEN action = 0 THEN 1 ELSE 0 END) AS deletions
FROM d GROUP BY ALL
"""

SOURCE_ROW_COUNTS = f"""
WITH l AS ({LOADED_AIR_QUALITY_ROWS})
SELECT source, count(*) AS num_rows, count(*) FILTER (WHERE {VALID}) AS valid_rows FROM l GROUP BY source
"""

NULL_KEY_QUARANTINE = f"""
WITH l AS ({LOADED_AIR_QUALITY_ROWS})
SELECT source, count(*) FILTER (WHERE NOT coalesce({VALID}, false)) AS quarantined, count(*) AS total
FROM l GROUP BY source
"""

APPLIED_CHANGESET = f"""
WITH l AS ({LOADED_AIR_QUALITY_ROWS})
SELECT DISTINCT {DATA_LIST} FROM l WHERE {VALID}
"""

CANON_DUPLICATE_ROWS = f"""
SELECT {DATA_LIST}, count(*) AS copies FROM aqs_canon GROUP BY ALL HAVING count(*) >= 2
"""

CHANGES_BY_SOURCE_MONTH = f"""
WITH d AS ({CHANGESET})
SELECT source, strftime(date, '%Y-%m') AS month,
       sum(CASE WHEN action = 1 THEN 1 ELSE 0 END) AS additions,
       sum(CASE WHEN action = 0 THEN 1 ELSE 0 END) AS deletions
FROM d GROUP BY ALL
"""

FILE_INVENTORY = """
SELECT DISTINCT bucket, key, size FROM object_listing
WHERE NOT ends_with(key, '/') AND string_split(key, '/')[-1] <> '_SUCCESS'
"""

GSOD_DUPLICATE_STATION_DAYS = """
WITH r AS (SELECT *, count(*) OVER () AS _ FROM gsod_daily WHERE "DATE" IS NOT NULL)
SELECT "STATION" AS station, "DATE" AS date, count(*) AS rows,
       count(DISTINCT r) AS variants
FROM (SELECT * EXCLUDE (_) FROM r) r GROUP BY ALL HAVING count(*) >= 2
"""

_GSOD_RENAMED = (
    'SELECT "STATION" AS station, "DATE" AS date, "LATITUDE" AS latitude, "LONGITUDE" AS longitude, '
    '"ELEVATION" AS elevation, "NAME" AS name, "TEMP" AS temperature, "MAX" AS max_temperature, '
    '"MIN" AS min_temperature, "DEWP" AS dew_point, "SLP" AS sea_level_pressure, '
    '"STP" AS station_pressure, "VISIB" AS visibility, "WDSP" AS wind_speed, '
    '"MXSPD" AS max_wind_speed_sustained, "GUST" AS max_wind_speed_gust, "PRCP" AS precipitation, '
    '"SNDP" AS snow_depth, "FRSHTT" AS frshtt FROM gsod_daily'
)
_FLAGS = [
    "has_fog", "has_rain_or_drizzle", "has_snow_or_ice_pellets",
    "has_hail", "has_thunder", "has_tornado_or_funnel_cloud",
]
_GSOD_FLAGS = ", ".join(
    f"CASE WHEN regexp_full_match(trim(frshtt), '[0-9]{{1,6}}') "
    f"THEN substr(lpad(trim(frshtt), 6, '0'), {i + 1}, 1) <> '0' END AS {f}"
    for i, f in enumerate(_FLAGS)
)
_GSOD_KINDS = {"station": "str", "date": "date", "name": "str", "frshtt": "str"}
_GSOD_COLS = [
    "station", "date", "latitude", "longitude", "elevation", "name", "temperature",
    "max_temperature", "min_temperature", "dew_point", "sea_level_pressure", "station_pressure",
    "visibility", "wind_speed", "max_wind_speed_sustained", "max_wind_speed_gust", "precipitation",
    "snow_depth", "frshtt",
]
_GSOD_HASH = hash_sql(
    [(c, _GSOD_KINDS.get(c, "double")) for c in _GSOD_COLS] + [(f, "bool") for f in _FLAGS]
)

INGESTED_WEATHER = f"""
WITH g AS (SELECT *, {_GSOD_FLAGS} FROM ({_GSOD_RENAMED}))
SELECT *, {_GSOD_HASH} AS row_hash FROM g
"""

WEATHER_SPACE_FIRST_CHUNKS = f"""
WITH h AS ({INGESTED_WEATHER}),
c AS (SELECT *, {CELL} FROM h WHERE {VALID}),
p AS (SELECT *, row_number() OVER (PARTITION BY lat_bucket, lng_bucket, month
                                   ORDER BY latitude DESC, longitude DESC, date DESC, row_hash) AS position FROM c),
q AS (SELECT *, CAST((position - 1) // 250000 AS INTEGER) AS part FROM p)
SELECT lat_bucket, lng_bucket, month, part, count(*) AS num_rows,
       arg_min({{'latitude': latitude, 'longitude': longitude, 'date': date}}, position) AS first_label,
       arg_max({{'latitude': latitude, 'longitude': longitude, 'date': date}}, position) AS last_label
FROM q GROUP BY ALL
"""

DECODED_FLAG_COUNTS = f"""
WITH g AS (SELECT *, {_GSOD_FLAGS} FROM ({_GSOD_RENAMED}))
SELECT CAST(year(date) AS INTEGER) AS year, count(*) AS rows,
       count(*) FILTER (WHERE frshtt IS NOT NULL AND NOT regexp_full_match(trim(frshtt), '[0-9]{{1,6}}')) AS malformed,
       """ + ", ".join(
    f"count(*) FILTER (WHERE {f}) AS {f[4:]}" for f in _FLAGS
) + """
FROM g GROUP BY ALL
"""

SPACE_FIRST_CHUNK_TAGS = f"""
WITH k AS ({SPACE_FIRST_CHUNKS})
SELECT source, lat_bucket, lng_bucket, month, part,
       md5('epa_aqs.' || source || '.approxlat_approxlng_yyyy_mm' || 'latitude:' ||
           CAST(CAST(lat_bucket AS DECIMAL(6,1)) AS VARCHAR) || '|longitude:' || CAST(lng_bucket AS VARCHAR) ||
           '|date:' || month || CASE WHEN part > 0 THEN '|part:' || CAST(part AS VARCHAR) ELSE '' END)
       || '.' || strftime(date_trunc('second', (SELECT max(published_at) FROM version_log)) + INTERVAL 1 SECOND, '%Y%m%d-%H%M%S') AS tag
FROM k
"""

SITE_CHANGE_HOTSPOTS = f"""
WITH d AS ({CHANGESET}),
s AS (SELECT source, site_num, latitude, longitude, count(*) AS changes FROM d GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY source ORDER BY changes DESC, site_num NULLS FIRST, latitude, longitude) AS rank FROM s)
SELECT source, CAST(rank AS INTEGER) AS rank, site_num, latitude, longitude, changes FROM r WHERE rank <= 10
"""

REVISION_LAG = f"""
WITH l AS ({LOADED_AIR_QUALITY_ROWS}),
x AS (SELECT source, date, date_last_changed - date AS lag FROM l WHERE date IS NOT NULL AND date_last_changed IS NOT NULL)
SELECT source, count(*) AS rows, CAST(min(lag) AS INTEGER) AS min_lag, CAST(max(lag) AS INTEGER) AS max_lag,
       count(*) FILTER (WHERE lag > 365) AS late_rows,
       count(DISTINCT strftime(date, '%Y-%m')) FILTER (WHERE lag > 365) AS months_touched
FROM x GROUP BY source
"""

ABORTED_VERSION_LEFTOVERS = """
WITH s AS (SELECT version, max(CASE WHEN status = 'committed' THEN 1 ELSE 0 END) AS committed, min(status) AS logged_status
           FROM version_log GROUP BY version),
d AS (SELECT version, count(*) AS rows FROM aqs_diffs GROUP BY version)
SELECT d.version, d.rows, s.logged_status FROM d LEFT JOIN s USING (version) WHERE coalesce(s.committed, 0) = 0
"""

VERSION_HISTORY_SUMMARY = f"""
WITH v AS (SELECT DISTINCT version, published_at, parent_version FROM version_log
           WHERE dataset = 'epa_aqs' AND status = 'committed' AND parent_version IS NOT NULL),
d AS (SELECT DISTINCT version, action, {DATA_LIST} FROM aqs_diffs)
SELECT d.version, d.source, v.published_at, v.parent_version,
       count(*) FILTER (WHERE action = 1) AS additions, count(*) FILTER (WHERE action = 0) AS deletions
FROM d JOIN v USING (version) GROUP BY ALL
"""

STORAGE_BY_VERSION = """
WITH f AS (SELECT DISTINCT bucket, key, size FROM object_listing
           WHERE NOT ends_with(key, '/') AND string_split(key, '/')[-1] <> '_SUCCESS'
             AND regexp_full_match(key, 'chunks/[^/]+/[^/]+/[^/]+/version=[^/]+/[^/]+'))
SELECT string_split(key, '/')[2] AS dataset, string_split(key, '/')[3] AS source,
       string_split(key, '/')[4] AS layout, substr(string_split(key, '/')[5], 9) AS version,
       count(DISTINCT key) AS files, sum(size) AS bytes
FROM f GROUP BY ALL
"""

BAG_CHANGESET = f"""
WITH l AS ({LOADED_AIR_QUALITY_ROWS}),
v AS (SELECT {DATA_LIST} FROM l WHERE {VALID}),
c AS (SELECT {DATA_LIST} FROM aqs_canon)
(SELECT *, 1 AS action FROM (SELECT * FROM v EXCEPT ALL SELECT * FROM c))
UNION ALL
(SELECT *, 0 AS action FROM (SELECT * FROM c EXCEPT ALL SELECT * FROM v))
"""

_REST = [c for c in AQS_OUT if c != "date_last_changed"]
REVISION_ONLY_CHANGES = f"""
WITH l AS ({LOADED_AIR_QUALITY_ROWS}),
n AS (SELECT DISTINCT {DATA_LIST} FROM l WHERE {VALID}),
c AS (SELECT DISTINCT {DATA_LIST} FROM aqs_canon)
SELECT {", ".join("n." + x for x in _REST)}, c.date_last_changed AS old_date_last_changed,
       n.date_last_changed AS new_date_last_changed
FROM n JOIN c ON {" AND ".join(f"n.{x} IS NOT DISTINCT FROM c.{x}" for x in _REST)}
WHERE n.date_last_changed IS DISTINCT FROM c.date_last_changed
"""

CHUNK_ROW_POSITIONS = f"""
WITH l AS ({LOADED_AIR_QUALITY_ROWS}),
h AS (SELECT *, {AQS_HASH} AS row_hash FROM l WHERE {VALID}),
c AS (SELECT *, {CELL} FROM h),
p AS (SELECT *, row_number() OVER (PARTITION BY source, lat_bucket, lng_bucket, month
                                   ORDER BY latitude DESC, longitude DESC, date DESC, row_hash) AS position FROM c)
SELECT source, lat_bucket, lng_bucket, month, CAST((position - 1) // 250000 AS INTEGER) AS part, position, row_hash FROM p
"""

CHUNK_KEY_RANGES = f"""
WITH l AS ({LOADED_AIR_QUALITY_ROWS}),
c AS (SELECT *, {CELL} FROM l WHERE {VALID})
SELECT source, lat_bucket, lng_bucket, month, 0 AS part,
       min(latitude) AS min_latitude, max(latitude) AS max_latitude,
       min(longitude) AS min_longitude, max(longitude) AS max_longitude,
       min(date) AS min_date, max(date) AS max_date
FROM c GROUP BY ALL
"""

_RAW_KINDS = {
    "parameter_code": "int", "poc": "int", "latitude": "double", "longitude": "double",
    "date_local": "date", "observation_count": "int", "observation_percent": "double",
    "arithmetic_mean": "double", "first_max_value": "double", "first_max_hour": "int",
    "aqi": "int", "date_of_last_change": "date",
}
_RAW_COLS = [
    "state_code", "county_code", "site_num", "parameter_code", "poc", "latitude", "longitude",
    "datum", "parameter_name", "sample_duration", "pollutant_standard", "date_local",
    "units_of_measure", "event_type", "observation_count", "observation_percent",
    "arithmetic_mean", "first_max_value", "first_max_hour", "aqi", "method_code", "method_name",
    "local_site_name", "address", "state_name", "county_name", "city_name", "cbsa_name",
    "date_of_last_change",
]
_RAW_HASH = hash_sql([(c, _RAW_KINDS.get(c, "str")) for c in _RAW_COLS])
DUPLICATE_RAW_ROWS = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, {_RAW_HASH} AS row_hash, count(*) AS copies FROM {table} "
    "GROUP BY ALL HAVING count(*) >= 2"
    for _, table in AQS_SOURCE_TABLES
)

_LEGACY = "sha1(" + " || ".join(
    f"coalesce({_text(c, _AQS_KINDS.get(c, 'str'))}, '')" for c in AQS_OUT
) + ")"
LEGACY_HASH_AMBIGUITIES = f"""
WITH l AS (SELECT DISTINCT * FROM ({LOADED_AIR_QUALITY_ROWS}))
SELECT {_LEGACY} AS legacy_hash, count(*) AS rows FROM l GROUP BY 1 HAVING count(*) >= 2
"""

ORPHAN_FILES = """
WITH f AS (SELECT DISTINCT bucket, key, size FROM object_listing
           WHERE NOT ends_with(key, '/') AND string_split(key, '/')[-1] <> '_SUCCESS'),
c AS (SELECT DISTINCT version FROM version_log WHERE status = 'committed'),
v AS (SELECT *, regexp_extract(key, '(^|/)version=([^/]*)(/|$)', 2) AS v,
             regexp_matches(key, '(^|/)version=[^/]*(/|$)') AS has_v FROM f WHERE starts_with(key, 'chunks/'))
SELECT DISTINCT bucket, key, size FROM (
  SELECT bucket, key, size FROM v WHERE has_v AND v NOT IN (SELECT version FROM c)
  UNION ALL
  SELECT bucket, key, size FROM f WHERE starts_with(key, 'chunks/tmp/'))
"""

_DIFF_HASH = AQS_HASH
DIFF_CHUNKS = f"""
WITH d AS ({CHANGESET}),
c AS (SELECT *, {CELL}, {_DIFF_HASH} AS row_hash FROM d),
p AS (SELECT *, row_number() OVER (PARTITION BY source, lat_bucket, lng_bucket, month
                                   ORDER BY latitude DESC, longitude DESC, date DESC, row_hash, action) AS position FROM c)
SELECT source, lat_bucket, lng_bucket, month, CAST((position - 1) // 250000 AS INTEGER) AS part,
       count(*) AS num_rows, count(*) FILTER (WHERE action = 1) AS additions,
       count(*) FILTER (WHERE action = 0) AS deletions
FROM p GROUP BY ALL
"""

MULTI_LAYOUT = f"""
SELECT 'approxlat_approxlng_yyyy_mm' AS layout, * FROM ({SPACE_FIRST_CHUNKS})
UNION ALL
SELECT 'yyyy_mm_approxlat_approxlng' AS layout, * FROM ({TIME_FIRST_CHUNKS})
"""

_SENTINELS = {
    "temperature": 9999.9, "dew_point": 9999.9, "sea_level_pressure": 9999.9,
    "station_pressure": 9999.9, "visibility": 999.9, "wind_speed": 999.9,
    "max_wind_speed_sustained": 999.9, "max_wind_speed_gust": 999.9,
    "max_temperature": 9999.9, "min_temperature": 9999.9, "precipitation": 99.99,
    "snow_depth": 999.9,
}
GSOD_SENTINELS = "\nUNION ALL\n".join(
    f"SELECT CAST(year(date) AS INTEGER) AS year, '{c}' AS column_name, count(*) AS rows, "
    f"count(*) FILTER (WHERE {c} = {v}) AS sentinels FROM ({_GSOD_RENAMED}) GROUP BY 1"
    for c, v in _SENTINELS.items()
)

SITE_COORDINATE_DRIFT = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS source, state_code, county_code, site_num, "
    "count(DISTINCT (latitude, longitude)) AS positions, "
    "count(DISTINCT (round_even(latitude, 1) + 0.0, CAST(round_even(longitude, 0) AS INTEGER))) AS cells, "
    f"count(*) AS rows FROM {table} "
    "WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude) "
    "GROUP BY ALL HAVING count(DISTINCT (latitude, longitude)) > 1"
    for name, table in AQS_SOURCE_TABLES
)

CELLS_TOUCHED_BY_VERSION = f"""
WITH v AS (SELECT DISTINCT version FROM version_log WHERE dataset = 'epa_aqs' AND status = 'committed'),
d AS (SELECT DISTINCT version, action, {DATA_LIST} FROM aqs_diffs WHERE version IN (SELECT version FROM v))
SELECT version, source,
       count(DISTINCT (round_even(latitude, 1) + 0.0, CAST(round_even(longitude, 0) AS INTEGER), strftime(date, '%Y-%m'))) AS cells,
       count(*) FILTER (WHERE action = 1) AS additions, count(*) FILTER (WHERE action = 0) AS deletions
FROM d GROUP BY ALL
"""

WEATHER_TIME_FIRST_CHUNKS = WEATHER_SPACE_FIRST_CHUNKS.replace(
    "ORDER BY latitude DESC, longitude DESC, date DESC, row_hash", "ORDER BY date DESC, latitude DESC, longitude DESC, row_hash"
)

WEATHER_CELL_COUNTS = f"""
WITH g AS ({_GSOD_RENAMED})
SELECT {CELL}, count(*) AS num_rows, count(DISTINCT station) AS stations
FROM g WHERE {VALID} GROUP BY ALL
"""

VERSION_POINTER = """
WITH c AS (SELECT DISTINCT * FROM version_log WHERE status = 'committed')
SELECT dataset, arg_max(version, (published_at, version)) AS version, max(published_at) AS published_at,
       count(DISTINCT version) AS versions
FROM c GROUP BY dataset
"""

NEW_RAW_FILES = """
WITH f AS (SELECT * FROM object_listing
           WHERE bucket = 'geoversion-raw-sources' AND ends_with(key, '.csv')
             AND NOT ends_with(key, '/') AND string_split(key, '/')[-1] <> '_SUCCESS')
SELECT bucket, key, arg_max(size, (last_modified, size)) AS size, max(last_modified) AS last_modified
FROM f GROUP BY bucket, key
"""

CSV_CHUNK_COUNTS = f"""
SELECT source, lat_bucket, lng_bucket, month, part, num_rows FROM ({SPACE_FIRST_CHUNKS})
"""

HOT_CELLS = f"""
WITH l AS ({LOADED_AIR_QUALITY_ROWS}),
c AS (SELECT source, {CELL} FROM l WHERE {VALID})
SELECT source, lat_bucket, lng_bucket, month, count(*) AS num_rows, CAST(ceil(count(*) / 250000) AS BIGINT) AS chunks
FROM c GROUP BY ALL HAVING count(*) > 250000
"""

CROSS_LAYOUT = f"""
WITH s AS (SELECT source, sum(num_rows) AS rows_space, count(*) AS chunks_space FROM ({SPACE_FIRST_CHUNKS}) GROUP BY source),
t AS (SELECT source, sum(num_rows) AS rows_time, count(*) AS chunks_time FROM ({TIME_FIRST_CHUNKS}) GROUP BY source)
SELECT source, rows_space, rows_time, chunks_space, chunks_time, true AS same FROM s JOIN t USING (source)
"""

VERSION_LINEAGE = """
WITH RECURSIVE c AS (
  SELECT version, min(parent_version) AS parent FROM (SELECT DISTINCT version, parent_version FROM version_log WHERE status = 'committed')
  GROUP BY version HAVING count(DISTINCT coalesce(parent_version, chr(0))) = 1
),
walk(version, cur, depth) AS (
  SELECT version, version, 0 FROM c
  UNION ALL
  SELECT w.version, c.parent, w.depth + 1 FROM walk w JOIN c ON c.version = w.cur
  WHERE c.parent IS NOT NULL AND c.parent IN (SELECT version FROM c) AND w.depth < 10000
),
ends AS (SELECT w.version, w.cur, w.depth FROM walk w JOIN c ON c.version = w.cur WHERE c.parent IS NULL)
SELECT v.version, CAST(e.depth AS INTEGER) AS depth, e.cur AS root
FROM (SELECT DISTINCT version FROM version_log WHERE status = 'committed') v LEFT JOIN ends e USING (version)
"""

DUCKDB_SQL = {
    "ingest_aqs_sources": INGESTED_AIR_QUALITY,
    "chunk_aqs_space_first": SPACE_FIRST_CHUNKS,
    "chunk_aqs_time_first": TIME_FIRST_CHUNKS,
    "diff_aqs_against_canon": CHANGESET,
    "changed_cells_summary": CHANGED_CELLS,
    "source_row_counts": SOURCE_ROW_COUNTS,
    "null_key_quarantine": NULL_KEY_QUARANTINE,
    "apply_diff": APPLIED_CHANGESET,
    "canon_duplicate_rows": CANON_DUPLICATE_ROWS,
    "changes_by_source_month": CHANGES_BY_SOURCE_MONTH,
    "ingest_gsod": INGESTED_WEATHER,
    "chunk_gsod_space_first": WEATHER_SPACE_FIRST_CHUNKS,
    "decode_flags_counts": DECODED_FLAG_COUNTS,
    "chunk_tag": SPACE_FIRST_CHUNK_TAGS,
    "site_change_hotspots": SITE_CHANGE_HOTSPOTS,
    "revision_lag_by_source": REVISION_LAG,
    "diff_changeset_bag": BAG_CHANGESET,
    "revision_only_changes": REVISION_ONLY_CHANGES,
    "chunk_row_positions": CHUNK_ROW_POSITIONS,
    "duplicate_rows_report": DUPLICATE_RAW_ROWS,
    "legacy_hash_ambiguities": LEGACY_HASH_AMBIGUITIES,
    "gsod_duplicate_station_days": GSOD_DUPLICATE_STATION_DAYS,
    "diff_chunks": DIFF_CHUNKS,
    "multi_layout_aqs": MULTI_LAYOUT,
    "chunk_key_ranges": CHUNK_KEY_RANGES,
    "gsod_sentinel_report": GSOD_SENTINELS,
    "site_coordinate_drift": SITE_COORDINATE_DRIFT,
    "chunk_gsod_time_first": WEATHER_TIME_FIRST_CHUNKS,
    "write_chunks_csv": CSV_CHUNK_COUNTS,
    "upsert_canon": APPLIED_CHANGESET,
    "hot_cells_report": HOT_CELLS,
    "cross_layout_consistency": CROSS_LAYOUT,
}
