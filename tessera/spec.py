"""Dataset specifications.

A dataset is a named group of sources. A source has a raw schema, a map from
raw to output column names, an optional table transform and one or more
layouts. A layout lists its raw keys in order, each with a bucket function
that maps the key to a cell key column, a sort direction and a chunk cap.

Specs are plain frozen dataclasses passed as arguments; there is no spec
file parser. Sources that share a definition (the four air-quality
pollutants) are built from one definition with :meth:`SourceSpec.sharing`.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import types as T

from tessera.functions.flags import WEATHER_FLAGS, decode_flags
from tessera.functions.keys import as_is, bucket_day, bucket_latitude, bucket_longitude, bucket_year, bucket_year_month

DEFAULT_CHUNK_CAP = 250_000


@dataclass(frozen=True)
class LayoutKey:
    """One raw key of a layout and the cell column its bucket function makes.

    A key without a cell column only orders the rows inside a cell.
    """

    column: str
    cell_column: str = ""
    bucket: Callable[[Column], Column] | None = None
    tag_name: str = ""

    @property
    def label(self) -> str:
        return self.tag_name or self.column


@dataclass(frozen=True)
class Layout:
    name: str
    keys: tuple[LayoutKey, ...]
    descending: bool = True
    max_chunk_length: int = DEFAULT_CHUNK_CAP
    # What the manifest tells of a chunk's first and last row.
    label_columns: tuple[str, ...] = ("latitude", "longitude", "date")

    @property
    def key_columns(self) -> list[str]:
        return [k.column for k in self.keys]

    @property
    def cell_columns(self) -> list[str]:
        return [k.cell_column for k in self.bucketed]

    @property
    def bucketed(self) -> list[LayoutKey]:
        return [k for k in self.keys if k.cell_column]

    def with_cap(self, cap: int) -> "Layout":
        if cap < 1:
            raise ValueError("chunk cap must be at least 1")
        return replace(self, max_chunk_length=int(cap))


@dataclass(frozen=True)
class SourceSpec:
    name: str
    raw_schema: T.StructType
    columns: Mapping[str, str]
    layouts: tuple[Layout, ...]
    transform: Callable[[DataFrame], DataFrame] | None = None
    table: str = ""

    def sharing(self, name: str, table: str) -> "SourceSpec":
        """Another source with this definition, under its own name and table."""
        return replace(self, name=name, table=table)

    @property
    def output_columns(self) -> list[str]:
        return list(self.columns.values())

    def layout(self, name: str) -> Layout:
        for lay in self.layouts:
            if lay.name == name:
                return lay
        raise KeyError(f"source {self.name!r} has no layout {name!r}")


@dataclass(frozen=True)
class DatasetSpec:
    name: str
    sources: tuple[SourceSpec, ...] = field(default_factory=tuple)

    def source(self, name: str) -> SourceSpec:
        for s in self.sources:
            if s.name == name:
                return s
        raise KeyError(f"dataset {self.name!r} has no source {name!r}")


def _geo_keys(date_column: str) -> dict[str, LayoutKey]:
    return {
        "latitude": LayoutKey("latitude", "lat_bucket", bucket_latitude),
        "longitude": LayoutKey("longitude", "lng_bucket", bucket_longitude),
        "date": LayoutKey(date_column, "month", bucket_year_month, "date"),
    }


def space_first(date_column: str = "date", cap: int = DEFAULT_CHUNK_CAP) -> Layout:
    k = _geo_keys(date_column)
    return Layout(
        "approxlat_approxlng_yyyy_mm", (k["latitude"], k["longitude"], k["date"]), True, cap
    )


def time_first(date_column: str = "date", cap: int = DEFAULT_CHUNK_CAP) -> Layout:
    k = _geo_keys(date_column)
    return Layout(
        "yyyy_mm_approxlat_approxlng", (k["date"], k["latitude"], k["longitude"]), True, cap
    )


def by_day(date_column: str = "date", cap: int = DEFAULT_CHUNK_CAP) -> Layout:
    """One cell per day, rows ascending by place, for readers of single days."""
    day = LayoutKey(date_column, "day", bucket_day, "date")
    return Layout("yyyy_mm_dd", (day, LayoutKey("latitude"), LayoutKey("longitude")), False, cap)


def by_columns(columns: Sequence[str], date_column: str = "date", cap: int = DEFAULT_CHUNK_CAP) -> Layout:
    """One cell per year and value of any other columns, latest rows first."""
    keys = tuple(LayoutKey(c, "year", bucket_year) if c == date_column else LayoutKey(c, c, as_is) for c in columns)
    name = "_".join("yyyy" if c == date_column else c for c in columns)
    return Layout(name, keys, True, cap, tuple(dict.fromkeys([*columns, date_column])))


# Raw daily air-quality summary, one table per pollutant, in delivery order.
AQS_RAW_SCHEMA = T.StructType(
    [
        T.StructField("state_code", T.StringType()),
        T.StructField("county_code", T.StringType()),
        T.StructField("site_num", T.StringType()),
        T.StructField("parameter_code", T.IntegerType()),
        T.StructField("poc", T.IntegerType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("datum", T.StringType()),
        T.StructField("parameter_name", T.StringType()),
        T.StructField("sample_duration", T.StringType()),
        T.StructField("pollutant_standard", T.StringType()),
        T.StructField("date_local", T.DateType()),
        T.StructField("units_of_measure", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("observation_count", T.IntegerType()),
        T.StructField("observation_percent", T.DoubleType()),
        T.StructField("arithmetic_mean", T.DoubleType()),
        T.StructField("first_max_value", T.DoubleType()),
        T.StructField("first_max_hour", T.IntegerType()),
        T.StructField("aqi", T.IntegerType()),
        T.StructField("method_code", T.StringType()),
        T.StructField("method_name", T.StringType()),
        T.StructField("local_site_name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("state_name", T.StringType()),
        T.StructField("county_name", T.StringType()),
        T.StructField("city_name", T.StringType()),
        T.StructField("cbsa_name", T.StringType()),
        T.StructField("date_of_last_change", T.DateType()),
    ]
)

# Spec column map of the air-quality sources: raw name -> output name, in the
# output (canon) order.
AQS_COLUMNS = {
    "date_local": "date",
    "latitude": "latitude",
    "longitude": "longitude",
    "datum": "datum",
    "aqi": "aqi",
    "parameter_name": "parameter_name",
    "arithmetic_mean": "mean_value",
    "first_max_value": "max_value",
    "first_max_hour": "max_hour",
    "units_of_measure": "units_of_measure",
    "event_type": "event_type",
    "observation_count": "observation_count",
    "observation_percent": "observation_percent",
    "sample_duration": "sample_duration",
    "pollutant_standard": "pollutant_standard",
    "method_code": "method_code",
    "method_name": "method_name",
    "site_num": "site_num",
    "local_site_name": "local_site_name",
    "address": "address",
    "state_name": "state_name",
    "county_name": "county_name",
    "city_name": "city_name",
    "cbsa_name": "cbsa_name",
    "date_of_last_change": "date_last_changed",
}

# Header of the publisher's CSV files for each raw air-quality column.
AQS_CSV_HEADERS = {
    "state_code": "State Code",
    "county_code": "County Code",
    "site_num": "Site Num",
    "parameter_code": "Parameter Code",
    "poc": "POC",
    "latitude": "Latitude",
    "longitude": "Longitude",
    "datum": "Datum",
    "parameter_name": "Parameter Name",
    "sample_duration": "Sample Duration",
    "pollutant_standard": "Pollutant Standard",
    "date_local": "Date Local",
    "units_of_measure": "Units of Measure",
    "event_type": "Event Type",
    "observation_count": "Observation Count",
    "observation_percent": "Observation Percent",
    "arithmetic_mean": "Arithmetic Mean",
    "first_max_value": "1st Max Value",
    "first_max_hour": "1st Max Hour",
    "aqi": "AQI",
    "method_code": "Method Code",
    "method_name": "Method Name",
    "local_site_name": "Local Site Name",
    "address": "Address",
    "state_name": "State Name",
    "county_name": "County Name",
    "city_name": "City Name",
    "cbsa_name": "CBSA Name",
    "date_of_last_change": "Date of Last Change",
}

# Source name and raw table of each pollutant, all sharing one definition.
AQS_SOURCE_TABLES = (
    ("ozone_daily_summary", "ozone_daily"),
    ("so2_daily_summary", "so2_daily"),
    ("co_daily_summary", "co_daily"),
    ("no2_daily_summary", "no2_daily"),
)

_OZONE = SourceSpec(
    name="ozone_daily_summary",
    raw_schema=AQS_RAW_SCHEMA,
    columns=AQS_COLUMNS,
    layouts=(space_first(), time_first()),
    table="ozone_daily",
)

EPA_AQS = DatasetSpec(
    "epa_aqs", tuple(_OZONE.sharing(name, table) for name, table in AQS_SOURCE_TABLES)
)

# Output columns of a loaded air-quality row: source, then the spec columns.
AQS_DATA_COLUMNS = ["source", *AQS_COLUMNS.values()]

# Raw global summary of the day (weather), as delivered.
GSOD_RAW_SCHEMA = T.StructType(
    [
        T.StructField("STATION", T.StringType()),
        T.StructField("DATE", T.DateType()),
        T.StructField("LATITUDE", T.DoubleType()),
        T.StructField("LONGITUDE", T.DoubleType()),
        T.StructField("ELEVATION", T.DoubleType()),
        T.StructField("NAME", T.StringType()),
        T.StructField("TEMP", T.DoubleType()),
        T.StructField("TEMP_ATTRIBUTES", T.IntegerType()),
        T.StructField("DEWP", T.DoubleType()),
        T.StructField("DEWP_ATTRIBUTES", T.IntegerType()),
        T.StructField("SLP", T.DoubleType()),
        T.StructField("STP", T.DoubleType()),
        T.StructField("VISIB", T.DoubleType()),
        T.StructField("WDSP", T.DoubleType()),
        T.StructField("MXSPD", T.DoubleType()),
        T.StructField("GUST", T.DoubleType()),
        T.StructField("MAX", T.DoubleType()),
        T.StructField("MAX_ATTRIBUTES", T.StringType()),
        T.StructField("MIN", T.DoubleType()),
        T.StructField("MIN_ATTRIBUTES", T.StringType()),
        T.StructField("PRCP", T.DoubleType()),
        T.StructField("PRCP_ATTRIBUTES", T.StringType()),
        T.StructField("SNDP", T.DoubleType()),
        T.StructField("FRSHTT", T.StringType()),
    ]
)

# Spec column map of the weather source: raw name -> output name.
GSOD_COLUMNS = {
    "STATION": "station",
    "DATE": "date",
    "LATITUDE": "latitude",
    "LONGITUDE": "longitude",
    "ELEVATION": "elevation",
    "NAME": "name",
    "TEMP": "temperature",
    "MAX": "max_temperature",
    "MIN": "min_temperature",
    "DEWP": "dew_point",
    "SLP": "sea_level_pressure",
    "STP": "station_pressure",
    "VISIB": "visibility",
    "WDSP": "wind_speed",
    "MXSPD": "max_wind_speed_sustained",
    "GUST": "max_wind_speed_gust",
    "PRCP": "precipitation",
    "SNDP": "snow_depth",
    "FRSHTT": "frshtt",
}


def gsod_transform(df: DataFrame) -> DataFrame:
    """Expand the weather-event code into its six flags."""
    return decode_flags(df, {"frshtt": WEATHER_FLAGS})


GSOD = SourceSpec(
    name="global_summary_of_day",
    raw_schema=GSOD_RAW_SCHEMA,
    columns=GSOD_COLUMNS,
    layouts=(space_first(), time_first()),
    transform=gsod_transform,
    table="gsod_daily",
)

NOAA = DatasetSpec("noaa", (GSOD,))

GSOD_DATA_COLUMNS = [*GSOD_COLUMNS.values(), *WEATHER_FLAGS]
