"""The weather measured nearest to each place and day of the air-quality data.

Places and stations meet by day. A day holds no more stations than there are on
Earth, however long the history grows, so one day fits a task; places are
compared with them in blocks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.loading import load_canon
from tessera.session import read_table

EARTH_RADIUS_KM = 6371.0
# Distances held at once by a task.
BLOCK = 2_000_000
# What stands for a missing value in the weather data.
SENTINELS = {"temperature": 9999.9, "precipitation": 99.99}


def _on_sphere(places: pd.DataFrame) -> np.ndarray:
    lat, lng = (np.radians(places[c].to_numpy(float)) for c in ("latitude", "longitude"))
    return np.stack([np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)])


def nearest_of_day(places: pd.DataFrame, stations: pd.DataFrame) -> pd.DataFrame:
    """Each place with the nearest station; of equally near ones, the first by code point."""
    out = places[["latitude", "longitude", "date"]].assign(station=None, distance_km=np.nan)
    if stations.empty or places.empty:
        return out
    stations = stations.sort_values("station", kind="stable")
    here, there = _on_sphere(places), _on_sphere(stations)
    best = np.empty(len(places), np.int64)
    step = max(1, BLOCK // len(stations))
    for i in range(0, len(places), step):
        # The straight line through the Earth grows with the way around it.
        apart = sum((a[i : i + step, None] - b[None, :]) ** 2 for a, b in zip(here, there, strict=True))
        best[i : i + step] = apart.argmin(1)
    lat, lng = (np.radians(places[c].to_numpy(float)) for c in ("latitude", "longitude"))
    to_lat, to_lng = (np.radians(stations[c].to_numpy(float)[best]) for c in ("latitude", "longitude"))
    h = np.sin((to_lat - lat) / 2) ** 2 + np.cos(lat) * np.cos(to_lat) * np.sin((to_lng - lng) / 2) ** 2
    return out.assign(
        station=stations["station"].to_numpy()[best],
        distance_km=2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.clip(h, 0, 1))),
    )


def _located(rows: DataFrame) -> DataFrame:
    return rows.where("not isnan(latitude) and not isnan(longitude) and date is not null")


def _measured(name: str) -> Column:
    c = F.col(name)
    return F.when(~F.isnan(c) & (c != SENTINELS[name]), c).alias(name)


def join_nearest_weather(spark: SparkSession, root: str) -> DataFrame:
    """Every place and day of the air-quality canon with the nearest station's weather.

    A station's values of a day are the means of its distinct ones. On days
    without any station the weather is null.
    """
    places = _located(load_canon(spark, root)).select("latitude", "longitude", "date").distinct()
    weather = _located(read_table(spark, root, "gsod_canon")).where("station is not null")
    stations = weather.select("date", "station", "latitude", "longitude").distinct()
    nearest = places.groupBy("date").cogroup(stations.groupBy("date")).applyInPandas(
        nearest_of_day, "latitude double, longitude double, date date, station string, distance_km double"
    )
    values = weather.select("date", "station", *map(_measured, SENTINELS)).groupBy("date", "station").agg(
        *[F.expr(f"avg(distinct {c})").alias(c) for c in SENTINELS]
    )
    distance = F.when(F.col("station").isNotNull(), F.col("distance_km")).alias("distance_km")
    return nearest.join(values, ["date", "station"], "left").select(
        "latitude", "longitude", "date", "station", distance, *SENTINELS
    )
