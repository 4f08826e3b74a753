"""Layouts by place, column profiles, added codes and the nearest weather, against plain Python.

The tables are small ones of the data folder with odd rows made up here.
"""

import math
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from tessera.plans import layout_jobs, nearest_weather, profiles
from tessera.plans.loading import load_aqs, load_canon
from tessera.session import read_table, table_path
from tessera.spec import EPA_AQS

NAN = float("nan")


@pytest.fixture(scope="module")
def root(spark, small_root, tmp_path_factory):
    """The small tables with repeated rows, missing keys and values, and texts that hold separators."""
    path = str(tmp_path_factory.mktemp("odd"))
    for i, spec in enumerate(EPA_AQS.sources):
        raw = read_table(spark, small_root, spec.table).orderBy("date_local", "site_num", "latitude", "poc").limit(150)
        first = raw.limit(4)
        odd = [
            first,
            first.withColumn("latitude", F.lit(None).cast("double")),
            first.withColumn("county_name", F.lit("a|county_name:b")).withColumn("state_name", F.lit("")),
            first.withColumn("county_name", F.lit(None).cast("string")).withColumn("first_max_value", F.lit(NAN)),
            first.withColumn("county_code", F.lit("999")).withColumn("arithmetic_mean", F.lit(-0.0)),
        ]
        for o in odd[: 3 + i]:
            raw = raw.unionByName(o)
        raw.write.parquet(table_path(path, spec.table))
    canon = load_canon(spark, small_root).orderBy("date", "site_num", "latitude", "source").limit(500)
    canon = canon.union(canon.limit(3)).union(canon.limit(2).withColumn("longitude", F.lit(NAN)))
    canon.write.parquet(table_path(path, "aqs_canon"))
    read_table(spark, small_root, "gsod_canon").write.parquet(table_path(path, "gsod_canon"))
    return path


def test_any_columns_can_be_layout_keys(spark, root):
    for keys in (("state_name", "county_name", "site_num", "date"), ("latitude", "aqi")):
        cells = defaultdict(list)
        for r in load_aqs(spark, root).collect():
            if all(r[k] is not None and r[k] == r[k] for k in keys):
                cells[r["source"], *[r[k] if k != "date" else f"{r[k]:%Y}" for k in keys]].append(r)
        expected = Counter()
        for cell, rows in cells.items():
            rows.sort(key=lambda r: r["row_hash"])
            if "date" in keys:
                rows.sort(key=lambda r: r["date"], reverse=True)
            for part in range(0, len(rows), 7):
                held = rows[part : part + 7]
                expected[(*cell, part // 7, len(held), held[0]["date"], held[-1]["date"])] += 1
        assert Counter(map(tuple, layout_jobs.chunk_aqs_by_place(spark, root, keys, cap=7).collect())) == expected


def written(value):
    if value is None or isinstance(value, str):
        return value
    return f"{value + 0.0:.6f}" if isinstance(value, float) else str(value)


def apart(a, b):
    (p, q), (r, s) = (tuple(map(math.radians, x)) for x in (a, b))
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(h))


def test_nearest_weather(spark, root, tmp_path, monkeypatch):
    monkeypatch.setattr(nearest_weather, "BLOCK", 50)
    day = load_canon(spark, root).agg(F.min("date")).first()[0]
    made_up = [
        ("b", day, 40.0, -100.0, 1.0, 99.99), ("b", day, 40.0, -100.0, 1.0, 0.5), ("b", day, 40.0, -100.0, 4.0, 0.5),
        ("a", day, 40.0, -100.0, 9999.9, None), ("c", day, NAN, -100.0, 7.0, 7.0), ("d", date(1990, 1, 1), 0.0, 0.0, 1.0, 1.0),
        ("é", day, -40.0, 179.9, NAN, 2.0), ("b", day, 30.0, -80.0, 1.0, 0.5),
    ]
    schema = "station string, date date, latitude double, longitude double, temperature double, precipitation double"
    real = read_table(spark, root, "gsod_canon").select("station", "date", "latitude", "longitude", "temperature", "precipitation")
    weather = real.where(F.dayofmonth("date") < 20).union(spark.createDataFrame(made_up, schema))
    weather.write.parquet(table_path(str(tmp_path), "gsod_canon"))
    canon = load_canon(spark, root)
    far = canon.where(F.col("date") == day).limit(1).withColumn("latitude", F.lit(-39.0)).withColumn("longitude", F.lit(-179.0))
    canon.union(far).write.parquet(table_path(str(tmp_path), "aqs_canon"))
    days = defaultdict(list)
    for r in weather.collect():
        if r.latitude == r.latitude and r.longitude == r.longitude:
            days[r.date].append(r)
    got = nearest_weather.join_nearest_weather(spark, str(tmp_path)).collect()
    places = {(r.latitude, r.longitude, r.date) for r in canon.union(far).collect() if r.longitude == r.longitude and r.latitude == r.latitude}
    assert Counter(tuple(r)[:3] for r in got) == Counter(places)
    for r in got:
        near = min(((apart(r[:2], (s.latitude, s.longitude)), s.station) for s in days[r.date]), default=(None, None))
        assert r.station == near[1] and (near[0] is None) == (r.distance_km is None)
        assert near[0] is None or abs(r.distance_km - near[0]) < 1e-6
        for c, sentinel in nearest_weather.SENTINELS.items():
            seen = {s[c] for s in days[r.date] if s.station == r.station} - {None, sentinel}
            seen = [v for v in seen if v == v]
            assert r[c] is None if not seen else abs(r[c] - sum(seen) / len(seen)) < 1e-9
    assert {r.station for r in got} >= {None, "a", "é"}
