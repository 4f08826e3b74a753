import pytest
from pyspark.sql import functions as F

from tessera.functions import (
    bucket_latitude,
    bucket_longitude,
    clean_name,
    decode_flags,
    legacy_hash,
    row_hash,
    sanitized_names,
)
from tessera.functions.flags import WEATHER_FLAGS


def test_bucket_latitude_ties_and_negative_zero(spark):
    df = spark.createDataFrame([(0.25,), (34.15,), (-0.04,), (0.15,)], "x double")
    got = [r[0] for r in df.select(bucket_latitude(F.col("x"))).collect()]
    assert got == [0.2, 34.2, 0.0, 0.2]
    assert str(got[2]) == "0.0"


def test_bucket_longitude_half_even(spark):
    df = spark.createDataFrame([(2.5,), (-86.5,), (-87.5,), (10.49,)], "x double")
    assert [r[0] for r in df.select(bucket_longitude(F.col("x"))).collect()] == [2, -86, -88, 10]


def test_decode_flags_pads_and_rejects(spark):
    rows = [("010000",), ("10000",), ("0",), (None,), ("1234567",), (" 010000",), ("01000O",), ("",)]
    df = decode_flags(spark.createDataFrame(rows, "code string"), {"code": WEATHER_FLAGS})
    got = {r["code"]: tuple(r[f] for f in WEATHER_FLAGS) for r in df.collect()}
    rain_only = (False, True, False, False, False, False)
    assert got["010000"] == rain_only
    assert got["10000"] == rain_only
    assert got[" 010000"] == rain_only
    assert got["0"] == (False,) * 6
    for bad in (None, "1234567", "01000O", ""):
        assert got[bad] == (None,) * 6


def test_clean_names_and_collisions():
    assert clean_name("1st Max (Value)") == "1st_max_value"
    assert clean_name("a;b{c}=d,e") == "abcde"
    with pytest.raises(ValueError):
        sanitized_names(["A B", "a_b"])


def test_row_hash_separates_values_and_nulls(spark):
    df = spark.createDataFrame(
        [("1", "23"), ("12", "3"), ("a", None), (None, "a")], "a string, b string"
    )
    h = [r[0] for r in df.select(row_hash(df, ["a", "b"])).collect()]
    assert len(set(h)) == 4
    legacy = [r[0] for r in df.select(legacy_hash(df, ["a", "b"])).collect()]
    assert legacy[0] == legacy[1] and legacy[2] == legacy[3]


def test_row_hash_text_forms(spark):
    import hashlib

    df = spark.createDataFrame(
        [(34.15, -0.0, float("nan"), 7, True, "é x")],
        "d double, z double, n double, i int, b boolean, s string",
    ).withColumn("dt", F.to_date(F.lit("2020-01-05")))
    cols = ["d", "z", "n", "i", "b", "s", "dt"]
    got = df.select(row_hash(df, cols)).first()[0]
    text = "9:34.150000" "8:0.000000" "3:NaN" "1:7" "4:true" "3:é x" "10:2020-01-05"
    assert got == hashlib.sha1(text.encode("utf-8")).hexdigest()
