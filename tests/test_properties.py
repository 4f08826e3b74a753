"""Property tests: fingerprints separate distinct rows; flags decode like a plain decoder."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.functions.flags import WEATHER_FLAGS, decode_flags
from tessera.functions.text import row_hash

# Short texts drawn from a tiny alphabet that includes the encoding's own
# separators, so near-collisions are frequent.
texts = st.one_of(st.none(), st.text(alphabet="1:~a ", max_size=4))
rows = st.lists(st.tuples(texts, texts, texts), min_size=2, max_size=30)


@settings(max_examples=15, deadline=None)
@given(rows)
def test_row_hash_is_injective_on_text_rows(spark, data):
    df = spark.createDataFrame(data, "a string, b string, c string")
    got = df.select("a", "b", "c", row_hash(df, ["a", "b", "c"]).alias("h")).collect()
    by_hash = {}
    for r in got:
        by_hash.setdefault(r["h"], set()).add((r["a"], r["b"], r["c"]))
    assert all(len(v) == 1 for v in by_hash.values())


def _plain_decode(code):
    if code is None:
        return (None,) * 6
    t = code.strip(" ")
    if not (1 <= len(t) <= 6) or not all(ch in "0123456789" for ch in t):
        return (None,) * 6
    return tuple(ch != "0" for ch in t.rjust(6, "0"))


codes = st.one_of(st.none(), st.text(alphabet="0123456789 O", max_size=8))


@settings(max_examples=15, deadline=None)
@given(st.lists(codes, min_size=1, max_size=30))
def test_flags_match_a_plain_decoder(spark, data):
    df = spark.createDataFrame([(c,) for c in data], "code string")
    out = decode_flags(df, {"code": WEATHER_FLAGS}).collect()
    for r in out:
        assert tuple(r[f] for f in WEATHER_FLAGS) == _plain_decode(r["code"])


def test_value_text_of_doubles(spark):
    from tessera.functions.text import value_text
    from pyspark.sql import types as T

    vals = [0.1, -0.0, 1e7, -12.345678, 123456789.123456, float("nan"), None, 2.0000005]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r[0] for r in df.select(value_text(F.col("x"), T.DoubleType())).collect()]
    assert got[:7] == ["0.100000", "0.000000", "10000000.000000", "-12.345678", "123456789.123456", "NaN", None]
    assert got[7] in ("2.000000", "2.000001")
