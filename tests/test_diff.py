from tessera.operators.diff import apply_changeset, bag_changeset, changeset, duplicate_counts, possible_repeats, replicate_rows

COLS = ["k", "v"]


def _df(spark, rows):
    return spark.createDataFrame(rows, "k int, v double")


def test_edit_is_one_deletion_and_one_addition(spark):
    old = _df(spark, [(1, 1.0), (2, 2.0)])
    new = _df(spark, [(1, 1.0), (2, 2.5)])
    got = sorted(tuple(r) for r in changeset(new, old, COLS).collect())
    assert got == [(2, 2.0, 0), (2, 2.5, 1)]


def test_nulls_and_nan_compare_equal(spark):
    old = _df(spark, [(1, None), (3, float("nan"))])
    new = _df(spark, [(1, None), (1, None), (3, float("nan"))])
    assert changeset(new, old, COLS).count() == 0
    bag = [tuple(r) for r in bag_changeset(new, old, COLS).collect()]
    assert bag == [(1, None, 1)]


def test_diff_of_itself_is_empty_and_apply_round_trips(spark):
    a = _df(spark, [(1, 1.0), (1, 1.0), (2, None), (4, 4.0)])
    b = _df(spark, [(1, 1.0), (2, None), (5, 5.0), (5, 5.0)])
    assert changeset(a, a, COLS).count() == 0
    rebuilt = apply_changeset(a, changeset(b, a, COLS), COLS)
    assert sorted(map(tuple, rebuilt.collect()), key=str) == sorted(map(tuple, b.distinct().collect()), key=str)


def test_replicate_rows_emits_exact_copies_in_batches(spark):
    df = spark.createDataFrame([("a", 25), ("b", 1), ("c", 10)], "x string, n int")
    got = replicate_rows(df, "n", batch=4).groupBy("x").count().collect()
    assert {r["x"]: r["count"] for r in got} == {"a": 25, "b": 1, "c": 10}


def test_only_repeated_rows_are_compared_in_full(spark, tmp_path):
    nan = float("nan")
    once = [(k, float(k)) for k in range(100)] + [(None, 1.0), (1, None)]
    repeated = [(200, None), (200, None), (None, None), (None, None), (7, nan), (7, nan), (8, 0.0), (8, -0.0), (8, 0.0)]
    kept = possible_repeats(_df(spark, once + repeated), COLS, str(tmp_path / "hashes"))
    assert kept.count() == len(repeated)
    copies = duplicate_counts(kept, COLS).collect()
    assert sorted(str(tuple(r)) for r in copies) == ["(200, None, 2)", "(7, nan, 2)", "(8, 0.0, 3)", "(None, None, 2)"]


def test_schema_drift_stops_the_diff(spark):
    import pytest

    from tessera.plans.diff_jobs import SchemaDriftError, check_schemas, schema_comparison

    load = spark.createDataFrame([(1, 2.0, "a")], "k int, v double, s string")
    canon = spark.createDataFrame([(1, "2.0", "a")], "k int, v string, s string")
    rows = {r["column_name"]: r for r in schema_comparison(load, canon).collect()}
    assert rows["v"]["load_type"] == "double" and rows["v"]["canon_type"] == "string"
    assert not rows["v"]["match"] and rows["k"]["match"]
    with pytest.raises(SchemaDriftError):
        check_schemas(load, canon)
    check_schemas(load, load)
