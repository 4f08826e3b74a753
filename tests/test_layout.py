"""Chunk positions and parts against a brute-force ordering."""

import random
from pathlib import Path

from pyspark.sql import functions as F

from tessera.operators.layout import chunk_summaries, laid_out, with_cells
from tessera.operators.ordering import numbered
from tessera.spec import space_first


def _rows(n_hot=300, seed=3):
    rnd = random.Random(seed)
    rows = []
    # One hot site with many rows per day, plus repeated identical rows.
    for i in range(n_hot):
        rows.append(("s1", 34.15, -86.5, f"2020-01-{1 + i % 3:02d}", f"h{i % 40:03d}"))
    rows += [("s1", 34.15, -86.5, "2020-01-01", "dup")] * 25
    for i in range(200):
        rows.append(("s2", round(rnd.uniform(-5, 5), 3), round(rnd.uniform(-5, 5), 3), f"2020-0{1 + i % 2}-1{i % 9}", f"r{i}"))
    rows += [("s2", None, 1.0, "2020-01-01", "nokey"), ("s2", float("nan"), 1.0, "2020-01-01", "nan")]
    return rows


def _frame(spark, rows):
    return spark.createDataFrame(rows, "source string, latitude double, longitude double, d string, row_hash string").select(
        "source", "latitude", "longitude", F.to_date("d").alias("date"), "row_hash"
    )


def _expected(rows, cap):
    import math
    from collections import defaultdict

    def lat_b(x):
        from decimal import ROUND_HALF_EVEN, Decimal

        return float(Decimal(repr(x)).quantize(Decimal("0.1"), ROUND_HALF_EVEN)) + 0.0

    def lng_b(x):
        from decimal import ROUND_HALF_EVEN, Decimal

        return int(Decimal(repr(x)).quantize(Decimal("1"), ROUND_HALF_EVEN))

    cells = defaultdict(list)
    for s, lat, lng, d, h in rows:
        if lat is None or lng is None or math.isnan(lat):
            continue
        cells[(s, lat_b(lat), lng_b(lng), d[:7])].append((lat, lng, d, h))
    out = {}
    for cell, items in cells.items():
        items.sort(key=lambda r: r[3])
        items.sort(key=lambda r: (r[0], r[1], r[2]), reverse=True)
        for pos, it in enumerate(items, 1):
            part = (pos - 1) // cap
            key = (*cell, part)
            n, first, _ = out.get(key, (0, it, it))
            out[key] = (n + 1, first, it)
    return out


def test_positions_match_brute_force_with_hot_cell(spark):
    rows = _rows()
    cap = 37
    lay = space_first(cap=cap)
    with laid_out(_frame(spark, rows), lay) as pos:
        got_rows = pos.select("source", "lat_bucket", "lng_bucket", "month", "position", "part").collect()
        summ = chunk_summaries(pos, lay).collect()
    # Positions are 1..n inside each cell, each exactly once.
    by_cell = {}
    for r in got_rows:
        by_cell.setdefault((r.source, r.lat_bucket, r.lng_bucket, r.month), []).append(r.position)
    for ps in by_cell.values():
        assert sorted(ps) == list(range(1, len(ps) + 1))
    exp = _expected(rows, cap)
    got = {
        (r.source, r.lat_bucket, r.lng_bucket, r.month, r.part): (
            r.num_rows,
            (r.first_label.latitude, r.first_label.longitude, str(r.first_label.date)),
            (r.last_label.latitude, r.last_label.longitude, str(r.last_label.date)),
        )
        for r in summ
    }
    assert set(got) == set(exp)
    for k, (n, first, last) in exp.items():
        assert got[k][0] == n <= cap
        assert got[k][1] == first[:3] and got[k][2] == last[:3]


def test_positions_do_not_depend_on_partition_count(spark):
    rows = _rows(seed=5)
    lay = space_first(cap=50)
    results = []
    for n in ("2", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        with laid_out(_frame(spark, rows), lay) as pos:
            results.append(sorted(tuple(r) for r in chunk_summaries(pos, lay).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert results[0] == results[1]


def test_null_keys_dropped_and_null_values_kept(spark):
    from tessera.operators.layout import invalid_rows, valid_rows

    df = spark.createDataFrame(
        [(1.0, 2.0, "2020-01-01", None), (None, 2.0, "2020-01-01", "x"), (float("nan"), 2.0, "2020-01-01", "y"), (1.0, 2.0, None, "z")],
        "latitude double, longitude double, d string, note string",
    ).select("latitude", "longitude", F.to_date("d").alias("date"), "note")
    lay = space_first()
    kept = valid_rows(df, lay).collect()
    assert len(kept) == 1 and kept[0]["note"] is None
    assert invalid_rows(df, lay).count() == 3


def test_five_rows_at_cap_two_make_chunks_of_two_two_one(spark):
    rows = [("s", 10.0, 20.0, f"2020-03-0{i}", f"h{i}") for i in range(1, 6)]
    lay = space_first(cap=2)
    with laid_out(_frame(spark, rows), lay) as pos:
        got = sorted((r["part"], r["num_rows"]) for r in chunk_summaries(pos, lay).collect())
    assert got == [(0, 2), (1, 2), (2, 1)]


def test_one_row_chunk_has_equal_labels(spark):
    lay = space_first(cap=1)
    with laid_out(_frame(spark, [("s", 1.0, 2.0, "2021-05-05", "h")]), lay) as pos:
        (c,) = chunk_summaries(pos, lay).collect()
    assert c["num_rows"] == 1 and c["first_label"] == c["last_label"]


def test_small_and_large_groups_get_the_same_positions(spark):
    cells = with_cells(_frame(spark, _rows(seed=9)), space_first()).select("source", "month", "date", "row_hash")
    found = []
    for limit, partitions in ((1_000, "4"), (10, "4"), (10, "7")):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        with numbered(cells, ["source", "month"], [F.col("date").desc(), F.col("row_hash").asc()], group_rows=limit) as rows:
            found.append(sorted(map(tuple, rows.collect()), key=str))
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert len(found[0]) == 527
    assert found[0] == found[1] == found[2]


def test_many_rows_are_dealt_to_more_tasks_than_usual(spark):
    cells = with_cells(_frame(spark, _rows(seed=9)), space_first()).select("source", "lat_bucket", "month", "date", "row_hash")
    found = []
    for task_rows in (1_000, 20):
        with numbered(cells, ["source", "lat_bucket", "month"], [F.col("date").desc(), F.col("row_hash").asc()], task_rows=task_rows) as rows:
            assert rows.columns == [*cells.columns, "position"]
            found.append([tuple(r) for r in rows.withColumn("task", F.spark_partition_id()).collect()])
    few, many = (sorted(str(r[:-1]) for r in rows) for rows in found)  # as text: NaN equals itself
    assert few == many
    assert len({r[-1] for r in found[0]}) <= 4 < len({r[-1] for r in found[1]})
