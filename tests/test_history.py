"""Replayed versions, row histories, edits and merges against plain Python sets."""

import math
from collections import Counter, defaultdict

import pytest

from tessera.plans import diff_jobs, layout_jobs
from tessera.plans.loading import load_canon
from tessera.session import read_table
from tessera.spec import AQS_DATA_COLUMNS as DATA


def plain(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


def rows_of(df):
    return [plain(r) for r in df.collect()]


@pytest.fixture(scope="module")
def versions(spark, small_root):
    """Each committed version's distinct rows, undoing one changeset after another."""
    log = read_table(spark, small_root, "version_log").where("dataset = 'epa_aqs' and status = 'committed'")
    order = [r[0] for r in sorted(set(map(tuple, log.select("version", "published_at").collect())), key=lambda r: (r[1], r[0]))]
    diffs = defaultdict(lambda: (set(), set()))
    for r in read_table(spark, small_root, "aqs_diffs").select("version", "action", *DATA).collect():
        diffs[r[0]][r[1]].add(plain(r[2:]))
    held = set(rows_of(load_canon(spark, small_root)))
    found = {}
    for v in reversed(order):
        found[v] = held
        deleted, added = diffs[v]
        held = (held - added) | deleted
    return {v: found[v] for v in order}


def test_edited_values_pair_one_deletion_with_one_addition(spark, small_root):
    key = [DATA.index(c) for c in diff_jobs.READING]
    sides = defaultdict(lambda: ([], []))
    for *row, action in rows_of(diff_jobs.aqs_changeset(spark, small_root)):
        sides[tuple(row[i] for i in key)][action].append(row)
    expected = {
        (*reading, c)
        for reading, (old, new) in sides.items()
        if len(old) == len(new) == 1
        for i, c in enumerate(DATA)
        if old[0][i] != new[0][i]
    }
    got = rows_of(diff_jobs.edited_values(spark, small_root))
    assert expected and Counter(r[:-2] for r in got) == Counter(expected)
    assert all(old != new for *_, old, new in got)


def test_merge_reports_every_chunk(spark, small_root):
    cells = {tuple(r)[:4] for r in diff_jobs.changed_cells_summary(spark, small_root).collect()}
    got = diff_jobs.upsert_canon_rewritten_chunks(spark, small_root, cap=5).collect()
    assert len({tuple(r)[:5] for r in got}) == len(got)
    for r in got:
        assert (r["outcome"] == "kept") == (tuple(r)[:4] not in cells)
        assert r["outcome"] != "kept" or r["old_rows"] == r["new_rows"]
        assert (r["old_rows"] is None, r["new_rows"] is None) == (r["outcome"] == "added", r["outcome"] == "removed")
    canon = load_canon(spark, small_root).where("not isnan(latitude) and not isnan(longitude)")
    assert sum(r["old_rows"] or 0 for r in got) == canon.count()


def test_canon_by_day_ascends(spark, small_root):
    got = layout_jobs.chunk_canon_by_day(spark, small_root, cap=3).collect()
    days = defaultdict(list)
    for r in load_canon(spark, small_root).where("not isnan(latitude) and not isnan(longitude)").collect():
        days[r["source"], r["date"]].append((r["latitude"], r["longitude"], r["date"]))
    expected = {}
    for (source, day), places in days.items():
        places.sort()
        for i in range(0, len(places), 3):
            own = places[i : i + 3]
            expected[source, day, i // 3] = (len(own), own[0], own[-1])
    assert {tuple(r)[:3]: (r[3], tuple(r[4]), tuple(r[5])) for r in got} == expected


def test_weather_manifest_lists_files_with_tags(spark, small_root):
    import hashlib

    got = layout_jobs.chunk_gsod_manifest(spark, small_root).collect()
    direct = {tuple(r) for r in layout_jobs.chunk_gsod_space_first(spark, small_root).collect()}
    assert len({r["filename"] for r in got}) == len(got)
    assert {(*tuple(r)[:4], *tuple(r)[6:]) for r in got} == direct
    for r in got:
        name = "noaa.global_summary_of_day.approxlat_approxlng_yyyy_mm" + (
            f"latitude:{r['lat_bucket']:.1f}|longitude:{r['lng_bucket']}|date:{r['month']}"
        )
        name += f"|part:{r['part']}" if r["part"] else ""
        assert r["tag"] == hashlib.md5(name.encode()).hexdigest() + ".20240101-000000"
