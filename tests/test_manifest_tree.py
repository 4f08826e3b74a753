"""The tree above the canon's chunks, against plain Python over the same rows."""

from collections import Counter, defaultdict
from decimal import ROUND_HALF_EVEN, Decimal

import pytest

from tessera.plans import manifest_tree
from tessera.plans.loading import load_canon

FAN = 4


def place_on_curve(lat, lng, day):
    x = int(Decimal(repr(lat)).quantize(Decimal("0.1"), ROUND_HALF_EVEN) * 10) + 900
    y = int(Decimal(repr(lng)).quantize(Decimal(1), ROUND_HALF_EVEN)) + 180
    t = 12 * day.year + day.month
    return sum((n >> i & 1) << (3 * i + j) for i in range(16) for j, n in enumerate((x, y, t)))


def test_every_node_covers_what_lies_below(spark, small_root):
    chunks = defaultdict(list)
    for r in load_canon(spark, small_root).where("not isnan(latitude) and not isnan(longitude)").collect():
        chunks[place_on_curve(r.latitude, r.longitude, r.date), r.source].append((r.latitude, r.longitude, r.date))
    level = [(rows, 1) for _, rows in sorted(chunks.items())]
    expected = {}
    for number in range(1, 99):
        groups = [level[i : i + FAN] for i in range(0, len(level), FAN)]
        level = [(sum((rows for rows, _ in g), []), len(g)) for g in groups]
        for node, (rows, children) in enumerate(level):
            ends = [f(k) for k in zip(*rows) for f in (min, max)]
            expected[number, node] = (children, len(rows), *ends)
        if len(level) == 1:
            break
    got = {tuple(r)[:2]: tuple(r)[2:] for r in manifest_tree.index_canon_chunks(spark, small_root, FAN).collect()}
    assert got == expected and max(got)[0] > 2
