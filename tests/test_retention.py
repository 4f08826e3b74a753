"""Merged changesets over doubling distances, and versions that expire."""

from collections import Counter

import pytest

from tessera.plans import skip_changes
from tests.test_history import rows_of, versions


def test_merged_changesets_lead_to_every_version(spark, small_root, versions):
    history = skip_changes.build_skip_changes(spark, small_root)
    names = list(versions)
    assert list(history.versions) == names
    for v in names:
        assert Counter(rows_of(history.open(spark, v))) == Counter(versions[v])
    got = {(r["from_version"], r["to_version"]): tuple(r)[2:] for r in skip_changes.consolidate_version_changesets(spark, small_root).collect()}
    expected = {}
    for span in (1, 2, 4):
        for i in range(0, len(names) - span, span):
            a, b = versions[names[i]], versions[names[i + span]]
            expected[names[i], names[i + span]] = (span, len(b - a), len(a - b))
    assert got == expected
