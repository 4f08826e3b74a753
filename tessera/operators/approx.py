"""Approximate summaries for planning at scale.

All of these are mergeable sketches that Spark computes with partial
aggregation: HyperLogLog++ (``approx_count_distinct``) for distinct counts,
the Greenwald-Khanna summary (``percentile_approx``) for quantiles, and
theta sketches for what two tables have in common. Bloom filters give
per-chunk membership summaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def changed_share(old: Column, new: Column) -> Column:
    """Estimated share of distinct rows, of both sides together, that only one side holds.

    ``old`` and ``new`` are theta sketches of row digests.
    """
    only = F.theta_sketch_estimate(F.theta_difference(old, new)) + F.theta_sketch_estimate(F.theta_difference(new, old))
    return only / (F.theta_sketch_estimate(old) + F.theta_sketch_estimate(new))


def quantile_estimate(col: str, qs: Sequence[float], accuracy: int = 10_000) -> Column:
    """Greenwald-Khanna quantiles (array), rank error at most 1/accuracy."""
    return F.percentile_approx(F.col(col), list(qs), accuracy)
