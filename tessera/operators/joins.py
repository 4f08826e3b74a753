"""Joins whose small side is broadcast only after its size is checked."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Broadcast a side only when it holds at most this many rows; larger sides
# take a shuffled join. Sized for tens of bytes per row.
BROADCAST_ROW_LIMIT = 2_000_000


def join_checked(
    big: DataFrame,
    small: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
    row_limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join on ``keys``; broadcast ``small`` if a count proves it small enough.

    The count runs on the small side only. Above the limit the join is left
    to the planner (sort-merge or shuffled hash). Key columns of ``small``
    are dropped from the result.
    """
    is_small = small.count() <= row_limit
    renamed = small.select(
        *[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in small.columns]
    )
    if is_small:
        renamed = F.broadcast(renamed)
    cond = None
    for k in keys:
        part = (
            big[k].eqNullSafe(renamed[f"_r_{k}"]) if null_safe else big[k] == renamed[f"_r_{k}"]
        )
        cond = part if cond is None else cond & part
    out = big.join(renamed, cond, how)
    return out.drop(*[f"_r_{k}" for k in keys])
