"""Digests of sets of rows that do not depend on their order.

Each row gives two 64-bit hashes; a set's digest is the sums of their halves,
so that digests of parts add up to that of the whole. Rows count as often as
they are repeated. Nulls, NaN and zeros compare as in a grouping.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SUMS = ("sum_0", "sum_1", "sum_2", "sum_3")
_LOW = 0xFFFFFFFF


def row_digest(columns: Sequence[str], seed: int = 1) -> Column:
    """A 64-bit hash of a whole row."""
    # Hashing passes over nulls, so where they stand is hashed as well.
    gaps = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    return F.xxhash64(F.lit(seed), gaps, *[F.col(c) for c in columns])


def row_sums(columns: Sequence[str]) -> list[Column]:
    """Aggregates over a group of rows, under the names ``SUMS``."""
    parts = []
    for seed in (1, 2):
        h = row_digest(columns, seed)
        parts += [F.shiftrightunsigned(h, 32), h.bitwiseAND(F.lit(_LOW))]
    return [F.sum(p).alias(name) for p, name in zip(parts, SUMS, strict=True)]
