"""Bucket functions that turn raw layout keys into cell keys.

Rounding is half-to-even on the value's decimal text (Spark's ``bround``), so
34.15 goes to 34.2 and 0.25 to 0.2. A negative zero result is normalised to
zero. Longitude buckets are whole degrees; dates bucket by day or by month.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def bucket_latitude(c: Column) -> Column:
    """Latitude rounded half-even to 0.1 degree (1,801 lines pole to pole)."""
    return F.bround(c.cast("double"), 1) + F.lit(0.0)


def bucket_longitude(c: Column) -> Column:
    """Longitude rounded half-even to a whole degree, as an integer."""
    return F.bround(c.cast("double"), 0).try_cast("int")


def bucket_day(c: Column) -> Column:
    """Day grain: a date stays as it is, a timestamp becomes its date."""
    return F.to_date(c)


def bucket_year_month(c: Column) -> Column:
    """Month grain as ``yyyy-MM`` text."""
    return F.date_format(c, "yyyy-MM")


def bucket_year(c: Column) -> Column:
    """Year grain as ``yyyy`` text."""
    return F.date_format(c, "yyyy")


def as_is(c: Column) -> Column:
    """Every value is a cell of its own."""
    return c


def ranges_meet(bounds: Mapping[str, tuple]) -> Column:
    """Whether the key ranges ``min_<key>`` to ``max_<key>`` overlap ``bounds`` (key -> lowest and highest, inclusive)."""
    meets = F.lit(True)
    for key, (low, high) in bounds.items():
        meets = meets & (F.col(f"max_{key}") >= F.lit(low)) & (F.col(f"min_{key}") <= F.lit(high))
    return meets


def keys_inside(bounds: Mapping[str, tuple]) -> Column:
    """Whether a row's keys all lie in ``bounds``; NaN coordinates never do."""
    inside = F.lit(True)
    for key, (low, high) in bounds.items():
        inside = inside & F.col(key).between(F.lit(low), F.lit(high))
        if key in ("latitude", "longitude"):
            inside = inside & ~F.isnan(key)
    return inside


def has_valid_keys(keys: Sequence[str], double_keys: Sequence[str] = ()) -> Column:
    """True when every key is non-null and no floating key is NaN."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    for k in double_keys:
        cond = cond & ~F.isnan(F.col(k))
    return cond


def interleaved(*numbers: Column) -> Column:
    """One number out of several small ones (below 65,536), their bits taken in turn (Z-order).

    Sorted by it, values that are close in every number mostly stay close.
    """
    k = len(numbers)
    # A byte with its bits spread out, so that the others' fit in between.
    spread = F.array(*[F.lit(sum((b >> i & 1) << i * k for i in range(8))).cast("long") for b in range(256)])
    place = F.lit(0).cast("long")
    for j, n in enumerate(numbers):
        low, high = F.get(spread, n.cast("int").bitwiseAND(255)), F.get(spread, F.shiftright(n.cast("int"), 8))
        place = place.bitwiseOR(F.shiftleft(low, j)).bitwiseOR(F.shiftleft(high, 8 * k + j))
    return place


def curve_place(lat_bucket: Column, lng_bucket: Column, month: Column) -> Column:
    """Where a cell of 0.1 degrees by a degree by a month lies on the Z-order curve; null without a place."""
    months = F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int")
    return interleaved(F.round(lat_bucket * 10) + 900, lng_bucket + 180, months)
