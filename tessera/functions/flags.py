"""Decoding of packed digit codes into boolean flags.

A weather-event code is up to six digits, one per event, left to right. Codes
often lose their leading zeros on the way (``'10000'`` for ``'010000'``), so a
code of 1 to ``n`` digits, after trimming outer spaces, is left-padded with
``'0'``; a position is true when its digit is not ``'0'``. Anything else (null,
empty, non-digit or too long) gives null for every flag, never a guess.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The six weather events of the daily summary code, in code order.
WEATHER_FLAGS = (
    "has_fog",
    "has_rain_or_drizzle",
    "has_snow_or_ice_pellets",
    "has_hail",
    "has_thunder",
    "has_tornado_or_funnel_cloud",
)


def code_is_well_formed(code: Column, width: int) -> Column:
    t = F.trim(code.cast("string"))
    return t.rlike(f"^[0-9]{{1,{width}}}$")


def flag_columns(code: Column, names: Sequence[str]) -> list[Column]:
    """One boolean column per name, decoded from ``code``."""
    width = len(names)
    t = F.trim(code.cast("string"))
    padded = F.lpad(t, width, "0")
    ok = F.coalesce(code_is_well_formed(code, width), F.lit(False))
    return [
        F.when(ok, F.substring(padded, i + 1, 1) != F.lit("0")).alias(name)
        for i, name in enumerate(names)
    ]


def decode_flags(df: DataFrame, mapping: dict[str, Sequence[str]]) -> DataFrame:
    """Table transform: for each ``{code_column: flag_names}`` add the flags.

    The code column itself is kept.
    """
    out = df
    for code_col, names in mapping.items():
        out = out.select("*", *flag_columns(F.col(code_col), names))
    return out
