"""Row fingerprints.

A row hash identifies a row by its whole value. Each value is written as text
in a fixed, engine-independent form and the texts are joined with length
prefixes, so ``('1', '23')`` and ``('12', '3')`` differ and a null (``~``) can
never be confused with a value in another column:

* strings as they are (no trimming or case folding);
* integers in decimal, dates ``yyyy-MM-dd``, booleans ``true``/``false``;
* doubles rounded to 6 decimals and written with exactly 6, negative zero as
  zero, NaN as ``NaN``.

The hash is the lower-case hex SHA-1 of the UTF-8 bytes of the joined text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_TEXT = "~"


def value_text(c: Column, dtype: T.DataType) -> Column:
    """The canonical text of one value (null stays null)."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        x = c.cast("double")
        fixed = x.try_cast("decimal(38,6)").cast("string")
        return (
            F.when(x.isNull(), F.lit(None).cast("string"))
            .when(F.isnan(x), F.lit("NaN"))
            .when(x == float("inf"), F.lit("Infinity"))
            .when(x == float("-inf"), F.lit("-Infinity"))
            .otherwise(F.coalesce(fixed, F.format_string("%.6f", x)))
        )
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dtype, T.StringType):
        return c
    return c.cast("string")


def _texts(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    types = {f.name: f.dataType for f in df.schema.fields}
    return [value_text(F.col(name), types[name]) for name in columns]


def row_hash(df: DataFrame, columns: Sequence[str]) -> Column:
    """Length-prefixed SHA-1 fingerprint over ``columns`` in the given order."""
    # One expression for all texts: written out for each column, they fill a
    # method that the JVM finds too large to compile. A null text gives a null part.
    parts = F.transform(
        F.array(*_texts(df, columns)), lambda t: F.concat(F.length(t).cast("string"), F.lit(":"), t)
    )
    return F.sha1(F.array_join(parts, "", NULL_TEXT))


def legacy_hash(df: DataFrame, columns: Sequence[str]) -> Column:
    """The old fingerprint: plain concatenation of the texts, nulls skipped.

    Kept only to find rows it would confuse; new data uses :func:`row_hash`.
    """
    return F.sha1(F.concat_ws("", *_texts(df, columns)))
