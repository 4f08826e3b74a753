"""Column-name cleaning for columnar file formats."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame

# Characters Parquet and Hive-style readers reject in column names.
_FORBIDDEN = re.compile(r"[,;{}()=]")


def clean_name(name: str) -> str:
    """Lower-case, spaces to ``_``, and drop the characters ``,;{}()=``."""
    return _FORBIDDEN.sub("", name.lower().replace(" ", "_"))


def sanitized_names(names: Sequence[str]) -> list[str]:
    """Clean every name; raise if two names end up equal."""
    cleaned = [clean_name(n) for n in names]
    seen: dict[str, str] = {}
    for raw, new in zip(names, cleaned):
        if new in seen:
            raise ValueError(
                f"columns {seen[new]!r} and {raw!r} both clean to {new!r}"
            )
        seen[new] = raw
    return cleaned


def sanitize_columns(df: DataFrame) -> DataFrame:
    """Rename every column of ``df`` to its clean name (metadata only)."""
    return df.toDF(*sanitized_names(df.columns))
