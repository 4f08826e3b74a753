"""Column expressions: fingerprints, bucket keys, flag decoding and name cleaning.

Every function here returns a Spark ``Column`` (or works on column names), so
callers stay inside whole-stage code generation; none runs Python per row.
"""

from tessera.functions.flags import decode_flags, flag_columns
from tessera.functions.keys import (
    bucket_day,
    bucket_latitude,
    bucket_longitude,
    bucket_year_month,
    has_valid_keys,
)
from tessera.functions.names import clean_name, sanitize_columns, sanitized_names
from tessera.functions.text import legacy_hash, row_hash, value_text

__all__ = [
    "bucket_day",
    "bucket_latitude",
    "bucket_longitude",
    "bucket_year_month",
    "clean_name",
    "decode_flags",
    "flag_columns",
    "has_valid_keys",
    "legacy_hash",
    "row_hash",
    "sanitize_columns",
    "sanitized_names",
    "value_text",
]
