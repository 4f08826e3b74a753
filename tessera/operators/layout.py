"""Chunk layout: cells, order inside a cell, chunk parts and chunk summaries.

A *cell* is one distinct tuple of (group columns, bucketed keys), e.g.
(source, lat_bucket, lng_bucket, month). Inside a cell rows follow the raw
keys in layout order (one direction for all keys, descending by default),
then the row fingerprint ascending, so the order is total up to identical
rows. Position ``p`` (1-based) falls in chunk part ``(p - 1) // cap``; a chunk
is (cell, part) and never holds more than ``cap`` rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.keys import has_valid_keys
from tessera.operators.ordering import numbered
from tessera.spec import Layout


def valid_rows(df: DataFrame, layout: Layout) -> DataFrame:
    """Rows whose layout keys are all present (and not NaN)."""
    return df.filter(valid_key_flag(df, layout))


def invalid_rows(df: DataFrame, layout: Layout) -> DataFrame:
    """Rows that cannot be placed in a chunk."""
    return df.filter(~valid_key_flag(df, layout))


def set_aside(df: DataFrame, layout: Layout, path: str) -> DataFrame:
    """The rows that can be placed; the others go to ``path/rows``, their number to ``path/counts``."""
    spark = df.sparkSession
    invalid_rows(df, layout).write.parquet(f"{path}/rows")
    aside = spark.read.schema(df.schema).parquet(f"{path}/rows")
    aside.agg(F.count(F.lit(1)).alias("rows")).write.parquet(f"{path}/counts")
    return valid_rows(df, layout)


def valid_key_flag(df: DataFrame, layout: Layout) -> Column:
    """Boolean column: all layout keys present and not NaN."""
    types = {f.name: f.dataType for f in df.schema.fields}
    doubles = [k for k in layout.key_columns if isinstance(types[k], (T.DoubleType, T.FloatType))]
    return has_valid_keys(layout.key_columns, doubles)


def with_cells(df: DataFrame, layout: Layout) -> DataFrame:
    """Add the bucketed cell key columns; raw keys stay as they are."""
    return df.withColumns({k.cell_column: k.bucket(F.col(k.column)) for k in layout.bucketed})


def cell_columns(layout: Layout, group_cols: Sequence[str] = ()) -> list[str]:
    """Cell columns in a fixed order: group columns, then the keys as the labels have them."""
    ordered = sorted(layout.bucketed, key=lambda k: layout.label_columns.index(k.label) if k.label in layout.label_columns else 99)
    return [*group_cols, *[k.cell_column for k in ordered]]


def sort_order(layout: Layout, tiebreak: Sequence[str] = ("row_hash",)) -> list[Column]:
    """Raw keys in layout order, one direction for all, then tie-breaks ascending."""
    keys = [
        F.col(k).desc_nulls_last() if layout.descending else F.col(k).asc_nulls_first()
        for k in layout.key_columns
    ]
    return keys + [F.col(t).asc_nulls_first() for t in tiebreak]


@contextmanager
def laid_out(
    df: DataFrame,
    layout: Layout,
    group_cols: Sequence[str] = ("source",),
    tiebreak: Sequence[str] = ("row_hash",),
) -> Iterator[DataFrame]:
    """Valid rows with cell columns, ``position`` in the cell and ``part``.

    Rows with a missing key are dropped here; use :func:`invalid_rows` to
    keep them aside.
    """
    cells = with_cells(valid_rows(df, layout), layout)
    with numbered(cells, cell_columns(layout, group_cols), sort_order(layout, tiebreak)) as pos:
        yield pos.withColumn(
            "part", F.floor((F.col("position") - 1) / F.lit(layout.max_chunk_length)).cast("int")
        )


def label(columns: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in columns])


def chunk_summaries(
    rows: DataFrame,
    layout: Layout,
    group_cols: Sequence[str] = ("source",),
) -> DataFrame:
    """One row per chunk: ``num_rows``, ``first_label`` and ``last_label``.

    Labels are the raw keys of the chunk's first and last row. The
    aggregation is partial on the map side, so a large chunk costs no more
    than a small one in any single task.
    """
    lab = label(layout.label_columns)
    return rows.groupBy(*cell_columns(layout, group_cols), "part").agg(
        F.count(F.lit(1)).alias("num_rows"),
        F.min_by(lab, F.col("position")).alias("first_label"),
        F.max_by(lab, F.col("position")).alias("last_label"),
    )


def cell_sizes(df: DataFrame, layout: Layout, group_cols: Sequence[str] = ("source",)) -> DataFrame:
    """Valid rows per cell (no ordering needed)."""
    cells = with_cells(valid_rows(df, layout), layout)
    return cells.groupBy(*cell_columns(layout, group_cols)).agg(
        F.count(F.lit(1)).alias("num_rows")
    )
