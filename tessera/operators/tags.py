"""Chunk tags: stable names built from a chunk's identity and a version stamp.

The identity is ``<dataset>.<source>.<layout>`` immediately followed by the
cell's ``key:value`` pairs joined with ``|`` in the layout's key order, plus
``|part:<n>`` for parts after the first. Latitude buckets are written with
one decimal, longitude buckets as integers and months as ``yyyy-MM``. The tag
is ``md5(identity)``, then ``.<parent tag>`` for a changeset chunk whose cell
exists in the parent, then ``.<stamp>`` (``yyyyMMdd-HHmmss``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.spec import Layout


def _cell_text(layout: Layout) -> list[Column]:
    parts = []
    for k in layout.bucketed:
        c = F.col(k.cell_column)
        if k.cell_column == "lat_bucket":
            text = c.cast("decimal(6,1)").cast("string")
        elif k.cell_column == k.column:  # free text may hold the separator
            text = F.regexp_replace(c.cast("string"), r"([\\|])", r"\\$1")
        else:
            text = c.cast("string")
        parts.append(F.concat(F.lit(f"{k.label}:"), text))
    return parts


def chunk_identity(dataset: str, layout: Layout, source: Column) -> Column:
    """The identity text of a chunk (before hashing)."""
    pairs = F.concat_ws("|", *_cell_text(layout))
    part = F.when(F.col("part") > 0, F.concat(F.lit("|part:"), F.col("part").cast("string")))
    return F.concat(
        F.lit(f"{dataset}."), source, F.lit(f".{layout.name}"), pairs, F.coalesce(part, F.lit(""))
    )


def chunk_id(dataset: str, layout: Layout, source: Column) -> Column:
    """MD5 of the identity: a stable id for the chunk across versions."""
    return F.md5(chunk_identity(dataset, layout, source))


def chunk_tag(dataset: str, layout: Layout, source: Column, stamp: str) -> Column:
    return F.concat(chunk_id(dataset, layout, source), F.lit("."), F.lit(stamp))


def diff_chunk_tag(
    dataset: str, layout: Layout, source: Column, parent_tag: Column, stamp: str
) -> Column:
    """Changeset chunk tag; ``concat_ws`` leaves out a null parent."""
    return F.concat_ws(".", chunk_id(dataset, layout, source), parent_tag, F.lit(stamp))
