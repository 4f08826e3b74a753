"""Turn documents into fill-in-the-middle examples, cut between lines.

A document is cut at two borders between its lines into prefix, middle and
suffix, which are put in another order behind markers, so that a model that
reads from left to right learns to write what lies between two given parts.
The cuts depend on the document's id and the seed alone: reruns, retries and
other partitionings give the same examples.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tessera.llm.common import others, text_slices
from tessera.llm.skip_list import LineLists
from tessera.session import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 7
RATE = 100  # percent of documents to turn
SUFFIX_FIRST = 50  # percent of those that start with the suffix


def infill_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    seed: int = SEED,
    rate: int = RATE,
    suffix_first: int = SUFFIX_FIRST,
) -> DataFrame:
    """Every document as a fill-in-the-middle example.

    Returns ``id``, ``text`` (the example), ``form``, ``n_lines``,
    ``prefix_chars``, ``middle_chars`` (code points; null if plain) and
    ``rest``, a struct of the other input columns. Forms:

    - ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
    - ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle
    - ``plain``: the text as it is, for the documents not drawn, for empty
      texts and for those that hold a marker themselves

    A null text counts as an empty one. Any part may be empty; a text of one
    line goes to one part whole. Rows of equal id are cut at the same draws, and a
    null id draws like an empty one.
    """
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    table = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        others(docs, id_col, text_col).alias("rest"),
        F.unhex(F.sha2(key, 256)).alias("draw"),
    )
    own = [StructField(c, StringType()) for c in ("text", "form")]
    own += [StructField(c, LongType()) for c in ("n_lines", "prefix_chars", "middle_chars")]
    schema = StructType([table.schema["id"], *own, table.schema["rest"]])

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            lists = LineLists(batch.column("text"))
            draws = np.frombuffer(b"".join(batch.column("draw").to_pylist()), ">u4").astype(np.int64).reshape(-1, 8)
            borders = np.sort(draws[:, :2] % (lists.lines + 1)[:, None], axis=1)
            first, second = (lists.code_points_before(b).tolist() for b in borders.T)
            drawn, swapped = (draws[:, 2] % 100 < rate).tolist(), (draws[:, 3] % 100 < suffix_first).tolist()
            out = [_example(*x) for x in zip(batch.column("text").to_pylist(), first, second, drawn, swapped, strict=True)]
            text, form, prefix, middle = zip(*out, strict=True) if out else ((),) * 4
            columns = [pa.array(text, pa.string()), pa.array(form, pa.string()), pa.array(lists.lines, pa.int64())]
            columns += [pa.array(prefix, pa.int64()), pa.array(middle, pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns, batch.column("rest")], schema.names)

    return table.mapInArrow(turn, schema)


def _example(text: str, first: int, second: int, drawn: bool, swapped: bool) -> tuple[str, str, int | None, int | None]:
    if not text or not drawn or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return text, "plain", None, None
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if swapped:
        return f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}", "spm", first, second - first
    return f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}", "psm", first, second - first


def original_text(example: Column, form: Column) -> Column:
    """The text that an example was made of."""
    parts = F.split(example, "<[PSM]>")  # what stands before the first marker is empty
    order = {"psm": (1, 3, 2), "spm": (2, 3, 1)}
    joined = {f: F.concat(*(F.get(parts, i) for i in at)) for f, at in order.items()}
    return F.when(form == "plain", example).when(form == "psm", joined["psm"]).otherwise(joined["spm"])


def infilled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document of the table folder: its cut, and digests of the example and of the text restored from it."""
    out = infill_documents(read_table(spark, root, "documents"))
    return out.select(
        F.col("id").alias("doc_id"),
        F.col("n_lines").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(original_text(F.col("text"), F.col("form")), 256).alias("restored_sha256"),
    )
