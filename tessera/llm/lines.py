"""Drop lines that many documents repeat: boilerplate, licences, navigation.

Lines are exploded and hashed, the documents of each hash counted, and the
lines over the threshold dropped by position. Only hashes and positions are
shuffled; the texts stay where they are unless the table of dropped positions
is too large to send to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import lower_ascii, others, sized, staged
from tessera.session import read_table

MIN_CHARS = 20
MIN_DOCUMENTS = 3
# Rows of two hashes, or of one document's dropped positions, to broadcast.
BROADCAST_ROWS = 400_000

_SPACE = " \t\n\x0b\x0c\r"


def drop_repeated_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Documents without the lines that at least ``min_documents`` of them hold.

    A line's key is the line without white space at both ends, A-Z
    lower-cased; shorter keys than ``min_chars`` always stay. Of a repeated
    line, all copies in the document with the largest id stay.

    Returns ``id``, ``text`` (the lines kept), ``n_lines``, ``n_dropped`` and
    ``rest``, a struct of the other input columns. A null or empty text is
    one empty line. A null id sorts before all others. Rows of equal id count
    as one document. Keys are compared by 128 bits of hash.
    """
    table = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        others(docs, id_col, text_col).alias("rest"),
    ).withColumn("own", F.xxhash64("text"))  # tells rows of equal id apart
    key = F.btrim(F.col("line"), F.lit(_SPACE))
    lines = (
        table.select("id", "own", F.posexplode_outer(F.split(lower_ascii(F.col("text")), "\n")).alias("at", "line"))
        .where(F.char_length(key) >= min_chars)
        .select("id", "own", "at", F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2"))
    )
    # Most lines are unique: drop those first, then count documents exactly.
    often = staged(
        lines.groupBy("h1", "h2")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= min_documents)
        .drop("n"),
        "repeated-lines",
    )
    repeats = staged(lines.join(sized(often, BROADCAST_ROWS), ["h1", "h2"]), "line-places")
    shared = staged(
        repeats.groupBy("h1", "h2")
        .agg(F.count_distinct(F.coalesce(F.xxhash64("id"), F.lit(0))).alias("n"), F.max("id").alias("keeper"))
        .where(F.col("n") >= min_documents)
        .drop("n"),
        "shared-lines",
    )
    dropped = staged(
        repeats.join(sized(shared, BROADCAST_ROWS), ["h1", "h2"])
        .where(~F.col("id").eqNullSafe(F.col("keeper")))
        .groupBy(F.col("id").alias("dropped_id"), F.col("own").alias("dropped_own"))
        .agg(F.collect_set("at").alias("dropped")),
        "dropped-lines",
    )
    every = F.split("text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped"))
    return (
        table.join(sized(dropped, BROADCAST_ROWS), F.col("id").eqNullSafe(F.col("dropped_id")) & (F.col("own") == F.col("dropped_own")), "left")
        .withColumn("lines", every)
        .select(
            "id",
            F.when(F.col("dropped").isNull(), F.col("text"))
            .otherwise(F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n"))
            .alias("text"),
            F.size("lines").cast("long").alias("n_lines"),
            F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
            "rest",
        )
    )


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per document of the table folder: lines before, lines dropped, digest of what stays."""
    out = drop_repeated_lines(read_table(spark, root, "documents"))
    return out.select(F.col("id").alias("doc_id"), "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
