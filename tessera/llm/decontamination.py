"""Find benchmark passages in training documents by winnowing.

From every window of ``WINDOW`` words both sides keep the smallest hash of the
``GRAM``-word sequences inside it. Equal windows keep equal hashes, so every
shared passage of at least ``WINDOW`` words has a fingerprint in common,
though only the distinct minima are joined. Hits are then extended to whole
windows and compared word by word. Everything runs as built-in DataFrame
functions.

Arrays are exploded with the outer form throughout: for the plain one the
optimizer adds a filter on the array's size and moves it below the steps that
build the array, which would then run anew for every element.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import lower_ascii, others, sized, staged
from tessera.session import read_table

WINDOW = 10
GRAM = 5
BROADCAST_ROWS = 400_000

# Between words: ASCII but for digits and letters.
_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    return F.filter(F.split(lower_ascii(text), _BREAKS), lambda w: w != "")


def _each(count: Column, value) -> Column:
    """``[value(0), ..., value(count - 1)]``, empty if there are none."""
    return F.when(count > 0, F.transform(F.sequence(F.lit(0), count - 1), value)).otherwise(F.array().cast("array<long>"))


def _minima(lengths: list[int]) -> list[tuple[str, Column]]:
    """Columns to add one after another to a table with ``words``.

    The last ones, ``minima_<m>``, hold the fingerprint of every window of
    ``m`` words; one shorter than ``WINDOW`` is a single sequence.
    """
    n = F.size("words")

    def joint(column: str, m: int, seed: int):
        return lambda i: F.xxhash64(F.lit(seed), *[F.get(column, i + j) for j in range(m)])

    def least(i: Column) -> Column:
        return F.least(*[F.get("grams", i + j) for j in range(WINDOW - GRAM + 1)])

    return [
        ("hashes", F.transform("words", lambda w: F.xxhash64(w))),
        ("grams", _each(n - (GRAM - 1), joint("hashes", GRAM, 0))),
        *[(f"minima_{m}", _each(n - (m - 1), least if m == WINDOW else joint("hashes", m, m))) for m in lengths],
    ]


def _hashed(df: DataFrame, lengths: list[int]) -> DataFrame:
    for name, value in _minima(lengths):
        df = df.withColumn(name, value)
    return df.drop("hashes", "grams")


def _passage(m: int):
    return lambda i: F.array_join(F.slice("words", i + 1, m), " ")


def _spans(m: int) -> Column:
    """The windows of ``m`` words whose fingerprint is among ``prints``."""
    minima = F.col(f"minima_{m}")
    starts = F.filter(
        F.when(F.size(minima) > 0, F.sequence(F.lit(0), F.size(minima) - 1)).otherwise(F.array().cast("array<int>")),
        lambda i: F.array_contains("prints", F.get(minima, i)),
    )
    return F.transform(
        starts, lambda i: F.struct(i.alias("start"), F.lit(m).alias("length"), _passage(m)(i).alias("passage"))
    )


def _fingerprints(lengths: list[int]) -> Column:
    return F.array_distinct(F.concat(*[F.col(f"minima_{m}") for m in lengths]))


def mark_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Which words of each document repeat a passage of a benchmark item.

    Words are runs of digits, letters and non-ASCII characters, A-Z
    lower-cased. A passage is ``WINDOW`` consecutive words of an item, or all
    words of a shorter one. Returns ``id``, ``text``, ``n_words``, ``n_hit``
    (words inside a repeated passage), ``items`` (sorted ids of the items
    they come from, as strings) and ``rest``, a struct of the other input
    columns.

    A null or empty text has no words, on either side. Repeated rows each get
    the same answer; items with a null id count as one, named by an empty
    string. Empty tables give no rows or no hits.
    """
    items = benchmark.select(
        F.coalesce(F.col(item_id_col).cast("string"), F.lit("")).alias("item"), _words(F.col(item_text_col)).alias("words")
    ).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(WINDOW))
    lengths = sorted({WINDOW} | {r["m"] for r in items.select(length.alias("m")).distinct().collect()})
    known = _hashed(items, lengths)
    windows, prints = None, None
    for m in lengths:
        own = known.where(length == m)
        texts = own.select("item", F.explode_outer(F.transform(F.sequence(F.lit(0), F.size("words") - m), _passage(m))).alias("passage"))
        found = own.select(F.explode_outer(f"minima_{m}").alias("print"))
        windows = texts if windows is None else windows.union(texts)
        prints = found if prints is None else prints.union(found)
    windows = staged(windows.distinct(), "benchmark-windows")
    prints = staged(prints.distinct(), "benchmark-prints")

    table = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), others(docs, id_col, text_col).alias("rest")
    ).withColumn("row", F.xxhash64("id", "text"))
    split = table.select("row", _words(F.col("text")).alias("words"))
    shared = staged(
        _hashed(split, lengths)
        .select("row", F.explode_outer(_fingerprints(lengths)).alias("print"))
        .join(sized(prints, BROADCAST_ROWS), "print")
        .groupBy("row")
        .agg(F.collect_set("print").alias("prints")),
        "shared-prints",
    )

    # Extend the hits: every window that a shared fingerprint stands for.
    candidates = table.select("row", "text").join(sized(shared, BROADCAST_ROWS), "row")
    candidates = _hashed(candidates.withColumn("words", _words(F.col("text"))), lengths)
    hits = (
        candidates.select("row", F.explode_outer(F.concat(*[_spans(m) for m in lengths])).alias("span"))
        .select("row", F.struct("span.start", "span.length").alias("span"), "span.passage")
        .join(sized(windows, BROADCAST_ROWS), "passage")
        .groupBy("row")
        .agg(F.sort_array(F.collect_set("span")).alias("spans"), F.sort_array(F.collect_set("item")).alias("items"))
    )
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda a, s: F.struct(
            F.greatest(a["end"], s["start"] + s["length"]).alias("end"),
            (a["n"] + F.greatest(F.lit(0), s["start"] + s["length"] - F.greatest(a["end"], s["start"]))).alias("n"),
        ),
        lambda a: a["n"],
    )
    hits = staged(hits.select("row", covered.cast("long").alias("n_hit"), "items"), "benchmark-hits")
    return table.join(sized(hits, BROADCAST_ROWS), "row", "left").select(
        "id",
        "text",
        F.size(_words(F.col("text"))).cast("long").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        "rest",
    )


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document of the table folder: its words, those a benchmark item holds, and the items."""
    out = mark_contaminated(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return out.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
