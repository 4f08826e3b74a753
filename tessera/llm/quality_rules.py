"""Quality by weak supervision: rules vote or abstain, and EM weighs them.

No rule decides alone and none needs labels. A document's votes are one of at
most ``3 ** len(RULES)`` patterns; expectation-maximisation runs over the
number of documents of each pattern, which is exact for any corpus and small
enough for the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import staged, text_slices
from tessera.llm.text_stats import TextStats, text_stats
from tessera.session import read_table

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

BAD, ABSTAIN, GOOD = 0, 1, 2


def _between(value: np.ndarray, good: float, bad: float) -> np.ndarray:
    """Good up to ``good``, bad from ``bad`` on, no vote between."""
    return np.where(value <= good, GOOD, np.where(value >= bad, BAD, ABSTAIN))


#: Name of each rule and its votes on a batch of texts. One defect should meet one rule:
#: EM takes the votes as independent.
RULES = {
    "symbols": lambda s, n: _between((s.n_symbols + s.n_bare) / n, 0.05, 0.2),
    "word_length": lambda s, n: _between(np.abs(s.word_chars / n - 6), 2.5, 5),
    "repeated_lines": lambda s, n: _between(s.n_dup_lines / np.maximum(1, s.n_lines), 0.1, 0.4),
    "repeated_words": lambda s, n: _between(s.n_repeat_words / n, 0.15, 0.4),
    "shouting": lambda s, n: _between(np.maximum(s.n_upper, s.n_shouts) / n, 0.1, 0.3),
}

# A rule votes against at most this share of good texts: its limits are set so.
# Without the bound EM may split the corpus by its largest defect and take the
# texts with only a smaller one for good.
FALSE_ALARMS = 0.005


def votes_of(stats: TextStats) -> np.ndarray:
    """The pattern of all votes on each text, as one number in base 3."""
    n = np.maximum(1, stats.n_words)
    pattern = np.zeros(len(n), np.int64)
    for rule in RULES.values():
        pattern = pattern * 3 + rule(stats, n)
    return pattern


def quality_of_patterns(counts: dict[int, int], rounds: int = 200) -> dict[int, float]:
    """Probability that a document with each pattern of votes is good.

    Two classes; each rule has its own chance of each vote in either class,
    estimated from the documents, but for the bound ``FALSE_ALARMS``. The start
    suspects every text with a vote against it, which also fixes which class
    is the good one.
    """
    if not counts:
        return {}
    patterns = np.array(sorted(counts))
    weight = np.array([counts[p] for p in patterns.tolist()], float)
    votes = np.stack([patterns // 3**i % 3 for i in range(len(RULES))][::-1], 1)
    cast = votes[:, :, None] == np.arange(3)
    good = 0.95 * 0.2 ** (votes == BAD).sum(1)
    for _ in range(rounds):
        both = np.stack([weight * (1 - good), weight * good])
        share = (both.sum(1) + 1) / (weight.sum() + 2)
        chance = np.einsum("cp,prv->crv", both, cast) + 0.1
        chance[:, :, ABSTAIN] = 0
        chance /= chance.sum(2, keepdims=True)
        chance[:, :, ABSTAIN] = 1  # no vote, no evidence
        chance[1, :, BAD] = np.minimum(chance[1, :, BAD], FALSE_ALARMS)
        log = np.log(share)[:, None] + np.einsum("prv,crv->cp", cast, np.log(chance))
        new = 1 / (1 + np.exp(np.clip(log[0] - log[1], -700, 700)))
        if np.abs(new - good).max() < 1e-9:
            break
        good = new
    return dict(zip(patterns.tolist(), good.tolist(), strict=True))


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Statistics, ``quality`` (probability of being good) and ``kept`` for every document.

    ``base_failed`` marks texts of under ``MIN_WORDS`` words or with over
    ``MAX_REPEAT_PERCENT`` percent of their words in repeated windows; those
    are never kept. A null or empty text has no words and fails. Repeated
    rows each count. An empty table gives no rows. Other columns are ignored.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    kind = docs.schema[id_col].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            stats = text_stats(batch.column("text"))
            numbers = [getattr(stats, n) for n in names] + [votes_of(stats)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(n, pa.int64()) for n in numbers)], ["id", *names, "votes"]
            )

    schema = f"id {kind}, " + ", ".join(f"{n} long" for n in [*names, "votes"])
    described = staged(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(describe, schema), "text-statistics"
    )
    counts = {r["votes"]: r["n"] for r in described.groupBy("votes").agg(F.count(F.lit(1)).alias("n")).collect()}
    quality = docs.sparkSession.createDataFrame(list(quality_of_patterns(counts).items()), "votes long, quality double")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (
        described.join(F.broadcast(quality), "votes")  # one row per pattern
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (F.col("quality") >= 0.5))
        .drop("votes")
    )


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document of the table folder with its statistics and verdict."""
    return judge_documents(read_table(spark, root, "documents")).withColumnRenamed("id", "doc_id")
