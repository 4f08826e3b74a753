"""Toxicity scores by FTRL-proximal logistic regression over hashed word features.

Features are single words, neighbours and pairs with one word between, hashed
into a fixed number of weights. L1 keeps most weights at zero, so what the
tasks receive is small and a long harmless text gathers no noise.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tessera.llm.common import others, runs, text_slices
from tessera.llm.subwords import split_words
from tessera.session import read_table

BITS = 20
THRESHOLD = 0.3
# At most about this many labelled documents are learnt from, chosen by hash.
TRAINING_DOCUMENTS = 12_000

_EDGES = ".,;:!?\"'()[]{}<>*#$%&|-_"
_A, _B, _C = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9)


def word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of every text, three to a word, and where each text's stop.

    Words are compared in lower case without punctuation at their ends.
    """
    codes, words, stops = split_words(pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), "")))
    one = np.fromiter((zlib.crc32(w.strip(_EDGES).encode()) for w in words), np.uint64, len(words))[codes]
    text = np.repeat(np.arange(len(stops)), runs(stops)[1])
    features = np.empty((len(one), 3), np.uint64)
    features[:, 0] = one * _A
    for gap, factor in ((1, _B), (2, _C)):
        features[:, gap] = features[:, 0]
        if len(one) > gap:
            same = text[gap:] == text[:-gap]
            features[gap:, gap][same] = ((one[:-gap] * factor) ^ (one[gap:] * _A + factor))[same] * factor
    return (features >> np.uint64(64 - BITS)).astype(np.int32).ravel(), stops * 3


class Ftrl:
    """Logistic regression with per-coordinate rates and L1 sparsity."""

    def __init__(self, size: int = 1 << BITS, alpha: float = 0.5, beta: float = 1.0, l1: float = 8.0, l2: float = 1.0):
        self.z, self.n, self.bias = np.zeros(size), np.zeros(size), [0.0, 0.0]
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2

    def weights(self, at=slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        shrunk = np.sign(z) * self.l1 - z
        return np.where(np.abs(z) <= self.l1, 0.0, shrunk / ((self.beta + np.sqrt(n)) / self.alpha + self.l2))

    def learn(self, features: np.ndarray, label: float) -> None:
        """One document: its distinct features and its label."""
        w = self.weights(features)
        b, seen = self.bias
        gradient = 1 / (1 + np.exp(-np.clip(b + w.sum(), -35, 35))) - label
        self.z[features] += gradient - (np.sqrt(self.n[features] + gradient**2) - np.sqrt(self.n[features])) / self.alpha * w
        self.n[features] += gradient**2
        self.bias = [b - self.alpha * gradient / (1 + np.sqrt(seen + gradient**2)), seen + gradient**2]


def train(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, passes: int = 5) -> tuple[np.ndarray, float]:
    """Weights and bias from the labelled documents (all, or a sample by hash of about ``TRAINING_DOCUMENTS``)."""
    known = labels.where(F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("double").alias("label"))
    share = min(1.0, TRAINING_DOCUMENTS / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            flat, stops = word_features(batch.column("text"))
            own = [np.unique(x) for x in np.split(flat, stops[:-1])] if len(stops) else []
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"), pa.array([x.tobytes() for x in own], pa.binary())],
                ["id", "label", "features"],
            )

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(known, "id").select("id", "label", "text")
    kind = docs.schema[id_col].dataType.simpleString()
    rows = texts.mapInArrow(features, f"id {kind}, label double, features binary").toArrow().sort_by("id")
    model, random = Ftrl(), np.random.default_rng(7)
    seen = [np.frombuffer(x.as_py(), np.int32) for x in rows["features"]]
    label = rows["label"].to_numpy()
    for _ in range(passes):
        for i in random.permutation(len(seen)).tolist():
            model.learn(seen[i], label[i])
    return model.weights().astype(np.float32), model.bias[0]


def score_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic"
) -> DataFrame:
    """Each document with ``score``, the probability that it is toxic.

    ``labels`` holds ids and 0 or 1; only what it holds is learnt from, and
    only texts are looked at. Returns ``id``, ``text``, ``score`` and
    ``rest``, a struct of the other input columns. Null and empty texts get
    the score of a text without known words. Of repeated labels the larger
    counts; null ones are left out. Without any labels every score is 0.5.
    """
    weights, bias = train(docs, labels, id_col, text_col, label_col)
    used = np.flatnonzero(weights).astype(np.int32)
    sent = docs.sparkSession.sparkContext.broadcast((used, weights[used], bias))
    table = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), others(docs, id_col, text_col).alias("rest")
    )
    schema = StructType([*table.schema, StructField("score", DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, value, base = sent.value
        dense = np.zeros(1 << BITS, np.float32)
        dense[at] = value
        for batch in text_slices(batches, "text"):
            flat, stops = word_features(batch.column("text"))
            hit = np.flatnonzero(dense[flat])
            # Each feature counts once in a text, as in training.
            pairs = np.unique(np.searchsorted(stops, hit, "right").astype(np.int64) << BITS | flat[hit])
            total = np.bincount(pairs >> BITS, dense[pairs & ((1 << BITS) - 1)], len(stops)) + base
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(1 / (1 + np.exp(-np.clip(total, -35, 35))))], [*batch.schema.names, "score"]
            )

    return table.mapInArrow(score, schema)


def scored_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents of the table folder; a quarter of the ids is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    out = score_toxicity(
        read_table(spark, root, "documents").select("doc_id", "text"), read_table(spark, root, "labels").where(~held_out)
    )
    return out.select(F.col("id").alias("doc_id"), "score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
