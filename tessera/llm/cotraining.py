"""Document quality from two views that teach each other.

One classifier sees the text, the other only the metadata. In each round both
rate all unlabelled documents, label those they are surest of, and each learns
from what the other is sure of. The views are then calibrated on labelled
documents neither has learnt from, and their evidence is added up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, IntegerType, StructField, StructType

from tessera.llm.common import others, runs, staged, text_slices
from tessera.llm.subwords import split_words
from tessera.llm.text_stats import text_stats
from tessera.session import read_table

# At most about this many labelled documents are learnt from, chosen by hash of their id.
LABELLED = 8_000
# How many more documents a view labels for the other in each round: the surest of the whole corpus.
EXCHANGED = 650
ROUNDS = 6
SURE = 2.0  # log odds from which a view is sure
THRESHOLD = 0.5
# With fewer labelled documents there is nothing to learn from.
FEWEST_LABELS = 10

STEPS = 1_000  # steps of log odds told apart in the search for the surest documents, per unit

_SHAPES = 256
_BUCKETS = 256
TEXT_FEATURES = _SHAPES + 8


def text_view(texts: pa.Array) -> np.ndarray:
    """Shares of word shapes, letters and repeats in each text.

    A shape keeps the case, digits and punctuation of a word and forgets its
    letters, so that the view carries over to other vocabularies.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    s = text_stats(texts)
    n = np.maximum(1, s.n_words)
    codes, words, stops = split_words(texts)
    shape = pa.array(words, pa.large_string())
    for pattern, sign in ((r"\p{Lu}+", "A"), (r"\p{L}+", "a"), (r"\p{N}+", "0")):
        shape = pc.replace_substring_regex(shape, pattern, sign)
    bucket = _bucket(shape, _SHAPES)[codes]
    text = np.repeat(np.arange(len(stops)), runs(stops)[1])
    shapes = np.bincount(text * _SHAPES + bucket, minlength=len(stops) * _SHAPES).reshape(-1, _SHAPES)
    shares = [s.n_symbols, s.n_repeat_words, s.n_upper, s.n_shouts, s.n_bare, s.word_chars / 10]
    dense = np.stack([x / n for x in shares] + [s.n_dup_lines / np.maximum(1, s.n_lines), np.log1p(s.n_words) / 10], 1)
    return np.sqrt(np.concatenate([shapes / n[:, None], dense], 1)).astype(np.float32)


def metadata_view(columns: Sequence[pa.Array]) -> np.ndarray:
    """One bucket per column for its value; numbers by their magnitude."""
    out = np.zeros((len(columns[0]), len(columns) * _BUCKETS), np.float32)
    for i, column in enumerate(columns):
        if pa.types.is_integer(column.type) or pa.types.is_floating(column.type):
            value = np.nan_to_num(pc.fill_null(pc.cast(column, pa.float64()), -1.0).to_numpy(zero_copy_only=False))
            bucket = np.clip(np.log2(np.maximum(value, 0) + 1) * 2, 0, _BUCKETS - 2).astype(int) + (value >= 0)
        else:
            bucket = _bucket(pc.fill_null(pc.cast(column, pa.large_string()), "\0"), _BUCKETS)
        out[np.arange(len(out)), i * _BUCKETS + bucket] = 1
    return out


def _bucket(strings: pa.Array, size: int) -> np.ndarray:
    import zlib

    coded = strings.dictionary_encode()
    own = np.fromiter((zlib.crc32(w.encode()) % size for w in coded.dictionary.to_pylist()), np.int64, len(coded.dictionary))
    return own[coded.indices.to_numpy(zero_copy_only=False)] if len(own) else np.zeros(len(strings), np.int64)


@dataclass
class View:
    """A logistic regression and the calibration of its log odds."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def odds(self, x: np.ndarray) -> np.ndarray:
        return self.slope * (x @ self.weights + self.bias) + self.shift


def fit(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1.0, steps: int = 15) -> View:
    """Ridge logistic regression by Newton steps."""
    x1 = np.concatenate([x, np.ones((len(x), 1), x.dtype)], 1).astype(float)
    w = np.zeros(x1.shape[1])
    penalty = np.full(len(w), ridge)
    penalty[-1] = 1e-3
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x1 @ w, -30, 30)))
        curve = (x1 * (weight * np.maximum(p * (1 - p), 1e-4))[:, None]).T @ x1 + np.diag(penalty)
        step = np.linalg.solve(curve, x1.T @ (weight * (y - p)) - penalty * w)
        w += step
        if np.abs(step).max() < 1e-4:
            break
    return View(w[:-1], w[-1])


def co_train(
    labelled: Sequence[np.ndarray],
    y: np.ndarray,
    surest: Callable[[list[View], int, float], list[tuple[np.ndarray, np.ndarray]]],
    rounds: int = ROUNDS,
) -> tuple[list[View], float]:
    """Both views and the log odds of a good document before any evidence.

    ``labelled`` are the two views of the labelled documents, ``y`` their
    labels; every fifth is kept for calibration. ``surest(views, count, good)``
    gives, for each view, what the other one is surest of: features and
    labels of about ``count`` documents, a share ``good`` of them good. It is asked
    for more in every round, and what was told before is judged anew.
    """
    held = np.arange(len(y)) % 5 == 0
    good = float(np.clip(y[~held].mean(), 0.01, 0.99))
    told = [(x[:0], y[:0]) for x in labelled]
    for turn in range(1, rounds + 2):
        fitted = []
        for x, (more, guessed) in zip(labelled, told, strict=True):
            trust = np.repeat([1.0, 0.3], [(~held).sum(), len(more)])
            fitted.append(fit(np.concatenate([x[~held], more]), np.concatenate([y[~held], guessed]), trust))
        if turn <= rounds:
            told = surest(fitted, turn * EXCHANGED, good)
    for x, view in zip(labelled, fitted, strict=True):
        scale = fit(view.odds(x[held])[:, None], y[held], np.ones(held.sum()), ridge=0.1)
        view.slope, view.shift = float(max(0.0, scale.weights[0])), float(scale.bias)
    return fitted, float(np.log(good / (1 - good)))


def _features(batch: pa.RecordBatch | pa.Table, meta: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Both views of documents whose text features are stored as half-precision bytes."""
    raw = np.frombuffer(b"".join(batch.column("seen").to_pylist()), np.float16)
    columns = [batch.column(c) for c in meta]
    columns = [c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in columns]
    return raw.reshape(-1, TEXT_FEATURES).astype(np.float32), metadata_view(columns)


def _lowest(counts: dict[int, int], wanted: int) -> tuple[int, float]:
    """The step of sureness from which ``wanted`` documents reach up, and the share of that step itself that is needed."""
    for step in sorted(counts, reverse=True):
        if counts[step] >= wanted:
            return step, wanted / counts[step]
        wanted -= counts[step]
    return min(counts, default=1), 1.0


def _search(seen: DataFrame, meta: Sequence[str]) -> Callable[[list[View], int, float], list[tuple[np.ndarray, np.ndarray]]]:
    """The search for the surest among all documents ``seen``.

    They are rated in the tasks, and counted by narrow steps of their log odds,
    which tells from where on they are wanted. Of the lowest step a share is
    drawn by hash. Only the wanted documents leave the tasks.
    """
    sides = [(view, label) for view in (0, 1) for label in (0, 1)]

    def surest(views: list[View], count: int, good: float) -> list[tuple[np.ndarray, np.ndarray]]:
        def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                odds = [v.odds(x) for v, x in zip(views, _features(b, meta), strict=True)]
                steps = [pa.array((np.clip(o, -30, 30) * STEPS).astype(np.int32)) for o in odds]
                yield pa.RecordBatch.from_arrays([*b.columns, *steps], [*b.schema.names, "odds0", "odds1"])

        schema = StructType([*seen.schema, StructField("odds0", IntegerType()), StructField("odds1", IntegerType())])
        rated = seen.mapInArrow(rate, schema)
        step = F.explode(F.array(*[F.struct(F.lit(v).alias("view"), F.col(f"odds{v}").alias("step")) for v in (0, 1)]))
        found = rated.select(step.alias("s")).select("s.*").where(F.abs("step") >= int(SURE * STEPS)).groupBy("view", "step")
        rows = found.agg(F.count(F.lit(1)).alias("n")).collect()  # at most the steps there are
        chosen = []
        for view, label in sides:
            sign = 1 if label else -1
            counts = {sign * r["step"]: r["n"] for r in rows if r["view"] == view and sign * r["step"] > 0}
            lowest, share = _lowest(counts, max(1, round(count * (good if label else 1 - good))))
            sure, drawn = F.col(f"odds{view}") * sign, F.pmod(F.xxhash64("id", "seen"), F.lit(1_000_000)) < share * 1_000_000
            chosen.append(F.lit(bool(counts)) & ((sure > lowest) | ((sure == lowest) & drawn)))
        picked = rated.withColumn("chosen", F.array(*chosen)).where(F.array_contains("chosen", True)).select("seen", *meta, "chosen").toArrow()
        features = _features(picked, meta)
        marks = np.array(picked["chosen"].to_pylist(), bool).reshape(-1, len(sides))
        told = []
        for learner in (0, 1):
            bad, fine = (np.flatnonzero(marks[:, sides.index((1 - learner, label))]) for label in (0, 1))
            told.append((features[learner][np.concatenate([bad, fine])], np.repeat([0.0, 1.0], [len(bad), len(fine)])))
        return told

    return surest


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    metadata: Sequence[str] = ("source", "lang", "n_chars"),
) -> DataFrame:
    """Each document with ``score``, the probability that it is of good quality.

    Returns ``id``, ``text_score`` and ``metadata_score`` (each view alone),
    ``score`` and ``rest``, a struct of the other input columns. The views add
    their evidence: log odds less those before any evidence. Null and empty
    texts have no words, null metadata is a value of its own, of repeated
    labels the larger counts. Labels of one class only give every document
    about that class; with fewer than ``FEWEST_LABELS`` labelled documents
    every score is one half.
    """
    known = (
        labels.where(F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("double").alias("label"))
    )
    share = min(1.0, LABELLED / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(1_000_000 * share))
    meta = [f"m{i}" for i in range(len(metadata))]
    table = docs.select(
        F.col(id_col).alias("id"),
        F.col(text_col).alias("text"),
        *[F.col(c).alias(m) for c, m in zip(metadata, meta, strict=True)],
        others(docs, id_col, text_col).alias("rest"),
    ).join(F.broadcast(known), "id", "left")
    kept = [f for f in table.schema if f.name != "text"]

    def see(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in text_slices(batches, "text"):
            features = [row.tobytes() for row in text_view(b.column("text")).astype(np.float16)]
            yield pa.RecordBatch.from_arrays([*(b.column(f.name) for f in kept), pa.array(features, pa.binary())], [*(f.name for f in kept), "seen"])

    # The text is read once; every round works on its features.
    seen = staged(table.mapInArrow(see, StructType([*kept, StructField("seen", BinaryType())])), "text-features")
    taught = seen.where("label is not null").select("id", "label", "seen", *meta).toArrow().sort_by("id")
    if len(taught) < FEWEST_LABELS:
        views, before = [View(np.zeros(n), 0.0) for n in (TEXT_FEATURES, len(meta) * _BUCKETS)], 0.0
    else:
        search = _search(seen.where("label is null").select("id", "seen", *meta), meta)
        views, before = co_train(_features(taught, meta), taught["label"].to_numpy(), search)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            one, two = (view.odds(x) for view, x in zip(views, _features(b, meta), strict=True))
            chances = [1 / (1 + np.exp(-np.clip(o, -35, 35))) for o in (one, two, one + two - before)]
            yield pa.RecordBatch.from_arrays(
                [b.column("id"), *map(pa.array, chances), b.column("rest")], ["id", "text_score", "metadata_score", "score", "rest"]
            )

    scores = [StructField(c, DoubleType()) for c in ("text_score", "metadata_score", "score")]
    return seen.select("id", "seen", *meta, "rest").mapInArrow(score, StructType([seen.schema["id"], *scores, seen.schema["rest"]]))


def classified_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of all documents of the table folder; a quarter of the ids is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    out = classify_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels").where(~held_out))
    return out.select(F.col("id").alias("doc_id"), "text_score", "metadata_score", "score").select(
        "doc_id", held_out.alias("held_out"), "text_score", "metadata_score", "score", (F.col("score") >= THRESHOLD).alias("kept")
    )
