"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)``, works on all that the stage before
it kept, and returns documents with the same columns; the last returns where
their pieces go. Between stages the documents are written and read back, so a
stage can be repeated on its own and lost executors cost little.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import staged
from tessera.llm.decontamination import mark_contaminated
from tessera.llm.lines import drop_repeated_lines
from tessera.llm.packing import pack_documents
from tessera.llm.simhash import distinct_documents
from tessera.llm.toxicity import THRESHOLD, score_toxicity
from tessera.session import read_table


def _documents(found: DataFrame, docs: DataFrame) -> DataFrame:
    """An operator's ``id``, ``text`` and ``rest`` under the columns of ``docs``."""
    own = {"doc_id": F.col("id"), "text": F.col("text")}
    return found.select(*[own.get(c, F.col(f"rest.`{c}`")).alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity score lets pass; all labels are learnt from."""
    scored = score_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return _documents(scored.where(F.col("score") < THRESHOLD), docs)


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that three or more of them hold; ``n_chars`` follows the text."""
    out = _documents(drop_repeated_lines(docs), docs)
    return out.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else out


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return _documents(distinct_documents(docs), docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no passage with a benchmark item."""
    marked = mark_contaminated(docs, read_table(spark, sf_dir, "benchmark"))
    return _documents(marked.where("n_hit = 0"), docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 4096 ids."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a table folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
