"""Find exact copies of texts, looking new deliveries up among those known before.

The distinct digests of the texts known before stand in an index: a minimal
perfect hash for every bucket, whose slots hold the full digest and which row
keeps the text. New texts are looked up there, digest against digest; those
not found form groups among themselves. Digests alone are shuffled, and each
one once for every task that met it, however often its text is repeated.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import staged, with_groups
from tessera.llm.perfect_hash import PerfectHash
from tessera.session import read_table

# Digests that a bucket of the index is meant to hold.
BUCKET_DIGESTS = 50_000
_SPACES = r"[\x20\x09-\x0D]+"


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", known: Column | None = None) -> DataFrame:
    """Staged rows ``row`` (a number of its own), ``id``, ``known`` and ``digest``.

    ``digest`` is the SHA-256 of the text with each run of white space as one
    space; a null text counts as an empty one.
    """
    text = F.regexp_replace(F.coalesce(F.col(text_col).cast("string"), F.lit("")), _SPACES, " ")
    return staged(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(id_col).alias("id"),
            F.coalesce(known if known is not None else F.lit(False), F.lit(False)).alias("known"),
            F.unhex(F.sha2(text, 256)).alias("digest"),
        ),
        "text-digests",
    )


def _grouped(rows: DataFrame, buckets: int) -> DataFrame:
    """One row per digest: the row that keeps it (smallest id, null last) and how many there are."""
    first = F.min(F.struct(F.col("id").isNull().alias("nameless"), "id", "row"))
    return (
        rows.groupBy("digest")
        .agg(first.alias("keeper"), F.count(F.lit(1)).alias("size"))
        .select("digest", "keeper.id", "keeper.row", "size", F.pmod(F.xxhash64("digest"), F.lit(buckets)).alias("bucket"))
    )


def _words(digests: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(digests.to_pylist()), np.uint64).reshape(-1, 4)


def index_digests(rows: DataFrame, buckets: int) -> DataFrame:
    """The index of the distinct digests of ``rows``: one row per bucket, staged for later deliveries."""
    kind = rows.schema["id"].dataType.simpleString()

    def build(table: pa.Table) -> pa.Table:
        digests = _words(table.column("digest"))
        hashed = PerfectHash.of(digests)
        order = pa.array(np.argsort(hashed.slots(digests)))
        slots = table.take(order)
        one = {"bucket": [table.column("bucket")[0].as_py()], "sizes": [hashed.sizes], "bits": [hashed.packed()]}
        one["digests"] = [digests[order.to_numpy()].tobytes()]
        lists = {c: pa.ListArray.from_arrays([0, len(slots)], slots.column(c).combine_chunks()) for c in ("id", "row", "size")}
        return pa.table(one | lists)

    schema = f"bucket long, sizes array<long>, bits binary, digests binary, id array<{kind}>, row array<long>, size array<long>"
    return staged(_grouped(rows, buckets).groupBy("bucket").applyInArrow(build, schema), "digest-index")


def look_up(rows: DataFrame, index: DataFrame, buckets: int) -> DataFrame:
    """All groups of equal digests, of ``rows`` and the index together.

    Returns ``digest``, ``keep_id``, ``keep_row`` and ``size``.
    """
    kind = rows.schema["id"].dataType.simpleString()
    names = ["digest", "id", "row", "size"]

    def match(new: pa.Table, known: pa.Table) -> pa.Table:
        new = new.select(names)
        if not len(known):
            return new.rename_columns(["digest", "keep_id", "keep_row", "size"])
        slots = known.slice(0, 1).combine_chunks()
        held = slots.column("digests")[0].as_py()
        hashed = PerfectHash.unpacked(np.array(slots.column("sizes")[0].as_py(), np.int64), slots.column("bits")[0].as_py())
        digests = np.frombuffer(held, np.uint64).reshape(-1, 4)
        asked = _words(new.column("digest"))
        slot = hashed.slots(asked)
        found = (slot >= 0) & (digests[slot] == asked).all(1)
        old = pa.table(
            {"digest": pa.array([held[i : i + 32] for i in range(0, len(held), 32)], pa.binary())}
            | {c: slots.column(c).chunk(0).flatten() for c in names[1:]}
        )
        # Repeats add to the group of their slot, and keep its text if their id is smaller.
        size = old.column("size").to_numpy().copy()
        size[slot[found]] += new.column("size").to_numpy()[found]
        keepers = old.select(["id", "row"]).to_pylist()
        order = lambda k: (k["id"] is None, k["id"], k["row"]) if k["id"] is not None else (True, 0, k["row"])
        for s, k in zip(slot[found].tolist(), new.select(["id", "row"]).filter(pa.array(found)).to_pylist(), strict=True):
            keepers[s] = min(keepers[s], k, key=order)
        own = pa.table(
            {
                "digest": old.column("digest"),
                "id": pa.array([k["id"] for k in keepers], old.schema.field("id").type),
                "row": pa.array([k["row"] for k in keepers], pa.int64()),
                "size": pa.array(size),
            }
        )
        apart = new.filter(pa.array(~found)).cast(own.schema)
        return pa.concat_tables([own, apart]).rename_columns(["digest", "keep_id", "keep_row", "size"])

    return (
        _grouped(rows, buckets)
        .groupBy("bucket")
        .cogroup(index.groupBy("bucket"))
        .applyInArrow(match, f"digest binary, keep_id {kind}, keep_row long, size long")
    )


def mark_repeats(docs: DataFrame, known: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row, which row of equal text stays.

    ``known`` tells the rows that were there before from new ones; it decides
    which digests are indexed and which are looked up, not which row stays.
    Texts are equal if they differ in no more than the white space between
    words. Of equal texts the row with the smallest id stays; null ids come
    last, and of rows that share id and text one stays.

    Returns ``id``, ``keep_id``, ``group_size``, ``kept`` and ``digest``
    (binary). A null text counts as an empty one. Other columns are ignored.
    """
    rows = text_digests(docs, id_col, text_col, known)
    buckets = rows.count() // BUCKET_DIGESTS + 1
    index = index_digests(rows.where("known"), buckets)
    groups = staged(look_up(rows.where("not known"), index, buckets).where("size > 1"), "repeated-texts")
    return with_groups(rows, groups, "digest", "size").select(
        "id",
        F.when(F.col("size").isNull(), F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("size").isNull() | (F.col("row") == F.col("keep_row"))).alias("kept"),
        "digest",
    )


def repeated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document of the table folder: which document of equal text stays, and how many share it.

    Ids grow with time: those up to the middle one are the texts known before.
    """
    docs = read_table(spark, root, "documents")
    middle = docs.agg(F.percentile_approx("doc_id", 0.5)).first()[0]
    return mark_repeats(docs, F.col("doc_id") <= F.lit(middle)).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )
