"""Pack tokenised documents into training sequences of a fixed length.

One pass tokenises the documents and cuts the long ones. How many pieces
there are of each length is all that packing needs to know: at most
``capacity`` numbers, whatever the corpus, which ``bin_completion`` turns
into fillings. Each piece then finds its place from its rank among the
pieces of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.bin_completion import Filling, pack
from tessera.llm.common import LocalRank, numbered, runs, staged, text_slices, this_task
from tessera.llm.subwords import encoder, tokenizer_path
from tessera.session import read_table

CAPACITY = 4096
END_ID = 1

_PIECE = "{id} {type}, piece int, start long, length long, ids_crc32 long, ids binary"


def pack_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = CAPACITY,
    end_id: int = END_ID,
    tokenizer: str | None = None,
    with_ids: bool = False,
) -> DataFrame:
    """Where every piece of every document goes, in few sequences.

    A document is its subword ids and ``end_id``; one longer than ``capacity``
    is cut into full pieces and a last one. Returns per piece: the id column,
    ``piece``, ``start`` (ids before it in its document), ``length``,
    ``ids_crc32``, ``sequence_id``, ``offset`` and, on request, the ``ids``
    themselves (little-endian unsigned 32-bit).

    A null or empty text is the end id alone. Repeated rows are packed each
    on its own. An empty table gives no pieces. Other columns are ignored.
    """
    path = tokenizer or tokenizer_path()
    kind = docs.schema[id_col].dataType.simpleString()
    schema = _PIECE.format(id="id", type=kind) + ", _part int, _rank long"
    fields = ["piece", "start", "length", "ids_crc32", "ids"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, rank, part = encoder(path).encode, LocalRank(), this_task()
        for batch in text_slices(batches, "text"):
            ids, stops = encode(batch.column("text"))
            ends = np.arange(len(stops))
            flat = np.insert(ids.astype("<u4"), stops, end_id)  # the end id closes each text
            first, size = runs(stops + ends + 1)
            count = -(-size // capacity)
            doc = np.repeat(ends, count)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
            start = piece * capacity
            length = np.minimum(size[doc] - start, capacity)
            at = first[doc] + start
            parts = [flat[a : a + n].tobytes() for a, n in zip(at.tolist(), length.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").take(pa.array(doc)),
                    pa.array(piece, pa.int32()),
                    pa.array(start),
                    pa.array(length),
                    pa.array([zlib.crc32(p) for p in parts], pa.int64()),
                    pa.array(parts if with_ids else [None] * len(parts), pa.binary()),
                    pa.array(np.full(len(doc), part), pa.int32()),
                    pa.array(rank(length)),
                ],
                ["id", *fields, "_part", "_rank"],
            )

    pieces = staged(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(cut, schema), "pieces")
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    place = _places(pack(counts, capacity), capacity)
    placed = numbered(pieces, "length", "_nth").mapInArrow(
        place, _PIECE.format(id="id", type=kind) + ", sequence_id long, offset long"
    )
    return placed.select(
        F.col("id").alias(id_col), *fields[: 5 if with_ids else 4], "sequence_id", "offset"
    )


def _places(fillings: list[tuple[Filling, int]], capacity: int):
    """A function from (length, rank among that length) to sequence and offset.

    The copies of one length in one use of a filling have consecutive ranks.
    The table has one row per filling and length: a few times ``capacity``.
    """
    rows, sequence, given = [], 0, {}
    for filling, times in fillings:
        offset = 0
        for length, copies in filling:
            rank = given.get(length, 0)
            rows.append((length, rank, sequence, copies, offset))
            given[length] = rank + copies * times
            offset += copies * length
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    starts = np.searchsorted(table[:, 0], np.arange(capacity + 2))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, nth = (batch.column(c).to_numpy() for c in ("length", "_nth"))
            row = np.empty(len(length), np.int64)
            for k in np.unique(length):
                own, a, b = length == k, starts[k], starts[k + 1]
                row[own] = a + np.searchsorted(table[a:b, 1], nth[own], "right") - 1
            _, rank, first, copies, offset = table[row].T
            use, copy = np.divmod(nth - rank, copies)
            names = ["id", "piece", "start", "length", "ids_crc32", "ids"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), pa.array(first + use), pa.array(offset + copy * length)],
                [*names, "sequence_id", "offset"],
            )

    return place


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents of the table folder packed into sequences of 4096 ids."""
    return pack_documents(read_table(spark, root, "documents"))
