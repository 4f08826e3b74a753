"""Per-chunk Bloom filters built with Spark aggregates.

A filter has ``m`` bits in 64-bit words; a key sets ``k`` bits chosen by
double hashing of two independent 64-bit hashes. Filters are built with a
partial ``bit_or`` per (chunk, word), so building costs one shuffle of at
most (chunks x words) small rows, and stored as ``map<int, bigint>`` of the
non-zero words. A lookup computes the key's bits and keeps chunks whose
words have all of them set: no false negatives, false positives at the
rate ``(1 - e^(-k n / m))^k``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_bits(key: Sequence[Column], m: Column | int, k: int) -> Column:
    """Array of the ``k`` bit positions (0..m-1) of a key."""
    h1 = F.xxhash64(*key)
    h2 = F.hash(*key).cast("long")
    mm = F.lit(m) if isinstance(m, int) else m
    return F.array(*[F.pmod(h1 + F.lit(i) * h2, mm) for i in range(k)])


def build_filters(
    rows: DataFrame, chunk_cols: Sequence[str], key: Sequence[str], fp_rate: float = 0.01
) -> DataFrame:
    """One Bloom filter per chunk, sized from the chunk's distinct key count."""
    keys = rows.select(*chunk_cols, *key).distinct()
    sizes = keys.groupBy(*chunk_cols).agg(F.count(F.lit(1)).alias("keys"))
    n = F.greatest(F.col("keys"), F.lit(1))
    m = ((F.ceil(-n * F.lit(math.log(fp_rate)) / F.lit(math.log(2) ** 2) / 64) * 64)).cast("long")
    k = _hash_count(fp_rate)
    sized = sizes.withColumn("bits", F.greatest(m, F.lit(64)).cast("long")).withColumn("hashes", F.lit(k))
    with_bits = keys.join(sized, list(chunk_cols)).withColumn(
        "pos", F.explode(key_bits([F.col(c) for c in key], F.col("bits"), k))
    )
    words = with_bits.groupBy(*chunk_cols, (F.col("pos") / 64).cast("int").alias("word")).agg(
        F.bit_or(_bit((F.col("pos") % 64).cast("int"))).alias("w")
    )
    filters = words.groupBy(*chunk_cols).agg(
        F.map_from_entries(F.collect_list(F.struct("word", "w"))).alias("bloom")
    )
    return sized.join(filters, list(chunk_cols))


def _bit(i: Column) -> Column:
    """The 64-bit word with only bit ``i`` set."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), i)


def _hash_count(fp_rate: float) -> int:
    return max(1, round(-math.log(fp_rate) / math.log(2)))


def might_contain(bits: Column, bloom: Column) -> Column:
    """True when every bit of ``bits`` is set in ``bloom``."""
    return F.forall(
        bits,
        lambda p: (
            F.coalesce(F.element_at(bloom, (p / 64).cast("int")), F.lit(0).cast("long"))
            .bitwiseAND(_bit((p % 64).cast("int")))
            != 0
        ),
    )
