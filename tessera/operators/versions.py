"""Version resolution from the current snapshot and the logged changesets.

Committed versions are ranked by publish time; the latest is the current
snapshot (the canon). Version ``v``'s changeset has additions ``A_v`` and
deletions ``D_v``; the version before ``v`` is ``(v - A_v) ∪ D_v``.

Instead of applying changesets one after another (one shuffle per version),
every needed version is resolved in a single aggregation: for a row, the
earliest changeset *after* the target version that touches the row decides
whether the row is in the target (a deletion there means it was present, an
addition that it was not; a deletion wins over an addition of the same
version, since it is applied last). Rows no later changeset touches are in
the target exactly when they are in the canon.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.joins import join_checked

COMMITTED = "committed"


def committed_versions(log: DataFrame, dataset: str) -> DataFrame:
    """Distinct committed versions of ``dataset`` with ``rank`` 1..K by publish time.

    Ranks are numbered per dataset over the version log (one row per
    publish).
    """
    c = (
        log.filter((F.col("dataset") == dataset) & (F.col("status") == COMMITTED))
        .select("dataset", "version", "published_at", "parent_version")
        .distinct()
    )
    w = Window.partitionBy("dataset").orderBy(F.col("published_at").asc(), F.col("version").asc())
    return c.withColumn("rank", F.row_number().over(w)).drop("dataset")


def version_rank(versions: DataFrame, version: str) -> int | None:
    """Rank of one committed version (a scalar brought to the driver)."""
    r = versions.filter(F.col("version") == version).agg(F.max("rank")).first()[0]
    return None if r is None else int(r)


def rank_at(versions: DataFrame, when) -> int | None:
    """Rank of the latest committed version published at or before ``when``."""
    # The bound is cast from its text to the column's own type, so neither a
    # Python nor a session time zone shifts it.
    kind = versions.schema["published_at"].dataType.simpleString()
    bound = F.lit(str(when)).cast(kind)
    r = versions.filter(F.col("published_at") <= bound).agg(F.max("rank")).first()[0]
    return None if r is None else int(r)


def ranked_changes(diffs: DataFrame, versions: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Changeset rows of committed versions only, with the version's rank.

    ``member`` says whether the row is in the version *before* (1 for a
    deletion, 0 for an addition) and ``pri`` orders a deletion first.
    """
    ranked = join_checked(diffs, versions.select("version", "rank"), ["version"])
    return ranked.select(
        *columns,
        F.col("rank"),
        F.when(F.col("action") == 0, F.lit(0)).otherwise(F.lit(1)).alias("pri"),
        F.when(F.col("action") == 0, F.lit(1)).otherwise(F.lit(0)).alias("member"),
    )


def _events(canon: DataFrame, changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    return canon.select(
        *columns,
        F.lit(None).cast("int").alias("rank"),
        F.lit(None).cast("int").alias("pri"),
        F.lit(None).cast("int").alias("member"),
        F.lit(1).alias("_canon"),
    ).unionByName(changes.select(*columns, "rank", "pri", "member", F.lit(0).alias("_canon")))


def _member_after(target_rank: int) -> Column:
    op = F.struct(F.col("rank"), F.col("pri"), F.col("member"))
    return F.min(F.when(F.col("rank") > F.lit(target_rank), op))


def membership(
    canon: DataFrame,
    changes: DataFrame,
    columns: Sequence[str],
    targets: Mapping[str, int],
) -> DataFrame:
    """Distinct rows with one boolean column per target (name -> version rank)."""
    ev = _events(canon, changes, columns)
    aggs = [F.max("_canon").alias("_canon")]
    for name, r in targets.items():
        aggs.append(_member_after(r).alias(f"_op_{name}"))
    g = ev.groupBy(*columns).agg(*aggs)
    outs = [
        F.coalesce(F.col(f"_op_{name}.member") == 1, F.col("_canon") == 1).alias(name)
        for name in targets
    ]
    return g.select(*columns, *outs)


def version_rows(
    canon: DataFrame, changes: DataFrame, columns: Sequence[str], target_rank: int
) -> DataFrame:
    """Distinct rows of the committed version with rank ``target_rank``."""
    m = membership(canon, changes, columns, {"_in": target_rank})
    return m.filter(F.col("_in")).select(*columns)


def version_diff(
    canon: DataFrame, changes: DataFrame, columns: Sequence[str], rank_from: int, rank_to: int
) -> DataFrame:
    """Rows of version ``rank_to`` absent from ``rank_from`` (1) and the reverse (0)."""
    m = membership(canon, changes, columns, {"_a": rank_from, "_b": rank_to})
    return m.filter(F.col("_a") != F.col("_b")).select(
        *columns, F.col("_b").cast("int").alias("action")
    )


def validity_runs(canon: DataFrame, changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each distinct row with every unbroken run of versions that hold it.

    ``first`` is the rank of the run's first version, ``until`` that of the
    first version after it (null if the latest one still holds the row).
    """
    op = F.struct(F.col("rank"), F.col("pri"), F.col("member"))
    seen = _events(canon, changes, columns).groupBy(*columns).agg(
        F.max("_canon").alias("_canon"),
        F.array_sort(F.collect_set(F.when(F.col("rank").isNotNull(), op))).alias("_ops"),
    )
    # Of one version's operations the first decides what the version before held.
    seen = seen.withColumn(
        "_ops", F.filter("_ops", lambda x, i: (i == 0) | (x["rank"] != F.get("_ops", i - 1)["rank"]))
    )
    # From each rank on, up to the next one, the row is held or not.
    starts = F.concat(F.array(F.lit(1)), F.transform("_ops", lambda x: x["rank"]))
    held = F.concat(F.transform("_ops", lambda x: x["member"]), F.array("_canon"))
    seen = seen.withColumn("_spans", F.arrays_zip(starts.alias("rank"), held.alias("held")))
    # An operation of the first version leaves no version before it.
    seen = seen.withColumn(
        "_spans", F.filter("_spans", lambda x, i: (i > 0) | (F.coalesce(F.get("_ops", F.lit(0))["rank"], F.lit(2)) > 1))
    )
    turns = F.filter(
        "_spans", lambda x, i: x["held"] != F.when(i == 0, F.lit(0)).otherwise(F.get("_spans", i - 1)["held"])
    )
    # Turns alternate: held, not held, held, ...
    seen = seen.withColumn("_turns", turns).where(F.size("_turns") > 0)
    runs = F.transform(
        F.sequence(F.lit(0), F.size("_turns") - 1, F.lit(2)),
        lambda i: F.struct(F.get("_turns", i)["rank"].alias("first"), F.get("_turns", i + 1)["rank"].alias("until")),
    )
    return seen.select(*columns, F.explode(runs).alias("_run")).select(*columns, "_run.first", "_run.until")


def version_sizes_and_consistency(
    canon: DataFrame, changes: DataFrame, columns: Sequence[str], latest_rank: int
) -> tuple[DataFrame, DataFrame]:
    """Distinct row count of every committed version, and changeset consistency.

    Returns ``(sizes, broken)``: ``sizes`` has (rank, num_rows) for ranks
    1..latest; ``broken`` has (rank, bad) where ``bad`` counts rows of version
    ``rank``'s changeset that contradict version ``rank`` itself (an addition
    missing from it or a deletion present in it).

    Per distinct row the operations are few (at most two per version), so
    they are gathered into a small array; membership is constant between
    operations, which gives intervals of versions, counted with +1/-1 marks.
    """
    ev = _events(canon, changes, columns)
    op = F.struct(F.col("rank"), F.col("pri"), F.col("member"))
    g = ev.groupBy(*columns).agg(
        F.max("_canon").alias("_canon"),
        F.array_sort(F.collect_set(F.when(F.col("rank").isNotNull(), op))).alias("ops"),
    )
    # First operation of each version only (a deletion sorts before an addition).
    firsts = F.filter(
        "ops",
        lambda x, i: F.when(i == 0, F.lit(True)).otherwise(
            x["rank"] != F.try_element_at("ops", F.greatest(i, F.lit(1)))["rank"]
        ),
    )
    g = g.select("_canon", "ops", firsts.alias("firsts"))
    k = F.size("firsts")
    # Interval j covers ranks [lo_j, hi_j] with membership member_j; the last
    # interval, after every operation, follows the canon.
    intervals = F.transform(
        F.sequence(F.lit(0), k),
        lambda j: F.struct(
            F.when(j == 0, F.lit(1)).otherwise(F.try_element_at("firsts", F.greatest(j, F.lit(1)))["rank"]).alias("lo"),
            F.when(j == k, F.lit(latest_rank))
            .otherwise(F.try_element_at("firsts", j + 1)["rank"] - 1)
            .alias("hi"),
            F.when(j == k, F.col("_canon"))
            .otherwise(F.try_element_at("firsts", j + 1)["member"])
            .alias("member"),
        ),
    )
    iv = g.select(F.explode(intervals).alias("iv")).select("iv.*")
    iv = iv.filter((F.col("member") == 1) & (F.col("lo") <= F.col("hi")))
    marks = iv.select(F.col("lo").alias("rank"), F.lit(1).alias("d")).unionByName(
        iv.select((F.col("hi") + 1).alias("rank"), F.lit(-1).alias("d"))
    )
    every_rank = canon.sparkSession.range(1, latest_rank + 1).select(
        F.col("id").cast("int").alias("rank"), F.lit(0).alias("d")
    )
    per_rank = marks.unionByName(every_rank).groupBy("rank").agg(F.sum("d").alias("d"))
    w = Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    sizes = per_rank.select("rank", F.sum("d").over(w).alias("num_rows")).filter(
        F.col("rank") <= latest_rank
    )
    # Consistency: an op of version r checks membership in version r itself,
    # decided by the first operation after r (or the canon).
    ops = g.select("_canon", "firsts", F.explode("ops").alias("op"))
    nxt = F.try_element_at(F.filter("firsts", lambda x: x["rank"] > F.col("op.rank")), F.lit(1))
    in_r = F.coalesce(nxt["member"] == 1, F.col("_canon") == 1)
    bad = F.when(F.col("op.member") == 0, ~in_r).otherwise(in_r)
    broken = ops.groupBy(F.col("op.rank").alias("rank")).agg(
        F.sum(bad.cast("int")).alias("bad")
    )
    return sizes, broken
