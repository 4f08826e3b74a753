"""Changesets of a long version history, merged over doubling distances.

Applying one changeset after another costs a step per version. Here a merged
changeset leads from version ``i`` to version ``i + d`` for every ``d`` = 1, 2,
4 ... and every multiple ``i`` of ``d``; any version opens from the first one
through as many changesets as its number has binary ones. Each distance is
made from the one before in a single aggregation, whatever the number of versions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.versions import validity_runs, version_rows
from tessera.plans.loading import load_canon
from tessera.plans.version_jobs import VersionError, changes_of, versions_of
from tessera.session import new_work_dir
from tessera.spec import AQS_DATA_COLUMNS


@dataclass(frozen=True)
class SkipChanges:
    """Stored merged changesets between the ``versions`` (oldest first) of one history."""

    root: str
    versions: Sequence[str]
    columns: Sequence[str]

    @property
    def spans(self) -> list[int]:
        return [1 << k for k in range(len(self.versions).bit_length()) if 1 << k < len(self.versions)]

    def _path(self, span: int) -> str:
        return f"{self.root}/changesets/span={span}"

    def build(self, first: DataFrame, steps: DataFrame) -> None:
        """Store the ``first`` version's rows, and all distances made of ``steps``.

        ``steps`` holds the changesets between neighbours: data columns,
        ``start`` (number of the version that it is applied to) and ``action``.
        """
        spark = first.sparkSession
        first.select(*self.columns).write.parquet(f"{self.root}/first")
        names = [*self.columns, "start", "action"]
        for span in self.spans:
            if span > 1:
                half = spark.read.parquet(self._path(span // 2))
                steps = self._joined(half.where(half.start - half.start % span + span < len(self.versions)), span)
            # A folder per start: opening a version reads the folders on its way.
            steps.select(*names, F.col("start").alias("from")).repartition("from", F.xxhash64(*self.columns)).write.partitionBy(
                "from"
            ).parquet(self._path(span))

    def _joined(self, half: DataFrame, span: int) -> DataFrame:
        """Two changesets in a row as one. What changes and changes back is in neither action."""
        start = half.start - half.start % span
        both = half.groupBy(*self.columns, start.alias("joined")).agg(
            F.min_by("action", "start").alias("before"), F.max_by("action", "start").alias("action")
        )
        # First added means that the start lacked the row, last added that the end holds it.
        return both.where("before = action").withColumnRenamed("joined", "start")

    def read(self, spark: SparkSession, start: int, span: int) -> DataFrame:
        """The changeset from version number ``start`` to ``start + span``."""
        if span not in self.spans or start % span or start + span >= len(self.versions):
            raise VersionError(f"no merged changeset leads over {span} versions from number {start}")
        return spark.read.parquet(self._path(span)).where(F.col("from") == start).select(*self.columns, "start", "action")

    def steps_to(self, number: int) -> list[tuple[int, int]]:
        """Start and span of each changeset on the way from the first version to ``number``."""
        way, at = [], 0
        for span in reversed(self.spans):
            if number - at >= span:
                way.append((at, span))
                at += span
        return way

    def open(self, spark: SparkSession, version: str) -> DataFrame:
        """The distinct rows of a version: the last changeset that names a row decides."""
        if version not in self.versions:
            raise VersionError(f"{version} is not in this history")
        rows = spark.read.parquet(f"{self.root}/first").select(*self.columns, F.lit(-1).alias("start"), F.lit(1).alias("action"))
        for start, span in self.steps_to(list(self.versions).index(version)):
            rows = rows.unionByName(self.read(spark, start, span))
        last = rows.groupBy(*self.columns).agg(F.max_by("action", "start").alias("action"))
        return last.where("action = 1").select(*self.columns)


def build_skip_changes(spark: SparkSession, root: str, work: str | None = None) -> SkipChanges:
    """Merged changesets of all committed air-quality versions."""
    versions = versions_of(spark, root)
    names = [r["version"] for r in versions.orderBy("rank").select("version").collect()]
    canon, changes = load_canon(spark, root), changes_of(spark, root, versions)
    history = SkipChanges(work or new_work_dir(spark, "skip-changes"), names, AQS_DATA_COLUMNS)
    # A row comes with the first version of each run that holds it and goes after the last. Ranks start at 1.
    turns = F.array(
        F.struct((F.col("first") - 2).alias("start"), F.lit(1).alias("action")),
        F.struct((F.col("until") - 2).alias("start"), F.lit(0).alias("action")),
    )
    runs = validity_runs(canon, changes, AQS_DATA_COLUMNS).select(*AQS_DATA_COLUMNS, F.explode(turns).alias("turn"))
    steps = runs.select(*AQS_DATA_COLUMNS, "turn.start", "turn.action").where("start >= 0")
    history.build(version_rows(canon, changes.where("rank > 1"), AQS_DATA_COLUMNS, 1), steps)
    return history


def consolidate_version_changesets(spark: SparkSession, root: str) -> DataFrame:
    """Every merged changeset of the air-quality history, with the rows it adds and deletes."""
    history = build_skip_changes(spark, root)
    names = history.versions
    every = [(i, s, names[i], names[i + s]) for s in history.spans for i in range(0, len(names) - s, s)]
    out = spark.createDataFrame(every, "start int, span int, from_version string, to_version string")
    if not every:
        return out.selectExpr("from_version", "to_version", "span", "0L as additions", "0L as deletions")
    counts = (
        spark.read.parquet(f"{history.root}/changesets")
        .groupBy("start", "span")
        .agg(F.count_if(F.col("action") == 1).alias("additions"), F.count_if(F.col("action") == 0).alias("deletions"))
    )
    filled = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("additions", "deletions")]
    return out.join(counts, ["start", "span"], "left").select("from_version", "to_version", "span", *filled)
