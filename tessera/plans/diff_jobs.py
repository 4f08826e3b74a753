"""Changeset jobs: the new air-quality load against the current canon."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import value_text
from tessera.functions.keys import bucket_latitude, bucket_longitude, bucket_year_month
from tessera.operators.diff import apply_changeset, bag_changeset, changeset
from tessera.operators.ingest import project_rename, with_row_hash
from tessera.operators.joins import join_checked
from tessera.operators.layout import set_aside, valid_rows
from tessera.plans.chunk_store import ChunkStore, chunked, read_chunks, store_schema, write_chunks
from tessera.plans.layout_jobs import AQS_CELL
from tessera.plans.loading import (
    default_stamp,
    latest_committed_stamp,
    load_aqs,
    load_canon,
)
from tessera.session import new_work_dir, read_table
from tessera.spec import AQS_DATA_COLUMNS, DEFAULT_CHUNK_CAP, EPA_AQS, space_first
from tessera.operators.tags import diff_chunk_tag as diff_tag_expr
from pyspark.sql import types as T

DATA = AQS_DATA_COLUMNS


class SchemaDriftError(ValueError):
    pass


def valid_load(spark: SparkSession, root: str) -> DataFrame:
    """Valid loaded air-quality rows (all keys present), data columns only."""
    return valid_rows(load_aqs(spark, root, hashed=False), space_first()).select(*DATA)


def type_name(dt: T.DataType) -> str:
    return {
        "integer": "int",
        "long": "bigint",
        "double": "double",
        "string": "string",
        "date": "date",
        "boolean": "boolean",
        "timestamp": "timestamp",
        "timestamp_ntz": "timestamp",
    }.get(dt.typeName(), dt.simpleString())


def schema_comparison(load: DataFrame, canon: DataFrame) -> DataFrame:
    """One row per column of either side with both types and ``match``.

    Schemas are metadata: the comparison is built on the driver from the two
    schemas, never from data.
    """
    spark = load.sparkSession
    lt = {f.name: type_name(f.dataType) for f in load.schema.fields}
    ct = {f.name: type_name(f.dataType) for f in canon.schema.fields}
    names = list(dict.fromkeys([*lt, *ct]))
    rows = [(n, lt.get(n), ct.get(n), n in lt and n in ct and lt[n] == ct[n]) for n in names]
    return spark.createDataFrame(
        rows, "column_name string, load_type string, canon_type string, match boolean"
    )


def check_schemas(load: DataFrame, canon: DataFrame) -> None:
    """Raise before diffing when columns or types differ."""
    bad = [
        r for r in schema_comparison(load, canon).collect() if not r["match"]
    ]
    if bad:
        raise SchemaDriftError(f"load and canon differ: {[tuple(r) for r in bad]}")


def schema_drift_check(spark: SparkSession, root: str) -> DataFrame:
    """Column-by-column comparison of the delivered sources' and the canon's schemas, as stored."""
    return schema_comparison(delivered(spark, root), read_table(spark, root, "aqs_canon"))


def delivered(spark: SparkSession, root: str) -> DataFrame:
    """An empty table with the types the sources came with, before the load casts them.

    Where sources differ, the type that is not the declared one shows.
    """
    declared = load_aqs(spark, root, hashed=False).schema
    types = {f.name: f.dataType for f in declared}
    for spec in EPA_AQS.sources:
        for f in project_rename(read_table(spark, root, spec.table), spec.columns).schema:
            if f.name in types and f.dataType != declared[f.name].dataType:
                types[f.name] = f.dataType
    return spark.createDataFrame([], T.StructType([T.StructField(n, t) for n, t in types.items()]))


def check_delivered(spark: SparkSession, root: str) -> None:
    """Stop before a diff when a column of a source or of the canon is missing, new or of another type."""
    check_schemas(delivered(spark, root), read_table(spark, root, "aqs_canon"))


def aqs_changeset(spark: SparkSession, root: str) -> DataFrame:
    """Set changeset of the valid load against the canon (schemas checked first)."""
    check_delivered(spark, root)
    new = valid_load(spark, root)
    canon = load_canon(spark, root)
    return changeset(new, canon, DATA)


def diff_store(
    spark: SparkSession, root: str, changes: DataFrame, work: str, stamp: str, cap: int = DEFAULT_CHUNK_CAP
) -> DataFrame:
    """Lay a changeset out like the data into the diff store; returns its manifest.

    Inside a cell, changes follow the data order, then the action. Changes
    without a place (a deleted canon row may have none) are set aside and counted.
    """
    layout = space_first(cap=cap)
    hashed = with_row_hash(set_aside(changes, layout, f"{work}/set_aside"), DATA)
    schema = T.StructType([hashed.schema[c] for c in [*DATA, "row_hash", "action"]])
    store = ChunkStore(f"{work}/diffs", EPA_AQS.name, layout, stamp)
    with chunked(hashed, store, tiebreak=("row_hash", "action")) as rows:
        identity = write_chunks(rows, store, schema.names)
        counts = read_chunks(spark, store, store_schema(schema)).groupBy("source", "chunk").agg(
            F.sum((F.col("action") == 1).cast("long")).alias("additions"),
            F.sum((F.col("action") == 0).cast("long")).alias("deletions"),
        )
        manifest = join_checked(identity, counts, ["source", "chunk"])
        manifest.write.parquet(f"{store.manifest_path}/chunks")
    return spark.read.parquet(f"{store.manifest_path}/chunks")


def diff_aqs_against_canon(spark: SparkSession, root: str) -> DataFrame:
    """Rows added (1) and deleted (0) by the new load; also written as a diff store."""
    work = new_work_dir(spark, "diff")
    path = f"{work}/changeset"
    aqs_changeset(spark, root).write.parquet(path)
    changes = spark.read.parquet(path)
    diff_store(spark, root, changes, work, default_stamp(spark, root))
    return changes


def diff_changeset_bag(spark: SparkSession, root: str) -> DataFrame:
    """Multiset changeset: changed repeat counts show as added or deleted copies."""
    check_delivered(spark, root)
    new = valid_load(spark, root)
    canon = load_canon(spark, root)
    return bag_changeset(new, canon, DATA)


def diff_chunks(spark: SparkSession, root: str, cap: int = DEFAULT_CHUNK_CAP) -> DataFrame:
    """The changeset laid out as chunks in its own store, one row per chunk."""
    work = new_work_dir(spark, "diff-chunks")
    path = f"{work}/changeset"
    aqs_changeset(spark, root).write.parquet(path)
    m = diff_store(spark, root, spark.read.parquet(path), work, default_stamp(spark, root), cap)
    return m.select(*AQS_CELL, "part", "num_rows", "additions", "deletions")


def diff_chunk_tag(
    spark: SparkSession, root: str, stamp: str | None = None, canon_stamp: str | None = None
) -> DataFrame:
    """Changeset chunk tags, each naming its parent canon chunk (part 0 of the cell)."""
    stamp = stamp or default_stamp(spark, root)
    canon_stamp = canon_stamp or latest_committed_stamp(spark, root)
    work = new_work_dir(spark, "diff-tags")
    path = f"{work}/changeset"
    aqs_changeset(spark, root).write.parquet(path)
    m = diff_store(spark, root, spark.read.parquet(path), work, stamp)
    layout = space_first()
    canon = valid_rows(load_canon(spark, root), layout)
    from tessera.operators.layout import with_cells
    from tessera.operators.tags import chunk_tag as tag_expr

    canon_cells = (
        with_cells(canon, layout)
        .select(*AQS_CELL)
        .distinct()
        .withColumn("part", F.lit(0))
        .withColumn("parent_tag", tag_expr(EPA_AQS.name, layout, F.col("source"), canon_stamp))
        .drop("part")
    )
    tagged = join_checked(m, canon_cells, AQS_CELL, how="left")
    return tagged.select(
        *AQS_CELL,
        "part",
        "parent_tag",
        diff_tag_expr(EPA_AQS.name, layout, F.col("source"), F.col("parent_tag"), stamp).alias("tag"),
    )


def apply_diff(spark: SparkSession, root: str) -> DataFrame:
    """Next version rebuilt from the canon and the changeset."""
    return apply_changeset(load_canon(spark, root), aqs_changeset(spark, root), DATA)


def changed_cells_summary(spark: SparkSession, root: str) -> DataFrame:
    """Space-first cells touched by the changeset, with additions and deletions."""
    c = aqs_changeset(spark, root)
    return (
        c.withColumn("lat_bucket", bucket_latitude(F.col("latitude")))
        .withColumn("lng_bucket", bucket_longitude(F.col("longitude")))
        .withColumn("month", bucket_year_month(F.col("date")))
        .groupBy(*AQS_CELL)
        .agg(
            F.sum((F.col("action") == 1).cast("long")).alias("additions"),
            F.sum((F.col("action") == 0).cast("long")).alias("deletions"),
        )
    )


def changes_by_source_month(spark: SparkSession, root: str) -> DataFrame:
    """Additions and deletions per source and month of the reading."""
    c = aqs_changeset(spark, root)
    return (
        c.withColumn("month", bucket_year_month(F.col("date")))
        .groupBy("source", "month")
        .agg(
            F.sum((F.col("action") == 1).cast("long")).alias("additions"),
            F.sum((F.col("action") == 0).cast("long")).alias("deletions"),
        )
    )


def site_change_hotspots(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top ``k`` sites per source by changeset rows.

    Changes are counted per site first (partial aggregation), so the ranking
    window sees one row per site, not one per change.
    """
    c = aqs_changeset(spark, root)
    per_site = c.groupBy("source", "site_num", "latitude", "longitude").agg(
        F.count(F.lit(1)).alias("changes")
    )
    w = Window.partitionBy("source").orderBy(
        F.col("changes").desc(),
        F.col("site_num").asc_nulls_first(),
        F.col("latitude").asc(),
        F.col("longitude").asc(),
    )
    ranked = per_site.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= k).select(
        "source", F.col("rank").cast("int"), "site_num", "latitude", "longitude", "changes"
    )


def revision_only_changes(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of canon and load rows that differ only in the revision date."""
    rest = [c for c in DATA if c != "date_last_changed"]
    new = valid_load(spark, root).select(*rest, F.col("date_last_changed").alias("new_date_last_changed")).distinct()
    old = load_canon(spark, root).select(*rest, F.col("date_last_changed").alias("old_date_last_changed")).distinct()
    cond = None
    for c in rest:
        e = new[c].eqNullSafe(old[c])
        cond = e if cond is None else cond & e
    pairs = new.join(old, cond, "inner").filter(
        ~new["new_date_last_changed"].eqNullSafe(old["old_date_last_changed"])
    )
    return pairs.select(
        *[new[c] for c in rest], old["old_date_last_changed"], new["new_date_last_changed"]
    )


# What makes two air-quality rows the same reading.
READING = ["source", "site_num", "latitude", "longitude", "date", "sample_duration", "pollutant_standard"]


def edited_values(spark: SparkSession, root: str) -> DataFrame:
    """What the new load revised, value by value.

    A reading with exactly one deleted and one added row was edited; each
    column that differs gives a row with the old and the new value as text.
    Changes that cannot be paired this way go to a table of their own.
    """
    work = new_work_dir(spark, "edited-values")
    aqs_changeset(spark, root).write.parquet(f"{work}/changeset")
    changes = spark.read.parquet(f"{work}/changeset")
    values = [c for c in DATA if c not in READING]
    added, row = F.col("action") == 1, F.struct(*values)
    readings = changes.groupBy(*READING).agg(
        F.count_if(added).alias("additions"),
        F.count_if(~added).alias("deletions"),
        F.max(F.when(~added, row)).alias("old"),
        F.max(F.when(added, row)).alias("new"),
    )
    paired = (F.col("additions") == 1) & (F.col("deletions") == 1)
    rest = readings.where(~paired).select(*READING)
    join_checked(changes, rest, READING, how="left_semi", null_safe=True).write.parquet(f"{work}/unpaired")
    types = {f.name: f.dataType for f in changes.schema}
    each = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                value_text(F.col(f"old.{c}"), types[c]).alias("old_value"),
                value_text(F.col(f"new.{c}"), types[c]).alias("new_value"),
                F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")).alias("same"),
            )
            for c in values
        ]
    )
    edits = readings.where(paired).select(*READING, F.explode(each).alias("edit")).where(~F.col("edit.same"))
    return edits.select(*READING, "edit.column_name", "edit.old_value", "edit.new_value")


def upsert_canon(spark: SparkSession, root: str) -> DataFrame:
    """New canon from the old one and the changeset, rewriting only changed cells; its distinct rows."""
    from tessera.plans.versioning import upsert_version

    return upsert_version(spark, root).rows


def upsert_canon_rewritten_chunks(spark: SparkSession, root: str, cap: int = DEFAULT_CHUNK_CAP) -> DataFrame:
    """Which chunks merging the new load into the stored canon rewrites, adds, removes or keeps."""
    from tessera.plans.versioning import upsert_version

    return upsert_version(spark, root, cap=cap).chunks
