"""Chunking jobs over the air-quality and weather sources.

Every job takes ``(spark, root)`` where ``root`` is a table folder, writes
into a fresh work folder under the session's checkpoint root, and returns a
DataFrame read back from what it wrote.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.layout import (
    set_aside,
    valid_rows,
    with_cells,
)
from tessera.operators.ingest import with_row_hash
from tessera.operators.joins import join_checked
from tessera.plans.chunk_files import read_chunk_files, write_chunk_files
from tessera.plans.chunk_store import (
    ChunkStore,
    build_chunk_store,
    chunked,
    described,
    placed,
    read_chunk,
    read_chunks,
    read_manifest,
    staged,
    store_schema,
    write_manifest,
)
from tessera.plans.loading import default_stamp, load_aqs, load_canon, load_gsod
from tessera.session import new_work_dir, path_exists
from tessera.spec import (
    AQS_DATA_COLUMNS,
    DEFAULT_CHUNK_CAP,
    EPA_AQS,
    GSOD_DATA_COLUMNS,
    NOAA,
    Layout,
    by_columns,
    by_day,
    space_first,
    time_first,
)

CHUNK_COLUMNS = ["part", "num_rows", "first_label", "last_label"]
AQS_CELL = ["source", "lat_bucket", "lng_bucket", "month"]
GSOD_CELL = ["lat_bucket", "lng_bucket", "month"]
PLACE_KEYS = ("state_name", "county_name", "site_num", "date")


def aqs_store_schema(df: DataFrame) -> T.StructType:
    return T.StructType([df.schema[c] for c in [*AQS_DATA_COLUMNS, "row_hash"]])


def gsod_store_schema(df: DataFrame) -> T.StructType:
    return T.StructType([df.schema[c] for c in ["source", *GSOD_DATA_COLUMNS, "row_hash"]])


def build_aqs_store(
    spark: SparkSession,
    root: str,
    layout: Layout,
    work: str | None = None,
    version: str | None = None,
    stamp: str | None = None,
    df: DataFrame | None = None,
) -> tuple[ChunkStore, T.StructType, DataFrame]:
    """Write one air-quality chunk store; returns (store, data schema, manifest).

    ``df`` may hold the loaded rows.
    """
    stamp = stamp or default_stamp(spark, root)
    work = work or new_work_dir(spark, f"chunks-{layout.name}")
    df = df if df is not None else load_aqs(spark, root)
    store = ChunkStore(work, EPA_AQS.name, layout, version or stamp)
    schema = aqs_store_schema(df)
    return store, schema, build_chunk_store(spark, df, store, schema, stamp)


def chunk_aqs(spark: SparkSession, root: str, layout: Layout, **kw) -> DataFrame:
    """Write one air-quality chunk store and return its manifest."""
    return build_aqs_store(spark, root, layout, **kw)[2]


def chunk_gsod(
    spark: SparkSession,
    root: str,
    layout: Layout,
    work: str | None = None,
    version: str | None = None,
    stamp: str | None = None,
) -> DataFrame:
    """Write one weather chunk store and return its manifest."""
    stamp = stamp or default_stamp(spark, root)
    work = work or new_work_dir(spark, f"chunks-noaa-{layout.name}")
    df = load_gsod(spark, root, with_source=True)
    store = ChunkStore(work, NOAA.name, layout, version or stamp)
    return build_chunk_store(spark, df, store, gsod_store_schema(df), stamp)


def chunk_aqs_space_first(spark: SparkSession, root: str, cap: int = DEFAULT_CHUNK_CAP) -> DataFrame:
    """Space-first air-quality chunks: one row per (cell, part) with labels."""
    return chunk_aqs(spark, root, space_first(cap=cap)).select(*AQS_CELL, *CHUNK_COLUMNS)


def chunk_aqs_time_first(spark: SparkSession, root: str, cap: int = DEFAULT_CHUNK_CAP) -> DataFrame:
    """Time-first air-quality chunks: one row per (cell, part) with labels."""
    return chunk_aqs(spark, root, time_first(cap=cap)).select(*AQS_CELL, *CHUNK_COLUMNS)


def chunk_gsod_space_first(spark: SparkSession, root: str, cap: int = DEFAULT_CHUNK_CAP) -> DataFrame:
    """Space-first weather chunks."""
    return chunk_gsod(spark, root, space_first(cap=cap)).select(*GSOD_CELL, *CHUNK_COLUMNS)


def chunk_gsod_time_first(spark: SparkSession, root: str, cap: int = DEFAULT_CHUNK_CAP) -> DataFrame:
    """Time-first weather chunks."""
    return chunk_gsod(spark, root, time_first(cap=cap)).select(*GSOD_CELL, *CHUNK_COLUMNS)


def chunk_gsod_manifest(
    spark: SparkSession, root: str, stamp: str = "20240101-000000", cap: int = DEFAULT_CHUNK_CAP
) -> DataFrame:
    """Every file of the space-first weather store with its tag, labels and row count.

    Names, counts and labels are read back from the files themselves; the
    list is kept as a table next to the store.
    """
    df = load_gsod(spark, root, with_source=True)
    store = ChunkStore(new_work_dir(spark, "gsod-manifest"), NOAA.name, space_first(cap=cap), stamp)
    return file_manifest(df, store, gsod_store_schema(df), stamp).drop("source")


def build_file_store(df: DataFrame, store: ChunkStore, schema: T.StructType, stamp: str) -> tuple[DataFrame, DataFrame]:
    """Write one chunk store with a file per chunk; returns its manifest and the files written."""
    df = staged(df, f"{store.manifest_path}/_input")
    with chunked(df, store) as rows:
        files = write_chunk_files(rows, store, schema.names)
        write_manifest(described(rows, store.layout), store, stamp)
    return read_manifest(df.sparkSession, store), files


def file_manifest(df: DataFrame, store: ChunkStore, schema: T.StructType, stamp: str) -> DataFrame:
    """Write a store with a file per chunk, and list its files as they read back, next to the store."""
    chunks, files = build_file_store(df, store, schema, stamp)
    labels = store.layout.label_columns
    stored = read_chunk_files(files, store, [schema[c] for c in labels])
    ends = [(f"{end}_label", f) for end, f in (("first", F.min_by), ("last", F.max_by))]
    found = stored.groupBy("chunk", "filename").agg(
        F.count(F.lit(1)).alias("num_rows"), *[f(c, "row_in_chunk").alias(f"{end}_{c}") for end, f in ends for c in labels]
    )
    found = found.select("chunk", "filename", "num_rows", *[F.struct(*[F.col(f"{end}_{c}").alias(c) for c in labels]).alias(end) for end, _ in ends])
    listed = join_checked(found, chunks.select("chunk", *AQS_CELL, "part", "tag"), ["chunk"])
    path = f"{store.manifest_path}/files"
    listed.select(*AQS_CELL, "part", "filename", "tag", "num_rows", "first_label", "last_label").write.parquet(path)
    return df.sparkSession.read.parquet(path)


def chunk_canon_by_day(spark: SparkSession, root: str, cap: int = DEFAULT_CHUNK_CAP) -> DataFrame:
    """The current canon laid out by source and day, ascending: one row per chunk.

    Rows with a NaN or null key have no place; they are set aside and counted
    next to the store.
    """
    layout, work = by_day(cap=cap), new_work_dir(spark, "canon-by-day")
    placed = with_row_hash(set_aside(load_canon(spark, root), layout, f"{work}/set_aside"), AQS_DATA_COLUMNS)
    manifest = build_aqs_store(spark, root, layout, work=work, df=placed)[2]
    return manifest.select("source", F.col("day").alias("date"), *CHUNK_COLUMNS)


def chunk_aqs_by_place(
    spark: SparkSession, root: str, keys: Sequence[str] = PLACE_KEYS, cap: int = DEFAULT_CHUNK_CAP
) -> DataFrame:
    """Air-quality chunks by state, county, site and year, or by any other columns: one row per chunk.

    Rows without coordinates have a place here. Those that lack one of ``keys``
    are set aside and counted next to the store.
    """
    layout, work = by_columns(keys, cap=cap), new_work_dir(spark, "by-place")
    placed = set_aside(load_aqs(spark, root), layout, f"{work}/set_aside")
    manifest = build_aqs_store(spark, root, layout, work=work, df=placed)[2]
    days = [F.col(f"{end}_label.date").alias(f"{end}_date") for end in ("first", "last")]
    return manifest.select("source", *layout.cell_columns, "part", "num_rows", *days)


def multi_layout_aqs(spark: SparkSession, root: str, cap: int = DEFAULT_CHUNK_CAP) -> DataFrame:
    """Both air-quality layouts from one read of the sources.

    The loaded, fingerprinted rows are written once to a work table; both
    layouts read that table instead of the raw sources.
    """
    stamp = default_stamp(spark, root)
    work = new_work_dir(spark, "multi-layout")
    loaded = f"{work}/_loaded"
    load_aqs(spark, root).write.parquet(loaded)
    df = spark.read.parquet(loaded)
    out = []
    for layout in (space_first(cap=cap), time_first(cap=cap)):
        store = ChunkStore(work, EPA_AQS.name, layout, stamp)
        m = build_chunk_store(spark, df, store, aqs_store_schema(df), stamp)
        out.append(m.select("layout", *AQS_CELL, *CHUNK_COLUMNS))
    return out[0].unionByName(out[1])


def run_dataset_specs(
    spark: SparkSession,
    root: str,
    cap: int = DEFAULT_CHUNK_CAP,
    work: str | None = None,
    stamp: str | None = None,
) -> DataFrame:
    """Every dataset, source and layout in one run: stores and manifests.

    Layout keys are checked against each source's spec columns before any
    work starts; a failing source raises and stops the run. Each dataset's
    load is written once and shared by its layouts.

    A rerun over the same ``work`` folder resumes: every store is built in
    its own attempt folder and marked done by a small table written last, so
    finished stores are reused and an interrupted one is rebuilt in a new
    attempt (its partial files are never read, and nothing is deleted).
    """
    for dataset in (EPA_AQS, NOAA):
        for src in dataset.sources:
            outputs = set(src.columns.values())
            for lay in src.layouts:
                bad = [k for k in lay.key_columns if k not in outputs]
                if bad:
                    raise ValueError(f"{dataset.name}/{src.name}/{lay.name}: unknown keys {bad}")
    stamp = stamp or default_stamp(spark, root)
    work = work or new_work_dir(spark, "datasets")
    loaders = {
        EPA_AQS.name: (lambda: load_aqs(spark, root), aqs_store_schema),
        NOAA.name: (lambda: load_gsod(spark, root, with_source=True), gsod_store_schema),
    }
    parts = []
    for dataset in (EPA_AQS, NOAA):
        load, schema_of = loaders[dataset.name]
        df = None
        for layout in dataset.sources[0].layouts:
            layout = layout.with_cap(cap)
            done = f"{work}/_done/{dataset.name}/{layout.name}/version={stamp}"
            if path_exists(spark, f"{done}/_SUCCESS"):
                manifest_path = spark.read.parquet(done).first()["manifest"]
                m = spark.read.parquet(manifest_path)
            else:
                if df is None:
                    df = staged(load(), f"{work}/_loaded/{dataset.name}/attempt={_attempt()}")
                store = ChunkStore(f"{work}/attempt={_attempt()}", dataset.name, layout, stamp)
                build_chunk_store(spark, df, store, schema_of(df), stamp)
                manifest_path = f"{store.manifest_path}/chunks"
                spark.createDataFrame([(manifest_path,)], "manifest string").coalesce(1).write.mode("append").parquet(done)
                m = spark.read.parquet(manifest_path)
            parts.append(m.select("dataset", "layout", *AQS_CELL, *CHUNK_COLUMNS))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _attempt() -> str:
    import uuid

    return uuid.uuid4().hex[:12]


def chunk_row_positions(spark: SparkSession, root: str, cap: int = DEFAULT_CHUNK_CAP) -> DataFrame:
    """Every valid air-quality row with its space-first cell, part and position, read back from the written store."""
    store, schema, _ = build_aqs_store(spark, root, space_first(cap=cap))
    return stored_positions(spark, store, schema).select(*AQS_CELL, "part", "position", "row_hash")


def stored_positions(spark: SparkSession, store: ChunkStore, schema: T.StructType) -> DataFrame:
    """Stored rows with their cell, part and ``position`` in the cell."""
    return placed(read_chunks(spark, store, store_schema(schema)), store.layout)


def chunk_tag(spark: SparkSession, root: str, stamp: str | None = None) -> DataFrame:
    """Tag of every space-first air-quality chunk for version ``stamp``."""
    stamp = stamp or default_stamp(spark, root)
    m = chunk_aqs(spark, root, space_first(), stamp=stamp)
    return m.select(*AQS_CELL, "part", "tag")


def chunk_manifest(spark: SparkSession, root: str, stamp: str | None = None) -> DataFrame:
    """The space-first manifest as found in storage: file, tag, labels, rows.

    File names, row counts and labels come from the files read back, so
    the result shows what is really stored; it is kept next to the store.
    """
    stamp = stamp or default_stamp(spark, root)
    df = load_aqs(spark, root)
    store = ChunkStore(new_work_dir(spark, "chunk-manifest"), EPA_AQS.name, space_first(), stamp)
    return file_manifest(df, store, aqs_store_schema(df), stamp)


def chunk_key_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Per-key minimum and maximum of every space-first chunk (kept in the manifest)."""
    m = chunk_aqs(spark, root, space_first())
    return m.select(
        *AQS_CELL, "part",
        "min_latitude", "max_latitude", "min_longitude", "max_longitude", "min_date", "max_date",
    )


def write_chunks_csv(spark: SparkSession, root: str) -> DataFrame:
    """Space-first chunks written as CSV with a header, one file per chunk.

    Returns, read back from the files, each chunk's row count.
    """
    df = load_aqs(spark, root)
    store = ChunkStore(new_work_dir(spark, "chunks-csv"), EPA_AQS.name, space_first(), default_stamp(spark, root))
    names = aqs_store_schema(df).names
    with chunked(staged(df, f"{store.manifest_path}/_input"), store) as rows:
        files = write_chunk_files(rows, store, names, fmt="csv")
        rows.select(*AQS_CELL, "part", "chunk").distinct().write.parquet(f"{store.manifest_path}/_chunks")
    ids = spark.read.parquet(f"{store.manifest_path}/_chunks")
    counts = read_chunk_files(files, store).groupBy("chunk").agg(F.count(F.lit(1)).alias("num_rows"))
    return join_checked(ids, counts, ["chunk"], how="left").select(
        *AQS_CELL, "part", F.coalesce("num_rows", F.lit(0)).cast("long").alias("num_rows")
    )


def row_differences(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows ``missing`` from ``stored`` and ``extra`` in it, per source, as multisets.

    Fingerprints are computed from the data columns of both sides: a stored
    fingerprint says nothing about the values stored next to it.
    """
    sides = [
        with_row_hash(df.select(*AQS_DATA_COLUMNS), AQS_DATA_COLUMNS).groupBy("source", "row_hash").agg(F.count(F.lit(1)).alias(n))
        for df, n in ((expected, "n_in"), (stored, "n_out"))
    ]
    both = sides[0].join(sides[1], ["source", "row_hash"], "full_outer").na.fill(0, ["n_in", "n_out"])
    return both.groupBy("source").agg(
        F.sum("n_in").alias("input_rows"),
        F.sum("n_out").alias("stored_rows"),
        F.sum(F.greatest(F.col("n_in") - F.col("n_out"), F.lit(0))).alias("missing"),
        F.sum(F.greatest(F.col("n_out") - F.col("n_in"), F.lit(0))).alias("extra"),
    )


def chunk_roundtrip_check(spark: SparkSession, root: str, cap: int = DEFAULT_CHUNK_CAP) -> DataFrame:
    """Verify a written space-first store against its input, per source.

    ``missing``/``extra`` compare the input and stored rows as multisets
    (by row fingerprint and copy count); ``misordered`` counts chunks whose
    stored rows break the layout order; ``oversized`` counts chunks above
    the cap. A correct store reports zeros.
    """
    layout = space_first(cap=cap)
    df = load_aqs(spark, root)
    store, schema, _ = build_aqs_store(spark, root, layout, df=df)
    stored = with_row_hash(stored_positions(spark, store, schema), AQS_DATA_COLUMNS)
    rows_cmp = row_differences(valid_rows(df, layout), stored)
    # Order check: each stored row against the row before it in its chunk, by keys
    # and, within a file, by where it lies.
    from pyspark.sql import Window

    key = F.struct(
        *[(-F.col(c) if layout.descending else F.col(c)) for c in ("latitude", "longitude")],
        F.when(F.lit(layout.descending), -F.datediff(F.col("date"), F.lit("1970-01-01"))).otherwise(
            F.datediff(F.col("date"), F.lit("1970-01-01"))
        ),
        F.col("row_hash"),
    )
    w = Window.partitionBy("source", "chunk").orderBy("position")
    at = F.struct(F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    steps = stored.select("source", "chunk", "position", key.alias("k"), at.alias("at")).withColumns(
        {"prev": F.lag("k").over(w), "prev_at": F.lag("at").over(w)}
    )
    moved = (F.col("prev_at.file") == F.col("at.file")) & (F.col("prev_at.row") > F.col("at.row"))
    bad = steps.groupBy("source", "chunk").agg(
        F.max(((F.col("prev") > F.col("k")) | moved).cast("int")).alias("bad"),
        F.count(F.lit(1)).alias("n"),
    )
    per_chunk = bad.groupBy("source").agg(
        F.sum(F.coalesce("bad", F.lit(0))).cast("long").alias("misordered"),
        F.sum((F.col("n") > cap).cast("long")).alias("oversized"),
    )
    return rows_cmp.join(per_chunk, "source", "full_outer").select(
        "source",
        F.coalesce("input_rows", F.lit(0)).cast("long").alias("input_rows"),
        F.coalesce("stored_rows", F.lit(0)).cast("long").alias("stored_rows"),
        F.coalesce("missing", F.lit(0)).cast("long").alias("missing"),
        F.coalesce("extra", F.lit(0)).cast("long").alias("extra"),
        F.coalesce("misordered", F.lit(0)).cast("long").alias("misordered"),
        F.coalesce("oversized", F.lit(0)).cast("long").alias("oversized"),
    )


def cross_layout_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Both layouts of one load hold the same rows: counts and multiset check."""
    stamp = default_stamp(spark, root)
    work = new_work_dir(spark, "cross-layout")
    loaded = f"{work}/_loaded"
    load_aqs(spark, root).write.parquet(loaded)
    df = spark.read.parquet(loaded)
    res = {}
    for name, layout in (("space", space_first()), ("time", time_first())):
        store, schema, manifest = build_aqs_store(spark, root, layout, work=work, stamp=stamp, df=df)
        stored = with_row_hash(read_chunks(spark, store, store_schema(schema)), AQS_DATA_COLUMNS)
        res[name] = (manifest, stored)
    counts = []
    for name, (manifest, stored) in res.items():
        counts.append(
            manifest.groupBy("source").agg(
                F.sum("num_rows").alias(f"rows_{name}"), F.count(F.lit(1)).alias(f"chunks_{name}")
            )
        )
    per_row = (
        res["space"][1].select("source", "row_hash", F.lit(1).alias("s"), F.lit(0).alias("t"))
        .unionByName(res["time"][1].select("source", "row_hash", F.lit(0).alias("s"), F.lit(1).alias("t")))
        .groupBy("source", "row_hash")
        .agg(F.sum("s").alias("s"), F.sum("t").alias("t"))
    )
    same = per_row.groupBy("source").agg(F.max((F.col("s") != F.col("t")).cast("int")).alias("diff"))
    out = counts[0].join(counts[1], "source", "full_outer").join(same, "source", "left")
    return out.select(
        "source",
        F.coalesce("rows_space", F.lit(0)).cast("long").alias("rows_space"),
        F.coalesce("rows_time", F.lit(0)).cast("long").alias("rows_time"),
        F.coalesce("chunks_space", F.lit(0)).cast("long").alias("chunks_space"),
        F.coalesce("chunks_time", F.lit(0)).cast("long").alias("chunks_time"),
        (F.coalesce("diff", F.lit(0)) == 0).alias("same"),
    )


def read_chunk_by_tag(
    spark: SparkSession, root: str, tag: str | None = None, stamp: str | None = None
) -> DataFrame:
    """Rows of the one space-first chunk with ``tag``, in stored order.

    The chunk is found in the manifest, whose key ranges lead to where it is
    stored. Without a tag, the tag of the largest chunk is used.
    """
    stamp = stamp or default_stamp(spark, root)
    store, schema, manifest = build_aqs_store(spark, root, space_first(), stamp=stamp)
    if tag is None:
        tag = manifest.orderBy(F.col("num_rows").desc(), F.col("tag")).select("tag").first()[0]
    found = manifest.filter(F.col("tag") == F.lit(tag)).first()
    if found is None:
        return spark.createDataFrame([], T.StructType([*schema.fields[:-1], T.StructField("position", T.LongType())]))
    return read_chunk(spark, store, schema, found).select(*AQS_DATA_COLUMNS, "position").orderBy("position")


def adaptive_cell_split(spark: SparkSession, root: str, cap: int = DEFAULT_CHUNK_CAP) -> DataFrame:
    """Refine cell grain until every cell fits under the cap.

    Grains, coarse to fine: (lat 0.1°, lng 1°, month), then day, then
    coordinates at 0.01° and 0.001°, then the exact coordinates. Each round
    counts rows per cell at the next grain only for rows whose cell is still
    too large, so the work shrinks as cells settle. A cell that is still too
    large at the finest grain (one place and day) keeps that grain and is
    split into parts by the chunk cap. Returns one row per final cell with
    its grain level and row count.
    """
    from tessera.operators.layout import with_cells

    lay = space_first(cap=cap)
    df = with_cells(valid_rows(load_aqs(spark, root, hashed=False), lay), lay)
    grains = [
        ("month", [F.col("lat_bucket"), F.col("lng_bucket").cast("double"), F.col("month")]),
        ("day", [F.col("lat_bucket"), F.col("lng_bucket").cast("double"), F.date_format("date", "yyyy-MM-dd")]),
        ("day_0.01", [F.bround("latitude", 2) + 0.0, F.bround("longitude", 2) + 0.0, F.date_format("date", "yyyy-MM-dd")]),
        ("day_0.001", [F.bround("latitude", 3) + 0.0, F.bround("longitude", 3) + 0.0, F.date_format("date", "yyyy-MM-dd")]),
        ("day_exact", [F.col("latitude"), F.col("longitude"), F.date_format("date", "yyyy-MM-dd")]),
    ]
    work = new_work_dir(spark, "adaptive-cells")
    remaining = df.select("source", "latitude", "longitude", "date", "lat_bucket", "lng_bucket", "month")
    settled = []
    for level, (name, exprs) in enumerate(grains):
        keyed = remaining.withColumn("cell_lat", exprs[0]).withColumn("cell_lng", exprs[1]).withColumn("cell_time", exprs[2])
        sizes = keyed.groupBy("source", "cell_lat", "cell_lng", "cell_time").agg(F.count(F.lit(1)).alias("num_rows"))
        path = f"{work}/level={level}"
        sizes.write.parquet(path)
        sizes = spark.read.parquet(path)
        last = level == len(grains) - 1
        fits = sizes if last else sizes.filter(F.col("num_rows") <= cap)
        settled.append(fits.select(F.lit(name).alias("grain"), F.lit(level).alias("level"), "*"))
        if last:
            break
        big = sizes.filter(F.col("num_rows") > cap).select("source", "cell_lat", "cell_lng", "cell_time")
        remaining = join_checked(keyed, big, ["source", "cell_lat", "cell_lng", "cell_time"], how="left_semi").select(
            "source", "latitude", "longitude", "date", "lat_bucket", "lng_bucket", "month"
        )
    out = settled[0]
    for s in settled[1:]:
        out = out.unionByName(s)
    return out.withColumn("chunks", F.ceil(F.col("num_rows") / F.lit(cap)).cast("long"))


def dataset_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Nested manifest of both air-quality layouts, written as JSON documents.

    Returns the documents read back: one per dataset, source, layout and
    month, with label columns, the source's table and its chunks.
    """
    from tessera.plans.chunk_store import nested_manifest, write_nested_manifest

    stamp = default_stamp(spark, root)
    work = new_work_dir(spark, "dataset-manifest")
    loaded = f"{work}/_loaded"
    load_aqs(spark, root).write.parquet(loaded)
    df = spark.read.parquet(loaded)
    manifests = []
    for layout in (space_first(), time_first()):
        _, _, m = build_aqs_store(spark, root, layout, work=work, stamp=stamp, df=df)
        manifests.append(m.drop(*[c for c in m.columns if c.startswith(("min_", "max_"))]))
    docs = nested_manifest(
        manifests[0].unionByName(manifests[1]), {"daily_summary": AQS_DATA_COLUMNS}
    )
    write_nested_manifest(docs, f"{work}/manifest.json")
    return spark.read.json(f"{work}/manifest.json")
