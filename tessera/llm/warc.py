"""WARC archives: written by Spark's text writer, read by a Python data source.

Reading plans one partition per lot of files, takes filters on record type
and other headers, parses a record's headers first, and passes over the
content of records that the filters or the ``payload`` option leave out.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition, StringStartsWith
from pyspark.sql.types import StructType

from tessera.llm.common import sized, staged
from tessera.session import new_work_dir, read_table

# A payload shorter than this is always stored, even if another one equals it.
MIN_REVISIT_BYTES = 1_000
PARTITION_BYTES = 64_000_000
BROADCAST_ROWS = 400_000

_BATCH_BYTES = 8_000_000
_RECORD = "urn:page:"
_END = "\r\n"

#: Columns and the record headers they hold.
HEADERS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "target_uri": "warc-target-uri",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}
SCHEMA = ", ".join(f"{c} string" for c in HEADERS) + ", payload_bytes long, payload binary"


class WarcSource(DataSource):
    """``spark.read.format("warc").load(folder)``; option ``payload`` (true): decode payloads."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() == "true")


@dataclass
class Files(InputPartition):
    paths: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, path: str, payload: bool):
        self.path, self.payload = path, payload
        self.tests: list[tuple[str, str, object]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Take the filters that headers alone decide; leave the others to Spark."""
        for f in filters:
            header = HEADERS.get(f.attribute[0]) if hasattr(f, "attribute") and len(f.attribute) == 1 else None
            if header and isinstance(f, EqualTo):
                self.tests.append((header, "in", frozenset([f.value])))
            elif header and isinstance(f, In):
                self.tests.append((header, "in", frozenset(f.value)))
            elif header and isinstance(f, StringStartsWith):
                self.tests.append((header, "starts", f.value))
            else:
                yield f

    def partitions(self) -> Sequence[InputPartition]:
        """Files in lots of about ``PARTITION_BYTES``."""
        store, path = fs.FileSystem.from_uri(self.path)
        found = store.get_file_info(fs.FileSelector(path, recursive=True))
        lots, size = [[]], 0
        for f in sorted((f for f in found if f.is_file and f.base_name[0] not in "._"), key=lambda f: f.path):
            if lots[-1] and size + f.size > PARTITION_BYTES:
                lots.append([])
                size = 0
            lots[-1].append(f.path)
            size += f.size
        return [Files(lot) for lot in lots]

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(self.path)
        rows, size = [], 0
        for path in partition.paths:
            with store.open_input_stream(path, compression="detect") as raw:
                for row in self.records(io.BufferedReader(raw, 1 << 20)):
                    rows.append(row)
                    size += len(row[-1] or b"") + 500
                    if size > _BATCH_BYTES:
                        yield _batch(rows)
                        rows, size = [], 0
        if rows:
            yield _batch(rows)

    def wanted(self, headers: dict[str, str]) -> bool:
        for name, kind, value in self.tests:
            own = headers.get(name)
            if own is None or (own not in value if kind == "in" else not own.startswith(value)):
                return False
        return True

    def records(self, file: io.BufferedReader) -> Iterator[tuple]:
        while first := file.readline():
            if not first.strip():
                continue
            if not first.startswith(b"WARC/"):
                raise ValueError(f"not a WARC record: {first[:40]!r}")
            headers = _headers(file)
            left = int(headers["content-length"])
            if not self.wanted(headers):
                _pass(file, left)
                continue
            length, payload = None, None
            if headers.get("content-type", "").startswith("application/http"):
                start = file.readline()
                http = _headers(file, raw := [])
                left -= len(start) + sum(raw)
                length = int(http["content-length"]) if "content-length" in http else None
            if self.payload and headers["warc-type"] != "revisit":
                payload = file.read(left)
            else:
                _pass(file, left)
            yield (*(headers.get(h) for h in HEADERS.values()), length, payload)


def _headers(file: io.BufferedReader, sizes: list[int] | None = None) -> dict[str, str]:
    """Header lines up to the empty one, names in lower case; ``sizes`` gets their bytes."""
    out = {}
    while line := file.readline():
        if sizes is not None:
            sizes.append(len(line))
        if not line.strip():
            break
        name, _, value = line.decode("utf-8", "replace").partition(":")
        out[name.strip().lower()] = value.strip()
    return out


def _pass(file: io.BufferedReader, size: int) -> None:
    while size > 0 and (got := len(file.read(min(size, 1 << 20)))):
        size -= got


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string()] * len(HEADERS) + [pa.int64(), pa.binary()]
    columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
    return pa.RecordBatch.from_arrays(columns, [*HEADERS, "payload_bytes", "payload"])


def read_warc(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """The records of all archives under ``path``; filters on header columns reach the reader."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)


def write_warc(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Write one record per page into archives under ``path``, payloads that repeat only once.

    Of equal payloads of at least ``MIN_REVISIT_BYTES`` the page with the
    largest id holds the response, the others revisit it. A null page is an
    empty payload, a null URL leaves the header out; line breaks in a URL
    become spaces. Repeated rows of that largest id each hold a response.
    """
    html = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), html.alias("html"), F.sha1(html).alias("digest")
    )
    keepers = staged(
        rows.where(F.octet_length("html") >= MIN_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("keeper"))
        .where("n > 1")
        .drop("n"),
        "repeated-payloads",
    )
    rows = rows.join(sized(keepers, BROADCAST_ROWS), "digest", "left")
    revisit = F.col("keeper").isNotNull() & ~F.col("id").eqNullSafe(F.col("keeper"))
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}Content-Length: "),
        F.octet_length("html").cast("string"),
        F.lit(_END * 2),
    )
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("html")))

    def header(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(_END)), F.lit(""))

    def record_id(column: str) -> Column:
        return F.concat(F.lit(f"<{_RECORD}"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))

    record = F.concat(
        F.lit(f"WARC/1.1{_END}"),
        header("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        header("WARC-Record-ID", record_id("id")),
        header("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        header("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", " ")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        header("WARC-Refers-To", F.when(revisit, record_id("keeper"))),
        header("WARC-Profile", F.when(revisit, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        header("Content-Type", F.lit("application/http;msgtype=response")),
        header("Content-Length", F.octet_length("block").cast("string")),
        F.lit(_END),
        F.col("block"),
    )
    # A record ends in two line ends: the text writer's separator.
    rows.withColumn("block", block).select(record.alias("value")).write.option("lineSep", _END * 2).text(path)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages of the table folder as WARC archives and describe what reads back."""
    pages = read_table(spark, root, "pages")
    path = new_work_dir(spark, "warc")
    write_warc(pages, path)

    def page(column: str) -> Column:
        return F.regexp_extract(column, rf"^<{_RECORD}(-?\d+)>$", 1).try_cast("long")

    return read_warc(spark, path).select(
        page("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )
