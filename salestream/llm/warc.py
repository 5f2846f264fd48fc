"""Web archives: writing WARC files with Spark's text writer, and a data source that reads them.

``spark.read.format("warc")`` plans one partition for each file. Filters on the record type
and on other headers are pushed to the reader, which parses a record's headers first and seeks
past the content of records that are not wanted.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator, Sequence

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition
from pyspark.sql.types import StructType

from salestream.llm.tables import materialize, small

BREAK = "\r\n"
HTTP = f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}{BREAK}"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Column and header. The length of a revisited payload has no header of its own in the standard.
HEADERS = {
    "record_id": "warc-record-id", "record_type": "warc-type", "uri": "warc-target-uri", "date": "warc-date",
    "digest": "warc-payload-digest", "refers_to": "warc-refers-to", "payload_length": "x-payload-length",
}


class WarcFile(InputPartition):
    def __init__(self, path: str):
        self.path = path


class WarcReader(DataSourceReader):
    def __init__(self, path: str, with_payload: bool):
        self.path, self.with_payload = path, with_payload
        self.wanted: dict[str, set[str]] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take over equality with header columns; leave the rest to Spark."""
        for f in filters:
            name = f.attribute[0] if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 else None
            if name in HEADERS:
                values = {str(v) for v in (f.value if isinstance(f, In) else [f.value]) if v is not None}
                self.wanted[name] = self.wanted.get(name, values) & values
            else:
                yield f

    def partitions(self) -> Sequence[InputPartition]:
        store, path = open_store(self.path)
        found = store.get_file_info(path)
        files = store.get_file_info(fs.FileSelector(path, recursive=True)) if found.type == fs.FileType.Directory else [found]
        if found.type == fs.FileType.NotFound:
            raise FileNotFoundError(self.path)
        names = [f.path for f in files if f.type == fs.FileType.File and f.size and not f.base_name.startswith(("_", "."))]
        return [WarcFile(name) for name in sorted(names)] or [WarcFile("")]

    def read(self, partition: WarcFile) -> Iterator[tuple]:
        if not partition.path:
            return
        store, _ = open_store(self.path)
        with store.open_input_file(partition.path) as raw:
            file = io.BufferedReader(gzip.GzipFile(fileobj=raw) if partition.path.endswith(".gz") else raw, 1 << 20)
            while (headers := read_headers(file)) is not None:
                row = tuple(headers.get(h) for h in HEADERS.values())
                length = int(headers.get("content-length", 0))
                if all(headers.get(HEADERS[name]) in values for name, values in self.wanted.items()):
                    payload = None
                    if self.with_payload:
                        content = file.read(length)
                        if len(content) < length:
                            raise ValueError(f"{partition.path} ends inside a record")
                        is_http = headers.get("content-type", "").startswith("application/http")
                        payload = content.partition(b"\r\n\r\n")[2] if is_http else content
                    else:
                        file.seek(length, io.SEEK_CUR)
                    yield (*row, payload)
                else:
                    file.seek(length, io.SEEK_CUR)


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, as Spark and Hadoop write them."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def read_headers(file: io.BufferedReader) -> dict[str, str] | None:
    """Headers of the next record by lower-case name; None at the end of the file."""
    while (line := file.readline()) and not line.strip():
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"no WARC record starts with {line[:40]!r}")
    headers = {}
    while (line := file.readline()).strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        headers[name.strip().lower()] = value.strip()
    return headers


class WarcSource(DataSource):
    """Options: the path of a file or folder, and ``payload`` (false leaves all content unread)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(f"{name} string" for name in HEADERS) + ", payload binary"

    def reader(self, schema: StructType) -> DataSourceReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() != "false")


def read_warc(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """All records of a file or of a folder's files, gzipped or not."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)


def header(name: str, value: Column) -> Column:
    """One header line, or null (which ``concat_ws`` leaves out) where there is no value."""
    return F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\r\n]+", " "))


def write_warc(records: DataFrame, path: str) -> None:
    """Write one record for each row of (record_id, uri, payload, digest, refers_to).

    Rows with ``refers_to`` become revisits without content. Null payloads are empty. The text
    writer's separator ends each record as the standard asks.
    """
    payload, revisit = F.coalesce("payload", F.lit("")), F.col("refers_to").isNotNull()
    block = F.concat(F.lit(HTTP), F.when(revisit, "").otherwise(payload))
    head = F.concat_ws(
        BREAK, F.lit("WARC/1.1"),
        header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", F.col("record_id")), header("WARC-Target-URI", F.col("uri")),
        header("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        header("WARC-Payload-Digest", F.col("digest")), header("WARC-Refers-To", F.col("refers_to")),
        header("WARC-Profile", F.when(revisit, SAME_PAYLOAD)), header("X-Payload-Length", F.octet_length(payload)),
        F.lit("Content-Type: application/http; msgtype=response"), header("Content-Length", F.octet_length(block)),
    )
    records.select(F.concat(head, F.lit(BREAK * 2), block)).write.option("lineSep", BREAK * 2).text(path)


def archive_pages(pages: DataFrame, path: str, least: int = 100, most_broadcast: int = 500_000) -> None:
    """Archive (page_id, url, html), storing equal payloads of ``least`` bytes or more once.

    The page with the smallest id keeps the content, and the others revisit it. ``page_id`` is
    unique; only ids and digests are shuffled as long as revisits are few.
    """
    html = F.coalesce("html", F.lit(""))
    digests = materialize(pages.select("page_id", F.sha2(html, 256).alias("digest"), F.octet_length(html).alias("size")), "digests")
    large = digests.where(F.col("size") >= least)
    first = large.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    revisits = materialize(large.join(first, "digest").where("page_id > first").select("page_id", "first"), "revisits")
    rows = pages.join(small(revisits, revisits.count(), most_broadcast), "page_id", "left")
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.col(c).cast("string"), F.lit(">"))
    write_warc(rows.select(
        urn("page_id").alias("record_id"), F.col("url").alias("uri"), F.col("html").alias("payload"),
        F.concat(F.lit("sha256:"), F.sha2(html, 256)).alias("digest"), urn("first").alias("refers_to"),
    ), path)
