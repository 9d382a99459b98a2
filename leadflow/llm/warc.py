"""WARC archives as a Spark data source, for writing and reading.

Each task writes one gzip archive with a member per record. Reading plans a
partition per archive, parses a record's headers first, and passes over the
payload of records that a pushed-down filter rules out.
"""

from __future__ import annotations

import gzip
import uuid
from base64 import b32decode, b32encode
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualNullSafe,
    EqualTo,
    Filter,
    In,
    InputPartition,
    IsNotNull,
    IsNull,
    StringStartsWith,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from leadflow.lake import stored
from leadflow.llm.tables import pages
from leadflow.session import work_root

SCHEMA = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Payload bytes of the rows that a task hands over at once.
BATCH_BYTES = 8_000_000


def record_bytes(record: dict, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP headers but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {record['payload_bytes']}\r\n\r\n".encode()
    body = http + (record["payload"] or b"") if record["record_type"] == "response" else http
    uri = "".join(c if c.isprintable() else "".join(f"%{b:02X}" for b in c.encode("utf-8", "replace")) for c in record["target_uri"] or "")
    headers = {"WARC-Type": record["record_type"], "WARC-Record-ID": f"<{record['record_id']}>", "WARC-Date": date,
               "WARC-Target-URI": uri, "WARC-Payload-Digest": "sha1:" + b32encode(bytes.fromhex(record["payload_digest"])).decode()}
    if record["refers_to"]:
        headers |= {"WARC-Refers-To": f"<{record['refers_to']}>", "WARC-Profile": REVISIT_PROFILE}
    headers |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(body))}
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in headers.items() if v), "\r\n"]).encode() + body + b"\r\n\r\n"


def read_records(stream: BinaryIO, wanted: list[Filter], payload: bool = True) -> Iterator[dict]:
    """Records whose headers pass all filters; payloads are read only for them, and only if asked for."""
    while line := stream.readline():
        if not line.strip():
            continue
        headers = dict(_header_lines(stream))
        length = int(headers.get("content-length", 0))
        digest = headers.get("warc-payload-digest", "").partition(":")[2]
        record = {"record_id": headers.get("warc-record-id", "").strip("<>"), "record_type": headers.get("warc-type"),
                  "target_uri": headers.get("warc-target-uri"), "refers_to": headers["warc-refers-to"].strip("<>") if "warc-refers-to" in headers else None,
                  "payload_digest": b32decode(digest).hex() if len(digest) == 32 else digest.lower() or None}
        if not all(passes(record, f) for f in wanted):
            _skip(stream, length)
            continue
        counted = _Counted(stream)
        http = dict(_header_lines(counted)) if headers.get("content-type", "").startswith("application/http") else {}
        rest = length - counted.read_bytes
        record["payload_bytes"] = int(http.get("content-length", rest)) if record["record_type"] == "revisit" else rest
        record["payload"] = stream.read(rest) if payload and record["record_type"] != "revisit" else _skip(stream, rest)
        yield record


class _Counted:
    """A stream that knows how many bytes its lines had."""

    def __init__(self, stream: BinaryIO):
        self.stream, self.read_bytes = stream, 0

    def readline(self) -> bytes:
        line = self.stream.readline()
        self.read_bytes += len(line)
        return line


def _header_lines(stream: BinaryIO | _Counted) -> Iterator[tuple[str, str]]:
    while (line := stream.readline().decode("utf-8", "replace").rstrip("\r\n")):
        name, _, value = line.partition(":")
        yield name.strip().lower(), value.strip()


def _skip(stream: BinaryIO, length: int) -> None:
    while length > 0 and (part := stream.read(min(length, 1 << 20))):
        length -= len(part)


def passes(record: dict, f: Filter) -> bool:
    """Whether a record's headers satisfy a filter that ``supported`` accepts."""
    value = record.get(f.attribute[0])
    match f:
        case EqualTo() | EqualNullSafe():
            return value == f.value and (value is not None or isinstance(f, EqualNullSafe))
        case In():
            return value is not None and value in f.value
        case IsNull():
            return value is None
        case IsNotNull():
            return value is not None
        case StringStartsWith():
            return value is not None and value.startswith(f.value)
    raise ValueError(f"filter not supported: {f}")


def supported(f: Filter) -> bool:
    headers = {"record_id", "record_type", "target_uri", "refers_to", "payload_digest"}
    return isinstance(f, EqualTo | EqualNullSafe | In | IsNull | IsNotNull | StringStartsWith) and f.attribute[0] in headers and len(f.attribute) == 1


@dataclass
class Archive(InputPartition):
    path: str


@dataclass
class Written(WriterCommitMessage):
    path: str


class WarcReader(DataSourceReader):
    def __init__(self, path: str, schema: StructType):
        self.path, self.columns, self.wanted = path, schema.names, []
        self.arrow = pa.schema([(f.name, {"long": pa.int64(), "bigint": pa.int64(), "binary": pa.binary()}.get(f.dataType.simpleString(), pa.string())) for f in schema])

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            if supported(f):
                self.wanted.append(f)
            else:
                yield f

    def partitions(self) -> list[Archive]:
        files, folder = fs.FileSystem.from_uri(self.path)
        found = files.get_file_info(fs.FileSelector(folder, recursive=True))
        return [Archive(f.path) for f in found if f.is_file and f.base_name.endswith((".warc", ".warc.gz")) and f.base_name[0] not in "._"]

    def read(self, partition: Archive) -> Iterator[pa.RecordBatch]:
        files, _ = fs.FileSystem.from_uri(self.path)
        held, size = [], 0
        with files.open_input_stream(partition.path, compression=None) as raw:
            stream = gzip.GzipFile(fileobj=raw) if partition.path.endswith(".gz") else raw
            for record in read_records(stream, self.wanted, "payload" in self.columns):
                held.append({c: record[c] for c in self.columns})
                size += len(record["payload"] or b"") + 200
                if size >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(held, self.arrow)
                    held, size = [], 0
        if held:
            yield pa.RecordBatch.from_pylist(held, self.arrow)


class WarcWriter(DataSourceArrowWriter):
    """Archives get their final names once all tasks have succeeded."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        files, folder = fs.FileSystem.from_uri(self.path)
        files.create_dir(folder, recursive=True)
        path, date = f"{folder}/_{uuid.uuid4().hex}.warc.gz", datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        with files.open_output_stream(path, compression=None) as out:
            for batch in iterator:
                for at in range(batch.num_rows):
                    out.write(gzip.compress(record_bytes(batch.slice(at, 1).to_pylist()[0], date), 4))
        return Written(path)

    def commit(self, messages: list[Written | None]) -> None:
        files, _ = fs.FileSystem.from_uri(self.path)
        for path in (m.path for m in messages if m):
            folder, _, name = path.rpartition("/")
            files.move(path, f"{folder}/{name[1:]}")

    def abort(self, messages: list[Written | None]) -> None:
        files, _ = fs.FileSystem.from_uri(self.path)
        for m in messages:
            if m:
                files.delete_file(m.path)


class WarcDataSource(DataSource):
    """Format ``warc`` with the option path; read with a schema without payload to get headers only."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added; write to a new folder")
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make the format known to the session, with filter push-down for Python sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def page_records(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """WARC records of pages (page_id, url, html); null html is an empty payload.

    Of pages with the same payload of ``least_bytes`` or more, the one with the
    largest page_id is a response and the others revisit it. Rows that share
    that page_id are all responses, and so are pages without one if all lack it.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    own = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("payload_digest"),
                       F.octet_length(payload).cast("long").alias("payload_bytes"), F.xxhash64(payload).alias("_hash"))
    # Stored, so that Spark sees its size and can split a payload that very many pages share.
    repeated = stored(own.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest", "_hash")
                      .agg(F.max("page_id").alias("_last"), F.count(F.lit(1)).alias("n")).where("n > 1 AND _last IS NOT NULL").drop("n"), "warc-repeated")
    again = F.col("_last").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("_last"))
    name = F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")))
    return own.join(repeated, ["payload_digest", "_hash"], "left").select(
        name.alias("record_id"), F.when(again, "revisit").otherwise("response").alias("record_type"), F.col("url").alias("target_uri"),
        F.when(again, F.concat(F.lit("urn:page:"), "_last")).alias("refers_to"), "payload_digest", "payload_bytes",
        F.when(~again, F.col("payload")).alias("payload"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to WARC archives in a new shared folder and read them back."""
    register(spark)
    path = f"{work_root(spark)}/warc-{uuid.uuid4().hex}"
    page_records(pages(spark, root)).write.format("warc").mode("append").save(path)
    read = spark.read.format("warc").load(path)
    full = F.col("record_type") == "response"

    def page(name: str) -> Column:
        return F.nullif(F.substring_index(name, ":", -1), F.lit("")).cast("long")

    return read.select(page("record_id").alias("page_id"), F.when(full, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
                       F.when(full, F.sha1("payload")).otherwise(F.col("payload_digest")).alias("payload_digest"), "record_type",
                       page("refers_to").alias("refers_to"))
