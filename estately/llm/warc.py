"""WARC archives as a Spark data source, and an archive writer that stores equal payloads once.

``read_warc`` plans whole files as partitions, the small ones together. Filters on the record
type and other header columns reach the reader: it parses a record's headers first and jumps
over the rest of a record that doesn't qualify, or whose payload nobody asked for, without
inflating it. Files may be plain or gzipped by record.
"""

from __future__ import annotations

import base64
import hashlib
import posixpath
import struct
import uuid
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In,
                                    InputPartition, IsNotNull, IsNull, StringStartsWith, WriterCommitMessage)

from estately.session import checkpoint_dir
from estately.sources.tables import read_table

SCHEMA = ("record_type string, record_id string, target_uri string, record_date string, refers_to string, "
          "payload_digest string, payload_length long, payload binary")
HEADERS = {"record_type": b"warc-type", "record_id": b"warc-record-id", "target_uri": b"warc-target-uri",
           "record_date": b"warc-date", "refers_to": b"warc-refers-to", "payload_digest": b"warc-payload-digest"}
PARTITION_BYTES = 64 << 20
BATCH_BYTES = 8 << 20
SAME_PAYLOAD = b"http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: gzip's extra field with the lengths of the compressed and the plain record.
_LENGTHS = "<4sIHH2sHII"
_HEAD_BYTES = struct.calcsize(_LENGTHS)


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else "file://" + path)


def _member(record: bytes) -> bytes:
    """One record as a gzip member that states its own length."""
    packer = zlib.compressobj(1, zlib.DEFLATED, -15)
    body = packer.compress(record) + packer.flush()
    head = struct.pack(_LENGTHS, b"\x1f\x8b\x08\x04", 0, 0xFF00, 12, b"sl", 8, _HEAD_BYTES + len(body) + 8, len(record))
    return head + body + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)


def _line(value: str) -> bytes:
    return value.replace("\r", "%0D").replace("\n", "%0A").encode()


def _record(row: dict, now: bytes) -> bytes:
    """A response or revisit record; a revisit has the stored headers but not the payload."""
    payload = row["payload"] or b""
    revisit = row["record_type"] == "revisit"
    block = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
             % row["payload_length"]) + (b"" if revisit else payload)
    lines = [b"WARC/1.1", b"WARC-Type: " + row["record_type"].encode(), b"WARC-Record-ID: <" + _line(row["record_id"]) + b">",
             b"WARC-Date: " + now, b"WARC-Payload-Digest: sha1:" + row["payload_digest"].encode(),
             b"Content-Type: application/http; msgtype=response", b"Content-Length: %d" % len(block)]
    if row["target_uri"]:
        lines.append(b"WARC-Target-URI: " + _line(row["target_uri"]))
    if revisit:
        lines += [b"WARC-Profile: " + SAME_PAYLOAD, b"WARC-Refers-To: <" + _line(row["refers_to"]) + b">"]
    return b"\r\n".join(lines) + b"\r\n\r\n" + block + b"\r\n\r\n"


@dataclass
class _Written(WriterCommitMessage):
    name: str | None


class _Writer(DataSourceArrowWriter):
    """Each task writes one archive, which gets its final name only when the whole job ends well."""

    def __init__(self, path: str):
        self.path = path

    def write(self, batches: Iterator[pa.RecordBatch]) -> _Written:
        files, folder = _file_system(self.path)
        name, out = f"part-{uuid.uuid4().hex}.warc.gz", None
        now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ").encode()
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    files.create_dir(f"{folder}/_unfinished")
                    out = files.open_output_stream(f"{folder}/_unfinished/{name}", compression=None)
                out.write(_member(_record(row, now)))
        if out is None:
            return _Written(None)
        out.close()
        return _Written(name)

    def commit(self, messages: Sequence[_Written | None]) -> None:
        files, folder = _file_system(self.path)
        files.create_dir(folder)
        for message in messages:
            if message and message.name:
                files.move(f"{folder}/_unfinished/{message.name}", f"{folder}/{message.name}")

    def abort(self, messages: Sequence[_Written | None]) -> None:
        files, folder = _file_system(self.path)
        for message in messages:
            if message and message.name:
                files.delete_file(f"{folder}/_unfinished/{message.name}")


@dataclass
class _Files(InputPartition):
    paths: list[str]


class _Input:
    """A file read in large pieces, with cheap jumps ahead."""

    def __init__(self, source: pa.NativeFile):
        self.source, self.held, self.at = source, b"", 0

    def peek(self, n: int) -> bytes:
        if len(self.held) - self.at < n:
            self.held = self.held[self.at:] + self.source.read(max(n, 4 << 20))
            self.at = 0
        return self.held[self.at:self.at + n]

    def skip(self, n: int) -> None:
        held = len(self.held) - self.at
        if n > held:
            self.source.seek(self.source.tell() + n - held)
            self.held, self.at = b"", 0
        else:
            self.at += n


class _Reader(DataSourceReader):
    def __init__(self, path: str, fields: list[str], verify: bool):
        self.path, self.fields, self.verify = path, fields, verify
        self.wanted: list[tuple[str, object]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Keep the filters on header columns; Spark applies the others."""
        for f in filters:
            column = f.attribute[0] if isinstance(f, (EqualTo, In, StringStartsWith, IsNotNull, IsNull)) else None
            if column not in HEADERS:
                yield f
            elif isinstance(f, EqualTo):
                self.wanted.append((column, {f.value}))
            elif isinstance(f, In):
                self.wanted.append((column, set(f.value)))
            elif isinstance(f, StringStartsWith):
                self.wanted.append((column, f.value))
            else:
                self.wanted.append((column, isinstance(f, IsNotNull)))

    def partitions(self) -> list[_Files]:
        """Whole files, small ones together."""
        files, folder = _file_system(self.path)
        info = files.get_file_info(folder)
        found = [info] if info.is_file else files.get_file_info(fs.FileSelector(folder))
        plan, size = [], PARTITION_BYTES
        for f in sorted(found, key=lambda f: f.path):
            name = posixpath.basename(f.path)
            if f.is_file and not name.startswith(("_", ".")) and name.endswith((".warc", ".warc.gz")):
                if size + f.size > PARTITION_BYTES:
                    plan.append([])
                    size = 0
                plan[-1].append(f.path)
                size += f.size
        return [_Files(paths) for paths in plan] or [_Files([])]

    def _accepts(self, row: dict) -> bool:
        for column, value in self.wanted:
            held = row[column]
            if isinstance(value, bool):
                if (held is not None) != value:
                    return False
            elif held is None or not (held.startswith(value) if isinstance(value, str) else held in value):
                return False
        return True

    def read(self, partition: _Files) -> Iterator[pa.RecordBatch]:
        kinds = {"payload_length": pa.int64(), "payload": pa.binary()}
        schema = pa.schema([(name, kinds.get(name, pa.string())) for name in self.fields])
        files, _ = _file_system(self.path)
        rows, size = [], 0
        for path in partition.paths:
            with files.open_input_file(path) as source:
                for row in self._records(_Input(source), path.endswith(".gz")):
                    rows.append({name: row[name] for name in self.fields})
                    size += 500 + len(rows[-1].get("payload") or b"")
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    def _records(self, source: _Input, packed: bool) -> Iterator[dict]:
        decode = self.verify or "payload" in self.fields
        while source.peek(1):
            length, plain = None, None
            if packed:
                head = source.peek(_HEAD_BYTES)
                if len(head) == _HEAD_BYTES and head[3] == 4 and head[12:14] == b"sl":
                    length = struct.unpack(_LENGTHS, head)[-2]
                    plain = zlib.decompressobj(-15)
                    start = self._inflate_headers(plain, source, length)
                else:  # the record's end shows only by inflating it all
                    start = self._inflate_member(source)
            else:
                start = self._plain_headers(source)
                length = start.find(b"\r\n\r\n") + 4
            row, warc_end, block_length = self._parse(start)
            if not packed:
                length += block_length + 4
            wanted = self._accepts(row)
            if wanted:
                if decode and row["record_type"] != "revisit":
                    if plain is not None:
                        start += plain.decompress(plain.unconsumed_tail + source.peek(length)[self._given:])
                    elif not packed:
                        start = source.peek(length)
                self._add_payload(row, start[warc_end:warc_end + block_length], decode)
                yield row
            if length is not None:
                source.skip(length)

    def _inflate_headers(self, plain, source: _Input, length: int) -> bytes:
        """Inflate until the HTTP headers' end, from as little of the member as that takes."""
        given, text, ends, at = _HEAD_BYTES, bytearray(), 0, 0
        while ends < 2 and not plain.eof:
            piece = plain.unconsumed_tail
            if not piece and given < length:
                piece = source.peek(min(length, given + 1024))[given:]
                given += len(piece)
            more = plain.decompress(piece, 2048)  # without a piece, what the last one still holds
            if not piece and not more:
                break
            text += more
            while ends < 2 and (end := text.find(b"\r\n\r\n", at)) >= 0:
                ends, at = ends + 1, end + 4
            at = max(at, len(text) - 3)
        self._given = given
        return bytes(text)

    @staticmethod
    def _inflate_member(source: _Input) -> bytes:
        plain, parts = zlib.decompressobj(31), []
        while not plain.eof:
            piece = source.peek(1 << 16)
            if not piece:
                raise EOFError("the archive ends within a record")
            parts.append(plain.decompress(piece))
            source.skip(len(piece) - len(plain.unused_data))
        return b"".join(parts)

    @staticmethod
    def _plain_headers(source: _Input) -> bytes:
        size = 2048
        while True:
            text = source.peek(size)
            if text.count(b"\r\n\r\n") >= 2 or len(text) < size or size > 1 << 20:
                return text
            size *= 2

    @staticmethod
    def _parse(start: bytes) -> tuple[dict, int, int]:
        """Header columns of a record, where its block begins, and the block's length."""
        end = start.find(b"\r\n\r\n")
        if not start.startswith(b"WARC/") or end < 0:
            raise ValueError("not a WARC record: " + repr(start[:40]))
        fields = {}
        for line in start[:end].split(b"\r\n")[1:]:
            name, _, value = line.partition(b":")
            fields[name.strip().lower()] = value.strip()
        row = {column: fields[name].decode("utf-8", "replace") if name in fields else None for column, name in HEADERS.items()}
        for column in ("record_id", "refers_to"):
            row[column] = row[column] and row[column].strip("<>")
        row["payload_digest"] = row["payload_digest"] and row["payload_digest"].removeprefix("sha1:")
        return row, end + 4, int(fields.get(b"content-length", 0))

    def _add_payload(self, row: dict, block: bytes, decoded: bool) -> None:
        head, _, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
        stated = [int(line.partition(b":")[2]) for line in head.split(b"\r\n") if line.lower().startswith(b"content-length:")]
        stored = decoded and row["record_type"] != "revisit"
        row["payload"] = payload if stored else None
        row["payload_length"] = len(payload) if stored else stated[0] if stated else None
        if self.verify and stored and row["payload_digest"] and row["payload_digest"] != digest_text(
                hashlib.sha1(payload).digest()):
            raise ValueError(f"payload of {row['record_id']} doesn't match its digest")


def digest_text(digest: bytes) -> str:
    """A digest in upper-case base32, as WARC headers carry it."""
    return base64.b32encode(digest).decode()


class WarcDataSource(DataSource):
    """Spark format "warc". Options: ``path`` (a file or folder), ``verify`` (check payloads against their digests)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> _Reader:
        return _Reader(self.options["path"], schema.fieldNames(), self.options.get("verify", "false").lower() == "true")

    def writer(self, schema, overwrite: bool) -> _Writer:
        if overwrite:
            raise ValueError("archives are only appended to; choose mode append")
        return _Writer(self.options["path"])


def read_warc(spark: SparkSession, path: str, columns: Sequence[str] | None = None, verify: bool = False) -> DataFrame:
    """Records of the archives in a file or folder, with the given columns of SCHEMA (default: all).

    ``payload`` is null for revisit records, whose ``payload_length`` is that of the payload
    they refer to. An empty folder has no records; a damaged record is an error.
    """
    spark.dataSource.register(WarcDataSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    known = dict(field.split() for field in SCHEMA.split(", "))
    return (spark.read.format("warc").schema(", ".join(f"{c} {known[c]}" for c in columns or known))
            .option("verify", str(verify).lower()).load(path))


def write_warc(spark: SparkSession, pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
               html_col: str = "html", least_bytes: int = 0) -> None:
    """Append a record per page to the archives in folder ``path``.

    Of pages with equal payloads of at least ``least_bytes``, the one with the largest id is
    stored and the others become revisit records that refer to it. Record ids are
    "urn:page:" and the page's id, so ids must be unique. A null page is an empty payload; a
    null URL is left out; pages without an id aren't stored.
    """
    spark.dataSource.register(WarcDataSource)
    payload = F.coalesce(F.col(html_col).cast("string"), F.lit("")).cast("binary")
    given = pages.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(url_col).alias("target_uri"), payload.alias("payload"))
    digests = given.select("id", F.sha1("payload").alias("digest"), F.octet_length("payload").alias("n"))
    repeated = (digests.where(F.col("n") >= least_bytes).groupBy("digest")
                .agg(F.max("id").alias("first"), F.count("*").alias("copies")).where("copies > 1"))
    # only ids and digests meet here; pages themselves are never gathered by payload
    revisits = digests.join(repeated, "digest").where((F.col("id") != F.col("first")) & (F.col("n") >= least_bytes)).select("id", "first")
    urn = lambda c: F.concat(F.lit("urn:page:"), F.col(c).cast("string"))
    revisit = F.col("first").isNotNull()
    records = given.join(revisits, "id", "left").select(
        F.when(revisit, "revisit").otherwise("response").alias("record_type"), urn("id").alias("record_id"), "target_uri",
        urn("first").alias("refers_to"), F.sha1("payload").alias("sha1"),
        F.octet_length("payload").cast("long").alias("payload_length"),
        F.when(~revisit, F.col("payload")).alias("payload"))
    records.withColumn("payload_digest", _base32(F.unhex("sha1"))).drop("sha1").write.format("warc").mode("append").save(path)


def _base32(digest):
    """Upper-case base32 of 20 bytes, from four groups of 40 bits."""
    letters = F.lit("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")
    groups = [F.conv(F.hex(F.substring(digest, at, 5)), 16, 10).cast("long") for at in (1, 6, 11, 16)]
    return F.concat(*(F.substring(letters, (F.shiftright(g, shift).bitwiseAND(31) + 1).cast("int"), F.lit(1))
                      for g in groups for shift in range(35, -1, -5)))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all stored web pages to new archives, then list what the archives hold."""
    path = f"{checkpoint_dir(spark)}/warc-{uuid.uuid4().hex}"
    write_warc(spark, read_table(spark, tables_dir, "pages"), path)
    records = read_warc(spark, path, ["record_type", "record_id", "refers_to", "payload_digest", "payload_length"], verify=True)
    page = lambda c: F.element_at(F.split(c, ":"), -1).cast("long")
    return records.where(F.col("record_type").isin("response", "revisit")).select(
        page("record_id").alias("page_id"), F.col("payload_length").alias("payload_bytes"), "payload_digest", "record_type",
        page("refers_to").alias("refers_to"))
