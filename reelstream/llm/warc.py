"""WARC archives as a Spark data source, and archives of web pages.

Archives hold one gzip member for each record, whose header says how long the
member is (the ``sl`` field of the WARC standard). So a reader inflates only the
start of a record, decides on its headers and moves on to the next record.
Archives of other writers, without that field, are inflated and dropped.

``register`` makes the format ``warc`` known to a session. Files are reached through ``pyarrow.fs``, by local paths or URIs of stores it knows.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In,
                                    InputPartition, WriterCommitMessage)

from reelstream.llm.tables import written
from reelstream.session import fresh_dir

SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
          "payload_bytes long, payload binary")
_ARROW = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()),
                    ("refers_to", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                    ("payload", pa.binary())])
# Headers that filters on a column can be held against before a payload is read.
_HEADERS = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri",
            "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest"}
_DATE = "2020-01-01T00:00:00Z"
_FILE_BYTES = 256 << 20
_PART_BYTES = 64 << 20
_BATCH_BYTES = 16 << 20
_CHUNK = 1 << 14
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    if "://" in path or path.startswith("file:"):
        return fs.FileSystem.from_uri("file://" + path[5:] if path.startswith("file:/") and path[6:7] != "/" else path)
    return fs.LocalFileSystem(), path


def _bare(value: str | None) -> str | None:
    """A header's value without the brackets of ids or the name of a digest."""
    return value and value.removeprefix("<").removesuffix(">").removeprefix("sha1:")


def packed(record_id: str, uri: str, payload: bytes, refers_to: str | None) -> bytes:
    """One record as a gzip member. A revisit has the HTTP headers of its
    payload, but not the payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{record_id}>",
             f"WARC-Date: {_DATE}", "WARC-Target-URI: " + " ".join(uri.split()), f"WARC-Payload-Digest: sha1:{digest}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    if refers_to:
        lines += [f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {_REVISIT}"]
    record = "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"
    deflate = zlib.compressobj(6, zlib.DEFLATED, -zlib.MAX_WBITS)
    inner = deflate.compress(record) + deflate.flush()
    # Magic, deflate, extra field present; then the field with both lengths.
    size = 10 + 2 + 12 + len(inner) + 8
    head = b"\x1f\x8b\x08\x04" + bytes(5) + b"\xff" + struct.pack("<H2sHII", 12, b"sl", 8, size, len(record))
    return head + inner + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)


def _headers(block: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in block.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def records(file: pa.NativeFile, wanted: list[tuple[str, set[str]]], with_payload: bool) -> Iterator[dict]:
    """The records of an archive whose headers have the wanted values."""
    at, size = 0, file.size()
    while at < size:
        file.seek(at)
        inflate = zlib.decompressobj(zlib.MAX_WBITS | 16)
        first = file.read(_CHUNK)
        known = struct.unpack("<I", first[16:20])[0] if first[3] & 4 and first[12:14] == b"sl" else 0
        text, read = bytearray(inflate.decompress(first)), len(first)

        def more() -> bool:
            nonlocal read
            if inflate.eof or not (chunk := file.read(1 << 18)):
                return False
            read += len(chunk)
            text.extend(inflate.decompress(chunk))
            return True

        while (end := text.find(b"\r\n\r\n")) < 0 and more():
            pass
        headers = _headers(bytes(text[:end]))
        take = all(_bare(headers.get(name)) in values for name, values in wanted)
        length = int(headers.get("content-length", 0))
        start, stop = end + 4, end + 4 + length
        if take:
            # Only HTTP messages have headers of their own before the payload.
            begin, fields = start, {}
            if headers.get("content-type", "").lower().startswith("application/http"):
                while (split := text.find(b"\r\n\r\n", start)) < 0 and len(text) < stop and more():
                    pass
                begin = min(split + 4, stop) if split >= start else stop
                fields = _headers(bytes(text[start:begin]))
            payload, payload_bytes = None, stop - begin
            if headers.get("warc-type") == "revisit":
                # Its headers tell the length of the payload that it leaves out.
                told = fields.get("content-length", "")
                payload_bytes = int(told) if told.isdecimal() else None
            elif with_payload:
                while len(text) < stop and more():
                    pass
                payload = bytes(text[begin:stop])
            yield {column: _bare(headers.get(name)) for column, name in _HEADERS.items()} | {
                "payload_bytes": payload_bytes, "payload": payload}
        if not known:
            while not inflate.eof:
                text.clear()
                if not more():
                    break
            known = read - len(inflate.unused_data)
        at += known


@dataclass
class _Files(InputPartition):
    paths: list[str]


@dataclass
class _Written(WriterCommitMessage):
    paths: list[str]


class WarcReader(DataSourceReader):
    """Option ``payload``: ``false`` leaves the column null and payloads unread."""

    def __init__(self, options: dict[str, str]):
        self.path, self.payload = options["path"], options.get("payload", "true").lower() != "false"
        self.wanted: list[tuple[str, set[str]]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 and f.attribute[0] in _HEADERS:
                self.wanted.append((_HEADERS[f.attribute[0]], {f.value} if isinstance(f, EqualTo) else {*f.value}))
            else:
                yield f

    def partitions(self) -> list[_Files]:
        """Files, those in subfolders too, in parts of about equal size; a large file
        is a part."""
        store, path = _opened(self.path)
        found = store.get_file_info(fs.FileSelector(path, recursive=True)) if store.get_file_info(path).type == fs.FileType.Directory else [store.get_file_info(path)]
        parts, size = [_Files([])], 0
        for info in sorted((i for i in found if i.path.endswith(".warc.gz")), key=lambda i: i.path):
            if size and size + info.size > _PART_BYTES:
                parts.append(_Files([]))
                size = 0
            parts[-1].paths.append(info.path)
            size += info.size
        return parts

    def read(self, partition: _Files) -> Iterator[pa.RecordBatch]:
        store, _ = _opened(self.path)
        rows, size = [], 0
        for path in partition.paths:
            with store.open_input_file(path) as file:
                for row in records(file, self.wanted, self.payload):
                    rows.append(row)
                    size += 500 + len(row["payload"] or b"")
                    if size >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _ARROW)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _ARROW)


class WarcWriter(DataSourceArrowWriter):
    """Takes the columns record_id, target_uri, payload and refers_to. Files get
    their final names once all tasks are done; files of failed tasks keep names
    that no reader takes."""

    def __init__(self, options: dict[str, str]):
        self.path = options["path"]

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Written:
        store, path = _opened(self.path)
        store.create_dir(path, recursive=True)
        paths, file, size = [], None, 0
        try:
            for batch in iterator:
                for row in batch.to_pylist():
                    if file is None:
                        paths.append(f"{path}/{uuid.uuid4().hex}.warc.gz")
                        file, size = store.open_output_stream(paths[-1] + ".open", compression=None), 0
                    record = packed(row["record_id"], row["target_uri"] or "", row["payload"] or b"", row["refers_to"])
                    file.write(record)
                    size += len(record)
                    if size >= _FILE_BYTES:
                        file.close()
                        file = None
        finally:
            if file is not None:
                file.close()
        return _Written(paths)

    def commit(self, messages: list[_Written | None]) -> None:
        store, _ = _opened(self.path)
        for path in (p for m in messages if m for p in m.paths):
            store.move(path + ".open", path)


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options)


def register(spark: SparkSession) -> None:
    """Make the format ``warc`` known, with filters pushed down to its reader."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def with_revisits(pages: DataFrame, id_col: str, payload_col: str) -> DataFrame:
    """``pages`` with ``refers_to``: of rows with equal payloads, null for the one
    of largest id and that id for the others. Null ids never are the largest;
    rows that share the largest id all keep their payload.

    Only digests that occur more than once are joined back, so payloads move
    only when these are many."""
    pages = pages.drop("refers_to", "_digest").withColumn("_digest", F.sha1(F.col(payload_col)))
    repeated = written(pages.groupBy("_digest").agg(F.max(id_col).alias("_kept"), F.count(F.lit(1)).alias("_n"))
                       .where("_n > 1 and _kept is not null").drop("_n"), "payloads")
    own = F.col("_kept").isNull() | F.coalesce(F.col(id_col) == F.col("_kept"), F.lit(False))
    return (pages.join(repeated, "_digest", "left")
            .withColumn("refers_to", F.when(~own, F.col("_kept"))).drop("_digest", "_kept"))


def archived(pages: DataFrame, path: str | None = None, id_col: str = "page_id", uri_col: str = "url",
             text_col: str = "html", id_prefix: str = "urn:page:") -> str:
    """Write one record for each page, payloads in UTF-8, and return the folder,
    a new one unless ``path`` is given. Null texts are empty payloads."""
    spark = pages.sparkSession
    register(spark)
    path = path or fresh_dir(spark, "warc")
    payload = F.encode(F.coalesce(F.col(text_col), F.lit("")), "UTF-8")
    marked = with_revisits(pages.select(F.col(id_col).alias("id"), F.col(uri_col).alias("uri"), payload.alias("payload")), "id", "payload")
    named = lambda c: F.concat(F.lit(id_prefix), F.col(c).cast("string"))
    marked.select(F.coalesce(named("id"), F.lit(id_prefix)).alias("record_id"), F.col("uri").alias("target_uri"), "payload",
                  named("refers_to").alias("refers_to")).write.format("warc").mode("append").save(path)
    return path
