"""Web pages in WARC archives: a writer that stores equal payloads once, and a splittable reader.

An archive is a series of gzip members, one for each record, so it can be read from any member on. The
reader cuts files into byte ranges. A task looks for gzip's magic number in its range and decodes what
follows it; only if that begins with a WARC header is it a record. From there on members follow one
another. A record belongs to the range in which it starts, however far it reaches. One that is cut off or
damaged gives a row of type `damaged`, and the search goes on behind its start.

Of pages with equal payloads, that with the smallest id is written as a response and the others as
revisits that refer to it.

Defined results: a null payload is empty; rows that repeat both id and payload are all responses or
all revisits; a page without an id refers to the response, or is one if no equal page has an id;
an empty table gives a folder without archives, which reads as an empty table.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustlake.llm.staging import staged

MAGIC = b"\x1f\x8b\x08"
RANGE_BYTES = 16 << 20
_CHUNK = 1 << 20
_HEAD, _STEP = 1 << 10, 16 << 10
#: The type of records that are cut off or don't match their checksums.
DAMAGED = "damaged"
_ID_PREFIX = "urn:x-page:"
_IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = (
    "record_type string, record_id string, target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary"
)


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark writes it, and the path within."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return (fs.LocalFileSystem(), path) if path.startswith("/") else fs.FileSystem.from_uri(path)


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One compressed record; that of a revisit holds the HTTP header without the payload."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    head = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{_ID_PREFIX}{page}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "Content-Type": "application/http;msgtype=response",
    }
    if url is not None:
        head["WARC-Target-URI"] = quote(url, safe="%:/?#[]@!$&'()*+,;=~")
    if refers_to:
        head |= {"WARC-Refers-To": f"<{_ID_PREFIX}{refers_to}>", "WARC-Profile": _IDENTICAL}
    else:
        block += payload
    head["Content-Length"] = str(len(block))
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def _write(folder: str, date: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _file_system(folder)
        part, records, out = f"{root}/_{uuid.uuid4().hex}", 0, None
        for batch in batches:
            for row in batch.to_pylist():
                out = out or store.open_output_stream(part, compression=None)
                out.write(_record(str(row["id"]), row["url"], row["payload"] or b"", row["refers_to"], date))
                records += 1
        if out:
            # The name is the partition's, so that a task that runs again replaces what it wrote before.
            out.close()
            store.move(part, f"{root}/pages-{TaskContext.get().partitionId():06d}.warc.gz")
        yield pa.RecordBatch.from_pydict({"records": [records]})

    return run


def write_archives(
    pages: DataFrame, folder: str, least_bytes: int = 0, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html"
) -> int:
    """Write a record for each page into a new folder on shared storage; returns their number.

    Payloads of fewer than `least_bytes` bytes are always written as responses.
    """
    rows = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(F.col(payload_col), F.lit("")).cast("binary").alias("payload")
    ).withColumn("digest", F.sha2("payload", 256))
    first = rows.groupBy("digest").agg(F.min("id").alias("first_id"))
    revisits = (F.length("payload") >= least_bytes) & F.col("first_id").isNotNull() & ~F.col("id").eqNullSafe(F.col("first_id"))
    refers_to = F.when(revisits, F.col("first_id").cast("string")).alias("refers_to")
    marked = rows.join(first, "digest").select("id", "url", "payload", refers_to)
    store, root = _file_system(folder)
    store.create_dir(root)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return staged(marked.mapInArrow(_write(folder, date), "records long")).agg(F.sum("records")).first()[0] or 0


class _Window:
    """A file's bytes from `at` on, read once and kept until they are passed."""

    def __init__(self, file: pa.NativeFile, at: int):
        file.seek(at)
        self.at, self._file, self._data, self._passed = at, file, b"", 0

    def look(self, ahead: int, size: int) -> bytes:
        """Up to `size` bytes that begin `ahead` bytes after this place; empty at the end of the file."""
        while len(self._data) < self._passed + ahead + size and (more := self._file.read(_CHUNK)):
            self._data, self._passed = self._data[self._passed :] + more, 0
        return self._data[self._passed + ahead : self._passed + ahead + size]

    def move(self, size: int) -> None:
        self.at += size
        self._passed += size

    def find(self, what: bytes, end: int) -> None:
        """Move on to the next `what` that begins before `end`, or else to `end`."""
        while self.at < end:
            seen = self.look(0, _STEP)
            place = seen.find(what)
            self.move(place if place >= 0 else min(end - self.at, max(1, len(seen) - len(what) + 1)))
            if place >= 0:
                return


def _member(window: _Window) -> tuple[bytes, bool]:
    """What the gzip member at the window's place holds, and whether it is whole; passes it if it is a whole record."""
    unpacker, out, size = zlib.decompressobj(31), [], 0
    try:
        while not unpacker.eof:
            # The first bytes alone tell whether this is a record, even if what follows is damaged.
            data = window.look(size, _STEP if out else _HEAD)
            if not data:
                return b"".join(out), False
            out.append(unpacker.decompress(data))
            size += len(data)
            if len(out) == 1 and not out[0].startswith(b"WARC/"):
                return b"", False
    except zlib.error:
        return b"".join(out), False
    window.move(size - len(unpacker.unused_data))
    return b"".join(out), True


def _headers(text: bytes) -> dict[str, str]:
    lines = text.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def _damaged(record_id: str | None = None) -> dict:
    return {"record_type": DAMAGED, "record_id": record_id}


def _parse(record: bytes, is_whole: bool, with_payload: bool) -> dict:
    if not is_whole:
        return _damaged()
    head, _, rest = record.partition(b"\r\n\r\n")
    warc = _headers(head)
    block = rest[: int(warc["content-length"])]
    http, _, payload = block.partition(b"\r\n\r\n") if warc.get("content-type", "").startswith("application/http") else (b"", b"", block)
    revisit, digest = warc.get("warc-type") == "revisit", warc.get("warc-payload-digest", "").removeprefix("sha1:")
    bare = lambda name: warc[name].strip("<>") if name in warc else None
    if not revisit and digest and digest != _digest(payload):
        return _damaged(bare("warc-record-id"))
    return {
        "record_type": warc.get("warc-type"),
        "record_id": bare("warc-record-id"),
        "target_uri": warc.get("warc-target-uri"),
        "refers_to": bare("warc-refers-to"),
        "payload_digest": digest or None,
        "payload_bytes": int(_headers(http).get("content-length", 0)) if revisit else len(payload),
        "payload": payload if with_payload and not revisit else None,
    }


def _records(file: pa.NativeFile, start: int, end: int) -> Iterator[tuple[bytes, bool]]:
    """The records that start in the byte range, and whether each is whole."""
    window = _Window(file, start)
    while True:
        # After anything but a whole record, a magic number is only a candidate.
        window.find(MAGIC, end)
        if window.at >= end:
            return
        record, is_whole = _member(window)
        if record:
            yield record, is_whole
        if not is_whole:
            window.move(1)


def _read(with_payload: bool):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
        schema = pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in RECORD.split(", "))])
        for batch in batches:
            for row in batch.to_pylist():
                store, path = _file_system(row["path"])
                with store.open_input_file(path) as file:
                    rows, size = [], 0
                    for record, is_whole in _records(file, row["start"], row["end"]):
                        rows.append(_parse(record, is_whole, with_payload))
                        size += len(record) if with_payload else 200
                        if size > 4 * _CHUNK:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return run


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """One row for each record of the folder's *.warc.gz files; revisits have no payload of their own."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder).select("path", "length")
    first, last, step = F.lit(0).cast("long"), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(range_bytes).cast("long")
    ranges = files.select("path", "length", F.explode(F.sequence(first, last, step)).alias("start")).select("path", "start", F.least(F.col("start") + range_bytes, "length").alias("end"))
    return ranges.repartition(max(1, ranges.count())).mapInArrow(_read(with_payload), RECORD)


def page_id(record_id: str) -> Column:
    """The page's id in a column of record ids that `write_archives` made; null if it had none."""
    return F.substring_index(record_id, ":", -1).try_cast("long")
