"""Web pages written as WARC archives and read back as a table of payload chunks.

Payloads travel as rows of a record's id, a chunk number and at most
``CHUNK_BYTES`` of data.  Writer and reader stream them through one running
SHA-1 per record, so neither holds a whole record in memory.  Archives are
gzipped record by record, as the format asks, and lie in a folder that all
executors share: any file system that pyarrow opens by URI.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenstats.llm.batches import bound_batches
from screenstats.session import IterationStore, run_dir

CHUNK_BYTES = 1 << 20
#: A writer starts a new archive beyond this size.
ARCHIVE_BYTES = 1 << 30

_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NO_PAGE = 1 << 64


def _record_id(page: int | None) -> str:
    """A record's URN; it holds the page's number."""
    return f"<urn:uuid:{uuid.UUID(int=_NO_PAGE if page is None else page % _NO_PAGE)}>"


def _page_id(record: str | None) -> int | None:
    """The page number in a record's URN."""
    if record is None:
        return None
    number = uuid.UUID(record[1:-1]).int
    return None if number == _NO_PAGE else number - (_NO_PAGE if number >= _NO_PAGE // 2 else 0)


def _header(row: dict, date: str) -> bytes:
    """A record's WARC fields, blank line and HTTP header."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n"
    revisit = row["refers_to"] is not None
    digest = base64.b32encode(bytes.fromhex(row["sha1"])).decode()
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_id(row["page_id"]),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http) + (0 if revisit else row["payload_bytes"]),
    }
    if row["url"]:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", row["url"])
    if revisit:
        fields |= {"WARC-Profile": _REVISIT, "WARC-Refers-To": _record_id(row["refers_to"])}
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n" + http).encode()


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", folder))


def _write(folder: str, date: str):
    """Write chunk rows, which come in order, to new archives; return each archive's name."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open(folder)
        out, name, squeeze = None, "", None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if row["chunk"] == 0:
                    if out is None or out.tell() > ARCHIVE_BYTES:
                        if out is not None:
                            out.close()
                            done.append(name)
                        # a retried task writes new files; only names it returns are ever read
                        name = f"{uuid.uuid4().hex}.warc.gz"
                        out = system.open_output_stream(f"{root}/{name}", compression=None)
                    squeeze = zlib.compressobj(level=3, wbits=31)
                    out.write(squeeze.compress(_header(row, date)))
                out.write(squeeze.compress(row["data"]))
                if row["chunk"] == row["last_chunk"]:
                    out.write(squeeze.compress(b"\r\n\r\n") + squeeze.flush())
            yield pa.RecordBatch.from_arrays([pa.array(done, pa.string())], ["archive"])
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([name])], ["archive"])

    return run


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write one WARC record per page below ``folder``; return the ``archive`` names.

    ``pages`` needs ``page_id`` (an integer), ``url`` and ``html``; other
    columns are ignored.  The payload is the html in UTF-8, empty for null.  Of
    pages with equal payloads of at least ``least_bytes`` the one with the
    largest page_id is written as a response, the others as revisits of it.
    Equal payloads are told by SHA-1 and length, as the format does.  Rows that
    repeat the largest page_id are all responses; so are rows without one.
    """
    store = IterationStore(pages.sparkSession, "archives")
    bound_batches(pages.sparkSession)
    payload = F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8")
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"))
    same = {"sha1": F.sha1("payload"), "payload_bytes": F.octet_length("payload").cast("long")}
    keys = store.save(pages.where("page_id is not null").select("page_id", *(v.alias(k) for k, v in same.items())), "keys")
    first = keys.where(F.col("payload_bytes") >= least_bytes).groupBy(*same)
    first = first.agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least")).where("least < refers_to")
    first = store.save(first.drop("least"), "first")
    revisits = keys.join(first, [*same]).where("page_id < refers_to").select("page_id", "sha1", "refers_to").distinct()
    revisits = revisits.withColumnRenamed("sha1", "revisited")
    records = pages.withColumns(same)
    records = records.join(
        revisits.withColumnRenamed("page_id", "id"),
        (F.col("page_id") == F.col("id")) & (F.col("sha1") == F.col("revisited")),
        "left",
    )
    sent = F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise(F.lit(b""))
    last = F.floor(F.greatest(F.octet_length("payload") - 1, F.lit(0)) / CHUNK_BYTES).cast("int")
    chunks = (
        records.withColumn("payload", sent)
        .withColumn("last_chunk", last)
        .withColumn("chunk", F.explode(F.sequence(F.lit(0), "last_chunk")))
        .withColumn("data", F.substring("payload", F.col("chunk") * CHUNK_BYTES + 1, F.lit(CHUNK_BYTES)))
        .select("page_id", "url", "sha1", "payload_bytes", "refers_to", "last_chunk", "chunk", "data")
    )
    system, root = _open(folder)
    system.create_dir(root)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    return store.save(chunks.mapInArrow(_write(folder, date), "archive string"), "written")


class _Member:
    """The bytes of one gzip member after another, read a little at a time."""

    def __init__(self, file: BinaryIO):
        self.file, self.rest, self.buffer = file, b"", b""
        self.inflate = zlib.decompressobj(wbits=31)

    def next(self) -> bool:
        """Go to the next member; False at the end of the archive."""
        self.rest = self.inflate.unused_data or self.rest or self.file.read(CHUNK_BYTES)
        self.inflate, self.buffer = zlib.decompressobj(wbits=31), b""
        return bool(self.rest)

    def _fill(self, size: int) -> None:
        while len(self.buffer) < size and not self.inflate.eof:
            self.rest = self.rest or self.file.read(CHUNK_BYTES)
            if not self.rest:
                raise ValueError("an archive ends inside a record")
            self.buffer += self.inflate.decompress(self.rest, size - len(self.buffer))
            self.rest = self.inflate.unconsumed_tail

    def read(self, size: int) -> bytes:
        """Up to ``size`` bytes; less only at the member's end."""
        self._fill(size)
        out, self.buffer = self.buffer[:size], self.buffer[size:]
        return out

    def head(self) -> dict[str, str]:
        """The fields up to the next blank line."""
        while (end := self.buffer.find(b"\r\n\r\n")) < 0:
            if self.inflate.eof:
                raise ValueError("a record's header does not end")
            self._fill(len(self.buffer) + 1024)
        lines = self.read(end + 4).decode().split("\r\n")[1:-2]
        return {k.lower(): v for k, v in (line.split(": ", 1) for line in lines)} | {"size": end + 4}


def _read(folder: str):
    """Rows of every record's payload, chunk by chunk."""

    def records(name: str) -> Iterator[dict]:
        system, root = _open(folder)
        with system.open_input_stream(f"{root}/{name}", compression=None) as file:
            member = _Member(file)
            while member.next():
                fields = member.head()
                http = member.head()
                left = int(fields["content-length"]) - http["size"]
                total, digest, chunk = 0, hashlib.sha1(), 0
                while True:
                    data = member.read(min(left - total, CHUNK_BYTES))
                    total += len(data)
                    digest.update(data)
                    yield {
                        "page_id": _page_id(fields["warc-record-id"]),
                        "record_type": fields["warc-type"],
                        "refers_to": _page_id(fields.get("warc-refers-to")),
                        "stated_bytes": int(http["content-length"]),
                        "stated_digest": fields["warc-payload-digest"].removeprefix("sha1:"),
                        "chunk": chunk,
                        "data": data,
                        "bytes_so_far": total,
                        "digest_so_far": base64.b32encode(digest.digest()).decode(),
                        "last": total >= left,
                    }
                    chunk += 1
                    if total >= left:
                        break
                    if not data:
                        raise ValueError("an archive ends inside a payload")
                member.read(CHUNK_BYTES)  # the two line ends after the record

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows, size = [], 0
                for row in records(name):
                    rows.append(row)
                    size += len(row["data"]) + 500
                    if size > 4 * CHUNK_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _CHUNKS)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, _CHUNKS)

    return run


_CHUNKS = pa.schema(
    [
        ("page_id", pa.int64()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("stated_bytes", pa.int64()),
        ("stated_digest", pa.string()),
        ("chunk", pa.int64()),
        ("data", pa.binary()),
        ("bytes_so_far", pa.int64()),
        ("digest_so_far", pa.string()),
        ("last", pa.bool_()),
    ]
)


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Every record's payload in the named archives, as rows of at most CHUNK_BYTES.

    Columns: ``page_id``, ``record_type`` (response or revisit), ``refers_to``
    (the response a revisit stands for), ``stated_bytes`` and ``stated_digest``
    (of the full payload, by the record's header), ``chunk``, ``data``,
    ``bytes_so_far`` and ``digest_so_far`` (SHA-1 in base 32, up to this chunk)
    and ``last``.  An empty payload, such as a revisit's, is one empty chunk.
    """
    files = archives.repartition(max(archives.count(), 1))
    columns = ", ".join(
        f"{f.name} {({'int64': 'long', 'bool': 'boolean'}).get(str(f.type), str(f.type))}" for f in _CHUNKS
    )
    return files.select("archive").mapInArrow(_read(folder), columns)


def archive_round_trip(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Write ``pages`` to archives in the session's shared folder and read them back as chunks."""
    folder = run_dir(pages.sparkSession, "warc")
    return read_archives(write_archives(pages, folder, least_bytes), folder)
