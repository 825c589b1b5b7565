"""Web pages as WARC archives: one gzip member per record, written and read in sequence.

Pages with equal payloads are stored once; the others become ``revisit`` records that refer to the
stored one. The reader decompresses a member piece by piece, frames its block by ``Content-Length``
and verifies the payload's digest on the way, so memory holds one piece and the payload asked for.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagledger.llm.common import cut, shared_folder, small_side
from tagledger.llm.storage import NewFile, opened

LEAST_SHARED = 1000  # bytes from which equal payloads are stored once
ARCHIVE_BYTES = 64 << 20
PIECE = 1 << 20
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_END = b"\r\n\r\n"


def _name(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}-{digest}')}>"


def _base32(hex_digest: str) -> str:
    return "sha1:" + base64.b32encode(bytes.fromhex(hex_digest)).decode()


def write_record(
    page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str
) -> bytes:
    """One record as a gzip member; with ``refers_to`` a revisit, which has no payload of its own."""
    block = _HTTP if refers_to is not None else _HTTP + payload
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _name(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else "".join(c if c > " " else f"%{ord(c):02X}" for c in url),
        "WARC-Payload-Digest": _base32(digest),
        "WARC-Block-Digest": _base32(hashlib.sha1(block).hexdigest()),
        "Content-Type": "application/http; msgtype=response",
        "Page-Id": page_id,
        "Payload-Length": len(payload),
    }
    if refers_to is not None:
        head |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": _name(refers_to, digest), "Refers-To-Page-Id": refers_to}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    zipped = zlib.compressobj(6, zlib.DEFLATED, 31)
    start = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
    return zipped.compress(start) + zipped.compress(block) + zipped.compress(_END) + zipped.flush()


class Record(NamedTuple):
    """A record's header fields, payload (None unless asked for), its length and SHA-1, and whether
    the digest in the header is that of the payload."""

    head: dict[str, str]
    payload: bytes | None
    length: int
    sha1: str
    intact: bool


class _Member:
    """The decompressed bytes of one gzip member, as they are asked for."""

    def __init__(self, stream: BinaryIO, data: bytes):
        self.stream, self.data, self.ready = stream, data, b""
        self.unzip = zlib.decompressobj(31)

    def more(self) -> bool:
        """Decompress another piece; False at the member's end."""
        if self.unzip.eof:
            return False
        self.data = self.data or self.stream.read(PIECE)
        if not self.data:
            raise ValueError("the archive ends within a record")
        self.ready += self.unzip.decompress(self.data, PIECE)
        self.data = self.unzip.unused_data if self.unzip.eof else self.unzip.unconsumed_tail
        return True

    def until(self, mark: bytes, most: int | None = None) -> bytes:
        """The bytes before ``mark``, which is skipped."""
        while mark not in self.ready:
            if not self.more():
                raise ValueError("a record has no end of header")
        found, _, self.ready = self.ready.partition(mark)
        return found

    def take(self, length: int) -> Iterator[bytes]:
        """The next ``length`` bytes, in pieces."""
        while length:
            if not self.ready and not self.more():
                raise ValueError("a record is shorter than its Content-Length")
            piece, self.ready = self.ready[:length], self.ready[length:]
            length -= len(piece)
            yield piece


def read_records(stream: BinaryIO, with_payload: bool = True) -> Iterator[Record]:
    """The records of an archive in order."""
    data = stream.read(PIECE)
    while data:
        member = _Member(stream, data)
        lines = member.until(_END).decode().split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError("a gzip member does not start with a WARC header")
        head = dict(line.split(": ", 1) for line in lines[1:])
        left = int(head["Content-Length"])
        if head.get("Content-Type", "").startswith("application/http"):
            left -= len(member.until(_END)) + len(_END)
        sha1, kept, length = hashlib.sha1(), [], left
        for piece in member.take(left):
            sha1.update(piece)
            if with_payload:
                kept.append(piece)
        while member.more():
            pass
        if member.ready != _END:
            raise ValueError("a record is longer than its Content-Length")
        revisit = head.get("WARC-Type") == "revisit"
        intact = revisit or head.get("WARC-Payload-Digest") in (None, _base32(sha1.hexdigest()))
        yield Record(head, b"".join(kept) if with_payload else None, length, sha1.hexdigest(), intact)
        data = member.data or stream.read(PIECE)


def write_archives(
    pages: DataFrame, folder: str, *, least_shared: int = LEAST_SHARED, archive_bytes: int = ARCHIVE_BYTES,
    date: str = "1970-01-01T00:00:00Z"
) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives below ``folder``; return their paths.

    Of pages with equal payloads of ``least_shared`` bytes or more, that with the largest id is
    stored; rows that repeat its id are stored again. NULL html is an empty payload, and a page
    without an id is stored always. The paths name complete archives only: what a lost task leaves
    behind is not among them.
    """
    html = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", html.alias("payload")).withColumn("digest", F.sha1("payload"))
    stored = rows.where(F.length("payload") >= least_shared).groupBy(F.col("digest").alias("shared")).agg(
        F.max("page_id").alias("stored_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    stored = small_side(cut(stored), F.lit(64))
    refers_to = F.when(F.col("page_id") != F.col("stored_id"), F.col("stored_id"))
    records = rows.join(stored, F.col("digest") == F.col("shared"), "left").select(
        F.col("page_id").cast("string"), "url", "payload", "digest", refers_to.cast("string").alias("refers_to"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = lambda x: None if x is None else int(x)
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        row = next(rows, None)
        while row is not None:
            path, size = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0
            with NewFile(path) as out:
                while row is not None and size < archive_bytes:
                    data = write_record(number(row.page_id), row.url, row.payload, row.digest, number(row.refers_to), date)
                    out.write(data)
                    size += len(data)
                    row = next(rows, None)
            yield pd.DataFrame({"path": [path]})

    return cut(records.mapInPandas(write, "path string"))


def read_archives(paths: DataFrame, with_payload: bool = True) -> DataFrame:
    """One row per record of the archives whose ``path`` is given.

    page_id, url, record_type, refers_to, payload_bytes, payload_digest (hex SHA-1), payload and
    intact (whether the digest is right). Length and digest of a revisit are those of the page it
    refers to. A broken frame raises an error that says what is wrong.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for batch in batches for p in batch["path"]):
            store, name = opened(path)
            with store.open_input_stream(name, compression=None) as stream:
                rows, size = [], 0
                for record in read_records(stream, with_payload):
                    head, own = record.head, record.head["WARC-Type"] != "revisit"
                    digest = record.sha1 if own else base64.b32decode(head["WARC-Payload-Digest"][5:]).hex()
                    rows.append((head.get("Page-Id"), head.get("WARC-Target-URI"), head["WARC-Type"],
                                 head.get("Refers-To-Page-Id"), record.length if own else int(head["Payload-Length"]),
                                 digest, record.payload if own else None, record.intact))
                    size += len(record.payload or b"") + 200
                    if size >= PIECE:
                        yield pd.DataFrame(rows, columns=names)
                        rows, size = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=names)

    names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload", "intact"]
    kinds = ["string", "string", "string", "string", "bigint", "string", "binary", "boolean"]
    archives = max(1, paths.count())
    found = paths.repartition(archives).mapInPandas(read, ", ".join(map(" ".join, zip(names, kinds, strict=True))))
    return found.withColumns({c: F.col(c).cast("long") for c in ("page_id", "refers_to")})


def archive_and_read(pages: DataFrame, with_payload: bool = True) -> DataFrame:
    """``pages`` written to archives in a new shared folder and read back."""
    return read_archives(write_archives(pages, shared_folder(pages.sparkSession, "warc")), with_payload)
