"""WARC archives of web pages: a writer with revisit records and a splittable reader.

Archives are sequences of gzip members, one record each.  The reader deals
byte ranges of the files to tasks.  A task looks for the first bytes of a gzip
member in its range, takes a place for a record when what decodes there starts
as a record header, and from then on reads record after record.  It owns all
records that begin in its range, and reads the last one to its end even where
that lies beyond.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.llm.storage import stored

SPLIT_BYTES = 32 << 20
READ_BYTES = 1 << 18
#: Of that, handed to the decoder at once; what a record leaves over stays buffered for the next.
PIECE_BYTES = 1 << 14
#: Smaller payloads are stored again rather than referred to.
LEAST_REVISITED = 100
MEMBER = b"\x1f\x8b\x08"
VERSION = b"WARC/1.1\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = (
    "file string, offset bigint, record_type string, record_id string, refers_to string, target_uri string, "
    "payload_digest string, payload_bytes bigint, payload binary"
)


def plan_revisits(pages: DataFrame) -> DataFrame:
    """``page_id, url, payload, payload_digest, refers_to`` of ``page_id, url, html``.

    Of the pages whose payloads of at least ``LEAST_REVISITED`` bytes are equal,
    all refer to the one with the smallest page_id; repeated rows of that page
    are stored each.  Null html is an empty payload.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("payload_digest", F.sha2("payload", 256))
    large = rows.where((F.octet_length("payload") >= LEAST_REVISITED) & F.col("page_id").isNotNull())
    first = large.groupBy("payload_digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
    narrow = large.select("page_id", "payload_digest")
    later = narrow.join(first.where("first < last"), "payload_digest").where("page_id > first")
    later = later.select("page_id", "payload_digest", F.col("first").alias("refers_to")).distinct()
    return rows.join(later, ["page_id", "payload_digest"], "left")


def _record(page_id, url, payload: bytes, digest: str, refers_to) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = not pd.isna(refers_to)
    block = http if revisit else http + payload
    lines = ["WARC-Type: " + ("revisit" if revisit else "response")]
    lines += [] if pd.isna(page_id) else [f"WARC-Record-ID: <urn:page:{int(page_id)}>"]
    lines += [f"WARC-Refers-To: <urn:page:{int(refers_to)}>", f"WARC-Profile: {REVISIT_PROFILE}"] if revisit else []
    lines += [] if url is None else ["WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)]
    lines += [f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response"]
    lines += [f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    data = VERSION + "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    return packer.compress(data) + packer.flush()


def write_warc(pages: DataFrame, folder: str) -> DataFrame:
    """Write planned pages as archives below ``folder``, which all executors share.

    Each task writes one file under a name of its own and moves it to its final
    name when it is whole, so a repeated task replaces what it wrote before.
    Returns ``file, bytes`` of the archives, which is a table of its own.
    """

    def write(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base)
        name = f"{base}/part-{context.partitionId():06d}.warc.gz"
        size = 0
        with store.open_output_stream(f"{name}.{context.taskAttemptId()}", compression=None) as out:
            for frame in frames:
                for at in range(frame.num_rows):
                    row = [frame[c][at].as_py() for c in ("page_id", "url", "payload", "payload_digest", "refers_to")]
                    size += out.write(_record(*row))
        store.move(f"{name}.{context.taskAttemptId()}", name)
        yield pa.RecordBatch.from_pydict({"file": [name], "bytes": [size]})

    columns = pages.select("page_id", "url", "payload", "payload_digest", "refers_to")
    return stored(columns.mapInArrow(write, "file string, bytes bigint"), "archives")


class _Archive:
    """An open archive.  The last read stays at hand, so that neighbouring records share it."""

    def __init__(self, file):
        self.file, self.start, self.data = file, 0, b""

    def piece(self, at: int) -> bytes:
        """Some bytes from offset ``at`` on; none at the end of the file."""
        if not self.start <= at < self.start + len(self.data):
            self.file.seek(at)
            self.start, self.data = at, self.file.read(READ_BYTES)
        return self.data[at - self.start : at - self.start + PIECE_BYTES]


class _Member:
    """Reads one gzip member of an archive from an offset on."""

    def __init__(self, archive: _Archive, offset: int):
        self.archive, self.unpack, self.end = archive, zlib.decompressobj(31), offset
        self.ready = b""

    def more(self) -> bool:
        """Decode some more; False at the member's end."""
        while not self.unpack.eof:
            data = self.archive.piece(self.end)
            if not data:
                raise zlib.error("the member is cut off")
            got = self.unpack.decompress(data)
            self.end += len(data) - len(self.unpack.unused_data)
            if got:
                self.ready += got
                return True
        return False

    def header(self) -> dict[str, str] | None:
        """The record's header fields, or None when no record begins here."""
        try:
            while b"\r\n\r\n" not in self.ready and self.more():
                if not VERSION.startswith(self.ready[: len(VERSION)]) and not self.ready.startswith(b"WARC/"):
                    return None
        except zlib.error:
            return None
        head, gap, self.ready = self.ready.partition(b"\r\n\r\n")
        if not gap or not head.startswith(b"WARC/"):
            return None
        fields = (x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n")[1:])
        return {k.strip().lower(): v.strip() for k, _, v in fields}


def _next_member(archive: _Archive, start: int, end: int) -> int | None:
    """Offset of the first record that begins in [start, end)."""
    at, kept = start, b""
    while at - len(kept) < end:
        data = archive.piece(at)
        if not data:
            return None
        kept, base = kept + data, at - len(kept)
        found = kept.find(MEMBER)
        while found >= 0 and base + found < end:
            if _Member(archive, base + found).header() is not None:
                return base + found
            found = kept.find(MEMBER, found + 1)
        at += len(data)
        kept = kept[-len(MEMBER) + 1 :]
    return None


def records_of_range(path: str, file, start: int, end: int) -> Iterator[tuple]:
    """All records that begin in [start, end) of an open archive, as ``RECORDS``."""
    archive = _Archive(file)
    at = _next_member(archive, start, end)
    while at is not None and at < end:
        member = _Member(archive, at)
        fields = member.header()
        if fields is None:  # damaged or not a record: go on at the next one
            at = _next_member(archive, at + 1, end)
            continue
        try:
            parts = [member.ready]
            member.ready = b""
            while member.more():
                parts.append(member.ready)
                member.ready = b""
        except zlib.error:
            at = _next_member(archive, at + 1, end)
            continue
        block = b"".join(parts)[: int(fields.get("content-length", 0))]
        head, _, payload = block.partition(b"\r\n\r\n") if "http" in fields.get("content-type", "") else (b"", b"", block)
        kind = fields.get("warc-type")
        if kind == "revisit":
            length = re.search(rb"(?im)^content-length:\s*(\d+)", head)
            digest, size, payload = fields.get("warc-payload-digest", "").rpartition(":")[2], int(length[1]) if length else None, None
        else:
            digest, size = hashlib.sha256(payload).hexdigest(), len(payload)
        yield path, at, kind, fields.get("warc-record-id"), fields.get("warc-refers-to"), fields.get("warc-target-uri"), digest, size, payload
        at = member.end


def read_warc(spark: SparkSession, archives: DataFrame, folder: str, split_bytes: int = SPLIT_BYTES, payloads: bool = True) -> DataFrame:
    """Records of the archives in ``file, bytes``, which lie in the store of ``folder``.

    Files are cut into ranges of ``split_bytes``; see the module for how ranges
    find and own records.  Digest and size of a response are those of the
    payload read; a revisit carries those of the payload it refers to.  Members
    that are damaged or hold no record are passed over.  A payload that itself
    holds a stored, uncompressed archive can be mistaken for records when a
    range begins inside it.  Without ``payloads`` that column is null.
    """
    starts = F.sequence(F.lit(0).cast("bigint"), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(split_bytes).cast("bigint"))
    ranges = archives.where("bytes > 0").select("file", F.explode(starts).alias("start"))
    tasks = max(1, ranges.count())

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = fs.FileSystem.from_uri(folder)
        names = [c.split()[0] for c in RECORDS.split(", ")]
        for frame in frames:
            for row in frame.itertuples():
                rows, held = [], 0
                with store.open_input_file(row.file) as file:
                    for record in records_of_range(row.file, file, row.start, row.start + split_bytes):
                        rows.append(record if payloads else (*record[:-1], None))
                        held += len(record[-1] or b"") * payloads + 500
                        if held > SPLIT_BYTES:
                            yield pd.DataFrame(rows, columns=names)
                            rows, held = [], 0
                yield pd.DataFrame(rows, columns=names)

    return ranges.repartition(tasks, "file", "start").mapInPandas(read, RECORDS)
