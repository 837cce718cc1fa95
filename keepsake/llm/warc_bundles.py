"""WARC archives in seekable Zstandard bundles.

A bundle is a file of independent Zstandard frames, each with a group of whole
records, and ends with a seek table in the Zstandard seekable format. An index
maps every record to its frame and its offset inside the unpacked frame, so a
reader unpacks one frame to get one record.

Spark's text writer and reader move the frames, so bundles live on any file
system Spark can use and are committed like any other output. What separates
two lines there is the last field of a skippable frame here: each data frame is
followed by a small skippable frame that tells the data frame's offset and ends
with the separator, and so does the seek table, whose own end mark it is.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from typing import BinaryIO
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keepsake.llm.tables import read, stored
from keepsake.sources.storage import fresh_dir

#: Unpacked bytes of records that close a frame.
FRAME_BYTES = 1 << 20
DATA_MAGIC = b"\x28\xb5\x2f\xfd"
OFFSET_MAGIC = b"\x50\x2a\x4d\x18"
TABLE_MAGIC = b"\x5e\x2a\x4d\x18"
END_MARK = b"\xb1\xea\x92\x8f"
LINES = {"lineSep": END_MARK.decode("latin-1"), "encoding": "ISO-8859-1"}
#: How every record begins; there is no capture time in the pages, so a caller may give one.
VERSION = b"WARC/1.1\r\n"
NO_DATE = "1970-01-01T00:00:00Z"


def _digest(sha1: bytes) -> str:
    return base64.b32encode(sha1).decode()


def record(page_id: int | None, url: str | None, payload: bytes, sha1: bytes, first: int | None, date: str) -> bytes:
    """A response record, or a revisit of page ``first`` without the payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if first is not None else http + payload
    head = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{_digest(sha1)}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if url is not None:
        # Only what would break the header line is escaped, and the escape sign itself.
        head["WARC-Target-URI"] = re.sub(r"[\x00-\x20%\x7f]", lambda m: quote(m[0]), url)
    if first is not None:
        head["WARC-Refers-To"] = f"<urn:page:{first}>"
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode()
    return VERSION + lines + b"\r\n" + block + b"\r\n\r\n"


def parse(data: bytes, at: int = 0) -> tuple[dict[str, str], bytes, int]:
    """The record at an offset: headers, block, and where the next one begins."""
    end = data.index(b"\r\n\r\n", at)
    lines = data[at + len(VERSION) : end].decode().split("\r\n")
    head = dict(line.split(": ", 1) for line in lines)
    start = end + 4
    stop = start + int(head["Content-Length"])
    return head, data[start:stop], stop + 4


def _frame(data: bytes, offset: int) -> bytes:
    """A data frame and its offset note, free of the end mark."""
    note = OFFSET_MAGIC + struct.pack("<IQ", 12, offset)
    for level in range(3, 20):
        line = zstandard.ZstdCompressor(level=level, write_checksum=True).compress(data) + note
        if (line + END_MARK).index(END_MARK) == len(line):
            return line
    raise ValueError("every compression of a frame holds the end mark")


def _seek_table(frames: list[tuple[int, int]]) -> bytes:
    entries = b"".join(struct.pack("<II", *f) for f in frames)
    return TABLE_MAGIC + struct.pack("<I", len(entries) + 9) + entries + struct.pack("<IB", len(frames), 0)


def write_bundles(pages: DataFrame, path: str, least_revisit: int = 0, date: str = NO_DATE) -> None:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``) as bundles under ``path``.

    Of equal payloads of at least ``least_revisit`` bytes the one with the
    smallest page id is stored and the others refer to it. NULL html is an
    empty payload. Rows that repeat the stored page's id are stored again.
    A NULL id is stored as such and is never referred to. Other columns are ignored.
    """
    html = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html"))
    rows = rows.withColumn("sha1", F.unhex(F.sha1("html")))
    equal = rows.where(F.octet_length("html") >= least_revisit).groupBy("sha1")
    equal = equal.agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1 AND first IS NOT NULL")
    # Stored, so that Spark can split the rows of a frequent payload.
    rows = rows.join(stored(equal.select("sha1", "first"), "equal-payloads"), "sha1", "left")
    first = F.when(F.col("page_id").eqNullSafe(F.col("first")), None).otherwise(F.col("first"))
    rows = rows.select("page_id", F.col("url").cast("string"), "html", "sha1", first.alias("first"))

    def pack(batches):
        group, size, offset, frames = [], 0, 0, []

        def close():
            nonlocal size, offset
            line = _frame(b"".join(group), offset)
            frames.append((len(line) + len(END_MARK), size))
            offset += frames[-1][0]
            group.clear()
            size = 0
            return pa.record_batch([pa.array([line], pa.binary())], ["line"])

        for batch in batches:
            for row in zip(*batch.columns):
                group.append(record(*(v.as_py() for v in row), date))
                size += len(group[-1])
                if size >= FRAME_BYTES:
                    yield close()
        if group:
            yield close()
        if frames:
            yield pa.record_batch([pa.array([_seek_table(frames)], pa.binary())], ["line"])

    rows.mapInArrow(pack, "line binary").select(F.col("line").cast("string")).write.options(**LINES).text(path)


def read_bundles(spark: SparkSession, path: str) -> DataFrame:
    """The index of all records under ``path``, each read back in full.

    ``page_id``, ``url``, ``payload_bytes``, ``payload_digest``, ``record_type``,
    ``refers_to``, and where the record is: ``bundle``, ``frame_offset`` in the
    file, ``record_offset`` in the unpacked frame. A stored payload that does
    not match its digest is an error.
    """

    def unpack(batches):
        for batch in batches:
            for line, bundle in zip(batch.column(0), batch.column(1)):
                line = line.as_py()
                if line[:4] == DATA_MAGIC:
                    found = [(*row, bundle.as_py()) for row in _records(line)]
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*found), kinds)], names)

    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
    names = "page_id url payload_bytes payload_digest record_type refers_to frame_offset record_offset bundle".split()
    schema = ", ".join(f"{n} {'long' if k == pa.int64() else 'string'}" for n, k in zip(names, kinds))
    lines = spark.read.options(**LINES).text(path)
    return lines.select(F.col("value").cast("binary"), F.col("_metadata.file_name")).mapInArrow(unpack, schema)


def _records(line: bytes):
    """The records of one frame with their offsets."""
    frame_offset = struct.unpack("<Q", line[-8:])[0]
    data, at = zstandard.ZstdDecompressor().decompressobj().decompress(line), 0
    while at < len(data):
        head, block, after = parse(data, at)
        http, _, payload = block.partition(b"\r\n\r\n")
        size, digest = int(http.rpartition(b": ")[2]), head["WARC-Payload-Digest"].removeprefix("sha1:")
        if head["WARC-Type"] == "response" and (len(payload), _digest(hashlib.sha1(payload).digest())) != (size, digest):
            raise ValueError(f"damaged record {head['WARC-Record-ID']}")
        url = head.get("WARC-Target-URI")
        url = None if url is None else unquote(url)
        yield _page(head["WARC-Record-ID"]), url, size, digest, head["WARC-Type"], _page(head.get("WARC-Refers-To")), frame_offset, at
        at = after


def _page(uri: str | None) -> int | None:
    number = (uri or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def seek_table(bundle: BinaryIO) -> list[tuple[int, int, int]]:
    """Offset, packed size and unpacked size of every frame, from the end of an open bundle."""
    bundle.seek(-9, 2)
    count, _, mark = struct.unpack("<IB4s", bundle.read(9))
    if mark != END_MARK:
        raise ValueError("the file does not end with a seek table")
    bundle.seek(-9 - 8 * count, 2)
    frames, offset = [], 0
    for packed, size in struct.iter_unpack("<II", bundle.read(8 * count)):
        frames.append((offset, packed, size))
        offset += packed
    return frames


def read_record(bundle: BinaryIO, frame_offset: int, record_offset: int) -> tuple[dict[str, str], bytes]:
    """Headers and block of one record, unpacking its frame only."""
    packed = next(packed for offset, packed, _ in seek_table(bundle) if offset == frame_offset)
    bundle.seek(frame_offset)
    data = zstandard.ZstdDecompressor().decompressobj().decompress(bundle.read(packed))
    return parse(data, record_offset)[:2]


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive every page in bundles, then list the records as read back."""
    path = fresh_dir(spark, "warc")
    write_bundles(read(spark, source_dir, "pages"), path)
    return read_bundles(spark, path)
