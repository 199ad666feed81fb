"""Write web archives (WARC, one gzip member per record) and read them back in splits.

Compressed archives have no index, so a split is just a byte range: its task
looks for the gzip magic, checks each candidate by decoding the member's head,
and owns every record that starts inside the range, also where it ends beyond.
Files are opened through pyarrow's file systems, so local and object storage
work alike.  A file counts only once its writer's task has reported it, which
makes lost and repeated tasks harmless.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklens.llm.stored import open_folder, stored
from tracklens.session import fresh_dir

FILE_BYTES = 256 << 20
SPLIT_BYTES = 16 << 20
READ_BYTES = 1 << 20
PIECE_BYTES = 1 << 16  # what the search and the decompressor get at once; most records are smaller
MAGIC = b"\x1f\x8b\x08"


def _record(page_id: int | None, url: str | None, html: str | None, digest: str, refers_to: int | None) -> bytes:
    payload = (html or "").encode("utf-8")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%~')}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type: application/http; msgtype=response",
    ]
    if refers_to is not None:
        head.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        payload = b""
    head.append(f"Content-Length: {len(http) + len(payload)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + http + payload + b"\r\n\r\n"


def _member(record: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(record) + packer.flush()


def with_originals(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Add ``digest`` (SHA-1, hex) and ``refers_to``: the page with the same payload that stands for it, if another.

    Of equal payloads of at least ``least_bytes`` bytes the one with the largest id is the original.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    read = pages.select(F.col("page_id").cast("long"), "url", "html", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size"))
    originals = read.where(F.col("size") >= least_bytes).groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
    repeated = originals.where("n > 1").select("digest", "original")
    other = F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original"))
    return read.join(repeated, "digest", "left").select("page_id", "url", "html", "digest", other.alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 1000) -> DataFrame:
    """Write ``page_id, url, html`` as archives into ``folder``; returns the files as ``path, bytes, records``.

    Repeated payloads become revisit records.  A null html is an empty payload.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, done, out = open_folder(folder), [], None
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out = files.open_output_stream(name, compression=None)
                    done.append([name, 0, 0])
                member = _member(_record(*row))
                out.write(member)
                done[-1][1] += len(member)
                done[-1][2] += 1
                if done[-1][1] >= FILE_BYTES:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_pylist(
            [{"path": p, "bytes": b, "records": r} for p, b, r in done],
            pa.schema([("path", pa.string()), ("bytes", pa.int64()), ("records", pa.int64())]),
        )

    return stored(with_originals(pages, least_bytes).mapInArrow(run, "path string, bytes long, records long"), "archive-files")


class _Window:
    """A file's bytes from a moving position on, read in pieces."""

    def __init__(self, file, at: int):
        self.file, self.start, self.data = file, at, b""

    def take(self, at: int, size: int) -> bytes:
        """Up to ``size`` bytes from ``at``; fewer only at the file's end.  A new read lets go of bytes before ``at``."""
        while at + size > self.start + len(self.data):
            self.data = self.data[at - self.start:]
            self.start = at
            self.file.seek(at + len(self.data))
            more = self.file.read(max(READ_BYTES, size))
            if not more:
                break
            self.data += more
        return self.data[at - self.start:at - self.start + size]


def _is_record(head: bytes) -> bool:
    """Whether bytes that begin with the magic decode to the start of a record."""
    try:
        return zlib.decompressobj(31).decompress(head, 5) == b"WARC/"
    except zlib.error:
        return False


def read_range(file, start: int, end: int) -> Iterator[bytes]:
    """All records that start in ``start .. end - 1``, decompressed."""
    window, at = _Window(file, start), start
    while at < end:
        data = window.take(at, PIECE_BYTES)
        found = data.find(MAGIC)
        if found < 0:
            if len(data) < PIECE_BYTES:
                return
            at += len(data) - len(MAGIC) + 1
            continue
        at += found
        if at >= end:
            return
        if not _is_record(window.take(at, PIECE_BYTES)):
            at += 1
            continue
        unpacker, parts = zlib.decompressobj(31), []
        while not unpacker.eof:
            data = window.take(at, PIECE_BYTES)
            if not data:
                raise ValueError("the archive ends within a record")
            parts.append(unpacker.decompress(data))
            at += len(data) - len(unpacker.unused_data)
        yield b"".join(parts)


def _parse(record: bytes) -> dict:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])

    def page(name: str) -> int | None:
        number = fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    kind = fields["WARC-Type"]
    if kind == "response" and len(payload) != length:
        raise ValueError("a payload is not as long as its header says")
    return {
        "page_id": page("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "record_type": kind,
        "payload": payload if kind == "response" else None, "payload_bytes": length,
        "payload_digest": base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex(),
        "refers_to": page("WARC-Refers-To"),
    }


RECORDS = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload", pa.binary()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64()),
])


def read_archives(files: DataFrame, folder: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read the records of archives ``path, bytes`` in ``folder``, each split of a file in a task of its own.

    Returns ``page_id, url, record_type, payload, payload_bytes, payload_digest,
    refers_to``.  The payload's digest is checked; a revisit has no payload.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = open_folder(folder)
        for batch in batches:
            for path, start, end in zip(*(c.to_pylist() for c in batch.columns)):
                rows, held = [], 0
                with store.open_input_file(path) as file:
                    for record in read_range(file, start, end):
                        row = _parse(record)
                        if row["payload"] is not None and hashlib.sha1(row["payload"]).hexdigest() != row["payload_digest"]:
                            raise ValueError(f"page {row['page_id']} does not match its digest")
                        rows.append(row)
                        held += len(record)
                        if held > 8 * READ_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, RECORDS)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, RECORDS)

    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(split_bytes).cast("long")))
    splits = files.where("bytes > 0").select("path", "bytes", starts.alias("start"))
    splits = splits.select("path", "start", F.least(F.col("start") + split_bytes, "bytes").alias("end"))
    count = max(1, splits.count())
    return splits.repartitionByRange(count, "path", "start").mapInArrow(
        run, "page_id long, url string, record_type string, payload binary, payload_bytes long, payload_digest string, refers_to long"
    )


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write ``pages`` into a new folder of the session's shared storage and read the archives back."""
    folder = fresh_dir(pages.sparkSession, "archives")
    return read_archives(write_archives(pages, folder), folder)
