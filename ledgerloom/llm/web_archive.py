"""Web archives (WARC) of crawled pages, found again through a two-level capture index.

Tasks write their pages as gzipped records into archive files of their own. The index has one line
per record, sorted by URL with the host reversed, so that the pages of a site lie together. Lines
are compressed in blocks, and a sparse directory keeps the first line of each block. A search goes
through the directory by bisection, reads one block, and bisects its lines; what they point at is
then read from the archives by byte range, neighbouring records at once.

Files are reached through Arrow's file systems (local or mounted folders, HDFS, S3, GCS, ABFS). A
task that is run again writes new files, and only files named in finished results are ever read.
"""

from __future__ import annotations

import zlib
from base64 import b32encode
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import lru_cache
from hashlib import sha1
from math import ceil
from urllib.parse import quote, unquote, urlsplit
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.storage import open_folder, stored
from ledgerloom.operators.skew import skew_join
from ledgerloom.sources.store import shared_folder

#: A full archive file is closed at this size.
ARCHIVE_BYTES = 1 << 30
#: Lines of an index block; more if the directory would otherwise pass ``MOST_BLOCKS`` entries, which every search holds.
BLOCK_LINES, MOST_BLOCKS = 3000, 50_000
#: Longer URL keys end in a digest of the rest, so that the directory has a size bound.
KEY_CHARS = 300
#: Records closer than ``GAP`` bytes are read at once, up to about ``READ`` bytes.
GAP, READ = 1 << 16, 1 << 23
#: Compressed records that one task reads.
TASK_BYTES = 1 << 24

PRINTABLE = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
GZIP = 31  # zlib's window setting for gzip members


def url_key(url: str | None) -> str:
    """``url`` as a sort key without spaces: the host reversed by its dots, then path and query."""
    text = (url or "").strip()
    try:
        parts = urlsplit(text)
        host, port = (parts.hostname or "").rstrip("."), parts.port
    except ValueError:  # not a URL: it is its own key
        host = ""
    if host:
        rest = (parts.path or "/") + (f"?{parts.query}" if parts.query else "")
        text = ",".join(reversed(host.split("."))) + (f":{port}" if port else "") + ")" + rest
    key = quote(text, safe=PRINTABLE)
    return key if len(key) <= KEY_CHARS else key[:KEY_CHARS] + sha1(key.encode()).hexdigest()


def capture_key(url: str | None, page_id: int | None) -> str:
    """What the index line of a page starts with."""
    return f"{url_key(url)} {'-' if page_id is None else page_id} "


def payload_digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{'-' if page_id is None else page_id}>"


def _page_of(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number not in ("", "-") else None


def warc_record(page_id: int | None, url: str | None, payload: bytes, date: str, revisit: bool, refers_to: int | None) -> bytes:
    """One gzipped record. A revisit keeps the HTTP header, which tells the payload's length, and
    names the record that has the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": _urn(page_id), "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe=PRINTABLE.replace("%", "")), "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Profile": REVISIT_PROFILE if revisit else None, "WARC-Refers-To": _urn(refers_to) if revisit else None,
        "Content-Type": "application/http;msgtype=response", "Content-Length": len(block),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    packer = zlib.compressobj(3, zlib.DEFLATED, GZIP)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def parse_record(data: bytes) -> dict:
    """A record's page_id, url, record_type, refers_to, payload_bytes, payload_digest and payload
    (null for a revisit). Raises ValueError if its payload doesn't match its digest."""
    head, rest = zlib.decompress(data, GZIP).split(b"\r\n\r\n", 1)
    fields = _fields(head)
    http, payload = rest[: int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if kind == "response" and payload_digest(payload) != digest:
        raise ValueError(f"damaged record of page {fields['WARC-Record-ID']}")
    size = len(payload) if kind == "response" else int(_fields(http)["Content-Length"])
    url = fields.get("WARC-Target-URI")
    return {
        "page_id": _page_of(fields["WARC-Record-ID"]), "url": None if url is None else unquote(url), "record_type": kind,
        "refers_to": _page_of(fields.get("WARC-Refers-To")), "payload_bytes": size, "payload_digest": digest, "payload": payload if kind == "response" else None,
    }


class Appender:
    """Files of one task in ``folder``; a new one starts once the last has ``most`` bytes."""

    def __init__(self, folder: str, ending: str, most: int):
        self.system, self.root = open_folder(folder)
        self.ending, self.most, self.file, self.at = ending, most, None, 0

    def add(self, data: bytes) -> tuple[str, int, int]:
        """Append ``data``; its file, offset and length."""
        if self.file is None or self.at >= self.most:
            self.close()
            self.name, self.at = f"{uuid4().hex}{self.ending}", 0
            self.system.create_dir(self.root, recursive=True)
            self.file = self.system.open_output_stream(f"{self.root}/{self.name}", compression=None)
        self.file.write(data)
        self.at += len(data)
        return self.name, self.at - len(data), len(data)

    def close(self) -> None:
        if self.file is not None:
            self.file.close()


def _first_captures(rows: DataFrame) -> DataFrame:
    """Per payload that several ``rows`` share, the row that keeps it: that of the smallest page_id,
    a null one last. Row numbers only tell rows apart that repeat a page_id."""
    same = rows.groupBy("sha", "page_id").agg(F.count("*").alias("copies"), F.min("row").alias("row"))
    first = F.min(F.struct(F.col("page_id").isNull(), "page_id", "copies", "row"))
    return same.groupBy("sha").agg(first.alias("first"), F.sum("copies").alias("n")).where("n > 1").select("sha", "first.page_id", "first.copies", "first.row")


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, date: str | None = None) -> DataFrame:
    """Write a record for each row of ``pages`` (page_id, url, html) into ``folder``. Returns the index
    lines: the capture's key, archive file, offset and length.

    Of the rows with equal payloads of at least ``least_bytes`` bytes, that with the smallest page_id
    is a response and the others revisit it. ``pages`` is read twice, so it should be a stored table.
    """
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.monotonically_increasing_id().alias("row"), F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("sha", F.when(F.octet_length("payload") >= least_bytes, F.unhex(F.sha2("payload", 256))))
    firsts = stored(_first_captures(rows.where(F.col("sha").isNotNull()).select("sha", "page_id", "row")), "first-captures")
    own = F.col("l.page_id").eqNullSafe(F.col("r.page_id")) & ((F.col("r.copies") == 1) | (F.col("l.row") == F.col("r.row")))
    joined = skew_join(rows, firsts, "sha", "left", salt_columns=["row"], broadcast_rows=200_000)
    marked = joined.select("l.page_id", "l.url", "l.payload", (F.col("r.sha").isNotNull() & ~own).alias("revisit"), F.col("r.page_id").alias("refers_to"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive = Appender(folder, ".warc.gz", ARCHIVE_BYTES)
        for batch in batches:
            lines = []
            for page_id, url, data, revisit, refers_to in zip(*batch.columns, strict=True):
                page_id, url = page_id.as_py(), url.as_py()
                place = archive.add(warc_record(page_id, url, data.as_py(), date, revisit.as_py(), refers_to.as_py()))
                lines.append(capture_key(url, page_id) + " ".join(map(str, place)))
            yield pa.RecordBatch.from_arrays([pa.array(lines, pa.string())], ["line"])
        archive.close()

    return stored(marked.mapInArrow(work, "line string"), "captures")


@dataclass(frozen=True)
class CaptureIndex:
    """The sparse directory of the index blocks in ``folder``: each one's first line and place."""

    folder: str
    firsts: list[str]
    places: list[tuple[str, int, int]]

    def lines(self, prefix: str) -> Iterator[str]:
        """All index lines that start with ``prefix``."""
        at = max(0, bisect_left(self.firsts, prefix) - 1)
        while at < len(self.firsts) and self.firsts[at][: len(prefix)] <= prefix:
            block = _block(self.folder, *self.places[at])
            for line in block[bisect_left(block, prefix) :]:
                if not line.startswith(prefix):
                    break
                yield line
            at += 1


@lru_cache(maxsize=8)
def _block(folder: str, name: str, offset: int, length: int) -> list[str]:
    system, root = open_folder(folder)
    with system.open_input_file(f"{root}/{name}") as file:
        return zlib.decompress(file.read_at(length, offset)).decode().split("\n")


def build_index(captures: DataFrame, folder: str, block_lines: int = BLOCK_LINES) -> CaptureIndex:
    """Sort the index lines ``captures`` and write them to ``folder`` in compressed blocks."""
    size = max(block_lines, ceil(captures.count() / MOST_BLOCKS))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, lines, found = Appender(folder, ".cdx", ARCHIVE_BYTES), [], []

        def put(block: list[str]) -> None:
            found.append((block[0], *blocks.add(zlib.compress("\n".join(block).encode()))))

        for batch in batches:
            lines += batch.column(0).to_pylist()
            while len(lines) >= size:
                put(lines[:size])
                del lines[:size]
        if lines:
            put(lines)
        blocks.close()
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)], ["first", "file", "offset", "length"])

    laid = captures.repartitionByRange("line").sortWithinPartitions("line")
    directory = stored(laid.mapInArrow(work, "first string, file string, offset long, length long"), "directory").orderBy("first").collect()
    return CaptureIndex(folder, [r["first"] for r in directory], [tuple(r)[1:] for r in directory])


def find_captures(index: CaptureIndex, wanted: DataFrame) -> DataFrame:
    """Where the records of ``wanted`` lie: file, offset and length. ``wanted`` has a url and a page_id;
    without the column page_id, all records of a URL are found. Repeated requests count once."""
    shared = wanted.sparkSession.sparkContext.broadcast(index)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            urls, *ids = (c.to_pylist() for c in batch.columns)
            found = map(capture_key, urls, *ids) if ids else (f"{url_key(u)} " for u in urls)
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string())], ["key"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [line.rsplit(" ", 3)[1:] for key in batch.column(0) for line in shared.value.lines(key.as_py())]
            files, offsets, lengths = zip(*found, strict=True) if found else ((),) * 3
            yield pa.RecordBatch.from_arrays([pa.array(files, pa.string()), *(pa.array(map(int, c), pa.int64()) for c in (offsets, lengths))], ["file", "offset", "length"])

    columns = [F.col("url").cast("string"), *([F.col("page_id").cast("long")] if "page_id" in wanted.columns else [])]
    requests = wanted.select(*columns).mapInArrow(keys, "key string").distinct()
    # in the order of the index, so that a task reads few blocks
    return requests.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(search, "file string, offset long, length long")


def near_ranges(places: Iterator[tuple[str, int, int]]) -> Iterator[list[tuple[str, int, int]]]:
    """Sorted places in groups that are worth reading at once."""
    group: list[tuple[str, int, int]] = []
    for place in places:
        if group:
            name, start, _ = group[0]
            end = group[-1][1] + group[-1][2]
            if place[0] != name or place[1] > end + GAP or place[1] + place[2] > start + READ:
                yield group
                group = []
        group.append(place)
    if group:
        yield group


def read_records(places: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The records of ``folder`` at ``places`` (file, offset, length), as ``parse_record`` gives them.
    Without ``payloads``, these are read and checked but not returned."""
    schema = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
    types = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_folder(folder)
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for group in near_ranges(rows):
            name, start, _ = group[0]
            with system.open_input_file(f"{root}/{name}") as file:
                data = file.read_at(group[-1][1] + group[-1][2] - start, start)
            found = [parse_record(data[offset - start : offset - start + length]) for _, offset, length in group]
            yield pa.RecordBatch.from_pylist(found if payloads else [r | {"payload": None} for r in found], types)

    places = stored(places.select("file", "offset", "length"), "places")
    # as many tasks as the records need, which are far larger than the rows that name them
    tasks = ceil((places.agg(F.sum("length")).first()[0] or 1) / TASK_BYTES)
    return places.repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset").mapInArrow(work, schema)


def archive_pages(pages: DataFrame, folder: str | None = None, least_bytes: int = 0, payloads: bool = False) -> DataFrame:
    """Archive ``pages`` (page_id, url, html) and read every record back through the capture index: page_id,
    url, record_type, refers_to, payload_bytes, payload_digest and, if asked for, the payload.

    The payload is the html in UTF-8. A null or empty one is an empty payload; pages without a URL are
    filed under an empty key, and text that is not a URL under itself. Repeated rows give as many
    records, one of them a response. Other columns are ignored, and an empty table gives no rows.
    ``folder`` is by default a new one on the cluster's shared storage.
    """
    folder = folder or f"{shared_folder(pages.sparkSession)}/corpus-{uuid4().hex}"
    captures = write_archives(pages, f"{folder}/archives", least_bytes)
    index = build_index(captures, f"{folder}/index")
    return read_records(find_captures(index, pages.select("url", "page_id")), f"{folder}/archives", payloads)
