"""Web pages in WARC archives with a two-level capture index.

Every record is a gzip member of its own, so one record can be read alone. The index holds one line per capture,
sorted by the URL with its host reversed, in compressed blocks of ``BLOCK`` lines; each index file ends in a
sparse directory of its blocks, and a table with one row per index file says where that is. A lookup searches
the files, then the directory, then one block, and reads just the record's bytes.

Of pages with equal payloads of at least ``REVISIT_BYTES`` bytes only that with the largest id keeps it; the
others are ``revisit`` records that refer to it. Null html is an empty payload, a null URL an empty one. Pages
without an id aren't archived. Files that a failed task has left are never referred to.

Archives are written through Arrow's file systems, so the folder can be a shared disk or an object store.
"""

from __future__ import annotations

import base64
import functools
import gzip
import hashlib
import json
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, urlsplit

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopledger.llm.storage import stored
from hopledger.session import new_work_dir

REVISIT_BYTES = 1000
BLOCK, INDEX_FILE = 3000, 300_000
#: Neighbouring records are fetched together up to this many bytes.
READ_AHEAD = 4 << 20

CAPTURE = "url_key string, page_id bigint, file string, offset bigint, length bigint"
RECORD = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"


@functools.lru_cache(maxsize=8)
def file_system(folder: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a folder and its path there."""
    if folder.startswith("file:/"):
        folder = "file:///" + folder[len("file:"):].lstrip("/")
    return pafs.FileSystem.from_uri(folder)


def url_key(url: str | None) -> str:
    """The URL with its host reversed, so that pages of a site and its subdomains are neighbours."""
    url = " ".join((url or "").split())
    try:
        parts = urlsplit(url)
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:
        return url
    return f"{host}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def record_id(page_id: int) -> str:
    return f"<urn:uuid:{uuid.UUID(int=page_id % (1 << 128))}>"


def page_of(record: str) -> int:
    number = uuid.UUID(record.strip("<>")).int
    return number - (1 << 128) if number >> 127 else number


def warc_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One compressed record."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": record_id(page_id), "WARC-Date": date,
              "WARC-Target-URI": quote(url or "", safe=":/?#[]@!$&'()*+,;=%"), "WARC-Payload-Digest": f"sha1:{digest}"}
    if refers_to is not None:
        fields |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "WARC-Refers-To": record_id(refers_to)}
    fields |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 4, mtime=0)


def read_record(data: bytes) -> dict:
    """The fields of a compressed record; ``payload`` is None for a revisit."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    response = fields["WARC-Type"] == "response"
    return {"page_id": page_of(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
            "payload": payload if response else None, "payload_bytes": len(payload) if response else length,
            "payload_digest": hashlib.sha1(payload).hexdigest() if response else base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex(),
            "refers_to": None if response else page_of(fields["WARC-Refers-To"])}


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Archive all pages; returns the captures: URL key, page and the place of its record."""
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit(""))
    known = pages.where("page_id is not null").select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"))
    latest = (known.where(F.octet_length("html") >= REVISIT_BYTES).groupBy("digest")
              .agg(F.max("page_id").alias("latest"), F.count("*").alias("n")).where("n > 1").select("digest", "latest"))
    described = known.join(latest, "digest", "left").select("page_id", "url", "html", F.expr("nullif(latest, page_id)").alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = file_system(folder)
        name, file, at = f"{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            rows = []
            for page_id, url, text, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
                record = warc_record(page_id, url, text.encode("utf-8", "surrogatepass"), refers_to, date)
                if file is None:
                    system.create_dir(path)
                    file = system.open_output_stream(f"{path}/{name}", compression=None)
                file.write(record)
                rows.append((url_key(url), page_id, name, at, len(record)))
                at += len(record)
            yield batch_of(rows, CAPTURE)
        if file is not None:
            file.close()

    return stored(described.mapInArrow(write, CAPTURE), "captures")


def batch_of(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "bigint": pa.int64()}
    fields = [field.split() for field in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], kinds[kind]) for i, (_, kind) in enumerate(fields)],
                                      [name for name, _ in fields])


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Index captures in files of sorted, compressed blocks; returns one row per file with its first key."""
    files = max(1, -(-captures.count() // INDEX_FILE))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = file_system(folder)
        lines: list[tuple] = []
        name, file, directory, at = f"{uuid.uuid4().hex}.cdx.gz", None, [], 0

        def flush(least: int) -> None:
            nonlocal file, at, lines
            while len(lines) >= least and lines:
                block, lines = lines[:BLOCK], lines[BLOCK:]
                if file is None:
                    system.create_dir(path)
                    file = system.open_output_stream(f"{path}/{name}", compression=None)
                data = gzip.compress("\n".join(map(json.dumps, block)).encode(), mtime=0)
                directory.append((block[0][:2], at, len(data)))
                file.write(data)
                at += len(data)

        for batch in batches:
            lines += zip(*(column.to_pylist() for column in batch.columns))
            flush(BLOCK)
        flush(1)
        if file is not None:
            data = gzip.compress(json.dumps(directory).encode(), mtime=0)
            file.write(data)
            file.close()
            yield batch_of([(*directory[0][0], name, at, len(data))], CAPTURE)

    ordered = captures.repartitionByRange(files, "url_key", "page_id").sortWithinPartitions("url_key", "page_id")
    return stored(ordered.mapInArrow(write, CAPTURE), "capture-index")


def holders(starts: list, sought: tuple) -> range:
    """Which of the sorted lists that begin with ``starts`` can hold entries with the sought key."""
    return range(max(0, bisect_left(starts, sought) - 1), bisect_right(starts, sought))


def find_captures(wanted: DataFrame, index: DataFrame, folder: str) -> DataFrame:
    """All captures of each wanted (url_key, page_id), found through the index."""
    # one row per INDEX_FILE captures
    files = sorted(((row.url_key.encode(), row.page_id), row.file, row.offset, row.length) for row in index.collect())
    starts = [row[0] for row in files]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = file_system(folder)

        @functools.lru_cache(maxsize=4)
        def load(name: str, offset: int, length: int) -> tuple[list, list]:
            """A compressed list and the keys of its entries."""
            with system.open_input_file(f"{path}/{name}") as file:
                entries = json.loads(b"[" + gzip.decompress(file.read_at(length, offset)).replace(b"\n", b",") + b"]")
            entries = entries[0] if isinstance(entries[0][0], list) else entries
            keys = [entry[0] if isinstance(entry[0], list) else entry[:2] for entry in entries]
            return entries, [(key.encode(), page) for key, page in keys]

        for batch in batches:
            found = []
            for key, page in zip(*(column.to_pylist() for column in batch.columns)):
                sought = (key.encode(), page)
                for file in holders(starts, sought):
                    directory, keys = load(*files[file][1:])
                    for place in holders(keys, sought):
                        _, offset, length = directory[place]
                        block, inside = load(files[file][1], offset, length)
                        found += block[bisect_left(inside, sought):bisect_right(inside, sought)]
            yield batch_of(found, CAPTURE)

    return wanted.select("url_key", "page_id").mapInArrow(find, CAPTURE)


def read_captures(captures: DataFrame, folder: str) -> DataFrame:
    """The records at the captures' places, read by ranges of their archives."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = file_system(folder)
        for batch in batches:
            places = sorted(zip(*(column.to_pylist() for column in batch.columns)))
            name, start, data, rows, opened = None, 0, b"", [], None
            for i, (file, offset, length) in enumerate(places):
                if file != name:
                    name, data = file, b""
                    opened = system.open_input_file(f"{path}/{name}")
                if not start <= offset <= offset + length <= start + len(data):
                    end = offset + length
                    for later, at, size in places[i + 1:]:
                        if later != file or at > end or at + size - offset > READ_AHEAD:
                            break
                        end = max(end, at + size)
                    start, data = offset, opened.read_at(end - offset, offset)
                record = read_record(data[offset - start:offset - start + length])
                rows.append(tuple(record[field.split()[0]] for field in RECORD.split(", ")))
            yield batch_of(rows, RECORD)

    ordered = captures.select("file", "offset", "length").repartition("file", F.expr(f"offset div {16 * READ_AHEAD}"))
    return ordered.sortWithinPartitions("file", "offset").mapInArrow(read, RECORD)


def archive_and_read(pages: DataFrame) -> DataFrame:
    """Archive all pages in a new shared folder, index them, and read every record back through the index."""
    folder = new_work_dir(pages.sparkSession, "archive")
    captures = write_archives(pages, folder)
    index = write_index(captures, folder)
    wanted = captures.select("url_key", "page_id").distinct()
    ordered = wanted.repartitionByRange("url_key", "page_id").sortWithinPartitions("url_key", "page_id")
    return read_captures(find_captures(ordered, index, folder), folder)
