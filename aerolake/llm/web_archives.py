"""Web archives with a two-level capture index.

Pages are written as gzipped WARC records, one member each; a page whose
payload is stored already becomes a revisit record. The index sorts captures
by URL with the host reversed, so a site's pages stand together, and stores
them in compressed blocks. A sparse directory holds only each block's first
key. A lookup finds the blocks there by binary search, reads those alone, and
then just the records' bytes.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import batched, groupby
from operator import itemgetter
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm.files import storage
from aerolake.llm.text import known_text
from aerolake.session import shared_scratch
from aerolake.sources.tables import read_table

BLOCK_LINES = 3000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def url_key(url: str | None) -> str:
    """The URL with its host's labels reversed, without scheme and ``www``, as one word."""
    try:
        parts = urlsplit((url or "").strip())
        host, port = parts.hostname or "", f":{parts.port}" if parts.port else ""
    except ValueError:
        return quote(url or "", safe="/?&=:;,+%")
    labels = host.removeprefix("www.").split(".")
    rest = (parts.path or "/") + (f"?{parts.query}" if parts.query else "")
    return quote(",".join(reversed(labels)) + port + ")" + rest, safe="/?&=:;,+%)~@!$*'(")


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, captured: str) -> bytes:
    """A response record, or a revisit of another page's record that leaves the payload out."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    name = uuid.uuid4() if page_id is None else page_id
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{name}>",
        f"WARC-Date: {captured}", f"WARC-Target-URI: {quote(url or 'about:blank', safe='/?&=:;,+%#[]@!$*()~')}",
        f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """Headers of the record, headers of its HTTP message, and the payload."""
    def fields(head: bytes) -> dict[str, str]:
        return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])

    head, _, rest = data.partition(b"\r\n\r\n")
    warc = fields(head)
    http, _, payload = rest[:int(warc["Content-Length"])].partition(b"\r\n\r\n")
    return warc, fields(http), payload


def write_archives(pages: DataFrame, folder: str, captured: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``) into archives under ``folder``.

    Of rows with equal payloads the one with the greatest id holds it and the
    others revisit that one. A NULL page is an empty payload; rows with a NULL
    id never revisit. Returns the captures, stored under ``folder``: ``key``,
    ``page_id``, and the record's ``file``, ``position`` and ``length``. A
    repeated task writes a new file, and only files of finished tasks are listed.
    """
    spark = pages.sparkSession
    rows = pages.select(F.col("page_id").cast("long"), "url", known_text("html").alias("html")).withColumn("sha", F.sha1("html"))
    holders = rows.groupBy("sha").agg(F.max("page_id").alias("holder"))
    linked = rows.join(holders, "sha").select(
        "page_id", "url", "html", F.when(F.col("page_id") != F.col("holder"), F.col("holder")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = storage(folder)
        files.create_dir(f"{root}/archives")
        name = f"archives/{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz"
        with files.open_output_stream(f"{root}/{name}", compression=None) as out:
            position = 0
            for batch in batches:
                found = []
                for page_id, url, html, refers_to in zip(*(batch[c] for c in ("page_id", "url", "html", "refers_to"))):
                    url = url.as_py()
                    record = gzip.compress(warc_record(page_id.as_py(), url, html.as_py().encode(), refers_to.as_py(), captured), 5, mtime=0)
                    out.write(record)
                    found.append((url_key(url), page_id.as_py(), name, position, len(record)))
                    position += len(record)
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*found), (pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()))],
                        ["key", "page_id", "file", "position", "length"])

    linked.mapInArrow(write, "key string, page_id long, file string, position long, length long") \
        .write.parquet(f"{folder}/captures")
    return spark.read.parquet(f"{folder}/captures")


def write_index(captures: DataFrame, folder: str, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Sort captures by key into files of compressed blocks, each file ending with a directory of its blocks.

    Returns one row per index file: its first key, where its directory lies,
    and the bytes of the records that it lists.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = storage(folder)
        files.create_dir(f"{root}/index")
        name = f"index/{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.gz"
        lines = (line for batch in batches for line in zip(*(batch[c].to_pylist() for c in ("key", "file", "position", "length"))))
        directory: list[tuple] = []
        position = listed = 0
        with files.open_output_stream(f"{root}/{name}", compression=None) as out:
            def add(entries: Iterable[tuple]) -> int:
                data = gzip.compress("\n".join(" ".join(map(str, entry)) for entry in entries).encode(), 6, mtime=0)
                out.write(data)
                return len(data)

            for block in batched(lines, block_lines):
                size = add(block)
                directory.append((block[0][0], position, size))
                position += size
                listed += sum(line[3] for line in block)
            if directory:
                yield pa.record_batch({"first_key": [directory[0][0]], "file": [name], "position": [position],
                                       "length": [add(directory)], "listed_bytes": [listed]})

    captures.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id") \
        .mapInArrow(write, "first_key string, file string, position long, length long, listed_bytes long").write.parquet(f"{folder}/directory")
    return captures.sparkSession.read.parquet(f"{folder}/directory")


class Archives:
    """Reads single records, index blocks and directories by their place in the files."""

    def __init__(self, folder: str):
        self.files, self.root = storage(folder)

    def read(self, file: str, places: Iterable[tuple[int, int]]) -> Iterator[bytes]:
        with self.files.open_input_file(f"{self.root}/{file}") as data:
            for position, length in places:
                yield zlib.decompress(data.read_at(length, position), wbits=31)

    def lines(self, file: str, position: int, length: int) -> list[list[str]]:
        """The sorted lines of an index block or directory, each beginning with a key."""
        return [line.split(" ") for line in next(self.read(file, [(position, length)])).decode().split("\n")]


FIRST = itemgetter(0)


def able_to_hold(key: str, parts: Sequence[Sequence]) -> Sequence[Sequence]:
    """Of sorted parts that each begin with their first key, those in which ``key`` can stand, by binary search."""
    # Its first line may end the part before the first one that begins with it.
    return parts[max(bisect_left(parts, key, key=FIRST) - 1, 0):bisect_right(parts, key, key=FIRST)]


def record_fields(data: bytes) -> tuple:
    """A record as a row of :func:`find_captures`; damaged payloads raise an error."""
    def number(urn: str | None) -> int | None:
        name = (urn or "").removeprefix("<urn:page:").removesuffix(">")
        return int(name) if name.removeprefix("-").isdigit() else None

    warc, http, payload = parse_record(data)
    digest, full = warc["WARC-Payload-Digest"].removeprefix("sha1:"), warc["WARC-Type"] == "response"
    if full and digest != base64.b32encode(hashlib.sha1(payload).digest()).decode():
        raise OSError(f"damaged record: {warc['WARC-Record-ID']}")
    return (number(warc["WARC-Record-ID"]), warc["WARC-Target-URI"], payload if full else None,
            len(payload) if full else int(http["Content-Length"]), digest, warc["WARC-Type"], number(warc.get("WARC-Refers-To")))


def find_captures(index: DataFrame, folder: str, urls: DataFrame, task_bytes: int = 32 << 20) -> DataFrame:
    """Every record of the given ``urls`` (column ``url``), found through the index.

    The table of index files, one row each, goes to all tasks. A key is sought
    in it, then in the directory of the file found, which gives the blocks that
    can hold it. These are dealt out to tasks, so a URL with very many captures
    is read by many of them. Only such blocks are opened, and of the archives
    only the records' bytes are read.

    URLs asked for more than once count once, and those never captured give no
    rows. A NULL URL finds the records without one. Returns ``page_id``,
    ``url``, ``payload`` (NULL for revisits), ``payload_bytes`` and
    ``payload_digest`` of the full payload, ``record_type`` and ``refers_to``.
    """
    found = sorted(tuple(row) for row in index.select("first_key", "file", "position", "length", "listed_bytes").collect())
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, sum(row[4] for row in found) // task_bytes)
    index_files = index.sparkSession.sparkContext.broadcast(found)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"key": pa.array(map(url_key, batch["url"].to_pylist()), pa.string())})

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Keys come in order, so the directory read last serves most of them.
        directory = lru_cache(2)(Archives(folder).lines)
        places = ((file, int(at), int(size), key) for batch in batches for key in batch["key"].to_pylist()
                  for _, file, position, length, _ in able_to_hold(key, index_files.value)
                  for _, at, size in able_to_hold(key, directory(file, position, length)))
        yield from as_batches(places, 10_000, {"file": pa.string(), "position": pa.int64(), "length": pa.int64(), "key": pa.string()})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archives = Archives(folder)

        def records() -> Iterator[tuple]:
            asked = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("file", "position", "length", "key"))))
            for block, rows in groupby(asked, key=itemgetter(0, 1, 2)):
                lines = archives.lines(*block)
                same = [(file, int(at), int(size)) for *_, key in rows for _, file, at, size in
                        lines[bisect_left(lines, key, key=FIRST):bisect_right(lines, key, key=FIRST)]]
                # In the order of the files, each of them opened once.
                for file, places in groupby(sorted(same), key=FIRST):
                    yield from map(record_fields, archives.read(file, (place[1:] for place in places)))

        yield from as_batches(records(), 500, {
            "page_id": pa.int64(), "url": pa.string(), "payload": pa.binary(), "payload_bytes": pa.int64(),
            "payload_digest": pa.string(), "record_type": pa.string(), "refers_to": pa.int64()})

    return urls.select("url").mapInArrow(keys, "key string").distinct() \
        .repartitionByRange("key").sortWithinPartitions("key") \
        .mapInArrow(locate, "file string, position long, length long, key string") \
        .repartition(tasks, "file", "position").sortWithinPartitions("file", "position", "key") \
        .mapInArrow(read, "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long")


def as_batches(rows: Iterable[tuple], size: int, columns: dict[str, pa.DataType]) -> Iterator[pa.RecordBatch]:
    for part in batched(rows, size):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), columns.values())], list(columns))


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Write all ``pages`` to archives, index them, and read the records of all their URLs back through the index."""
    folder = shared_scratch(spark, "web-archives")
    pages = read_table(spark, base, "pages")
    index = write_index(write_archives(pages, folder), folder)
    return find_captures(index, folder, pages).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
