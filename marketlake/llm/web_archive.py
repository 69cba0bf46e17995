"""WARC archives with a two-level capture index.

Pages are written as compressed WARC records, one archive for each task. The
index holds a line for each record, sorted by reversed-host URL key and packed
into compressed blocks. A sparse directory has the first key of every block. A
lookup searches the directory, reads one block, searches that, and reads the
record's byte range.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from bisect import bisect_right
from collections.abc import Iterator
from urllib.parse import quote, urlsplit

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import read_corpus, stored
from marketlake.session import work_folder

#: Payloads from this size on are stored once; records of equal payloads refer to that one.
SHARED_BYTES = 1000
#: Index lines in a block, and the most blocks: for larger archives blocks grow, so the directory stays small enough to send to all tasks.
BLOCK_LINES, MOST_BLOCKS = 3000, 1 << 16
#: Time stamp of records whose capture time isn't known.
NO_DATE = "1970-01-01T00:00:00Z"
LEVEL = 4

Place = tuple[str, int, int]


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and plain path of a folder that all executors share."""
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path.removeprefix("file:")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def url_key(url: str | None) -> str:
    """Sort key of a URL: host labels from the top level down, then path and query; control characters are escaped."""
    url = quote((url or "").strip(), safe="%/:=&?~#+!$,;'@()*[]")
    try:
        parts = urlsplit(url)
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:  # such as an unfinished IPv6 address
        return url
    return f"{host}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """A response record, or a revisit record without payload if it refers to another page's record."""
    revisit = refers_to is not None and not pd.isna(refers_to)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    lines = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {NO_DATE}",
        f"WARC-Target-URI: {quote(url or '', safe='%/:=&?~#+!$,;@()*[]')}", f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}",
    ]
    if revisit:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{int(refers_to)}>"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_record(record: bytes) -> dict:
    """What a record says. Size and digest of a stored payload are measured anew."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    return {
        "payload_bytes": int(http.rsplit(b": ", 1)[1]) if revisit else len(payload),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else hashlib.sha1(payload).hexdigest(),
        "record_type": fields["WARC-Type"], "refers_to": int(fields["WARC-Refers-To"][len("<urn:page:") : -1]) if revisit else None,
        "payload": None if revisit else payload,
    }


class _Ranges:
    """Byte ranges of files; the last file stays open."""

    def __init__(self, folder: str) -> None:
        self.store, self.folder = open_folder(folder)
        self.name, self.file = None, None

    def read(self, name: str, offset: int, length: int) -> bytes:
        if name != self.name:
            self.name, self.file = name, self.store.open_input_file(f"{self.folder}/{name}")
        self.file.seek(offset)
        return gzip.decompress(self.file.read(length))


def write_archive(pages: DataFrame, folder: str) -> DataFrame:
    """Write a WARC record for each page; return ``key``, ``page_id``, ``file``, ``offset`` and ``length`` of each.

    ``pages`` has ``page_id``, ``url`` and ``html``. Of equal payloads of at least
    ``SHARED_BYTES``, only the one with the largest page id is stored. A null
    payload is an empty one, a null URL an empty key. A task that is run again
    writes a file of its own, and only files of finished tasks are returned.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("html"), F.sha1(payload).alias("digest"))
    large = stored(rows.where(F.octet_length("html") >= SHARED_BYTES).select("page_id", "digest"), "web-archive")
    firsts = stored(large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n"), "web-archive")
    revisits = large.join(firsts, "digest").where("page_id < refers_to").select("page_id", "refers_to").distinct()

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = open_folder(folder)
        store.create_dir(path, recursive=True)
        name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            for frame in frames:
                places = []
                for page_id, url, html, digest, refers_to in frame[["page_id", "url", "html", "digest", "refers_to"]].itertuples(index=False):
                    member = gzip.compress(warc_record(page_id, url, html.encode("utf-8", "replace"), digest, refers_to), LEVEL, mtime=0)
                    out.write(member)
                    places.append((url_key(url), page_id, name, offset, len(member)))
                    offset += len(member)
                yield pd.DataFrame(places, columns=["key", "page_id", "file", "offset", "length"])

    written = rows.join(revisits, "page_id", "left").mapInPandas(run, "key string, page_id long, file string, offset long, length long")
    return stored(written, "web-archive")


def write_index(captures: DataFrame, folder: str) -> list[tuple[str, int, Place]]:
    """Write the sorted index in compressed blocks; return the directory: first key, first page id and place of each block."""
    lines = max(BLOCK_LINES, -(-captures.count() // MOST_BLOCKS))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = open_folder(folder)
        store.create_dir(path, recursive=True)
        name, offset, held = f"{uuid.uuid4().hex}.idx.gz", 0, []
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:

            def pack() -> pd.DataFrame:
                nonlocal offset
                block = gzip.compress("\n".join("\t".join(map(str, line)) for line in held[:lines]).encode(), LEVEL, mtime=0)
                out.write(block)
                row = (held[0][0], held[0][1], name, offset, len(block))
                offset += len(block)
                del held[:lines]
                return pd.DataFrame([row], columns=["key", "page_id", "file", "offset", "length"])

            for frame in frames:
                held += frame[["key", "page_id", "file", "offset", "length"]].itertuples(index=False, name=None)
                while len(held) >= lines:
                    yield pack()
            if held:
                yield pack()

    order = ["key", "page_id"]
    blocks = captures.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(run, captures.schema)
    return sorted((r["key"], r["page_id"], (r["file"], r["offset"], r["length"])) for r in stored(blocks, "web-archive").collect())


def find_captures(requests: DataFrame, directory: list[tuple[str, int, Place]], index: str) -> DataFrame:
    """Look up ``key`` and ``page_id`` in the index; return the place of each record found."""
    shared = requests.sparkSession.sparkContext.broadcast(directory)  # at most MOST_BLOCKS lines and one for each index file

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ranges, firsts = _Ranges(index), [(key, page_id) for key, page_id, _ in shared.value]
        at, lines, keys = -1, [], []
        for frame in frames:
            found = []
            for wanted in frame[["key", "page_id"]].itertuples(index=False, name=None):
                block = bisect_right(firsts, wanted) - 1
                if block < 0:
                    continue
                if block != at:
                    at, text = block, ranges.read(*shared.value[block][2]).decode()
                    lines = [line.split("\t") for line in text.split("\n")]
                    keys = [(line[0], int(line[1])) for line in lines]
                line = bisect_right(keys, wanted) - 1
                if line >= 0 and keys[line] == wanted:
                    found.append((*wanted, lines[line][2], int(lines[line][3]), int(lines[line][4])))
            yield pd.DataFrame(found, columns=["key", "page_id", "file", "offset", "length"])

    # Sorted requests read each block once.
    return requests.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id").mapInPandas(
        run, "key string, page_id long, file string, offset long, length long"
    )


def read_captures(places: DataFrame, folder: str) -> DataFrame:
    """Read the records at these places: type, size, digest, the page referred to, and the payload (null for revisits)."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ranges = _Ranges(folder)
        for frame in frames:
            records = [read_record(ranges.read(*place)) for place in frame[["file", "offset", "length"]].itertuples(index=False, name=None)]
            out = pd.DataFrame(records, columns=["payload_bytes", "payload_digest", "record_type", "refers_to", "payload"])
            yield out.assign(page_id=frame["page_id"].to_numpy(), refers_to=out["refers_to"].astype("Int64"))

    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
    return places.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset").mapInPandas(run, schema)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all ``pages``, then look every page up in the index and read its record back."""
    pages = read_corpus(spark, folder, "pages")
    archive = work_folder(spark, "web-archive")
    captures = write_archive(pages, f"{archive}/warc")
    directory = write_index(captures, f"{archive}/index")
    keyed = F.pandas_udf(lambda urls: urls.map(url_key), "string")
    places = find_captures(pages.select(keyed(F.coalesce("url", F.lit(""))).alias("key"), "page_id"), directory, f"{archive}/index")
    return read_captures(places, f"{archive}/warc").drop("payload")
