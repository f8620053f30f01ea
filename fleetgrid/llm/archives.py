"""WARC archives of web pages: written in parallel, indexed as they are written, read by byte range.

Each record is a gzip member of its own, so the index (file, offset, length, URL and
digest of every record) is enough to read any selection. Records that are wanted from
one file are sorted by offset, and neighbouring ones are fetched in one read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgrid.llm.staging import staged
from fleetgrid.session import checkpoint_path

SHORTEST_REVISIT = 1000
GAP = 64 << 10
LARGEST_READ = 8 << 20
TASK_BYTES = 128 << 20
INDEX = "page_id long, file string, offset long, length long, url string, digest string"
RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
PAGE_URN = "urn:page:"


def filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    return fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)


def record_roles(pages: DataFrame, shortest: int = SHORTEST_REVISIT) -> DataFrame:
    """(page_id, refers_to): of pages with one payload of at least `shortest` bytes, all but the largest page_id refer to that."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = staged(pages.select("page_id", F.sha1(payload).alias("digest"), F.length(payload).alias("size")), "payloads")
    repeated = (
        rows.filter(F.col("size") >= shortest).groupBy("digest", "size")
        .agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n")).filter("n > 1")
        .select(F.col("digest").alias("same"), F.col("size").alias("same_size"), "original")
    )
    same = (F.col("digest") == F.col("same")) & (F.col("size") == F.col("same_size"))
    return rows.join(staged(repeated, "repeated-payloads").hint("merge"), same) \
        .filter("page_id <> original").select("page_id", F.col("original").alias("refers_to")).distinct()


def warc_record(page_id: int, url: str, payload: bytes, refers_to: int | None) -> bytes:
    """One record; a revisit keeps the response's headers and leaves the payload out."""
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    uri = "".join(c for c in url if c.isprintable() and c != " ")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{PAGE_URN}{page_id}>",
             "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Target-URI: {uri}", f"WARC-Payload-Digest: {digest}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <{PAGE_URN}{refers_to}>"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple:
    """The RECORD fields of a record; its payload is null for a revisit."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    refers_to = fields.get("WARC-Refers-To")
    def page(name: str) -> int:
        return int(name.strip("<>").removeprefix(PAGE_URN))

    return (page(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], fields["WARC-Type"],
            None if refers_to is None else page(refers_to), size,
            base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex(), payload if refers_to is None else None)


def write_archives(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write a record per page to WARC files in `folder`, and return their index.

    Pages are dealt out by page_id; each task writes one file under a new name, so a
    repeated task leaves an unindexed file behind and never a damaged one. `folder`
    defaults to a new one in the session's shared checkpoint folder.
    """
    folder = folder or checkpoint_path(pages.sparkSession, "warc", uuid.uuid4().hex)
    roles = record_roles(pages).withColumnRenamed("page_id", "revisit")
    rows = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), F.coalesce("html", F.lit("")).alias("html")) \
        .filter("page_id is not null").join(roles.hint("merge"), F.col("page_id") == F.col("revisit"), "left") \
        .select("page_id", "url", "html", "refers_to")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = filesystem(folder)
        store.create_dir(path, recursive=True)
        name, offset, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        index = []
        for batch in batches:
            for row in zip(*(batch[c] for c in ("page_id", "url", "html", "refers_to"))):
                page_id, url, html, refers_to = (v.as_py() for v in row)
                out = out or store.open_output_stream(f"{path}/{name}", compression=None)
                record = warc_record(page_id, url, html.encode(), refers_to)
                member = gzip.compress(record, 4, mtime=0)
                out.write(member)
                index.append((page_id, f"{folder}/{name}", offset, len(member), url, hashlib.sha1(html.encode()).hexdigest()))
                offset += len(member)
        if out:
            out.close()
            yield pa.record_batch([pa.array(c) for c in zip(*index)], [c.split()[0] for c in INDEX.split(", ")])

    return staged(rows.mapInArrow(write, INDEX), "warc-index")


def coalesced(ranges: list[tuple[int, int]], gap: int = GAP, largest: int = LARGEST_READ) -> Iterator[tuple[int, int, list[tuple[int, int]]]]:
    """Reads (start, end, ranges) for sorted (offset, length) ranges: those at most `gap` bytes apart share one."""
    own: list[tuple[int, int]] = []
    for offset, length in ranges:
        if own and (offset - sum(own[-1]) > gap or offset + length - own[0][0] > largest):
            yield own[0][0], sum(own[-1]), own
            own = []
        own.append((offset, length))
    if own:
        yield own[0][0], sum(own[-1]), own


def read_records(index: DataFrame, payloads: bool = True) -> DataFrame:
    """The archived records that `index` selects: page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload.

    payload_bytes and payload_digest are those of the full payload, for revisits too.
    Without `payloads` that column is null.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in RECORD.split(", ")]
        types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        for batch in batches:
            by_file: dict[str, list[tuple[int, int]]] = {}
            for file, offset, length in zip(*(batch[c].to_pylist() for c in ("file", "offset", "length"))):
                by_file.setdefault(file, []).append((offset, length))
            for file, ranges in by_file.items():
                store, path = filesystem(file)
                with store.open_input_file(path) as source:
                    for start, end, own in coalesced(ranges):
                        data = source.read_at(end - start, start)
                        rows = [parse_record(gzip.decompress(data[o - start:o - start + n])) for o, n in own]
                        columns = [list(c) for c in zip(*rows)]
                        if not payloads:
                            columns[-1] = [None] * len(rows)
                        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names)

    wanted = index.select("file", "offset", "length")
    # the index is tiny beside what it points to, so the bytes to read decide on the number of tasks
    size = wanted.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, -(-size // TASK_BYTES))
    return wanted.repartition(tasks, "file", F.floor(F.col("offset") / LARGEST_READ)) \
        .sortWithinPartitions("file", "offset").mapInArrow(read, RECORD)
