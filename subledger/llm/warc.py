"""WARC archives with a two-level capture index.

``write_archives`` stores pages as WARC 1.1 records, one gzip member each, so
that any record can be read alone. Of the pages with one payload a single
one is stored in full; the others become revisit records that refer to it.

``build_index`` sorts the captures by reversed-host URL key and packs them
into compressed blocks. Beside each index shard lies a sparse directory with
the first key of every block. ``find_captures`` searches the shards' first
keys, then the directory, then one block; ``read_captures`` fetches the
records by byte range. Wanted keys and captures are range-partitioned, so a
host with a third of all pages spreads over many tasks, and neither level is
ever read whole by one process except a shard's own directory.

Files go through Arrow's file systems, so archives may lie in any shared
store. A task that is run again writes files under new names, and only the
files named in the returned tables belong to the archive.

Defined results: a null page has an empty payload; a null URL sorts first
and has no target URI; among rows that repeat the largest page_id of a
payload all are responses; an empty table gives an empty archive.
"""

from __future__ import annotations

import base64
import bisect
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote, urlsplit

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subledger.session import new_run_dir
from subledger.sources.interim import materialize

LINES_PER_BLOCK = 1000
CAPTURES_PER_SHARD = 1_000_000
READ_BYTES = 8_000_000
ID_PREFIX = "urn:page:"
CAPTURE_SCHEMA = "capture_key string, file string, offset long, length long"
RECORD_SCHEMA = ("page_id long, url string, payload string, payload_bytes long, payload_digest string, "
                 "record_type string, refers_to long")


def url_key(url: str | None) -> str:
    """The URL with its host reversed, so that a domain's pages sort together:
    ``http://a.example.com/x?y`` is ``com,example,a)/x?y``."""
    try:
        parts = urlsplit(url or "")
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:
        return quote(url or "")
    path = (parts.path or "/") + (f"?{parts.query}" if parts.query else "")
    return quote(f"{host}){path}", safe="/?&=,;:@!$'()*+%~-._")


@F.pandas_udf(T.StringType())
def capture_key(url: pd.Series, page_id: pd.Series) -> pd.Series:
    """URL key and page id; unique for a page, in the order of URL keys."""
    return pd.Series([f"{url_key(u)} {'' if pd.isna(i) else int(i)}" for u, i in zip(url, page_id)], dtype=object)


def _open(root: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(root)


def _record(page_id, url, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    name = lambda i: f"<{ID_PREFIX}{'' if i is None else i}>"
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": name(page_id), "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="/?&=,;:@!$'()*+%~-._#[]"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": None if refers_to is None else name(refers_to),
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 1, mtime=0)


def _write_records(root: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = _open(root)
        file, at, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                out = out or store.open_output_stream(f"{folder}/{file}", compression=None)
                digest = base64.b32encode(bytes.fromhex(r["digest"])).decode()
                data = _record(r["page_id"], r["url"], (r["html"] or "").encode(), digest, r["refers_to"], date)
                out.write(data)
                rows.append((r["capture_key"], file, at, len(data)))
                at += len(data)
            yield _batch(rows, ("capture_key", "file", "offset", "length"), (pa.string(), pa.string(), pa.int64(), pa.int64()))
        if out:
            out.close()
    return run


def _batch(rows: list[tuple], names, types) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], list(names))


def write_archives(pages: DataFrame, root: str, min_payload: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (page_id, url, html) to WARC files under ``root`` and
    return the captures: key, file, offset and length. Payloads of fewer than
    ``min_payload`` bytes are always stored in full."""
    store, folder = _open(root)
    store.create_dir(folder, recursive=True)
    hashed = pages.select("page_id", "url", "html", F.sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("digest"))
    copied = (hashed.where(F.octet_length(F.coalesce("html", F.lit(""))) >= min_payload).groupBy("digest")
              .agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("copies")).where("copies > 1").drop("copies"))
    rows = (hashed.join(copied, "digest", "left")
            .withColumn("refers_to", F.expr("if(page_id <=> refers_to, null, refers_to)"))
            .withColumn("capture_key", capture_key("url", "page_id")))
    return materialize(rows.mapInArrow(_write_records(root, date), CAPTURE_SCHEMA), "warc-captures")


def _write_index(root: str):
    names, types = ("shard", "first_key", "captures"), (pa.string(), pa.string(), pa.int64())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = _open(root)
        shard, blocks, at, total = uuid.uuid4().hex, [], 0, 0
        lines: list[tuple[str, str]] = []
        out = None

        def flush(upto: int) -> None:
            nonlocal at, out, total
            out = out or store.open_output_stream(f"{folder}/{shard}.idx", compression=None)
            data = gzip.compress("\n".join("\t".join(x) for x in lines[:upto]).encode(), 6, mtime=0)
            out.write(data)
            blocks.append(f"{lines[0][0]}\t{at}\t{len(data)}")
            at, total = at + len(data), total + len(lines[:upto])
            del lines[:upto]

        for batch in batches:
            lines += [(r["capture_key"], f"{r['file']}\t{r['offset']}\t{r['length']}") for r in batch.to_pylist()]
            while len(lines) > LINES_PER_BLOCK:
                flush(LINES_PER_BLOCK)
        if lines:
            flush(len(lines))
        if out:
            out.close()
            with store.open_output_stream(f"{folder}/{shard}.dir", compression=None) as directory:
                directory.write("\n".join(blocks).encode())
            yield _batch([(shard, blocks[0].split("\t")[0], total)], names, types)
    return run


def build_index(captures: DataFrame, root: str) -> DataFrame:
    """Write the sorted index of ``captures`` under ``root``; returns one row
    for each shard: its name, first key and number of captures."""
    spark = captures.sparkSession
    store, folder = _open(root)
    store.create_dir(folder, recursive=True)
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-captures.count() // CAPTURES_PER_SHARD))
    ranged = captures.repartitionByRange(shards, "capture_key", "file", "offset").sortWithinPartitions("capture_key", "file", "offset")
    return materialize(ranged.mapInArrow(_write_index(root), "shard string, first_key string, captures long"), "warc-index")


def _find(root: str, shards: list[tuple[str, str]]):
    firsts = [first for first, _ in shards]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = _open(root)
        held: dict = {"shard": None, "block": None}

        def directory(s: int) -> list[tuple[str, int, int]]:
            if held["shard"] != s:
                with store.open_input_file(f"{folder}/{shards[s][1]}.dir") as f:
                    held["list"] = [(k, int(a), int(n)) for k, a, n in (x.split("\t") for x in f.read().decode().split("\n"))]
                held["shard"], held["firsts"], held["block"] = s, [x[0] for x in held["list"]], None
            return held["list"]

        def block(s: int, b: int) -> dict[str, list[str]]:
            _, at, length = directory(s)[b]
            if held["block"] != b:
                with store.open_input_file(f"{folder}/{shards[s][1]}.idx") as f:
                    f.seek(at)
                    text = gzip.decompress(f.read(length)).decode()
                held["block"], held["lines"] = b, {}
                for line in text.split("\n"):
                    key, rest = line.split("\t", 1)
                    held["lines"].setdefault(key, []).append(rest)
            return held["lines"]

        def locate(key: str) -> Iterator[str]:
            """Equal keys may run over several blocks and shards."""
            for s in range(max(0, bisect.bisect_left(firsts, key) - 1), bisect.bisect_right(firsts, key)):
                directory(s)
                low, high = max(0, bisect.bisect_left(held["firsts"], key) - 1), bisect.bisect_right(held["firsts"], key)
                for b in range(low, high):
                    yield from block(s, b).get(key, ())

        for batch in batches:
            rows = []
            for key in batch.column("capture_key").to_pylist():
                for line in locate(key):
                    file, at, length = line.split("\t")
                    rows.append((key, file, int(at), int(length)))
            yield _batch(rows, ("capture_key", "file", "offset", "length"), (pa.string(), pa.string(), pa.int64(), pa.int64()))
    return run


def find_captures(index: DataFrame, root: str, wanted: DataFrame) -> DataFrame:
    """Captures of the keys in ``wanted.capture_key``. Only the shards' first
    keys, one for each million captures, are held by every task."""
    shards = sorted((r.first_key, r.shard) for r in index.select("first_key", "shard").collect())
    parts = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = wanted.select("capture_key").distinct().repartitionByRange(parts, "capture_key").sortWithinPartitions("capture_key")
    return keys.mapInArrow(_find(root, shards), CAPTURE_SCHEMA)


def _parse(data: bytes) -> tuple:
    head, _, block = gzip.decompress(data).partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(headers["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    number = lambda x: int(x) if (x := (x or "").strip("<>").removeprefix(ID_PREFIX)) else None
    digest, kind = headers["WARC-Payload-Digest"].removeprefix("sha1:"), headers["WARC-Type"]
    if kind == "response" and (len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
    return (number(headers["WARC-Record-ID"]), headers.get("WARC-Target-URI"), payload.decode() if kind == "response" else None,
            size, digest, kind, number(headers.get("WARC-Refers-To")))


def _read(root: str):
    names = [c.split()[0] for c in RECORD_SCHEMA.split(", ")]
    types = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64())

    def spans(batches) -> Iterator[tuple[str, list[tuple[int, int]]]]:
        """Neighbouring records of one file, to be read in one request."""
        file, ranges = None, []
        for batch in batches:
            for r in batch.to_pylist():
                if ranges and (r["file"] != file or r["offset"] != sum(ranges[-1]) or r["offset"] - ranges[0][0] > READ_BYTES):
                    yield file, ranges
                    ranges = []
                file = r["file"]
                ranges.append((r["offset"], r["length"]))
        if ranges:
            yield file, ranges

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = _open(root)
        for file, ranges in spans(batches):
            with store.open_input_file(f"{folder}/{file}") as f:
                f.seek(ranges[0][0])
                data = f.read(sum(ranges[-1]) - ranges[0][0])
            yield _batch([_parse(data[at - ranges[0][0]:at - ranges[0][0] + n]) for at, n in ranges], names, types)
    return run


def read_captures(captures: DataFrame, root: str) -> DataFrame:
    """The records at the given places, checked against their digests."""
    parts = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = captures.repartitionByRange(parts, "file", "offset").sortWithinPartitions("file", "offset")
    return placed.mapInArrow(_read(root), RECORD_SCHEMA)


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Archive ``pages`` in the shared folder, look every page up in the
    index and return the records read back."""
    root = new_run_dir(pages.sparkSession, "warc")
    captures = write_archives(pages, root)
    index = build_index(captures, root)
    wanted = pages.select(capture_key("url", "page_id").alias("capture_key"))
    return read_captures(find_captures(index, root, wanted), root)
