"""Write web pages as WARC archives in a deterministic layout, and read them back.

Pages are sorted by id into ranges of about equal size. Each range is written as
a series of files that roll at a compressed size, one gzip member per record. A
file is written under a temporary name and renamed when it is whole, and only
files in the manifest count, so a task that runs again after a lost executor
replaces its own files with equal ones.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logscope.llm.common import stored

MANIFEST = "file string, first_page long, last_page long, n_records long, n_bytes long"
RECORD = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long"
_VERSION = b"WARC/1.1\r\n"
#: Pages sampled for each range when the ranges' bounds are chosen.
_SAMPLED_PER_RANGE = 100


def _storage(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder or file in shared storage."""
    # Spark's names for S3 are s3a and s3n.
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", re.sub("^file:/+", "file:///", uri)))


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page, captured_at: str) -> bytes:
    """One record, with headers and digests made anew from the page."""
    payload = (page.html or "").encode()
    revisit = not pd.isna(page.refers_to)
    http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            b"Content-Length: %d\r\n\r\n" % len(payload))
    block = http if revisit else http + payload
    name = uuid.uuid5(uuid.NAMESPACE_URL, f"{page.page_id}|{page.url}|{_digest(payload)}")
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:uuid:{name}>",
        "WARC-Date": captured_at,
        # Line breaks can't stand in a header; quoting keeps the address readable.
        "WARC-Target-URI": None if page.url is None else re.sub(
            r"[\x00-\x20\x7F%]", lambda c: f"%{ord(c[0]):02X}" if c[0] != "%" else "%25", page.url),
        "WARC-Page-ID": None if pd.isna(page.page_id) else int(page.page_id),
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "WARC-Block-Digest": f"sha1:{_digest(block)}",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "WARC-Refers-To-Page-ID": int(page.refers_to) if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{key}: {value}\r\n" for key, value in headers.items() if value is not None)
    return _VERSION + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


class _Roll:
    """The files of one range."""

    def __init__(self, folder: str, span: int, max_bytes: int):
        self._fs, self._root = _storage(folder)
        self._folder, self._span, self._max = folder, span, max_bytes
        self._number, self._out = 0, None

    def add(self, page_id: int | None, member: bytes) -> Iterator[tuple]:
        if self._out and self._bytes + len(member) > self._max:
            yield self.close()
        if not self._out:
            self._name = f"pages-{self._span:06d}-{self._number:06d}.warc.gz"
            self._temporary = f"{self._root}/.{self._name}.{uuid.uuid4().hex}"
            self._out = self._fs.open_output_stream(self._temporary, compression=None)
            self._bytes = self._records = 0
            self._first = page_id
            self._number += 1
        self._out.write(member)
        self._bytes += len(member)
        self._records += 1
        self._last = page_id

    def close(self) -> tuple:
        self._out.close()
        self._fs.move(self._temporary, f"{self._root}/{self._name}")
        self._out = None
        return f"{self._folder}/{self._name}", self._first, self._last, self._records, self._bytes


def _ranges(pages: DataFrame, range_bytes: int) -> list[int]:
    """The page ids at which ranges begin, from a sample that depends on the pages alone.

    The sample is sorted and numbered in Spark. Only the bounds, one id for each
    range, reach the driver.
    """
    total = pages.agg(F.count("*").alias("n"), F.sum(F.octet_length("html")).alias("size")).first()
    count = (total["size"] or 0) // range_bytes + 1
    if count == 1:
        return []
    every = max(1, total["n"] // (count * _SAMPLED_PER_RANGE))
    sample = stored(pages.where("page_id is not null").where(F.pmod(F.xxhash64("page_id"), F.lit(every)) == 0)
                    .select("page_id").repartitionByRange("page_id").sortWithinPartitions("page_id")
                    .withColumn("_row", F.monotonically_increasing_id()))
    # The high bits of a row's number are its task's, the low ones its place in the task.
    task, place = F.shiftright("_row", 33), F.col("_row").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = sample.groupBy(task.alias("_task")).count()
    before = sizes.select("_task", (F.sum("count").over(Window.orderBy("_task")) - F.col("count")).alias("_before"))
    sampled = sample.count()
    rank = F.col("_before") + F.col("_place")
    share = F.floor(rank * count / sampled)
    first = (sample.select("page_id", task.alias("_task"), place.alias("_place")).join(before, "_task")
             .where((rank > 0) & (share > F.floor((rank - 1) * count / sampled))))
    return sorted({row["page_id"] for row in first.select("page_id").collect()})


def write_archives(pages: DataFrame, folder: str, max_file_bytes: int = 64 << 20, range_bytes: int = 64 << 20,
                   captured_at: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record for every row of ``(page_id, url, html)`` and return the manifest.

    Of pages with equal content the one with the largest id is a ``response``;
    the others are ``revisit`` records that refer to it. Equal rows with that id
    are all responses, and so are pages without an id whose copies have none
    either. A null page is an empty one. An empty table writes no file. Other
    columns are ignored.

    Files roll at ``max_file_bytes`` compressed; a larger record has a file of
    its own. ``range_bytes`` of pages are written by one task.
    """
    storage, root = _storage(folder)
    storage.create_dir(root, recursive=True)
    html = F.coalesce("html", F.lit(""))
    digest = F.unhex(F.sha1(html))
    copied = stored(pages.groupBy(digest.alias("_copied")).agg(F.max("page_id").alias("_response"), F.count("*").alias("n"))
                    .where("n > 1").select("_copied", "_response"))
    bounds = np.array(_ranges(pages, range_bytes), dtype=np.int64)

    @F.pandas_udf("int")
    def span(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, ids.fillna(-(1 << 63)).astype("int64"), side="right"), dtype="int32")

    marked = (pages.select("page_id", "url", "html", digest.alias("_digest"))
              .join(copied, F.col("_digest") == F.col("_copied"), "left")
              .select("page_id", "url", "html", span("page_id").alias("span"),
                      F.when(~F.col("page_id").eqNullSafe(F.col("_response")), F.col("_response")).alias("refers_to")))
    ordered = marked.repartitionById(len(bounds) + 1, "span").sortWithinPartitions("span", "page_id", "url", "html")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roll, current, done = None, None, []
        for batch in batches:
            for page in batch.to_pandas(integer_object_nulls=True).itertuples():
                if page.span != current:
                    if roll:
                        done.append(roll.close())
                    roll, current = _Roll(folder, page.span, max_file_bytes), page.span
                member = gzip.compress(_record(page, captured_at), mtime=0)
                done += roll.add(None if pd.isna(page.page_id) else int(page.page_id), member)
        if roll:
            done.append(roll.close())
        columns = zip(*done) if done else [[]] * 5
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, type=t) for c, t in zip(columns, [pa.string()] + [pa.int64()] * 4)],
            names=["file", "first_page", "last_page", "n_records", "n_bytes"])

    return stored(ordered.mapInArrow(write, MANIFEST))


def _headers(stream: io.BufferedReader) -> dict[str, str]:
    lines = iter(lambda: stream.readline().rstrip(b"\r\n"), b"")
    return {key.strip(): value.strip() for key, _, value in (line.decode().partition(":") for line in lines)}


def _parse(stream: io.BufferedReader) -> Iterator[tuple]:
    """The records of an archive; a block that doesn't match its digest is an error."""
    while version := stream.readline():
        if version != _VERSION:
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        warc = _headers(stream)
        block = stream.read(int(warc["Content-Length"]))
        stream.read(4)
        if f"sha1:{_digest(block)}" != warc["WARC-Block-Digest"]:
            raise ValueError(f"damaged record {warc['WARC-Record-ID']}")
        body = io.BytesIO(block)
        body.readline()
        http = _headers(body)
        payload = body.read() if warc["WARC-Type"] == "response" else None
        number = {key: int(warc[key]) if key in warc else None for key in ("WARC-Page-ID", "WARC-Refers-To-Page-ID")}
        url = warc.get("WARC-Target-URI")
        yield (number["WARC-Page-ID"], url and re.sub("%(25|[01][0-9A-F]|20|7F)", lambda c: chr(int(c[1], 16)), url),
               warc["WARC-Type"], number["WARC-Refers-To-Page-ID"],
               warc["WARC-Payload-Digest"].removeprefix("sha1:"), int(http["Content-Length"]),
               payload and payload.decode())


def read_archives(manifest: DataFrame, with_payload: bool = False) -> DataFrame:
    """One row per record of the manifest's files, in any order.

    ``payload_digest`` and ``payload_bytes`` describe the full payload, also of
    revisits. With ``with_payload`` responses carry it as ``html``.
    """
    schema = RECORD + ", html string" * with_payload
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string()][:6 + with_payload]
    names = [field.split()[0] for field in schema.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column(0).to_pylist():
                storage, path = _storage(file)
                with storage.open_input_stream(path, compression=None) as raw:
                    rows = []
                    for record in _parse(io.BufferedReader(gzip.GzipFile(fileobj=raw))):
                        rows.append(record[:len(types)])
                        if len(rows) == 500:
                            yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(zip(*rows), types)], names=names)
                            rows = []
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(zip(*rows), types)], names=names)

    files = manifest.select("file")
    return files.repartition(max(1, files.count()), "file").mapInArrow(read, schema)
