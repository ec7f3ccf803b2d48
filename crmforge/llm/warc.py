"""Web archives with a two-level capture index.

Pages are sorted by their URL with the host reversed, so a site's pages lie
together.  Each task writes one archive, a gzip member for each record, and
beside it an index: the sorted keys in compressed blocks, then a sparse directory
with the first key of each block.  A table with one row for each archive holds
its first and last key.  A look-up binary-searches that table, then the
directory, then one block, and reads only the byte ranges of its records.

Archives are written and read through ``pyarrow.fs``, which knows local paths,
``file:``, ``s3:``, ``gs:`` and ``hdfs:``.  A repeated task writes new files, and
only those of the task that Spark counts are listed.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmforge.llm.storage import written
from crmforge.session import shared_folder

BLOCK_LINES = 500
LEAST_REVISIT_BYTES = 1000
READ_BYTES = 4 << 20
_CONTROL = re.compile(r"[\x00-\x20\x7f]")


def url_key(url: Column) -> Column:
    """Sort key of a URL: reversed host, ``)``, then path and query; no scheme, port or fragment."""
    plain = F.regexp_replace(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://|#.*$", "")
    host = F.lower(F.regexp_extract(plain, r"^([^/?:]*)", 1))
    path = F.regexp_replace(plain, r"^[^/?]*", "")
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), path)


def _record(page_id, url: str, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    """A response record, or where ``refers_to`` is given a revisit record without the payload."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
            f"WARC-Date: {date}", f"WARC-Target-URI: {_CONTROL.sub(lambda m: f'%{ord(m[0]):02X}', url)}", f"WARC-Payload-Digest: sha1:{digest}"]
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """Type, page, URL, payload size and digest of a record; the payload too where it has one."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = block[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    page = fields["WARC-Record-ID"][len("<urn:page:"):-1]
    if fields["WARC-Type"] == "revisit":
        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
        return {"page_id": int(page) if page else None, "url": fields["WARC-Target-URI"], "record_type": "revisit", "payload": None, "payload_bytes": size,
                "payload_digest": fields["WARC-Payload-Digest"][len("sha1:"):], "refers_to": int(fields["WARC-Refers-To"][len("<urn:page:"):-1])}
    return {"page_id": int(page) if page else None, "url": fields["WARC-Target-URI"], "record_type": "response", "payload": payload,
            "payload_bytes": len(payload), "payload_digest": hashlib.sha1(payload).hexdigest(), "refers_to": None}


class _Index:
    """Writes sorted index lines in blocks, and the directory at the end."""

    def __init__(self, out):
        self.out, self.lines, self.directory = out, [], []

    def add(self, key: str, offset: int, length: int) -> None:
        self.lines.append((key, offset, length))
        if len(self.lines) == BLOCK_LINES:
            self.flush()

    def flush(self) -> None:
        if self.lines:
            block = zlib.compress(json.dumps(self.lines).encode())
            self.directory.append((self.lines[0][0], self.out.tell(), len(block)))
            self.out.write(block)
            self.lines = []

    def close(self) -> None:
        self.flush()
        directory = zlib.compress(json.dumps(self.directory).encode())
        self.out.write(directory + len(directory).to_bytes(8, "big"))
        self.out.close()


def write_archives(pages: DataFrame, date: str, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write every page to archives in the shared folder; returns the table of archives.

    Of pages with the same payload of at least 1000 bytes, the one with the
    largest id keeps it and the others are revisits of that one.  Null payloads
    count as empty and null URLs as "".  Rows that repeat a page id are records
    of their own.  An empty table gives an empty list of archives.
    """
    spark = pages.sparkSession
    folder = shared_folder(spark, "archives")
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(F.col(page_id).alias("page_id"), F.coalesce(F.col(url), F.lit("")).alias("url"), payload.alias("payload"),
                        F.sha1(payload).alias("digest"), url_key(F.col(url)).alias("key"))
    copied = (rows.where(F.octet_length("payload") >= LEAST_REVISIT_BYTES).groupBy(F.col("digest").alias("of_digest"))
              .agg(F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    # Once written its size is known, and where it is small the pages needn't be shuffled to meet it.
    copied = written(copied, "copied-payloads")
    rows = (rows.join(copied, F.col("digest") == F.col("of_digest"), "left")
            .select("key", "page_id", "url", "payload", "digest",
                    F.when(~F.col("page_id").eqNullSafe(F.col("holder")), F.col("holder")).alias("refers_to"))
            .repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id"))

    def archived(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        stem = name = first = last = out = index = None
        for batch in batches:
            for key, page, address, body, digest, refers in zip(*batch.columns, strict=True):
                key = last = key.as_py()
                if out is None:
                    store.create_dir(root)
                    stem, first = uuid.uuid4().hex, key
                    name = f"{root}/{stem}"
                    out, index = store.open_output_stream(f"{name}.warc.gz", compression=None), _Index(store.open_output_stream(f"{name}.idx", compression=None))
                member = gzip.compress(_record(page.as_py(), address.as_py(), body.as_py(), digest.as_py(), refers.as_py(), date), 6, mtime=0)
                index.add(key, out.tell(), len(member))
                out.write(member)
        if out is not None:
            out.close()
            index.close()
            yield pa.RecordBatch.from_pydict({"first_key": [first], "last_key": [last], "archive": [f"{folder}/{stem}"]})

    return written(rows.mapInArrow(archived, "first_key string, last_key string, archive string"), "archive-list")


class ArchiveReader:
    """Finds captures in one archive and reads their records."""

    def __init__(self, store: fs.FileSystem, name: str):
        self.data, self.index = store.open_input_file(f"{name}.warc.gz"), store.open_input_file(f"{name}.idx")
        size = self.index.size()
        length = int.from_bytes(self.index.read_at(8, size - 8), "big")
        self.directory = json.loads(zlib.decompress(self.index.read_at(length, size - 8 - length)))
        self.firsts = [d[0] for d in self.directory]
        self.held: tuple[int, list, list] = (-1, [], [])

    def _block(self, n: int) -> tuple[list, list]:
        if self.held[0] != n:
            _, offset, length = self.directory[n]
            lines = json.loads(zlib.decompress(self.index.read_at(length, offset)))
            self.held = n, [x[0] for x in lines], lines
        return self.held[1:]

    def find(self, key: str) -> Iterator[tuple[int, int]]:
        """Offset and length of each record with this key."""
        # Captures of one key may begin at the end of the block before.
        for n in range(max(0, bisect_left(self.firsts, key) - 1), bisect_right(self.firsts, key)):
            keys, lines = self._block(n)
            for _, offset, length in lines[bisect_left(keys, key):bisect_right(keys, key)]:
                yield offset, length

    def records(self, keys: Iterator[str]) -> Iterator[dict]:
        """The records of sorted keys; neighbouring ranges are read at once."""
        run: list[tuple[int, int]] = []
        for at in (at for key in keys for at in self.find(key)):
            if run and (at[0] != sum(run[-1]) or sum(at) - run[0][0] > READ_BYTES):
                yield from self._read(run)
                run = []
            run.append(at)
        yield from self._read(run)

    def _read(self, run: list[tuple[int, int]]) -> Iterator[dict]:
        if run:
            start = run[0][0]
            data = self.data.read_at(sum(run[-1]) - start, start)
            for offset, length in run:
                yield parse_record(gzip.decompress(data[offset - start:offset - start + length]))

    def close(self) -> None:
        self.data.close()
        self.index.close()


def read_captures(archives: DataFrame, urls: DataFrame, url: str = "url", payload: bool = False) -> DataFrame:
    """All captures of the given URLs, a row for each record, with the payload if asked for.

    URLs that differ in scheme, port or fragment find the same captures; repeated
    and unknown URLs add nothing.  A null URL finds pages without one.
    """
    # One row for each task that wrote: bounded by the number of partitions, not by the pages.
    listed = sorted(archives.select("first_key", "last_key", "archive").collect())
    firsts, lasts = [a[0] for a in listed], [a[1] for a in listed]

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(n, key) for key in batch.column(0).to_pylist()
                     for n in range(bisect_left(lasts, key), bisect_right(firsts, key))]
            yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.int32()), pa.array([f[1] for f in found], pa.string())],
                                             names=["archive", "key"])

    fields = [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
              ("payload_digest", pa.string()), ("refers_to", pa.int64()), *([("payload", pa.binary())] if payload else [])]

    def rows(records: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[name] for r in records], kind) for name, kind in fields], schema=pa.schema(fields))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, number = None, None
        for batch in batches:
            numbers, keys = (c.to_pylist() for c in batch.columns)
            at = 0
            while at < len(keys):
                if numbers[at] != number:
                    if reader:
                        reader.close()
                    number = numbers[at]
                    reader = ArchiveReader(*fs.FileSystem.from_uri(listed[number][2]))
                end = bisect_right(numbers, number, at)
                held: list[dict] = []
                for record in reader.records(keys[at:end]):
                    held.append(record)
                    if len(held) == 500:
                        yield rows(held)
                        held = []
                yield rows(held)
                at = end
        if reader:
            reader.close()

    wanted = urls.select(url_key(F.col(url)).alias("key")).distinct()
    schema = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long" + ", payload binary" * payload
    return (wanted.mapInArrow(placed, "archive int, key string").repartition(max(1, len(listed)), "archive")
            .sortWithinPartitions("archive", "key").mapInArrow(read, schema))
