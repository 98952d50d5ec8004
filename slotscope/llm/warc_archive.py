"""Writing pages to WARC archives in shards, and reading them back.

Records are range-sorted by page id into shards of about equal payload size;
inside a shard, files roll over at a compressed size.  The same pages always
give the same files: ids and digests derive from the content, the date is a
parameter, and every record is a gzip member of its own without a timestamp.

Tasks write under temporary names.  The manifest, a Parquet table that Spark
commits as a whole, lists the files of the attempts that count; they then get
their final names.  So lost or repeated tasks leave no trace in the result,
and ``publish`` can be repeated after an interruption.

Paths go through ``pyarrow.fs``, which reaches local, HDFS, S3 and GCS paths.
"""

from __future__ import annotations

import hashlib
import json
import posixpath
import uuid
import zlib
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotscope.session import materialize

MINIMUM_SHARED_BYTES = 1000  # equal payloads below this are stored each
FILE_BYTES = 8 << 20  # compressed
SHARD_BYTES = 32 << 20  # payloads
RANGES = 4096
MOST_SHARDS = (1 << 31) - 1
MOST_TASKS = 50_000  # beyond as many shards, a task writes several, one after the other

MANIFEST_SCHEMA = "shard int, part int, temporary string, name string, records long, bytes long, sha256 string"
RECORD_SCHEMA = "page_id long, url string, record_type string, payload_digest string, payload_bytes long, refers_to long, payload binary"


def _record(kind: str, page_id: int, url: str, date: str, digest: str, size: int, refers_to: int | None, payload: bytes) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    body = http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {url}",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"WARC-Block-Digest: sha1:{hashlib.sha1(body).hexdigest()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    if refers_to is not None:
        lines.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def _gzip_member(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)  # a gzip header with time 0
    return packer.compress(data) + packer.flush()


class _RollingWriter:
    """Writes one shard's records; starts a new file beyond ``FILE_BYTES``."""

    def __init__(self, folder: str, shard: int, attempt: str, file_bytes: int) -> None:
        self.system, self.path = fs.FileSystem.from_uri(folder)
        self.shard, self.attempt, self.file_bytes = shard, attempt, file_bytes
        self.part, self.out, self.done = 0, None, []

    def write(self, record: bytes) -> None:
        if self.out is None:
            self.temporary = f"_temporary/{self.attempt}-{self.shard:06d}-{self.part:05d}"
            self.out = self.system.open_output_stream(posixpath.join(self.path, self.temporary))
            self.records, self.bytes, self.digest = 0, 0, hashlib.sha256()
        member = _gzip_member(record)
        self.out.write(member)
        self.digest.update(member)
        self.records += 1
        self.bytes += len(member)
        if self.bytes >= self.file_bytes:
            self.close()

    def close(self) -> None:
        if self.out is not None:
            self.out.close()
            name = f"pages-{self.shard:06d}-{self.part:05d}.warc.gz"
            self.done.append((self.shard, self.part, self.temporary, name, self.records, self.bytes, self.digest.hexdigest()))
            self.out, self.part = None, self.part + 1


def _write_task(folder: str, date: str, file_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        attempt, writer, done = uuid.uuid4().hex, None, []
        for batch in batches:
            for shard, page_id, url, payload, digest, refers_to in zip(*(c for c in batch.columns)):
                if writer is None or writer.shard != shard.as_py():
                    if writer:
                        writer.close()
                        done += writer.done
                    writer = _RollingWriter(folder, shard.as_py(), attempt, file_bytes)
                data, first = payload.as_py(), refers_to.as_py()
                kind = "response" if first is None else "revisit"
                clean = " ".join((url.as_py() or "").split())
                stored = data if first is None else b""
                writer.write(_record(kind, page_id.as_py(), clean, date, digest.as_py(), len(data), first, stored))
        if writer:
            writer.close()
            done += writer.done
        columns = list(zip(*done)) or [()] * 7
        types = [pa.int32(), pa.int32(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types)], names=[f.split()[0] for f in MANIFEST_SCHEMA.split(", ")]
        )

    return run


def _publish_task(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for temporary, name in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                source = posixpath.join(path, temporary)
                if system.get_file_info(source).type == fs.FileType.File:
                    system.move(source, posixpath.join(path, name))
            yield batch.select([1])

    return run


def _longs(values: list[int]) -> Column:
    return F.from_json(F.lit(json.dumps(values)), "array<long>")


def _count_up_to(page_id: Column, starts: Column, most: int) -> Column:
    """How many of the sorted starts, ``most`` or fewer, are at or below an id, by binary search."""
    steps = F.array(*[F.lit(1 << bit) for bit in reversed(range(most.bit_length() or 1))])
    return F.aggregate(
        steps, F.lit(0), lambda at, step: F.when(F.get(starts, at + step - 1) <= page_id, at + step).otherwise(at)
    )


def _byte_ranges(sizes: DataFrame, shard_bytes: int) -> tuple[list[int], list[int]]:
    """Edges between id ranges, from rows of ``page_id, bytes``, and the bytes before each range.

    A range that holds too much is split again, so that gaps between ids do
    not matter.  The last number is the sum of all bytes.
    """
    edges: list[int] = []
    while True:
        ranges = (
            sizes.groupBy(_count_up_to(F.col("page_id"), _longs(edges), len(edges)).alias("range"))
            .agg(F.sum("bytes").alias("bytes"), F.min("page_id").alias("low"), F.max("page_id").alias("high"))
            .collect()  # a few times RANGES rows at most
        )
        most = max(shard_bytes, 4 * sum(r["bytes"] for r in ranges) // RANGES)
        large = [r for r in ranges if r["bytes"] > most and r["low"] < r["high"]]
        if not large:
            break
        for r in large:
            width = (r["high"] - r["low"]) // (RANGES // len(large)) + 1
            edges.extend(range(r["low"] + width, r["high"] + 1, width))
        edges.sort()
    held = {r["range"]: r["bytes"] for r in ranges}
    return edges, list(accumulate((held.get(n, 0) for n in range(len(edges) + 1)), initial=0))


def _shards_by_range(sizes: DataFrame, edges: list[int], before: list[int], shard_bytes: int) -> DataFrame:
    """``range, starts, shards``: the first ids of each range's shards, sorted, and their numbers.

    All pages in the order of their ids are cut at every multiple of
    ``shard_bytes``, so a shard exceeds that by less than one page.  Tasks
    find the cuts inside the ranges; there may be millions.
    """
    in_order = Window.partitionBy("range").orderBy("page_id")  # equal ids count together
    end = F.get(_longs(before), F.col("range")) + F.sum("bytes").over(in_order)
    return (
        sizes.withColumn("range", _count_up_to(F.col("page_id"), _longs(edges), len(edges)))
        .select("range", "page_id", F.floor((end - 1) / shard_bytes).cast("int").alias("shard"))
        .groupBy("range", "shard")
        .agg(F.min("page_id").alias("start"))
        .groupBy("range")
        .agg(F.sort_array(F.collect_list(F.struct("start", "shard"))).alias("cuts"))
        .select("range", F.col("cuts.start").alias("starts"), F.col("cuts.shard").alias("shards"))
    )


def write_archive(
    pages: DataFrame,
    folder: str,
    date: str = "2024-01-01T00:00:00Z",
    file_bytes: int = FILE_BYTES,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Write ``page_id, url, html`` rows below ``folder``; return the manifest.

    Of pages with equal payloads of at least ``MINIMUM_SHARED_BYTES``, the one
    with the largest id holds the payload and the others refer to it.  Rows
    that repeat both that id and the payload hold it each.  A null html is an
    empty payload, a null url an empty one; rows without an id are left out,
    as nothing could refer to them.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.where("page_id is not null").select(
        F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"), F.sha1(payload).alias("digest")
    )
    # Stored first, so that Spark knows its size when it plans the join.
    shared = materialize(
        rows.where(F.octet_length("payload") >= MINIMUM_SHARED_BYTES)
        .groupBy("digest")
        .agg(F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("digest", "holder"),
        "shared-payloads",
    )
    sizes = materialize(rows.select("page_id", (F.octet_length("payload") + 500).alias("bytes")), "page-sizes")
    edges, before = _byte_ranges(sizes, shard_bytes)
    shards = materialize(_shards_by_range(sizes, edges, before, shard_bytes), "archive-shards")
    shard = F.get("shards", _count_up_to(F.col("page_id"), F.col("starts"), MOST_SHARDS) - 1)

    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(posixpath.join(path, "_temporary"), recursive=True)
    placed = (
        rows.join(shared, "digest", "left")
        .withColumn("range", _count_up_to(F.col("page_id"), _longs(edges), len(edges)))
        .join(shards, "range")
        .select(
            shard.alias("shard"), "page_id", "url", "payload", "digest", F.when(F.col("holder") != F.col("page_id"), F.col("holder")).alias("refers_to")
        )
        .repartitionByRange(min(before[-1] // shard_bytes + 1, MOST_TASKS), "shard")
        .sortWithinPartitions("shard", "page_id", "digest", "url")
    )
    manifest = posixpath.join(folder, "manifest")
    placed.mapInArrow(_write_task(folder, date, file_bytes), MANIFEST_SCHEMA).write.parquet(manifest)
    publish(spark, folder)
    return spark.read.parquet(manifest)


def _by_file(manifest: DataFrame, *columns: str) -> DataFrame:
    """The manifest spread out, so that tasks get a few files each."""
    return manifest.select(*columns).repartition(max(1, min(manifest.count(), 10_000)))


def publish(spark: SparkSession, folder: str) -> int:
    """Give the files of a committed manifest their final names."""
    manifest = spark.read.parquet(posixpath.join(folder, "manifest"))
    return _by_file(manifest, "temporary", "name").mapInArrow(_publish_task(folder), "name string").count()


def _members(stream: pa.NativeFile) -> Iterator[bytes]:
    """The uncompressed gzip members of a file, one at a time."""
    unpacker, parts = zlib.decompressobj(31), []
    data = stream.read(1 << 20)
    while data:
        parts.append(unpacker.decompress(data))
        data = unpacker.unused_data
        if unpacker.eof:
            yield b"".join(parts)
            unpacker, parts = zlib.decompressobj(31), []
        data = data or stream.read(1 << 20)


def _parsed(record: bytes, with_payload: bool) -> tuple:
    head, _, body = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, rest = body[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    page = lambda value: int(value.removeprefix("<urn:page:").removesuffix(">"))
    kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if kind == "response" and (len(rest) != size or hashlib.sha1(rest).hexdigest() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    refers_to = page(fields["WARC-Refers-To"]) if "WARC-Refers-To" in fields else None
    payload = rest if with_payload and kind == "response" else None
    return page(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], kind, digest, size, refers_to, payload


def _read_task(folder: str, with_payload: bool):
    types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
    names = [f.split()[0] for f in RECORD_SCHEMA.split(", ")]

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows, size = [], 0
                with system.open_input_stream(posixpath.join(path, name), compression=None) as stream:
                    for record in _members(stream):
                        rows.append(_parsed(record, with_payload))
                        size += len(record) if with_payload else 200
                        if size >= 16 << 20:
                            yield packed(rows)
                            rows, size = [], 0
                if rows:
                    yield packed(rows)

    return run


def read_archive(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """The records of an archive; a damaged payload raises an error.

    ``payload`` is null for revisits, which store none, and when not asked for.
    """
    manifest = spark.read.parquet(posixpath.join(folder, "manifest"))
    return _by_file(manifest, "name").mapInArrow(_read_task(folder, with_payload), RECORD_SCHEMA)
