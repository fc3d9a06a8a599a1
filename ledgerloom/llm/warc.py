"""Web archives: a sharded WARC writer with stable output, and a reader.

Pages are cut into shards by ranges of their id, sorted, and written by the tasks as gzip members,
one per record. A file is closed once it holds enough compressed bytes. Headers, record ids and
digests are made anew from the payload alone, so the same pages give the same files again (with the
same number of shuffle partitions, which sets how finely the ranges are cut). A task writes under a temporary name and renames a file when it is whole; a repeated task replaces the
file with equal bytes. The files of a run are listed in a manifest, written last: without it
the archive does not exist for the reader.

Pages with equal payloads are stored once: the one with the largest id is the response, the others
are revisit records that refer to it. Small payloads are always stored.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Compressed bytes after which a file is closed, uncompressed bytes of a shard, and the smallest
#: payload that a revisit record may stand for.
FILE_BYTES = 64 << 20
SHARD_BYTES = 128 << 20
SMALLEST_REVISIT = 1000
#: Written into records when the caller has no capture time.
DATE = "1970-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILES = "path string, shard long, records long, bytes long"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def find_revisits(pages: DataFrame, smallest: int = SMALLEST_REVISIT) -> DataFrame:
    """The pages (page_id, payload_digest, payload) that repeat the payload of a page with a larger id:
    page_id, payload_digest and refers_to. Equal payloads are found by SHA-256. Only digests are
    shuffled, summed up first, so a payload that a third of the pages share costs one row per task."""
    large = pages.where(F.octet_length("payload") >= smallest)
    large = large.select("page_id", "payload_digest", F.sha2("payload", 256).alias("d"))
    latest = large.groupBy("d").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
    shared = latest.where("n > 1").select("d", "refers_to")
    return large.join(shared, "d").where("page_id < refers_to").select("page_id", "payload_digest", "refers_to").distinct()


def _record(page_id: int, url: str, refers_to: int | None, sha1: str, payload: bytes, date: str) -> bytes:
    """One uncompressed WARC record: a revisit if it refers to another page. That keeps the digest and
    length of the payload it omits."""
    kind = "response" if refers_to is None else "revisit"

    def name(page: int) -> str:
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page}')}>"

    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if kind == "revisit" else http + payload
    digest = base64.b32encode(bytes.fromhex(sha1)).decode()
    headers = {
        "WARC-Type": kind,
        "WARC-Record-ID": name(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": url.replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}",
        "X-Page-ID": str(page_id),
    }
    if kind == "revisit":
        headers |= {"WARC-Profile": PROFILE, "WARC-Refers-To": name(refers_to), "X-Refers-To-Page-ID": str(refers_to)}
    headers |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def _file_system(location: str):
    from pyarrow.fs import FileSystem

    return FileSystem.from_uri(location if "://" in location or location.startswith("file:") else f"file://{location}")


def write_warc(
    pages: DataFrame, location: str, file_bytes: int = FILE_BYTES, shard_bytes: int = SHARD_BYTES, date: str = DATE
) -> DataFrame:
    """Writes ``pages`` (page_id, url, html) under ``location``, a new folder on shared storage, and
    returns the manifest: path, shard, records and bytes of every file.

    Null pages and urls count as empty; pages without an id are left out, as nothing could refer to
    them. Repeated ids give repeated records. Other columns are ignored.
    """
    spark = pages.sparkSession
    plain = pages.where(F.col("page_id").isNotNull()).select(
        F.col("page_id").cast("long").alias("page_id"),
        F.coalesce("url", F.lit("")).alias("url"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    )
    plain = plain.withColumn("payload_digest", F.sha1("payload"))
    lowest, highest, size = plain.agg(F.min("page_id"), F.max("page_id"), F.sum(F.octet_length("payload"))).first()
    shards = max(1, -(-(size or 0) // shard_bytes))
    width = ((highest or 0) - (lowest or 0)) // shards + 1
    shard = F.floor((F.col("page_id") - F.lit(lowest or 0)) / F.lit(width)).cast("long")
    tasks = max(shards, int(spark.conf.get("spark.sql.shuffle.partitions")))
    # Finer ranges than shards, so that every task has work; a file never spans two of them.
    part = F.floor((F.col("page_id") - F.lit(lowest or 0)) / F.lit(max(1, -(-width * shards // tasks)))).cast("long")
    # What a page refers to travels as a row of its own, sorted before the page: payloads move once.
    ordered = (
        plain.withColumn("refers_to", F.lit(None).cast("long"))
        .unionByName(find_revisits(plain), allowMissingColumns=True)
        .withColumn("shard", shard)
        .withColumn("part", part)
        .repartitionByRange(tasks, "shard", "part")
        .sortWithinPartitions("shard", "part", "page_id", F.isnotnull("payload"), "url", "payload_digest")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _file_system(location)
        fs.create_dir(root, recursive=True)
        at, number, out, held = None, 0, None, [0, 0]
        page, refers = None, {}

        def close() -> pa.RecordBatch:
            out.close()
            final = f"{root}/shard-{at[0]:06d}-{at[1]:06d}-{number:04d}.warc.gz"
            fs.move(temporary, final)
            row = {"path": [final], "shard": [at[0]], "records": [held[0]], "bytes": [held[1]]}
            return pa.RecordBatch.from_pydict(row, pa.schema([("path", pa.string()), *[(c, pa.int64()) for c in ("shard", "records", "bytes")]]))

        for batch in batches:
            for low in range(0, batch.num_rows, 100):
                for r in batch.slice(low, 100).to_pylist():
                    if r["page_id"] != page:
                        page, refers = r["page_id"], {}
                    if r["payload"] is None:
                        refers[r["payload_digest"]] = r["refers_to"]
                        continue
                    here = (r["shard"], r["part"])
                    if out is not None and (here != at or held[1] >= file_bytes):
                        yield close()
                        number = number + 1 if here == at else 0
                        out = None
                    if out is None:
                        at, held = here, [0, 0]
                        temporary = f"{root}/.{uuid.uuid4().hex}.tmp"
                        out = fs.open_output_stream(temporary, compression=None)
                    record = _record(page, r["url"], refers.get(r["payload_digest"]), r["payload_digest"], r["payload"], date)
                    member = gzip.compress(record, 6, mtime=0)
                    out.write(member)
                    held[0] += 1
                    held[1] += len(member)
        if out is not None:
            yield close()

    ordered.mapInArrow(write, FILES).write.parquet(f"{location}/manifest")
    return spark.read.schema(FILES).parquet(f"{location}/manifest")


def _members(stream) -> Iterator[bytes]:
    """The records of a gzip file with one member each, read in pieces."""
    packed, unpack, parts = b"", zlib.decompressobj(31), []
    while packed or (packed := stream.read(1 << 20)):
        parts.append(unpack.decompress(packed))
        packed = unpack.unused_data
        if unpack.eof:
            yield b"".join(parts)
            unpack, parts = zlib.decompressobj(31), []
    if any(parts):
        raise ValueError("the archive ends inside a record")


def _parsed(record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(headers["Content-Length"])]
    made = base64.b32encode(hashlib.sha1(block).digest()).decode()
    if headers["WARC-Block-Digest"] != f"sha1:{made}":
        raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    refers = headers.get("X-Refers-To-Page-ID")
    kind = headers["WARC-Type"]
    return (
        int(headers["X-Page-ID"]), headers["WARC-Target-URI"], kind, int(refers) if refers else None, digest, size,
        None if kind == "revisit" else payload,
    )


def read_warc(spark: SparkSession, location: str, payload: bool = True) -> DataFrame:
    """All records of an archive that :func:`write_warc` committed: page_id, url, record_type,
    refers_to, payload_digest, payload_bytes and (unless ``payload`` is false) the payload, null for
    revisits. Every block is checked against its digest. Files are read as streams, by the tasks."""
    manifest = spark.read.schema(FILES).parquet(f"{location}/manifest").select("path")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
    names = [c.split()[0] for c in RECORDS.split(", ")]
    wanted = len(names) - (not payload)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, _ = _file_system(location)

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            columns = [pa.array(c, t) for c, t in zip(list(zip(*rows))[:wanted], types)]
            return pa.RecordBatch.from_arrays(columns, names=names[:wanted])

        for paths in batches:
            for path in paths.column(0).to_pylist():
                rows, size = [], 0
                with fs.open_input_stream(path, compression=None) as stream:
                    for record in _members(stream):
                        rows.append(_parsed(record))
                        size += len(record)
                        if size > 8 << 20:
                            yield batch(rows)
                            rows, size = [], 0
                if rows:
                    yield batch(rows)

    return manifest.repartition(tasks, "path").mapInArrow(read, ", ".join(RECORDS.split(", ")[:wanted]))
