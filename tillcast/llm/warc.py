"""WARC archives: a deterministic sharded writer and a reader that verifies what it reads."""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tillcast.session import checkpoint_dir

REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = re.compile(r"<urn:page:(.*):(\d+)>", re.S)
#: Bytes of payload after which the reader hands on what it has.
BATCH_BYTES = 8 << 20
#: Compressed bytes unpacked at a time.
READ_BYTES = 1 << 15
RECORDS = "page_id string, record_type string, url string, payload_bytes long, payload_digest string, refers_to string, payload binary"


def base32(sha1_hex: str) -> str:
    return base64.b32encode(bytes.fromhex(sha1_hex)).decode()


def member(headers: list[tuple[str, str]], block: bytes, level: int) -> bytes:
    """A record as a gzip member whose last byte is zero.

    That byte is the highest one of the record's size, so only records of 16 MiB or more
    need the empty member that is added then.
    """
    headers = [*headers, ("WARC-Block-Digest", "sha1:" + base32(hashlib.sha1(block).hexdigest())), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers) + "\r\n"
    out = b""
    for content in (head.encode() + block + b"\r\n\r\n", b""):
        packer = zlib.compressobj(level, zlib.DEFLATED, 31)
        out += packer.compress(content) + packer.flush()
        if out[-1] == 0:
            break
    return out


def one_line(text: str | None) -> str:
    """A header's value: line ends and per cent signs are escaped."""
    return re.sub(r"[%\r\n]", lambda m: f"%{ord(m[0]):02X}", text or "")


def write_archive(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url", body_column: str = "html",
                  date: str = "2020-01-01T00:00:00Z", least_revisit_bytes: int = 0, shard_bytes: int = 32 << 20,
                  file_bytes: int = 8 << 20, level: int = 3) -> None:
    """Write one record per row into gzipped WARC files in ``folder``, ordered by identifier.

    Identifiers are whole numbers. They are cut into equal ranges of about ``shard_bytes`` of
    payload each; a range is written in order and goes on in a new file after ``file_bytes``
    of compressed data. The files therefore depend on the rows alone, not on the cluster or
    on retried tasks. Of equal payloads of at least ``least_revisit_bytes``, the one with the
    smallest identifier is a response and the others are revisits that refer to it.

    Files appear under temporary names, then get their final ones; ``manifest.json``, written
    last, lists them with their sizes. A folder without it holds no archive. Null bodies and
    URLs count as empty; rows without identifier come first; rows that share an identifier
    are told apart by a number. Other columns of ``pages`` are not read.
    """
    spark = pages.sparkSession
    body = F.coalesce(F.col(body_column), F.lit(""))
    rows = pages.select(F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(url_column), F.lit("")).alias("url"), body.alias("body"))
    sums = rows.select("id", F.sha1("body").alias("sha1"), F.octet_length("body").cast("long").alias("size")).checkpoint()
    low, high, total = sums.agg(F.min("id"), F.max("id"), F.sum("size")).first()
    width = max(1, ((high or 0) - (low or 0) + 1) * shard_bytes // max(shard_bytes, total or 0))
    shard = F.coalesce(F.floor((F.col("id") - F.lit(low or 0)) / width), F.lit(0)).cast("long")
    repeated = (
        sums.where(F.col("size") >= least_revisit_bytes).groupBy("sha1", "size")
        .agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    # The revisits travel as rows of their own through the shuffle that sorts the pages, so the payloads are moved once.
    notes = sums.join(repeated, ["sha1", "size"]).select("id", "sha1", "first").distinct()
    page = rows.select("id", F.lit(1).alias("kind"), F.sha1("body").alias("sha1"), F.lit(None).cast("long").alias("first"), "url", "body")
    note = notes.select("id", F.lit(0).alias("kind"), "sha1", "first", F.lit("").alias("url"), F.lit("").alias("body"))
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    ordered = page.union(note).withColumn("shard", shard).repartitionByRange(parts, "shard").sortWithinPartitions("shard", "id", "sha1", "kind", "url")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_at, number, part, size, name = None, 0, 0, 0, ""
        last, noted, same_id = None, None, 0
        for batch in batches:
            out: list[tuple[str, int, bytes]] = []
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                key, kind, sha1, first, url, text, at = row
                if not kind:
                    noted = (key, sha1, first)
                    continue
                if at != shard_at or size >= file_bytes:
                    part, number, size = (part + 1 if at == shard_at else 0), 0, 0
                    shard_at, name = at, f"pages-{at:08d}-{part:05d}.warc.gz"
                    info = member([("WARC-Type", "warcinfo"), ("WARC-Date", date), ("WARC-Record-ID", f"<urn:file:{name}>"),
                                   ("WARC-Filename", name), ("Content-Type", "application/warc-fields")], b"format: WARC File Format 1.1\r\n", level)
                    out.append((name, 0, info[:-1]))
                same_id = same_id + 1 if last and last[0] == key else 0
                twin, last = last == (key, sha1), (key, sha1)
                payload, id_text = text.encode(), "" if key is None else str(key)
                http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
                headers = [("WARC-Record-ID", f"<urn:page:{id_text}:{same_id}>"), ("WARC-Date", date), ("WARC-Target-URI", one_line(url)),
                           ("WARC-Payload-Digest", "sha1:" + base32(sha1)), ("Content-Type", "application/http; msgtype=response")]
                if noted and noted[:2] == (key, sha1) and (twin or noted[2] != key):
                    origin = "" if noted[2] is None else noted[2]
                    record = member([("WARC-Type", "revisit"), *headers, ("WARC-Profile", REVISIT), ("WARC-Refers-To", f"<urn:page:{origin}:0>")], http, level)
                else:
                    record = member([("WARC-Type", "response"), *headers], http + payload, level)
                number, size = number + 1, size + len(record)
                out.append((name, number, record[:-1]))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["file", "number", "record"])

    staged = f"{folder}/_writing-{uuid.uuid4().hex}"
    (
        ordered.mapInArrow(records, "file string, number long, record binary").sortWithinPartitions("file", "number")
        .select("file", F.col("record").cast("string").alias("value"))
        .write.partitionBy("file").option("lineSep", "\0").text(staged)  # puts back each record's last byte
    )
    publish(spark, staged, folder)


def publish(spark: SparkSession, staged: str, folder: str) -> None:
    """Give the files of ``staged`` their final names in ``folder`` and list them in a manifest."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path
    files = path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    listed = []
    for part in files.globStatus(path(f"{staged}/file=*/part-*")):
        name = part.getPath().getParent().getName().removeprefix("file=")
        if not files.rename(part.getPath(), path(f"{folder}/{name}")):
            raise RuntimeError(f"{folder} already holds {name}")
        listed.append({"name": name, "bytes": part.getLen()})
    out = files.create(path(f"{folder}/_manifest.tmp"), False)
    out.write(json.dumps(sorted(listed, key=lambda f: f["name"])).encode())
    out.close()
    if not files.rename(path(f"{folder}/_manifest.tmp"), path(f"{folder}/manifest.json")):
        raise RuntimeError(f"{folder} already holds an archive")
    files.delete(path(staged), True)


def parsed(content: bytes) -> Iterator[tuple]:
    """The page records of one file, as rows of ``RECORDS``; digests are computed anew and must agree."""
    view, at = memoryview(content), 0
    while at < len(view):
        unpacker, found = zlib.decompressobj(31), []
        while not unpacker.eof:
            if at >= len(view):
                raise ValueError("the archive breaks off within a record")
            found.append(unpacker.decompress(view[at:at + READ_BYTES]))
            at += READ_BYTES
        at = min(at, len(view)) - len(unpacker.unused_data)
        data = b"".join(found)
        if not data:
            continue
        head, _, rest = data.partition(b"\r\n\r\n")
        headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        if headers["WARC-Type"] == "warcinfo":
            continue
        block = rest[:int(headers["Content-Length"])]
        http, _, payload = block.partition(b"\r\n\r\n")
        digest, key = headers["WARC-Payload-Digest"].removeprefix("sha1:"), headers["WARC-Record-ID"]
        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
        refers = None
        if headers["WARC-Type"] == "revisit":
            refers = RECORD_ID.fullmatch(headers["WARC-Refers-To"])[1] or None
        elif (base32(hashlib.sha1(payload).hexdigest()), len(payload)) != (digest, size):
            raise ValueError(f"damaged record {key}")
        url = re.sub("%(25|0D|0A)", lambda m: chr(int(m[1], 16)), headers["WARC-Target-URI"])
        yield RECORD_ID.fullmatch(key)[1] or None, headers["WARC-Type"], url, size, digest, refers, payload


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All page records of an archive, one file per task at a time.

    A revisit has the size and digest of its full payload, but no payload. Stops if the
    manifest is missing or a record's digest is wrong. An archive of an empty table has no
    files and gives no rows.
    """
    listed = json.loads(spark.read.text(f"{folder}/manifest.json", wholetext=True).first()[0])
    if not listed:
        return spark.createDataFrame([], RECORDS)

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in RECORDS.split(", ")]
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for row in parsed(content.as_py()):
                    rows.append(row)
                    size += len(row[-1])
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), TYPES)], names)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), TYPES)], names)

    return spark.read.format("binaryFile").load(f"{folder}/pages-*.warc.gz").select("content").mapInArrow(records, RECORDS)


TYPES = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.binary()]


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """``pages`` written to an archive in the shared checkpoint folder and read back from it."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/archives/{uuid.uuid4().hex}"
    write_archive(spark.read.parquet(f"{tables}/pages.parquet"), folder)
    return read_archive(spark, folder).select(
        F.col("page_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to"))
