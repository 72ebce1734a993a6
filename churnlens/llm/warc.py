"""A content-addressed archive of WARC records.

Payload bytes are stored once for each SHA-256 digest, as ``resource`` records
in WARC files with a gzip member for each record. The exact header of every original record is stored in a table
of its own with the digest of its payload. Reading verifies each digest, and a
join gives the original records back.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from churnlens.llm.text import per_text
from churnlens.session import freeing_shuffles

LINE = "\r\n"
#: Ends the header of a record with its second half, and every record.
BREAK = LINE * 2
#: A gzip member without content, which ends every file.
NOTHING = gzip.compress(b"", mtime=0)
#: Compressed bytes that are read at once, and payload bytes after which read records are handed on.
STEP, TOGETHER = 1 << 16, 1 << 24


def sha1_base32(payload: Column) -> Column:
    """The bare upper-case base32 SHA-1 of a binary column; null counts as empty."""

    def make():
        return lambda payload: (base64.b32encode(hashlib.sha1(payload or b"").digest()).decode(),)

    return per_text(make, StructType([StructField("digest", StringType())]), payload)["digest"]


#: The profile of revisits that share their payload with another record.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def written_at() -> Column:
    """The time of writing in UTC, one for all records of a query."""
    return F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")


def header(fields: list[tuple[str, Column]]) -> Column:
    """A WARC header block with its closing empty line; fields with a null value are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value.cast("string")) for name, value in fields]
    return F.concat(F.concat_ws(LINE, F.lit("WARC/1.1"), *lines), F.lit(BREAK))


def header_field(block: Column, name: str) -> Column:
    """The value of a header field, or null without it."""
    found = F.regexp_extract(block, rf"(?i)\r\n{name}: ?([^\r\n]*)", 1)
    return F.when(found != "", found)


def write_archive(records: DataFrame, folder: str, file_mb: float = 32) -> None:
    """Store ``header`` (string) and ``payload`` (binary, null: empty) of every record under ``folder``.

    ``folder`` must not exist yet. Equal payloads are stored once, however
    many records share them. A file ends with the record that takes it to
    ``file_mb`` megabytes, compressed; tasks hold one file at a time.
    """
    payload = F.coalesce("payload", F.lit(b""))
    records = records.select("header", F.sha2(payload, 256).alias("digest"), payload.alias("payload"))
    spark = records.sparkSession
    with freeing_shuffles(spark):
        records.select("header", "digest").write.parquet(f"{folder}/headers")
    once = records.groupBy("digest").agg(F.first("payload").alias("payload"))
    block = header([("WARC-Type", F.lit("resource")), ("WARC-Record-ID", F.concat(F.lit("<urn:sha256:"), "digest", F.lit(">"))),
                    ("WARC-Date", written_at()),
                    ("WARC-Block-Digest", F.concat(F.lit("sha256:"), "digest")), ("Content-Length", F.octet_length("payload"))])

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = bytearray()
        for batch in batches:
            for head, body in zip(batch["head"], batch["payload"]):
                held += gzip.compress(b"".join((head.as_py(), body.as_py(), BREAK.encode())), 6, mtime=0)
                if len(held) >= file_mb * 1_000_000:
                    yield pa.RecordBatch.from_arrays([pa.array([bytes(held)])], ["content"])
                    held = bytearray()
        if held:
            yield pa.RecordBatch.from_arrays([pa.array([bytes(held)])], ["content"])

    whole = once.select(block.cast("binary").alias("head"), "payload").mapInArrow(files, "content binary")
    # the text writer puts each value's bytes into a file of its own, followed by the separator
    with freeing_shuffles(spark):
        (whole.select(F.col("content").cast("string").alias("value")).write.option("maxRecordsPerFile", 1)
         .option("encoding", "ISO-8859-1").option("lineSep", NOTHING.decode("latin-1")).text(f"{folder}/payloads"))
    name_files(spark, f"{folder}/payloads")


def name_files(spark: SparkSession, folder: str) -> None:
    """Give the files just written to ``folder`` the ending by which web archives are known."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    system = path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for file in system.listStatus(path(folder)):
        name = file.getPath().getName()
        if name.endswith(".txt"):
            system.rename(file.getPath(), path(folder, name.removesuffix(".txt") + ".warc.gz"))


def members(content: bytes) -> Iterator[bytes]:
    """What each gzip member of a file holds, one at a time."""
    view, at = memoryview(content), 0
    while at < len(view):
        reader, parts = zlib.decompressobj(wbits=31), []
        while not reader.eof:
            if at == len(view):
                raise ValueError("the archive file ends inside a record")
            step = view[at:at + STEP]
            parts.append(reader.decompress(step))
            at += len(step) - len(reader.unused_data)
        yield b"".join(parts)


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields and block of each record in uncompressed WARC content."""
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        lines = content[at:end].decode().split(LINE)
        fields = dict(line.split(": ", 1) for line in lines[1:])
        at = end + 4 + int(fields["Content-Length"])
        yield fields, content[end + 4:at]
        at += 4


def read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """``digest`` and ``payload`` of everything stored in an archive; a payload that fails its digest is an error."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in batches:
            for content in batch["content"]:
                for fields, block in (record for member in members(content.as_py()) for record in warc_records(member)):
                    digest = fields["WARC-Block-Digest"].removeprefix("sha256:")
                    if hashlib.sha256(block).hexdigest() != digest:
                        raise ValueError(f"the payload stored as {digest} has other bytes")
                    found.append((digest, block))
                    size += len(block)
                    if size >= TOGETHER:
                        yield rows(found)
                        found, size = [], 0
        yield rows(found)

    def rows(found: list[tuple[str, bytes]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([d for d, _ in found], pa.string()), pa.array([b for _, b in found], pa.binary())], ["digest", "payload"])

    files = spark.read.format("binaryFile").load(f"{folder}/payloads").select("content")
    return files.mapInArrow(read, "digest string, payload binary")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The original records: each exact ``header`` with its ``payload``."""
    headers = spark.read.parquet(f"{folder}/headers")
    return headers.join(read_payloads(spark, folder), "digest").select("header", "payload")


def page_records(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """A WARC record (``header``, ``payload``) for each row of ``pages``, with the html in UTF-8 as payload.

    Of records with equal payloads of at least ``least_bytes`` bytes, the one
    with the largest ``page_id`` is the response and the others revisit it;
    smaller ones are all responses. A null html is an empty payload. Line ends
    in a url are percent-encoded, which keeps them inside their header field.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"),
                        F.octet_length(payload).alias("size"), sha1_base32(payload).alias("sha1"))
    last = rows.groupBy("digest").agg(F.max("page_id").alias("last_id"))
    size = F.col("size")
    revisits = (size >= least_bytes) & (F.col("page_id") < F.col("last_id"))
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))

    def record_id(of):
        return F.concat(F.lit("<urn:page:"), of.cast("string"), F.lit(">"))

    block = header([
        ("WARC-Type", F.when(revisits, "revisit").otherwise("response")), ("WARC-Record-ID", record_id(F.col("page_id"))),
        ("WARC-Date", written_at()), ("WARC-Profile", F.when(revisits, SAME_PAYLOAD)),
        ("WARC-Target-URI", url), ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")),
        ("WARC-Refers-To", F.when(revisits, record_id(F.col("last_id")))), ("Content-Length", size)])
    # a left join, so that payloads stay where they are when only headers or only payloads are wanted
    return rows.join(last, "digest", "left").select(block.alias("header"), "payload")


def page_index(spark: SparkSession, folder: str) -> DataFrame:
    """What an archive of ``page_records`` holds for each page, from its headers and stored payloads."""
    payloads = read_payloads(spark, folder).select(
        "digest", F.octet_length("payload").cast("long").alias("payload_bytes"), sha1_base32(F.col("payload")).alias("payload_digest"))
    found = spark.read.parquet(f"{folder}/headers").join(payloads, "digest")

    def page_id(name):
        return F.regexp_extract(header_field(F.col("header"), name), r"<urn:page:(-?\d+)>", 1).try_cast("long")

    return found.select(
        page_id("WARC-Record-ID").alias("page_id"), "payload_bytes", "payload_digest",
        header_field(F.col("header"), "WARC-Type").alias("record_type"), page_id("WARC-Refers-To").alias("refers_to"))
