import base64
import gzip
import hashlib
import random
from datetime import datetime, timedelta, timezone

import pytest

from churnlens.llm.warc import members, page_index, page_records, read_archive, write_archive
from churnlens.session import scratch_path
from tests.llm.made_texts import odd_texts


@pytest.mark.parametrize("least", [0, 30])
def test_pages_are_found_again(spark, least):
    html = [*odd_texts(), "WARC/1.1\r\n\r\nWARC-Type: x\r\n\r\n", "same", "same", "same"]
    rows = [(i, f"http://made.example/{i}\r\nx: y" if i % 3 else None, h) for i, h in enumerate(html)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = scratch_path(spark, "test-archive")
    write_archive(page_records(table, least), folder, file_mb=0.001)
    found = {r["page_id"]: r for r in page_index(spark, folder).collect()}
    assert len(found) == len(rows)
    for i, _, h in rows:
        payload = (h or "").encode()
        last = max(j for j, _, x in rows if (x or "") == (h or ""))
        revisit = last != i and len(payload) >= least
        assert tuple(found[i]) == (i, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                                   "revisit" if revisit else "response", last if revisit else None)


def test_headers_hold_the_required_fields(spark):
    table = spark.createDataFrame([(1, "http://made.example/", "same"), (2, None, "same")], "page_id long, url string, html string")
    for row in page_records(table).collect():
        first, *lines = row["header"].removesuffix("\r\n\r\n").split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert first == "WARC/1.1" and {"WARC-Record-ID", "WARC-Type", "WARC-Date", "Content-Length"} <= set(fields)
        assert abs(datetime.now(timezone.utc) - datetime.fromisoformat(fields["WARC-Date"])) < timedelta(minutes=5)
        assert ("WARC-Profile" in fields) == (fields["WARC-Type"] == "revisit")


def test_records_come_back_byte_by_byte(spark):
    rows = [("WARC/1.0\r\nA: 1\r\n\r\n", b"\x00\xff\r\n\r\n"), ("odd header", b""), ("odd header", None), ("é", b"\x00\xff\r\n\r\n"), ("e", b"WARC/1.1")]
    folder = scratch_path(spark, "test-archive")
    write_archive(spark.createDataFrame(rows, "header string, payload binary"), folder)
    found = sorted((r["header"], bytes(r["payload"])) for r in read_archive(spark, folder).collect())
    assert found == sorted((h, p or b"") for h, p in rows)


def test_files_are_bounded_and_hold_a_member_for_each_record(spark):
    made = random.Random(4)
    payloads = [made.randbytes(3_000_000) for _ in range(4)] + [made.randbytes(100) for _ in range(50)]
    folder = scratch_path(spark, "test-archive")
    table = spark.createDataFrame([(str(i), p) for i, p in enumerate(payloads)], "header string, payload binary")
    write_archive(table, folder, file_mb=1)
    files = [bytes(r["content"]) for r in spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(f"{folder}/payloads").collect()]
    assert len(files) >= 4 and max(map(len, files)) < 4_100_000
    held = [m for content in files for m in members(content)]
    assert sum(m.startswith(b"WARC/1.1\r\n") and m.endswith(b"\r\n\r\n") for m in held) == 54 and held.count(b"") == len(files)
    assert sum(gzip.decompress(content).count(b"WARC-Type: resource") for content in files) == 54
    assert {int(r["header"]): bytes(r["payload"]) for r in read_archive(spark, folder).collect()} == dict(enumerate(payloads))


def test_a_changed_payload_is_an_error(spark):
    folder = scratch_path(spark, "test-archive")
    bad = "WARC/1.1\r\nWARC-Block-Digest: sha256:00\r\nContent-Length: 3\r\n\r\nabc"  # deliberately wrong digest
    spark.createDataFrame([(bad,)], "value string").write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(f"{folder}/payloads")
    spark.createDataFrame([("h", "00")], "header string, digest string").write.parquet(f"{folder}/headers")
    with pytest.raises(Exception, match="other bytes"):
        read_archive(spark, folder).collect()


def test_no_pages(spark):
    folder = scratch_path(spark, "test-archive")
    write_archive(page_records(spark.createDataFrame([], "page_id long, url string, html string")), folder)
    assert page_index(spark, folder).collect() == []
