import base64
import gzip
import hashlib
import io
import random
import tracemalloc
from collections import Counter

import pytest

from barhouse.llm.warc import list_archives, read_payload_chunks, read_warc, write_warc
from barhouse.llm.warc_records import encode_record, read_records
from tests.llm.corpus import EDGE_CASE_PAGES, count_rows_by, table
from tests.support import make_df


def digest(payload):
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_write_read_round_trip_preserves_all_pages(spark, tmp_path):
    output_dir = str(tmp_path / "with space%20")
    archives_df = write_warc(table("pages", EDGE_CASE_PAGES), output_dir)
    records = read_warc(list_archives(spark, output_dir)).collect()
    assert sum(row.records for row in archives_df.collect()) == len(EDGE_CASE_PAGES)

    payloads = {row.record_id: row.payload for row in records}
    assert len(payloads) == len(EDGE_CASE_PAGES)
    actual = Counter(
        (
            r.page_id,
            payloads[r.refers_to_record or r.record_id],
            r.payload_bytes,
            r.payload_digest,
        )
        for r in records
    )
    pages = [(page_id, (html or "").encode()) for page_id, _, html in EDGE_CASE_PAGES]
    assert actual == Counter(
        (page_id, html, len(html), digest(html)) for page_id, html in pages
    )

    revisits = Counter(
        (r.page_id, r.refers_to) for r in records if r.record_type == "revisit"
    )
    assert revisits == Counter([(1, 2), (3, 3), (4, 5), (None, 5)])
    assert {row.problem for row in records} == {None}
    assert {"http://EXAMPLE.com/de/?a%20b%0D%0AX:%20y", "about:blank"} < {
        r.url for r in records
    }

    with pytest.raises(FileExistsError):
        write_warc(table("pages", EDGE_CASE_PAGES), output_dir)


def test_small_payloads_are_not_deduplicated_and_offsets_point_to_gzip_members(
    tmp_path,
):
    pages = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abé"), (4, "u", "abé")]
    records_df = read_warc(
        write_warc(table("pages", pages), str(tmp_path), revisit_min_bytes=4)
    )
    assert set(
        count_rows_by(records_df.filter("record_type = 'revisit'"), "page_id")
    ) == {(3,)}
    for row in records_df.collect():
        content = (tmp_path / row.archive.rpartition("/")[2]).read_bytes()
        first_header = gzip.decompress(content[row.offset :]).partition(b"\r\n\r\n")[0]
        assert first_header.startswith(b"WARC/1.1\r\n")
        assert b"\r\nPage-ID: %d\r\n" % row.page_id in first_header


def test_null_paths_and_empty_archives_yield_no_records(tmp_path):
    (tmp_path / "empty.warc.gz").touch()
    paths_df = make_df([(None,), (str(tmp_path / "empty.warc.gz"),)], "archive string")
    assert read_warc(paths_df).isEmpty()


def resource(payload, **headers):
    return encode_record({"WARC-Payload-Digest": digest(payload), **headers}, payload)


def read(content, max_payload_bytes=2**24):
    records = read_records(io.BytesIO(content), max_payload_bytes)
    return [record.problem or record.payload for record in records]


def make_corrupt_record(old, new):
    return gzip.compress(gzip.decompress(resource(b"middle")).replace(old, new))


# Deliberately corrupted gzip members, keyed by a substring of the expected error message.
CORRUPT_RECORDS = {
    "warc-block-digest does not match": make_corrupt_record(b"middle", b"muddle"),
    "warc-payload-digest does not match": resource(
        b"x", **{"WARC-Payload-Digest": digest(b"y")}
    ),
    "does not frame the block": make_corrupt_record(b"Length: 6", b"Length: 5"),
    "no WARC header": make_corrupt_record(b"WARC/1.1", b"HTTP/1.1"),
    "incorrect data check": resource(b"middle")[:-8] + bytes(8),
    "incorrect header check": b"noise \x1f\x8b\x08 and more noise" * 9000,
    "no Content-Length": make_corrupt_record(b"Length: 6", b"Length: six"),
    "digest does not match": resource(
        bytes(10**6), **{"WARC-Payload-Digest": digest(b"y")}
    ),
}


@pytest.mark.parametrize("problem", CORRUPT_RECORDS)
def test_reports_corrupt_record_and_continues_reading(problem):
    first, error, last = read(
        resource(b"first") + CORRUPT_RECORDS[problem] + resource(b"last"), 1000
    )
    assert (first, last) == (b"first", b"last")
    assert problem in error


def test_truncated_archive_still_yields_complete_records():
    member = resource(b"payload")
    for length in range(1, len(member)):
        payload, error = read(member + member[:length])
        assert payload == b"payload" and "ends inside" in error


def test_reads_records_larger_than_buffer_size():
    payloads = [random.Random(0).randbytes(300_000), bytes(5_000_000), b"", b"end"]
    assert read(b"".join(map(resource, payloads))) == payloads


def test_oversized_record_is_measured_and_verified_in_bounded_memory():
    size = 2**28 + 1
    archive = io.BytesIO(resource(bytes(size), **{"Page-ID": 7}) + resource(b"last"))
    tracemalloc.start()
    oversized, last = read_records(archive, max_payload_bytes=2**20)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        oversized.headers["page-id"],
        oversized.payload_bytes,
        oversized.problem,
    ) == ("7", size, None)
    assert last.payload == b"last" and peak_bytes < 2**24


def test_reads_oversized_payload_in_chunks(tmp_path):
    html = random.Random(0).randbytes(1_500_000).hex()
    archives_df = write_warc(table("pages", [(1, "u", html)]), str(tmp_path))
    records_df = read_warc(archives_df, max_payload_bytes=1000)
    actual_df = records_df.select(
        "page_id", "payload_bytes", "payload_digest", "payload", "problem"
    )
    assert actual_df.collect() == [(1, len(html), digest(html.encode()), None, None)]
    chunks = [row.payload for row in sorted(read_payload_chunks(records_df).collect())]
    assert b"".join(chunks) == html.encode() and max(map(len, chunks)) <= 2**20


def test_rejects_unsupported_filesystem_before_accessing_archives():
    # Dummy URI used only for this test.
    base_uri = "wasbs://pages@example.invalid/archives"
    with pytest.raises(ValueError, match="wasbs"):
        write_warc(table("pages", EDGE_CASE_PAGES), base_uri)
    with pytest.raises(ValueError, match="wasbs"):
        read_warc(make_df([(f"{base_uri}/a.warc.gz",)], "archive string"))


def test_parses_folded_headers_and_hex_digests_from_other_writers():
    hex_digest = hashlib.sha256(b"hi").hexdigest().encode()
    header = (
        b"WARC/1.0\r\nwarc-block-digest:\r\n SHA-256:%b\r\nCONTENT-LENGTH: 2"
        % hex_digest
    )
    assert read(gzip.compress(header + b"\r\n\r\nhi\r\n\r\n")) == [b"hi"]
