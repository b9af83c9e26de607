"""All records and all corruption in these tests are synthetic."""

import base64
import gzip
import hashlib
import tracemalloc
from io import BytesIO
from itertools import accumulate, pairwise
from pathlib import Path
from random import Random

import pytest

from silthouse.llm import queries, queries_sql
from silthouse.llm.warc import recover_archives, scan_archives, write_archives
from silthouse.llm.warc_records import (
    CorruptRecordError,
    format_record,
    gzip_member,
    recover_records,
)
from tests.llm.corpus import generate_text, with_clashing_columns
from tests.support import assert_matches_sql, assert_rows, day, create_df

PAGES_SCHEMA = "page_id LONG, url STRING, html STRING"
PAYLOADS = [generate_text(number, 60 * number**3).encode() for number in range(6)]
HEADER_FIELDS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x>",
    "WARC-Date": "2025-01-01T00:00:00Z",
}
UNCOMPRESSED_RECORDS = [format_record(HEADER_FIELDS, payload) for payload in PAYLOADS]
GZIPPED_RECORDS = [gzip_member(record) for record in UNCOMPRESSED_RECORDS]


def parse_payloads_and_gaps(data, **limits):
    """Return record payloads and gap byte ranges, asserting that entries cover the file contiguously."""
    entries = list(recover_records(BytesIO(data), **limits))
    assert [0, *(end for _, end, _ in entries)] == [
        *(start for start, _, _ in entries),
        len(data),
    ]
    return [
        (start, end) if isinstance(entry, CorruptRecordError) else entry.payload
        for start, end, entry in entries
    ]


@pytest.mark.parametrize(
    "records", [UNCOMPRESSED_RECORDS, GZIPPED_RECORDS], ids=["plain", "gzip"]
)
@pytest.mark.parametrize(
    "spoil",
    [
        lambda record: record[:-30] + bytes([record[-30] ^ 1]) + record[-29:],
        lambda record: record[: len(record) // 2],
        lambda record: record[:25],
        lambda record: record[1:],
        lambda record: b"\x1f\x8b\x08WARC/1.0\r\n" * 2000,
    ],
    ids=["flipped bit", "cut block", "cut head", "lost start", "false starts"],
)
def test_recovery_skips_only_corrupt_record(records, spoil):
    for corrupt_index in (1, 3, 5):
        parts = [
            spoil(record) if index == corrupt_index else record
            for index, record in enumerate(records)
        ]
        gap = list(pairwise(accumulate(map(len, parts), initial=0)))[corrupt_index]
        assert parse_payloads_and_gaps(b"".join(parts)) == [
            *PAYLOADS[:corrupt_index],
            gap,
            *PAYLOADS[corrupt_index + 1 :],
        ]


def test_random_corruption_never_yields_wrong_payload_or_drops_valid_record():
    rng = Random(1)
    records = UNCOMPRESSED_RECORDS[:4] + GZIPPED_RECORDS[:4]
    byte_ranges = list(pairwise(accumulate(map(len, records), initial=0)))
    for _ in range(200):
        data = bytearray(b"".join(records))
        offset = rng.randrange(len(data) - 20)
        data[offset : offset + 20] = rng.randbytes(20)
        recovered = [
            entry
            for entry in parse_payloads_and_gaps(bytes(data))
            if isinstance(entry, bytes)
        ]
        assert set(recovered) <= set(PAYLOADS)
        assert len(recovered) >= sum(
            end <= offset or start >= offset + 20 for start, end in byte_ranges
        )


def test_nested_records_are_not_parsed_and_oversized_record_is_reported_as_gap():
    assert parse_payloads_and_gaps(
        format_record(HEADER_FIELDS, UNCOMPRESSED_RECORDS[1] + GZIPPED_RECORDS[2])
    ) == [UNCOMPRESSED_RECORDS[1] + GZIPPED_RECORDS[2]]
    gzip_bomb = gzip_member(format_record(HEADER_FIELDS, bytes(10**6)))
    assert parse_payloads_and_gaps(
        gzip_bomb + GZIPPED_RECORDS[1], max_record_bytes=10**4
    ) == [(0, len(gzip_bomb)), PAYLOADS[1]]
    assert parse_payloads_and_gaps(b"") == []


def test_whole_file_gzip_skips_only_corrupt_record():
    corrupt_record = (
        UNCOMPRESSED_RECORDS[2][:-30] + b"?" + UNCOMPRESSED_RECORDS[2][-29:]
    )
    data = gzip_member(
        UNCOMPRESSED_RECORDS[1] + corrupt_record + UNCOMPRESSED_RECORDS[3]
    )
    starts, ends, (before, error, after) = zip(
        *recover_records(BytesIO(data)), strict=True
    )
    assert (set(starts), set(ends)) == ({0}, {len(data)})
    assert (before.payload, after.payload) == (PAYLOADS[1], PAYLOADS[3])
    assert (
        f"bytes {len(UNCOMPRESSED_RECORDS[1])} to {len(UNCOMPRESSED_RECORDS[1] + corrupt_record)} "
        in str(error)
    )


def test_whole_file_gzip_larger_than_record_limit_is_read_in_bounded_memory():
    record = format_record(HEADER_FIELDS, PAYLOADS[5])
    oversized_record = format_record(HEADER_FIELDS, PAYLOADS[5] * 3)
    file = BytesIO(gzip_member(oversized_record + record * 200))
    max_record_bytes = 2 * len(record)
    tracemalloc.start()
    try:
        entries = recover_records(file, max_record_bytes)
        is_valid = [
            getattr(entry, "payload", None) == PAYLOADS[5] for _, _, entry in entries
        ]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert is_valid == [False, *[True] * 200]
    assert peak_bytes < 20 * len(record)


def test_corrupt_file_yields_same_records_after_compression():
    def recover_payloads(data):
        return [
            getattr(entry, "payload", None)
            for _, _, entry in recover_records(BytesIO(data))
        ]

    rng = Random(4)
    for _ in range(100):
        data = bytearray(b"".join(UNCOMPRESSED_RECORDS * 2))
        for offset in rng.sample(range(len(data)), 3):
            data[offset : offset + rng.randrange(3000)] = rng.randbytes(
                rng.randrange(30)
            )
        assert recover_payloads(gzip_member(data)) == recover_payloads(data)


def test_truncated_gzip_member_yields_only_digest_verified_records():
    record_without_digest = UNCOMPRESSED_RECORDS[2].replace(
        b"WARC-Block-Digest", b"Comment"
    )
    truncated = gzip_member(
        UNCOMPRESSED_RECORDS[1]
        + record_without_digest
        + UNCOMPRESSED_RECORDS[3]
        + UNCOMPRESSED_RECORDS[5]
    )[:-500]
    *records, gap, last = recover_records(BytesIO(truncated + GZIPPED_RECORDS[4]))
    assert [record.payload for _, _, record in [*records, last]] == [
        PAYLOADS[n] for n in (1, 3, 4)
    ]
    assert gap[:2] == (0, len(truncated)) and isinstance(gap[2], CorruptRecordError)


def test_parses_warc_1_0_and_verifies_payload_digest():
    digest = base64.b32encode(hashlib.sha1(b"body").digest())
    record = (
        b"WARC/1.0\r\nwarc-type: response\r\nWARC-Record-ID: <urn:x>\r\nWARC-Date: 2020\r\n"
        b"Content-Type: application/http;\r\n msgtype=response\r\nWARC-Payload-Digest: sha1:%b\r\n"
        b"Content-Length: 23\r\n\r\nHTTP/1.1 200 OK\r\n\r\nbody\r\n\r\n" % digest
    )
    assert parse_payloads_and_gaps(record) == [b"body"]
    assert parse_payloads_and_gaps(record.replace(b"body", b"bode")) == [
        (0, len(record))
    ]


@pytest.mark.parametrize("schemes", [("file",), ()], ids=["streamed", "handed over"])
def test_edge_case_pages_round_trip(spark, folder, schemes):
    duplicate_html = "é" * 50
    long_html = generate_text(1, 200_000)
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "http://a/\r\nX: é", "x" * 99),
        (4, "u", "x" * 99),
    ]
    rows += [(page_id, "u", duplicate_html) for page_id in (5, 5, 6, 6, None)] + [
        (7, "u", long_html)
    ]
    path = (folder / "web archive").path
    write_archives(
        with_clashing_columns(create_df(spark, PAGES_SCHEMA, *rows)), path, day(1)
    )

    select_exprs = [
        "int(fields['page-id'])",
        "int(fields['refers-to-page-id'])",
        "string(payload)",
    ]
    assert_rows(
        scan_archives(spark, path, streamed_schemes=schemes).selectExpr(*select_exprs),
        *[
            (6, 5, "") if page_id == 6 else (page_id, None, html or "")
            for page_id, _, html in rows
        ],
    )
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in Path(path).glob("*.warc.gz")
    )
    assert content.count(b"WARC/1.1\r\n") == len(rows)
    assert b"WARC-Target-URI: http://a/%0D%0AX:%20%C3%A9\r\n" in content


def test_gaps_are_quarantined_with_path_and_offsets(spark, folder):
    Path(folder.path, "a.warc.gz").write_bytes(
        GZIPPED_RECORDS[1] + GZIPPED_RECORDS[2][:-9] + GZIPPED_RECORDS[3]
    )
    Path(folder.path, "b.warc").write_bytes(b"junk" + UNCOMPRESSED_RECORDS[4])
    records_df, gaps_df = recover_archives(spark, folder.path, (folder / "out").path)
    assert_rows(
        records_df.select("payload"), *[(PAYLOADS[index],) for index in (1, 3, 4)]
    )
    assert_rows(
        gaps_df.selectExpr(
            "substring_index(path, '/', -1)", "offset", "length", "damage"
        ),
        (
            "a.warc.gz",
            len(GZIPPED_RECORDS[1]),
            len(GZIPPED_RECORDS[2]) - 9,
            "corrupt gzip member",
        ),
        ("b.warc", 0, 4, "no version line"),
    )


def test_empty_input_writes_no_records(spark, folder):
    write_archives(create_df(spark, PAGES_SCHEMA), (folder / "empty").path, day(1))
    assert scan_archives(spark, (folder / "empty").path).isEmpty()


def test_archived_pages_matches_sql(spark, corpus_data, folder):
    duplicate_pages = [
        (page_id, "u", ["x" * 100, "y" * 99, None][page_id % 3]) for page_id in range(9)
    ]
    create_df(spark, PAGES_SCHEMA, *duplicate_pages).toPandas().to_parquet(
        f"{folder.path}/pages.parquet"
    )
    data_dirs = [corpus_data, folder.path]
    assert_matches_sql(
        spark, queries.archived_pages, queries_sql.ARCHIVED_PAGES, data_dirs
    )
