"""Tests for WARC reading and writing. All archives are synthetic, and most are deliberately corrupted."""

from __future__ import annotations

import base64
import gzip
import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from quadmill.llm.warc import parse_page_id, read_archives, read_records, write_archives
from quadmill.llm.warc_records import format_record, gzip_member, recover_records
from tests.llm.support import EDGE_CASE_TEXTS, prose
from tests.support import sort_rows, rows, table

BLOCKS = [prose(n, 30).encode() for n in range(5)]
RECORDS = [
    format_record(
        {
            "WARC-Type": "resource",
            "WARC-Record-ID": f"<urn:x:{n}>",
            "WARC-Date": "2024-01-01T00:00:00Z",
        },
        block,
    )
    for n, block in enumerate(BLOCKS)
]
GZIP_MEMBERS = [gzip_member(record, 6) for record in RECORDS]


def pages(spark, data):
    return table(
        spark,
        [(*row, "extra") for row in data],
        "page_id bigint, url string, html string, original string",
    )


def digest(text: str | None) -> str:
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def test_pages_round_trip_and_payloads_are_deduplicated(either_session, tmp_path):
    bodies = [*EDGE_CASE_TEXTS, "one", RECORDS[0].decode(), "é" * 9_000_000]
    data = [
        (n, "http://a.example/ b\r\nWARC-Type: x" if n else None, body)
        for n, body in enumerate(bodies)
    ]
    data += [data[3], (None, "u", "one")]
    archive_dir = tmp_path / "archives"
    write_archives(pages(either_session, data), str(archive_dir), records_per_file=3)

    original_ids = {1: 0, 7: 3}
    expected = [
        (
            page_id,
            None,
            original_ids.get(page_id),
            len((body or "").encode()),
            digest(body),
            page_id not in original_ids,
        )
        for page_id, _, body in data
    ]
    records_df = read_archives(either_session, str(archive_dir))
    is_full_response = (
        records_df.record_type == "response"
    ) & records_df.payload.isNotNull()
    columns = (
        parse_page_id("record_id"),
        "problem",
        parse_page_id("refers_to"),
        "payload_bytes",
        "payload_digest",
        is_full_response,
    )
    assert rows(records_df.select(*columns)) == sort_rows(expected)
    assert {url for url, in rows(records_df, "url")} == {
        "about:blank",
        "u",
        "http://a.example/%20b%0D%0AWARC-Type:%20x",
    }

    decompressed = [
        gzip.decompress(path.read_bytes()) for path in archive_dir.glob("*.warc.gz")
    ]
    assert len(decompressed) >= 4 and all(
        content.startswith(b"WARC/1.1\r\n") for content in decompressed if content
    )


def test_small_payloads_are_not_written_as_revisit_records(spark, tmp_path):
    write_archives(
        pages(spark, [(1, "u", "a"), (2, "u", "a"), (4, "u", "bb"), (3, "u", "bb")]),
        f"{tmp_path}/a",
        2,
    )
    records_df = read_archives(spark, f"{tmp_path}/a").select(
        parse_page_id("record_id"), parse_page_id("refers_to")
    )
    assert rows(records_df) == [(1, None), (2, None), (3, None), (4, 3)]


def test_empty_input_produces_no_records(spark, tmp_path):
    write_archives(pages(spark, []), f"{tmp_path}/a")
    assert read_archives(spark, f"{tmp_path}/a").count() == 0


def test_each_corruption_type_is_reported_with_raw_bytes(spark, tmp_path):
    corruption_cases = {
        "bad_header": b"junk WARC/1.1\r\nno fields",
        "bad_length": RECORDS[1][:-30],
        "bad_digest": RECORDS[1].replace(BLOCKS[1], BLOCKS[1].upper()),
        "truncated_record": RECORDS[1].replace(
            b"Content-Length: ", b"Content-Length: 99"
        ),
        "corrupt_member": GZIP_MEMBERS[1][:-8] + b"\0" * 8,
    }
    for name, data in corruption_cases.items():
        (tmp_path / name).write_bytes(
            GZIP_MEMBERS[0] + data + RECORDS[2] + GZIP_MEMBERS[3] + GZIP_MEMBERS[4][:40]
        )
    archive_rows = read_archives(spark, str(tmp_path)).orderBy("offset").collect()
    for name, data in corruption_cases.items():
        actual = [
            (row.problem, bytes(row.payload))
            for row in archive_rows
            if row.file.endswith(name)
        ]
        valid = [(None, block) for block in BLOCKS]
        assert actual == [
            valid[0],
            (name, data),
            valid[2],
            valid[3],
            ("truncated_member", GZIP_MEMBERS[4][:40]),
        ]


def test_quarantining_corrupt_spans_is_idempotent(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(RECORDS[0] + b"junk" + RECORDS[1])
    for _ in range(2):
        assert (
            read_records(spark, f"{tmp_path}/*.warc", f"{tmp_path}/gaps").count() == 2
        )
    quarantined_df = spark.read.parquet(f"{tmp_path}/gaps").drop("file")
    assert rows(quarantined_df) == [(len(RECORDS[0]), 4, "bad_header", b"junk")]


def test_reads_archive_compressed_as_single_gzip_member():
    assert [
        span.record.block for span in recover_records(gzip.compress(b"".join(RECORDS)))
    ] == BLOCKS


@settings(deadline=None, max_examples=300)
@given(
    st.sampled_from([RECORDS, GZIP_MEMBERS]),
    *(st.integers(0, max_value) for max_value in (4, 400, 60)),
    st.binary(max_size=9),
)
def test_recovery_from_one_corrupt_record_preserves_other_records_and_all_bytes(
    records, corrupt_index, start, num_removed, inserted_bytes
):
    corrupted = (
        records[corrupt_index][:start]
        + inserted_bytes
        + records[corrupt_index][start + num_removed :]
    )
    data = b"".join(
        [*records[:corrupt_index], corrupted, *records[corrupt_index + 1 :]]
    )
    spans = list(recover_records(data))
    assert [span.record.block for span in spans if span.record] in (
        BLOCKS,
        BLOCKS[:corrupt_index] + BLOCKS[corrupt_index + 1 :],
    )
    assert (
        b"".join(data[span.offset : span.offset + span.length] for span in spans)
        == data
    )
