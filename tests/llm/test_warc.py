import base64
import gzip
import hashlib
import random
from datetime import UTC, datetime

import pyarrow as pa
import pytest

from skyledger.llm.warc import build_page_index, read_archives, write_archives
from skyledger.llm.warc_records import WarcReader, CorruptArchiveError, encode_member
from tests.llm.corpus import make_documents, prose, with_colliding_columns
from tests.support import values

PAGES_SCHEMA = "page_id long, url string, html string"


def entry(page_id: int | None, html: str, refers_to: int | None = None) -> tuple:
    digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
    return (
        page_id,
        len(html.encode()),
        digest,
        "response" if refers_to is None else "revisit",
        refers_to,
    )


def read_blocks_by_range(data: bytes, range_bytes: int) -> list[bytes]:
    reader = WarcReader(pa.BufferReader(data), "made-up archive")
    range_starts = range(0, len(data), range_bytes)
    return [
        record.block
        for start in range_starts
        for record in reader.records(start, start + range_bytes)
    ]


def test_pages_round_trip_with_deduplicated_payloads(spark, tmp_path):
    # The third page contains a fake record boundary, and one URL attempts header injection.
    fake_boundary_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    long_html = prose(1, 60_000)
    htmls = ["same", "same", fake_boundary_html, None, "", long_html, "same"]
    rows = [
        (page_id, f"http://example.com/{page_id}", html)
        for page_id, html in enumerate(htmls)
    ]
    rows += [
        (None, None, "same"),
        rows[6],
        (9, "http://example.com/\r\nWARC-Type: revisit", "own"),
    ]
    output_dir = str(tmp_path / "crawl 100%")

    write_archives(
        with_colliding_columns(make_documents(spark, rows, PAGES_SCHEMA)),
        output_dir,
        captured_at=datetime(2025, 1, 2, tzinfo=UTC),
    )
    records_df = read_archives(spark, output_dir, range_bytes=20_000)
    index_df = build_page_index(records_df)

    assert values(index_df, *index_df.columns) == [
        *[entry(page_id, "same", refers_to=6) for page_id in (None, 0, 1)],
        entry(2, fake_boundary_html),
        entry(3, "", refers_to=4),
        entry(4, ""),
        entry(5, long_html),
        *[entry(6, "same")] * 2,
        entry(9, "own"),
    ]
    assert set(
        values(records_df.filter("headers['warc-type'] = 'revisit'"), "payload")
    ) == {b""}
    decompressed = b"".join(
        gzip.decompress(path.read_bytes())
        for path in (tmp_path / "crawl 100%").iterdir()
    )
    assert decompressed.count(b"WARC-Date: 2025-01-02T00:00:00Z") == len(rows)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = make_documents(
        spark,
        [
            (page_id, None, html)
            for page_id, html in enumerate(["ab", "ab", "abc", "abc"])
        ],
        PAGES_SCHEMA,
    )
    write_archives(pages_df, str(tmp_path / "crawl"), min_revisit_bytes=3)
    index_df = build_page_index(read_archives(spark, str(tmp_path)))
    assert values(index_df, "page_id", "refers_to") == [
        (0, None),
        (1, None),
        (2, 3),
        (3, None),
    ]


def test_empty_input_writes_no_records_and_existing_output_is_rejected(spark, tmp_path):
    output_dir = str(tmp_path / "crawl")
    write_archives(make_documents(spark, [], PAGES_SCHEMA), output_dir)
    assert build_page_index(read_archives(spark, output_dir)).collect() == []
    with pytest.raises(FileExistsError):
        write_archives(make_documents(spark, [], PAGES_SCHEMA), output_dir)


@pytest.mark.parametrize("range_bytes", [1, 2, 61, 10**6])
def test_each_record_is_read_exactly_once_for_any_range_size(range_bytes):
    blocks = [
        random.Random(size).randbytes(size) + b"\x1f\x8b\x08"
        for size in range(0, 200, 20)
    ]
    data = b"".join(
        encode_member({"WARC-Type": "resource"}, block, level=0) for block in blocks
    )
    assert read_blocks_by_range(data, range_bytes) == blocks


@pytest.mark.parametrize("inner_records", [1, 3, 90])
def test_nested_archive_is_not_parsed_as_top_level_records(inner_records):
    nested_archive = b"".join(
        encode_member({}, random.Random(seed).randbytes(2000))
        for seed in range(inner_records)
    )
    blocks = [b"first", nested_archive, gzip.compress(b"not a record"), nested_archive]
    assert (
        read_blocks_by_range(
            b"".join(encode_member({}, block, level=0) for block in blocks), 1500
        )
        == blocks
    )


@pytest.mark.parametrize("range_bytes", [100, 30_000, 10**6])
def test_corrupt_archive_raises_error(range_bytes):
    data = b"".join(
        encode_member({}, random.Random(seed).randbytes(5000)) for seed in range(40)
    )
    # Deliberately corrupt the archive by overwriting bytes in the middle or truncating the end.
    for corrupt_data in (data[:150_000] + bytes(50) + data[150_050:], data[:-10]):
        with pytest.raises(CorruptArchiveError):
            read_blocks_by_range(corrupt_data, range_bytes)
