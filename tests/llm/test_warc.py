import base64
import gzip
import hashlib
import random

import pytest

from orderloom.llm.warc import WebArchive, coalesce_ranges
from orderloom.llm.warc_records import compute_payload_digest, read_record, write_record
from tests.llm.corpus import generate_prose, with_conflicting_columns
from tests.samples import RUN_TIME, create_dataframe, collect_sorted_tuples

PAGE_SCHEMA = "page_id long, url string, html string"
# Synthetic pages. Some embed WARC syntax to test header and record injection.
ROWS = [
    (1, "http://a.example/", "<p>é🙂</p>"),
    (9, "http://b.example/\r\nWARC-Type: revisit", "<p>é🙂</p>"),
    (None, "http://c.example/ä b", "<p>é🙂</p>"),
    (2, None, None),
    (3, "", ""),
    *[(4, "http://d.example/", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n")] * 2,
    (5, "http://e.example/", generate_prose(random.Random(1), 100_000)),
    *((n, f"http://f.example/{n}", f"<p>{n % 7}</p>") for n in range(10, 60)),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("warc")


@pytest.fixture(scope="module")
def archive(spark, folder):
    archive = WebArchive(spark, str(folder))
    archive.write(
        with_conflicting_columns(
            create_dataframe(spark, PAGE_SCHEMA, ROWS).repartition(2)
        ),
        RUN_TIME,
        archive_bytes=4000,
    )
    (folder / "archives" / "left-by-a-lost-task.warc.gz").write_bytes(b"half a rec")
    return archive


def test_records_round_trip_and_duplicates_refer_to_max_page_id(archive):
    def build_expected_record(page_id, url, html):
        payload = (html or "").encode()
        canonical_id = max(
            other_id or 0 for other_id, _, text in ROWS if (text or "") == (html or "")
        )
        record_fields = (
            ("response", None, payload)
            if canonical_id == page_id
            else ("revisit", canonical_id, None)
        )
        return (
            page_id,
            url,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *record_fields,
        )

    columns = (
        "page_id",
        "url",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    actual = collect_sorted_tuples(
        archive.records(archive.index(), max_read=1500), *columns
    )
    assert actual == [
        build_expected_record(*row) for row in sorted(ROWS, key=lambda row: row[0] or 0)
    ]


def test_selected_pages_resolve_revisit_records_to_response_payloads(archive):
    pages_df = archive.pages(archive.index().filter("page_id IN (1, 2, 4, 10, 59)"))
    assert collect_sorted_tuples(pages_df) == [
        (n, url, html or "") for n, url, html in ROWS if n in (1, 2, 4, 10, 59)
    ]


def test_each_index_entry_points_to_one_valid_warc_record(archive, folder):
    entries = archive.index().collect()
    assert len({entry.archive for entry in entries}) > 3
    for entry in entries:
        gzip_member = (folder / "archives" / entry.archive).read_bytes()[
            entry.offset :
        ][: entry.length]
        header, block = gzip.decompress(gzip_member).split(b"\r\n\r\n", 1)
        assert (
            header.startswith(b"WARC/1.1\r\n") and header.count(b"\r\nWARC-Type: ") == 1
        )
        assert (
            header.endswith(b"Content-Length: %d" % (len(block) - 4))
            and b"2026-02-03T04:05:06Z" in header
        )


def test_coalesces_nearby_byte_ranges():
    byte_ranges = [
        ("a", 0, 10),
        ("a", 10, 10),
        ("a", 25, 10),
        ("a", 41, 10),
        ("a", 51, 95),
        ("b", 146, 1),
    ]
    entries = [
        dict(zip(("archive", "offset", "length"), byte_range))
        for byte_range in byte_ranges
    ]
    assert [
        len(group) for group in coalesce_ranges(entries, max_gap=5, max_read=100)
    ] == [3, 1, 1, 1]


def test_read_record_raises_on_payload_digest_mismatch():
    with pytest.raises(ValueError, match="digest"):
        read_record(
            write_record(
                1,
                None,
                b"changed",
                compute_payload_digest(b"original"),
                None,
                "2026-01-01T00:00:00Z",
            )
        )


def test_empty_input_writes_no_records(spark, tmp_path):
    archive = WebArchive(spark, str(tmp_path))
    archive.write(create_dataframe(spark, PAGE_SCHEMA, []), RUN_TIME)
    assert archive.records(archive.index()).collect() == []
