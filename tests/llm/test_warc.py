"""Tests for WARC round trips and capture assembly across link directions and file layouts."""

import gzip
from datetime import UTC, datetime

import pyarrow as pa
import pytest

from tests.llm.corpus import make_long_text, table, with_conflicting_columns
from tests.support import collect_records, values
from wickline.llm.warc_format import format_record, parse_records, payload_digest
from wickline.llm.warc_reader import assemble_captures, extract_pages, read_records
from wickline.llm.warc_writer import write_archives

NOON = datetime(2026, 3, 1, 12, tzinfo=UTC)


def record(record_type, record_id, *concurrent_ids, **fields):
    """Build a synthetic WARC record as a third-party crawler might write it."""
    header = [("WARC-Type", record_type), ("warc-record-id", record_id)]
    header += [
        ("WARC-Concurrent-To", concurrent_id) for concurrent_id in concurrent_ids
    ]
    header += [
        ("WARC-Refers-To", fields.get("refers_to")),
        ("Content-Type", "application/http"),
    ]
    return format_record(
        header, b"HTTP/1.1 200 OK\nVary: a\nVary: b,\n c\n\n" + record_type.encode()
    )


def test_empty_payload_digest_matches_known_value():
    assert payload_digest(b"") == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


@pytest.mark.parametrize(
    "damage", [lambda data: data[:-9], lambda data: b"junk\r\n" + data]
)
def test_corrupt_archive_raises_value_error(damage):
    with pytest.raises(ValueError):
        list(parse_records(pa.BufferReader(damage(record("response", "<a>")))))


def test_records_are_joined_in_either_direction_and_across_files(spark, tmp_path):
    plain_records = [
        record("warcinfo", "<info>"),
        record("request", "<a-request>", "<a>"),
        record("response", "<b>", "<b-request>"),
        record("metadata", "<b-note>", "<b-request>"),
        record("request", "<unanswered>", "<missing>"),
        record("revisit", "<c>", "<c-request>", refers_to="<elsewhere>"),
    ]
    gzip_records = [
        record("metadata", "<a-note2>", "<a>", "<a-request>"),
        record("metadata", "<a-note1>", "<a>"),
        *[record("response", "<a>")] * 2,
        record("request", "<b-request>"),
        record("request", "<c-request>", "<c>"),
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(plain_records))
    (tmp_path / "nested dir").mkdir()
    (tmp_path / "nested dir/zipped.warc.gz").write_bytes(
        b"".join(map(gzip.compress, gzip_records))
    )
    captures = assemble_captures(read_records(spark, str(tmp_path)))
    captures_by_id = {row["capture_id"]: row for row in collect_records(captures)}

    def get_linked_record_ids(row):
        return [linked["record_id"] for linked in row["requests"] + row["metadata"]]

    assert {
        capture_id: get_linked_record_ids(row)
        for capture_id, row in captures_by_id.items()
    } == {
        "<a>": ["<a-request>", "<a-note1>", "<a-note2>"],
        "<b>": ["<b-request>", "<b-note>"],
        "<c>": ["<c-request>"],
        "<unanswered>": ["<unanswered>"],
    }
    assert captures_by_id["<unanswered>"]["response"] is None
    assert captures_by_id["<a>"]["response"]["fields"] == [("vary", "a, b, c")]
    assert values(extract_pages(captures), "record_type", "payload") == [
        *[("response", b"response")] * 2,
        ("revisit", None),
    ]


def test_links_resolve_transitively_to_nearest_capture(spark, tmp_path):
    archive = [
        record("response", "<a>"),
        record("request", "<1>", "<a>"),
        record("metadata", "<2>", "<1>"),
        record("metadata", "<3>", "<2>", "<4>"),
        record("metadata", "<4>"),
        record("metadata", "<5>", "<4>", "<6>"),
        record("metadata", "<6>", "<7>"),
        record("request", "<7>", "<6>"),
        record("response", "<b>", "<7>"),
        record("metadata", "<x>", "<y>"),
        record("metadata", "<y>", "<x>", "<y>"),
    ]
    (tmp_path / "chain.warc").write_bytes(b"".join(archive))
    captures = collect_records(assemble_captures(read_records(spark, str(tmp_path))))
    assert {
        row["capture_id"]: sorted(
            linked["record_id"] for linked in row["requests"] + row["metadata"]
        )
        for row in captures
    } == {
        "<a>": ["<1>", "<2>", "<3>", "<4>"],
        "<b>": ["<5>", "<6>", "<7>"],
        "<x>": ["<x>"],
        "<y>": ["<y>"],
    }


def test_edge_case_pages_round_trip(spark, tmp_path):
    html_with_warc_header = "<p>é</p>\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    rows = [
        (4, "http://example.com/a?b#c", html_with_warc_header),
        *[(3, "http://example.com/é x\r\nWARC-Type: junk", html_with_warc_header)] * 2,
        (None, None, html_with_warc_header),
        (5, "", None),
        *[(6, "http://[broken", "")] * 2,
        (7, "http://example.com/long", make_long_text()),
        (7, "http://example.com/long", "other"),
    ]
    archive_dir = tmp_path / "archives"
    pages = with_conflicting_columns(table(spark, "pages", rows))
    write_archives(pages, str(archive_dir), NOON, min_revisit_bytes=1)
    captures = assemble_captures(read_records(spark, str(archive_dir)))
    capture_rows = collect_records(captures)
    assert {
        (len(row["requests"]), len(row["metadata"]), row["captured_at"])
        for row in capture_rows
    } == {(1, 1, NOON)}
    assert "GET /a?b HTTP/1.1" in [
        row["requests"][0]["start_line"] for row in capture_rows
    ]

    result = collect_records(extract_pages(captures))
    assert values(result, "page_id", "record_type", "refers_to") == [
        (None, "revisit", 3),
        (3, "response", None),
        (3, "revisit", 3),
        (4, "revisit", 3),
        *[(page_id, "response", None) for page_id in (5, 6, 6, 7, 7)],
    ]
    payloads = [
        {"page_id": page_id, "payload": (html or "").encode()}
        for page_id, _, html in rows
    ]
    assert values(result, "page_id", "payload") == values(
        payloads, "page_id", "payload"
    )
    for row in result:
        assert row["payload_bytes"] == len(row["payload"])
        assert row["payload_digest"] == payload_digest(row["payload"])
    assert values(result, "url").count("about:blank") == 2
    content = b"".join(
        gzip.decompress(path.read_bytes()) for path in archive_dir.glob("*.warc.gz")
    )
    assert content.count(html_with_warc_header.encode()) == 1
