"""Tests that deduplicated WARC archives are well-formed and round-trip every payload."""

from __future__ import annotations

import gzip
from datetime import datetime, timezone

import pytest

from civiclake.llm import jobs, warc
from civiclake.session import overridden_settings
from tests.builders import make_dataframe
from tests.comparison import assert_rows_equal
from tests.llm import corpus
from tests.shuffles import PAYLOAD_BYTES, make_incompressible_text, shuffled

# All pages and records in this module are synthetic test data.
PAGES_SCHEMA = "page_id bigint, url string, html string"
EMBEDDED_WARC_HEADER = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"


def read_resolved_records(spark, archive_dir):
    return warc.resolve_revisits(warc.read_records(spark, str(archive_dir)))


@pytest.mark.parametrize("large_scale", [False, True])
def test_edge_case_pages_round_trip(spark, tmp_path, request, large_scale):
    if large_scale:
        request.getfixturevalue("tiny_tasks")
    cases = [
        (10, "http://a.example/é", EMBEDDED_WARC_HEADER, "revisit", "9"),
        (9, None, EMBEDDED_WARC_HEADER, "response", None),
        (None, "http://b.example", EMBEDDED_WARC_HEADER, "revisit", "9"),
        (1, "http://c.example", None, "response", None),
        (2, "http://d.example", "", "revisit", "1"),
        (3, "http://e.example", "long " * 2_000_000, "response", None),
        (4, "http://f.example", "twice", "response", None),
        (4, "http://f.example", "twice", "revisit", "4"),
        *[
            (n, f"http://g.example/{n}", "twice", "revisit", "4")
            for n in range(100, 140)
        ],
    ]
    pages_df = corpus.with_conflicting_columns(
        make_dataframe(spark, PAGES_SCHEMA, [case[:3] for case in cases])
    )
    assert warc.write_deduplicated(pages_df, str(tmp_path / "a b")) == len(cases)

    resolved_df = read_resolved_records(spark, tmp_path / "a b")
    expected = [
        (page_id and str(page_id), url, (html or "").encode(), *rest)
        for page_id, url, html, *rest in cases
    ]
    assert_rows_equal(
        resolved_df.select("page_id", "url", "content", "record_type", "refers_to"),
        expected,
    )
    records_df = warc.read_records(spark, str(tmp_path / "a b"))
    assert records_df.select("record_id").distinct().count() == len(cases)


def test_revisit_headers_and_min_payload_size(spark, tmp_path):
    rows = [(1, "http://a/\r\nX: y", "payload"), (2, "http://b", "payload")]
    pages_df = make_dataframe(
        spark, PAGES_SCHEMA, [*rows, (3, "http://c", "tiny"), (4, "http://d", "tiny")]
    )
    captured_at = datetime(2025, 1, 2, 3, 4, 5, tzinfo=timezone.utc)
    warc.write_deduplicated(
        pages_df, str(tmp_path / "out"), min_payload_bytes=7, captured_at=captured_at
    )

    archive_bytes = b"".join(
        gzip.decompress(f.read_bytes()) for f in tmp_path.glob("out/*.warc.gz")
    )
    assert (
        archive_bytes.count(b"\r\n\r\npayload\r\n\r\n") == 1
        and archive_bytes.count(b"tiny\r\n\r\n") == 2
    )
    headers = dict(
        warc.read_records(spark, str(tmp_path))["page_id", "headers"].collect()
    )
    assert headers["2"]["warc-refers-to"] == headers["1"]["warc-record-id"]
    assert headers["2"]["warc-refers-to-target-uri"] == "http://a/%0D%0AX:%20y"
    assert headers["2"]["warc-refers-to-date"] == "2025-01-02T03:04:05Z"
    assert headers["2"]["warc-profile"].endswith("identical-payload-digest")
    with pytest.raises(FileExistsError):
        warc.write_deduplicated(pages_df, str(tmp_path / "out"))


def test_deduplication_without_broadcast_does_not_shuffle_payloads(
    spark, tiny_tasks, tmp_path
):
    pages_df = make_dataframe(
        spark,
        PAGES_SCHEMA,
        [
            (n, f"http://a.example/{n}", make_incompressible_text(n % 4))
            for n in range(40)
        ],
    )
    with (
        overridden_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        shuffled(spark, tmp_path / "log") as shuffle_metrics,
    ):
        assert warc.write_deduplicated(pages_df, str(tmp_path / "out")) == 40
    assert 0 < shuffle_metrics["bytes"] < PAYLOAD_BYTES
    archive_bytes = b"".join(
        gzip.decompress(f.read_bytes()) for f in tmp_path.glob("out/*.warc.gz")
    )
    assert archive_bytes.count(b"WARC-Type: revisit") == 36
    assert archive_bytes.count(b"Content-Length: %d\r\n" % PAYLOAD_BYTES) == 40


def make_external_record(record_type: str, digest: str, block: str = "") -> str:
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Payload-Digest:\r\n sha1:{digest}\r\n"
    return f"{header}Content-Length: {len(block)}\r\n\r\n{block}\r\n\r\n"


def test_external_revisits_resolve_by_digest_or_have_null_content(spark, tmp_path):
    records = [
        ("warcinfo", "", "x"),
        ("revisit", "A"),
        ("response", "A", "body"),
        ("revisit", "B"),
    ]
    (tmp_path / "other.warc").write_bytes(
        "".join(make_external_record(*r) for r in records).encode()
    )
    resolved_df = read_resolved_records(spark, tmp_path).select(
        "record_type", "payload_digest", "content"
    )
    expected = [
        ("response", "A", b"body"),
        ("revisit", "A", b"body"),
        ("revisit", "B", None),
    ]
    assert_rows_equal(resolved_df, expected)


def test_truncated_file_raises_error_with_file_name(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        make_external_record("response", "A", "body").encode()[:-6]
    )
    with pytest.raises(Exception, match="cut.warc: a record is cut off"):
        warc.read_records(spark, str(tmp_path)).collect()


def test_handles_empty_input(spark, tmp_path):
    assert (
        warc.write_deduplicated(
            make_dataframe(spark, PAGES_SCHEMA, []), str(tmp_path / "none")
        )
        == 0
    )
    assert read_resolved_records(spark, tmp_path / "none").collect() == []


def test_job_matches_specification(spark, sample_dir):
    result_df = jobs.archived_pages(spark, sample_dir)
    corpus.assert_matches_specification(result_df, "archived_pages", sample_dir)
