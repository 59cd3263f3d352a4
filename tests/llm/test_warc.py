"""Tests for WARC archives and their merged index. All pages, including the forged headers, are synthetic."""

import gzip
import hashlib
from collections import Counter
from datetime import UTC, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tailback.llm import queries, warc
from tailback.llm.capture_index import build_index, loser_tree_merge, url_key
from tests.llm.texts import EDGE_CASE_TEXTS, make_random_text
from tests.support import assert_rows_equal

REPORT_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)


def expected_records(pages):
    payloads = [(page_id, (html or "").encode()) for page_id, html in pages]
    first_id_by_payload = {}
    for page_id, payload in sorted(page for page in payloads if page[0] is not None):
        first_id_by_payload.setdefault(payload, page_id)
    for page_id, payload in payloads:
        is_revisit = len(payload) >= 100 and first_id_by_payload.get(payload) != page_id
        type_and_reference = (
            ("revisit", first_id_by_payload[payload])
            if is_revisit
            else ("response", None)
        )
        yield page_id, len(payload), hashlib.sha256(
            payload
        ).hexdigest(), *type_and_reference


@pytest.fixture(scope="module")
def archived(spark, tmp_path_factory):
    forged_headers = "a\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 4
    bodies = [
        *EDGE_CASE_TEXTS,
        "x" * 99,
        "é" * 50,
        forged_headers,
        make_random_text("long", 200_000),
    ]
    urls = [
        None,
        "",
        "http://a.example/x y\r\nPage-ID: 7",
        "https://www.Example.org/ü",
        *["http://hot.example/"] * 3,
    ]
    rows = [
        (page_id, urls[page_id % 7], bodies[page_id % 11], 1000 - page_id % 5)
        for page_id in range(44)
    ]
    rows += [rows[8], (None, urls[3], bodies[8], None)]
    pages_df = spark.createDataFrame(
        rows, "page_id BIGINT, url STRING, html STRING, seconds BIGINT"
    ).repartition(3)
    pages_df = pages_df.withColumns(
        {"fetched": F.timestamp_seconds("seconds"), "digest": F.lit("junk")}
    )
    archive_dir = tmp_path_factory.mktemp("archives")
    warc.write_archives(
        pages_df, str(archive_dir), time_column="fetched", archive_bytes=3000
    )
    return archive_dir, rows


@given(st.lists(st.lists(st.text("abc", max_size=3)).map(sorted), max_size=9))
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    assert list(loser_tree_merge(runs)) == sorted(line for run in runs for line in run)


def test_url_key_canonicalizes_equivalent_urls():
    equivalent_urls = [
        "https://www.Example.org/a/?b=2&a=1#c",
        "http://user@example.org:80/A?a=1&b=2",
    ]
    assert set(map(url_key, equivalent_urls)) == {"org,example)/a?a=1&b=2"}
    assert [url_key(url) for url in ("http://b.example:8080", "", "No-URL")] == [
        "example,b:8080)/",
        "-",
        "no-url",
    ]


def test_archives_round_trip_all_pages_and_deduplicate_payloads(spark, archived):
    archive_dir, rows = archived
    records_df = warc.read_archives(spark, str(archive_dir))
    assert_rows_equal(
        records_df.select(*REPORT_COLUMNS),
        expected_records([(row[0], row[2]) for row in rows]),
    )
    responses = records_df.where("refers_to IS NULL").collect()
    assert all(
        row.payload == (rows[row.page_id][2] or "").encode() for row in responses
    )
    assert all(
        gzip.decompress(path.read_bytes()).startswith(b"WARC/1.1\r\n")
        for path in archive_dir.glob("*.warc.gz")
    )


def test_index_sorts_and_numbers_captures_across_partitions(spark, archived):
    archive_dir, rows = archived
    index = (
        build_index(spark, str(archive_dir), run_captures=3, part_captures=5)
        .orderBy("position")
        .toArrow()
        .to_pylist()
    )
    assert [row["position"] for row in index] == list(range(len(rows)))
    sort_keys = [(row["url_key"], row["fetched_at"]) for row in index]
    capture_counts = Counter()
    assert sort_keys == sorted(sort_keys) and min(
        fetched_at for _, fetched_at in sort_keys
    ) == datetime(1970, 1, 1, tzinfo=UTC)
    for row in index:
        capture_counts[row["url_key"]] += 1
        assert row["capture_number"] == capture_counts[row["url_key"]]
        record = warc.fetch_record(
            archive_dir.as_uri(), row["file"], row["offset"], row["length"]
        )
        assert record.capture().items() <= row.items()


def test_read_ignores_unlisted_files_and_rejects_truncated_archive(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(1, "http://a.example/", "text")], "page_id BIGINT, url STRING, html STRING"
    )
    archive_path = tmp_path / warc.write_archives(pages_df, str(tmp_path)).first().file
    (tmp_path / "lost-attempt.warc.gz").write_bytes(archive_path.read_bytes())
    assert warc.read_archives(spark, str(tmp_path)).count() == 1
    archive_path.write_bytes(archive_path.read_bytes()[:-5])
    with pytest.raises(Exception, match="cut off"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_archived_pages_query_matches_reference_records(spark, sample, sample_rows):
    expected = list(
        expected_records(
            [(page["page_id"], page["html"]) for page in sample_rows("pages")]
        )
    )
    assert_rows_equal(
        queries.archived_pages(spark, sample).select(*REPORT_COLUMNS), expected
    )
