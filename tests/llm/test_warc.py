"""Test WARC round trips and capture index ordering. Pages are synthetic, and one archive is deliberately truncated."""

import gzip
import hashlib
import io
import random
from collections import Counter
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, assert_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    random_text,
    with_clashing_columns,
    write_corpus,
)
from tillworth.functions.literals import literal_table
from tillworth.llm import jobs, jobs_sql
from tillworth.llm.capture_index import index_captures, url_key
from tillworth.llm.loser_tree import merge_runs
from tillworth.llm.tables import PAGES
from tillworth.llm.warc import read_pages, write_archives
from tillworth.llm.warc_records import CorruptArchiveError, encode_record, read_records


def _pages():
    rng = random.Random(18)
    payloads = [
        *EDGE_CASE_TEXTS,
        "x" * 99,
        "é" * 50,
        "WARC/1.1\r\n\r\n" * 20,
        *[random_text(rng, 50)] * 9,
    ]
    urls = [
        None,
        "http://b.example/",
        "https://www.B.example/?y=1&x=2",
        "http://a.b.example/é",
    ]
    urls += ["http://hot.example"] * 3
    rows = [
        (page_id, rng.choice(urls), rng.choice(payloads))
        for page_id in rng.sample(range(-5, 900), 700)
    ]
    return [*rows, (1000, "http://long.example/", random_text(rng, 200_000))]


@given(st.lists(st.lists(st.integers(0, 9)).map(sorted), max_size=11))
def test_merge_runs_matches_sorted(runs):
    assert list(merge_runs(runs)) == sorted(item for run in runs for item in run)


def test_merge_runs_is_stable():
    assert list(map(repr, merge_runs([[1.0, 2], [0, 1], [True]]))) == [
        "0",
        "1.0",
        "1",
        "True",
        "2",
    ]


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("https://user@WWW.Example.org:443/A/?b=2&a=1#top", "org,example)/a?a=1&b=2"),
        ("http://blog.example.org:8080", "org,example,blog:8080)/"),
        ("example.org/a b\n/é", "org,example)/a%20b%0a/%c3%a9"),
        ("::?", ":)/"),
        (None, "-"),
    ],
)
def test_url_keys(url, key):
    assert url_key(url) == key


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    rows = _pages()
    rows += [
        *rows[:3],
        (None, None, "a" * 3000),
        (None, "http://b.example/", "only here " * 20),
    ]
    archive_dir = str(tmp_path_factory.mktemp("warc") / "a b%20c")
    pages = with_clashing_columns(
        literal_table(spark, rows, PAGES.schema).repartition(3)
    )
    archives_df = write_archives(
        pages,
        archive_dir,
        F.expr("timestamp_seconds(page_id % 7 * 86400)"),
        archive_bytes=30_000,
    )
    assert archives_df.count() > 3
    return rows, archive_dir


def test_pages_round_trip_with_revisits_resolved(spark, archives):
    rows, archive_dir = archives
    expected = Counter((page_id, url, html or "") for page_id, url, html in rows)
    assert (
        Counter(read_pages(spark, archive_dir).drop("captured_at").collect())
        == expected
    )


def test_index_is_sorted_and_offsets_point_to_records(spark, archives):
    rows, archive_dir = archives
    index = sorted(
        index_captures(spark, archive_dir, run_lines=25, range_lines=60).collect()
    )
    assert [entry.position for entry in index] == list(range(1, len(rows) + 1))
    keys = [(entry.url_key, entry.timestamp, entry.record_id) for entry in index]
    assert keys == sorted(keys)
    for entry in index[::20]:
        member = Path(entry.archive.removeprefix("file:")).read_bytes()[
            entry.offset : entry.offset + entry.length
        ]
        headers = f"WARC-Type: {entry.record_type}\r\nWARC-Record-ID: {entry.record_id}"
        assert headers in gzip.decompress(member).decode()


def test_write_rejects_directory_with_existing_archives(spark, archives):
    with pytest.raises(FileExistsError):
        write_archives(
            literal_table(spark, [], PAGES.schema), archives[1], F.current_timestamp()
        )


def test_url_escaping_prevents_header_injection(spark, tmp_path):
    pages = literal_table(
        spark, [(1, "http://a.example/\r\nPage-ID: 2", "")], PAGES.schema
    )
    write_archives(pages, str(tmp_path), F.lit(None))
    assert read_pages(spark, str(tmp_path)).first()[:2] == (
        1,
        "http://a.example/%0D%0APage-ID:%202",
    )


def test_truncated_archive_error_reports_file_and_offset():
    member = encode_record({"WARC-Type": "response"}, b"block", 1)
    with pytest.raises(CorruptArchiveError, match=f"byte {len(member)} of cut.warc.gz"):
        list(read_records(io.BytesIO(member + member[:-5]), "cut.warc.gz"))


def test_report_matches_reference_sql(spark, corpus, tmp_path):
    for corpus_dir in (corpus, write_corpus(spark, tmp_path, pages=_pages())):
        report = jobs.archived_captures(spark, corpus_dir).drop(
            "url_key", "timestamp", "position"
        )
        assert_matches_sql(report, corpus_dir, jobs_sql.CAPTURED_PAYLOADS)


def test_revisit_refers_to_first_page_with_same_payload(spark, tmp_path):
    first_id_by_payload, expected = {}, []
    for page_id, _, html in sorted(_pages()):
        payload = (html or "").encode()
        first_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        record = ("response", None) if first_id == page_id else ("revisit", first_id)
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *record)
        )
    report = jobs.archived_captures(
        spark, write_corpus(spark, tmp_path, pages=_pages())
    )
    assert_rows(report.drop("url_key", "timestamp", "position"), expected)
