"""Tests for streaming jobs given late, out-of-order batches, with crashes and replays between them."""

import gzip
from functools import partial

import pytest

from tests import made_up
from tests.compare import assert_matches_sql
from tests.made_up import COMMA_HEADER, TAB_HEADER, write_tables
from tests.stops import crash_before_commit
from tillworth import Settings
from tillworth.plans import exports_sql
from tillworth.sources.stored import StoredTable
from tillworth.streaming import feed, feed_sql, ingest, ingest_sql

TABLES = made_up.make_edge_case_tables()


def _uncommit_last_batch(output):
    """Delete the last checkpoint commit to simulate a crash after the sink write, so Spark replays the batch."""
    commits_dir = output / "checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        path.unlink(missing_ok=True)


def _run_with_failures(run, write_batch, batches, table_name, output):
    first, second, *rest = batches
    write_batch(first)
    run()
    write_batch(second)
    crash_before_commit(table_name, run)
    run()
    _uncommit_last_batch(output)
    for batch in rest:
        write_batch(batch)
    return run()


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (feed.stream_feed_totals, "monthly_totals", feed_sql.MONTHLY_TOTALS),
        (feed.stream_feed_lateness, "seen_messages", feed_sql.LATENESS),
        (feed.stream_winback_alerts, "winback_alerts", feed_sql.WINBACK_ALERTS),
    ],
    ids=["totals", "lateness", "alerts"],
)
def test_feed_streams_match_sql_after_crash_and_replay(
    spark, tmp_path, job, table, sql
):
    messages = TABLES["line_feed"]
    batches = messages[:300], messages[250:600], messages[600:] + messages[:20]
    source, output = tmp_path / "in", tmp_path / "out"
    run = partial(
        job,
        spark,
        write_tables(source, transaction_lines=TABLES["transaction_lines"]),
        str(output),
    )
    result_df = _run_with_failures(
        run, lambda rows: write_tables(source, line_feed=rows), batches, table, output
    )
    assert not result_df.isEmpty()
    assert_matches_sql(result_df, source, sql)


def test_alerts_reject_restart_with_different_churn_threshold(spark, empty, tmp_path):
    crash_before_commit(
        "winback_alerts",
        partial(feed.stream_winback_alerts, spark, empty, str(tmp_path)),
    )
    with pytest.raises(FileExistsError, match="after 8 months"):
        feed.stream_winback_alerts(spark, empty, str(tmp_path), Settings(churn_after=3))


def test_export_files_are_ingested_exactly_once(spark, tmp_path):
    def get_single_line_records(delimiter):
        return [
            line
            for line in made_up.edge_case_export_lines(delimiter)
            if "\n" not in line and "\r" not in line
        ]

    def write_export(export):
        name, lines = export
        (input_dir / name).write_bytes(
            gzip.compress("".join(f"{line}\n" for line in lines).encode())
        )
        write_tables(
            archive, export_lines=[(name, *line) for line in enumerate(lines, 1)]
        )

    input_dir = tmp_path / "in"
    archive = tmp_path / "archive"
    output = tmp_path / "out"
    input_dir.mkdir()
    export_files = [
        ("c.csv.gz", [TAB_HEADER, *get_single_line_records("\t")]),
        (
            "a.csv.gz",
            [COMMA_HEADER, *get_single_line_records(","), "5,20180203,A,Mug,web,1,"],
        ),
        ("b.csv.gz", ["no header"]),
    ]
    run = partial(ingest.stream_export_ingest, spark, str(input_dir), str(output))
    assert run().isEmpty()
    totals_df = _run_with_failures(
        run, write_export, export_files, "monthly_totals", output
    )
    assert_matches_sql(totals_df, archive, ingest_sql.MONTHLY_TOTALS)
    lines_df, quarantine_df = (
        StoredTable(spark, str(output / name)).read()
        for name in ("sales_lines", "quarantine")
    )
    assert_matches_sql(
        lines_df,
        archive,
        f"SELECT * EXCLUDE (mark) FROM ({exports_sql.LOADED_RECORDS})",
    )
    assert_matches_sql(quarantine_df, archive, exports_sql.REJECTED_LINES)
    (input_dir / "again").mkdir()
    (input_dir / "again" / "a.csv.gz").write_bytes(
        (input_dir / "a.csv.gz").read_bytes()
    )
    assert_matches_sql(run(), archive, ingest_sql.MONTHLY_TOTALS)
    assert (
        StoredTable(spark, str(output / "repeated_files"))
        .read()
        .first()
        .path.endswith("again/a.csv.gz")
    )


def test_ingest_loads_new_archive_files_once_and_rejects_different_source(
    spark, awkward, tmp_path
):
    run = partial(ingest.stream_export_ingest, spark, output=str(tmp_path / "out"))
    for is_late in (False, True):
        lines = [
            line
            for line in TABLES["export_lines"]
            if (line[0] == "tabs.csv.gz") == is_late
        ]
        run(write_tables(tmp_path / "in", export_lines=lines))
    assert_matches_sql(run(str(tmp_path / "in")), awkward, ingest_sql.MONTHLY_TOTALS)
    with pytest.raises(FileExistsError, match="follows"):
        run(awkward)
