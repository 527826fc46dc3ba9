"""Recovery and idempotency tests for batch jobs that maintain stored tables."""

import gzip
from decimal import Decimal
from functools import partial

import pytest

from tests import made_up
from tests.compare import assert_matches_sql, assert_rows
from tests.made_up import TAB_HEADER, make_sale, write_tables
from tests.stops import crash_before_commit
from tillworth import Settings
from tillworth.plans import (
    changes,
    exports,
    exports_sql,
    history,
    refresh,
    refresh_sql,
    requests,
    requests_sql,
    restartable,
    restartable_sql,
    valuation_sql,
)
from tillworth.plans.inputs import ChangedLogError
from tillworth.sources.stored import KeyedTable, StoredTable
from tillworth.streaming import feed

STAGES = (
    "quarantine",
    "sales_lines",
    "purchase_history",
    "scored_periods",
    "customer_values",
)


def test_run_from_exports_reruns_only_uncommitted_stages(
    spark, awkward, tmp_path, monkeypatch
):
    def get_stage_versions():
        return [
            StoredTable(spark, str(tmp_path / stage)).latest.version for stage in STAGES
        ]

    run = partial(restartable.clv_run_from_exports, spark, awkward, str(tmp_path))
    crash_before_commit("purchase_history", run)
    assert get_stage_versions() == [1, 1, 0, 0, 0]
    monkeypatch.setattr(
        exports,
        "restore_exports",
        lambda *_: pytest.fail("The archive was restored again."),
    )
    crash_before_commit("customer_values", run)
    assert get_stage_versions() == [1, 1, 1, 1, 0]
    for _ in range(2):
        assert_matches_sql(run(), awkward, restartable_sql.VALUES_FROM_EXPORTS)
        assert get_stage_versions() == [1, 1, 1, 1, 1]
    assert_matches_sql(
        StoredTable(spark, str(tmp_path / "quarantine")).read(),
        awkward,
        exports_sql.REJECTED_LINES,
    )
    run(Settings(discount_rate=0.01))
    assert get_stage_versions() == [1, 1, 1, 2, 2]


def test_run_from_exports_detects_modified_file_of_same_size(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for amount in ("10.00", "90.00"):
        text = f"{TAB_HEADER}\n1\t20170101\tA\tMug\tweb\t1\t{amount}\n"
        (tmp_path / "in" / "a.csv.gz").write_bytes(
            gzip.compress(text.encode(), compresslevel=0)
        )
        values_df = restartable.clv_run_from_exports(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        )
        assert values_df.first().histvalue == Decimal(amount)


def test_load_is_exactly_once_after_crash_before_ledger_commit(
    spark, awkward, tmp_path
):
    load = partial(exports.export_load_resume, spark, awkward, str(tmp_path))
    crash_before_commit("ledger", partial(load, files_per_batch=4), commits_allowed=1)
    assert_matches_sql(load(), awkward, exports_sql.LOAD_LEDGER)
    lines_table, quarantine_table = (
        StoredTable(spark, str(tmp_path / name))
        for name in ("sales_lines", "quarantine")
    )
    last_commit = lines_table.latest
    load()
    assert lines_table.latest == last_commit
    assert_matches_sql(
        lines_table.read(),
        awkward,
        f"SELECT * EXCLUDE (mark) FROM ({exports_sql.LOADED_RECORDS})",
    )
    assert_matches_sql(quarantine_table.read(), awkward, exports_sql.REJECTED_LINES)


def test_load_skips_duplicate_file_and_rejects_empty_file(spark, tmp_path):
    def write_and_load(name, text):
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(gzip.compress(text.encode()))
        return exports.export_load_resume(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        )

    text = f"{TAB_HEADER}\n1\t20170101\tA\tMug\tweb\t1\t2.50\n"
    write_and_load("monday [1]+100%/a.csv.gz", text)
    write_and_load("tuesday/a.csv.gz", text)
    expected = [
        ("a.csv.gz", "loaded", 2, 1, 0, Decimal("2.50")),
        ("b.csv.gz", "refused", 0, 0, 0, Decimal("0.00")),
    ]
    assert_rows(write_and_load("tuesday/b.csv.gz", ""), expected)
    (duplicate,) = (
        StoredTable(spark, str(tmp_path / "out" / "repeated_files")).read().collect()
    )
    assert "tuesday/a" in duplicate.path and "monday" in duplicate.counted_path


def test_republishing_month_overwrites_only_its_partition(spark, tmp_path):
    sales = [
        make_sale(1, 1, 20170105, 1),
        make_sale(2, 1, 20170205, 2),
        make_sale(3, 2, 20170206, 3),
        make_sale(4, None, 0, 4),
    ]
    history.publish_calendar_lines(
        spark, write_tables(tmp_path / "a", transaction_lines=sales), str(tmp_path)
    )
    table_path = tmp_path / "calendar_lines"
    files_before = set(table_path.rglob("*.parquet"))
    new_source = write_tables(
        tmp_path / "b", transaction_lines=[make_sale(5, 1, 20170228, 5)]
    )
    assert_rows(
        history.publish_calendar_lines(spark, new_source, str(tmp_path)).select(
            "line_id"
        ),
        [(1,), (4,), (5,)],
    )
    parquet_df = spark.read.parquet(str(table_path)).select("line_id", "part")
    assert_rows(parquet_df, [(1, "2017-01"), (4, "undated"), (5, "2017-02")])
    assert {
        path.parent.name for path in files_before ^ set(table_path.rglob("*.parquet"))
    } == {"part=2017-02"}


def test_append_estimates_is_idempotent(spark, awkward, tmp_path):
    early_rows = [
        row
        for row in made_up.make_edge_case_tables()["valuation_requests"]
        if row[1] in (-3, 10)
    ]
    requests.append_estimates(
        spark,
        write_tables(tmp_path / "early", valuation_requests=early_rows),
        str(tmp_path),
    )
    append_all = partial(requests.append_estimates, spark, awkward, str(tmp_path))
    crash_before_commit("estimates", append_all)
    for _ in range(2):
        assert_matches_sql(append_all(), awkward, requests_sql.BATCH_TOTALS)


@pytest.fixture
def newest_first(tmp_path):
    """Return two data directories with the same log: the newer half of the feed first, then the older half."""
    tables = made_up.make_edge_case_tables()
    messages = sorted(tables["line_feed"], key=lambda message: -message[0])
    halves = messages[: len(messages) // 2], messages[len(messages) // 2 :]
    return [
        write_tables(
            tmp_path / f"half{index}",
            transaction_lines=tables["transaction_lines"],
            line_feed=half,
        )
        for index, half in enumerate(halves)
    ]


def test_older_messages_do_not_overwrite_newer_ones(
    spark, awkward, newest_first, tmp_path
):
    run_newer, run_older = (
        partial(refresh.merge_line_feed, spark, path, str(tmp_path), 2)
        for path in newest_first
    )
    crash_before_commit("sales_lines", run_newer, commits_allowed=2)
    run_newer()
    assert_matches_sql(run_older(), awkward, refresh_sql.MERGED_LINES)
    paths_before = set(tmp_path.rglob("*"))
    run_newer()
    assert set(tmp_path.rglob("*")) == paths_before


def test_period_totals_recover_from_interrupted_batch(
    spark, awkward, newest_first, tmp_path
):
    run_newer, run_older = (
        partial(refresh.refresh_period_totals, spark, path, str(tmp_path))
        for path in newest_first
    )
    crash_before_commit("period_totals", run_older, commits_allowed=1)
    for job in (run_newer, run_older):
        assert_matches_sql(job(), awkward, refresh_sql.REFRESHED_PERIOD_TOTALS)


def test_revaluation_is_atomic_and_idempotent(spark, awkward, tmp_path):
    revalue = partial(refresh.clv_refresh_merge, spark, awkward, str(tmp_path))
    crash_before_commit("customer_values", revalue, commits_allowed=1)
    table = KeyedTable(spark, str(tmp_path / "customer_values"), ["cust_key"])
    assert_matches_sql(table.read(), awkward, valuation_sql.SAVED_MODEL_VALUES)
    for _ in range(2):
        assert_matches_sql(revalue(), awkward, refresh_sql.VALUE_CHANGES)
        assert (
            table.latest.version,
            StoredTable(spark, str(tmp_path / "value_changes")).latest.version,
        ) == (2, 1)
    assert_matches_sql(
        table.read(),
        awkward,
        valuation_sql.build_saved_model_values_sql(f"({refresh_sql.MERGED_LINES})"),
    )


def test_revaluation_report_with_changed_settings_matches_fresh_run(
    spark, awkward, tmp_path
):
    refresh.clv_refresh_merge(spark, awkward, str(tmp_path))
    revalue = partial(
        refresh.clv_refresh_merge, spark, awkward, settings=Settings(discount_rate=0.2)
    )
    assert_rows(revalue(str(tmp_path)), revalue().collect())


@pytest.mark.parametrize(
    ("job", "first_table"),
    [
        (refresh.merge_line_feed, "sales_lines"),
        (refresh.refresh_period_totals, "period_totals_lines"),
        (refresh.clv_refresh_merge, "customer_values"),
        (changes.period_change_history, "opening_totals"),
        (feed.stream_feed_totals, "monthly_totals_lines"),
        (feed.stream_feed_lateness, "logged_lines"),
        (feed.stream_winback_alerts, "churned_customers"),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_feed_consumer_rejects_changed_log(spark, tmp_path, job, first_table):
    source = write_tables(
        tmp_path / "in", transaction_lines=[make_sale(1, 1, 20170105, 1)], line_feed=[]
    )
    run = partial(job, spark, source, str(tmp_path / "out"))
    crash_before_commit(first_table, run)
    write_tables(tmp_path / "in", transaction_lines=[make_sale(2, 2, 20170106, 1)])
    with pytest.raises(ChangedLogError, match="log has changed"):
        run()
