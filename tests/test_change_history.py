"""Test the change history: a hand-computed example, incremental and late data, crash recovery and as-of reads."""

from datetime import date, datetime
from decimal import Decimal
from functools import partial

from tests import made_up
from tests.compare import assert_matches_sql, assert_rows
from tests.made_up import make_sale, write_tables
from tests.stops import crash_before_commit
from tillworth.plans import changes_sql, refresh_sql
from tillworth.plans.changes import ChangeHistory, period_change_history
from tillworth.sources.stored import StoredTable

TABLES = made_up.make_edge_case_tables()


def test_change_history_matches_hand_computed_example(spark, tmp_path):
    def make_message(message_id, day, *sale_fields):
        return message_id, datetime(2019, 1, day, 23, 59), *make_sale(*sale_fields)

    log = [
        make_sale(1, 1, 20170105, 10),
        make_sale(2, 2, 20170105, 5),
        make_sale(3, 2, 20170106, None),
    ]
    feed = [
        make_message(5, 1, 1, 3, 20170105, 10),
        make_message(5, 1, 1, 3, 20170105, 10),
        # A stale update sent out of order, and a line that is inserted and orphaned on the same day.
        make_message(4, 2, 1, 1, 20170105, 99),
        make_message(6, 2, 4, 2, 20170105, 7),
        make_message(7, 2, 4, None, 20170105, 7),
        make_message(8, 3, 2, 2, 20170105, None),
        make_message(9, 4, 3, 2, 20170107, 0),
    ]
    expected = [
        (1, 1, "delete", Decimal("10.00"), 1, None, None),
        (1, 3, "insert", None, None, Decimal("10.00"), 1),
        (3, 2, "update", Decimal("5.00"), 2, None, 2),
        (4, 2, "update", None, 2, Decimal("0.00"), 2),
    ]
    history = period_change_history(
        spark, write_tables(tmp_path, transaction_lines=log, line_feed=feed)
    )
    assert_rows(
        history,
        [
            (date(2019, 1, day), key, date(2017, 1, 1), 1, *rest)
            for day, key, *rest in expected
        ],
    )


def test_incremental_runs_write_only_from_earliest_new_or_changed_day(spark, tmp_path):
    messages = TABLES["line_feed"]
    days = sorted({message[1].date() for message in TABLES["line_feed"]})
    late_batch = [
        message
        for message in messages
        if message[1].date() == days[3] and message[0] % 2
    ]
    initial_batch = [
        message
        for message in messages
        if message[1].date() <= days[5] and message not in late_batch
    ]
    source = write_tables(
        tmp_path / "in",
        transaction_lines=TABLES["transaction_lines"],
        line_feed=initial_batch,
    )
    run = partial(period_change_history, spark, source, str(tmp_path))
    history = ChangeHistory(spark, str(tmp_path))

    def ingest_and_get_written_days(batch):
        previous_partitions = history.changes.latest.parts
        write_tables(tmp_path / "in", line_feed=batch)
        assert_matches_sql(run(), source, changes_sql.PERIOD_CHANGES)
        return sorted(
            date.fromisoformat(day)
            for day, _ in history.changes.latest.parts.items()
            - previous_partitions.items()
        )

    crash_before_commit("period_changes", run)
    assert not history.changes.exists()
    assert ingest_and_get_written_days([]) == days[:6]
    assert (
        ingest_and_get_written_days(
            [message for message in messages if message[1].date() > days[5]]
        )
        == days[6:]
    )
    assert ingest_and_get_written_days(initial_batch[:50]) == []
    assert ingest_and_get_written_days(late_batch) == days[3:]
    assert (history.opening.latest.version, history.changes.latest.version) == (1, 3)


def test_as_of_totals_match_feed_up_to_that_day(spark, awkward, tmp_path):
    period_change_history(spark, awkward, str(tmp_path), as_of="2018-12-02")
    totals_by_day = {
        day: ChangeHistory(spark, str(tmp_path)).totals_as_of(day)
        for day in (date(2018, 1, 1), date(2020, 1, 1))
    }
    totals_by_day[date(2018, 12, 2)] = StoredTable(
        spark, str(tmp_path / "reported_totals")
    ).read()
    for day, totals in totals_by_day.items():
        feed = [message for message in TABLES["line_feed"] if message[1].date() <= day]
        snapshot_dir = write_tables(
            tmp_path / str(day),
            transaction_lines=TABLES["transaction_lines"],
            line_feed=feed,
        )
        assert_matches_sql(totals, snapshot_dir, refresh_sql.REFRESHED_PERIOD_TOTALS)
