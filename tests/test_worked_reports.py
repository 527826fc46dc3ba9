"""Tests against hand-calculated reports for five synthetic customers over one calendar year.

Customer 1 buys every month. 2 buys in January only. 3 buys in January and March. 4 buys in February and reactivates
in December. 5 is new in December.
"""

import math
from datetime import date
from decimal import Decimal

import pytest

from tests.compare import assert_rows
from tests.made_up import make_sale, write_tables
from tillworth.plans import (
    churn,
    diagnostics,
    history,
    profile,
    retention,
    segments,
    value_reports,
)

SALES = [
    *((1, month, 10) for month in range(1, 13)),
    (2, 1, 30),
    (3, 1, 20),
    (3, 3, 40),
    (4, 2, 50),
    (4, 12, 70),
]
SALES += [(5, 12, 100)]

# The default model's log odds for each customer's latest period. All earlier periods fall within this range.
FINAL_LOG_ODDS = {1: -4.1, 2: -3.4, 3: -3.3, 4: -2.8, 5: -4.1}
P_ALIVE = {
    customer: 1 / (1 + math.exp(log_odds))
    for customer, log_odds in FINAL_LOG_ODDS.items()
}
RESCALED_P_ALIVE = {
    customer: (prob - P_ALIVE[4]) / (P_ALIVE[1] - P_ALIVE[4])
    for customer, prob in P_ALIVE.items()
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    lines = [
        make_sale(n, customer, 20170001 + 100 * month, gross)
        for n, (customer, month, gross) in enumerate(SALES)
    ]
    return write_tables(tmp_path_factory.mktemp("shop"), transaction_lines=lines)


def test_cohort_retention(spark, shop):
    january = [
        (1, 3, 60, 60),
        (2, 1, 10, 70),
        (3, 2, 50, 120),
        *((n, 1, 10, 90 + 10 * n) for n in range(4, 13)),
    ]
    february = [
        (1, 1, 50, 50),
        *((n, 0, 0, 50) for n in range(2, 11)),
        (11, 1, 70, 120),
    ]
    expected = [
        (
            cohort,
            age,
            date(2017, cohort, 1),
            size,
            active,
            active / size,
            Decimal(f"{gross}.00"),
            running_total / size,
        )
        for cohort, size, months in (
            (1, 3, january),
            (2, 1, february),
            (12, 1, [(1, 1, 100, 100)]),
        )
        for age, active, gross, running_total in months
    ]
    assert_rows(retention.cohort_retention(spark, shop), expected)


def test_customer_flow(spark, shop):
    flows = [
        (3, 0, 0, 0, 0, 3),
        (1, 1, 0, 0, 0, 4),
        (0, 1, 1, 0, 0, 4),
        *[(0, 1, 0, 0, 0, 4)] * 6,
    ]
    flows += [(0, 1, 0, 0, 1, 3), (0, 1, 0, 0, 1, 2), (1, 1, 0, 1, 1, 3)]
    expected = [(date(2017, j, 1), j, *flow) for j, flow in enumerate(flows, 1)]
    assert_rows(retention.compute_monthly_customer_flow(spark, shop), expected)


def test_survival_curve(spark, shop):
    early = [(1, 5, 1, 1, 0.8, 1.0), (2, 3, 0, 0, 0.8, 1.8), (3, 3, 1, 0, 8 / 15, 2.6)]
    late = [
        (t, 2 - (t == 12), 0, int(t >= 11), 8 / 15, 2.6 + (t - 3) * 8 / 15)
        for t in range(4, 13)
    ]
    assert_rows(retention.estimate_survival_curve(spark, shop), early + late)


def test_recency_chain_value(spark, shop):
    # 1.05 V0 = 11/15 (10 + V0) + 4/15 V1, and 1.05 V1 = 1/4 (40 + V0).
    v0 = 622 / 15.95
    expected = [(0, 15, 11 / 15, 10.0, v0), (1, 4, 0.25, 40.0, (40 + v0) / 4.2)]
    assert_rows(
        retention.compute_recency_chain_value(spark, shop),
        expected + [(s, 3, 0.0, 0.0, 0.0) for s in range(2, 9)],
    )


def test_rfm_segments(spark, shop):
    expected = enumerate(["354", "111", "232", "334", "313"], 1)
    assert_rows(
        segments.rfm_segments(spark, shop).select("cust_key", "segment"), expected
    )


def test_corrected_final_states(spark, shop):
    latest = {
        1: (0, 12, 48),
        2: (1, 1, 1),
        3: (1, 3, 9),
        4: (0, 12, 48),
        5: (0, 12, 48),
    }
    expected = [
        (c, churned, date(2017, m, 1), week, P_ALIVE[c], RESCALED_P_ALIVE[c])
        for c, (churned, m, week) in latest.items()
    ]
    assert_rows(churn.final_customer_state_corrected(spark, shop), expected)


def test_original_rules_label_new_customer_as_churned_with_null_clv(spark, shop):
    # The mean lifetime, 28 / 5, rounds up to 6 months.
    clv_inputs = {1: (10, 24), 2: (30, 5), 3: (30, 3), 4: (60, 23), 5: (100, 5)}
    clv = {
        c: sum(m / (1.05 * (2 - RESCALED_P_ALIVE[c])) ** (t + 1) for t in range(n))
        for c, (m, n) in clv_inputs.items()
    }
    active_clv = clv[1] + clv[4]
    churned_clv = clv[2] + clv[3]
    expected = [
        (0, 0, 2, active_clv, active_clv),
        (1, 1, 2, churned_clv, churned_clv),
        (1, 0, 1, None, clv[5]),
    ]
    report = value_reports.compare_clv_rules(spark, shop)
    assert_rows(
        report.select(
            *report.columns[:3], *(name for name in report.columns if "clv" in name)
        ),
        expected,
    )


def test_tied_scores_are_assigned_to_same_decile(spark, shop):
    # Negated log odds of the 18 periods, highest score first. The two churned periods have log odds -3.3 and -3.4.
    deciles = {
        1: (2.8, 3.1),
        2: (3.2, 3.2),
        3: (3.3, 3.3, 3.3),
        4: (3.4, 3.4),
        6: (3.5, 3.6, 3.6),
        7: (3.7,),
    }
    deciles |= {8: (3.8, 3.9), 9: (4.0, 4.1, 4.1)}
    expected = []
    for decile, neg_log_odds in deciles.items():
        n = len(neg_log_odds)
        churned = int(decile in (3, 4))
        mean_score = sum(1 / (1 + math.exp(x)) for x in neg_log_odds) / n
        expected.append(
            (
                decile,
                n,
                churned,
                mean_score,
                churned / n,
                9 * churned / n,
                min(max(decile - 2, 0), 2) / 2,
            )
        )
    assert_rows(diagnostics.churn_score_deciles(spark, shop), expected)


def test_period_index_skips_months_without_sales(spark, tmp_path):
    lines = [
        make_sale(1, 1, 20161130, 5),
        make_sale(2, 1, 20161101, 7),
        make_sale(3, None, 20161201, 9),
        make_sale(4, 2, 20170201, None),
    ]
    expected = [
        (date(2016, 11, 1), 1, 0, 1, 2, Decimal("12.00")),
        (date(2017, 2, 1), 2, 2, 1, 1, None),
    ]
    assert_rows(
        history.build_period_index(
            spark, write_tables(tmp_path, transaction_lines=lines)
        ),
        expected,
    )


def test_log_validation_counts_violations_per_check(spark, tmp_path):
    lines = [
        make_sale(9, None, None, None),
        make_sale(2, None, None, None),
        make_sale(3, 1, 20170229, -1),
        make_sale(4, 1, 20160229, 0),
    ]
    lines += [
        (n, 1, 20170101, "B", text, "web", 1, Decimal(1))
        for n, text in ((5, "mug"), (6, "Mug"), (7, None))
    ]
    violations = {
        "missing_customer": (2, 2),
        "missing_date": (2, 2),
        "impossible_date": (1, 3),
        "missing_gross": (2, 2),
        "negative_gross": (1, 3),
        "repeated_line": (1, 9),
        "ambiguous_sku": (3, 5),
    }
    expected = [
        (check, n, n / 7, first_line_id)
        for check, (n, first_line_id) in violations.items()
    ]
    assert_rows(
        profile.log_validation(spark, write_tables(tmp_path, transaction_lines=lines)),
        expected,
    )
