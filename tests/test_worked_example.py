"""Tests against hand-calculated results for seven synthetic customers, under both rule sets.

Customer 1 buys in week 53 and then in week 1. 2 has actually churned. 3 is a new customer. 4 buys in a week spanning
two months. 5 buys once. 6 is active across June 2017, which has no sales. 7 has a refund and no remaining lifetime.
"""

from datetime import date
from decimal import Decimal

import pytest

from tests.compare import assert_rows
from tests.made_up import write_tables
from tillworth import Rules, Settings
from tillworth.operators.churn import DEFAULT_MODEL
from tillworth.operators.valuation import value_customers
from tillworth.plans import gaps, lifetimes, profile, valuation
from tillworth.plans.inputs import build_labelled_periods, read_purchases

SALES = [
    (1, 20161105, "A", "Coffee", "web", 1, 40),
    (1, 20161231, "B", "Coffee", "web", 2, 60),
    (1, 20170101, "C", "Tea", "store", 1, 20),
    (1, 20171120, "A", "Coffee", "web", 2, 80),
    (2, 20161110, "A", "Coffee", "store", 1, 10),
    (2, 20161110, "C", "Tea", "store", 1, 15),
    (2, 20161205, "C", "Tea", "store", 2, 30),
    (2, 20161220, "C", "Tea", "store", 2, 30),
    (3, 20171003, "B", "Coffee", "web", 1, 50),
    (3, 20171107, "B", "Coffee", "web", 2, 70),
    (4, 20161215, "D", "Mug", "phone", 1, 12),
    (4, 20170131, "D", "Cup", "web", 1, 18),
    (4, 20170201, "A", "Coffee", "web", 1, 30),
    (5, 20170815, "B", "Coffee", "store", 3, 100),
    (6, 20170310, "C", "Tea", "web", 1, 20),
    (6, 20170512, "C", "Tea", "web", 1, 25),
    (6, 20170714, "A", "Coffee", "web", 1, 45),
    (7, 20170420, "B", "Coffee", "phone", 3, 90),
    (7, 20170915, "B", "Coffee", "phone", 1, -30),
]


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    lines = [
        (line_id, *sale[:-1], Decimal(sale[-1]))
        for line_id, sale in enumerate(SALES, 1)
    ]
    return write_tables(tmp_path_factory.mktemp("shop"), transaction_lines=lines)


def test_top_skus_repeats_sku_total_for_each_description(spark, shop):
    top_three = [("B", "Coffee", 12, 1), ("C", "Tea", 8, 2), ("A", "Coffee", 6, 3)]
    expected = [*top_three, ("D", "Mug", 2, 4), ("D", "Cup", 2, 4)]
    assert_rows(profile.top_skus(spark, shop), expected)


def test_baseline_clv_is_revenue_per_customer_at_both_grains(spark, shop):
    baseline_df = valuation.arithmetic_clv(spark, shop).select(
        "grain", "periods", "arithmetic_clv"
    )
    assert_rows(baseline_df, [("month", 17, 715 / 7), ("month_week", 18, 715 / 7)])


def test_churn_labels_skip_months_without_sales(spark, shop):
    labels_df = (
        lifetimes.churn_labels(spark, shop)
        .filter("cust_key = 6")
        .select("week", "j", "lifetime_seq", "timelag")
    )
    assert_rows(labels_df, [(10, 5, 1, 0), (19, 7, 3, 2), (28, 8, 4, 1)])


def test_original_rules_can_label_churn_before_last_active_month(spark, shop):
    true_churn = [(2, date(2016, 12, 1), 49), (2, date(2016, 12, 1), 51)]
    original_df, corrected_df = (
        job(spark, shop).filter("churned = 1").select("cust_key", "ymo", "week")
        for job in (lifetimes.churn_labels, lifetimes.churn_labels_corrected)
    )
    assert_rows(original_df, [*true_churn, (4, date(2017, 1, 1), 5)])
    assert_rows(corrected_df, true_churn)


@pytest.mark.parametrize(
    ("rules", "expected"),
    [
        (
            Rules.ORIGINAL,
            [
                (1, 0, 0, 24, 0.846053, 233.8879),
                (2, 10, 1, 3, 0.805448, 54.9578),
                (3, 10, 1, 3, None, None),
                (4, 9, 1, 2, None, None),
                (5, 11, 1, 4, None, None),
                (6, 8, 0, 1, 0.864959, 25.1722),
                (7, 7, 0, 0, 0.0, 44.2857),
            ],
        ),
        (
            Rules.CORRECTED,
            [
                (1, 0, 0, 24, 0.658095, 122.2168),
                (2, 10, 1, 3, 0.805448, 54.9578),
                (3, 0, 0, 3, 0.882989, 131.9629),
                (4, 8, 0, 2, 0.760836, 27.1853),
                (5, 3, 0, 4, 1.0, 354.5951),
                (6, 4, 0, 1, 0.864959, 25.1722),
                (7, 2, 0, 0, 0.0, 0.0),
            ],
        ),
    ],
)
def test_customer_values(spark, shop, rules, expected):
    purchases = read_purchases(spark, shop)
    periods = build_labelled_periods(purchases, rules, Settings())
    values_df = value_customers(
        periods, DEFAULT_MODEL, purchases.today, rules, Settings()
    )
    columns = [
        "cust_key",
        "currentperiod",
        "churned",
        "remain_life",
        "alive_pr_rescale",
        "clv_hat",
    ]
    assert_rows(values_df.select(columns), expected, tolerance=1e-5)


def test_interpurchase_stats_use_week_of_year(spark, shop):
    stats_df = gaps.interpurchase_stats(spark, shop).select(
        "cust_key", "lifetime", "muperiod", "sdperiod"
    )
    expected = [
        (1, 53, 0, 49.4099),
        (2, 7, 3, 1.4142),
        (3, 6, 5, 116.0),
        (4, 46, -22, 31.8198),
        (5, 1, 0, 116.0),
        (6, 19, 9, 0.0),
        (7, 22, 21, 116.0),
    ]
    assert_rows(stats_df, expected, tolerance=1e-4)


def test_interpurchase_bands_clamp_at_zero_and_require_two_customers(spark, shop):
    expected = [
        (2, 2, 13.0, 11.3137, 0.0, 35.1749),
        (3, 3, -3.3333, 16.4418, 0.0, 28.8926),
        (4, 1, 0.0, None, None, None),
    ]
    assert_rows(gaps.interpurchase_bands(spark, shop), expected, tolerance=1e-4)
