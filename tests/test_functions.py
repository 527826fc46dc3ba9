"""Test column expressions against pure Python reference implementations."""

import math
from datetime import date
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.brute_force import present_value
from tests.compare import assert_rows
from tests.made_up import BAD_DATE_KEYS
from tillworth import Rules, Settings
from tillworth.functions.calendar import running_week
from tillworth.functions.delimited import field_text, has_valid_quoting, split_fields
from tillworth.functions.literals import literal_table
from tillworth.functions.money import discounted_value
from tillworth.functions.numeric import log_gamma, logistic, rescale
from tillworth.operators.history import with_calendar


def _calendar_row(key):
    try:
        day = (
            date(key // 10000, key // 100 % 100, key % 100)
            if len(str(key)) == 8
            else None
        )
    except ValueError:
        day = None
    if day is None:
        return key, *[None] * 6
    year_start = date(day.year, 1, 1)
    week = (day - year_start).days // 7 + 1
    return (
        key,
        day,
        day.year,
        day.month,
        week,
        day.replace(day=1),
        (year_start - date(1970, 1, 1)).days // 7 + week - 1,
    )


def test_calendar_columns_for_common_leap_and_century_years(spark):
    years = (999, 1000, 1582, 1900, 1969, 2000, 2016, 2017, 9999, 10000)
    keys = [
        year * 10000 + month * 100 + day
        for year, month, day in product(years, range(14), range(33))
    ]
    keys += [*BAD_DATE_KEYS, 2**31 - 1, -(2**31)]
    calendar_df = with_calendar(
        literal_table(spark, zip(keys), "dt_key int")
    ).withColumn("running", running_week())
    assert_rows(calendar_df, map(_calendar_row, keys))


def _compute_discounted_values(spark, inputs, rules):
    df = literal_table(
        spark, inputs, "money double, periods int, churn double, discount double"
    )
    return df.withColumn("value", discounted_value(*map(F.col, df.columns), rules))


@pytest.mark.parametrize("rules", Rules)
def test_discounted_value_closed_form_matches_explicit_sum(spark, rules):
    rates = (0.0, 5e-324, 1e-17, 1e-9, 0.05, 1.0)
    inputs = list(product((100.0, -7.5), (0, 1, 2, 12, 5000), rates, rates))
    expected = [
        (*row, float(present_value(*row, rules is Rules.ORIGINAL))) for row in inputs
    ]
    assert_rows(_compute_discounted_values(spark, inputs, rules), expected)


@pytest.mark.parametrize("rules", Rules)
def test_discounted_value_propagates_nulls_even_with_zero_periods(spark, rules):
    inputs = [
        (None, 0, 0.1, 0.1),
        (1.0, None, 0.1, 0.1),
        (1.0, 0, None, 0.1),
        (1.0, 0, 0.1, None),
    ]
    assert {
        row.value for row in _compute_discounted_values(spark, inputs, rules).collect()
    } == {None}


def test_discounted_value_matches_known_result(spark):
    assert _compute_discounted_values(
        spark, [(100.0, 12, 0.112, 0.05)], Rules.ORIGINAL
    ).first().value == pytest.approx(503.719935)


def test_logistic_saturates_at_extreme_log_odds(spark):
    df = literal_table(spark, [(-1e300,), (0.0,), (1e300,), (None,)], "x double")
    assert_rows(df.select(logistic(F.col("x"))), [(0.0,), (0.5,), (1.0,), (None,)])


def test_rescale_returns_half_for_zero_width_range(spark):
    rows = [(3.0, 2.0, 6.0), (2.0, 2.0, 2.0), (None, 2.0, 2.0), (None, None, None)]
    df = literal_table(spark, rows, "x double, low double, high double")
    assert_rows(
        df.select(rescale(*map(F.col, df.columns))), [(0.25,), (0.5,), (None,), (None,)]
    )


def test_log_gamma(spark):
    inputs = (1e-7, 0.01, 0.5, 1.5, 7.0, 123.4, 1e7)
    df = literal_table(spark, zip(inputs), "x double")
    assert_rows(df.select("x", log_gamma("x")), [(x, math.lgamma(x)) for x in inputs])


def _reference_split_fields(line):
    """Parse a CSV line character by character and return its fields, or None if the quoting is invalid."""
    fields, text, state = [], "", "start"
    for character in line + ",":
        if state == "quoted":
            state, text = (
                ("closing", text) if character == '"' else (state, text + character)
            )
        elif character == ",":
            fields.append(None if text in ("", "NA") else text)
            state, text = "start", ""
        elif character == '"' and state != "plain":
            state, text = "quoted", text + '"' * (state == "closing")
        elif state == "closing":
            return None
        else:
            state, text = "plain", text + character
    return fields if state == "start" else None


def test_split_fields_matches_reference_parser_on_all_short_lines(spark):
    lines = [
        "".join(tokens)
        for length in range(8)
        for tokens in product(('"', ",", "NA", "\n"), repeat=length)
    ]
    valid_df = literal_table(spark, zip(lines), "line string").filter(
        has_valid_quoting(F.col("line"), ",")
    )
    fields_df = valid_df.select(
        "line", F.posexplode(split_fields(F.col("line"), ",")).alias("place", "field")
    )
    expected = [
        (line, *field)
        for line in lines
        for field in enumerate(_reference_split_fields(line) or [])
    ]
    assert_rows(fields_df.withColumn("field", field_text("field")), expected)


@pytest.mark.parametrize(
    "setting",
    [{"train_fraction": 70}, {"discount_rate": math.nan}, {"churn_after": -1}],
)
def test_rejects_out_of_range_settings(setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        Settings(**setting)
