"""Test the command-line interface."""

import re
from pathlib import Path

import pandas as pd
import pytest

from tests.compare import assert_matches_sql
from tests.made_up import make_sale, write_tables
from tillworth.cli import jobs, main
from tillworth.plans import (
    exports_sql,
    history_sql,
    profile_sql,
    refresh_sql,
    valuation_sql,
)


def test_readme_lists_every_job():
    readme = (Path(__file__).parent.parent / "README.md").read_text()
    assert set(jobs()) <= set(re.findall(r"`(\w+)`", readme))


def test_job_writes_expected_output_tables(spark, awkward, tmp_path):
    assert main(["arithmetic_clv", "--input", awkward, "--output", str(tmp_path)]) == 0
    expected = {
        "arithmetic_clv": valuation_sql.BASELINE_VALUES,
        "purchase_history_monthly": history_sql.MONTHLY_HISTORY,
        "sales_profile": profile_sql.SALES_PROFILE,
        "top_skus": profile_sql.TOP_SKUS,
        "top_products": profile_sql.TOP_PRODUCTS,
        "order_type_mix": profile_sql.ORDER_TYPE_MIX,
    }
    assert {path.name for path in tmp_path.iterdir()} == set(expected)
    for name, sql in expected.items():
        assert_matches_sql(spark.read.parquet(str(tmp_path / name)), awkward, sql)


def test_output_is_named_after_job_and_respects_settings(spark, awkward, tmp_path):
    main(
        [
            "customer_lifetime_corrected",
            "--input",
            awkward,
            "--output",
            str(tmp_path),
            "--churn-after",
            "20",
        ]
    )
    customers = pd.read_parquet(tmp_path / "customer_lifetime_corrected")
    assert list(customers.churned) == list(customers.currentperiod > 20)


def test_job_parameters_are_exposed_as_cli_options(spark, awkward, tmp_path):
    main(
        [
            "history_since_cutoff",
            "--input",
            awkward,
            "--output",
            str(tmp_path),
            "--since",
            "2018-05-01",
        ]
    )
    assert (
        str(pd.read_parquet(tmp_path / "history_since_cutoff").ymo.min())
        == "2018-05-01"
    )


def test_known_error_prints_message_and_returns_nonzero_exit_code(
    spark, tmp_path, capsys
):
    source = write_tables(tmp_path, transaction_lines=[make_sale(1, 1, 20170101, 5)])
    assert (
        main(["customer_clv", "--input", source, "--output", str(tmp_path / "out")])
        == 1
    )
    assert "one class" in capsys.readouterr().err


def test_out_of_range_setting_is_usage_error(capsys):
    with pytest.raises(SystemExit):
        main(
            ["customer_clv", "--input", "in", "--output", "out", "--discount-rate", "5"]
        )
    assert "discount_rate must lie between 0 and 1" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("job", "lines"),
    [
        ("load_tab_exports", exports_sql.TAB_RECORDS),
        ("export_load_resume", exports_sql.LOADED_RECORDS),
        ("merge_line_feed", refresh_sql.MERGED_LINES),
    ],
    ids=["plain", "appended", "upserted"],
)
def test_sales_lines_output_is_valid_input_for_downstream_job(
    spark, small_retail, tmp_path, job, lines
):
    main(
        [
            job,
            "--input",
            small_retail,
            "--output",
            str(tmp_path / "first"),
            "--show",
            "0",
        ]
    )
    main(
        [
            "clv_saved_model",
            "--input",
            str(tmp_path / "first" / "sales_lines"),
            "--output",
            str(tmp_path / "next"),
        ]
    )
    values = spark.read.parquet(str(tmp_path / "next" / "customer_values"))
    assert_matches_sql(
        values, small_retail, valuation_sql.build_saved_model_values_sql(f"({lines})")
    )
