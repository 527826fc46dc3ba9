"""Tests for model promotion, CLV backfills and product churn effects."""

import math
from functools import partial

import numpy as np
import pandas as pd
import pytest

from tests.brute_force import (
    PERIOD,
    design_matrix,
    deviance,
    logistic_fit,
    query_pandas,
)
from tests.compare import assert_matches_sql, assert_rows
from tests.made_up import make_sale, write_tables
from tests.stops import crash_before_commit
from tillworth.functions.literals import literal_table
from tillworth.operators import product_effects
from tillworth.operators.churn import DEFAULT_MODEL
from tillworth.operators.history import ShortLogError
from tillworth.operators.logistic import SingleClassError
from tillworth.plans import diagnostics, publishing, publishing_sql, valuation
from tillworth.plans.history_sql import DATED_LINES
from tillworth.plans.lifetimes_sql import CORRECTED_LABELS
from tillworth.sources.stored import StoredTable

SETTLED_LABELS_SQL = f"""
FROM (SELECT *, max(j) OVER () - 9 AS last_settled FROM ({CORRECTED_LABELS}))
WHERE j <= last_settled AND gross IS NOT NULL"""


def test_promotion_publishes_best_model_and_clv_atomically(
    spark, small_retail, tmp_path
):
    promote = partial(publishing.churn_model_promotion, spark, small_retail)
    published_path = tmp_path / "customer_values"
    crash_before_commit("customer_values", partial(promote, str(tmp_path)))
    with pytest.raises(FileNotFoundError):
        valuation.clv_saved_model(spark, small_retail, model=str(published_path))

    labels_pdf = query_pandas(small_retail, SETTLED_LABELS_SQL)
    is_training = labels_pdf.j <= math.ceil(0.7 * labels_pdf.last_settled[0])
    test_pdf = labels_pdf[~is_training]
    report_df = promote(str(tmp_path))
    betas = {
        "retrained": logistic_fit(labels_pdf[is_training])[0].tolist(),
        "saved": DEFAULT_MODEL.coefficients.values(),
    }
    losses = {
        name: deviance(test_pdf, beta) / 2 / len(test_pdf)
        for name, beta in betas.items()
    }
    expected = [
        (name, *betas[name], len(test_pdf), loss, loss == min(losses.values()))
        for name, loss in losses.items()
    ]
    assert_rows(report_df.drop("total_clv"), expected, 1e-6)
    clv_rows = valuation.clv_saved_model(
        spark, small_retail, model=str(published_path)
    ).collect()
    assert_rows(StoredTable(spark, str(published_path)).read(), clv_rows)
    assert report_df.where("chosen").first().total_clv == pytest.approx(
        sum(row.clv_hat or 0 for row in clv_rows)
    )
    assert promote(model=str(published_path)).where("chosen").first().model == "saved"


def test_raises_without_test_months_or_churn_events(spark, tmp_path):
    no_churn_sales = [
        make_sale(month, 1, 20170001 + 100 * month, 5) for month in range(1, 12)
    ]
    for job in (publishing.churn_model_promotion, diagnostics.product_churn_effects):
        with pytest.raises(SingleClassError):
            job(
                spark,
                write_tables(tmp_path / job.__name__, transaction_lines=no_churn_sales),
            )
    source_with_churn = write_tables(
        tmp_path, transaction_lines=[*no_churn_sales, make_sale(0, 2, 20170101, 5)]
    )
    with pytest.raises(ShortLogError):
        publishing.churn_model_promotion(spark, source_with_churn)


def test_backfill_rewrites_only_uncommitted_and_changed_months(spark, tmp_path):
    sales = [make_sale(n, n % 4, 20170001 + 100 * (n % 6 + 1), n) for n in range(20)]
    table = StoredTable(spark, str(tmp_path / "out" / "value_history"))

    def backfill_and_get_rewritten_months(run_name, lines):
        previous_parts = table.latest.parts
        source = write_tables(tmp_path / run_name, transaction_lines=lines)
        history_df = publishing.clv_backfill(spark, source, str(tmp_path / "out"))
        assert_matches_sql(history_df, source, publishing_sql.VALUE_HISTORY)
        return sorted(
            int(month[-2:])
            for month, path in table.latest.parts.items()
            if path != previous_parts.get(month)
        )

    initial_backfill = partial(
        publishing.clv_backfill, spark, write_tables(tmp_path, transaction_lines=sales)
    )
    crash_before_commit(
        "value_history",
        partial(initial_backfill, str(tmp_path / "out"), months_per_commit=2),
        commits_allowed=1,
    )
    assert backfill_and_get_rewritten_months("resumed", sales) == [3, 4, 5, 6]
    assert (
        backfill_and_get_rewritten_months("again", sales) == []
        and table.latest.version == 2
    )
    with_late_sale = [*sales, make_sale(99, 1, 20170520, 8)]
    assert backfill_and_get_rewritten_months("late", with_late_sale) == [5, 6]
    assert (
        backfill_and_get_rewritten_months(
            "without june", [line for line in with_late_sale if line[2] < 20170601]
        )
        == []
    )


@pytest.mark.parametrize("tables", ["small_retail", "awkward"])
def test_product_effects_match_l2_regularised_reference_fit(
    spark, request, tables, tmp_path
):
    source = request.getfixturevalue(tables)
    labels_pdf = query_pandas(source, SETTLED_LABELS_SQL).set_index(PERIOD)
    lines_pdf = query_pandas(source, DATED_LINES)
    product_flags = (
        lines_pdf.groupby([*PERIOD, "product_desc"])
        .size()
        .unstack()
        .reindex(labels_pdf.index)
        > 0
    ).astype(int)
    product_flags = product_flags.loc[:, product_flags.any()]
    x = np.hstack([design_matrix(labels_pdf), product_flags])
    penalty = np.diag([0] * 4 + [1] * product_flags.shape[1])
    beta = np.zeros(x.shape[1])
    for _ in range(400):
        p = 0.5 * (1 + np.tanh(x @ beta / 2))
        gradient = x.T @ (labels_pdf.churned.values - p) - penalty @ beta
        beta += 0.3 * np.linalg.solve((x.T * p * (1 - p)) @ x + penalty, gradient)

    actual = (
        diagnostics.product_churn_effects(spark, source, str(tmp_path))
        .toPandas()
        .set_index("product_desc")
    )
    expected = pd.DataFrame(
        {
            "n": product_flags.sum(),
            "churned": product_flags.T @ labels_pdf.churned,
            "effect": beta[4:],
        }
    )
    np.testing.assert_allclose(actual.sort_index(), expected.sort_index(), atol=2e-3)
    assert '"converged": true' in (tmp_path / "base_terms.json").read_text()


def test_product_effects_report_non_convergence(
    spark, small_retail, tmp_path, monkeypatch
):
    monkeypatch.setattr(product_effects, "MAX_PASSES", 1)
    diagnostics.product_churn_effects(spark, small_retail, str(tmp_path))
    assert '"converged": false' in (tmp_path / "base_terms.json").read_text()


def test_max_size_product_model_does_not_inline_coefficients_in_plan(spark, capsys):
    last_term = product_effects.MAX_PRODUCT_LINES
    beta = np.random.default_rng(0).normal(size=last_term + 1)
    beta[[0, last_term]] = 0, 800
    # The intercept-only row has a predicted probability of 0.5; the other has probability 1 but a label of 0.
    rows = [(1, [(0, 1.0)]), (0, [(0, 1.0), (last_term, 2.0)])]
    train_df = literal_table(
        spark, rows, "churned int, terms array<struct<term: int, x: double>>"
    ).repartition(4)
    sums_df = product_effects._aggregate_by_term(
        train_df, spark.sparkContext.broadcast(beta)
    )
    np.testing.assert_allclose(
        sorted(sums_df.collect()),
        [(0, math.log(2) + 1600, 0.5, 0.25), (last_term, 1600, 2, 0)],
    )
    sums_df.explain()
    assert len(capsys.readouterr().out) < 10_000
