"""Test the hazard model against a fit over explicit risk sets, known coefficients and hand-computed examples."""

import json
import math

import numpy as np
import pytest

from tests.compare import assert_rows, query_duckdb
from tests.made_up import make_sale, write_tables
from tillworth.functions.literals import literal_table
from tillworth.operators.hazard import fit_hazard
from tillworth.operators.history import ShortLogError
from tillworth.plans.forecasts import fit_repurchase_hazard
from tillworth.plans.gaps_sql import GAPS
from tillworth.plans.history_sql import PURCHASE_HISTORY

DURATIONS_SQL = f"""
SELECT cust_key, lead(running_week) OVER timeline IS NOT NULL AS ended,
       coalesce(lead(running_week) OVER timeline, max(running_week) OVER ()) - running_week AS weeks,
       timelag, ln(purchase_seq) AS log_purchases, ln(1 + IF(gross < 0, 0, gross)) AS log_gross
FROM ({PURCHASE_HISTORY}) JOIN (SELECT cust_key, ymo, week, running_week FROM ({GAPS})) USING (cust_key, ymo, week)
WINDOW timeline AS (PARTITION BY cust_key ORDER BY ymo, week)"""
DURATION_SCHEMA = (
    "weeks int, ended boolean, timelag double, log_purchases double, log_gross double"
)


def _fit_over_risk_sets(durations, is_event, x):
    beta = np.zeros(3)
    event_times = np.unique(durations[is_event])
    for _ in range(12):
        gradient, information, risk_scores = (
            x[is_event].sum(axis=0),
            np.zeros((3, 3)),
            np.exp(x @ beta),
        )
        for t in event_times:
            at_risk = durations >= t
            n_events = np.sum(is_event & (durations == t))
            gradient -= n_events * np.average(
                x[at_risk], axis=0, weights=risk_scores[at_risk]
            )
            information += n_events * np.cov(
                x[at_risk].T, aweights=risk_scores[at_risk], bias=True
            )
        beta += np.linalg.solve(information, gradient)
    baseline_hazard = np.array(
        [
            np.sum(is_event & (durations == t)) / risk_scores[durations >= t].sum()
            for t in event_times
        ]
    )
    return beta, lambda t: baseline_hazard[event_times <= t].sum()


@pytest.mark.parametrize(("tables", "horizon"), [("retail", 13), ("awkward", 4)])
def test_probabilities_and_saved_model_match_reference_fit(
    spark, request, tmp_path, tables, horizon
):
    source = request.getfixturevalue(tables)
    durations_pdf = query_duckdb(source, DURATIONS_SQL).df()
    complete_pdf = durations_pdf.dropna()
    features = complete_pdf.to_numpy(float)[:, 3:]
    beta, cum_hazard = _fit_over_risk_sets(
        complete_pdf.weeks.to_numpy(), complete_pdf.ended.to_numpy(), features
    )

    def predict_repurchase(idle_weeks, x):
        horizon_hazard = cum_hazard(idle_weeks + horizon) - cum_hazard(idle_weeks)
        return (
            None
            if math.isnan(x[-1])
            else 1 - math.exp(-math.exp(beta @ x) * horizon_hazard)
        )

    expected = [
        (key, weeks, predict_repurchase(weeks, x))
        for key, is_event, weeks, *x in durations_pdf.itertuples(index=False)
        if not is_event
    ]
    assert_rows(
        fit_repurchase_hazard(spark, source, str(tmp_path), horizon), expected, 1e-6
    )
    saved_model = json.loads((tmp_path / "hazard_model.json").read_text())
    assert saved_model["converged"] and list(
        saved_model["coefficients"].values()
    ) == pytest.approx(beta, abs=1e-7)
    baseline = spark.read.parquet(str(tmp_path / "baseline_hazard")).collect()
    assert [row.cumulative_hazard for row in baseline] == pytest.approx(
        [cum_hazard(row.weeks) for row in baseline]
    )


def test_recovers_known_coefficients_under_heavy_censoring(spark):
    rng = np.random.default_rng(4)
    x = np.column_stack([rng.normal(size=(20_000, 2)), np.full(20_000, 0.1)])
    event_times = rng.exponential(300 / np.exp(x @ [0.7, -0.3, 0]))
    censor_times = rng.uniform(0, 400, 20_000)
    rows = zip(
        np.minimum(event_times, censor_times).astype(int).tolist(),
        (event_times < censor_times).tolist(),
        *x.T.tolist(),
        strict=True,
    )
    model = fit_hazard(literal_table(spark, rows, DURATION_SCHEMA))
    assert list(model.coefficients.values()) == [
        pytest.approx(0.7, abs=0.04),
        pytest.approx(-0.3, abs=0.04),
        0,
    ]
    assert model.converged


def test_reports_non_convergence_when_feature_perfectly_orders_durations(spark):
    model = fit_hazard(
        literal_table(
            spark, [(n, True, -float(n), 0.0, 0.0) for n in range(4)], DURATION_SCHEMA
        )
    )
    assert (
        not model.converged
        and model.coefficients["timelag"] > 10
        and np.isfinite(model.cumulative).all()
    )


def test_constant_features_give_empirical_hazard(spark, tmp_path):
    # The fit uses durations of 1, 3 and 2 weeks. The last is censored, and only the 3-week duration exceeds it.
    sales = [
        (1, 20170101, 5),
        (1, 20170108, None),
        (2, 20170101, 5),
        (2, 20170122, None),
        (3, 20170108, 5),
    ]
    source = write_tables(
        tmp_path,
        transaction_lines=[make_sale(n, *sale) for n, sale in enumerate(sales)],
    )
    assert_rows(
        fit_repurchase_hazard(spark, source),
        [(1, 2, None), (2, 0, None), (3, 2, 1 - math.exp(-1))],
    )


@pytest.mark.parametrize(
    "lines",
    [[], [make_sale(1, 1, 20170101, None), make_sale(2, 1, 20170201, 5)]],
    ids=["empty", "open"],
)
def test_raises_without_usable_repurchase_events(spark, tmp_path, lines):
    with pytest.raises(ShortLogError, match="bought again"):
        fit_repurchase_hazard(spark, write_tables(tmp_path, transaction_lines=lines))
