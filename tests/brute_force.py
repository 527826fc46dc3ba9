"""NumPy and pandas reference implementations of calculations that cannot be expressed in SQL."""

import json
import math
from pathlib import Path

import numpy as np
import pandas as pd

from tests.compare import query_duckdb

FEATURES = ["timelag", "lifetime_seq", "gross"]
PERIOD = ["cust_key", "ymo", "week"]


def query_pandas(data_dir: str, sql: str) -> pd.DataFrame:
    """Run a DuckDB query and return a pandas DataFrame with the same Python types as Spark and Parquet produce."""
    result = query_duckdb(data_dir, sql)
    return pd.DataFrame(result.fetchall(), columns=result.columns)


def load_coefficients(path: Path) -> dict[str, float]:
    return json.loads(path.read_text())["coefficients"]


def design_matrix(df: pd.DataFrame, features: list[str] = FEATURES) -> np.ndarray:
    return np.column_stack([np.ones(len(df)), df[features].astype(float)])


def predict_probabilities(
    df: pd.DataFrame, beta, features: list[str] = FEATURES
) -> np.ndarray:
    return 0.5 * (1 + np.tanh(design_matrix(df, features) @ np.array(list(beta)) / 2))


def deviance(df: pd.DataFrame, beta, features: list[str] = FEATURES) -> float:
    df = df.dropna(subset="gross")
    eta = design_matrix(df, features) @ np.array(list(beta))
    return 2 * float(np.logaddexp(0, np.where(df.churned == 1, -eta, eta)).sum())


def logistic_fit(
    df: pd.DataFrame, features: list[str] = FEATURES
) -> tuple[np.ndarray, np.ndarray]:
    """Return coefficients and standard errors from a damped Newton fit on rows with non-null ``gross``."""
    df = df.dropna(subset="gross")
    x = design_matrix(df, features)
    beta = np.zeros(len(features) + 1)
    for _ in range(400):
        p = 0.5 * (1 + np.tanh(x @ beta / 2))
        fisher_information = (x.T * p * (1 - p)) @ x
        beta += 0.3 * np.linalg.solve(
            fisher_information, x.T @ (df.churned.to_numpy() - p)
        )
    return beta, np.sqrt(np.diag(np.linalg.inv(fisher_information)))


def present_value(
    cash_flow: float, n_periods: int, churn: float, discount: float, original: bool
) -> float:
    periods = (0, 1) if original and n_periods == 0 else range(1, n_periods + 1)
    return (
        math.nan
        if math.isnan(cash_flow + churn)
        else sum(cash_flow * ((1 + discount) * (1 + churn)) ** -t for t in periods)
    )


def customer_values(
    labels: pd.DataFrame,
    lifetimes: pd.DataFrame,
    beta,
    original: bool,
    discount: float = 0.05,
    extension: int = 12,
) -> pd.DataFrame:
    """Compute each customer's lifetime value from labelled periods, lifetimes and model coefficients."""
    p_alive = 1 - predict_probabilities(labels, beta)
    scored = labels.assign(
        alive=(p_alive - np.nanmin(p_alive)) / (np.nanmax(p_alive) - np.nanmin(p_alive))
    )
    sort_cols = ["week", "ymo"] if original else ["purchase_seq"]
    latest = (
        scored.sort_values(sort_cols)
        .drop_duplicates("cust_key", keep="last")
        .set_index("cust_key")
        .sort_index()
    )
    clv_df = lifetimes.set_index("cust_key").sort_index()
    clv_df["est_lifetime"] = est_lifetime = math.ceil(clv_df.lifetime.mean())
    remaining = est_lifetime - clv_df.lifetime
    clv_df["remain_life"] = np.where(
        remaining >= 0, remaining, clv_df.lifetime + extension
    )
    clv_df["alive_pr_rescale"] = (
        latest.alive.where(latest.churned == clv_df.churned)
        if original
        else latest.alive
    )
    clv_df["clv_hat"] = [
        present_value(
            row.mupurchase,
            row.remain_life,
            1 - row.alive_pr_rescale,
            discount,
            original,
        )
        for row in clv_df.itertuples()
    ]
    return clv_df[
        [
            "mupurchase",
            "histvalue",
            "lifetime",
            "est_lifetime",
            "remain_life",
            "alive_pr_rescale",
            "clv_hat",
        ]
    ]


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    """Compute ROC AUC by brute force, as the fraction of positive-negative pairs that are ranked correctly."""
    margins = (
        scores[labels == 1].to_numpy()[:, None]
        - scores[labels == 0].to_numpy()[None, :]
    )
    return float((1 + np.sign(margins).mean()) / 2)


def assert_same_table(
    actual: pd.DataFrame, expected: pd.DataFrame, tolerance: float = 1e-8
) -> None:
    """Assert that two numeric DataFrames have the same index, columns and values (including NaNs) within tolerance."""
    actual = actual.sort_index()
    expected = expected.sort_index()
    assert (list(actual.index), list(actual.columns)) == (
        list(expected.index),
        list(expected.columns),
    )
    np.testing.assert_allclose(
        actual.astype(float), expected.astype(float), rtol=tolerance, atol=tolerance
    )
