"""Churn model diagnostics: thresholds, ranking quality, features, and generalisation across customers.

All of these use the corrected labels.
"""

from pyspark.sql import DataFrame, SparkSession

from tillworth.operators.churn import (
    CHURN_FEATURES,
    compare_nested_models,
    cross_validate,
    fit_per_segment,
)
from tillworth.operators.distributions import compute_histograms
from tillworth.operators.evaluation import (
    compute_feature_drift,
    gains_by_decile,
    compute_ranking_metrics,
    threshold_sweep,
)
from tillworth.operators.history import PERIOD_KEY, get_first_lines
from tillworth.operators.joins import join_large, union_by_name
from tillworth.operators.product_effects import fit_product_effects
from tillworth.operators.valuation import value_customers
from tillworth.plans.inputs import (
    build_labelled_periods,
    load_model,
    read_purchases,
    get_mature_periods,
)
from tillworth.settings import DEFAULTS, Rules, Settings
from tillworth.sources.models import save_coefficients
from tillworth.sources.output import Output
from tillworth.sources.scratch import materialize

SCORE_BINS = 30


def _load_labelled_periods(
    spark: SparkSession, source: str, settings: Settings
) -> DataFrame:
    return build_labelled_periods(
        read_purchases(spark, source), Rules.CORRECTED, settings
    )


def _load_scored_periods(
    spark: SparkSession, source: str, settings: Settings, model: str | None
) -> DataFrame:
    saved_model = load_model(spark, model)
    score_cols = {
        "score": saved_model.exact_log_odds(),
        "yhat": saved_model.probability(),
    }
    return _load_labelled_periods(spark, source, settings).withColumns(score_cols)


def churn_threshold_sweep(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    model: str | None = None,
    size: int = 200,
) -> DataFrame:
    """Compute a saved model's confusion matrix at thresholds starting from 0.001, in steps of 0.001."""
    return threshold_sweep(_load_scored_periods(spark, source, settings, model), size)


def churn_score_auc(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    model: str | None = None,
) -> DataFrame:
    """Measure a saved model's AUC and calibration, overall and per year."""
    return compute_ranking_metrics(
        _load_scored_periods(spark, source, settings, model),
        "array(string(year(ymo)), 'all')",
    )


def churn_score_deciles(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    model: str | None = None,
) -> DataFrame:
    """Compare a saved model's scores with observed churn by decile, to help choose a campaign targeting cutoff."""
    return gains_by_decile(_load_scored_periods(spark, source, settings, model))


def score_histograms(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    model: str | None = None,
) -> DataFrame:
    """Compute histograms of a saved model's churn scores, alive probabilities and resulting customer values."""
    purchases = read_purchases(spark, source)
    saved_model = load_model(spark, model)
    history_df = materialize(purchases.history())
    scores_df = history_df.select(saved_model.probability().alias("yhat")).selectExpr(
        "yhat", "1 - yhat AS alive_pr"
    )
    clv_df = value_customers(
        history_df, saved_model, purchases.today, Rules.CORRECTED, settings
    )
    return union_by_name(
        compute_histograms(scores_df, {"yhat": SCORE_BINS, "alive_pr": None}),
        compute_histograms(clv_df, {"alive_pr_rescale": None, "clv_hat": None}),
    )


def churn_model_comparison(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare nested models to measure each feature's contribution, including frequency, which the model omits."""
    return compare_nested_models(
        _load_labelled_periods(spark, source, settings),
        [*CHURN_FEATURES, "purchase_seq"],
    )


def churn_cross_validation(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    folds: int = 5,
) -> DataFrame:
    """Compute out-of-fold scores with folds grouped by customer, and write each fold's model and log loss."""
    out = Output(spark, output)
    labelled_df = _load_labelled_periods(spark, source, settings).select(
        *PERIOD_KEY, *CHURN_FEATURES, "churned"
    )
    scored_df, fold_models_df = cross_validate(labelled_df, folds, settings.seed)
    return out.write_all(scored_periods=scored_df, fold_models=fold_models_df)[
        "scored_periods"
    ]


def churn_model_by_order_type(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    min_per_label: int = 50,
) -> DataFrame:
    """Fit a separate churn model for each order type through which customers were acquired."""
    purchases = read_purchases(spark, source)
    labelled_df = build_labelled_periods(purchases, Rules.CORRECTED, settings)
    segmented_df = join_large(
        labelled_df, get_first_lines(purchases, ["order_type"]), "cust_key"
    )
    return fit_per_segment(segmented_df, "order_type", min_per_label)


def compute_churn_feature_drift(
    spark: SparkSession,
    source: str,
    model: str | None = None,
    baseline_months: int = 12,
) -> DataFrame:
    """Measure monthly feature and score drift against the preceding ``baseline_months``. No labels are required."""
    purchases = read_purchases(spark, source)
    scored_df = purchases.history().withColumn(
        "score", load_model(spark, model).exact_log_odds()
    )
    drift_df = compute_feature_drift(
        scored_df, [*CHURN_FEATURES, "score"], purchases.today, baseline_months
    )
    return drift_df.select(purchases.months.month().alias("ymo"), "*")


def product_churn_effects(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Estimate each product line's association with churn, controlling for the customer and the rest of the basket."""
    out = Output(spark, output)
    purchases = read_purchases(spark, source)
    fit = fit_product_effects(get_mature_periods(purchases, settings), purchases.lines)
    save_coefficients(
        spark, out.path("base_terms.json"), fit.base, converged=fit.converged
    )
    return out.write("product_effects", fit.effects)
