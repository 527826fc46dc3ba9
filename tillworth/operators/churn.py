"""Churn model training and scoring, with cross-validation, nested model comparison and per-segment fits."""

import math
from collections.abc import Sequence
from itertools import accumulate, batched

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillworth.functions.literals import literal_table
from tillworth.functions.numeric import flag_above, logistic, rescale
from tillworth.operators.evaluation import log_loss
from tillworth.operators.joins import union_by_name
from tillworth.operators.logistic import (
    INTERCEPT,
    LogisticFit,
    LogisticModel,
    aggregate_binomial_counts,
    fit_logistic,
    fit_logistic_models,
)
from tillworth.operators.sampling import with_customer_fold, with_training_flag
from tillworth.settings import Settings
from tillworth.sources.scratch import materialize

# Recency, tenure and monetary value: the history columns used as churn model features.
CHURN_FEATURES = ("timelag", "lifetime_seq", "gross")

# Default coefficients for routine scoring when no saved model is specified.
DEFAULT_MODEL = LogisticModel(
    {INTERCEPT: -3.0, "timelag": 0.2, "lifetime_seq": -0.1, "gross": -0.01}
)

MODELS_PER_FIT = 1000


def train_churn_model(
    labelled_df: DataFrame, keys: Sequence[str], settings: Settings
) -> tuple[DataFrame, LogisticFit]:
    """Make a train/test split and fit on the training set. Return all rows with ``is_train``, and the fit."""
    split_df = with_training_flag(
        labelled_df, keys, settings.train_fraction, settings.seed
    )
    return split_df, fit_logistic(
        split_df.filter("is_train"), CHURN_FEATURES, "churned"
    )


def model_summary(spark: SparkSession, fit: LogisticFit, n_train: int) -> DataFrame:
    """Return one row per term with its estimate, its Wald test and the overall fit statistics."""
    fit_stats = (
        fit.null_deviance,
        fit.deviance,
        fit.n_rows - 1,
        fit.n_rows - fit.n_estimated,
        fit.deviance + 2 * fit.n_estimated,
        fit.iterations,
    )
    rows = []
    for term, estimate in fit.model.coefficients.items():
        z_value = None if estimate is None else estimate / fit.std_errors[term]
        p_value = None if estimate is None else math.erfc(abs(z_value) / math.sqrt(2))
        rows.append(
            (
                term,
                n_train,
                estimate,
                fit.std_errors[term],
                z_value,
                p_value,
                *fit_stats,
            )
        )
    return literal_table(
        spark,
        rows,
        """term string, n_train bigint, estimate double, std_error double, z_value double, p_value double,
           null_deviance double, residual_deviance double, df_null bigint, df_residual bigint, aic double,
           iterations int""",
    )


def score(df: DataFrame, model: LogisticModel, threshold: float) -> DataFrame:
    """Add the churn probability ``yhat`` and the flag ``churn_pred``. Both are null if a feature is null."""
    return df.withColumn("yhat", model.probability()).withColumn(
        "churn_pred", flag_above("yhat", threshold)
    )


def with_alive_probability(scored_df: DataFrame) -> DataFrame:
    """Add ``alive_pr`` and ``alive_pr_rescale``, the same value min-max scaled to [0, 1] across all rows.

    The min and max come from a scalar subquery, which reuses the upstream shuffle.
    """
    alive_df = scored_df.selectExpr("*", "1 - yhat AS alive_pr")
    min_max = alive_df.selectExpr(
        "struct(min(alive_pr) AS lowest, max(alive_pr) AS highest)"
    ).scalar()
    rescaled = rescale(
        F.col("alive_pr"), F.col("_range.lowest"), F.col("_range.highest")
    )
    return (
        alive_df.withColumn("_range", min_max)
        .withColumn("alive_pr_rescale", rescaled)
        .drop("_range")
    )


def compare_nested_models(labelled_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the deviance and AIC of nested models, starting intercept-only and adding one feature at a time."""
    # Model k uses the first k features. The rest are set to zero, so the fit drops them as redundant.
    binomial_counts = (
        aggregate_binomial_counts(labelled_df, features, "churned")
        .selectExpr("*", f"explode(sequence(0, {len(features)})) AS model")
        .withColumns(
            {
                name: F.expr(f"IF(model > {i}, {name}, 0D)")
                for i, name in enumerate(features)
            }
        )
    )
    fits = fit_logistic_models(binomial_counts, features, len(features) + 1)
    # Adding a feature cannot increase the deviance; the running minimum enforces this despite floating-point noise.
    deviances = accumulate((fit.deviance for fit in fits), min)
    rows = [
        (n_terms, term, fits[0].n_rows, deviance, deviance + 2 * n_terms)
        for n_terms, (term, deviance) in enumerate(
            zip([INTERCEPT, *features], deviances, strict=True), 1
        )
    ]
    schema = (
        "n_terms int, added_term string, n_rows bigint, deviance double, aic double"
    )
    return literal_table(labelled_df.sparkSession, rows, schema)


def cross_validate(
    labelled_df: DataFrame, n_folds: int, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Compute out-of-fold predictions using k-fold cross-validation grouped by customer.

    Return the rows with ``fold`` and ``yhat``, and one row per fold with its coefficients and log loss.
    """
    folds_df = materialize(with_customer_fold(labelled_df, n_folds, seed))
    binomial_counts = aggregate_binomial_counts(
        folds_df, CHURN_FEATURES, "churned", by=["fold"]
    ).selectExpr(
        "*", f"explode(array_remove(sequence(0, {n_folds - 1}), fold - 1)) AS model"
    )
    models = [
        fit.model
        for fit in fit_logistic_models(binomial_counts, CHURN_FEATURES, n_folds)
    ]
    holdout_log_odds = F.coalesce(
        *(F.when(F.col("fold") == n, m.log_odds()) for n, m in enumerate(models, 1))
    )
    scored_df = folds_df.withColumn("_eta", holdout_log_odds)
    losses = scored_df.groupBy("fold").agg(
        F.expr("count(_eta) AS n_holdout"),
        F.avg(log_loss(F.col("_eta"))).alias("log_loss"),
    )
    coefficients = literal_table(
        labelled_df.sparkSession,
        [(fold, *model.coefficients.values()) for fold, model in enumerate(models, 1)],
        f"fold int, {_coefficient_schema()}",
    )
    return scored_df.withColumn("yhat", logistic(F.col("_eta"))).drop(
        "_eta"
    ), coefficients.join(losses, "fold", "left")


def fit_per_segment(
    labelled_df: DataFrame,
    segment_column: str,
    min_per_label: int,
    models_per_fit: int = MODELS_PER_FIT,
) -> DataFrame:
    """Fit one churn model per distinct value of a string column, including null.

    A segment with fewer than ``min_per_label`` rows of either label is reported with counts but no model. Redundant
    features get a coefficient of 0. Segments are fitted in batches of ``models_per_fit``, which bounds the data
    broadcast and collected regardless of the column's cardinality.
    """
    spark = labelled_df.sparkSession
    # Keep rows with a null gross as zero counts, so that a segment containing only such rows is still reported.
    features = [F.expr(f"double({name}) AS {name}") for name in CHURN_FEATURES]
    binomial_counts = materialize(
        labelled_df.groupBy(segment_column, *features).agg(
            F.expr("count(gross) AS trials"),
            F.expr("count_if(churned = 1 AND gross IS NOT NULL) AS positives"),
        )
    )
    sizes = binomial_counts.groupBy(segment_column).agg(
        F.expr("sum(trials) AS n_rows"), F.expr("sum(positives) AS positives")
    )
    eligible_df = sizes.filter(
        f"least(positives, n_rows - positives) >= {max(min_per_label, 1)}"
    ).select(segment_column)
    schema = f"_segment string, deviance double, {_coefficient_schema()}"
    batch_results = [
        materialize(
            literal_table(
                spark, _fit_segments(binomial_counts, segment_column, batch), schema
            )
        )
        for batch in batched(eligible_df.toLocalIterator(), models_per_fit)
    ]
    models_df = union_by_name(literal_table(spark, [], schema), *batch_results)
    return sizes.join(models_df, _segment_join_condition(segment_column), "left").drop(
        "_segment"
    )


def _fit_segments(
    binomial_counts: DataFrame, segment_column: str, batch: Sequence[Row]
) -> list[tuple]:
    segments = [row[0] for row in batch]
    model_ids = literal_table(
        binomial_counts.sparkSession, enumerate(segments), "model int, _segment string"
    )
    train_df = binomial_counts.filter("trials > 0").join(
        F.broadcast(model_ids), _segment_join_condition(segment_column)
    )
    fits = fit_logistic_models(
        materialize(train_df.drop(segment_column, "_segment")),
        CHURN_FEATURES,
        len(segments),
    )
    return [
        (
            segment,
            fit.deviance,
            *(value or 0.0 for value in fit.model.coefficients.values()),
        )
        for segment, fit in zip(segments, fits, strict=True)
    ]


def _segment_join_condition(segment_column: str) -> Column:
    return F.expr(f"{segment_column} <=> _segment")


def _coefficient_schema() -> str:
    return ", ".join(f"b_{term} double" for term in (INTERCEPT, *CHURN_FEATURES))
