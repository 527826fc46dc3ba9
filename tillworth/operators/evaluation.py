"""Classification metrics and feature drift for the churn model."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworth.functions.literals import literal_table
from tillworth.operators.ranking import with_preceding_weight
from tillworth.sources.scratch import materialize


def threshold_sweep(scored_df: DataFrame, n_thresholds: int) -> DataFrame:
    """Compute the confusion matrix, precision and recall of ``yhat`` at thresholds 0.001, 0.002 and so on.

    Rows are pre-aggregated by the number of thresholds they exceed, so only those counts are exploded per threshold.
    """
    nearest_step = "int(rint(yhat * 1000))"
    counts = (
        scored_df.filter("yhat IS NOT NULL")
        .groupBy(
            F.expr(
                f"least({nearest_step} - int(yhat <= {nearest_step} / 1000), {n_thresholds}) AS exceeded"
            ),
            "churned",
        )
        .agg(F.expr("count(*) AS n"))
        .unionByName(
            literal_table(
                scored_df.sparkSession,
                [(0, 0, 0)],
                "exceeded int, churned int, n bigint",
            )
        )
    )
    confusion_matrix = (
        counts.selectExpr("*", f"explode(sequence(1, {n_thresholds})) AS step")
        .groupBy("step")
        .agg(
            F.expr("sum(IF(exceeded >= step AND churned = 1, n, 0)) AS tp"),
            F.expr("sum(IF(exceeded >= step AND churned = 0, n, 0)) AS fp"),
            F.expr("sum(IF(exceeded < step AND churned = 1, n, 0)) AS fn"),
            F.expr("sum(IF(exceeded < step AND churned = 0, n, 0)) AS tn"),
        )
    )
    return confusion_matrix.selectExpr(
        "CAST(step * 0.001BD AS decimal(4,3)) AS threshold",
        "* EXCEPT (step)",
        "try_divide(tp, tp + fp) AS precision_rate",
        "try_divide(tp, tp + fn) AS recall_rate",
    )


def _aggregate_by_score(scored_df: DataFrame, scopes_sql: str) -> DataFrame:
    """Count churned and retained rows and sum ``yhat`` per scope and distinct ``score``."""
    return (
        scored_df.filter("score IS NOT NULL")
        .selectExpr("score", "churned", "yhat", f"explode({scopes_sql}) AS scope")
        .groupBy("scope", "score")
        .agg(
            F.expr("sum(churned) AS positives"),
            F.expr("sum(1 - churned) AS negatives"),
            F.expr("sum(yhat) AS yhat"),
        )
    )


def compute_ranking_metrics(scored_df: DataFrame, scopes_sql: str) -> DataFrame:
    """Compute the row counts, mean ``yhat`` and exact ROC AUC of ``score`` for each scope.

    ``scopes_sql`` is a SQL expression for the array of scopes a row belongs to. AUC is the fraction of
    (churned, retained) pairs in which the churned row scores higher, with ties counting as half. It is computed
    from the cumulative count of retained rows below each distinct score, which avoids a cross join.
    """
    concordant_pairs = "sum(positives * (weight_before + negatives / 2))"
    return (
        with_preceding_weight(
            _aggregate_by_score(scored_df, scopes_sql), "scope", "score", "negatives"
        )
        .groupBy("scope")
        .agg(
            F.expr("sum(positives + negatives) AS n_rows"),
            F.expr("sum(positives) AS positives"),
            F.expr("sum(yhat) / sum(positives + negatives) AS mean_yhat"),
            F.expr(
                f"try_divide({concordant_pairs}, double(sum(positives)) * sum(negatives)) AS auc"
            ),
        )
    )


def gains_by_decile(scored_df: DataFrame) -> DataFrame:
    """Compare predicted and observed churn per decile, in descending order of ``score``.

    Tied rows are all assigned to the decile of the first. ``lift`` is a decile's churn rate divided by the overall
    rate, and ``cum_recall`` is the fraction of all churned rows captured up to and including that decile.
    """
    counts = _aggregate_by_score(scored_df, "array('all')").selectExpr(
        "*", "-score AS safety", "positives + negatives AS n"
    )
    deciles = (
        with_preceding_weight(counts, "scope", "safety", "n")
        .groupBy(F.expr("int(1 + 10 * weight_before div group_weight) AS decile"))
        .agg(
            F.expr("sum(n) AS n_rows"),
            F.expr("sum(positives) AS positives"),
            F.expr("sum(yhat) AS expected"),
        )
    )
    # These unpartitioned windows are safe because they cover at most ten rows.
    return deciles.selectExpr(
        "* EXCEPT (expected)",
        "expected / n_rows AS mean_yhat",
        "positives / n_rows AS churn_rate",
        "try_divide(positives / n_rows * sum(n_rows) OVER (), sum(positives) OVER ()) AS lift",
        "try_divide(sum(positives) OVER (ORDER BY decile), sum(positives) OVER ()) AS cum_recall",
    )


def log_loss(log_odds: Column) -> Column:
    """Return the per-row negative log-likelihood of the ``churned`` label, without overflow or clipping."""
    return F.log1p(F.exp(-F.abs(log_odds))) + F.greatest(
        log_odds * (1 - 2 * F.col("churned")), F.lit(0.0)
    )


def compute_feature_drift(
    periods_df: DataFrame,
    features: Sequence[str],
    current_month: int,
    baseline_months: int,
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance per month ``j`` and feature against the pooled preceding months.

    Rows are first aggregated to value counts. Each distinct value is weighted by its relative frequency in the month
    minus that in the baseline, scaled to integers. The distance is the maximum absolute cumulative sum of those
    weights, with the scaling removed.
    """
    map_entries = ", ".join(f"'{name}', {name}" for name in features)
    unpivoted_df = periods_df.selectExpr(
        "j", f"explode(map({map_entries})) AS (feature, value)"
    )
    value_counts = materialize(unpivoted_df.groupBy("j", "feature", "value").count())

    def pool_counts(counts: DataFrame, *keys: str) -> DataFrame:
        exploded_df = counts.selectExpr(
            "*",
            f"explode(sequence(j, least(j + {baseline_months}, {current_month}))) AS month",
        )
        return exploded_df.groupBy(
            F.expr("struct(month AS j, feature) AS series"), *keys
        ).agg(
            F.expr("sum(IF(j = month, count, 0)) AS own"),
            F.expr("sum(IF(j < month, count, 0)) AS before"),
        )

    # The sample sizes have only one row per month and feature, so they are small enough to broadcast.
    totals = value_counts.groupBy("j", "feature").agg(
        F.expr("sum(IF(value IS NULL, 0, count)) AS count")
    )
    sample_sizes = materialize(
        pool_counts(totals).toDF("series", "n_rows", "n_baseline")
    )
    weights_df = (
        pool_counts(value_counts.filter("value IS NOT NULL"), "value")
        .join(F.broadcast(sample_sizes), "series")
        .selectExpr(
            "series",
            "value",
            "CAST(own AS decimal(18,0)) * n_baseline - CAST(before AS decimal(18,0)) * n_rows AS step",
        )
    )
    cumulative_df = with_preceding_weight(weights_df, "series", "value", "step")
    max_cdf_gaps = cumulative_df.groupBy("series").agg(
        F.expr("double(max(abs(weight_before + step))) AS gap")
    )
    return sample_sizes.join(max_cdf_gaps, "series", "left").selectExpr(
        "series.feature",
        "series.j",
        "n_rows",
        "n_baseline",
        "try_divide(gap, double(n_rows) * n_baseline) AS distance",
    )
