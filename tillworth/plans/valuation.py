"""End-to-end pipelines that compute customer lifetime value (CLV) from a sales log."""

from pyspark.sql import DataFrame, SparkSession

from tillworth.operators.churn import CHURN_FEATURES, score, with_alive_probability
from tillworth.operators.distributions import (
    compute_histograms,
    count_missing_values,
    numeric_summary,
)
from tillworth.operators.gaps import gap_bands, gap_statistics
from tillworth.operators.history import PERIOD_KEY, AggregatedPurchases
from tillworth.operators.joins import union_by_name
from tillworth.operators.lifetimes import LIFETIME_COLUMNS
from tillworth.operators.sampling import sample_rows
from tillworth.operators.validation import left_out_lines
from tillworth.operators.valuation import (
    VALUE_COLUMNS,
    baseline_values,
    value_customers,
)
from tillworth.plans.churn import train_and_save
from tillworth.plans.diagnostics import SCORE_BINS
from tillworth.plans.inputs import (
    build_labelled_lines,
    build_labelled_periods,
    load_model,
    read_purchases,
    read_aggregated_purchases,
    compute_corrected_customer_values,
)
from tillworth.plans.profile import write_profile
from tillworth.settings import DEFAULTS, Grain, Rules, Settings
from tillworth.sources.output import Output, run_concurrently
from tillworth.sources.tables import read_log


def arithmetic_clv(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the baseline CLV of an average customer and write it with the sales profile and monthly history."""
    writer = Output(spark, output)
    sales_log = read_log(spark, source)

    def write_baseline() -> DataFrame:
        purchases = AggregatedPurchases(sales_log)
        return writer.write_all(
            arithmetic_clv=baseline_values(
                purchases.periods(), settings.purchases_per_period
            ),
            purchase_history_monthly=purchases.history(Grain.MONTH).drop("timelag"),
        )["arithmetic_clv"]

    baseline, _ = run_concurrently(
        spark, write_baseline, lambda: write_profile(sales_log, writer)
    )
    return baseline


def _train_and_value(
    purchases: AggregatedPurchases,
    rules: Rules,
    grain: Grain,
    writer: Output,
    settings: Settings,
) -> dict[str, DataFrame]:
    """Label periods, train and apply the churn model, and compute CLV. Return the written tables by name."""
    labelled = build_labelled_periods(purchases, rules, settings, grain)
    training = train_and_save(labelled, ("cust_key", *grain.columns), writer, settings)
    values = value_customers(
        training.rows, training.model, purchases.today, rules, settings
    )
    return writer.write_all(
        left_out_lines=left_out_lines(purchases.totals),
        holdout_scores=score(
            training.rows.filter("NOT is_train"),
            training.model,
            settings.holdout_threshold,
        ),
        scored_periods=with_alive_probability(
            score(training.rows, training.model, settings.score_threshold)
        ),
        customer_lifetime=values.select(*LIFETIME_COLUMNS),
        customer_values=values.select(*VALUE_COLUMNS),
    )


def customer_clv(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    grain: Grain = Grain.MONTH_WEEK,
) -> DataFrame:
    """Train a churn model and compute CLV under the original rules, which skip most churned customers."""
    writer = Output(spark, output)
    purchases = read_aggregated_purchases(spark, source)
    return _train_and_value(purchases, Rules.ORIGINAL, grain, writer, settings)[
        "customer_values"
    ]


def customer_clv_corrected(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    grain: Grain = Grain.MONTH_WEEK,
) -> DataFrame:
    """Train a churn model on the corrected labels and compute each customer's CLV from their latest period."""
    writer = Output(spark, output)
    purchases = read_aggregated_purchases(spark, source)
    return _train_and_value(purchases, Rules.CORRECTED, grain, writer, settings)[
        "customer_values"
    ]


def compute_clv_with_line_model(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    rules: Rules = Rules.ORIGINAL,
) -> DataFrame:
    """Train the churn model on individual sales lines, then score the weekly histories and compute CLV."""
    writer = Output(spark, output)
    purchases = read_aggregated_purchases(spark, source)
    lines = build_labelled_lines(purchases, rules, settings).select(
        "line_id", "cust_key", *CHURN_FEATURES, "churned"
    )
    training = train_and_save(lines, ("line_id",), writer, settings)
    periods = build_labelled_periods(purchases, rules, settings)
    values = value_customers(
        periods, training.model, purchases.today, rules, settings
    ).select(*VALUE_COLUMNS)
    holdout = score(
        training.rows.filter("NOT is_train"), training.model, settings.holdout_threshold
    )
    written_values, *_ = run_concurrently(
        spark,
        lambda: writer.write("customer_values", values),
        lambda: writer.write("value_summary", numeric_summary(values, ["clv_hat"])),
        lambda: writer.write("holdout_scores", holdout),
    )
    return written_values


def report_clv_sample(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    size: int = 1000,
) -> DataFrame:
    """Run the full analysis under the original rules and report CLV for a sample of customers.

    The model, its score range and the mean lifetime are computed from the full log, not from the sample.
    """
    writer = Output(spark, output)
    purchases = read_aggregated_purchases(spark, source)
    tables, _ = run_concurrently(
        spark,
        lambda: _train_and_value(
            purchases, Rules.ORIGINAL, Grain.MONTH_WEEK, writer, settings
        ),
        lambda: write_profile(purchases.log, writer),
    )
    scored = tables["scored_periods"]
    periods = scored.select(*PERIOD_KEY, "gross")
    sample = writer.write(
        "sampled_values",
        sample_rows(tables["customer_values"], ["cust_key"], size, settings.seed),
    )
    baseline = baseline_values(periods, settings.purchases_per_period)
    run_concurrently(
        spark,
        lambda: writer.write(
            "arithmetic_clv", baseline.filter(f"grain = '{Grain.MONTH_WEEK.value}'")
        ),
        lambda: _write_gaps(periods, writer, settings),
        lambda: writer.write(
            "histograms", _build_chart_data(scored, tables["customer_values"], sample)
        ),
        lambda: writer.write("sample_summary", numeric_summary(sample, ["clv_hat"])),
        lambda: writer.write("sample_missing", count_missing_values(sample)),
    )
    return sample


def _write_gaps(periods: DataFrame, writer: Output, settings: Settings) -> None:
    statistics = writer.write(
        "interpurchase_stats",
        gap_statistics(periods, Rules.ORIGINAL, settings.default_gap_sd),
    )
    writer.write("interpurchase_bands", gap_bands(statistics, settings.band_z))


def _build_chart_data(
    scored: DataFrame, values: DataFrame, sample: DataFrame
) -> DataFrame:
    periods = scored.selectExpr("*", "IF(is_train, NULL, yhat) AS holdout_yhat")
    return union_by_name(
        compute_histograms(
            periods,
            {
                "timelag": None,
                "holdout_yhat": SCORE_BINS,
                "yhat": None,
                "alive_pr": None,
            },
        ),
        compute_histograms(values, {"alive_pr_rescale": None}),
        compute_histograms(sample, {"clv_hat": None}),
    )


def clv_saved_model(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    model: str | None = None,
) -> DataFrame:
    """Compute each customer's CLV under the corrected rules with a saved churn model, without training."""
    writer = Output(spark, output)
    churn_model = load_model(spark, model)
    values = compute_corrected_customer_values(
        read_purchases(spark, source), churn_model, settings
    )
    return writer.write("customer_values", values.select(*VALUE_COLUMNS))
