"""Jobs that train the churn model and score purchase periods."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillworth.operators.churn import (
    CHURN_FEATURES,
    model_summary,
    score,
    train_churn_model,
    with_alive_probability,
)
from tillworth.operators.history import PERIOD_KEY
from tillworth.operators.logistic import LogisticModel
from tillworth.operators.sampling import training_size
from tillworth.operators.valuation import customer_states
from tillworth.plans.inputs import (
    build_labelled_lines,
    build_labelled_periods,
    load_model,
    read_purchases,
)
from tillworth.settings import DEFAULTS, Rules, Settings
from tillworth.sources.models import save_coefficients
from tillworth.sources.output import Output

MODEL_FILE = "churn_model.json"


@dataclass(frozen=True)
class TrainingResult:
    """A trained and saved model, its summary, and the labelled rows with their ``is_train`` flags."""

    model: LogisticModel
    summary: DataFrame
    rows: DataFrame


def train_and_save(
    labelled_df: DataFrame, key_cols: tuple[str, ...], out: Output, settings: Settings
) -> TrainingResult:
    """Train on labelled rows, save the model for downstream jobs, and write its summary."""
    split_df, fit = train_churn_model(labelled_df, key_cols, settings)
    save_coefficients(out.spark, out.path(MODEL_FILE), fit.model.coefficients)
    summary_df = model_summary(
        out.spark, fit, training_size(settings.train_fraction, split_df.count())
    )
    out.write("model_summary", summary_df)
    return TrainingResult(fit.model, summary_df, split_df)


def _load_training_periods(
    spark: SparkSession, source: str, settings: Settings
) -> DataFrame:
    labelled_df = build_labelled_periods(
        read_purchases(spark, source), Rules.ORIGINAL, settings
    )
    return labelled_df.select(*PERIOD_KEY, *CHURN_FEATURES, "churned")


def churn_model_fit(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit the churn model on purchase periods, save it, and return its coefficients and fit statistics."""
    out = Output(spark, output)
    return train_and_save(
        _load_training_periods(spark, source, settings), PERIOD_KEY, out, settings
    ).summary


def churn_model_fit_lines(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit the churn model on transaction lines, save it, and return its summary.

    At this grain, customers are implicitly weighted by their line count.
    """
    out = Output(spark, output)
    labelled_df = build_labelled_lines(
        read_purchases(spark, source), Rules.ORIGINAL, settings
    )
    lines_df = labelled_df.select("line_id", *CHURN_FEATURES, "churned")
    return train_and_save(lines_df, ("line_id",), out, settings).summary


def score_holdout(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train the churn model and score the holdout periods."""
    split_df, fit = train_churn_model(
        _load_training_periods(spark, source, settings), PERIOD_KEY, settings
    )
    return score(
        split_df.filter("NOT is_train").drop("is_train"),
        fit.model,
        settings.holdout_threshold,
    )


def score_all_periods(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train the churn model, then compute every period's churn probability and rescaled alive probability."""
    split_df, fit = train_churn_model(
        _load_training_periods(spark, source, settings), PERIOD_KEY, settings
    )
    return with_alive_probability(score(split_df, fit.model, settings.score_threshold))


def score_saved_model(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    model: str | None = None,
) -> DataFrame:
    """Score every purchase period with a saved churn model, without training.

    The coefficients are copied to the output and read back from there, so the scores are always traceable to them.
    """
    out = Output(spark, output)
    save_coefficients(
        spark, out.path(MODEL_FILE), load_model(spark, model).coefficients
    )
    history_df = read_purchases(spark, source).history()
    scored_df = score(
        history_df, load_model(spark, out.path(MODEL_FILE)), settings.score_threshold
    )
    periods_df = scored_df.select(*PERIOD_KEY, *CHURN_FEATURES, "yhat", "churn_pred")
    return out.write("scored_periods", with_alive_probability(periods_df))


def _compute_final_states(
    spark: SparkSession,
    source: str,
    rules: Rules,
    settings: Settings,
    model: str | None,
) -> DataFrame:
    purchases = read_purchases(spark, source)
    saved_model = load_model(spark, model)
    labelled_df = build_labelled_periods(purchases, rules, settings)
    return customer_states(
        labelled_df,
        saved_model,
        purchases.today,
        rules,
        settings.churn_after,
        carry=["ymo", "week"],
    )


def final_customer_state(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    model: str | None = None,
) -> DataFrame:
    """Return each customer's final alive probability under the original rules, or null if none is assigned."""
    states_df = _compute_final_states(spark, source, Rules.ORIGINAL, settings, model)
    return states_df.select(
        "cust_key",
        "churned",
        "ymo",
        "week",
        "final_label",
        "alive_pr",
        "alive_pr_rescale",
    )


def final_customer_state_corrected(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    model: str | None = None,
) -> DataFrame:
    """Return each customer's corrected churn flag and the alive probability of their latest period."""
    states_df = _compute_final_states(spark, source, Rules.CORRECTED, settings, model)
    return states_df.select(
        "cust_key", "churned", "ymo", "week", "alive_pr", "alive_pr_rescale"
    )
