"""Model promotion and monthly backfill jobs that publish customer values for downstream consumers."""

from itertools import accumulate, batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworth.functions.literals import literal_table
from tillworth.operators.churn import CHURN_FEATURES
from tillworth.operators.evaluation import log_loss
from tillworth.operators.history import Purchases, ShortLogError
from tillworth.operators.logistic import INTERCEPT, fit_logistic
from tillworth.operators.sampling import training_size
from tillworth.operators.valuation import VALUE_COLUMNS, value_history
from tillworth.plans.inputs import (
    get_last_mature_month,
    load_model,
    read_aggregated_purchases,
    compute_corrected_customer_values,
    get_mature_periods,
)
from tillworth.settings import DEFAULTS, Settings
from tillworth.sources.output import Output, fingerprint
from tillworth.sources.scratch import materialize
from tillworth.sources.stored import StoredTable
from tillworth.sources.tables import ROW_CHECKSUM

_EVALUATION_SCHEMA = (
    "model string, intercept double, b_timelag double, b_lifetime_seq double, b_gross double, n_test bigint, "
    "log_loss double, chosen boolean, total_clv double"
)
# Relative loss differences below this are floating-point noise from summation order.
_TIE_TOLERANCE = 1e-12


def churn_model_promotion(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    model: str | None = None,
) -> DataFrame:
    """Retrain the churn model, evaluate it against the saved model, and publish values from the better one.

    Months with mature labels are split chronologically: the first ``train_fraction`` for training, the rest for
    testing. A tie keeps the saved model. Both models and their metrics are written to ``model_tests``. The selected
    model is committed atomically with its ``customer_values``, so later jobs can load it from that table's path.
    """
    out = Output(spark, output, resume=True)
    saved_model = load_model(spark, model)
    purchases = read_aggregated_purchases(spark, source)
    last_training_month = training_size(
        settings.train_fraction, get_last_mature_month(purchases, settings)
    )
    mature_periods = materialize(
        get_mature_periods(purchases, settings).select("j", *CHURN_FEATURES, "churned")
    )
    fit = fit_logistic(
        mature_periods.filter(f"j <= {last_training_month}"), CHURN_FEATURES, "churned"
    )
    models = {"retrained": fit.model, "saved": saved_model}
    losses = (
        F.avg(log_loss(candidate.log_odds())).alias(name)
        for name, candidate in models.items()
    )
    metrics = (
        mature_periods.filter(f"j > {last_training_month}")
        .agg(F.count("*").alias("n_rows"), *losses)
        .first()
    )
    if not metrics.n_rows:
        raise ShortLogError(
            "Cannot test the models: no period with a settled label follows the training months."
        )
    best_name = (
        "retrained"
        if metrics.retrained < metrics.saved * (1 - _TIE_TOLERANCE)
        else "saved"
    )

    values_by_model, evaluation_rows = {}, []
    for name, candidate in models.items():
        values_by_model[name] = compute_corrected_customer_values(
            purchases, candidate, settings
        ).select(*VALUE_COLUMNS)
        coefficients = (
            float(candidate.coefficients.get(term) or 0)
            for term in (INTERCEPT, *CHURN_FEATURES)
        )
        total_clv = values_by_model[name].agg(F.sum("clv_hat")).first()[0]
        evaluation_rows.append(
            (
                name,
                *coefficients,
                metrics.n_rows,
                metrics[name],
                name == best_name,
                total_clv,
            )
        )
    evaluation_table = StoredTable(spark, out.path("model_tests"))
    evaluation_table.replace(literal_table(spark, evaluation_rows, _EVALUATION_SCHEMA))
    StoredTable(spark, out.path("customer_values")).replace(
        values_by_model[best_name], coefficients=models[best_name].coefficients
    )
    return evaluation_table.read()


def clv_backfill(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    model: str | None = None,
    months_per_commit: int = 12,
) -> DataFrame:
    """Backfill a month-end snapshot of every customer's value for each past month.

    Each snapshot is stored with a fingerprint of the periods up to its month, the model and the settings. A rerun on
    the same output writes only the snapshots whose fingerprint is missing or has changed.
    """
    table = StoredTable(spark, Output(spark, output, resume=True).path("value_history"))
    saved_model = load_model(spark, model)
    purchases = read_aggregated_purchases(spark, source)
    target_fingerprints = _compute_month_fingerprints(
        purchases, (saved_model, settings)
    )
    completed = dict(
        target_fingerprints.items() & table.latest.notes.get("months", {}).items()
    )
    month_keys = dict(enumerate(target_fingerprints, 1))
    build_snapshots = value_history(
        purchases.history(), saved_model, purchases.today, settings
    )

    def publish_snapshots(months: range) -> None:
        snapshots = build_snapshots(months).withColumn("ymo", purchases.months.month())
        completed.update(
            {month_keys[j]: target_fingerprints[month_keys[j]] for j in months}
        )
        table.put_each(
            F.expr("left(string(ymo), 7)"),
            snapshots.select("cust_key", "ymo", "j", "churned", *VALUE_COLUMNS[1:]),
            withdraw=table.latest.parts.keys() - target_fingerprints.keys(),
            months=completed,
        )

    for batch in batched(
        [j for j, month_key in month_keys.items() if month_key not in completed],
        months_per_commit,
    ):
        publish_snapshots(range(batch[0], batch[-1] + 1))
    if table.latest.notes.get("months") != target_fingerprints:
        publish_snapshots(range(0))
    return table.read()


def _compute_month_fingerprints(purchases: Purchases, config: object) -> dict[str, str]:
    """Map each month, in chronological order, to a fingerprint of ``config`` and all periods through that month."""
    checksums = sorted(
        purchases.periods()
        .drop("num_sku")
        .groupBy("ymo")
        .agg(F.expr(ROW_CHECKSUM))
        .collect()
    )
    _, *chained_digests = accumulate(
        checksums, lambda acc, row: fingerprint((acc, *row)), initial=config
    )
    return {
        row.ymo.isoformat()[:7]: digest
        for row, digest in zip(checksums, chained_digests, strict=True)
    }
