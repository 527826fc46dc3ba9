"""DuckDB SQL equivalents of the ``diagnostics`` jobs that use the default model."""

from tillworth.plans.churn_sql import (
    SAVED_MODEL_SCORES,
    DEFAULT_LOG_ODDS,
    DEFAULT_PROBABILITY,
)
from tillworth.plans.history_sql import PURCHASE_HISTORY, build_histogram_sql
from tillworth.plans.lifetimes_sql import CORRECTED_LABELS
from tillworth.plans.valuation_sql import SAVED_MODEL_VALUES

SCORED_LABELS = f"""
SELECT *, {DEFAULT_LOG_ODDS} AS score, {DEFAULT_PROBABILITY} AS yhat
FROM ({CORRECTED_LABELS}) WHERE gross IS NOT NULL"""

THRESHOLD_SWEEP = f"""
SELECT (step / 1000)::DECIMAL(4,3) AS threshold,
       count(*) FILTER (yhat > step / 1000 AND churned = 1) AS tp,
       count(*) FILTER (yhat > step / 1000 AND churned = 0) AS fp,
       count(*) FILTER (yhat <= step / 1000 AND churned = 1) AS fn,
       count(*) FILTER (yhat <= step / 1000 AND churned = 0) AS tn,
       tp / nullif(tp + fp, 0) AS precision_rate, tp / nullif(tp + fn, 0) AS recall_rate
FROM generate_series(1, 200) steps(step) LEFT JOIN ({SCORED_LABELS}) ON true GROUP BY step"""

# Compute ROC AUC from the rank sum of the churned rows, using average ranks for ties.
SCORE_AUC = f"""
WITH scoped AS (SELECT unnest([year(ymo)::VARCHAR, 'all']) AS scope, score, yhat, churned FROM ({SCORED_LABELS})),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY scope ORDER BY score)
              + (count(*) OVER (PARTITION BY scope, score) - 1) / 2 AS place
    FROM scoped)
SELECT scope, count(*) AS n_rows, sum(churned)::BIGINT AS positives, avg(yhat) AS mean_yhat,
       (sum(place * churned) - positives * (positives + 1) / 2) / nullif(positives * (n_rows - positives), 0) AS auc
FROM ranked GROUP BY scope"""

SCORE_DECILES = f"""
WITH placed AS (
    SELECT *, 1 + 10 * (rank() OVER (ORDER BY score DESC) - 1) // count(*) OVER () AS tenth,
           nullif(avg(churned) OVER (), 0) AS overall_rate,
           sum(churned) OVER (ORDER BY score DESC) / nullif(sum(churned) OVER (), 0) AS recall
    FROM ({SCORED_LABELS}))
SELECT tenth::INT AS decile, count(*) AS n_rows, sum(churned)::BIGINT AS positives, avg(yhat) AS mean_yhat,
       avg(churned) AS churn_rate, avg(churned / overall_rate) AS lift, max(recall) AS cum_recall
FROM placed GROUP BY tenth"""

SCORE_HISTOGRAMS = f"""
WITH scores AS ({SAVED_MODEL_SCORES}), valued AS ({SAVED_MODEL_VALUES})
SELECT 'yhat' AS measure, * FROM ({build_histogram_sql("SELECT yhat AS x FROM scores", "30")})
UNION ALL SELECT 'alive_pr', * FROM ({build_histogram_sql("SELECT alive_pr AS x FROM scores")})
UNION ALL SELECT 'alive_pr_rescale', * FROM ({build_histogram_sql("SELECT alive_pr_rescale AS x FROM valued")})
UNION ALL SELECT 'clv_hat', * FROM ({build_histogram_sql("SELECT clv_hat AS x FROM valued")})"""

FEATURE_DRIFT = f"""
WITH history AS ({PURCHASE_HISTORY}),
measured AS (
    SELECT j AS origin, unnest(['timelag', 'lifetime_seq', 'gross', 'score']) AS feature,
           unnest([timelag, lifetime_seq, gross, {DEFAULT_LOG_ODDS}]::DECIMAL(38,4)[]) AS x
    FROM history),
counted AS (
    SELECT ymo, feature, j, x, count(x) FILTER (origin = j) AS own, count(x) FILTER (origin < j) AS earlier
    FROM (SELECT DISTINCT ymo, j FROM history) JOIN measured ON origin BETWEEN j - 12 AND j GROUP BY ALL),
shares AS (
    SELECT *, sum(own) OVER up_to / nullif(sum(own) OVER whole, 0)
              - sum(earlier) OVER up_to / nullif(sum(earlier) OVER whole, 0) AS gap
    FROM counted WINDOW whole AS (PARTITION BY feature, j), up_to AS (PARTITION BY feature, j ORDER BY x))
SELECT ymo, feature, j, sum(own)::BIGINT AS n_rows, sum(earlier)::BIGINT AS n_baseline, max(abs(gap)) AS distance
FROM shares GROUP BY ALL"""
