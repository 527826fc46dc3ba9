"""Customer segments from recency, frequency and money."""

import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworth.functions.money import TOTAL_TYPE
from tillworth.operators.distributions import rank_distinct_values
from tillworth.operators.logistic import UnfinishedFitError
from tillworth.sources.scratch import materialize

RFM_COLUMNS = ("cust_key", "currentperiod", "npurchases", "histvalue")

# What each score ranks by, written so that more is better.
_RFM_SCORE_EXPRESSIONS = {
    "r_score": "-currentperiod",
    "f_score": "npurchases",
    "m_score": "histvalue",
}
# A customer's place for clustering, before it is standardised.
_CLUSTER_FEATURES = {
    "recency": "double(currentperiod)",
    "frequency": "ln(npurchases)",
    "money": "log1p(greatest(double(histvalue), 0))",
}
_POINTS_PER_TASK = 1_000_000
_MIN_TASKS = 8
_CLUSTERING_ATTEMPTS = 5


def rfm_scores(lifetimes: DataFrame, classes: int = 5) -> DataFrame:
    """Score each measure from 1 to ``classes`` by the share of customers who are strictly worse.

    Equal values get equal scores. The exact class boundaries are found among the distinct values and enter
    the plan as constants, so the customers themselves are never sorted or joined.
    """
    customers = materialize(lifetimes.select(*RFM_COLUMNS))
    merits = customers.selectExpr(
        *(
            f"CAST({merit} AS {TOTAL_TYPE}) AS {name}"
            for name, merit in _RFM_SCORE_EXPRESSIONS.items()
        )
    )
    floors = (
        rank_distinct_values(merits)
        .groupBy(
            "measure",
            F.expr(f"1 + {classes} * weight_before div group_weight AS score"),
        )
        .agg(F.min("value"))
        .collect()
    )
    scores = dict.fromkeys(_RFM_SCORE_EXPRESSIONS, "1")
    for name, score, floor in sorted(floors):
        scores[name] = (
            f"IF({_RFM_SCORE_EXPRESSIONS[name]} >= {floor:f}BD, {score}, {scores[name]})"
        )
    scored = customers.withColumns(
        {name: F.expr(score) for name, score in scores.items()}
    )
    return scored.withColumn("segment", F.concat_ws("", *_RFM_SCORE_EXPRESSIONS))


def cluster_customers(lifetimes: DataFrame, clusters: int, seed: int) -> DataFrame:
    """Add ``cluster_no``, from 1, by k-means on standardised recency, log frequency and log money."""
    customers = materialize(lifetimes.select(*RFM_COLUMNS))
    moments = [
        f"struct(avg({x}), IF(min({x}) < max({x}), stddev_pop({x}), 0))"
        for x in _CLUSTER_FEATURES.values()
    ]
    count, *scales = customers.selectExpr("count(*)", *moments).first()
    if not count:
        return customers.withColumn("cluster_no", F.lit(1))
    position = F.array(
        *(
            _standardise(x, *scale)
            for x, scale in zip(_CLUSTER_FEATURES.values(), scales, strict=True)
        )
    )
    # MLlib draws its starting points partition by partition. A layout that depends on nothing but the
    # customers makes the seed give the same clusters for any input files on any cluster.
    tasks = max(math.ceil(count / _POINTS_PER_TASK), _MIN_TASKS)
    points = customers.repartition(tasks, "cust_key").sortWithinPartitions("cust_key")
    model = _fit_k_means(
        points.select(array_to_vector(position).alias("features")), clusters, seed
    )
    assigned = model.transform(
        customers.withColumn("features", array_to_vector(position))
    )
    return assigned.selectExpr(*RFM_COLUMNS, "prediction + 1 AS cluster_no")


def cluster_centres(clustered: DataFrame) -> DataFrame:
    """Each cluster's size, and its centre in idle months, log purchases and log money."""
    centre = (F.expr(f"avg({x}) AS {name}") for name, x in _CLUSTER_FEATURES.items())
    return clustered.groupBy("cluster_no").agg(F.expr("count(*) AS customers"), *centre)


def _standardise(coordinate: str, mean: float, deviation: float) -> Column:
    # Ten digits drop the noise that the order of summing leaves in the moments.
    return F.expr(
        f"({coordinate} - {mean:.9e}D) / {deviation:.9e}D" if deviation else "0D"
    )


def _fit_k_means(points: DataFrame, clusters: int, seed: int) -> KMeansModel:
    """Fit k-means, searching longer for starting points for as long as a cluster stays unused."""
    # MLlib's block solver fails when there are fewer distinct points than clusters.
    search = KMeans(k=clusters, maxIter=100, tol=5e-3, solver="row")
    for attempt in range(_CLUSTERING_ATTEMPTS):
        model = search.setParams(
            seed=seed + attempt, initSteps=2 + attempt * clusters
        ).fit(points)
        if (
            sum(map(bool, model.summary.clusterSizes)) == clusters
            or model.summary.trainingCost < 1e-9
        ):
            return model
    raise UnfinishedFitError(
        f"{_CLUSTERING_ATTEMPTS} attempts each left one of {clusters} clusters unused."
    )
