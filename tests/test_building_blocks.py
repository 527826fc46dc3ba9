"""Test ranking, lookup joins, sampling and distributions against in-memory reference implementations."""

import math
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import assert_rows
from tillworth.functions.literals import literal_table
from tillworth.operators import sampling
from tillworth.operators.distributions import Bins, compute_histograms, numeric_summary
from tillworth.operators.joins import attach_lookup
from tillworth.operators.ranking import (
    with_quantile_bucket,
    with_row_number,
    with_preceding_weight,
)

pytestmark = pytest.mark.usefixtures("cluster_like")


def test_row_numbers_are_consecutive_across_partitions(spark):
    numbers = random.Random(1).sample(range(-5000, 5000), 3000)
    ranked = with_row_number(
        literal_table(spark, zip(numbers), "x int"), [F.desc("x")], "place"
    )
    assert_rows(
        ranked, [(x, rank) for rank, x in enumerate(sorted(numbers, reverse=True), 1)]
    )


def test_cumulative_weights_reset_per_group_and_span_partitions(spark):
    groups = {"huge": [x % 7 for x in range(2000)], "small": [3, 0, 2], "single": [5]}
    rows = [
        (name, x, weight)
        for name, weights in groups.items()
        for x, weight in enumerate(weights)
    ]
    prefix_sums = {
        name: list(accumulate(weights, initial=0)) for name, weights in groups.items()
    }
    result = with_preceding_weight(
        literal_table(spark, rows, "name string, x int, weight bigint"),
        "name",
        "x",
        "weight",
    )
    expected = [
        (name, x, prefix_sums[name][x], prefix_sums[name][-1]) for name, x, _ in rows
    ]
    assert_rows(result.select("name", "x", "weight_before", "group_weight"), expected)


def test_quantile_buckets_are_ordered_and_balanced_for_skewed_ids(spark):
    ids = spark.range(4000).selectExpr("IF(id < 3500, id, id * id * id * id) AS id")
    by_bucket = with_quantile_bucket(ids, "id", "slice").groupBy("slice")
    buckets = sorted(by_bucket.agg(F.min("id"), F.max("id"), F.count("id")).collect())
    assert all(
        previous[2] < current[1]
        for previous, current in zip(buckets, buckets[1:], strict=False)
    )
    assert max(size for *_, size in buckets) < 1.6 * 4000 / 8


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20], ids=["salted", "broadcast"])
def test_lookup_join_handles_hot_null_and_unmatched_keys(spark, broadcast_bytes):
    keys = ["hot"] * 500 + [None, None, "rare", "unknown"]
    lookup_values = {"hot": 1, None: 2, "rare": 3, "unused": 4}
    df = literal_table(spark, enumerate(keys), "id int, key string")
    lookup_df = literal_table(spark, lookup_values.items(), "key string, meaning int")
    joined_df = attach_lookup(df, lookup_df, "key", "id", broadcast_bytes)
    assert_rows(
        joined_df,
        [(row_id, key, lookup_values.get(key)) for row_id, key in enumerate(keys)],
    )


@pytest.mark.parametrize(
    ("rows", "fraction", "size"),
    [(0, 0.7, 0), (1, 0.7, 1), (10, 0.7, 7), (100, 0.07, 7), (33, 0, 0)],
)
def test_training_split_size_is_exact(spark, rows, fraction, size):
    split = sampling.with_training_flag(spark.range(rows), ["id"], fraction, seed=1)
    assert (split.count(), split.filter("is_train").count()) == (rows, size)


def test_multi_pass_sampling_matches_sort_based_sampling(spark, monkeypatch):
    expected = sampling.sample_rows(spark.range(50_000), ["id"], 9000, seed=3).collect()
    monkeypatch.setattr(sampling, "_MAX_ROWS_TO_SORT", 1)
    assert_rows(
        sampling.sample_rows(spark.range(50_000), ["id"], 9000, seed=3), expected
    )


def test_sample_depends_on_seed_not_partitioning(spark):
    def get_training_ids(df, seed):
        return {
            row.id
            for row in sampling.with_training_flag(df, ["id"], 0.3, seed)
            .filter("is_train")
            .collect()
        }

    ids = spark.range(5000)
    baseline = get_training_ids(ids, seed=1)
    assert baseline == get_training_ids(
        ids.orderBy(F.desc("id")).repartition(3), seed=1
    )
    assert baseline != get_training_ids(ids, seed=2)
    assert all(
        abs(count - 150) < 5 * math.sqrt(500 * 0.3 * 0.7)
        for count in Counter(x // 500 for x in baseline).values()
    )


def test_summary_interpolates_like_numpy(spark):
    rng = random.Random(2)
    rows = [
        (rng.gauss(0, 10), rng.choice((1, 1, 1, 2, 9, None)), None) for _ in range(1002)
    ]
    df = literal_table(spark, rows, "spread double, tied int, absent double")
    expected = [("absent", 0, 1002, *[None] * 6)]
    for column_index, name in enumerate(("spread", "tied")):
        values = [row[column_index] for row in rows if row[column_index] is not None]
        low, q1, median, q3, high = np.quantile(values, [0, 0.25, 0.5, 0.75, 1])
        expected.append(
            (
                name,
                len(values),
                1002 - len(values),
                low,
                q1,
                median,
                np.mean(values),
                q3,
                high,
            )
        )
    assert_rows(numeric_summary(df, df.columns), expected)


def test_histogram_handles_edges_empty_bins_and_invalid_values(spark):
    values = [
        0.0,
        0.1,
        0.1 + 1e-12,
        0.30000000000000004,
        0.41,
        0.5,
        math.nan,
        math.inf,
        None,
    ]
    df = literal_table(
        spark, [(x, 7, None) for x in values], "x double, constant int, absent int"
    )
    counts = (3, 0, 1, 0, 2)
    expected = [
        ("x", n + 1, n / 10, (n + 1) / 10, count) for n, count in enumerate(counts)
    ]
    expected.append(("constant", 1, 7.0, 7.0, 9))
    assert_rows(
        compute_histograms(df, {"x": 5, "constant": None, "absent": None}), expected
    )


@pytest.mark.parametrize(
    ("highest", "width"),
    [(1.4, 0.1), (1.41, 0.2), (2.8, 0.2), (2.81, 0.5), (7.0, 0.5), (7.1, 1), (10.0, 1)],
)
def test_bin_width_increases_just_above_each_threshold(highest, width):
    assert float(Bins.covering(0.0, highest, 10).width) == width


@given(st.floats(-1e9, 1e9), st.floats(1e-3, 1e12), st.integers(2, 60))
def test_bins_tightly_cover_any_range(min_value, span, target_bins):
    bins = Bins.covering(min_value, min_value + span, target_bins)
    (first_low, first_high), (last_low, last_high) = bins.edges()[0], bins.edges()[-1]
    tolerance = 1e-6 * float(bins.width)
    assert first_low - tolerance <= min_value < first_high
    assert last_low < min_value + span <= last_high + tolerance
    assert target_bins / 2 <= len(bins.edges()) <= 1.5 * target_bins + 2
