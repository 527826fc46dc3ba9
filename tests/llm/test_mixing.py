"""Test apportionment against a sequential Sainte-Lague reference, and source mixes against their configs."""

import math
import random
import re
from collections import Counter
from fractions import Fraction
from itertools import cycle, islice

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, assert_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    preserves_clashing_columns,
    random_text,
    with_clashing_columns,
)
from tillworth.functions.literals import literal_table
from tillworth.llm import jobs, jobs_sql
from tillworth.llm.apportionment import with_seats
from tillworth.llm.mixing import MixConfig, mix_documents, plan_mix

SCHEMA = "doc_id bigint, source string, text string"


def _reference_apportionment(votes, n_seats):
    seats = [0] * len(votes)
    for _ in range(n_seats if any(votes) else 0):
        seats[
            max(
                range(len(votes)),
                key=lambda party: Fraction(votes[party]) / (2 * seats[party] + 1),
            )
        ] += 1
    return seats


def test_apportionment_matches_highest_quotient_reference(spark):
    rng, expected = random.Random(5), []
    for group_id in range(60):
        votes = [
            rng.choice((0, 1, 3, 3, 9, rng.randrange(10_000)))
            for _ in range(rng.randint(1, 12))
        ]
        n_seats = rng.choice((0, 1, 7, 500))
        seats = _reference_apportionment(votes, n_seats)
        expected += [
            (group_id, party, votes[party], n_seats, seats[party])
            for party in range(len(votes))
        ]
    df = literal_table(
        spark,
        [row[:-1] for row in expected],
        "house int, party int, votes bigint, size bigint",
    )
    assert_rows(with_seats(df, "votes", F.col("size"), "party", ["house"]), expected)
    largest_group = [
        row
        for row in expected
        if row[0] == max(expected, key=lambda row: (row[3], row[1]))[0]
    ]
    assert_rows(
        with_seats(
            df.filter(df.house == largest_group[0][0]), "votes", F.col("size"), "party"
        ),
        largest_group,
    )


def test_capped_source_excess_is_redistributed_by_weight(spark):
    # B's 5/13 share of 150 tokens is capped at 20. The null source's 5/8 share of the remainder is capped at 40.
    sizes = {"B": 10, "a": 40, "é": 30, None: 20}
    docs = literal_table(
        spark,
        [(n, source, "w " * size) for n, (source, size) in enumerate(sizes.items())],
        SCHEMA,
    )
    expected = [("B", 20.0, 20), ("a", 60.0, 60), ("é", 30.0, 30), (None, 40.0, 40)]
    assert_rows(plan_mix(docs).select("source", "target", "taken"), expected)
    config = MixConfig(weights={"a": 1, None: 3}, volume=0.2, block_tokens=5)
    assert_rows(
        plan_mix(docs, config).select("source", "taken"),
        [("B", 0), ("a", 5), ("é", 0), (None, 15)],
    )


@pytest.fixture(scope="module")
def uneven(spark):
    rng = random.Random(6)
    rows = [
        (
            n,
            rng.choice(["hot"] * 6 + ["x", "y", None]),
            random_text(rng, rng.randrange(60)),
        )
        for n in range(1500)
    ]
    rows += (
        [(None, "odd", text) for text in EDGE_CASE_TEXTS]
        + rows[:5]
        + [(7, "blank", ""), (8, "z", random_text(rng, 50_000))]
    )
    return with_clashing_columns(literal_table(spark, rows, SCHEMA))


@pytest.mark.parametrize("volume", [0.5, 1.5])
def test_sources_meet_token_targets_without_exceeding_max_epochs(uneven, volume):
    plan_rows = plan_mix(uneven, MixConfig(volume=volume)).collect()
    assert len(plan_rows) == uneven.count()
    assert all(0 <= row.taken <= 2 * row.size for row in plan_rows)
    planned_tokens = Counter()
    targets = {row.source: row.target for row in plan_rows}
    for row in plan_rows:
        planned_tokens[row.source] += row.taken
    assert planned_tokens == pytest.approx(
        targets, rel=2e-3, abs=MixConfig.block_tokens / 2
    )
    assert sum(targets.values()) == pytest.approx(
        volume * sum(row.size for row in plan_rows)
    )
    output_tokens = Counter()
    mixed_rows = mix_documents(uneven, MixConfig(volume=volume)).collect()
    for row in mixed_rows:
        output_tokens[row.source] += len(row.text.encode().split())
    assert output_tokens == planned_tokens and preserves_clashing_columns(
        mixed_rows, but="use_no"
    )


def test_sampled_blocks_match_token_level_cyclic_reference(spark):
    rng = random.Random(7)
    config = MixConfig(block_tokens=7, docs_per_shard=25, max_epochs=2.5)
    docs = literal_table(
        spark,
        [(n, rng.choice("aaabbc"), "w " * rng.randrange(30)) for n in range(300)],
        SCHEMA,
    )
    doc_hashes_df = docs.selectExpr("doc_id", "xxhash64(42, doc_id, text) AS draw")
    rows = plan_mix(docs, config).join(doc_hashes_df, "doc_id").collect()
    shards_df = spark.range(12).selectExpr(
        "explode(array('a', 'b', 'c')) AS source", "id"
    )
    shard_hashes = {
        (source, n): h
        for source, n, h in shards_df.selectExpr(
            "*", "xxhash64(42, source, id)"
        ).collect()
    }
    targets = dict(sorted((row.source, row.target) for row in rows))
    expected = Counter()
    n_blocks = int(1.5 * sum(row.size for row in rows) / 7 + 0.5)
    for source, blocks in zip(
        targets, _reference_apportionment(list(targets.values()), n_blocks), strict=True
    ):
        source_rows = sorted(
            (row for row in rows if row.source == source), key=lambda row: row.draw
        )
        shards = [[] for _ in range(math.ceil(len(source_rows) / 25))]
        for row in source_rows:
            shards[row.draw % len(shards)] += [
                (row.doc_id, token) for token in range(row.size)
            ]
        for n, (shard, quota) in enumerate(
            zip(
                shards,
                _reference_apportionment(list(map(len, shards)), blocks),
                strict=True,
            )
        ):
            start = shard_hashes[source, n] % math.ceil(len(shard) / 7) * 7
            expected.update(
                islice(
                    cycle(shard), start, start + min(7 * quota, int(2.5 * len(shard)))
                )
            )
    assert (
        Counter(
            (row.doc_id, token)
            for row in rows
            for span in row.spans
            for token in range(*span)
        )
        == expected
    )


def test_tiny_source_does_not_change_block_size(spark):
    rows = [(n, "ab"[n % 2], "w " * 37) for n in range(600)] + [
        (600, "tiny", "two words")
    ]
    plan_df = plan_mix(
        literal_table(spark, rows, SCHEMA), MixConfig(volume=0.7, block_tokens=512)
    )
    assert_rows(
        plan_df.groupBy("source").sum("taken"),
        [("a", 21 * 512), ("b", 9 * 512), ("tiny", 0)],
    )


def test_texts_avoid_shuffle_with_broadcast_and_shuffle_once_without(
    spark, uneven, tmp_path, request
):
    uneven.write.parquet(str(tmp_path / "docs"))

    def run_mix():
        mixed_df = mix_documents(spark.read.parquet(str(tmp_path / "docs")))
        physical_plan = mixed_df._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in physical_plan
        return len(
            re.findall(r"Exchange hashpartitioning.*\n.*row#", physical_plan)
        ), Counter(mixed_df.collect())

    broadcast_shuffles, broadcast_rows = run_mix()
    request.getfixturevalue("cluster_like")
    no_broadcast_shuffles, no_broadcast_rows = run_mix()
    assert (broadcast_shuffles, no_broadcast_shuffles) == (
        0,
        1,
    ) and no_broadcast_rows == broadcast_rows


def test_sampling_depends_on_seed_but_not_partitioning(uneven):
    def collect_sample(docs, seed):
        return Counter(
            plan_mix(docs, MixConfig(volume=0.5, seed=seed))
            .select("doc_id", "size", "taken")
            .collect()
        )

    assert (
        collect_sample(uneven.repartition(5), 1)
        == collect_sample(uneven, 1)
        != collect_sample(uneven, 2)
    )


def test_source_mix_targets_match_reference_sql(spark, corpus):
    report_df = jobs.source_mix(spark, corpus)
    assert_matches_sql(report_df.drop("taken", "source"), corpus, jobs_sql.MIX_TARGETS)
    totals = (
        report_df.groupBy("source", "target")
        .agg(F.sum("taken").alias("taken"))
        .collect()
    )
    assert [row.taken for row in totals] == pytest.approx(
        [row.target for row in totals], rel=2e-3
    )


def test_rejects_negative_weight():
    with pytest.raises(ValueError, match="negative"):
        MixConfig(weights={"a": -1})
