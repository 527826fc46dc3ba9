"""Test ProbMinHash against exact probability Jaccard similarity, and clustering against an all-pairs comparison."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tests.compare import assert_rows, query_duckdb
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents,
    preserves_clashing_columns,
    random_text,
    with_clashing_columns,
)
from tillworth.functions.literals import literal_table
from tillworth.llm import jobs, tiles
from tillworth.llm.bitmap_filter import Bitmaps, bitmap
from tillworth.llm.components import connected_components
from tillworth.llm.near_duplicates import drop_near_duplicates, find_duplicates
from tillworth.llm.prefix_filter import shared_prefixes
from tillworth.llm.probminhash import (
    probability_jaccard,
    compute_weighted_shingles,
    compute_signatures,
)
from tillworth.llm.similarity import DEFAULT_SIMILARITY_CONFIG, SimilarityConfig


def _shingle_weights(text):
    words = re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())
    counts = Counter(
        b" ".join(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    )
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def _similarity(x, y):
    pair_counts = Counter(
        (x.get(shingle, 0), y.get(shingle, 0)) for shingle in x.keys() | y.keys()
    )
    return sum(
        n / sum(m * max(c / a, d / b) for (c, d), m in pair_counts.items())
        for (a, b), n in pair_counts.items()
        if a and b
    )


def _component_labels(num_nodes, edges):
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = (
            [low if label == high else label for label in labels]
            if low < high
            else labels
        )
    return labels


def _duplicate_clusters(texts):
    weights = list(map(_shingle_weights, texts))

    def is_duplicate_pair(i, j):
        x, y = weights[i], weights[j]
        is_exact_match = (texts[i] or "") == (texts[j] or "")
        return (
            is_exact_match
            or not x.keys().isdisjoint(y)
            and _similarity(x, y) > 0.8 - 1e-9
        )

    return _component_labels(
        len(texts),
        (
            pair
            for pair in combinations(range(len(texts)), 2)
            if is_duplicate_pair(*pair)
        ),
    )


def _apply_random_edits(rng, text, num_edits):
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{rng.random()}".replace(".", "")
    return " ".join(words)


def test_signature_match_rate_approximates_probability_jaccard():
    rng = random.Random(14)
    line = random_text(rng, 8)
    body = random_text(rng, 60)
    texts = [
        f"{body} {line}",
        f"{body} {f'{line} ' * 40}",
        _apply_random_edits(rng, body, 4),
        line,
        "two words",
    ]
    shingles = compute_weighted_shingles([text.encode() for text in texts], 5)
    signatures = compute_signatures(shingles, 4096)
    for i, j in combinations(range(len(texts)), 2):
        exact = _similarity(_shingle_weights(texts[i]), _shingle_weights(texts[j]))
        assert probability_jaccard(shingles[i], shingles[j]) == pytest.approx(exact)
        assert (signatures[i] == signatures[j]).mean() == pytest.approx(exact, abs=0.03)
    assert (compute_signatures(shingles[1:2], 4096) == signatures[1]).all()


def test_connected_components_handles_chains_stars_and_cycles(spark):
    rng = random.Random(15)
    chain = rng.sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(400, 999)),
        (50, 50),
        (51, 52),
        (52, 51),
    ]
    edges += [(rng.randrange(100, 400), rng.randrange(100, 400)) for _ in range(150)]
    expected = [
        (node, root)
        for node, root in enumerate(_component_labels(1000, edges))
        if node != root
    ]
    assert_rows(
        connected_components(literal_table(spark, edges, "a bigint, b bigint")),
        expected,
    )


def test_clusters_match_all_pairs_comparison_with_small_tiles(spark):
    rng = random.Random(16)
    base = random_text(rng, 150)
    passage = random_text(rng, 80)
    long_text = random_text(rng, 20_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "!?",
        "X.",
        long_text,
        _apply_random_edits(rng, long_text, 50),
        random_text(rng, 150),
    ]
    for _ in range(12):
        texts.append(_apply_random_edits(rng, texts[-1], 3))
    texts += [_apply_random_edits(rng, base, rng.randint(1, 5)) for _ in range(120)]
    texts += [
        f"{passage} {random_text(rng, rng.randint(5, 30))}" for _ in range(80)
    ] + [random_text(rng, 9)] * 300
    rng.shuffle(texts)
    result = find_duplicates(
        make_documents(spark, texts),
        SimilarityConfig(tile_bytes=30_000, crowd_probes=32),
    )
    members = sorted(result.members.collect())
    links = result.links.collect()
    expected_labels = _duplicate_clusters(texts)
    assert [row[:2] for row in members] == list(enumerate(expected_labels))

    weights = list(map(_shingle_weights, texts))
    contents = [text or "" for text in texts]
    exact = [
        _similarity(weights[link.doc_id], weights[link.other_id]) for link in links
    ]
    assert [link.similarity for link in links] == pytest.approx(exact)
    assert [row.copy_of for row in members] == list(map(contents.index, contents))
    exact_duplicates = [(row.doc_id, row.copy_of) for row in members]
    assert (
        _component_labels(
            len(texts), [*(link[:2] for link in links), *exact_duplicates]
        )
        == expected_labels
    )
    for row in members:
        neighbours = [
            (link.similarity, sum(link[:2]) - row.copy_of)
            for link in links
            if row.copy_of in link[:2]
        ]
        assert (row.similarity, row.linked_to) == max(neighbours, default=(None, None))
        assert row.class_size == expected_labels.count(row.class_id)
        assert row.class_links == sum(link.class_id == row.class_id for link in links)


def test_prefix_filter_keeps_all_similar_pairs_and_prunes_most_others(spark):
    rng = random.Random(17)
    template = random_text(rng, 60)
    line = random_text(rng, 6)
    repeat_counts = rng.choices((0, 1, 2, 30), k=150)
    texts = [
        f"{template} {f'{line} ' * n}{random_text(rng, rng.randrange(40))}"
        for n in repeat_counts
    ]
    texts += [
        _apply_random_edits(rng, text, rng.randint(1, 2)) for text in texts[:60]
    ] + [line, f"{line} " * 9, "two words"]
    rows = [(node, node, text.encode()) for node, text in enumerate(texts)]
    nodes_df = literal_table(spark, rows, "node bigint, class bigint, text binary")
    prefixes = defaultdict(set)
    for row in shared_prefixes(nodes_df, DEFAULT_SIMILARITY_CONFIG).collect():
        prefixes[row.node].add(row.shingle)
    weights = list(map(_shingle_weights, texts))
    pairs = list(combinations(range(len(texts)), 2))
    similar_pairs = {
        (a, b) for a, b in pairs if _similarity(weights[a], weights[b]) > 0.8 - 1e-9
    }
    candidate_pairs = {(a, b) for a, b in pairs if prefixes[a] & prefixes[b]}
    assert (
        len(similar_pairs) > 100
        and similar_pairs <= candidate_pairs
        and len(candidate_pairs) < len(pairs) / 5
    )


def test_bitmap_upper_bound_holds_and_is_tight_for_similar_texts():
    rng = random.Random(19)
    base = random_text(rng, 260).split()
    line = random_text(rng, 6)
    variants = [
        _apply_random_edits(
            rng, " ".join(base[: rng.randint(250, 260)] + [line]), rng.randrange(8)
        )
        for _ in range(40)
    ]
    texts = [
        *variants,
        *(f"{text} {f'{line} ' * rng.choice((2, 50))}" for text in variants[:9]),
        line,
        f"{line} " * 9,
        "a",
    ]
    shingles = compute_weighted_shingles([text.encode() for text in texts], 5)
    bitmaps = Bitmaps(list(map(bitmap, shingles)))
    upper_bounds = np.array(
        [bitmaps.most_similarity(i, np.arange(len(texts))) for i in range(len(texts))]
    )
    slack = upper_bounds - [
        [probability_jaccard(left, right) for right in shingles] for left in shingles
    ]
    assert slack.min() > -1e-12 and slack[:40, :40].mean() < 0.015


def _make_variant(base, n):
    """Replace eight words at positions given by a quadratic mod 11, so any two variants share at most two positions."""
    words = base.split()
    for x in range(8):
        words[5 + 55 * x + 5 * ((n + n // 11 * x + n // 121 * x * x) % 11)] = (
            f"edition{n}"
        )
    return " ".join(words)


def test_panel_and_tile_row_counts_scale_linearly_on_skewed_data(spark, monkeypatch):
    rng, row_counts = random.Random(18), Counter()
    template = random_text(rng, 100)
    base = random_text(rng, 500)
    original_map_groups = tiles._map_groups
    assert (
        0.7
        < _similarity(
            _shingle_weights(_make_variant(base, 0)),
            _shingle_weights(_make_variant(base, 1)),
        )
        < 0.8
    )

    def map_groups_spy(df, *args):
        row_counts[size, "text" in df.columns] += df.count()
        return original_map_groups(df, *args)

    monkeypatch.setattr(tiles, "_map_groups", map_groups_spy)
    for size in (400, 800):
        texts = [
            text
            for n in range(size)
            for text in (f"{template} {random_text(rng, 50)}", _make_variant(base, n))
        ]
        # Give every text a near-duplicate so that none can be pruned for having unique shingles.
        docs = make_documents(spark, [*texts, *(f"{text} again" for text in texts)])
        deduplicated_df = drop_near_duplicates(
            docs, SimilarityConfig(tile_bytes=100_000, crowd_probes=32)
        )
        assert_rows(deduplicated_df.select("doc_id"), zip(range(2 * size)))
    assert all(
        row_counts[800, has_text] < 2.4 * row_counts[400, has_text]
        for has_text in (False, True)
    )
    assert row_counts[800, True] < 1.2 * docs.count()


def test_keeps_one_row_per_cluster_with_null_and_duplicate_ids(spark):
    rows = [
        (3, "same"),
        (2, "Same!"),
        (2, "Same!"),
        (None, "same"),
        (None, "alone"),
        (None, "alone"),
        (3, "other"),
    ]
    docs = with_clashing_columns(
        literal_table(spark, [*rows, (5, None), (6, "")], "doc_id bigint, text string")
    )
    output_rows = drop_near_duplicates(docs).collect()
    assert Counter(row[:2] for row in output_rows) == Counter(
        [(2, "Same!"), (None, "alone"), (3, "other"), (5, None)]
    )
    assert preserves_clashing_columns(output_rows)
    expected = [
        (3, 2, 4),
        (2, 2, 4),
        (2, 2, 4),
        (None, 2, 4),
        (None, None, 2),
        (None, None, 2),
        (3, 3, 1),
    ]
    members = find_duplicates(docs).members
    assert_rows(
        members.select("doc_id", "class_id", "class_size"),
        [*expected, (5, 5, 2), (6, 5, 2)],
    )


def test_rejects_lsh_bands_with_low_recall_at_threshold():
    with pytest.raises(ValueError, match="miss 0.13 of the pairs"):
        SimilarityConfig(threshold=0.5)
    assert SimilarityConfig(threshold=0.5, bands=64, band_rows=2).shared_bands > 1


def test_report_matches_reference_clusters_on_sample_corpus(spark, small_corpus):
    texts = [
        text
        for (text,) in query_duckdb(
            small_corpus, "SELECT text FROM documents ORDER BY doc_id"
        ).fetchall()
    ]
    expected = [
        (doc_id, class_id, doc_id != class_id)
        for doc_id, class_id in enumerate(_duplicate_clusters(texts))
    ]
    assert_rows(
        jobs.near_duplicate_classes(spark, small_corpus).select(
            "doc_id", "class_id", "is_duplicate"
        ),
        expected,
    )
