"""Detect toxic passages as maximal-scoring segments of token log-odds.

A term is a word or its stem. Its score is the log-odds of occurring in a toxic rather than a clean document under a
Dirichlet prior (Monroe, Colaresi and Quinn 2008). Non-discriminative terms are pooled and share a background score
just below zero. A linear scan then finds every maximal-scoring segment of a text.

In clean text, the expected number of segments scoring at least ``s`` among ``n`` words is ``K n exp(-lambda s)``
(Karlin and Altschul 1990). This extreme-value distribution is fitted to clean documents and gives each passage an
E-value, so long texts are not penalised for their length. A document's evidence is the sum of ``-ln E`` over its
passages.

Training uses every distinct labelled text without double-counting evidence. Texts that share one of their smallest
shingle hashes form a near-duplicate cluster (``family``). Within a cluster, a term that appears between the same two
words is counted once. Near duplicates of a toxic text therefore do not make its harmless words toxic, while texts
that only share a footer count in full.
"""

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworth.llm.frames import pack, store, unpack
from tillworth.llm.segments import maximal_segments
from tillworth.llm.shards import map_rows, apply_per_shard, iter_text_shards
from tillworth.llm.words import (
    TokenizedShard,
    hash_values,
    mix_bits,
    shingle_hashes,
    split_words,
)
from tillworth.operators.sampling import sample_rows
from tillworth.settings import define_setting
from tillworth.sources import files

STEM_BYTES = 6
TOXICITY_THRESHOLD = 0.5
# Cap the vocabulary size because the model is broadcast to every task, at 32 bytes per term.
MOST_TERMS = 8_000_000

_SCAN_SCHEMA = (
    "n_words bigint, passages array<struct<start: bigint, end: bigint, score: double>>"
)
# Evidence assigned to the toxic pseudo-observation used in probability calibration.
_CERTAINTY_LIMIT = 100.0
_CLUSTER_SHINGLES = 4
_MIN_DRIFT = 1e-3
_UNSEEN, _SEEN_CLEAN = 0, 1


@dataclass(frozen=True)
class TrainingConfig:
    """Training parameters for the toxicity model.

    Training uses at most ``max_labelled`` documents, taking a seeded sample if there are more. The Dirichlet prior
    gives each term a pseudocount of ``prior_count``, split between the two classes in proportion to their sizes. A
    term is discriminative if its odds are at least ``min_odds`` and its G statistic is at least ``min_g``. All
    discriminative terms are kept; exceeding ``MOST_TERMS`` raises an error.
    """

    max_labelled: int = define_setting(500_000, "most labelled documents to learn from")
    prior_count: float = 1.0
    min_odds: float = 16.0
    min_g: float = 16.0
    seed: int = define_setting(42, "seed of the sample of labelled documents")


DEFAULT_TRAINING_CONFIG = TrainingConfig()


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted hashes of the discriminative ``terms``, their ``log_odds``, and the calibration parameters.

    ``log_odds`` has one row for unseen documents, and a leave-one-out row each for clean and toxic training
    documents. ``drift`` is the background score of the pooled terms. ``decay`` and ``log_rate`` are lambda and ln K,
    and ``intercept`` and ``slope`` map ``ln(1 + evidence)`` to the log-odds of the label.
    """

    terms: np.ndarray
    log_odds: np.ndarray
    drift: float
    decay: float = 1.0
    log_rate: float = 0.0
    intercept: float = 0.0
    slope: float = 1.0


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    training: TrainingConfig = DEFAULT_TRAINING_CONFIG,
) -> ToxicityModel:
    """Fit the model to the ``text`` of documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Other labels, including null, are ignored, and conflicting labels resolve to 1. If several texts share a
    ``doc_id``, the label applies only to the one with the smallest hash. Exact duplicates count once. During
    calibration, a near-duplicate cluster of ``m`` texts has a total weight of ``sqrt(m)``. A model trained without
    toxic examples finds no passages, and one trained on empty input rejects nothing.
    """
    examples = _build_training_examples(docs, labels, training)
    model = _fit_term_log_odds(examples, training)
    scan = _scan(docs.sparkSession, model, "text", _SEEN_CLEAN + F.col("toxic"))
    scans = store(
        examples.select("toxic", "weight", scan.alias("scan")).select(
            "toxic", "weight", "scan.*"
        )
    )
    return _fit_probability_calibration(
        scans, _fit_extreme_values(scans.filter("toxic = 0"), model, training)
    )


def save_toxicity_model(spark: SparkSession, path: str, model: ToxicityModel) -> None:
    """Write the model to a new JSON file so that it can be reused to score unlabelled corpora."""
    files.create_text(spark, path, json.dumps(asdict(model), default=np.ndarray.tolist))


def load_toxicity_model(spark: SparkSession, path: str) -> ToxicityModel:
    """Load a model written by ``save_toxicity_model``."""
    if not files.is_file(spark, path):
        raise FileNotFoundError(f"There is no toxicity model at {path}.")
    params = json.loads(files.read_text(spark, path))
    return ToxicityModel(
        np.array(params.pop("terms"), np.int64),
        np.array(params.pop("log_odds")),
        **params,
    )


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` struct column computed solely from each row's full ``text``.

    The struct has the probability ``score``, the underlying ``evidence``, and the significant ``passages``: those
    expected less than once in a clean text of the same length, each with its byte range, ``score`` and ``e_value``.
    Null and empty texts have no evidence and get the model's lowest score. Rows are scored independently, including
    duplicates, so identical texts get identical scores. An existing ``toxicity`` column is replaced, and all other
    columns pass through. Empty input produces empty output.
    """
    return unpack(
        _score(docs, model), toxicity=F.struct("score", "evidence", "passages")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows whose ``with_toxicity`` score is below ``threshold``, unchanged."""
    return unpack(_score(docs, model).filter(F.col("score") < threshold))


def _score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    scans = pack(
        docs, scan=_scan(docs.sparkSession, model, "text", F.lit(_UNSEEN))
    ).select("row", "scan.*")
    log_odds = model.intercept + model.slope * F.log1p("evidence")
    return _apply_calibration(scans, model).withColumn(
        "score", 1 / (1 + F.exp(-log_odds))
    )


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig
) -> DataFrame:
    """Return each distinct sampled ``text`` with its label, ``weight`` and cluster ID (``family``), if any."""
    valid_labels = (
        labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    # The sample size bounds every broadcast below.
    sample = sample_rows(valid_labels, ["doc_id"], training.max_labelled, training.seed)
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    min_hashes = apply_per_shard(_min_shingle_hashes, "array<bigint>", "text")
    labelled = (
        texts.join(F.broadcast(sample), "doc_id")
        .withColumn("least", min_hashes)
        .groupBy("doc_id", "toxic")
        .agg(
            F.expr("min(struct(text_hash, least)) AS own"),
            F.expr("count(*) > 1 AS is_repeated"),
        )
    )
    deduplicated = labelled.groupBy("own", "toxic").agg(
        F.expr("min(struct(doc_id, is_repeated)) AS first")
    )
    clustered = _with_near_duplicate_clusters(
        store(deduplicated.select("first.*", "own.*", "toxic"))
    )
    examples = texts.join(F.broadcast(clustered), ["doc_id", "text_hash"]).drop(
        "doc_id", "text_hash"
    )
    # Deduplicate only rows with a repeated doc_id, to avoid shuffling the other texts.
    return examples.filter("NOT is_repeated").union(
        store(examples.filter("is_repeated").distinct())
    )


def _with_near_duplicate_clusters(examples: DataFrame) -> DataFrame:
    """Cluster each text by whichever of its min-hashes (``least``) is most common among texts with the same label."""
    shingles = examples.select("doc_id", "toxic", F.explode("least").alias("shingle"))
    shared_shingles = (
        shingles.groupBy("toxic", "shingle")
        .agg(F.count("*").alias("n"))
        .filter("n > 1")
    )
    candidates_by_doc = shingles.join(
        F.broadcast(shared_shingles), ["toxic", "shingle"]
    ).groupBy("doc_id")
    clusters = candidates_by_doc.agg(F.expr("max(struct(n, shingle)) AS best"))
    weight_sql = "CAST(1 / sqrt(coalesce(best.n, 1)) AS decimal(10,9)) AS weight"
    joined = examples.join(clusters, "doc_id", "left")
    return store(
        joined.selectExpr(
            "* EXCEPT (least, best)", "best.shingle AS family", weight_sql
        )
    )


def _fit_term_log_odds(examples: DataFrame, training: TrainingConfig) -> ToxicityModel:
    texts = examples.selectExpr("binary(coalesce(text, ''))", "toxic", "family")
    partial_counts = map_rows(
        texts, _count_terms, "term bigint, context bigint, toxic bigint, clean bigint"
    )
    count_exprs = (
        F.expr(f"IF(context IS NULL, sum({name}), max({name})) AS {name}")
        for name in ("toxic", "clean")
    )
    context_counts = partial_counts.groupBy("term", "context").agg(*count_exprs)
    counts = store(
        context_counts.groupBy("term").agg(
            F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
        )
    )
    total_toxic, total_clean = (
        (total or 0) + 1 for total in counts.agg(F.sum("toxic"), F.sum("clean")).first()
    )
    toxic_fraction = total_toxic / (total_toxic + total_clean)

    def compute_log_odds(toxic: Column, clean: Column) -> Column:
        odds = (toxic / toxic_fraction + training.prior_count) / (
            clean / (1 - toxic_fraction) + training.prior_count
        )
        g_components = (
            F.when(
                n > 0, n * F.log(F.try_divide(n, expected * (toxic + clean)))
            ).otherwise(0)
            for n, expected in ((toxic, toxic_fraction), (clean, 1 - toxic_fraction))
        )
        return F.when(
            (odds >= training.min_odds) & (2 * sum(g_components) >= training.min_g),
            F.log(odds),
        ).otherwise(0.0)

    toxic, clean = F.col("toxic"), F.col("clean")
    other_toxic, other_clean = (F.greatest(n - 1, F.lit(0)) for n in (toxic, clean))
    variants = {
        "unseen": (toxic, clean),
        "seen_clean": (toxic, other_clean),
        "seen_toxic": (other_toxic, clean),
    }
    scored = counts.withColumns(
        {
            name: compute_log_odds(*class_counts)
            for name, class_counts in variants.items()
        }
    )
    discriminative_terms = scored.filter("seen_clean > 0")
    if (n_terms := discriminative_terms.count()) > MOST_TERMS:
        raise ValueError(
            f"{n_terms} telling terms are too many for one model; raise min_g or lower max_labelled."
        )
    table = discriminative_terms.toArrow().sort_by("term")
    log_odds = np.array([table[name].to_numpy() for name in variants])
    pooled_toxic = (
        1 - table["toxic"].to_numpy()[log_odds[_UNSEEN] > 0].sum() / total_toxic
    )
    pooled_clean = (
        1 - table["clean"].to_numpy()[log_odds[_UNSEEN] > 0].sum() / total_clean
    )
    drift = min(math.log(pooled_toxic / pooled_clean), -_MIN_DRIFT)
    return ToxicityModel(table["term"].to_numpy(), log_odds, drift)


def _fit_extreme_values(
    clean: DataFrame, model: ToxicityModel, training: TrainingConfig
) -> ToxicityModel:
    """Estimate lambda from the segments' mean excess over the minimum possible score, and K from the segment count.

    Small samples are smoothed with one pseudo-segment whose excess is 1, the theoretical mean for log-odds scores.
    """
    min_score = math.log(training.min_odds)
    score_sum = F.aggregate(
        "passages", F.lit(0.0), lambda acc, passage: acc + passage["score"]
    )
    metrics = (F.col("n_words"), F.size("passages"), score_sum)
    totals = clean.agg(
        *(F.sum((F.col("weight") * metric).cast("decimal(28,9)")) for metric in metrics)
    ).first()
    n_words, n_segments, total_score = (float(total or 0) for total in totals)
    decay = (n_segments + 1) / (total_score - min_score * n_segments + 1)
    return replace(
        model,
        decay=decay,
        log_rate=math.log((n_segments + 1) / (n_words + 1)) + decay * min_score,
    )


def _fit_probability_calibration(
    scans: DataFrame, model: ToxicityModel
) -> ToxicityModel:
    """Fit a weighted logistic regression on ``ln(1 + evidence)``, binned to 0.01 (a few thousand bins at most).

    One pseudo-observation at each extreme keeps the curve increasing when there are few examples.
    """
    bins = sorted(
        _apply_calibration(scans, model)
        .groupBy(F.round(F.log1p("evidence"), 2), "toxic")
        .sum("weight")
        .collect()
    )
    evidence, toxic, count = np.array(
        [*bins, (0, 0, 1), (math.log1p(_CERTAINTY_LIMIT), 1, 1)], float
    ).T
    features = np.column_stack([np.ones(len(evidence)), evidence])

    def loss(weights: np.ndarray) -> float:
        return (
            count @ np.logaddexp(0, features @ weights * (1 - 2 * toxic))
            + weights @ weights / 2
        )

    # Newton's method on a strictly convex loss. Halve each step until it reduces the loss or becomes negligible.
    weights, step = np.zeros(2), np.ones(2)
    while np.abs(step).max() > 1e-8:
        probability = (1 + np.tanh(features @ weights / 2)) / 2
        hessian = features.T * (
            count * probability * (1 - probability)
        ) @ features + np.eye(2)
        step = np.linalg.solve(
            hessian, features.T @ (count * (toxic - probability)) - weights
        )
        while np.abs(step).max() > 1e-8 and loss(weights + step) >= loss(weights):
            step /= 2
        weights = weights + step
    return replace(
        model, intercept=float(weights[0]), slope=max(float(weights[1]), 0.0)
    )


def _apply_calibration(scans: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter to the significant ``passages``, add their E-values, and sum their ``evidence``."""

    def neg_log_e_value(passage: Column) -> Column:
        return model.decay * passage["score"] - model.log_rate - F.log("n_words")

    significant = F.filter("passages", lambda passage: neg_log_e_value(passage) > 0)
    return scans.withColumns(
        {
            "evidence": F.aggregate(
                significant,
                F.lit(0.0),
                lambda acc, passage: acc + neg_log_e_value(passage),
            ),
            "passages": F.transform(
                significant,
                lambda p: p.withField("e_value", F.exp(-neg_log_e_value(p))),
            ),
        }
    )


def _scan(
    spark: SparkSession, model: ToxicityModel, text: str, variant: Column
) -> Column:
    broadcast_model = spark.sparkContext.broadcast(
        (model.terms, model.log_odds, model.drift)
    )
    return apply_per_shard(
        lambda *shard: _scan_shard(*broadcast_model.value, *shard),
        _SCAN_SCHEMA,
        text,
        variant,
    )


def _scan_shard(
    terms: np.ndarray,
    log_odds: np.ndarray,
    drift: float,
    texts: Sequence[bytes],
    variants: Sequence[int],
) -> list[tuple]:
    words = split_words(texts)
    hashes = _terms(words)
    term_indices = np.searchsorted(terms, hashes)
    term_indices[np.append(terms, 0)[term_indices] != hashes] = len(terms)
    vocab_scores = np.pad(log_odds, ((0, 0), (0, 1)))[:, term_indices].max(axis=1)
    scores = vocab_scores[np.repeat(variants, words.counts), words.ids]
    hits = np.flatnonzero(scores)
    scans = []
    for doc_index, (low, high) in enumerate(
        pairwise(np.searchsorted(hits, words.bounds).tolist())
    ):
        start, end = words.bounds[doc_index : doc_index + 2].tolist()
        doc_hits = [
            (hit - start, float(scores[hit])) for hit in hits[low:high].tolist()
        ]
        segments = maximal_segments(doc_hits, drift)
        scans.append(
            (
                end - start,
                [
                    (*words.byte_span(doc_index, *segment), score)
                    for *segment, score in segments
                ],
            )
        )
    return scans


def _count_terms(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    """Yield each term's toxic and clean document frequencies per shard, over the unclustered documents.

    A document in a near-duplicate cluster instead emits one row per term, with a ``context`` hash of the cluster ID
    and the words on either side of the term's first occurrence.
    """

    def build_batch(
        terms: np.ndarray, contexts: pa.Array, toxic: np.ndarray, clean: np.ndarray
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {"term": terms, "context": contexts, "toxic": toxic, "clean": clean}
        )

    for texts, labels, cluster_ids in iter_text_shards(rows):
        words = split_words(texts)
        hashes = _terms(words)
        doc_by_position = words.owners()
        n_words = max(len(words.ids), 1)
        terms, term_ids = np.unique(hashes, return_inverse=True)
        term_ids, positions = np.divmod(
            np.sort(
                term_ids[:, words.ids] * n_words + np.arange(len(doc_by_position)), None
            ),
            n_words,
        )
        is_first = (
            np.diff(term_ids * len(texts) + doc_by_position[positions], prepend=-1) > 0
        )
        term_ids, positions, doc_indices = (
            term_ids[is_first],
            positions[is_first],
            doc_by_position[positions[is_first]],
        )
        is_toxic, is_unclustered = (
            np.array(labels, bool)[doc_indices],
            np.equal(cluster_ids, None)[doc_indices],
        )
        unclustered_counts = (
            np.bincount(term_ids[is_unclustered & mask], minlength=len(terms))
            for mask in (is_toxic, ~is_toxic)
        )
        yield build_batch(terms, pa.nulls(len(terms), pa.int64()), *unclustered_counts)

        term_ids, positions, doc_indices, toxic = (
            values[~is_unclustered]
            for values in (term_ids, positions, doc_indices, is_toxic.astype(int))
        )
        padded_hashes = np.insert(hashes[0][words.ids], words.bounds, 0).view(np.uint64)
        neighbour_hashes = (
            mix_bits(padded_hashes[positions + doc_indices])
            + padded_hashes[positions + doc_indices + 2]
        )
        contexts = (
            neighbour_hashes.view(np.int64)
            ^ np.array([cluster_id or 0 for cluster_id in cluster_ids])[doc_indices]
        )
        yield build_batch(terms[term_ids], pa.array(contexts), toxic, 1 - toxic)


def _terms(words: TokenizedShard) -> np.ndarray:
    """Return two rows of hashes: the vocabulary words after Unicode lowercasing, and their stems."""
    lowercased = (
        b" ".join(words.spellings()).decode(errors="replace").lower().encode().split()
    )
    stems = [word[:STEM_BYTES] for word in lowercased]
    return np.array([hash_values(lowercased), mix_bits(hash_values(stems))]).view(
        np.int64
    )


def _min_shingle_hashes(texts: Sequence[bytes]) -> list[np.ndarray]:
    sorted_hashes = (
        np.sort(hashes.view(np.int64)) for hashes in shingle_hashes(texts, 5)
    )
    return [
        hashes[np.diff(hashes, prepend=0) != 0][:_CLUSTER_SHINGLES]
        for hashes in sorted_hashes
    ]
