"""Batch top-k search over a ``lexical_index`` using integer BM25 scores.

Spark computes corpus statistics from the index and joins the weighted query terms to their postings. Each pair of
shard and query block is ranked once with ``tillworth.llm.accumulators``. Only each shard's top documents are passed
to the final ranking. Queries and postings are never collected to the driver.
"""

import math
import string
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworth.llm.accumulators import Postings, top_documents
from tillworth.llm.frames import fits_broadcast, split_join_candidates, store
from tillworth.llm.lexical_index import DIRECTORY_TERM
from tillworth.operators.joins import join_large
from tillworth.operators.ranking import get_shuffle_partitions
from tillworth.settings import define_setting

_TERM = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RESULT_SCHEMA = "query bigint, doc_id bigint, score bigint"


@dataclass(frozen=True)
class RankingConfig:
    """BM25 scoring parameters and the number of results per query.

    For a corpus of ``N`` documents and ``L`` total terms, a term with document frequency ``df`` has the IDF weight
    ``floor(1000 ln((2N + 2) / (2df + 1)))``. A document of ``n`` terms has the length normalization factor
    ``m = 100 - b_percent + b_percent * n * N // L``, and a term with frequency ``tf`` in it has the impact
    ``10**9 * tf // (1000 * tf + k1_tenths * m)``. The score is the sum of weight times impact over the query terms,
    including repeats. Integer arithmetic makes the sum order-independent, so ties are exact.
    """

    top: int = define_setting(10, "documents to return for each query")
    k1_tenths: int = define_setting(
        8, "how slowly repeats of a term lose their effect: BM25's k1, in tenths"
    )
    b_percent: int = define_setting(
        75, "how much a document's length counts against it: BM25's b, in percent"
    )
    queries_per_block: int = 2048

    def __post_init__(self) -> None:
        if (
            min(self.top, self.queries_per_block) < 1
            or self.k1_tenths < 0
            or not 0 <= self.b_percent <= 100
        ):
            raise ValueError(
                "top must be 1 or more, k1_tenths 0 or more, and b_percent from 0 to 100."
            )


DEFAULT_RANKING_CONFIG = RankingConfig()


def search(
    index: DataFrame,
    queries: DataFrame,
    ranking: RankingConfig = DEFAULT_RANKING_CONFIG,
) -> DataFrame:
    """Return ``rank``, ``doc_id`` and ``score`` for each query's top documents with a positive score.

    Results match exhaustive scoring. Ties are broken by ascending ``doc_id``, nulls last. Queries are deduplicated
    on ``query_id`` and ``text``, and distinct texts sharing a ``query_id`` (which may be null) form one query.
    A query with no indexed terms returns no rows, and the result is empty if either input is empty.
    Other columns are ignored.
    """
    query_texts_df = queries.select(
        F.struct("query_id").alias("name"), "text"
    ).distinct()
    query_keys_df = store(
        query_texts_df.select("name")
        .distinct()
        .withColumn("query", F.monotonically_increasing_id())
    )
    directories_df = index.filter(F.col("term") == DIRECTORY_TERM)
    n_docs, n_terms = directories_df.selectExpr(
        "sum(n_docs)", "sum(aggregate(counts, 0L, (a, b) -> a + b))"
    ).first()
    terms_df = _weighted_terms(
        index,
        query_texts_df,
        query_keys_df,
        n_docs or 0,
        math.ceil(query_keys_df.count() / ranking.queries_per_block),
    )

    ranker = _ShardRanker(ranking, n_docs, n_terms)
    group_keys = ("block", "shard")
    postings_df = _lookup_postings(index, terms_df).repartition(
        get_shuffle_partitions(index), *group_keys
    )
    candidates_df = postings_df.groupBy(*group_keys).applyInArrow(
        lambda table: ranker.rank(table), _RESULT_SCHEMA
    )
    rank_window = Window.partitionBy("query").orderBy(
        F.desc("score"), F.asc_nulls_last("doc_id")
    )
    ranked_df = candidates_df.withColumn(
        "rank", F.row_number().over(rank_window)
    ).filter(F.col("rank") <= ranking.top)
    return ranked_df.join(query_keys_df, "query").select(
        "name.query_id", "rank", "doc_id", "score"
    )


def _weighted_terms(
    index: DataFrame,
    query_texts_df: DataFrame,
    query_keys_df: DataFrame,
    n_docs: int,
    n_blocks: int,
) -> DataFrame:
    """Return each indexed ``term`` with its ``weight`` and queries (``askers``), plus a directory row, per ``block``."""
    lowercase_text = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    tokens_df = query_texts_df.select(
        "name",
        F.explode(F.regexp_extract_all(lowercase_text, F.lit(_TERM), 0)).alias("term"),
    )
    query_terms_df = store(
        tokens_df.groupBy("name", "term")
        .agg(F.count("*").alias("repeats"))
        .join(query_keys_df, "name")
        .groupBy(
            F.pmod(F.xxhash64("query"), F.lit(max(n_blocks, 1))).alias("block"), "term"
        )
        .agg(F.collect_list(F.struct("query", "repeats")).alias("askers"))
    )
    idf = F.floor(1000 * F.log((2.0 * n_docs + 2) / (2.0 * F.sum("n_docs") + 1))).alias(
        "weight"
    )
    weights_df = (
        _lookup_postings(index, store(query_terms_df.select("term").distinct()))
        .groupBy("term")
        .agg(idf)
    )
    directories_df = index.sparkSession.range(n_blocks).select(
        F.col("id").alias("block"), F.lit(DIRECTORY_TERM).alias("term")
    )
    return store(
        query_terms_df.join(weights_df, "term").unionByName(
            directories_df, allowMissingColumns=True
        )
    )


def _lookup_postings(index: DataFrame, terms_df: DataFrame) -> DataFrame:
    """Join the index to a materialized table of terms, shuffling almost no unmatched postings."""
    if fits_broadcast(terms_df):
        return index.join(F.broadcast(terms_df), "term")
    return join_large(
        split_join_candidates(index, terms_df, "term")[0], terms_df, "term"
    )


class _ShardRanker:
    """Ranks one task's shards, tracking the top scores so later shards can stop creating accumulators earlier."""

    def __init__(self, ranking: RankingConfig, n_docs: int, n_terms: int):
        self.ranking = ranking
        self.n_docs = n_docs
        self.n_terms = n_terms
        self.block, self.rivals = None, {}

    def rank(self, table: pa.Table) -> pa.Table:
        """Return the top documents per query, given one shard's directory row and postings for one query block."""
        if self.block != (block := table["block"][0].as_py()):
            self.block, self.rivals = block, {}
        table, empty = table.sort_by(
            [("weight", "descending"), ("term", "ascending")]
        ), np.empty(0, np.int64)
        # The directory row has a null weight, so it sorts last.
        doc_lengths, doc_ids = (
            table[name][-1].values for name in ("counts", "doc_ids")
        )
        results = [(empty, empty, empty)]
        for query, terms in self._queries(table[:-1], doc_lengths.to_pylist()).items():
            top_scores = self.rivals.get(query, empty)
            doc_indices, scores, _ = top_documents(
                terms, len(doc_lengths), self.ranking.top, top_scores
            )
            self.rivals[query] = np.sort(np.concatenate([top_scores, scores]))[
                -self.ranking.top :
            ]
            results.append((np.full(len(doc_indices), query), doc_indices, scores))
        queries, doc_indices, scores = map(np.concatenate, zip(*results, strict=True))
        return pa.table(
            {"query": queries, "doc_id": doc_ids.take(doc_indices), "score": scores}
        )

    def _queries(
        self, table: pa.Table, doc_lengths: list[int]
    ) -> dict[int, list[tuple[int, Postings]]]:
        """Group the weighted postings by query, preserving row order."""
        b_percent = self.ranking.b_percent
        postings_by_query = defaultdict(list)
        length_norms = np.array(
            [
                100 - b_percent + b_percent * n * self.n_docs // self.n_terms
                for n in doc_lengths
            ]
        )
        doc_indices, term_freqs = (
            table[name].combine_chunks().flatten().to_numpy().astype(int)
            for name in ("places", "counts")
        )
        impacts = (
            10**9
            * term_freqs
            // (1000 * term_freqs + self.ranking.k1_tenths * length_norms[doc_indices])
        )
        ends = np.cumsum(table["n_docs"].to_numpy())
        starts = ends - table["n_docs"].to_numpy()
        term_stats = (
            starts,
            ends,
            np.maximum.reduceat(impacts, starts),
            table["weight"].to_numpy(),
        )
        for (start, end, max_impact, weight), query_entries in zip(
            np.column_stack(term_stats).tolist(), table["askers"].to_pylist()
        ):
            postings = Postings(doc_indices[start:end], impacts[start:end], max_impact)
            for entry in query_entries:
                postings_by_query[entry["query"]].append(
                    (weight * entry["repeats"], postings)
                )
        return postings_by_query
