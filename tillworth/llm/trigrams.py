"""A trigram inverted index that narrows a regular expression down to candidate documents (Cox 2012).

Texts and patterns are both lower-cased, so one index serves patterns of either case sensitivity. The index is cut
into blocks of documents. That bounds every posting list, however common its trigram. It uses built-in expressions
only.
"""

import math
import re
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from re import _constants as ops
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworth.llm.spans import bind_once

DOCS_PER_BLOCK = 256

_MAX_EXACT_STRINGS = 16
_CHUNK_BYTES = 1024


@dataclass(frozen=True)
class TrigramQuery:
    """A condition on a text's trigrams: all of the parts, or any. A part is a trigram or another query."""

    needs_all: bool
    parts: frozenset["str | Query"]

    def trigrams(self) -> set[str]:
        """Every trigram that the query asks about."""
        return set().union(
            *(
                {part} if isinstance(part, str) else part.trigrams()
                for part in self.parts
            )
        )

    def postings(self, lists: Column) -> Column:
        """The documents that satisfy the query, from a map of each trigram's posting list."""
        parts = (
            F.coalesce(lists[p], F.array()) if isinstance(p, str) else p.postings(lists)
            for p in self.parts
        )
        return reduce(F.array_intersect if self.needs_all else F.array_union, parts)


MATCH_ALL = TrigramQuery(True, frozenset())


def build_trigram_query(pattern: str) -> TrigramQuery:
    """What every text that matches must satisfy. ``ANYTHING`` if the pattern has no mandatory trigrams.

    That also holds for a pattern outside the syntax that Java and Python share, of which nothing can be told.
    """
    if re.search(r"&&|\[[^\]]*\[|\\v", pattern):
        return MATCH_ALL
    try:
        return _analyse_sequence(_parser.parse(pattern))[1]
    except re.error:
        return MATCH_ALL


def posting_id() -> Column:
    """The number under which the index lists a document. A collision only adds a candidate."""
    return F.xxhash64("doc_id", "text")


def build_index(
    docs: DataFrame,
    trigrams: Collection[str] | None = None,
    docs_per_block: int = DOCS_PER_BLOCK,
) -> DataFrame:
    """The ``postings`` of each ``trigram`` in each ``block`` of documents, over their whole texts.

    Given the trigrams that will be asked about, only those are indexed. Otherwise all of ASCII are, which is
    worth storing where new patterns are searched often.
    """

    def chunks(data: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.length(data), F.lit(1)), F.lit(_CHUNK_BYTES)
        )
        return F.transform(
            starts, lambda start: F.substring(data, start, F.lit(_CHUNK_BYTES + 2))
        )

    n_blocks = max(math.ceil(docs.count() / docs_per_block), 1)
    lowered = docs.select(
        posting_id().alias("posting"),
        bind_once(F.lower("text").cast("binary"), chunks).alias("chunks"),
    )
    found = (
        lowered.selectExpr("posting", "explode_outer(chunks) AS chunk")
        .selectExpr(
            "posting",
            "chunk",
            "explode(sequence(1, greatest(length(chunk) - 2, 1))) AS start",
        )
        .selectExpr("posting", "string(substring(chunk, start, 3)) AS trigram")
    )
    trigram = F.col("trigram")
    indexed = found.filter(
        trigram.rlike(r"\A\p{ASCII}{3}\z")
        if trigrams is None
        else trigram.isin(sorted(trigrams))
    )
    block = F.pmod("posting", F.lit(n_blocks)).alias("block")
    return (
        indexed.distinct()
        .groupBy(block, "trigram")
        .agg(F.collect_list("posting").alias("postings"))
    )


def find_candidate_postings(
    index: DataFrame, queries: Mapping[str, TrigramQuery]
) -> DataFrame:
    """Each ``posting`` that satisfies any of the queries, none of them ``ANYTHING``, with those queries' ``names``."""
    asked = index.filter(
        F.col("trigram").isin(
            sorted(set().union(*map(TrigramQuery.trigrams, queries.values())))
        )
    )
    blocks = asked.groupBy("block").agg(
        F.expr("map_from_entries(collect_list(struct(trigram, postings))) AS lists")
    )
    answers = (
        F.struct(
            F.lit(name).alias("name"), query.postings(F.col("lists")).alias("postings")
        )
        for name, query in queries.items()
    )
    hits = blocks.select(F.inline(F.array(*answers))).select(
        "name", F.explode("postings").alias("posting")
    )
    return hits.groupBy("posting").agg(F.collect_list("name").alias("names"))


def _and_queries(parts: Iterable[TrigramQuery]) -> TrigramQuery:
    return TrigramQuery(
        True,
        frozenset().union(
            *(part.parts if part.needs_all else {part} for part in parts)
        ),
    )


def _or_queries(parts: Iterable[TrigramQuery]) -> TrigramQuery:
    choices = frozenset(parts)
    if MATCH_ALL in choices:
        return MATCH_ALL
    return next(iter(choices)) if len(choices) == 1 else TrigramQuery(False, choices)


def _build_literals_query(spellings: set[str]) -> TrigramQuery:
    """The query for holding one of the strings."""
    return _or_queries(
        TrigramQuery(True, frozenset(text[i : i + 3] for i in range(len(text) - 2)))
        for text in spellings
    )


def _analyse_sequence(nodes: Iterable[tuple]) -> tuple[set[str] | None, TrigramQuery]:
    """The strings that a pattern matches, if they are few, and its query."""
    needs, run, is_spelled = [], {""}, True
    for node in nodes:
        spellings, query = _analyse_node(*node)
        if spellings and len(run) * len(spellings) <= _MAX_EXACT_STRINGS:
            run = {start + end for start in run for end in spellings}
        else:
            needs += [_build_literals_query(run), query]
            run, is_spelled = spellings or {""}, False
    return run if is_spelled else None, _and_queries(
        [*needs, _build_literals_query(run)]
    )


def _analyse_node(
    kind: object, argument: object
) -> tuple[set[str] | None, TrigramQuery]:
    if kind is ops.LITERAL and argument < 128:
        return {chr(argument).lower()}, MATCH_ALL
    if kind in (ops.AT, ops.ASSERT, ops.ASSERT_NOT):
        return {""}, MATCH_ALL
    if kind is ops.SUBPATTERN:
        return _analyse_sequence(argument[-1])
    if kind in (ops.BRANCH, ops.IN):
        choices = (
            [_analyse_sequence(c) for c in argument[1]]
            if kind is ops.BRANCH
            else [_analyse_node(*item) for item in argument]
        )
        spellings = [spelled for spelled, _ in choices]
        return set().union(*spellings) if all(spellings) else None, _or_queries(
            query for _, query in choices
        )
    if kind in (ops.MAX_REPEAT, ops.MIN_REPEAT, ops.POSSESSIVE_REPEAT):
        fewest, most, body = argument
        if fewest:
            return None, _analyse_sequence([*body] * min(fewest, 3))[1]
        spellings, _ = _analyse_sequence(body)
        return spellings | {""} if spellings and most == 1 else None, MATCH_ALL
    return None, MATCH_ALL
