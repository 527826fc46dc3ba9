"""Sample sources to target weights in fixed-size token blocks. A token is a sequence of non-whitespace characters.

Blocks are allocated to sources by target token count, and each source's blocks to its shards by shard size, both
with the Sainte-Lague method. Each shard arranges its documents as a circular sequence in seeded order and samples
its quota of consecutive blocks from a seeded offset. Each full pass over the shard is one epoch, so repetition is
spread as evenly as possible, and at most two distinct documents per shard are truncated.

Planning uses only document sizes. It produces one row per shard, recording the documents in which the sampled range
starts and ends. Each document derives its own spans from that row, so the text is never sorted.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworth.functions.literals import array_literal
from tillworth.llm.apportionment import with_seats
from tillworth.llm.frames import (
    fits_broadcast,
    salted_join,
    join_dimension,
    pack,
    store,
    unpack_edited,
)
from tillworth.llm.spans import total_span_length, span
from tillworth.operators.ranking import with_row_number
from tillworth.settings import define_setting

# Maximum shards per source. Past this limit the shards get larger, which bounds the size of each apportionment.
_MAX_SHARDS = 4096
_ROUNDING_TOLERANCE = 1e-14
_TOKEN = r"\S+"
# Duplicate rows share the same sort key (`place`), so only the input partition ID can spread them out.
_SALT_EXPR = "place, spark_partition_id()"


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mix.

    ``weights`` maps source names to weights, and unlisted sources get weight 0. If it is a sequence, it is cycled
    over the sources in code point order, nulls last. The mix has ``volume`` times as many tokens as the corpus.
    Each source is capped at ``max_epochs`` times its own token count, and any shortfall is redistributed to the
    other sources by weight.

    The block size is fixed at ``block_tokens``. A source ends up within about one block of its target, and a capped
    source within half a block per shard. The default keeps even a source of a few pages close to its target.
    """

    weights: Mapping[str | None, float] | Sequence[float] = define_setting(
        (5, 2, 1), "weights by source, or a list to repeat"
    )
    volume: float = define_setting(
        1.5, "tokens of the mix, as a multiple of those of the corpus"
    )
    max_epochs: float = define_setting(2.0, "most times that a source is used")
    block_tokens: int = define_setting(10, "tokens in a block")
    docs_per_shard: int = 250
    seed: int = define_setting(42, "seed of the choice of blocks")

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or not all(
            0 <= value < math.inf for value in (*weights, self.volume, self.max_epochs)
        ):
            raise ValueError(
                "A recipe needs weights, and they, volume and max_epochs must be finite and not negative."
            )
        if min(self.block_tokens, self.docs_per_shard) < 1:
            raise ValueError("block_tokens and docs_per_shard must be 1 or more.")


DEFAULT_MIX_CONFIG = MixConfig()


def plan_mix(docs: DataFrame, config: MixConfig = DEFAULT_MIX_CONFIG) -> DataFrame:
    """Compute the sampling plan for each row from its ``doc_id``, ``source`` and ``text``, reading the text once.

    Returns ``doc_id``, ``source``, the token count ``size``, the source's ``source_size`` and ``target``, the sampled
    token ``spans`` (one per occurrence in the mix) and their total length, ``taken``. Sampling depends on the rows
    and the seed, not on partitioning. Apportionment ties go to the source that sorts first.

    Null text has size 0 and is never sampled. A null source is treated as a regular source, and ``doc_id`` may be
    null. Duplicate rows count as separate documents and all get the same spans, rounded to the nearest token. Other
    columns are ignored, and empty input produces empty output.
    """
    plan = _MixPlan(docs, config)
    planned = plan.with_runs(plan.sizes).select(
        "doc_id", "source", "size", "source_size", "target", _sampled_spans()
    )
    return planned.withColumn("taken", total_span_length(F.col("spans")))


def mix_documents(docs: DataFrame, config: MixConfig = DEFAULT_MIX_CONFIG) -> DataFrame:
    """Build the mix described by ``plan_mix``: one row per occurrence of a document, with its sampled ``text``.

    ``use_no`` numbers each document's occurrences and replaces any existing column of that name. Other columns pass
    through. The text is not shuffled if the plan fits Spark's broadcast threshold, and is shuffled once otherwise.
    """
    plan = _MixPlan(docs, config)
    rows = pack(docs, **_sampling_columns(config))
    if fits_broadcast(plan.sources) and fits_broadcast(plan.runs):
        # A range stores the sizes of its boundary documents. Others are never truncated, so can count as one token.
        boundary_sizes = (
            F.when(F.col("place") == F.col(f"{end}.place"), F.col(f"{end}.size"))
            for end in ("opening", "closing")
        )
        size = F.coalesce(
            *boundary_sizes, F.col("row.text").rlike(_TOKEN).cast("bigint"), F.lit(0)
        )
        planned = (
            plan.with_runs(rows)
            .withColumn("size", size)
            .withColumn("spans", _sampled_spans())
        )
    else:
        join_key = F.struct("stratum", "place").alias("item")
        item_spans = plan.with_runs(plan.items).select(
            join_key, F.col("copies").alias("n_rows"), "size", _sampled_spans()
        )
        planned = salted_join(
            rows.select("row", "place", join_key), store(item_spans), "item", _SALT_EXPR
        )
    samples = planned.select(
        "row", "size", F.posexplode("spans").alias("use_no", "span")
    )
    tokens = F.regexp_extract_all("row.text", F.lit(rf"{_TOKEN}\s*"), 0)
    span_text = F.array_join(
        F.slice(
            tokens, F.expr("int(span.start) + 1"), F.expr("int(span.end - span.start)")
        ),
        "",
    )
    text = F.when(F.expr("span.end - span.start < size"), span_text).otherwise(
        F.col("row.text")
    )
    return unpack_edited(samples, text, use_no=F.col("use_no") + 1)


def _sampling_columns(config: MixConfig) -> dict[str, Column]:
    sample_hash = F.xxhash64(F.lit(config.seed), "doc_id", "text").alias("draw")
    return {
        "stratum": F.struct("source"),
        "place": F.struct(sample_hash, F.octet_length("text").alias("n_bytes")),
    }


def _sampled_spans() -> Column:
    """Return the document's token spans covered by its shard's sampled range, at most one per pass."""
    size, sort_key = F.col("size"), F.col("place")

    def tokens_before(boundary: Column) -> Column:
        return (
            F.when(sort_key < boundary["place"], size)
            .when(sort_key == boundary["place"], boundary["token"])
            .otherwise(0)
        )

    def span_for_pass(pass_index: Column) -> Column:
        start = F.when(pass_index == 0, tokens_before(F.col("opening"))).otherwise(0)
        return span(
            start,
            F.when(
                pass_index == F.col("last_lap"), tokens_before(F.col("closing"))
            ).otherwise(size),
        )

    spans = F.transform(F.sequence(F.lit(0), "last_lap"), span_for_pass)
    return F.filter(spans, lambda s: s["start"] < s["end"]).alias("spans")


class _MixPlan:
    """Materialized sampling plan: row token counts (``sizes``), quotas (``sources``) and shard ranges (``runs``)."""

    def __init__(self, docs: DataFrame, config: MixConfig):
        size = (
            F.regexp_count(F.coalesce("text", F.lit("")), F.lit(_TOKEN))
            .cast("bigint")
            .alias("size")
        )
        self.sizes = store(
            docs.select("doc_id", "source", "text", size)
            .withColumns(_sampling_columns(config))
            .drop("text")
        )
        grouped = self.sizes.groupBy("stratum", "place")
        self.items = grouped.agg(
            F.max("size").alias("size"), F.count("*").alias("copies")
        )
        self.sources = store(_source_quotas(self.sizes, config))
        self.runs = store(self._choose_runs(config))

    def with_runs(self, df: DataFrame) -> DataFrame:
        """Join each row to its source's quota and its shard's sampled range, using ``stratum`` and ``place``."""
        return join_dimension(self._sharded(df), self.runs, "shard", _SALT_EXPR)

    def _sharded(self, df: DataFrame) -> DataFrame:
        joined = join_dimension(df, self.sources, "stratum", _SALT_EXPR).drop("n_rows")
        return joined.withColumn(
            "shard",
            F.struct("stratum", F.pmod("place.draw", "n_shards").alias("number")),
        )

    def _choose_runs(self, config: MixConfig) -> DataFrame:
        """Compute each shard's sampled range, which starts at ``opening`` and ends at ``closing`` on pass ``last_lap``."""
        shards = (
            self._sharded(self.sizes)
            .groupBy("stratum", "shard", "blocks")
            .agg(F.sum("size").alias("ring"))
        )
        quotas = with_seats(
            shards, "ring", F.col("blocks"), "shard", house=["stratum"], name="quota"
        )
        shard_size = F.greatest("ring", F.lit(1))
        block_size = config.block_tokens
        start = (
            F.pmod(
                F.xxhash64(F.lit(config.seed), "shard"), F.ceil(shard_size / block_size)
            )
            * block_size
        )
        end = start + F.least(
            F.col("quota") * block_size, F.floor(F.col("ring") * config.max_epochs)
        )
        last_pass = F.floor(end / shard_size).alias("last_lap")
        bounds = quotas.select(
            "shard", start.alias("start"), (end % shard_size).alias("end"), last_pass
        )

        item_tokens = F.col("copies") * F.col("size")
        running_window = (
            Window.partitionBy("shard")
            .orderBy("place")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        with_offsets = self._sharded(self.items).withColumn(
            "offset", F.sum(item_tokens).over(running_window) - item_tokens
        )

        def locate_boundary(position_col: str) -> Column:
            relative_offset = F.col(position_col) - F.col("offset")
            token = F.floor(relative_offset / F.col("copies") + 0.5).alias("token")
            return F.max(
                F.when(
                    relative_offset.between(0, item_tokens - 1),
                    F.struct("place", "size", token),
                )
            )

        return (
            with_offsets.join(store(bounds), "shard")
            .groupBy("shard", "last_lap")
            .agg(
                F.sum("copies").alias("n_rows"),
                locate_boundary("start").alias("opening"),
                locate_boundary("end").alias("closing"),
            )
        )


def _source_quotas(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's ``target`` token count and ``blocks`` quota. There may be as many sources as documents."""
    totals = sizes.groupBy("stratum").agg(
        F.count("*").alias("n_rows"), F.sum("size").alias("source_size")
    )
    ranked = with_row_number(totals, [F.asc_nulls_last("stratum.source")], "rank")
    weighted = ranked.withColumn("weight", _weight(config.weights)).withColumn(
        "cap",
        F.when(
            F.col("weight") > 0, F.col("source_size") * float(config.max_epochs)
        ).otherwise(0.0),
    )
    n_tokens, total_cap = (
        total or 0 for total in weighted.agg(F.sum("source_size"), F.sum("cap")).first()
    )
    token_budget = min(config.volume * n_tokens, total_cap)
    targets = weighted.withColumn(
        "target",
        F.least("cap", F.col("weight") * _tokens_per_weight(weighted, token_budget)),
    )
    n_blocks = F.lit(math.floor(token_budget / config.block_tokens + 0.5))
    n_shards = (
        f"least(ceil(n_rows / {config.docs_per_shard}), {_MAX_SHARDS}) AS n_shards"
    )
    quotas = with_seats(targets, "target", n_blocks, "rank", name="blocks")
    return quotas.selectExpr(
        "stratum", "n_rows", "source_size", "target", "blocks", n_shards
    )


def _tokens_per_weight(sources: DataFrame, token_budget: float) -> float:
    """Compute the tokens per unit of weight by water-filling, iterating until no new source reaches its ``cap``."""
    rate = 0.0
    while True:
        is_capped = F.col("cap") <= F.col("weight") * rate
        sums = F.sum(F.when(is_capped, F.col("cap")).otherwise(0.0)), F.sum(
            F.when(~is_capped, F.col("weight"))
        )
        capped_tokens, uncapped_weight = sources.agg(*sums).first()
        if not uncapped_weight or (
            next_rate := (token_budget - capped_tokens) / uncapped_weight
        ) <= rate * (1 + _ROUNDING_TOLERANCE):
            return rate
        rate = next_rate


def _weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    source = F.col("stratum.source")
    if not isinstance(weights, Mapping):
        return F.get(
            array_literal(weights, "double"),
            ((F.col("rank") - 1) % len(weights)).cast("int"),
        )
    named_weights = {
        name: weight for name, weight in weights.items() if name is not None
    }
    weight_map = F.map_from_arrays(
        array_literal(named_weights, "string"),
        array_literal(named_weights.values(), "double"),
    )
    return F.coalesce(
        F.when(source.isNull(), weights.get(None)),
        F.try_element_at(weight_map, source),
        F.lit(0.0),
    )
