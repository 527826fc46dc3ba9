"""Token counting with a cache keyed by content digest, so the same tokenizer never encodes a text twice.

The cache is an append-only Parquet table of ``tokenizer`` version, content ``digest`` and ``n_tokens``. Each entry
is a pure function of its key, so interrupted or concurrent runs can leave missing or duplicate entries, but never
incorrect ones.
"""

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworth.functions.literals import literal_table
from tillworth.llm.frames import content_digest, salted_join, store
from tillworth.llm.shards import map_rows, iter_text_shards
from tillworth.llm.tokenizer_files import TokenizerFile
from tillworth.sources import files

_CACHE_ENTRY_SCHEMA = "digest binary, n_tokens bigint"


class TokenCountCache:
    """Cached token counts for one tokenizer version, stored as one partition of the cache table."""

    def __init__(self, spark: SparkSession, cache_dir: str, tokenizer: TokenizerFile):
        self.spark = spark
        self.path = f"{cache_dir}/tokenizer=v{tokenizer.version}"

    def read(self) -> DataFrame:
        """Return each cached ``digest`` with its ``n_tokens``. The result may contain duplicates."""
        if not files.exists(self.spark, self.path):
            return literal_table(self.spark, [], _CACHE_ENTRY_SCHEMA)
        return self.spark.read.schema(_CACHE_ENTRY_SCHEMA).parquet(self.path)

    def append(self, entries: DataFrame) -> None:
        """Append entries to the cache."""
        entries.write.mode("append").parquet(self.path)


def unify_line_ends(text: Column) -> Column:
    """Normalise training text by converting to Unix line endings and stripping a leading byte order mark."""
    return F.regexp_replace(F.regexp_replace(text, r"\A\uFEFF", ""), r"\r\n?", "\n")


def count_tokens(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    cache_dir: str,
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row's full ``text``, and cache any new counts.

    Text is normalised before hashing and counting: nulls become empty strings, then ``normalise`` is applied.
    Each distinct text missing from the cache is encoded only once. Rows with a null or duplicate ``doc_id`` are
    counted like any other row. Other columns are ignored, and empty input produces empty output.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(
        "doc_id", (normalise(text) if normalise else text).alias("text")
    )
    texts = texts.withColumns(
        {"digest": content_digest(), "holder": F.xxhash64("doc_id")}
    )
    doc_metadata = store(
        texts.withColumn("n_bytes", F.octet_length("text").cast("bigint")).drop("text")
    )
    digests = store(
        doc_metadata.groupBy("digest").agg(
            F.count("*").alias("n_rows"), F.min("holder").alias("holder")
        )
    )
    cache = TokenCountCache(docs.sparkSession, cache_dir, tokenizer)
    cache_misses = store(
        digests.join(cache.read(), "digest", "left_anti").select("digest", "holder")
    )
    if not cache_misses.isEmpty():
        # Including holder (the doc_id hash) in the join key spreads duplicate texts across partitions,
        # and only one copy matches.
        uncached = texts.join(
            cache_misses, ["digest", "holder"], "left_semi"
        ).dropDuplicates(["digest", "holder"])
        cache.append(_compute_token_counts(uncached, tokenizer))
    counts = (
        digests.join(cache.read(), "digest")
        .groupBy("digest", "n_rows")
        .agg(F.max("n_tokens").alias("n_tokens"))
    )
    return salted_join(doc_metadata, store(counts), "digest", "holder").select(
        "doc_id", "n_bytes", "n_tokens"
    )


def _compute_token_counts(texts: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    broadcast_tokenizer = texts.sparkSession.sparkContext.broadcast(
        (tokenizer.library, tokenizer.contents)
    )

    def count_partition_tokens(rows: Iterator[tuple]) -> Iterator[list[tuple]]:
        counter = None
        for shard, digests in iter_text_shards(rows):
            counter = counter or TokenizerFile(*broadcast_tokenizer.value).counter()
            yield list(
                zip(
                    digests,
                    counter([text.decode(errors="replace") for text in shard]),
                    strict=True,
                )
            )

    return map_rows(
        texts.select(F.col("text").cast("binary"), "digest"),
        count_partition_tokens,
        _CACHE_ENTRY_SCHEMA,
    )
