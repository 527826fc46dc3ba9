"""DataFrame helpers shared by the corpus operators: row keys, materialization and skew-aware joins."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworth.operators.ranking import get_shuffle_partitions
from tillworth.sources.scratch import materialize

ROWS_PER_SALT = 256
HOT_KEYS = 20_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SIEVE_WORDS = 1 << 20

# Per-session stack of the shuffle cleanup settings overridden by in-progress writes.
_saved_cleanup_settings: dict[SparkSession, list[str]] = {}
_cleanup_settings_lock = threading.Lock()


def row_key() -> Column:
    """Build a non-null document join key that distinguishes different texts with the same ``doc_id``."""
    return F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"))


def text_bytes(text: Column | str = "text") -> Column:
    """Encode a text as UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def content_digest(text: Column | str = "text") -> Column:
    """Compute the 32-byte SHA-256 digest of a text, treating null as empty."""
    return F.unhex(F.sha2(text_bytes(text), 256))


def pack(frame: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add working columns alongside it, avoiding name collisions."""
    return frame.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )


def unpack(frame: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the ``row`` struct created by ``pack`` and add the given columns, replacing any with the same name."""
    row_cols = {
        name.lower(): F.col("row")[name].alias(name)
        for name in frame.schema["row"].dataType.names
    }
    return frame.select(
        *(
            row_cols | {name: column.alias(name) for name, column in columns.items()}
        ).values()
    )


def unpack_edited(frame: DataFrame, text: Column, **columns: Column) -> DataFrame:
    """Apply ``unpack`` and replace ``text``. If ``n_chars`` is present, recompute it where the text changed."""
    if "n_chars" in frame.schema["row"].dataType.names:
        columns["n_chars"] = F.expr(
            "IF(edited <=> row.text, row.n_chars, length(edited))"
        )
    return unpack(frame.withColumn("edited", text), text=F.col("edited"), **columns)


def store(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared scratch storage and clean up its shuffle files, which are no longer needed."""
    with _shuffle_cleanup_enabled(frame.sparkSession):
        return materialize(frame)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup. The setting is session-wide, so the last thread to exit restores it."""
    with _cleanup_settings_lock:
        _saved_cleanup_settings.setdefault(spark, []).append(
            spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _cleanup_settings_lock:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, _saved_cleanup_settings[spark].pop())
            if not _saved_cleanup_settings[spark]:
                del _saved_cleanup_settings[spark]


def split_join_candidates(
    rows: DataFrame, keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows, without shuffling them, into those that may match one of the keys and those that cannot.

    Only the candidates need to be shuffled for a join. The keys are broadcast as a blocked Bloom filter of at most a
    million words. It prunes 90% of non-matching rows up to about ten million keys; beyond that it is just less selective.
    """
    word_idx = F.expr(f"pmod(xxhash64({key}), {_SIEVE_WORDS})")
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(xxhash64({key}), {shift}) & 63))"
        for shift in (40, 46, 52, 58)
    )
    bloom_filter = keys.groupBy(word_idx.alias("_word")).agg(
        F.expr(f"bit_or({mask}) AS _bits")
    )
    probed = rows.withColumn("_word", word_idx).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    may_match = F.expr(f"(({mask}) & ~coalesce(_bits, 0)) = 0")
    return probed.filter(may_match).drop("_word", "_bits"), probed.filter(
        ~may_match
    ).drop("_word", "_bits")


def salted_join(
    rows: DataFrame, dimension: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join rows to a materialized dimension table that has one row per key, with the key's row count in ``n_rows``.

    Hot keys are salted in proportion to their count, using a hash of the SQL expressions in ``spread_by``. Only the
    top ``HOT_KEYS`` are salted, which bounds the broadcast; the rest are too infrequent to cause skew. The dimension
    table may omit rare keys, but a hot key missing from it is not salted.
    """
    n_salts = F.least(
        F.ceil(F.col("n_rows") / ROWS_PER_SALT), F.lit(4 * get_shuffle_partitions(rows))
    )
    skewed = dimension.filter(F.col("n_rows") > ROWS_PER_SALT).select(key, "n_rows")
    hot_keys = F.broadcast(
        skewed.orderBy(F.desc("n_rows"), key)
        .limit(HOT_KEYS)
        .select(key, n_salts.alias("_salts"))
    )

    def add_salt(frame: DataFrame, salt_expr: str) -> DataFrame:
        return (
            frame.join(hot_keys, key, "left")
            .withColumn("_salt", F.expr(salt_expr))
            .drop("_salts")
        )

    salted_rows = add_salt(rows, f"pmod(xxhash64({spread_by}), coalesce(_salts, 1))")
    replicated_dimension = add_salt(
        dimension, "explode(sequence(0L, coalesce(_salts, 1) - 1))"
    )
    return salted_rows.join(replicated_dimension, [key, "_salt"], how).drop("_salt")


def fits_broadcast(frame: DataFrame) -> bool:
    """Return whether a materialized table's file size is within Spark's broadcast threshold."""
    size_bytes = frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        size_bytes
        <= frame.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def join_dimension(
    rows: DataFrame, dimension: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Broadcast-join the dimension table if it fits, to avoid shuffling the rows; otherwise use ``salted_join``."""
    if fits_broadcast(dimension):
        return rows.join(F.broadcast(dimension), key, how)
    return salted_join(rows, dimension, key, spread_by, how)
