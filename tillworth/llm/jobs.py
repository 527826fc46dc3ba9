"""Corpus report jobs that return an operator's results as one row per document or page.

Each job's ``source`` is a directory containing the tables defined in ``tillworth.llm.tables``.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworth.llm.capture_index import index_captures
from tillworth.llm.decontamination import WINDOW_WORDS, with_benchmark_overlap
from tillworth.llm.frames import text_bytes
from tillworth.llm.mixing import DEFAULT_MIX_CONFIG, MixConfig, plan_mix
from tillworth.llm.near_duplicates import find_duplicates
from tillworth.llm.neighbours import similarity_report, with_next_sketch
from tillworth.llm.repeats import MIN_BYTES, with_repeated_spans
from tillworth.llm.secret_scan import BASE_RULES, with_secrets
from tillworth.llm.similarity import DEFAULT_SIMILARITY_CONFIG, SimilarityConfig
from tillworth.llm.site_templates import with_main_text
from tillworth.llm.spans import total_span_length, replace_spans
from tillworth.llm.tables import BENCHMARK, DOCUMENTS, LABELS, PAGES, TEXTS
from tillworth.llm.token_counts import count_tokens
from tillworth.llm.tokenizer_files import TokenizerFile
from tillworth.llm.toxicity import (
    DEFAULT_TRAINING_CONFIG,
    TOXICITY_THRESHOLD,
    ToxicityModel,
    TrainingConfig,
    load_toxicity_model,
    save_toxicity_model,
    train_toxicity_model,
    with_toxicity,
)
from tillworth.llm.warc import write_archives
from tillworth.sources.output import Output
from tillworth.sources.scratch import create_scratch_folder
from tillworth.sources.tables import read_table

CONTEXT_TOKENS = 512
UNKNOWN_CRAWL_TIME = datetime(1970, 1, 1, tzinfo=UTC)


def benchmark_contamination(
    spark: SparkSession, source: str, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Report each document's benchmark overlap in words, with a count and hash of the matched item IDs."""
    docs = read_table(spark, source, TEXTS)
    benchmark = read_table(spark, source, BENCHMARK)
    overlap_df = with_benchmark_overlap(docs, benchmark, window_words)
    return overlap_df.select("doc_id", "overlap.*").selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text from each web page."""
    extracted_df = with_main_text(read_table(spark, source, PAGES))
    return extracted_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def repeated_passages(
    spark: SparkSession, source: str, min_bytes: int = MIN_BYTES
) -> DataFrame:
    """Report how much substring deduplication removes from each document, and hash the remaining text."""
    spans = F.col("repeated_spans")
    return with_repeated_spans(read_table(spark, source, TEXTS), min_bytes).select(
        "doc_id",
        F.length(text_bytes()).cast("bigint").alias("n_bytes"),
        total_span_length(spans).alias("n_removed"),
        F.size(spans).cast("bigint").alias("n_spans"),
        F.sha2(text_bytes(replace_spans(F.col("text"), spans)), 256).alias(
            "kept_sha256"
        ),
    )


def source_mix(
    spark: SparkSession, source: str, recipe: MixConfig = DEFAULT_MIX_CONFIG
) -> DataFrame:
    """Report how many words each document contributes to the source mix."""
    mix_plan_df = plan_mix(read_table(spark, source, DOCUMENTS), recipe)
    return mix_plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def is_held_out() -> Column:
    """Return whether a document is in the deterministic 20% test split."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def toxicity_model(
    spark: SparkSession, source: str, training: TrainingConfig = DEFAULT_TRAINING_CONFIG
) -> ToxicityModel:
    """Train the toxicity model on the labelled documents that are not held out."""
    labels = read_table(spark, source, LABELS).filter(~is_held_out())
    return train_toxicity_model(read_table(spark, source, TEXTS), labels, training)


def toxicity_model_fit(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    training: TrainingConfig = DEFAULT_TRAINING_CONFIG,
) -> DataFrame:
    """Train and save the toxicity model, then write its confusion matrix for the held-out documents."""
    writer = Output(spark, output)
    model_path = writer.path("toxicity_model.json")
    save_toxicity_model(spark, model_path, toxicity_model(spark, source, training))
    labels = read_table(spark, source, LABELS).filter("toxic IN (0, 1)")
    ground_truth_df = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    scored_df = _toxicity_report(
        read_table(spark, source, TEXTS).filter(is_held_out()),
        load_toxicity_model(spark, model_path),
    )
    predictions_df = scored_df.groupBy("doc_id").agg(
        F.max("predicted").alias("predicted")
    )
    confusion_df = (
        ground_truth_df.join(predictions_df, "doc_id")
        .groupBy("toxic", "predicted")
        .agg(F.count("*").alias("n_documents"))
    )
    return writer.write("held_out_counts", confusion_df)


def toxicity_scores(
    spark: SparkSession, source: str, model: str | None = None
) -> DataFrame:
    """Score each document for toxicity and flag those in the test split."""
    fitted_model = (
        load_toxicity_model(spark, model) if model else toxicity_model(spark, source)
    )
    return _toxicity_report(read_table(spark, source, TEXTS), fitted_model)


def _toxicity_report(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    return with_toxicity(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "toxicity.score",
        (F.col("toxicity.score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def document_fingerprints(spark: SparkSession, source: str) -> DataFrame:
    """Fingerprint each document and estimate its similarity to the next one in descending ID order."""
    return similarity_report(with_next_sketch(read_table(spark, source, TEXTS)))


def token_counts(
    spark: SparkSession,
    source: str,
    tokenizer: str | None = None,
    cache: str | None = None,
) -> DataFrame:
    """Count the tokens in each document. Pass a ``cache`` directory to reuse the counts in later runs."""
    docs = read_table(spark, source, TEXTS)
    counts_df = count_tokens(
        docs, TokenizerFile.read(tokenizer), cache or create_scratch_folder(spark)
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def near_duplicate_classes(
    spark: SparkSession,
    source: str,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG,
) -> DataFrame:
    """Report each document's cluster of exact and near duplicates, the cluster's size and links, and its best match."""
    members_df = find_duplicates(read_table(spark, source, TEXTS), similarity).members
    is_duplicate = "NOT doc_id <=> class_id AS is_duplicate"
    return members_df.selectExpr(
        "doc_id", "class_id", is_duplicate, "* EXCEPT (doc_id, class_id)"
    )


def near_duplicate_links(
    spark: SparkSession,
    source: str,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG,
) -> DataFrame:
    """Return the verified pairs of distinct texts that connect each cluster, with their exact similarity."""
    return find_duplicates(read_table(spark, source, TEXTS), similarity).links


def secret_findings(spark: SparkSession, source: str) -> DataFrame:
    """Count and locate the credentials in each document without exposing their values."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column | str) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return with_secrets(read_table(spark, source, TEXTS)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def archived_captures(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    crawled_at: datetime = UNKNOWN_CRAWL_TIME,
) -> DataFrame:
    """Write the pages to WARC files, read them back, and return the capture index sorted by URL and timestamp."""
    archive_dir = Output(spark, output).path("archives")
    write_archives(read_table(spark, source, PAGES), archive_dir, F.lit(crawled_at))
    return index_captures(spark, archive_dir).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "timestamp",
        "position",
    )
