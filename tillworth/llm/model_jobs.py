"""Jobs that fit a model or index on a corpus and apply it: embedding whitening, ranked search and language ID.

Each report can fit its own model or build its own index. A companion job saves it for reuse on other inputs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworth.functions.literals import array_literal, literal_table
from tillworth.llm.frames import store
from tillworth.llm.language_id import (
    LanguageModel,
    load_language_model,
    save_language_model,
    with_language,
)
from tillworth.llm.language_training import (
    DEFAULT_LANGUAGE_TRAINING_CONFIG,
    LanguageTrainingConfig,
    train_language_model,
)
from tillworth.llm.lexical_index import DIRECTORY_TERM, build_lexical_index
from tillworth.llm.lexical_search import DEFAULT_RANKING_CONFIG, RankingConfig, search
from tillworth.llm.tables import EMBEDDINGS, LANGUAGES, QUERIES, TEXTS
from tillworth.llm.whitening import (
    WhiteningModel,
    distinct_vectors,
    fit_whitening,
    identity_error,
    load_whitening,
    save_whitening,
    with_whitened,
)
from tillworth.sources.output import Output
from tillworth.sources.tables import read_table, read_whole_table

COMPONENTS = 16
# The report's quantization scale (steps per unit) and zero point. The large offset would break a fit that does not
# centre the data first.
GRID_STEPS, GRID_ZERO = 64, 1_000_000


def whitened_vectors(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    components: int = COMPONENTS,
    model: str | None = None,
) -> DataFrame:
    """Whiten the embeddings with a saved model, or fit and save a new one if none is given."""
    out = Output(spark, output)
    embeddings = read_whole_table(spark, source, EMBEDDINGS)
    if model:
        fitted = load_whitening(spark, model)
    else:
        fitted = fit_whitening(distinct_vectors(embeddings), n_components=components)
    save_whitening(spark, out.path("whitening.json"), fitted)
    spectrum = zip(
        range(1, len(fitted.variances) + 1),
        fitted.variances,
        fitted.explained,
        strict=True,
    )
    out.write(
        "spectrum",
        literal_table(
            spark, spectrum, "component int, variance double, explained double"
        ),
    )
    return out.write(
        "whitened_vectors", with_whitened(embeddings, fitted).drop("embedding")
    )


def whitening_report(
    spark: SparkSession, source: str, components: int = COMPONENTS
) -> DataFrame:
    """Quantize and whiten the embeddings, returning one row per vector and component.

    Quantizing to integers allows the fit to be checked exactly. The model is fitted on the ``n`` distinct quantized
    vectors. ``deviation`` is ``n^2`` times a vector's squared distance from their mean, or null on 64-bit overflow.
    Invalid vectors, vectors with a quantized value outside the 64-bit range, and zero-variance components are omitted.
    """

    def quantize(value: Column) -> Column:
        return F.when(
            F.abs(value * GRID_STEPS) < 2.0**63 - 2 * GRID_ZERO,
            F.floor(value * GRID_STEPS) + GRID_ZERO,
        )

    quantized = read_table(spark, source, EMBEDDINGS).withColumn(
        "embedding", F.transform("embedding", quantize)
    )
    unique_vectors = distinct_vectors(quantized)
    model = fit_whitening(unique_vectors, n_components=components)
    whitened = with_whitened(quantized, model).withColumn(
        "deviation", _exact_deviation(unique_vectors, model)
    )
    return whitened.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(array_literal(model.explained, "double"), "place").alias("explained"),
        F.lit(identity_error(unique_vectors, model)).alias("identity_error"),
    )


def _exact_deviation(vectors: DataFrame, model: WhiteningModel) -> Column:
    """Sum ``(n x - S)^2`` over all dimensions, splitting each dimension's total ``S`` as ``n * quotient + remainder``."""
    entries = vectors.filter(F.size("embedding") == model.width).select(
        F.posexplode("embedding")
    )
    sums = sorted(
        entries.groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38,0)"))).collect()
    )
    mean_parts = array_literal(
        (divmod(int(total), model.n) for _, total in sums), "array<bigint>"
    )

    def scaled_difference(value: Column, mean: Column) -> Column:
        return F.try_subtract(
            F.try_multiply(F.try_subtract(value, mean[0]), F.lit(model.n)), mean[1]
        )

    differences = F.zip_with("embedding", mean_parts, scaled_difference)
    return F.aggregate(
        differences,
        F.lit(0).cast("bigint"),
        lambda acc, d: F.try_add(acc, F.try_multiply(d, d)),
    )


def search_index(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the documents' inverted index for later searches and return its shard, document and posting counts."""
    index = Output(spark, output).write(
        "lexical_index", build_lexical_index(read_table(spark, source, TEXTS))
    )
    is_directory = F.col("term") == DIRECTORY_TERM
    return index.agg(
        F.count_if(is_directory).alias("n_shards"),
        F.sum(F.when(is_directory, F.col("n_docs"))).alias("n_documents"),
        F.sum(F.when(~is_directory, F.col("n_docs"))).alias("n_postings"),
    )


def ranked_documents(
    spark: SparkSession,
    source: str,
    ranking: RankingConfig = DEFAULT_RANKING_CONFIG,
    index: str | None = None,
) -> DataFrame:
    """Rank all documents for each benchmark item by BM25, to find term overlap even where the phrasing differs."""
    index_df = (
        spark.read.parquet(index)
        if index
        else store(build_lexical_index(read_table(spark, source, TEXTS)))
    )
    queries = read_whole_table(spark, source, QUERIES).select(
        F.col("item_id").alias("query_id"), "text"
    )
    return search(index_df, queries, ranking).withColumnRenamed("query_id", "item_id")


def language_model_fit(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    training: LanguageTrainingConfig = DEFAULT_LANGUAGE_TRAINING_CONFIG,
) -> DataFrame:
    """Train and save the language ID model, and count held-out documents by actual and predicted language."""
    out = Output(spark, output)
    docs = read_table(spark, source, LANGUAGES)
    model = _language_model(docs, training)
    save_language_model(spark, out.path("language_model.npz"), model)
    predictions = with_language(
        docs.filter(_is_held_out() & F.col("lang").isNotNull()), model
    )
    counts = predictions.groupBy("lang", F.col("language.lang").alias("lang_pred")).agg(
        F.count("*").alias("n_documents")
    )
    return out.write("held_out_counts", counts)


def document_languages(
    spark: SparkSession, source: str, model: str | None = None
) -> DataFrame:
    """Predict each document's primary language, count its language switches and flag held-out documents."""
    fitted = (
        load_language_model(spark, model)
        if model
        else _language_model(read_table(spark, source, LANGUAGES))
    )
    return with_language(read_table(spark, source, TEXTS), fitted).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        "language.score",
        F.greatest(F.size("language.spans") - 1, F.lit(0)).alias("n_switches"),
    )


def _is_held_out() -> Column:
    """Return whether a document is in the test split, a deterministic third of the corpus."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def _language_model(
    docs: DataFrame, training: LanguageTrainingConfig = DEFAULT_LANGUAGE_TRAINING_CONFIG
) -> LanguageModel:
    return train_language_model(docs.filter(~_is_held_out()), training)
