"""Build a training mix from raw documents: ``spark-submit corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER``.

The input directory contains the ``documents``, ``labels`` and ``benchmark`` tables. Each stage consumes the previous
stage's output and preserves all columns. Its result is written to Parquet before the next stage starts.
All stages process texts without truncation and accept empty input. Columns outside the declared schema
pass through unchanged, except for ``use_no``, which the last stage overwrites.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillworth.llm.decontamination import remove_benchmark_passages
from tillworth.llm.jobs import toxicity_model
from tillworth.llm.mixing import mix_documents
from tillworth.llm.near_duplicates import drop_near_duplicates
from tillworth.llm.secret_scan import redact_secrets
from tillworth.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from tillworth.llm.toxicity import drop_toxic
from tillworth.session import build_session
from tillworth.sources.output import Output
from tillworth.sources.scratch import scratch_scope
from tillworth.sources.tables import fingerprint_files, read_table, read_whole_table


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5, using a model trained on the labels in ``sf_dir``.

    Null and empty texts carry no signal and are retained. Duplicate rows are either all retained or all dropped.
    """
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates.

    Null and empty texts count as duplicates of each other. Identical rows collapse to one, and null IDs sort last.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that match the benchmark in ``sf_dir``, dropping documents with no remaining content.

    Null and empty texts are unchanged, and duplicate rows get the same edits. ``n_chars`` is updated for edited texts.
    """
    return remove_benchmark_passages(docs, read_table(spark, sf_dir, BENCHMARK))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every credential with a placeholder.

    Retains all rows, including duplicates. Null and empty texts are unchanged. ``n_chars`` is updated for edited texts.
    """
    return redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight; ``use_no`` numbers a document's output rows.

    Null and blank texts have no tokens to sample and are dropped. A null source is treated as its own source, and
    duplicate rows are treated as separate documents.
    """
    return mix_documents(docs)


STAGES = [
    ("toxicity", reject_toxic),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secrets", redact),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to ``output`` (default: scratch space).

    Rerunning with the same output resumes after the last completed stage. Resuming fails if any input
    file has changed since the previous run.
    """
    writer = Output(spark, output, resume=True)
    docs = read_whole_table(spark, sf_dir, DOCUMENTS)
    lineage = tuple(
        fingerprint_files(spark, sf_dir, table)
        for table in (DOCUMENTS, LABELS, BENCHMARK)
    )
    for name, stage in STAGES:
        lineage += (name,)
        with scratch_scope():
            docs = writer.write_once(name, lineage, partial(stage, spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("input")
    parser.add_argument("output")
    arguments = parser.parse_args()
    run(build_session("corpus_pipeline"), arguments.input, arguments.output)
