"""Synthetic corpus data for tests."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworth.functions.literals import literal_table
from tillworth.llm.tables import BENCHMARK, DOCUMENTS, EMBEDDINGS, LABELS, PAGES

TABLES = {
    table.name: table for table in (DOCUMENTS, PAGES, BENCHMARK, LABELS, EMBEDDINGS)
}

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n",
    "?!",
    "x",
    "\x00",
    "\U0001f375 ÉÉ cafe\u0301\u00a0\u2028",
    "a" * 3000,
)
# Names of the operators' intermediate and output columns.
CLASHING_NAMES = (
    "row key digest size n_rows _salt _salts spans names posting scan score host template draw shard edited node "
    "holder _word _bits stratum item family weight label term query rank next "
    "overlap repeated_spans use_no toxicity secrets whitened language"
).split()


def random_text(rng: random.Random, n_words: int) -> str:
    """Generate random text that is unlikely to contain a repeated word 5-gram."""
    return " ".join(
        "".join(rng.choices("bdgklmnéo", k=rng.randint(2, 4))) for _ in range(n_words)
    )


def document_rows(
    texts: Iterable[str | None], source: str | None = "web"
) -> list[tuple]:
    """Build one document row per text, with sequential IDs starting at 0."""
    return [
        (doc_id, text, "en", source, len(text or ""))
        for doc_id, text in enumerate(texts)
    ]


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a multi-partition documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return literal_table(spark, document_rows(texts), DOCUMENTS.schema).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each name in ``CLASHING_NAMES``, with the name as its value."""
    return df.withColumns({name: F.lit(name) for name in CLASHING_NAMES})


def preserves_clashing_columns(rows: Sequence, but: str | None = None) -> bool:
    """Return whether the ``with_clashing_columns`` values are unchanged, except ``but``, which must be overwritten."""
    return all(
        (row[name] == name) != (name == but) for row in rows for name in CLASHING_NAMES
    )


def write_corpus(
    spark: SparkSession, data_dir: Path, **table_rows: Sequence[tuple]
) -> str:
    """Write all corpus tables to ``data_dir`` as Parquet. Tables omitted from ``table_rows`` are written empty."""
    for name, table in TABLES.items():
        literal_table(spark, table_rows.get(name, ()), table.schema).write.parquet(
            str(data_dir / f"{name}.parquet")
        )
    return str(data_dir)
