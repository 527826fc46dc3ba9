"""Schemas of the corpus input tables."""

from tillworth.schemas import InputTable

TEXTS = InputTable("documents", {"doc_id": "bigint", "text": "string"})
LANGUAGES = InputTable("documents", {**TEXTS.types, "lang": "string"})
DOCUMENTS = InputTable(
    "documents", {**LANGUAGES.types, "source": "string", "n_chars": "bigint"}
)
PAGES = InputTable("pages", {"page_id": "bigint", "url": "string", "html": "string"})
BENCHMARK = InputTable("benchmark", {"item_id": "string", "text": "string"})
LABELS = InputTable("labels", {"doc_id": "bigint", "toxic": "int"})
EMBEDDINGS = InputTable(
    "embeddings", {"vec_id": "bigint", "embedding": "array<double>"}
)
# The benchmark table used as a query set. The ID column is omitted so that it keeps its original type.
QUERIES = InputTable("benchmark", {"text": "string"})
