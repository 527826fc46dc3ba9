"""A document-partitioned inverted index, represented as a plain table.

Each task indexes its input one shard at a time, so no text is shuffled. A row is the postings list for one ``term``
in one ``shard``: its document frequency (``n_docs``), ascending shard-local document indices (``places``) and term
frequencies (``counts``). The row with the empty term is the shard's document directory. Its ``counts`` are document
lengths, and it is the only row with ``doc_ids``. The union of two indexes is the index of the combined corpus, so
new documents can simply be appended.
"""

import uuid
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworth.llm.frames import text_bytes
from tillworth.llm.shards import map_rows, iter_text_shards
from tillworth.llm.words import split_words

INDEX_SHARD_BYTES = 8 << 20
DIRECTORY_TERM = ""

_SCHEMA = "shard bigint, term binary, n_docs int, places array<int>, counts array<int>, doc_ids array<bigint>"


def build_lexical_index(
    docs: DataFrame, shard_bytes: int = INDEX_SHARD_BYTES
) -> DataFrame:
    """Build an inverted index from each row's full ``text`` and ``doc_id``. Materialize the result before searching it.

    Text is tokenized by ``tillworth.llm.words``. Rows with no terms, including null and empty texts, are excluded from
    the index and its statistics. Duplicate rows are indexed separately, ``doc_id`` may be null, other columns are
    ignored, and empty input produces an empty index. ``shard_bytes`` does not affect ranking.
    """
    build_id = uuid.uuid4().hex

    def index_partition(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
        for shard_number, (texts, doc_ids, partition_ids) in enumerate(
            iter_text_shards(rows, shard_bytes)
        ):
            yield from _build_shard_index(
                xxhash.xxh3_64_intdigest(
                    f"{build_id} {partition_ids[0]} {shard_number}".encode()
                )
                >> 1,
                texts,
                doc_ids,
            )

    texts_df = docs.select(
        text_bytes(), F.col("doc_id").cast("bigint"), F.spark_partition_id()
    )
    return map_rows(texts_df, index_partition, _SCHEMA).withColumn(
        "term", F.col("term").cast("string")
    )


def _build_shard_index(
    shard_id: int, texts: Sequence[bytes], doc_ids: Sequence[int | None]
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's directory row and postings, with documents ordered by ``doc_id``, nulls last."""

    def build_batch(
        terms: pa.Array,
        starts: Sequence[int],
        doc_indices: np.ndarray,
        counts: np.ndarray,
        ids: pa.Array,
    ):
        offsets = np.array(starts, np.int32)
        list_arrays = (
            pa.ListArray.from_arrays(offsets, values.astype(np.int32))
            for values in (doc_indices, counts)
        )
        columns = [
            np.full(len(terms), shard_id),
            terms.cast(pa.binary()),
            np.diff(offsets),
            *list_arrays,
            ids,
        ]
        return pa.record_batch(
            columns, ["shard", "term", "n_docs", "places", "counts", "doc_ids"]
        )

    order = sorted(
        range(len(texts)), key=lambda i: (doc_ids[i] is None, doc_ids[i] or 0)
    )
    words = split_words([texts[i] for i in order])
    nonempty_indices = np.flatnonzero(words.counts)
    if not len(nonempty_indices):
        return
    n_docs = len(nonempty_indices)
    doc_lengths = words.counts[nonempty_indices]
    ids_type = pa.list_(pa.int64())
    ids = pa.array([[doc_ids[order[i]] for i in nonempty_indices]], ids_type)
    yield build_batch(
        pa.array([DIRECTORY_TERM]), [0, n_docs], np.arange(n_docs), doc_lengths, ids
    )

    term_doc_keys = np.sort(
        words.ids.astype(np.int64) * n_docs + np.repeat(np.arange(n_docs), doc_lengths)
    )
    key_starts = np.flatnonzero(np.diff(term_doc_keys, prepend=-1))
    term_ids, doc_indices = np.divmod(term_doc_keys[key_starts], n_docs)
    term_starts = np.flatnonzero(np.diff(term_ids, prepend=-1, append=-1))
    term_freqs = np.diff(key_starts, append=len(term_doc_keys))
    yield build_batch(
        words.vocabulary,
        term_starts,
        doc_indices,
        term_freqs,
        pa.nulls(len(words.vocabulary), ids_type),
    )
