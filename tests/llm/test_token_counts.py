"""Test token counts against the tokenizer libraries, and check that cached counts are reused."""

import os
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.compare import assert_rows, query_duckdb
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    with_clashing_columns,
)
from tillworth.functions.literals import literal_table
from tillworth.llm import jobs
from tillworth.llm.frames import content_digest
from tillworth.llm.token_counts import TokenCountCache, count_tokens, unify_line_ends
from tillworth.llm.tokenizer_files import DEFAULT_TOKENIZER_FILE, TokenizerFile

FRAGMENTS = (
    " ",
    " ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    "\u00a0",
    "\u200b",
    "'s",
    "'",
    "ab",
    "é",
    "7",
    ".",
    "<|endoftext|>",
)


def _tokenizer_path(filename):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def _reference_token_counter(filename):
    if filename.endswith(".model"):
        processor = SentencePieceProcessor(model_file=_tokenizer_path(filename))
        return lambda text: len(processor.encode(text or ""))
    tokenizer = Tokenizer.from_file(_tokenizer_path(filename))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def counters():
    return TokenizerFile.read().counter(), _reference_token_counter(
        DEFAULT_TOKENIZER_FILE
    )


@settings(deadline=None, max_examples=1000)
@given(text=st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text())
def test_chunked_token_count_matches_full_text_encoding(counters, text):
    chunked_counter, reference_counter = counters
    assert chunked_counter([text, text]) == [reference_counter(text)] * 2


def test_shared_cache_isolates_counts_by_tokenizer(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "a <|endoftext|> b",
        random_text(random.Random(13), 50_000),
    ]
    rows = [
        *enumerate(texts),
        (None, "no id"),
        (None, "x"),
        (0, "an id twice"),
        *[(77, "a row repeated")] * 600,
    ]
    docs = with_clashing_columns(
        literal_table(spark, rows, "doc_id bigint, text string")
    )
    for filename in (
        DEFAULT_TOKENIZER_FILE,
        "word_bpe_49k.json",
        "piece_bpe_32k.model",
    ):
        reference_counter, tokenizer = _reference_token_counter(
            filename
        ), TokenizerFile.read(_tokenizer_path(filename))
        expected = Counter(
            (doc_id, len((text or "").encode()), reference_counter(text))
            for doc_id, text in rows
        )
        assert (
            Counter(count_tokens(docs, tokenizer, str(tmp_path)).collect()) == expected
        )
        assert TokenCountCache(spark, str(tmp_path), tokenizer).read().count() == len(
            {text or "" for _, text in rows}
        )


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, tmp_path):
    tokenizer = TokenizerFile.read()
    cache = TokenCountCache(spark, str(tmp_path), tokenizer)
    # Seed the cache with a fake count, which can only appear in the output through a cache hit.
    seed_df = (
        make_documents(spark, ["a\nb"] * 2)
        .select(content_digest().alias("digest"))
        .selectExpr("*", "99L AS n_tokens")
    )
    cache.append(seed_df)
    docs = make_documents(spark, ["a\r\nb", "new", "\ufeffnew"])
    for _ in range(2):
        assert_rows(
            count_tokens(docs, tokenizer, str(tmp_path), unify_line_ends),
            [(0, 3, 99), (1, 3, 1), (2, 3, 1)],
        )
        assert cache.read().count() == 3


def test_report_matches_tokenizer_library(spark, small_corpus, counters):
    rows = query_duckdb(
        small_corpus, "SELECT doc_id, strlen(text), text FROM documents"
    ).fetchall()
    expected = [(doc_id, n_bytes, counters[1](text)) for doc_id, n_bytes, text in rows]
    assert_rows(
        jobs.token_counts(spark, small_corpus),
        [(*row, row[-1] > 512) for row in expected],
    )
