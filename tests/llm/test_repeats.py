"""Test suffix arrays against a naive sort, and repeated substring detection against brute-force window counts."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows, query_duckdb
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    document_rows,
    make_documents,
    preserves_clashing_columns,
    random_text,
    with_clashing_columns,
    write_corpus,
)
from tillworth.functions.literals import literal_table
from tillworth.llm import jobs
from tillworth.llm.repeats import split_into_pieces, remove_repeats, with_repeated_spans
from tillworth.llm.suffix_array import compute_permuted_lcp, build_suffix_array


def _reference_repeated_spans(texts, window_size):
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        text[pos : pos + window_size]
        for text in encoded
        for pos in range(len(text) - window_size + 1)
    )
    for text in encoded:
        spans = []
        for pos in range(len(text) - window_size + 1):
            if counts[text[pos : pos + window_size]] > 1:
                spans.append(
                    (
                        spans.pop()[0] if spans and pos <= spans[-1][1] else pos,
                        pos + window_size,
                    )
                )
        yield spans


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from([1, 1, 2, 3, 300]), min_size=1, max_size=60),
    st.integers(1, 5),
)
def test_suffix_array_and_lcp_match_naive_implementation(pattern, num_repeats):
    symbols = [*pattern * num_repeats, 0]
    expected_order = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols)).tolist() == expected_order
    predecessors, plcp = compute_permuted_lcp(
        np.array(symbols, np.uint16), np.array(expected_order)
    )
    assert plcp.tolist() == [
        len(os.path.commonprefix([symbols[i:], symbols[j:]]))
        for i, j in enumerate(predecessors)
    ]


def test_every_window_belongs_to_exactly_one_piece():
    text = (random_text(random.Random(3), 20_000) + "ab" * 3000).encode()
    pieces = [
        (start, length) for _, _, start, length, _ in split_into_pieces(text, 400, 100)
    ]
    assert [
        pos for start, length in pieces for pos in range(start, start + length - 399)
    ] == [*range(len(text) - 399)]


@pytest.mark.parametrize(
    "shard_bytes", [1 << 20, 8000], ids=["roomy shards", "crowded anchors"]
)
def test_repeated_spans_match_brute_force_reference(spark, shard_bytes):
    rng = random.Random(4)
    licence = random_text(rng, 30)
    unique_text = random_text(rng, 40)
    boundary_text = "".join(rng.choices("xyz", k=40))
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{random_text(rng, 15)}{licence}{random_text(rng, 15)}" for _ in range(300)),
        *(
            f"1{boundary_text}2",
            f"3{boundary_text}4",
            f"5{boundary_text[:-1]}6",
            "q" * 40,
            "r" * 41,
            "stu" * 15,
        ),
        *(
            unique_text[:70],
            unique_text[70:],
            unique_text[50:90],
            f"{unique_text[::-1]}|{unique_text[::-1]}",
            random_text(rng, 30_000) + licence,
        ),
    ]
    rows = [
        *enumerate(texts),
        (None, random_text(rng, 20) + boundary_text),
        (8, "an id twice " + licence),
    ]
    rows += [(999, random_text(rng, 20))] * 2
    docs = with_clashing_columns(
        literal_table(spark, rows, "doc_id bigint, text string").repartition(3)
    )
    actual = with_repeated_spans(docs, min_bytes=40, shard_bytes=shard_bytes).collect()
    assert len(actual) == len(rows) and preserves_clashing_columns(
        actual, but="repeated_spans"
    )
    assert [row.repeated_spans for row in actual] == list(
        _reference_repeated_spans([row.text for row in actual], 40)
    )


def test_remove_repeats_does_not_split_multibyte_characters(spark):
    # In UTF-8, the leading characters share their last byte and the trailing characters share their first three.
    docs = make_documents(
        spark,
        ["\u00e9shared\U0001f375", "\u0169shared\U0001f376", "shared", "alone", None],
    )
    expected = [
        (0, "\u00e9\U0001f375", 2),
        (1, "\u0169\U0001f376", 2),
        (2, "", 0),
        (3, "alone", 5),
        (4, None, 0),
    ]
    assert_rows(
        remove_repeats(docs, min_bytes=6).select("doc_id", "text", "n_chars"), expected
    )


def test_report_hashes_deduplicated_text(spark, small_corpus):
    ids, texts = zip(
        *query_duckdb(small_corpus, "SELECT doc_id, text FROM documents").fetchall(),
        strict=True,
    )
    expected = []
    for doc_id, text, spans in zip(
        ids, texts, _reference_repeated_spans(texts, 400), strict=True
    ):
        remaining = bytearray(text.encode())
        n_bytes = len(text.encode())
        for start, end in reversed(spans):
            del remaining[start:end]
        expected.append(
            (
                doc_id,
                n_bytes,
                n_bytes - len(remaining),
                len(spans),
                hashlib.sha256(remaining).hexdigest(),
            )
        )
    assert any(row[2] for row in expected)
    assert_rows(jobs.repeated_passages(spark, small_corpus), expected)


def test_report_measures_repeat_length_in_bytes_not_words(spark, tmp_path):
    rng = random.Random(5)
    many_words = " ".join("".join(rng.choices("abcdef", k=4)) for _ in range(80))
    one_word = "".join(rng.choices("\u00e0\u00e9\u00f6", k=200))
    assert (len(many_words.encode()), len(one_word.encode())) == (399, 400)
    texts = [f"1{many_words}2", f"3{many_words}4", f"5{one_word}6", f"7{one_word}8"]
    deduplicated_rows = [
        (0, 401, 0, 0, texts[0]),
        (1, 401, 0, 0, texts[1]),
        (2, 402, 400, 1, "56"),
        (3, 402, 400, 1, "78"),
    ]
    expected = [
        (*counts, hashlib.sha256(text.encode()).hexdigest())
        for *counts, text in deduplicated_rows
    ]
    assert_rows(
        jobs.repeated_passages(
            spark, write_corpus(spark, tmp_path, documents=document_rows(texts))
        ),
        expected,
    )
