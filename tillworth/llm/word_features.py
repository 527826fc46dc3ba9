"""Word-level features for the language model: affixes, character n-grams and lexicon entries.

A word is a lowercased sequence of letters in any script, including their combining marks. Features are computed
once per distinct word in a shard.
"""

import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillworth.llm.words import mix_bits

MAX_NGRAM_SIZE = 4
NO_FEATURE = 0

# Word boundary markers. These code points are not letters, so an n-gram containing one is a prefix or a suffix.
_WORD_START, _WORD_END = 1, 2
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class LetterWords(NamedTuple):
    """A shard's words in order, encoded as vocabulary ``ids``. The words of text ``t`` start at ``bounds[t]``.

    ``edges`` holds each word's start and end offsets in its text, in code points. ``letters`` concatenates the
    vocabulary, with each word wrapped in boundary markers; word ``w`` has offset ``starts[w]`` and length ``widths[w]``.
    """

    ids: np.ndarray
    bounds: np.ndarray
    edges: np.ndarray
    letters: np.ndarray
    starts: np.ndarray
    widths: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def hashes(self) -> np.ndarray:
        """Return a hash of each word in the vocabulary."""
        positions = np.arange(len(self.letters)) - np.repeat(self.starts, self.widths)
        return np.add.reduceat(
            mix_bits(positions.astype(np.uint64) * _HASH_MULTIPLIER + self.letters),
            self.starts,
        ).view(np.int64)

    def feature_slots(self, hash_bits: int) -> np.ndarray:
        """Return the hash bucket of each n-gram or affix, indexed by length and start position in ``letters``.

        N-grams and affixes have up to ``MAX_NGRAM_SIZE`` letters. Positions without one get ``NO_FEATURE``.
        """
        n_remaining = np.repeat(self.starts + self.widths, self.widths) - np.arange(
            len(self.letters)
        )
        padded = np.pad(self.letters, (0, MAX_NGRAM_SIZE))
        rolling_hash = np.zeros(len(self.letters), np.uint64)
        buckets = np.empty((MAX_NGRAM_SIZE + 1, len(self.letters)), np.int32)
        for shift, bucket_row in enumerate(buckets):
            rolling_hash = (
                rolling_hash + padded[shift : shift + len(self.letters)]
            ) * _HASH_MULTIPLIER
            bucket_row[:] = np.where(
                n_remaining > shift,
                np.maximum(rolling_hash >> (64 - hash_bits), 1),
                NO_FEATURE,
            )
        buckets[-1, (self.letters != _WORD_START) & (n_remaining != len(buckets))] = (
            NO_FEATURE
        )
        return buckets


class Lexicon(NamedTuple):
    """Document frequencies (``counts``) per word and label, sorted by word hash."""

    hashes: np.ndarray
    labels: np.ndarray
    counts: np.ndarray

    def look_up(self, words: LetterWords, n_labels: int) -> np.ndarray:
        """Return a document frequency matrix with one row per vocabulary word and one column per label."""
        hashes = words.hashes()
        doc_counts = np.zeros((len(words.starts), n_labels), np.float32)
        word_ids = np.argsort(hashes)
        positions = np.searchsorted(self.hashes, hashes[word_ids])
        while len(word_ids) and len(self.hashes):
            is_match = (positions < len(self.hashes)) & (
                self.hashes.take(positions, mode="clip") == hashes[word_ids]
            )
            word_ids = word_ids[is_match]
            positions = positions[is_match]
            doc_counts[word_ids, self.labels[positions]] = self.counts[positions]
            positions += 1
        return doc_counts


def split_letter_words(texts: Sequence[str]) -> LetterWords:
    """Tokenize texts into words. Digits, punctuation, symbols and marks without a base letter act as delimiters."""
    code_points = np.frombuffer(
        "\0".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
    )
    normalised = _fold(code_points)
    in_word = normalised != 0
    spans = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2)
    byte_offsets = 4 * np.concatenate([[0], np.cumsum(spans[:, 1] - spans[:, 0])])
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(normalised[in_word])]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(spans), buffers
    ).dictionary_encode()
    _, byte_offsets, vocab_data = encoded.dictionary.buffers()
    char_offsets = (
        np.frombuffer(byte_offsets, np.int64, len(encoded.dictionary) + 1) // 4
    )
    widths = np.diff(char_offsets) + 2
    starts = char_offsets[:-1] + 2 * np.arange(len(char_offsets) - 1)
    letters = np.zeros(widths.sum(), np.uint32)
    letters[starts], letters[starts + widths - 1] = _WORD_START, _WORD_END
    letters[letters == 0] = np.frombuffer(vocab_data, np.uint32, char_offsets[-1])
    text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    bounds = np.searchsorted(spans[:, 0], text_starts)
    spans -= np.repeat(text_starts[:-1], np.diff(bounds))[:, None]
    return LetterWords(
        encoded.indices.to_numpy(), bounds, spans, letters, starts, widths
    )


def _fold(code_points: np.ndarray) -> np.ndarray:
    """Lowercase letters, keep their combining marks, and map all other code points to 0."""
    is_present = np.bincount(code_points) > 0
    case_map = np.zeros(len(is_present), np.uint32)
    is_mark = np.zeros(len(is_present), bool)
    for code_point in np.flatnonzero(is_present).tolist():
        category = unicodedata.category(chr(code_point))[0]
        case_map[code_point], is_mark[code_point] = (
            ord(chr(code_point).lower()[0]) * (category in "LM"),
            category == "M",
        )
    normalised = case_map.take(code_points)
    if is_mark.any():
        base_indices = np.maximum.accumulate(
            np.where(is_mark[code_points], 0, np.arange(len(code_points)))
        )
        normalised[normalised[base_indices] == 0] = 0
    return normalised
