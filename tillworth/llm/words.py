"""Vectorized word tokenization and hashing for a shard of texts.

A word is a sequence of ASCII letters, digits and non-ASCII characters. Only ASCII letters are lowercased.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

_WORD_BYTE_VALUES = {
    *(string.ascii_letters + string.digits).encode(),
    *range(0x80, 0x100),
}
_NORMALISATION_TABLE = bytes(
    byte if byte in _WORD_BYTE_VALUES else 0 for byte in range(0x100)
).lower()


class TokenizedShard(NamedTuple):
    """A shard's words in order, dictionary-encoded. The words of text ``t`` are ``ids[bounds[t]:bounds[t + 1]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray
    edges: np.ndarray
    text_starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    def spellings(self) -> Sequence[bytes]:
        """Return the vocabulary as Python bytes objects."""
        return self.vocabulary.to_numpy(zero_copy_only=False)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def byte_span(self, text_index: int, start: int, end: int) -> tuple[int, int]:
        """Return the start and end byte offsets of words ``[start, end)`` within a text."""
        first_word = self.bounds[text_index]
        offset = self.text_starts[text_index]
        return int(self.edges[first_word + start, 0] - offset), int(
            self.edges[first_word + end - 1, 1] - offset
        )


def split_words(texts: Sequence[bytes]) -> TokenizedShard:
    """Tokenize UTF-8 texts into words, encoded as ids in a per-shard vocabulary."""
    normalised = b"\0".join([b"", *texts, b""]).translate(_NORMALISATION_TABLE)
    in_word = np.frombuffer(normalised, np.uint8) != 0
    spans = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2)
    offsets = np.concatenate([[0], np.cumsum(spans[:, 1] - spans[:, 0])])
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(normalised.translate(None, b"\0")),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(spans), buffers
    ).dictionary_encode()
    text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    bounds = np.searchsorted(spans[:, 0], text_starts)
    return TokenizedShard(
        encoded.dictionary, encoded.indices.to_numpy(), bounds, spans, text_starts
    )


def hash_values(values: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each value, stable across processes."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit integers with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def shingle_hashes(texts: Sequence[bytes], shingle_size: int) -> list[np.ndarray]:
    """Hash the word shingles of each text. A text with 1 to ``shingle_size`` words yields a single shingle."""
    words = split_words(texts)
    padded = np.zeros(len(words.ids) + shingle_size * (len(texts) + 1), np.uint64)
    padded[np.arange(len(words.ids)) + shingle_size * words.owners()] = hash_values(
        words.spellings()
    )[words.ids]
    hashes = padded[:-shingle_size]
    for shift in range(1, shingle_size):
        hashes = hashes * 0x9E3779B97F4A7C15 + padded[shift : shift - shingle_size]
    starts = words.bounds[:-1] + shingle_size * np.arange(len(texts))
    shingle_counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    return [
        hashes[start : start + count]
        for start, count in zip(starts.tolist(), shingle_counts.tolist(), strict=True)
    ]
