"""A tokenizer's vocabulary file: its version, and counting tokens with it inside a task."""

import hashlib
import json
import os
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from importlib import metadata
from itertools import batched, chain
from pathlib import Path

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# The library that reads each kind of file.
_LIBRARY_BY_EXTENSION = {".json": "tokenizers", ".model": "sentencepiece"}
# Text is cut only before a space that follows something other than white space.
_CHUNK_PATTERN = re.compile(r"(?=.)\s*+\S*+(?:[^\S ]\s*+\S*+)*+", re.DOTALL)
_MAX_CACHED_CHUNKS = 400_000
_MAX_CACHED_CHUNK_CHARS = 64
_CHUNK_BATCH_SIZE = 4096

TokenCounter = Callable[[Sequence[str]], list[int]]


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a vocabulary file and the name of the library that reads it."""

    library: str
    contents: bytes

    @classmethod
    def read(cls, path: str | None = None) -> "TokenizerFile":
        """Read a ``.json`` or ``.model`` file; by default ``DEFAULT_FILE`` in the folder ``$TOKENIZER_DIR``."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise FileNotFoundError(
                "Name a tokenizer file, or set TOKENIZER_DIR to the folder of the default one."
            )
        location = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        )
        if location.suffix not in _LIBRARY_BY_EXTENSION:
            raise ValueError(
                f"{location} is no tokenizer file; those end in one of {sorted(_LIBRARY_BY_EXTENSION)}."
            )
        return cls(_LIBRARY_BY_EXTENSION[location.suffix], location.read_bytes())

    @property
    def version(self) -> str:
        """A digest that changes with the file and with the release of its library."""
        return hashlib.sha256(
            f"{self.library} {metadata.version(self.library)}\n".encode()
            + self.contents
        ).hexdigest()

    def counter(self) -> TokenCounter:
        """A function that counts the tokens of whole texts, with nothing added, padded or cut off."""
        return (
            _make_sentencepiece_counter(self.contents)
            if self.library == "sentencepiece"
            else _make_huggingface_counter(self.contents)
        )


def _make_sentencepiece_counter(contents: bytes) -> TokenCounter:
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=contents)
    return lambda texts: [len(processor.encode(text)) for text in texts]


def _make_huggingface_counter(contents: bytes) -> TokenCounter:
    # A task owns one core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(contents)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def count(texts: Sequence[str]) -> list[int]:
        return list(
            map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        )

    return (
        _make_chunked_counter(count)
        if _splits_before_spaces(json.loads(contents))
        else count
    )


def _splits_before_spaces(definition: dict) -> bool:
    """Whether no token can reach across the start of a run of spaces, as with plain byte-level BPE."""
    splitter = definition.get("pre_tokenizer") or {}
    return (
        not definition.get("normalizer")
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter.get("add_prefix_space", True)
        and not any(
            token.get("rstrip") or " " in token["content"]
            for token in definition.get("added_tokens", ())
        )
    )


def _make_chunked_counter(count: TokenCounter) -> TokenCounter:
    """Count word by word, encoding each different word once. A very long text then needs no very long encoding."""
    known: dict[str, int] = {}

    def count_by_chunks(texts: Sequence[str]) -> list[int]:
        if len(known) > _MAX_CACHED_CHUNKS:
            known.clear()
        chunked = [_CHUNK_PATTERN.findall(text) for text in texts]
        new = set(chain.from_iterable(chunked)).difference(known)
        for chunks in batched(new, _CHUNK_BATCH_SIZE):
            known.update(zip(chunks, count(chunks), strict=True))
        counts = [sum(map(known.get, chunks)) for chunks in chunked]
        for chunk in new:
            if len(chunk) > _MAX_CACHED_CHUNK_CHARS:
                del known[chunk]
        return counts

    return count_by_chunks
