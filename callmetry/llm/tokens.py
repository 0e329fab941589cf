"""Encode text as token ids using a published byte-level BPE vocabulary."""

import base64
import os
import string
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from callmetry.llm.batches import array_from_offsets
from callmetry.llm.texts import TextBuffer, byte_class

# Pre-tokenization regex that byte-level BPE applies before merging bytes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

DEFAULT_VOCABULARY_FILE = "byte_bpe_50k.tiktoken"

_LETTERS = byte_class(string.ascii_letters.encode())
_PUNCTUATION = byte_class(string.punctuation.encode())
# UTF-8 lead bytes of all control and whitespace characters.
_WHITESPACE_LEAD_BYTES = byte_class([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])

_WORD_CACHE_SIZE = 2**18

# Longer runs are encoded in chunks, because a million spaces overflow the regex engine's stack.
_MAX_RUN_LENGTH = 2**16


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a BPE ranks file, with one base64-encoded token and its id per line."""

    ranks: bytes

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a ranks file, defaulting to :data:`DEFAULT_VOCABULARY_FILE` in ``TOKENIZER_DIR``.

        The contents are serialized with the tasks, so executors do not need the file.
        """
        if not (path or "TOKENIZER_DIR" in os.environ):
            raise ValueError(
                f"give a path, or set TOKENIZER_DIR to the folder of {DEFAULT_VOCABULARY_FILE}"
            )
        return cls(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY_FILE)
            ).read_bytes()
        )

    def id_type(self) -> np.dtype:
        """Return the dtype for token ids: ``uint16`` if they all fit, otherwise ``uint32``."""
        max_id = max(map(int, self.ranks.split()[1::2]))
        return np.dtype(np.uint16 if max_id < 2**16 else np.uint32)

    def encoding(self) -> tiktoken.Encoding:
        """Build the tiktoken encoding, with no special tokens."""
        lines = map(bytes.split, self.ranks.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        return tiktoken.Encoding(
            "bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def encoder(self) -> Callable[[pa.Array], pa.BinaryArray]:
        """Return a function that encodes texts as packed token ids, using an LRU word cache."""
        encoding = self.encoding()
        type_code = self.id_type().char

        @lru_cache(_WORD_CACHE_SIZE)
        def encode_word(word: str) -> bytes:
            ids = array(type_code)
            for start in range(0, len(word), _MAX_RUN_LENGTH):
                ids.fromlist(
                    encoding.encode_ordinary(word[start : start + _MAX_RUN_LENGTH])
                )
            return ids.tobytes()

        def encode(texts: pa.Array) -> pa.BinaryArray:
            words = _pretokenize(TextBuffer(texts))
            distinct = words.values.dictionary_encode()
            ids = pa.array(
                list(map(encode_word, distinct.dictionary.to_numpy(False))), pa.binary()
            )
            ids_by_text = pa.ListArray.from_arrays(
                words.offsets, ids.take(distinct.indices)
            )
            return pc.binary_join(ids_by_text, b"")

        return encode


def _pretokenize(texts: TextBuffer) -> pa.ListArray:
    """Split texts into pieces that can be encoded independently.

    Splits occur only where :data:`SPLIT_PATTERN` always splits: before a word's leading space,
    and between a letter and a following punctuation mark.
    """
    split_mask = (texts.data == ord(" ")) & ~np.roll(
        texts.among(_WHITESPACE_LEAD_BYTES), -1
    )
    split_mask |= texts.among(_PUNCTUATION) & np.roll(texts.among(_LETTERS), 1)
    split_mask[texts.offsets[:-1]] = True
    added_newlines = texts.offsets[1:] - 1
    data = np.delete(texts.data, added_newlines)
    word_starts = np.flatnonzero(np.delete(split_mask, added_newlines))
    words = array_from_offsets(data, np.append(word_starts, len(data)), pa.string())
    list_offsets = np.searchsorted(
        word_starts, texts.offsets - np.arange(len(texts.offsets))
    )
    return pa.ListArray.from_arrays(list_offsets.astype(np.int32), words)
