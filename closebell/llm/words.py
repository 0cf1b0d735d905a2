"""Splitting a chunk of texts into dictionary-encoded words, without a Python object per word."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from closebell.llm.arrays import lengths_to_offsets, find_true_runs
from closebell.llm.batches import byte_lengths, texts_to_bytes

WHITESPACE_BYTES = string.whitespace.encode()
NON_ALPHANUMERIC_ASCII = bytes(byte for byte in range(128) if not chr(byte).isalnum())


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a chunk of texts, in order, with ASCII letters lower-cased.

    Word ``i`` is ``vocabulary[codes[i]]``, and text ``t`` has ``counts[t]`` words. ``starts``,
    ``ends`` and ``text_starts`` are offsets into ``data``, the concatenated bytes of all texts.
    """

    codes: np.ndarray
    vocabulary: pa.Array
    counts: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes) -> "Words":
        """Split on any of the ASCII ``separators``, which must include the space character."""
        translation_table = bytes.maketrans(separators, b" " * len(separators))
        joined = b" ".join(texts_to_bytes(texts)).lower().translate(translation_table)
        data = np.frombuffer(joined, np.uint8)
        starts, ends = find_true_runs(data != ord(" "))
        words = strings_from_offsets(
            joined.translate(None, b" "), lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        text_starts = lengths_to_offsets(byte_lengths(texts) + 1)
        counts = np.diff(np.searchsorted(starts, text_starts))
        codes = words.indices.to_numpy()
        return cls(codes, words.dictionary, counts, data, starts, ends, text_starts)

    def code_points(self, byte_offsets: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets within their texts."""
        continuations = np.flatnonzero(self.data >> 6 == 0b10)
        bounds = np.stack([self.text_starts[text_ids], byte_offsets])
        return np.diff(bounds - np.searchsorted(continuations, bounds), axis=0)[0]


def strings_from_offsets(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy array of the UTF-8 strings between consecutive 64-bit ``offsets``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)
