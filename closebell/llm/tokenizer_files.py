"""Token counting with a pretrained tokenizer file."""

import hashlib
import json
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from importlib.metadata import version
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers

from closebell.llm.arrays import distinct, lengths_to_offsets
from closebell.llm.batches import slice_by_size, byte_lengths, texts_to_bytes
from closebell.llm.words import strings_from_offsets

_LIBRARY_BY_EXTENSION = {".json": "tokenizers", ".model": "sentencepiece"}

# An encoding takes about a hundred times the memory of its text.
_ENCODE_BATCH_BYTES = 128 << 10
_WORD_BATCH_BYTES = 8 << 10

TokenCounter = Callable[[pa.Array], np.ndarray]
Encoder = Callable[[list[str]], list]


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer file and the library that loads it. Sent to executors by content, not path."""

    library: str
    content: bytes

    @classmethod
    def read(cls, path: str) -> "TokenizerFile":
        """Read a Hugging Face tokenizers ``.json`` file or a SentencePiece ``.model`` file."""
        if Path(path).suffix not in _LIBRARY_BY_EXTENSION:
            raise ValueError(f"{path} is neither a .json nor a .model tokenizer")
        return cls(_LIBRARY_BY_EXTENSION[Path(path).suffix], Path(path).read_bytes())

    def digest(self) -> str:
        """Return a hash that changes whenever the file content or library version changes."""
        library_version = f"{self.library} {version(self.library)}\n".encode()
        return hashlib.sha256(library_version + self.content).hexdigest()

    def counter(self) -> TokenCounter:
        """Build a per-text token counter without special tokens, truncation or padding."""
        if self.library == "sentencepiece":
            model = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            return _make_token_counter(lambda texts: model.encode(texts, num_threads=1))
        model = tokenizers.Tokenizer.from_buffer(self.content)
        model.no_truncation()
        model.no_padding()
        encode = partial(model.encode_batch_fast, add_special_tokens=False)
        if _is_plain_byte_level(config := json.loads(self.content)):
            return _WordLevelTokenCounter(encode, config)
        return _make_token_counter(encode)


def _make_token_counter(encode: Encoder) -> TokenCounter:
    def count_tokens(texts: pa.Array) -> np.ndarray:
        counts = np.zeros(len(texts), np.int64)
        for batch in slice_by_size(byte_lengths(texts), _ENCODE_BATCH_BYTES):
            decoded = [
                text.decode(errors="replace") for text in texts_to_bytes(texts[batch])
            ]
            counts[batch] = [len(tokens) for tokens in encode(decoded)]
        return counts

    return count_tokens


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether a text can be split into words without changing its tokenization.

    The byte-level pre-tokenizer always splits before a space that follows a visible character, and
    before a period or comma that follows a letter. It never looks across a split point.
    """
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config["added_tokens"]
    return (
        not config.get("normalizer")
        and config["model"].get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and not any(
            set(token["content"]) & set(" .,") or token["rstrip"]
            for token in added_tokens
        )
    )


class _WordLevelTokenCounter:
    """Encodes each distinct word (with its leading space) once per chunk and sums counts by text."""

    def __init__(self, encode: Encoder, config: dict):
        self._encode = encode
        self._one_by_one = _make_token_counter(encode)
        sizes = {
            token_id: len(token) for token, token_id in config["model"]["vocab"].items()
        }
        sizes |= {
            token["id"]: len(token["content"].encode())
            for token in config["added_tokens"]
        }
        self._token_bytes = np.zeros(max(sizes) + 1, np.int64)
        self._token_bytes[list(sizes)] = list(sizes.values())

    def __call__(self, texts: pa.Array) -> np.ndarray:
        joined = b"".join(texts_to_bytes(texts))
        text_offsets = lengths_to_offsets(byte_lengths(texts))
        data = np.frombuffer(joined, np.uint8)
        is_space = data == ord(" ")
        is_visible = (data > ord(" ")) & (data <= ord("~"))
        # No character from U+00C0 to U+07FF is whitespace.
        is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
        is_letter = (data >= ord("a")) & (data <= ord("z"))
        is_punct = (data == ord(".")) | (data == ord(","))
        splits = (
            np.flatnonzero(
                is_visible[:-1] & is_space[1:] | is_letter[:-1] & is_punct[1:]
            )
            + 1
        )
        word_offsets = distinct(np.append(text_offsets, splits))
        words = strings_from_offsets(joined, word_offsets).dictionary_encode()
        codes = words.indices.to_numpy()
        vocabulary = words.dictionary

        can_concat = np.zeros(len(vocabulary), bool)
        counts = np.zeros(len(vocabulary), np.int64)
        can_concat[codes] = (
            is_space[word_offsets[:-1]] & is_visible[word_offsets[1:] - 1]
        )
        counts[~can_concat] = self._one_by_one(vocabulary.filter(~can_concat))
        concat_ids = np.flatnonzero(can_concat)
        for batch in slice_by_size(
            byte_lengths(vocabulary)[concat_ids], _WORD_BATCH_BYTES
        ):
            counts[concat_ids[batch]] = self._in_a_row(
                vocabulary.take(concat_ids[batch])
            )
        return np.diff(
            lengths_to_offsets(counts[codes])[
                np.searchsorted(word_offsets, text_offsets)
            ]
        )

    def _in_a_row(self, words: pa.Array) -> np.ndarray:
        """Encode words that are safe to concatenate as one text and count the tokens per word."""
        (encoding,) = self._encode(
            [b"".join(texts_to_bytes(words)).decode(errors="replace")]
        )
        token_offsets = lengths_to_offsets(self._token_bytes[encoding.ids])
        word_offsets = lengths_to_offsets(byte_lengths(words))
        if token_offsets[-1] != word_offsets[-1]:
            return self._one_by_one(words)
        return np.diff(np.searchsorted(token_offsets, word_offsets))
