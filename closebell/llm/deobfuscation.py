"""Deobfuscate words altered by lookalike characters, inserted separators or repeated letters.

The input is modelled as plain text passed through a noisy channel. Each character has up to four
candidates: the character itself, two letter substitutions, and deletion. The Viterbi algorithm
finds the minimum-cost path through this lattice under the channel model and a character 4-gram
model of the corpus. Costs are negative log probabilities (natural log).

All paths converge after three consecutive unambiguous characters, so the lattice splits into many
short segments. The segments of an entire batch of texts are decoded in one vectorized pass.
"""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from closebell.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_start_mask,
    find_true_runs,
)
from closebell.llm.batches import map_texts, texts_to_bytes, with_text_columns

# Common letter substitutes: leetspeak, then Cyrillic and Greek homoglyphs.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "+": "t",
    "@": "a",
    "|": "il",
    "€": "e",
    "а": "a",
    "е": "e",
    "і": "i",
    "о": "o",
    "р": "p",
    "с": "c",
    "у": "y",
    "х": "x",
    "ѕ": "s",
    "α": "a",
    "ι": "i",
    "ο": "o",
}

# Separators inserted between the letters of a word. Invisible characters are listed last.
SEPARATOR_CHARS = " .-_*\u00ad\u200b\u200c\u200d"

# Channel costs for a lookalike substitution and for each type of inserted character.
_SUBSTITUTION_COST = 2.0
_LETTER_SPACING_COST = 0.5
_SPLIT_WORD_COST = 2.0
_ELONGATION_COST = 2.0
_DOUBLED_LETTER_COST = 7.0

# Model symbols are 5-bit codes: whitespace, a to z, and the character classes below.
_BITS, _CONTEXT = 5, 3
_DIGIT = 27
_MARK = 28
_OTHER_LETTERS = (29, 30, 31)

# Pseudo-count given to the lower-order estimate when smoothing a higher-order one.
_PRIOR_WEIGHT = 8

# Longer segments are split, and each part is decoded with the preceding input as its context.
_MAX_STRETCH = 256

_PADDING = "\n" * _CONTEXT
_DROPPED = 3


class _CharacterTables:
    """Lookup tables of character properties. Out-of-range code points are treated as ``_MARK``."""

    def __init__(self):
        code_points = np.arange(1 << 16, dtype=np.uint32)
        characters = code_points.view("U1")
        self.letter = np.strings.isalpha(characters)
        self.symbol = np.where(
            self.letter, np.take(_OTHER_LETTERS, code_points % 3), _MARK
        )
        self.symbol = self.symbol.astype(np.uint8)
        self.symbol[np.strings.isspace(characters)] = 0
        self.symbol[np.strings.isdigit(characters)] = _DIGIT
        self.symbol[ord("a") : ord("z") + 1] = np.arange(1, 27)
        self.spacer = np.isin(characters, list(SEPARATOR_CHARS))
        self.stands_for = np.zeros((len(code_points), 2), np.uint8)
        for character, letters in LEET_SUBSTITUTIONS.items():
            self.stands_for[ord(character), : len(letters)] = list(letters.encode())
        self.look_alike = self.stands_for[:, 0] > 0


class _Lattice:
    """Normalized, padded characters of a batch, with their substitution and deletion candidates."""

    def __init__(self, texts: pa.Array, alphabet: _CharacterTables):
        decoded = (text.decode(errors="replace") for text in texts_to_bytes(texts))
        normalized = [unicodedata.normalize("NFKC", text).lower() for text in decoded]
        joined = _PADDING.join(["", *normalized, ""])
        self.text_starts = (
            lengths_to_offsets([len(text) + _CONTEXT for text in normalized]) + _CONTEXT
        )
        self.points = code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        table_idx = np.minimum(code_points, len(alphabet.symbol) - 1).astype(np.intp)
        self.symbols = alphabet.symbol.take(table_idx)

        is_letter = alphabet.letter.take(table_idx)
        is_separator = alphabet.spacer.take(table_idx)
        is_lookalike = alphabet.look_alike.take(table_idx)
        is_exclamation = code_points == ord("!")
        is_lookalike &= ~is_exclamation | _lead(
            (is_letter | is_lookalike) & ~is_exclamation
        )
        is_word_char = is_letter | is_lookalike | (self.symbols == _DIGIT)

        is_isolated = is_word_char & ~_lag(is_word_char) & ~_lead(is_word_char)
        is_gap = is_separator & _lag(is_isolated) & _lead(is_isolated)
        is_letter_spacing = is_gap & (_lag(is_gap, 2) | _lead(is_gap, 2))
        is_word_split = (
            is_separator
            & (code_points != ord(" "))
            & _lag(is_letter)
            & _lead(is_letter)
        )

        # Only substitute lookalikes in runs adjacent to a letter, so numbers are preserved.
        is_latin = (self.symbols > 0) & (self.symbols < _DIGIT)
        starts, ends = find_true_runs(is_lookalike | is_letter_spacing)
        in_word = is_latin[starts - 1] | is_latin[ends]
        standalone_idx = concat_ranges(starts[~in_word], (ends - starts)[~in_word])
        is_lookalike[standalone_idx] = is_letter_spacing[standalone_idx] = False

        is_repeat = (is_letter | is_lookalike) & (code_points == _lag(code_points))
        is_elongated = is_repeat & (_lag(is_repeat) | _lead(is_repeat))
        self.look_alike = is_lookalike
        self.disguised = is_lookalike | is_letter_spacing | is_word_split | is_elongated
        self.drop_cost = np.full(len(code_points), np.inf, np.float32)
        self.drop_cost[is_repeat] = _DOUBLED_LETTER_COST
        self.drop_cost[is_elongated] = _ELONGATION_COST
        self.drop_cost[is_repeat & _lag(is_repeat)] = 0
        self.drop_cost[is_word_split] = _SPLIT_WORD_COST
        self.drop_cost[is_letter_spacing] = _LETTER_SPACING_COST

    def stretches(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and lengths of the segments that have multiple paths."""
        starts, ends = find_true_runs(
            _dilate_mask_forward(self.look_alike | (self.drop_cost < np.inf))
        )
        num_segments = -((starts - ends) // _MAX_STRETCH)
        run_ids = lengths_to_segment_ids(num_segments)
        starts = starts[run_ids] + _MAX_STRETCH * concat_ranges(
            np.zeros_like(num_segments), num_segments
        )
        return starts, np.minimum(ends[run_ids] - starts, _MAX_STRETCH)

    def grams(self) -> np.ndarray:
        """Pack each symbol and the three preceding symbols into one integer."""
        symbols = self.symbols.astype(np.int32)
        return sum(
            _lag(symbols, offset) << _BITS * offset for offset in range(_CONTEXT + 1)
        )


@dataclass(frozen=True)
class Deobfuscator:
    """Character n-gram model storing the cost of each n-gram's last symbol given its context."""

    alphabet: _CharacterTables
    gram_cost: np.ndarray

    @classmethod
    def train(cls, corpus: DataFrame) -> "Deobfuscator":
        """Train on the n-grams in the ``text`` column, excluding those that look obfuscated.

        There are at most 2^20 distinct n-grams, regardless of corpus size.
        """
        alphabet = _CharacterTables()

        def count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            lattice = _Lattice(texts, alphabet)
            is_clean = ~_dilate_mask_forward(lattice.disguised)
            is_clean[:_CONTEXT] = False
            counts = np.bincount(lattice.grams()[is_clean])
            return np.flatnonzero(counts), counts[counts > 0]

        partial_counts = map_texts(
            corpus.select("text"), "gram bigint, count bigint", count_ngrams
        )
        ngrams, totals = partial_counts.groupBy("gram").sum("count").toArrow().columns
        counts = np.zeros((1 << _BITS,) * (_CONTEXT + 1))
        counts.flat[ngrams.to_numpy()] = totals.to_numpy()
        probs = 1 / (1 << _BITS)
        for num_summed_axes in range(_CONTEXT, -1, -1):
            marginals = counts.sum(axis=tuple(range(num_summed_axes)))
            probs = (marginals + _PRIOR_WEIGHT * probs) / (
                marginals.sum(-1, keepdims=True) + _PRIOR_WEIGHT
            )
        return cls(alphabet, -np.log(probs).astype(np.float32).ravel())

    def restore(self, texts: pa.Array) -> pa.Array:
        """Return the most likely deobfuscated form of each text, NFKC-normalized and lowercased."""
        lattice = _Lattice(texts, self.alphabet)
        starts, lengths = lattice.stretches()
        positions = concat_ranges(starts, lengths)
        observed = lattice.points[positions]
        substitutions = self.alphabet.stands_for.take(
            observed * lattice.look_alike[positions], axis=0
        )
        candidates = np.column_stack([observed, substitutions, observed])
        costs = np.zeros(candidates.shape, np.float32)
        costs[:, 1:_DROPPED] = np.where(substitutions, _SUBSTITUTION_COST, np.inf)
        costs[:, _DROPPED] = lattice.drop_cost[positions]

        symbols = self.alphabet.symbol.take(candidates, mode="clip")
        selected = self.cheapest_readings(
            symbols, costs, lengths, lattice.grams()[starts - 1]
        )
        code_points = lattice.points.copy()
        dropped = positions[selected == _DROPPED]
        code_points[positions] = candidates[np.arange(len(positions)), selected]
        joined = np.delete(code_points, dropped).tobytes().decode("utf-32-le")
        offsets = (
            lattice.text_starts - np.searchsorted(dropped, lattice.text_starts)
        ).tolist()
        restored = [
            joined[start : end - _CONTEXT] for start, end in zip(offsets, offsets[1:])
        ]
        return pa.array(restored, pa.string())

    def cheapest_readings(
        self,
        symbols: np.ndarray,
        costs: np.ndarray,
        lengths: np.ndarray,
        preceding_ngrams: np.ndarray,
    ) -> np.ndarray:
        """Viterbi-decode each segment and return the selected candidate index at each position."""
        num_states = 1 << _BITS * _CONTEXT
        offsets = lengths_to_offsets(lengths)
        is_allowed = costs < np.inf
        is_last = np.zeros(len(symbols), bool)
        is_last[offsets[1:] - 1] = True
        pos = offsets[:-1]
        state = preceding_ngrams % num_states
        cost = np.zeros(len(lengths), np.float32)
        active, steps = np.arange(len(lengths)), []
        while len(pos):
            path, candidate = np.divmod(
                np.flatnonzero(is_allowed.take(pos, axis=0)), costs.shape[1]
            )
            pos = pos[path]
            state = state[path]
            is_emitted = candidate != _DROPPED
            ngram = state << _BITS | symbols[pos, candidate]
            cost = (
                cost[path] + costs[pos, candidate] + is_emitted * self.gram_cost[ngram]
            )
            state = np.where(is_emitted, ngram % num_states, state) * ~is_last[pos]

            best = _argmin_per_key(pos * num_states + state, cost)
            finished = np.flatnonzero(is_last[pos[best]])
            backpointers = active[path[best]].astype(np.int32)
            choices = candidate[best].astype(np.uint8)
            steps.append((backpointers, choices, finished, pos[best[finished]]))
            active = np.flatnonzero(~is_last[pos[best]])
            best = best[active]
            pos = pos[best] + 1
            state = state[best]
            cost = cost[best]

        selected = np.zeros(len(symbols), np.uint8)
        path = active
        for backpointers, choices, finished, last_positions in reversed(steps):
            path = np.append(path, finished)
            pos = np.append(pos, last_positions)
            selected[pos] = choices[path]
            path, pos = backpointers[path], pos - 1
        return selected


def deobfuscate_texts(docs: DataFrame, deobfuscator: Deobfuscator) -> DataFrame:
    """Add or replace ``restored`` with the full deobfuscated ``text`` (empty string for null)."""
    return with_text_columns(
        docs, "restored string", lambda texts: [deobfuscator.restore(texts)]
    )


def _argmin_per_key(keys: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Return the index of the first minimum cost for each key, in sorted key order."""
    order = np.argsort(keys, kind="stable")
    is_group_start = run_start_mask(keys[order])
    costs = costs[order]
    group_ids = np.cumsum(is_group_start) - 1
    min_costs = np.full(group_ids[-1] + 1, np.inf, costs.dtype)
    np.minimum.at(min_costs, group_ids, costs)
    min_idx = np.flatnonzero(costs == min_costs[group_ids])
    return order[min_idx[run_start_mask(group_ids[min_idx])]]


def _lag(values: np.ndarray, offset: int = 1) -> np.ndarray:
    return np.roll(values, offset)


def _lead(values: np.ndarray, offset: int = 1) -> np.ndarray:
    return np.roll(values, -offset)


def _dilate_mask_forward(mask: np.ndarray) -> np.ndarray:
    """Extend the mask to every position whose n-gram context includes a true position."""
    return np.logical_or.reduce([_lag(mask, offset) for offset in range(_CONTEXT + 1)])
