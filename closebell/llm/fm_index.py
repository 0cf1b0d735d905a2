"""FM-index over a single shard's word ids, with batched phrase search.

See Ferragina and Manzini, "Opportunistic Data Structures with Applications" (2000). The wavelet
tree is stored level by level, as in Claude and Navarro, "The Wavelet Matrix" (2012).
"""

import numpy as np

from closebell.llm.arrays import run_start_mask

SUFFIX_SAMPLE_INTERVAL = 8


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start offsets of the sorted suffixes. The input must end with a unique 0 sentinel.

    Uses prefix doubling, re-sorting only the suffixes that are still tied at each step.
    """
    suffix_array = np.arange(len(symbols))
    rank = symbols.astype(np.int64)
    tied, prefix_len = np.arange(len(symbols)), 1
    while len(tied):
        suffixes = suffix_array[tied]
        keys = rank[suffixes] << 32 | rank.take(suffixes + prefix_len, mode="clip")
        order = np.argsort(keys)
        suffixes = suffixes[order]
        is_run_start = run_start_mask(keys[order])
        suffix_array[tied] = suffixes
        rank[suffixes] = np.maximum.accumulate(tied * is_run_start)
        tied = tied.compress(~(is_run_start & np.append(is_run_start[1:], True)))
        prefix_len = 2 * prefix_len
    return suffix_array


class BitVector:
    """Packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        padded = np.append(bits, np.zeros(64 - len(bits) % 64, bool))
        self._blocks = np.packbits(padded, bitorder="little").view("<u8")
        self._ones_through = np.cumsum(np.bitwise_count(self._blocks), dtype=np.int64)
        self.zeros = len(bits) - self._ones_through[-1]

    def read(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bit at each position and the number of set bits before it."""
        block_idx = positions >> 6
        shifted = self._blocks[block_idx] >> (positions & 63).astype(np.uint64)
        return (shifted & 1).astype(bool), self._ones_through[
            block_idx
        ] - np.bitwise_count(shifted)


class WaveletTree:
    """Symbol sequence stored as one bit vector per bit position.

    Each level stably partitions zeros before ones, starting from the least significant bit, as in
    a radix sort. Tracing a position through all levels therefore yields the number of smaller
    symbols plus the symbol's rank.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_set = (symbols & 1 << bit) != 0
            self._levels.append(BitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count all smaller symbols plus the equal symbols that precede each position.

        ``symbols`` defaults to the symbol stored at each position.
        """
        for bit, level in enumerate(self._levels):
            stored_bits, ones_before = level.read(positions)
            is_set = stored_bits if symbols is None else symbols >> bit & 1
            positions = np.where(
                is_set, level.zeros + ones_before, positions - ones_before
            )
        return positions


class FmIndex:
    """Finds phrases in a sequence of positive symbols without storing the original sequence."""

    def __init__(self, symbols: np.ndarray):
        symbols = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(symbols)
        is_sampled = suffix_array % SUFFIX_SAMPLE_INTERVAL == 0
        self._rows = len(symbols)
        self._preceding = WaveletTree(symbols[suffix_array - 1])
        self._sampled = BitVector(is_sampled)
        self._samples = suffix_array.compress(is_sampled)

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return each phrase's first suffix array row and match count, using backward search.

        A phrase is ``symbols[end - length:end]``, and all of its symbols must occur in the index.
        """
        bounds = np.tile([[0], [self._rows]], len(ends))
        active = np.arange(len(ends))
        for num_matched in range(lengths.max(initial=0)):
            active = active[
                (lengths[active] > num_matched)
                & (bounds[0, active] < bounds[1, active])
            ]
            query_symbols = symbols[ends[active] - num_matched - 1]
            bounds[:, active] = self._preceding.sorted_rank(
                bounds[:, active], query_symbols
            )
        bounds[1] -= bounds[0]
        return bounds

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's suffix offset by following the LF mapping to a sampled suffix."""
        starts = np.empty_like(rows)
        active = np.arange(len(rows))
        for steps in range(SUFFIX_SAMPLE_INTERVAL):
            is_sampled, sample_idx = self._sampled.read(rows)
            starts[active[is_sampled]] = self._samples[sample_idx[is_sampled]] + steps
            active = active[~is_sampled]
            rows = self._preceding.sorted_rank(rows[~is_sampled])
        return starts
