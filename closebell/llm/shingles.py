"""Word shingle sets, MinHash summaries for candidate generation, and exact Jaccard similarity."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from closebell.llm.arrays import (
    distinct,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    splitmix64,
)
from closebell.llm.batches import texts_to_bytes
from closebell.llm.words import WHITESPACE_BYTES, Words

# MinHash signature length. Each entry is the set's minimum under a different hash function.
NUM_MINHASHES = 64

# Bits kept per entry in the b-bit MinHash sketch, stored as one 64-bit integer per bit plane.
SKETCH_BITS = 4

SUMMARY_SCHEMA = "digest binary, size bigint, tokens array<int>, sketch binary"

_MAX_MATRIX_CELLS = 1 << 22


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's lowercased ``width``-word shingles as sorted, distinct 64-bit hashes.

    A text with at least one word but fewer than ``width`` produces a single shingle.
    """
    words = Words.split(pc.utf8_lower(texts), WHITESPACE_BYTES)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, texts_to_bytes(words.vocabulary)), np.uint64
    )
    starts = lengths_to_offsets(np.maximum(words.counts, width))
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], words.counts)] = hashes[words.codes]
    factors = splitmix64(np.arange(width)) | 1
    shingles = splitmix64(
        sum(padded[i : i - width] * factor for i, factor in enumerate(factors))
    )
    ends = starts[1:] - width + (words.counts > 0)
    return [distinct(shingles[start:end]) for start, end in zip(starts, ends)]


def summarise(
    sets: list[np.ndarray], seed: int
) -> tuple[list, np.ndarray, pa.Array, list]:
    """Compute the ``SUMMARY_SCHEMA`` columns for each shingle set. Empty sets get a null digest.

    ``tokens`` is the MinHash signature: two signatures match at a given position with probability
    equal to the Jaccard similarity of their sets.
    """
    sizes = np.array([len(s) for s in sets])
    shingles = np.concatenate(sets)
    starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
    factors = (
        splitmix64(
            splitmix64(np.array([seed])) + np.arange(NUM_MINHASHES, dtype=np.uint64)
        )
        | 1
    )
    minhashes = np.zeros((len(sets), NUM_MINHASHES), np.uint64)
    minhashes[sizes > 0] = np.transpose(
        [np.minimum.reduceat(shingles * factor, starts) for factor in factors]
    )
    signatures = splitmix64(minhashes)
    bits = (
        signatures[:, None, :] >> np.arange(SKETCH_BITS, dtype=np.uint64)[:, None] & 1
    )
    sketches = np.packbits(bits.astype(bool), axis=2)
    return (
        [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
        sizes,
        pa.FixedSizeListArray.from_arrays(
            (signatures >> 32).astype(np.int32).ravel(), NUM_MINHASHES
        ),
        [sketch.tobytes() for sketch in sketches],
    )


def jaccard_similarities(
    sets: list[np.ndarray], left: slice, right: slice
) -> np.ndarray:
    """Return pairwise Jaccard similarities between the ``left`` and ``right`` non-empty sets.

    Intersection sizes are computed as products of the sets' incidence matrix. Shingles that occur
    in only one set are omitted, so entries comparing a set with itself are not meaningful.
    """
    sizes = np.array([len(s) for s in sets])
    shingles = np.concatenate(sets)
    sort_order = np.argsort(shingles)
    _, doc_freqs = np.unique(shingles[sort_order], return_counts=True)
    rows = lengths_to_segment_ids(sizes)[sort_order][
        np.repeat(doc_freqs > 1, doc_freqs)
    ]
    columns = lengths_to_segment_ids(doc_freqs[doc_freqs > 1])

    intersection = np.zeros((len(sizes[left]), len(sizes[right])))
    num_shared = (doc_freqs > 1).sum()
    chunk_size = max(_MAX_MATRIX_CELLS // len(sets), 1)
    for start in range(0, num_shared, chunk_size):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_size]))
        incidence = np.zeros(
            (len(sets), min(chunk_size, num_shared - start)), np.float32
        )
        incidence[rows[chunk], columns[chunk] - start] = 1
        intersection += incidence[left] @ incidence[right].T
    return intersection / (sizes[left, None] + sizes[right] - intersection)
