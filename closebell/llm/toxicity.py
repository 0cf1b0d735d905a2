"""Toxicity scoring on deobfuscated text.

The score is a noisy-OR over a learned lexicon: each occurrence of a term is an independent chance
for the text to be toxic. A term is a whole word or a prefix, so that it covers inflections.
Terms that merely co-occur with toxic words are explained away and get no weight. Each term has one
weight for its count and one for its density, so the labels determine whether it signals toxicity
in a text of any length or only where it is frequent.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from closebell.llm.batches import map_texts, with_text_columns
from closebell.llm.deobfuscation import Deobfuscator, deobfuscate_texts
from closebell.llm.frames import deduplicate_by_id
from closebell.llm.shingles import (
    NUM_MINHASHES,
    SKETCH_BITS,
    compute_shingle_sets,
    summarise,
)
from closebell.llm.words import NON_ALPHANUMERIC_ASCII, Words
from closebell.operators.ordering import paginate
from closebell.operators.skew import lookup_join
from closebell.sources.parquet import materialize

_STEM_LENGTHS = range(3, 9)
_REFERENCE_WORD_COUNT = 100
_EM_ITERATIONS = 300

# Densities are summed as integer multiples of this unit, so the total is order-independent.
_DENSITY_UNIT = 1e-6

# Near-duplicates match on a full LSH band and on at least this fraction of all MinHash values.
# The threshold is two standard errors below a Jaccard similarity of 0.8.
_NEAR_DUPLICATE_THRESHOLD = 0.7
_MINHASHES_PER_BAND = 4
_SHINGLE_WORDS = 5

# Cap the odds so a term seen in only one example can be learned if nothing else explains it.
_MAX_BENIGN_ODDS = 2

# Every text has a nonzero risk, which keeps logarithms finite.
_MIN_RISK = 1e-4


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon of ``terms`` with count and density ``weights``. Whole words end in a space."""

    deobfuscator: Deobfuscator
    terms: pa.Array
    weights: np.ndarray
    base_risk: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        text_ids, term_ids, counts, lengths = _count_terms(
            self.deobfuscator.restore(texts), self.terms
        )
        occurrence_risk = (
            self.weights[term_ids, 0] + self.weights[term_ids, 1] / lengths[text_ids]
        )
        return -np.expm1(
            -self.base_risk
            - np.bincount(text_ids, counts * occurrence_risk, len(texts))
        )


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> ToxicityModel:
    """Train the character model on all ``docs`` and the lexicon on the labelled ones.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Duplicates and near-duplicates with the same
    label count as one example. The lexicon is fitted on at most ``max_examples`` examples, sampled
    by id hash. Every term in the toxic examples is a candidate, and terms are pruned by weight
    alone. Only the toxic examples' term counts and per-term totals are collected to the driver.

    Null ids and labels are ignored. An id with several labels uses the maximum, and one with
    several texts uses the minimum. Without toxic examples, every text scores near 0.
    """
    deobfuscator = Deobfuscator.train(docs)
    examples = deobfuscate_texts(
        _select_training_examples(docs, labels, max_examples), deobfuscator
    )
    examples = materialize(examples.select("restored", "doc_id", "toxic"))
    terms, benign_odds = _find_candidate_terms(examples)
    totals = _aggregate_term_totals(examples, terms)
    # Treat the benign odds as a density, so a long text cannot outweigh them by repeating words.
    exposure = totals * (1 + np.minimum(benign_odds, _MAX_BENIGN_ODDS) / totals[1])
    weights, base_risk = _fit_noisy_or(
        _collect_toxic_term_counts(examples, terms), exposure, examples.count()
    )
    keep_mask = weights.sum(axis=1) > _MIN_RISK
    return ToxicityModel(
        deobfuscator, terms.filter(keep_mask), weights[keep_mask], base_risk
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, column: str = "score"
) -> DataFrame:
    """Add or replace a column with the probability that each full ``text`` is toxic.

    The score depends only on the text, so duplicate rows get the same score. Null or empty text
    scores the same as text with no known terms. Empty input produces empty output.
    """
    return with_text_columns(
        docs, f"{column} double", lambda texts: [model.scores(texts)]
    )


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    texts = deduplicate_by_id(
        docs.selectExpr("bigint(doc_id) AS doc_id", "text"), "doc_id", "text"
    )
    labels = labels.selectExpr(
        "bigint(doc_id) AS doc_id", "int(toxic) > 0 AS toxic"
    ).dropna()
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labelled = _drop_near_duplicate_examples(
        materialize(labels.join(_compute_fingerprints(texts), "doc_id"))
    )
    labelled = materialize(labelled.withColumn("draw", F.xxhash64("doc_id")))
    sampled = paginate(labelled, ["draw", "doc_id"], max_examples).select(
        "doc_id", "toxic"
    )
    return texts.join(F.broadcast(sampled), "doc_id")


def _compute_fingerprints(texts: DataFrame) -> DataFrame:
    """Compute LSH ``bands`` and a MinHash ``sketch`` per ``doc_id``, to avoid shuffling text."""

    def fingerprint_chunk(chunk: pa.Array, doc_ids: pa.Array) -> tuple:
        *_, tokens, sketches = summarise(
            compute_shingle_sets(chunk, _SHINGLE_WORDS), seed=0
        )
        sketches = np.frombuffer(b"".join(sketches), np.int64)
        return doc_ids, tokens, pa.FixedSizeListArray.from_arrays(sketches, SKETCH_BITS)

    valid_texts = texts.selectExpr("make_valid_utf8(text) AS text", "doc_id")
    signatures = map_texts(
        valid_texts,
        "doc_id bigint, tokens array<int>, sketch array<bigint>",
        fingerprint_chunk,
    )
    band_starts = range(1, NUM_MINHASHES, _MINHASHES_PER_BAND)
    bands = (
        F.xxhash64(F.slice("tokens", start, _MINHASHES_PER_BAND))
        for start in band_starts
    )
    return signatures.select("doc_id", "sketch", F.array(*bands).alias("bands"))


def _drop_near_duplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop near-duplicates of the lowest-id example in each (label, LSH band) bucket."""
    bits = range(SKETCH_BITS)
    band_rows = examples.selectExpr(
        "doc_id", "toxic", "sketch", "explode(bands) AS band"
    )
    buckets = band_rows.groupBy("toxic", "band").agg(
        F.expr("count(*) AS texts"),
        F.expr("min(doc_id) AS first"),
        *(F.expr(f"min_by(sketch[{bit}], doc_id) AS first_{bit}") for bit in bits),
    )
    pairs = lookup_join(band_rows, buckets.where("texts > 1"), ["toxic", "band"]).where(
        "doc_id > first"
    )
    mismatch_sql = " | ".join(f"(sketch[{bit}] ^ first_{bit})" for bit in bits)
    duplicates = pairs.where(
        f"1 - bit_count({mismatch_sql}) / {NUM_MINHASHES} >= {_NEAR_DUPLICATE_THRESHOLD}"
    )
    return examples.select("doc_id", "toxic").join(
        duplicates.select("doc_id"), "doc_id", "left_anti"
    )


def _find_candidate_terms(examples: DataFrame) -> tuple[pa.Array, np.ndarray]:
    """Return the terms in toxic texts and their benign odds. No other term can get a weight.

    These are the odds that a text with the term is benign, at the Wilson interval's upper bound.
    """

    def count_doc_frequencies(texts: pa.Array, labels: pa.Array) -> tuple:
        words = Words.split(texts, NON_ALPHANUMERIC_ASCII)
        terms = _extract_terms(words.vocabulary)[1].unique()
        text_ids, term_ids, *_ = _count_terms_in_words(words, terms)
        is_toxic = labels.to_numpy(zero_copy_only=False)[text_ids]
        return (
            terms,
            np.bincount(term_ids).astype(float),
            np.bincount(term_ids, is_toxic),
        )

    counts = map_texts(
        examples.drop("doc_id"),
        "term string, uses double, toxic double",
        count_doc_frequencies,
    )
    counts = counts.groupBy("term").agg(
        F.sum("uses").alias("uses"), F.sum("toxic").alias("toxic")
    )
    lower_bound = (
        "(toxic + 2 - 2 * sqrt(toxic * (uses - toxic) / uses + 1)) / (uses + 4)"
    )
    candidates = counts.where("toxic > 0").selectExpr(
        "term", f"1 / ({lower_bound}) - 1 AS doubt"
    )
    terms, benign_odds = candidates.toArrow().sort_by("term").columns
    return terms.combine_chunks().cast(pa.large_string()), benign_odds.to_numpy()


def _aggregate_term_totals(examples: DataFrame, terms: pa.Array) -> np.ndarray:
    """Return each term's total count (row 0) and total density (row 1) across all examples."""

    def aggregate_chunk(texts: pa.Array) -> tuple:
        text_ids, term_ids, counts, lengths = _count_terms(texts, terms)
        unique_ids, inverse = np.unique(term_ids, return_inverse=True)
        metrics = counts, np.ceil(counts / lengths[text_ids] / _DENSITY_UNIT)
        return unique_ids, *(
            np.bincount(inverse, metric).astype(np.int64) for metric in metrics
        )

    partial_sums = map_texts(
        examples.select("restored"),
        "term int, uses bigint, density bigint",
        aggregate_chunk,
    )
    totals = partial_sums.groupBy("term").agg(F.sum("uses"), F.sum("density")).toArrow()
    term_ids, occurrences, density = (column.to_numpy() for column in totals.columns)
    metrics = occurrences, density * _DENSITY_UNIT
    return np.stack([np.bincount(term_ids, metric, len(terms)) for metric in metrics])


def _collect_toxic_term_counts(examples: DataFrame, terms: pa.Array) -> pa.Table:
    """Collect the ``length``, ``terms`` and ``counts`` of each toxic text, sorted by id."""

    def build_term_lists(texts: pa.Array, doc_ids: pa.Array) -> tuple:
        text_ids, term_ids, counts, lengths = _count_terms(texts, terms)
        offsets = lengths_to_offsets(np.bincount(text_ids, minlength=len(texts)))
        return (
            doc_ids,
            lengths,
            *(
                pa.ListArray.from_arrays(offsets, values)
                for values in (term_ids, counts)
            ),
        )

    schema = "doc_id bigint, length double, terms array<int>, counts array<int>"
    term_counts = map_texts(
        examples.where("toxic").drop("toxic"), schema, build_term_lists
    )
    return term_counts.toArrow().sort_by("doc_id")


def _extract_terms(vocabulary: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return parallel arrays of word indices and their whole-word and prefix terms."""
    space, empty = pa.array([" ", ""], vocabulary.type)
    lengths = pc.utf8_length(vocabulary).to_numpy()
    word_ids = [np.arange(len(vocabulary))]
    terms = [pc.binary_join_element_wise(vocabulary, space, empty)]
    for length in _STEM_LENGTHS:
        word_ids.append(np.flatnonzero(lengths >= length))
        terms.append(pc.utf8_slice_codeunits(vocabulary.take(word_ids[-1]), 0, length))
    return np.concatenate(word_ids), pa.concat_arrays(terms)


def _count_terms(texts: pa.Array, lexicon: pa.Array) -> tuple[np.ndarray, ...]:
    """Return sparse (text, term, count) arrays and each text's normalized length, at least 1."""
    return _count_terms_in_words(Words.split(texts, NON_ALPHANUMERIC_ASCII), lexicon)


def _count_terms_in_words(words: Words, lexicon: pa.Array) -> tuple[np.ndarray, ...]:
    word_ids, terms = _extract_terms(words.vocabulary)
    lexicon_ids = pc.index_in(terms, lexicon).fill_null(-1).to_numpy()
    word_ids, lexicon_ids = np.divmod(
        np.sort(_pack_int_pairs(word_ids, lexicon_ids)[lexicon_ids >= 0]), 1 << 32
    )
    terms_per_word = np.bincount(word_ids, minlength=len(words.vocabulary))
    match_indices = np.flatnonzero((terms_per_word > 0)[words.codes])
    codes = words.codes[match_indices]
    text_ids = np.repeat(
        lengths_to_segment_ids(words.counts)[match_indices], terms_per_word[codes]
    )
    term_ids = lexicon_ids[
        concat_ranges(lengths_to_offsets(terms_per_word)[codes], terms_per_word[codes])
    ]
    pairs, counts = np.unique(_pack_int_pairs(text_ids, term_ids), return_counts=True)
    text_ids, term_ids = np.divmod(pairs, 1 << 32)
    return (
        text_ids,
        term_ids,
        counts,
        np.maximum(words.counts / _REFERENCE_WORD_COUNT, 1),
    )


def _pack_int_pairs(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return high.astype(np.int64) << 32 | low


def _fit_noisy_or(
    toxic_docs: pa.Table, exposure: np.ndarray, num_examples: int
) -> tuple[np.ndarray, float]:
    """Fit each term's count and density weights and the base risk by expectation maximisation.

    Each iteration splits the responsibility for a toxic text among its terms by their current
    weights, then sets each weight to its responsibility divided by ``exposure``. Exposure is the
    term's total over all examples plus a benign pseudo-count from its benign odds, which favours
    the better-supported of two competing terms.
    """
    terms, counts = (toxic_docs[name].combine_chunks() for name in ("terms", "counts"))
    sizes = terms.value_lengths().to_numpy()
    term_ids = terms.flatten().to_numpy().astype(np.intp)
    term_counts = counts.flatten().to_numpy()
    starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
    has_terms = sizes > 0
    scales = np.ones(len(toxic_docs)), 1 / toxic_docs["length"].to_numpy()
    weights = np.full(exposure.shape, 0.1)
    base_risk = 0.1
    for _ in range(_EM_ITERATIONS):
        risk = np.full(len(toxic_docs), base_risk)
        for weight, scale in zip(weights, scales):
            risk[has_terms] += scale[has_terms] * np.add.reduceat(
                term_counts * weight[term_ids], starts
            )
        inverse_prob = -1 / np.expm1(-risk)
        for weight, scale, term_exposure in zip(weights, scales, exposure):
            weighted_counts = np.bincount(
                term_ids,
                term_counts * np.repeat(inverse_prob * scale, sizes),
                len(weight),
            )
            weight *= weighted_counts / term_exposure
        base_risk = max(base_risk * inverse_prob.sum() / (num_examples + 1), _MIN_RISK)
    return weights.T, float(base_risk)
