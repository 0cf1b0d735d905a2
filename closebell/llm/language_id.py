"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts with next-byte counts. A text is assigned to the language
whose tree encodes it in the fewest bits. The model is PPM with escape method C and exclusions
(Moffat, "Implementing the PPM Data Compression Scheme", 1990). Counts are frozen during scoring, so
a byte's cost depends only on its context and is computed once per distinct n-gram in a batch.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebell.llm.arrays import lengths_to_offsets, concat_ranges
from closebell.llm.batches import (
    byte_lengths,
    map_texts,
    texts_to_bytes,
    with_text_columns,
)
from closebell.operators.ordering import paginate
from closebell.operators.skew import lookup_join
from closebell.sources.parquet import materialize_with_metrics

UNDETERMINED_LANGUAGE = "und"

# Pads the context at the start of a text. This byte never occurs in valid UTF-8.
_START_PADDING_BYTE = b"\xff"


@dataclass(frozen=True)
class _ContextLevel:
    """Contexts of a single length and their observed n-grams (context plus next byte)."""

    contexts: np.ndarray
    escape_bits: np.ndarray
    grams: np.ndarray
    gram_bits: np.ndarray


class ContextTree:
    """PPM model for one language, built from the ``count`` of each ``gram`` per context ``depth``.

    Each entry carries its context's ``total`` count and number of distinct next bytes (``kinds``),
    so its code length is unaffected by pruning other entries.

    After an escape, bytes seen in the longer context are excluded from the shorter one. This scales
    the remaining probabilities by a common factor, which is included in the escape cost.
    """

    def __init__(self, entries: pd.DataFrame):
        self._levels = []
        # The order -1 fallback is a uniform distribution over all 256 bytes.
        backoff_ngrams = np.arange(256)
        backoff_probs = np.full(256, 1 / 256)
        for depth, level in entries.sort_values("gram").groupby("depth"):
            ngrams = level["gram"].to_numpy()
            counts = level["count"].to_numpy()
            contexts, first_idx, context_idx = np.unique(
                ngrams >> 8, return_index=True, return_inverse=True
            )
            escape_counts = level["kinds"].to_numpy()[first_idx]
            totals = level["total"].to_numpy()[first_idx] + escape_counts
            backoff_idx = np.searchsorted(
                backoff_ngrams, _last_bytes(ngrams, max(int(depth), 1))
            )
            excluded_mass = np.bincount(context_idx, backoff_probs[backoff_idx])
            escape_bits = np.log2(
                totals
                / escape_counts
                * np.maximum(1 - excluded_mass, np.finfo(float).tiny)
            )
            backoff_ngrams = ngrams
            backoff_probs = counts / totals[context_idx]
            self._levels.append(
                _ContextLevel(contexts, escape_bits, ngrams, -np.log2(backoff_probs))
            )

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length of each n-gram's last byte given the preceding bytes."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for depth, level in reversed(list(enumerate(self._levels))):
            suffixes = _last_bytes(ngrams[pending], depth + 1)
            has_ngram, indices = _lookup_sorted(level.grams, suffixes)
            bits[pending[has_ngram]] += level.gram_bits[indices]
            pending = pending[~has_ngram]
            has_context, indices = _lookup_sorted(
                level.contexts, suffixes[~has_ngram] >> 8
            )
            bits[pending[has_context]] += level.escape_bits[indices]
        bits[pending] += 8
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language, sorted by language name."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each text under each language's model."""
        ngrams = pa.array(_extract_ngrams(texts, self.order)).dictionary_encode()
        unique_ngrams = ngrams.dictionary.to_numpy()
        indices = ngrams.indices.to_numpy().astype(np.intp)
        lengths = byte_lengths(texts)
        starts = lengths_to_offsets(lengths)[:-1][lengths > 0]
        bits = np.zeros((len(texts), len(self.trees)))
        for lang_idx, tree in enumerate(self.trees.values()):
            bits[lengths > 0, lang_idx] = np.add.reduceat(
                tree.bits(unique_ngrams).take(indices), starts
            )
        return bits


def train_language_model(
    examples: DataFrame, order: int = 3, max_entries: int = 1_000_000
) -> LanguageModel:
    """Train a PPM model per ``lang`` on ``text``, using contexts of up to ``order`` bytes.

    The model is shipped to every task, so it is pruned to ``max_entries`` entries in total, keeping
    those with the highest relative frequency in their language. Retained entries keep the code
    lengths derived from the unpruned counts. Pruned bytes are encoded via an escape.

    Rows with a null language or a null or empty text are ignored. Duplicate rows are all counted.
    """
    if not 0 <= order <= 6:
        raise ValueError("order must be between 0 and 6")

    def count_ngrams(texts: pa.Array, languages: pa.Array) -> list[pa.Array]:
        unique_langs = languages.unique()
        ngram_counts = [
            np.unique(
                _extract_ngrams(texts.filter(pc.equal(languages, lang)), order),
                return_counts=True,
            )
            for lang in unique_langs
        ]
        lang_idx = np.repeat(
            np.arange(len(unique_langs)), [len(ngrams) for ngrams, _ in ngram_counts]
        )
        return [unique_langs.take(lang_idx), *map(np.concatenate, zip(*ngram_counts))]

    labelled_df = examples.selectExpr("text", "string(lang) AS lang").where(
        "lang IS NOT NULL"
    )
    max_order_counts = map_texts(
        labelled_df, "lang string, gram bigint, count bigint", count_ngrams
    )
    total_count = F.sum("count").alias("count")
    entries, metrics = materialize_with_metrics(
        max_order_counts.groupBy("lang", "gram")
        .agg(total_count)
        .withColumn("depth", F.expr(f"explode(sequence(0, {order}))"))
        .groupBy("lang", "depth", F.expr("gram % shiftleft(256L, 8 * depth) AS gram"))
        .agg(total_count),
        entries="count(*)",
    )
    context_window = Window.partitionBy("lang", "depth", F.shiftright("gram", 8))
    entries = entries.withColumns(
        {
            "total": F.sum("count").over(context_window),
            "kinds": F.count("*").over(context_window),
        }
    )
    if metrics["entries"] > max_entries:
        entries = _prune(entries, max_entries)
    by_language = entries.toArrow().to_pandas().groupby("lang")
    return LanguageModel(
        order, {lang: ContextTree(counts) for lang, counts in by_language}
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred``, ``score`` (its probability) and ``bits`` (its code length).

    Each row is scored independently on its full ``text``, with ties broken by language name. Texts
    that are null or contain no letters are labelled ``und`` with score 0 and null bits, as are all
    texts if the model has no languages. Empty input produces empty output.
    """
    labels = np.array([*model.trees, UNDETERMINED_LANGUAGE], object)

    def predict_batch(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        best_idx = np.full(len(texts), -1)
        score = np.zeros(len(texts))
        min_bits = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if model.trees and has_letter.any():
            bits = model.code_lengths(texts.filter(has_letter))
            best_idx[has_letter], min_bits[has_letter] = bits.argmin(axis=1), bits.min(
                axis=1
            )
            score[has_letter] = 1 / np.exp2(min_bits[has_letter, None] - bits).sum(
                axis=1
            )
        return labels[best_idx], score, pa.array(min_bits, mask=best_idx < 0)

    return with_text_columns(
        docs, "lang_pred string, score double, bits double", predict_batch
    )


def _prune(entries: DataFrame, max_entries: int) -> DataFrame:
    """Keep the entries with the highest relative frequency in their language.

    An n-gram is never more frequent than its suffix, so the result still forms valid trees.
    """
    lang_totals = (
        entries.where("depth = 0").groupBy("lang").agg(F.sum("count").alias("bytes"))
    )
    scored_df = lookup_join(entries, lang_totals, ["lang"]).withColumn(
        "rarity", F.expr("bytes / count")
    )
    return paginate(scored_df, ["rarity", "depth", "lang", "gram"], max_entries).select(
        entries.columns
    )


def _extract_ngrams(texts: pa.Array, order: int) -> np.ndarray:
    """Pack each byte of the texts and its ``order`` preceding bytes into a big-endian integer."""
    padding = _START_PADDING_BYTE * 7
    data = padding + padding.join(texts_to_bytes(texts))
    windows = np.ndarray(len(data) - len(padding), ">i8", data, strides=1)
    ends = np.cumsum(byte_lengths(texts) + len(padding))[:-1] - len(padding)
    padding_idx = concat_ranges(ends, np.full_like(ends, len(padding)))
    return np.delete(_last_bytes(windows, order + 1), padding_idx)


def _last_bytes(ngrams: np.ndarray, num_bytes: int) -> np.ndarray:
    return ngrams & (1 << 8 * num_bytes) - 1


def _lookup_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the keys found in a sorted array, and the indices of those matches."""
    indices = np.searchsorted(sorted_values, keys)
    found = sorted_values.take(indices, mode="clip") == keys
    return found, indices[found]
