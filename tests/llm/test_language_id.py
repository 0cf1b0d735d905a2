import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from closebell.llm.language_id import identify_language, train_language_model
from closebell.session import create_local_df
from tests.llm.corpus import (
    SYLLABLES,
    make_documents,
    preserves_colliding_columns,
    generate_text,
    with_colliding_columns,
)
from tests.support import collect_rows, collect_sorted_tuples

# Three synthetic languages with overlapping syllable sets.
LANGUAGES = {
    "aa": SYLLABLES[:9],
    "bb": SYLLABLES[5:],
    "cc": [*SYLLABLES[3:9], "ç", "ñö"],
}


def make_examples(spark, rows):
    return create_local_df(spark, rows, "text string, lang string").repartition(3)


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (generate_text(seed, 60, syllables), lang)
        for lang, syllables in LANGUAGES.items()
        for seed in range(20)
    ]
    return make_examples(spark, [*rows, (None, "aa"), ("", "zz"), ("ba ba", None)])


def reference_ppm_bits(training_texts: list[str], text: str, order: int) -> float:
    """Compute the code length in bits with unvectorized PPM, using escape method C and exclusions."""
    counts = defaultdict(Counter)
    for data in (
        b"\xff" * order + training_text.encode() for training_text in training_texts
    ):
        for i in range(order, len(data)):
            for depth in range(order + 1):
                counts[data[i - depth : i]][data[i]] += 1
    data, bits = b"\xff" * order + text.encode(), 0.0
    for i in range(order, len(data)):
        excluded = set()
        for depth in range(order, -1, -1):
            byte_counts = counts[data[i - depth : i]]
            total = sum(
                count for byte, count in byte_counts.items() if byte not in excluded
            ) + len(byte_counts)
            if byte_counts:
                bits += math.log2(total / byte_counts.get(data[i], len(byte_counts)))
            if data[i] in byte_counts:
                break
            excluded |= set(byte_counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference_ppm(spark, order):
    texts_by_lang = {
        lang: [generate_text(seed, 30, syllables) for seed in range(3)]
        for lang, syllables in LANGUAGES.items()
    }
    rows = [(text, lang) for lang, texts in texts_by_lang.items() for text in texts]
    model = train_language_model(make_examples(spark, rows), order)
    texts = [generate_text(9, 40), "", "x", "ñöç 😀 unseen\0", texts_by_lang["aa"][0]]
    expected = [
        [
            reference_ppm_bits(training_texts, text, order)
            for training_texts in texts_by_lang.values()
        ]
        for text in texts
    ]
    assert model.code_lengths(pa.array(texts)) == pytest.approx(np.array(expected))


@pytest.mark.parametrize("max_entries", [1_000_000, 200])
def test_identifies_unseen_texts_with_and_without_pruning(spark, training, max_entries):
    model = train_language_model(training, max_entries=max_entries)
    held_out_rows = [
        (generate_text(seed, 12, syllables), lang)
        for lang, syllables in LANGUAGES.items()
        for seed in range(50, 90)
    ]
    predictions = collect_rows(
        identify_language(make_examples(spark, held_out_rows), model)
    )
    assert all(
        row["lang_pred"] == row["lang"] and 0.5 < row["score"] <= 1
        for row in predictions
    )


def test_pruning_preserves_code_lengths_of_retained_entries(spark):
    training_texts = ["abab"] * 20 + ["ac", "ad", "be", "f"]
    training_df = make_examples(spark, [(text, "aa") for text in training_texts])
    model = train_language_model(training_df, order=1, max_entries=5)
    [[bits]] = model.code_lengths(pa.array(["abab"]))
    assert bits == pytest.approx(reference_ppm_bits(training_texts, "abab", 1))


def test_scores_full_text_of_edge_case_rows_and_preserves_columns(spark, training):
    mostly_bb = f"{generate_text(1, 20_000, LANGUAGES['aa'])} {generate_text(2, 400_000, LANGUAGES['bb'])}"
    docs = with_colliding_columns(
        make_documents(spark, [None, "", "12 !?", "ç", "ç", mostly_bb]), "score"
    )
    model = train_language_model(training)
    rows = sorted(
        collect_rows(identify_language(docs, model)), key=lambda row: row["doc_id"]
    )
    assert [row["lang_pred"] for row in rows] == ["und", "und", "und", "cc", "cc", "bb"]
    assert {(row["score"], row["bits"]) for row in rows[:3]} == {
        (0, None)
    } and preserves_colliding_columns(rows)
    assert identify_language(docs.limit(0), model).count() == 0


def test_ties_break_alphabetically_and_empty_model_returns_undetermined(spark):
    tied_df = make_examples(spark, [("same", "yy"), ("same", "xx")])
    docs = make_documents(spark, ["some"])
    for training_df, expected in (
        (tied_df, ("xx", 0.5)),
        (tied_df.limit(0), ("und", 0)),
    ):
        predictions_df = identify_language(docs, train_language_model(training_df))
        assert collect_sorted_tuples(predictions_df, "lang_pred", "score") == [expected]
