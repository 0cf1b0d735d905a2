"""Toxicity scoring tests. All insults and their obfuscated forms are synthetic test data."""

import itertools
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from closebell.llm.deobfuscation import deobfuscate_texts
from closebell.llm.toxicity import score_toxicity, train_toxicity_model
from closebell.session import create_local_df
from tests.llm.corpus import (
    make_documents,
    preserves_colliding_columns,
    generate_text,
    with_colliding_columns,
    make_documents_with_ids,
)
from tests.support import collect_rows, collect_sorted_tuples

INSULTS = ["idiot", "stupid", "worthless", "loser"]
BENIGN_WORDS = "you are a good little fellow and i will call you soon".split()


def make_labels(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def corpus(spark):
    def make_text(doc_id: int) -> str:
        rng = Random(doc_id)
        words = (
            generate_text(doc_id, 40).split()
            + BENIGN_WORDS
            + rng.sample(INSULTS, 2 * (doc_id % 4 == 0))
        )
        return " ".join(rng.sample(words, len(words))) + rng.choice(".!")

    labels = make_labels(
        spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(300)]
    )
    return make_documents(spark, map(make_text, range(400))), labels


@pytest.fixture(scope="module")
def model(corpus):
    return train_toxicity_model(*corpus)


@pytest.mark.parametrize(
    "written, plain",
    [
        ("You 1d10t, you 1053r", "you idiot, you loser"),
        ("$tup!d w0rth1e55 fellow!", "stupid worthless fellow!"),
        ("you are a s t u p i d fellow", "you are a stupid fellow"),
        ("l.o.s.e.r and i-d-1-0-t", "loser and idiot"),
        ("stuuuuupid worthlesssss gooood fellow", "stupid worthless good fellow"),
        ("ＩＤＩＯＴ stu\u200bpid lоsеr", "idiot stupid loser"),
        (
            "stupid! call 555 0134 soon, $5 + 1 0 1",
            "stupid! call 555 0134 soon, $5 + 1 0 1",
        ),
        ("хорошо 😀", "хорошо 😀"),
    ],
)
def test_restores_obfuscated_text_and_preserves_plain_text(model, written, plain):
    assert model.deobfuscator.restore(pa.array([written])).to_pylist() == [plain]


def test_decoder_finds_minimum_cost_path(model):
    decoder = model.deobfuscator
    rng = np.random.default_rng(0)
    lengths = np.array([1, 6, 3, 5])
    symbols = rng.integers(0, 32, (lengths.sum(), 4)).astype(np.uint8)
    costs = rng.choice([0.5, 2, 6, np.inf], symbols.shape).astype(np.float32)
    costs[:, 0] = 0

    def compute_path_cost(start: int, path) -> float:
        ngram, cost = 0, 0.0
        for position, candidate in enumerate(path, start):
            cost += costs[position, candidate]
            if candidate != 3:
                ngram = (ngram << 5 | int(symbols[position, candidate])) % len(
                    decoder.gram_cost
                )
                cost += decoder.gram_cost[ngram]
        return cost

    best_paths = decoder.cheapest_readings(
        symbols, costs, lengths, np.zeros_like(lengths)
    )
    for start, length in zip(np.cumsum(lengths) - lengths, lengths):
        min_cost = min(
            compute_path_cost(start, path)
            for path in itertools.product(range(4), repeat=length)
        )
        assert compute_path_cost(
            start, best_paths[start : start + length]
        ) == pytest.approx(min_cost)


@settings(deadline=None, database=None)
@given(st.lists(st.text("aist01$! .-\né😀İ\0", max_size=40), min_size=1, max_size=5))
def test_deobfuscation_is_independent_of_batching(model, texts):
    restore = model.deobfuscator.restore
    unbatched = pa.concat_arrays([restore(pa.array([text])) for text in texts])
    assert restore(pa.array(texts)) == unbatched


@pytest.mark.parametrize("max_examples", [20_000, 150])
def test_classifies_unlabelled_documents_correctly(corpus, max_examples):
    docs, labels = corpus
    model = train_toxicity_model(docs, labels, max_examples)
    scores = collect_sorted_tuples(
        score_toxicity(docs.where("doc_id >= 300"), model), "doc_id", "score"
    )
    assert all((score >= 0.5) == (doc_id % 4 == 0) for doc_id, score in scores)


@pytest.mark.parametrize("changed_words", [0, 5])
def test_duplicates_of_long_toxic_text_cause_no_false_negatives_or_positives(
    spark, corpus, changed_words
):
    docs, labels = corpus
    filler = generate_text(
        0, 3000, "bry clo dwe fru gly kna plo sme tri zwo".split()
    ).split()

    def make_duplicate(doc_id: int) -> tuple[int, str]:
        changed_positions = Random(doc_id).sample(range(len(filler)), changed_words)
        words = (
            "good" if position in changed_positions else word
            for position, word in enumerate(filler)
        )
        return doc_id, " ".join([*words, "stupid", "idiot"])

    duplicates = make_documents_with_ids(spark, map(make_duplicate, range(1000, 1150)))
    model = train_toxicity_model(
        docs.union(duplicates), labels.union(duplicates.selectExpr("doc_id", "1"))
    )
    scores = collect_sorted_tuples(
        score_toxicity(docs.where("doc_id >= 300"), model), "doc_id", "score"
    )
    assert all((score >= 0.5) == (doc_id % 4 == 0) for doc_id, score in scores)
    assert model.scores(pa.array([" ".join(filler[:200])]))[0] < 0.5


def test_lexicon_covers_all_insults_in_training_data(spark):
    insults = [
        "".join(letters) for letters in itertools.permutations("bcdfghjkmnpqrvw", 3)
    ]
    texts = [f"{insult} " * 5 for insult in insults] + [
        generate_text(n, 20) for n in range(6000)
    ]
    labels = make_labels(spark, [(n, int(n < len(insults))) for n in range(len(texts))])
    model = train_toxicity_model(make_documents(spark, texts), labels)
    assert list(np.flatnonzero(model.scores(pa.array(texts)) >= 0.5)) == list(
        range(len(insults))
    )


def test_obfuscated_and_plain_insults_score_equally(model):
    plain_score, *obfuscated_scores = model.scores(
        pa.array(["idiot", "1d10t", "i d i o t", "idiooooot"])
    )
    assert plain_score > 0.5 and obfuscated_scores == [plain_score] * 3


def test_edge_case_rows_are_scored_without_truncation_and_preserve_columns(
    spark, model
):
    text_with_trailing_insult = f"{generate_text(1, 100_000)} you 1d10t"
    edge_cases = [
        (None, "loser"),
        (1, None),
        (2, ""),
        (3, "good"),
        (3, "good"),
        (4, text_with_trailing_insult),
    ]
    edge_cases += [(5, "x " * 200_000), (6, "a1" * 200_000), (7, "o" * 400_000)]
    docs = with_colliding_columns(
        make_documents_with_ids(spark, edge_cases), "score", "restored"
    )
    scored = score_toxicity(docs, model).toArrow()
    scores = collect_sorted_tuples(scored, "doc_id", "score")
    assert [doc_id for doc_id, score in scores if score >= 0.5] == [None, 4]
    assert len(scores) == len(edge_cases) and all(0 < score <= 1 for _, score in scores)
    assert preserves_colliding_columns(collect_rows(scored))
    deobfuscated_df = deobfuscate_texts(docs.where("doc_id < 3"), model.deobfuscator)
    assert collect_sorted_tuples(deobfuscated_df, "restored") == [("",), ("",)]


def test_training_handles_edge_case_labels_and_empty_tables(spark):
    docs = make_documents_with_ids(
        spark, [(1, "loser loser loser"), (2, "good"), (2, "good"), (3, None)]
    )
    labels = make_labels(spark, [(1, 1), (1, 0), (2, 0), (3, None), (None, 1), (9, 1)])
    texts = pa.array(["loser loser loser", "good", ""])
    assert list(train_toxicity_model(docs, labels).scores(texts) >= 0.5) == [
        True,
        False,
        False,
    ]
    for tables in ((docs, labels.limit(0)), (docs.limit(0), labels)):
        model = train_toxicity_model(*tables)
        assert model.scores(texts).max() < 0.01
        assert score_toxicity(docs.limit(0), model).count() == 0
