import re
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from closebell.llm.decontamination import find_contamination, remove_spans
from closebell.llm.fm_index import FmIndex
from closebell.session import create_local_df
from tests.llm.corpus import (
    make_documents,
    preserves_colliding_columns,
    generate_text,
    with_colliding_columns,
    make_documents_with_ids,
)
from tests.support import collect_rows, collect_sorted_tuples


def make_benchmark(spark, items):
    return create_local_df(spark, items, "item_id bigint, text string")


def tokenize_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(
    text: str, items: list, window: int
) -> tuple[int, list[int], list[str]]:
    words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize_words(item_text))
        for item_id, item_text in items
        if tokenize_words(item_text)
    ):
        ngram_size = min(window, len(item_words))
        ngrams = [
            item_words[i : i + ngram_size]
            for i in range(len(item_words) - ngram_size + 1)
        ]
        for start in (
            i for i in range(len(words)) if words[i : i + ngram_size] in ngrams
        ):
            hit_positions.update(range(start, start + ngram_size))
            matched_ids.add(str(item_id))
    return len(words), sorted(hit_positions), sorted(matched_ids)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 5), min_size=1, max_size=200), st.data())
def test_fm_index_locates_all_occurrences(symbols, data):
    pattern = data.draw(st.lists(st.sampled_from(symbols), min_size=1, max_size=4))
    index = FmIndex(np.array(symbols))
    length = np.array([len(pattern)])
    (first,), (count,) = index.search(np.array(pattern), length, length)
    expected = [
        i for i in range(len(symbols)) if symbols[i : i + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(first, first + count))) == expected


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 300, "block_bytes": 100}])
def test_hits_match_brute_force_regardless_of_shard_and_block_size(spark, sizes):
    rng = Random(1)

    def generate_random_text(num_words: int) -> str:
        words = rng.choices(["a", "B", "b", "é", "É", "c3", "😀"], k=num_words)
        return "".join(
            word + rng.choice([" ", ", ", "\n", "_", "\0"]) for word in words
        )

    texts = [generate_random_text(rng.randrange(80)) for _ in range(60)]
    items = [
        (item_id, generate_random_text(rng.randint(2, 9))) for item_id in range(14)
    ]
    items += [(14, items[0][1]), (15, None), (16, "?!")]
    result_df = find_contamination(
        make_documents(spark, texts), make_benchmark(spark, items), 4, **sizes
    )
    for row in collect_rows(result_df):
        bounds = [(span["first_word"], span["end_word"]) for span in row["spans"]]
        hit_positions = [
            position for start, end in bounds for position in range(start, end)
        ]
        assert (
            row["n_words"],
            hit_positions,
            row["item_ids"],
        ) == brute_force_contamination(row["text"], items, 4)
        assert row["n_hit"] == len(hit_positions)
        assert all(
            previous[1] < current[0] for previous, current in zip(bounds, bounds[1:])
        )
        for span, (start, end) in zip(row["spans"], bounds):
            span_text = row["text"][span["start"] : span["end"]]
            assert tokenize_words(span_text) == tokenize_words(row["text"])[
                start:end
            ] and span_text == span_text.strip(", \n_\0")


def test_threshold_is_five_percent_and_matches_do_not_cross_documents(spark):
    item = generate_text(1, 13)
    halves = " ".join(item.split()[:6]), " ".join(item.split()[6:])
    texts = [
        f"{item} {generate_text(2, 247)}",
        f"{item} {generate_text(2, 248)}",
        *halves,
    ]
    docs = create_local_df(
        spark, enumerate(texts), "doc_id bigint, text string"
    ).coalesce(1)
    result_df = find_contamination(docs, make_benchmark(spark, [(7, item.upper())]))
    expected = [(0, 13, True), (1, 13, False), (2, 0, False), (3, 0, False)]
    assert (
        collect_sorted_tuples(result_df, "doc_id", "n_hit", "contaminated") == expected
    )


def test_remove_spans_deletes_matched_text(spark):
    docs = make_documents(spark, ["😀 One, two! é one two", "one", None])
    result_df = find_contamination(docs, make_benchmark(spark, [(1, "one two")]))
    cleaned_df = result_df.select("doc_id", remove_spans(F.col("text"), F.col("spans")))
    assert collect_sorted_tuples(cleaned_df) == [(0, "😀 ! é "), (1, "one"), (2, None)]


def test_edge_case_rows_each_get_a_result_and_preserve_columns(spark):
    edge_cases = [
        (None, "la"),
        (1, None),
        (2, ""),
        *[(3, "la la")] * 2,
        (4, "la " * 300_000 + "end"),
    ]
    docs = with_colliding_columns(
        make_documents_with_ids(spark, edge_cases), "spans", "n_hit", "contaminated"
    )
    benchmark = make_benchmark(spark, [(None, "la la"), (5, "la end"), (5, "la end")])
    result = find_contamination(docs, benchmark, shard_bytes=1000).toArrow()
    assert collect_sorted_tuples(
        result, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    ) == [
        (None, 1, 0, [], False),
        (1, 0, 0, [], False),
        (2, 0, 0, [], False),
        *[(3, 2, 2, [], True)] * 2,
        (4, 300_001, 300_001, ["5"], True),
    ]
    assert preserves_colliding_columns(collect_rows(result))
    assert find_contamination(docs.limit(0), benchmark).count() == 0
    assert find_contamination(docs, benchmark.limit(0)).where(
        "n_hit = 0"
    ).count() == len(edge_cases)
