import re
from random import Random

import pytest

from closebell.llm import frames
from closebell.llm.chosen_path import ChosenPathSearch
from closebell.llm.jaccard_join import drop_near_duplicates, jaccard_join
from tests.llm.corpus import (
    brute_force_components,
    make_documents,
    preserves_colliding_columns,
    generate_text,
    with_colliding_columns,
    make_documents_with_ids,
)
from tests.support import collect_rows, collect_sorted_tuples


def brute_force_jaccard_components(
    texts: list[str], threshold: float = 0.8
) -> list[tuple[int, int, int]]:
    def build_shingles(words: list[str]) -> set:
        return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}

    shingle_sets = [build_shingles(text.lower().split()) for text in texts]
    return brute_force_components(
        shingle_sets, lambda a, b: len(a & b) / len(a | b) >= threshold
    )


def apply_random_edits(text: str, num_edits: int, rng: Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def numbered_words(prefix: object, start: int, end: int) -> str:
    return " ".join(f"{prefix}w{i}" for i in range(start, end))


@pytest.mark.usefixtures("as_if_large")
def test_dense_groups_chains_and_shared_passages_match_brute_force(
    spark, monkeypatch, log
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    rng = Random(0)
    texts = [
        apply_random_edits(generate_text(1, 120), rng.randrange(4), rng)
        for _ in range(90)
    ]
    texts += [numbered_words("chain", 6 * step, 6 * step + 100) for step in range(40)]
    texts += [
        f"{generate_text(2, 30)} {generate_text(100 + n, 60)}" for n in range(100)
    ]
    rng.shuffle(texts)
    search = ChosenPathSearch(bucket_limit=12, task_limit=48)
    joined_df = jaccard_join(make_documents(spark, texts), search, block_sets=16)
    assert collect_sorted_tuples(
        joined_df, "doc_id", "class_id", "n_links"
    ) == brute_force_jaccard_components(texts)
    assert int(re.search(r"to a depth of (\d+)", log())[1]) > 1


def test_deduplication_keeps_lowest_id_per_class_in_loose_group(spark):
    rng = Random(1)
    texts = [
        apply_random_edits(generate_text(1, 150), rng.randrange(1, 5), rng)
        for _ in range(300)
    ]
    deduplicated_df = drop_near_duplicates(
        make_documents(spark, texts), block_sets=16, loose_groups=True
    )
    expected_ids = sorted(
        {(root,) for _, root, _ in brute_force_jaccard_components(texts)}
    )
    assert (
        collect_sorted_tuples(deduplicated_df, "doc_id") == expected_ids
        and len(expected_ids) > 1
    )


@pytest.mark.parametrize("recall", [0.9, 0.999])
def test_pairs_at_threshold_meet_recall_without_false_positives(spark, recall):
    # The second text shares 40 of the first text's 50 shingles in even pairs, and 39 in odd pairs.
    texts = [
        numbered_words(pair_id, 0, end)
        for pair_id in range(1000)
        for end in (54, 44 - pair_id % 2)
    ]
    joined_df = jaccard_join(
        make_documents(spark, texts), ChosenPathSearch(recall=recall)
    )
    matched_pair_ids = [
        doc_id // 2
        for (doc_id,) in collect_sorted_tuples(joined_df.where("NOT kept"), "doc_id")
    ]
    assert (
        all(pair_id % 2 == 0 for pair_id in matched_pair_ids)
        and len(matched_pair_ids) >= recall * 500 - 2
    )


def test_deeper_recursions_need_more_runs():
    search = ChosenPathSearch()
    assert search.recall_of([1]) == pytest.approx(0.8, abs=1e-4)
    assert search.recall_of([1] * 5) > 0.999 > search.recall_of([6] * 15)
    assert search.recall_of([6] * 15) > search.recall_of([6] * 5)


def test_assigns_classes_to_edge_case_rows(spark):
    long_text = generate_text(3, 150_000)
    edge_cases = [
        (None, "a b"),
        (1, None),
        (2, None),
        (3, " "),
        (4, "A  b"),
        (4, "A  b"),
        (5, "a\nb"),
    ]
    edge_cases += [
        (6, "a b"),
        (6, "other"),
        (7, long_text),
        (8, f"{long_text} end"),
        (9, long_text[: len(long_text) // 2]),
    ]
    docs = with_colliding_columns(
        make_documents_with_ids(spark, edge_cases), "kept", "class_id", "order"
    )
    assert collect_sorted_tuples(jaccard_join(docs)) == [
        *((doc_id, doc_id, 0, True) for doc_id in (1, 2, 3)),
        *((doc_id, 4, 2, doc_id == 4) for doc_id in (4, 5, 6)),
        (7, 7, 1, True),
        (8, 7, 1, False),
        (9, 9, 0, True),
    ]
    deduplicated = drop_near_duplicates(docs).toArrow()
    assert [doc_id for (doc_id,) in collect_sorted_tuples(deduplicated, "doc_id")] == [
        None,
        1,
        2,
        3,
        4,
        7,
        9,
    ]
    assert preserves_colliding_columns(collect_rows(deduplicated))
    assert jaccard_join(docs.limit(0)).count() == 0


@pytest.mark.parametrize(
    "options", [{"threshold": 0}, {"threshold": 0.05}, {"recall": 1}]
)
def test_rejects_infeasible_settings(options):
    with pytest.raises(ValueError):
        ChosenPathSearch(**options)
