import os
import shutil
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from closebell.llm import token_counts
from closebell.llm.token_counts import count_tokens
from closebell.llm.tokenizer_files import TokenizerFile
from closebell.sources.files import FileSystem
from tests.llm.corpus import (
    make_documents,
    generate_text,
    with_colliding_columns,
    make_documents_with_ids,
)
from tests.support import collect_sorted_tuples

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"

EDGE_CASE_FRAGMENTS = [
    *" \n\t\xa0\u2003\x85\x1c\0'.,a1éà×😀",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
]


def get_tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def make_reference_counter(name: str):
    if name == PIECES:
        model = sentencepiece.SentencePieceProcessor(
            model_file=get_tokenizer_path(name)
        )
        return lambda text: len(model.encode(text))
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.fixture(scope="module")
def both_counters():
    return TokenizerFile.read(
        get_tokenizer_path(BYTE_LEVEL)
    ).counter(), make_reference_counter(BYTE_LEVEL)


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
    )
)
def test_per_word_counting_matches_full_text_encoding(both_counters, texts):
    counter, reference_counter = both_counters
    assert counter(pa.array(texts)).tolist() == list(map(reference_counter, texts))


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL, PIECES])
def test_edge_case_counts_match_reference_tokenizer(spark, tmp_path, name):
    edge_cases = [
        (None, "no id"),
        (1, None),
        (2, ""),
        *[(3, "a <|endoftext|> <s> é")] * 2,
    ]
    edge_cases.append((4, generate_text(1, 60_000)))
    docs = with_colliding_columns(
        make_documents_with_ids(spark, edge_cases), "content", "n_tokens"
    )
    reference_counter = make_reference_counter(name)
    counts = count_tokens(docs, get_tokenizer_path(name), tmp_path)
    expected = [
        (doc_id, len((text or "").encode()), reference_counter(text or ""))
        for doc_id, text in edge_cases
    ]
    assert collect_sorted_tuples(counts, "doc_id", "n_bytes", "n_tokens") == expected
    assert (
        count_tokens(
            docs.limit(0), get_tokenizer_path(name), tmp_path / "unused"
        ).count()
        == 0
    )


@pytest.mark.parametrize("few_misses", [1_000_000, 0])
@pytest.mark.usefixtures("as_if_large")
def test_only_distinct_cache_misses_are_encoded_and_cached(
    spark, tmp_path, log, monkeypatch, few_misses
):
    monkeypatch.setattr(token_counts, "MAX_BROADCAST_ROWS", few_misses)
    runs = [
        (["a b"] * 50 + ["c"], 2),
        (["a b", "d e f", "d e f"], 1),
        (["c", "d e f"], 0),
    ]
    for texts, expected_misses in runs:
        counts = count_tokens(
            make_documents(spark, texts), get_tokenizer_path(BYTE_LEVEL), tmp_path
        )
        expected = [(doc_id, len(text.split())) for doc_id, text in enumerate(texts)]
        assert collect_sorted_tuples(counts, "doc_id", "n_tokens") == expected
        assert log().endswith(
            f"Encoded {expected_misses} texts that were not in the cache"
        )
    assert collect_sorted_tuples(tmp_path, "n_tokens") == [(1,), (2,), (3,)]


def test_cache_is_keyed_by_normalised_content_and_tokenizer(spark, tmp_path):
    docs = make_documents(spark, ["Two  WORDS", "two  words"])
    for name in (BYTE_LEVEL, WORD_LEVEL):
        counts = count_tokens(
            docs, get_tokenizer_path(name), tmp_path, normalise=F.lower
        )
        assert (
            collect_sorted_tuples(counts, "n_tokens")
            == [(make_reference_counter(name)("two  words"),)] * 2
        )
    assert collect_sorted_tuples(tmp_path, "n_tokens") == [(2,), (3,)]


def test_deduplicates_cache_entries_from_concurrent_runs(spark, tmp_path):
    docs = make_documents(spark, ["a b", "c d e"])
    count_tokens(docs.where("doc_id = 0"), get_tokenizer_path(BYTE_LEVEL), tmp_path)
    (run_dir,) = tmp_path.glob("tokenizer=*/run=*")
    shutil.copytree(run_dir, run_dir.with_name("run=other"))
    counts = count_tokens(docs, get_tokenizer_path(BYTE_LEVEL), tmp_path)
    assert collect_sorted_tuples(counts, "doc_id", "n_tokens") == [(0, 2), (1, 3)]
    assert not any(run_dir.name in file for file in counts.inputFiles())


def test_failed_run_adds_no_cache_entries(spark, tmp_path, monkeypatch):
    def failing_move(*args):
        raise OSError("stopped")

    docs = make_documents(spark, ["a b"])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(FileSystem, "move", failing_move)
        count_tokens(docs, get_tokenizer_path(BYTE_LEVEL), tmp_path)
    count_tokens(docs, get_tokenizer_path(BYTE_LEVEL), tmp_path)
    assert collect_sorted_tuples(tmp_path, "n_tokens") == [(2,)]
