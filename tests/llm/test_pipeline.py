"""Tests for the corpus pipeline. The insults are synthetic test data."""

from collections import Counter

import pandas as pd
import pytest

import corpus_pipeline
from closebell.session import create_local_df
from tests.llm.corpus import (
    preserves_colliding_columns,
    generate_text,
    with_colliding_columns,
)
from tests.support import collect_rows

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
BENCHMARK_ITEM = generate_text(999, 20)

CLEAN_TEXTS = {doc_id: generate_text(doc_id, 100) for doc_id in range(40)}
CLEAN_TEXTS[40] = f"{generate_text(40, 900)} {BENCHMARK_ITEM}"
TOXIC_TEXTS = {
    doc_id: f"{generate_text(doc_id, 50)} you idiot" for doc_id in range(50, 60)
}
TOXIC_TEXTS[60] = f"{generate_text(60, 50)} you 1d10t"
DUPLICATE_TEXTS = {
    70: CLEAN_TEXTS[1],
    71: CLEAN_TEXTS[1].upper(),
    72: f"{CLEAN_TEXTS[2]} and more",
}
CONTAMINATED_TEXTS = {80: f"{generate_text(80, 100)} {BENCHMARK_ITEM}"}
DOCUMENTS = [
    (doc_id, text, "xx", f"source{doc_id % 3}", len(text))
    for doc_id, text in (
        CLEAN_TEXTS | TOXIC_TEXTS | DUPLICATE_TEXTS | CONTAMINATED_TEXTS
    ).items()
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labeled_ids = [*CLEAN_TEXTS, *range(50, 60)]
    labels = [int(doc_id in TOXIC_TEXTS) for doc_id in labeled_ids]
    pd.DataFrame({"doc_id": labeled_ids, "toxic": labels}).to_parquet(
        corpus_dir / "labels.parquet"
    )
    pd.DataFrame({"item_id": [1], "text": [BENCHMARK_ITEM]}).to_parquet(
        corpus_dir / "benchmark.parquet"
    )
    create_local_df(spark, DOCUMENTS, SCHEMA).write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    return str(corpus_dir)


def test_each_stage_drops_only_expected_rows_and_preserves_edge_cases_and_columns(
    spark, data_dir
):
    edge_cases = [
        (90, None, None, None, None),
        (91, "", "xx", None, 0),
        (None, "no id", None, "a", 5),
    ]
    edge_cases += [(92, generate_text(92, 100_000), "xx", "a", None), DOCUMENTS[5]]
    docs = create_local_df(spark, DOCUMENTS + edge_cases, SCHEMA)
    docs = with_colliding_columns(
        docs, "score", "kept", "spans", "contaminated", "identity"
    )
    remaining_ids = Counter(row[0] for row in DOCUMENTS + edge_cases)
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES,
        [[*TOXIC_TEXTS], [*DUPLICATE_TEXTS, 5], [*CONTAMINATED_TEXTS]],
    ):
        table = stage(spark, docs, data_dir).toArrow()
        remaining_ids -= Counter(dropped_ids)
        assert (
            Counter(table["doc_id"].to_pylist()) == remaining_ids
            and table.column_names == docs.columns
        )
        docs = spark.createDataFrame(table)
    mixed_df = corpus_pipeline.mix(spark, docs, data_dir)
    assert mixed_df.columns == docs.columns
    assert preserves_colliding_columns(
        collect_rows(corpus_pipeline.shard(spark, mixed_df, data_dir))
    )


def test_text_column_lookup_is_case_insensitive_but_prefers_exact_match(
    spark, data_dir
):
    docs = create_local_df(spark, DOCUMENTS, SCHEMA)
    uppercase_df = docs.withColumnRenamed("text", "TEXT")
    for input_df in (uppercase_df, docs.selectExpr(f"'{BENCHMARK_ITEM}' AS Text", "*")):
        filtered_df = corpus_pipeline.drop_contaminated(spark, input_df, data_dir)
        assert filtered_df.columns == input_df.columns and filtered_df.count() == len(
            DOCUMENTS
        ) - len(CONTAMINATED_TEXTS)


def test_run_upsamples_clean_documents_to_word_budget_and_shards_them(spark, data_dir):
    rows = collect_rows(corpus_pipeline.run(spark, data_dir))
    copy_counts = Counter(row["doc_id"] for row in rows)
    assert set(copy_counts) <= set(CLEAN_TEXTS) and max(copy_counts.values()) == 2
    clean_word_count = sum(len(text.split()) for text in CLEAN_TEXTS.values())
    assert sum(len(row["text"].split()) for row in rows) == pytest.approx(
        1.5 * clean_word_count, abs=100
    )
    assert len({(row["shard"], row["slot"]) for row in rows}) == len(rows)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_empty_input_produces_empty_output(spark, data_dir, name, stage):
    assert stage(spark, create_local_df(spark, [], SCHEMA), data_dir).count() == 0
