"""Validate the operators on the sample tables against SQL, plain Python or held-out labels."""

import hashlib
import zlib

import pandas as pd
import pytest

from closebell.llm import queries
from closebell.sources.parquet import table_path
from tests.llm.test_token_counts import make_reference_counter
from tests.support import assert_same_table, run_duckdb


@pytest.fixture
def beside_documents(spark, sample_dir):
    def run_and_join_documents(query, data_dir: str = sample_dir) -> pd.DataFrame:
        docs = pd.read_parquet(table_path(sample_dir, "documents"))
        result = query(spark, data_dir).toArrow().to_pandas()
        assert sorted(result.doc_id) == sorted(docs.doc_id)
        return docs.merge(result)

    return run_and_join_documents


def hash_buckets(ids: pd.Series, num_buckets: int) -> pd.Series:
    return ids.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % num_buckets)


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_overlap,
        queries.near_duplicate_classes,
        queries.embedding_components,
    ],
)
def test_result_matches_reference_sql(spark, sample_dir, query):
    assert_same_table(
        query(spark, sample_dir),
        run_duckdb(sample_dir, queries.query_sql(query.__name__)),
    )


def test_toxicity_is_accurate_on_held_out_labels_without_leakage(
    beside_documents, sample_dir, tmp_path
):
    labels = pd.read_parquet(table_path(sample_dir, "labels"))
    result = beside_documents(queries.toxicity_scores)
    assert result.held_out.equals(hash_buckets(result.doc_id, 5) == 0)
    assert (
        result.merge(labels).query("held_out").eval("predicted == toxic").mean() >= 0.97
    )

    labels.loc[hash_buckets(labels.doc_id, 5) == 0, "toxic"] = 1
    labels.to_parquet(tmp_path / "labels.parquet")
    result[["doc_id", "text"]].to_parquet(tmp_path / "documents.parquet")
    assert beside_documents(queries.toxicity_scores, str(tmp_path)).score.equals(
        result.score
    )


def test_language_id_is_accurate_on_held_out_documents_without_leakage(
    beside_documents, tmp_path
):
    result = beside_documents(queries.document_languages)
    assert result.held_out.equals(hash_buckets(result.doc_id, 3) == 1)
    assert result.query("held_out").eval("lang == lang_pred").mean() >= 0.98

    masked_docs = result[["doc_id", "text"]].assign(
        lang=result.lang.mask(result.held_out, "xx")
    )
    masked_docs.to_parquet(tmp_path / "documents.parquet")
    assert beside_documents(queries.document_languages, str(tmp_path)).equals(result)


def test_sharding_reports_sizes_and_checksums_and_rebalances_only_to_new_shard(
    beside_documents,
):
    result = beside_documents(queries.document_shards)
    text_bytes = result.text.map(str.encode)
    assert result["size"].equals(text_bytes.map(len) + 16)
    assert result.text_crc32.equals(text_bytes.map(zlib.crc32))
    assert set(result.shard) == set(range(40))
    assert set(result.query("shard != grown_shard").grown_shard) == {40}


def test_source_mix_meets_all_targets(beside_documents):
    result = beside_documents(queries.source_mix)
    assert result["size"].equals(
        result.text.map(lambda text: len(text.encode().split()))
    )
    assert result.eval("0 <= taken <= 2 * size").all()
    by_source = result.groupby(["source", "source_size", "target"], as_index=False)
    source_totals = by_source[["size", "taken"]].sum()
    assert source_totals.eval("source_size == size and target <= 2 * size").all()
    assert source_totals.target.sum() == pytest.approx(1.5 * result["size"].sum())
    assert (source_totals.taken - source_totals.target).abs().max() <= 0.5


def test_token_counts_match_reference_tokenizer(beside_documents):
    result = beside_documents(queries.document_token_counts)
    assert result.n_tokens.equals(
        result.text.map(make_reference_counter(queries.TOKENIZER_FILE))
    )
    assert result.over_limit.equals(result.n_tokens > 1024)


@pytest.mark.parametrize(
    "query",
    [
        queries.toxicity_scores,
        queries.benchmark_overlap,
        queries.document_shards,
        queries.near_duplicate_classes,
        queries.document_languages,
        queries.source_mix,
        queries.document_secrets,
        queries.document_token_counts,
    ],
)
def test_handles_null_columns_and_invalid_utf8(spark, sample_dir, tmp_path, query):
    # The invalid UTF-8 byte sequences are synthetic test data.
    text_expr = "string(array(NULL, X'', X'61FF20C320', X'80206120F0')[id]) AS text"
    docs = spark.range(4).selectExpr(
        "id doc_id", text_expr, "string(NULL) lang", "string(NULL) source"
    )
    docs.coalesce(1).write.parquet(table_path(str(tmp_path), "documents"))
    for name in ("labels", "benchmark"):
        (tmp_path / f"{name}.parquet").symlink_to(table_path(sample_dir, name))
    assert sorted(query(spark, str(tmp_path)).toArrow()["doc_id"].to_pylist()) == [
        0,
        1,
        2,
        3,
    ]
