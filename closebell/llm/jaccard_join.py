"""Joining documents with themselves by the Jaccard similarity of their word shingles.

Documents with equal shingles are collapsed first. The chosen-path search then works on summaries
of a few hundred bytes each, and only the texts of its candidates are read again and compared.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.llm.batches import map_texts
from closebell.llm.chosen_path import ChosenPathSearch
from closebell.llm.frames import prepare_join_side, deduplicate_by_id, pack_rows
from closebell.llm.links import (
    Comparison,
    LinkCounter,
    find_cluster_roots,
    assign_clusters,
    deduplicate_by_digest,
)
from closebell.llm.shingles import (
    SUMMARY_SCHEMA,
    compute_shingle_sets,
    jaccard_similarities,
    summarise,
)
from closebell.sources.parquet import materialize

BLOCK_SETS = 512

# A set fills one place in a block for this many shingles, and never less than one.
_SHINGLES_PER_SLOT = 512


def jaccard_join(
    docs: DataFrame,
    search: ChosenPathSearch = ChosenPathSearch(),
    shingle_words: int = 5,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Link documents whose shingles have a Jaccard similarity of the search's threshold or more.

    Gives one row per ``doc_id``: ``n_links``, the other documents linked directly; ``class_id``,
    the least id that links reach; and ``kept``, whether that is its own. Every link is verified on
    the whole texts. Words are parted by ASCII white space and compared in lower case.

    A text with fewer than ``shingle_words`` words is one shingle, and a null or blank one links
    with nothing. Rows that share an id are one document, with the least of their texts, and rows
    without an id are left out. An empty table stays empty, and other columns are ignored.
    """
    texts = deduplicate_by_id(_select_texts(docs), "id", "text")
    return _cluster_texts(
        texts, search, shingle_words, block_sets, LinkCounter.count
    ).selectExpr("id AS doc_id", "root AS class_id", "n_links", "id = root AS kept")


def drop_near_duplicates(
    docs: DataFrame,
    search: ChosenPathSearch = ChosenPathSearch(),
    shingle_words: int = 5,
    block_sets: int = BLOCK_SETS,
    loose_groups: bool = False,
) -> DataFrame:
    """Keep one row of each class of ``jaccard_join``, with all columns, and rows without an id.

    With ``loose_groups``, documents already known to share a class are not compared. That keeps the
    same rows and takes more jobs, but spares a huge group of loose variants most of its pairs.
    """
    named = deduplicate_by_id(docs, "doc_id", "text")
    find_links = LinkCounter.connect if loose_groups else LinkCounter.count
    classes = _cluster_texts(
        _select_texts(named), search, shingle_words, block_sets, find_links
    )
    dropped = prepare_join_side(classes.where("id != root").select("id"))
    kept = pack_rows(named).join(dropped, F.expr("row.doc_id = id"), "left_anti")
    return kept.select("row.*").union(docs.where("doc_id IS NULL"))


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.selectExpr("make_valid_utf8(text) AS text", "bigint(doc_id) AS id")


def _cluster_texts(
    texts: DataFrame,
    search: ChosenPathSearch,
    shingle_words: int,
    block_sets: int,
    find_links: Callable[[LinkCounter, DataFrame], DataFrame],
) -> DataFrame:
    threshold, seed = search.threshold, search.seed

    def summary(chunk: pa.Array, ids: pa.Array) -> tuple:
        return ids, *summarise(compute_shingle_sets(chunk, shingle_words), seed)

    def at_least(least: float) -> Comparison:
        return (
            lambda tile, *sides: jaccard_similarities(
                compute_shingle_sets(tile, shingle_words), *sides
            )
            >= least
        )

    rows = materialize(map_texts(texts, f"id bigint, {SUMMARY_SCHEMA}", summary))
    sets = deduplicate_by_digest(rows)
    closeness = at_least(threshold), at_least((1 + threshold) / 2)
    counter = LinkCounter(texts.toDF("value", "node"), *closeness, block_sets)
    compared = find_links(counter, _group_candidates(search.cells(sets), sets))
    return assign_clusters(rows, sets, compared, find_cluster_roots(compared))


def _group_candidates(cells: DataFrame, sets: DataFrame) -> DataFrame:
    """Group the candidates by the least anchor of their cells.

    Any grouping would be right. This one keeps most cells in one group, so most texts travel once.
    """
    nodes = cells.groupBy("node").agg(F.min("anchor"), F.collect_set("cell"))
    sizes = sets.selectExpr(
        "node", "copies", f"ceil(size / {_SHINGLES_PER_SLOT}) AS places"
    )
    return materialize(nodes.toDF("node", "group", "cells").join(sizes, "node"))
