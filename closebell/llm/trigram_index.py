"""An inverted trigram index for finding candidate documents for a regular expression.

See Cox, "Regular Expression Matching with a Trigram Index" (2012). Only DataFrame functions run on
the executors. Texts and patterns are both lower-cased, so one index serves both case-sensitive and
case-insensitive rules.
"""

import operator
import re
import warnings
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Subpatterns that exceed these expansion limits are treated as matching anything.
_MAX_CHAR_CLASS_SIZE = 8
_MAX_EXPANSIONS = 16

_REPEAT_OPCODES = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)


@dataclass(frozen=True)
class TrigramQuery:
    """A boolean AND or OR query over trigrams and nested queries."""

    needs_all: bool
    parts: frozenset["bytes | TrigramQuery"]

    def trigrams(self) -> set[bytes]:
        nested = (
            {part} if isinstance(part, bytes) else part.trigrams()
            for part in self.parts
        )
        return set().union(*nested)

    def holds_for(self, doc_trigrams: Column) -> Column:
        """Return whether an array of trigrams satisfies the query."""
        conditions = (
            (
                F.array_contains(doc_trigrams, part)
                if isinstance(part, bytes)
                else part.holds_for(doc_trigrams)
            )
            for part in self.parts
        )
        return reduce(operator.and_ if self.needs_all else operator.or_, conditions)


def build_trigram_postings(docs: DataFrame) -> DataFrame:
    """Return distinct (``trigram``, ``doc_id``) rows for the byte trigrams of lower-cased texts.

    When stored sorted by trigram, the postings serve later rules without rescanning the texts.
    When used directly, the optimiser filters out unqueried trigrams before the shuffle.
    """
    lowercased = docs.selectExpr("doc_id", "binary(lower(text)) AS bytes")
    starts = F.expr("explode(sequence(1, greatest(length(bytes) - 2, 1))) AS start")
    exploded = lowercased.select("*", starts).where("start + 2 <= length(bytes)")
    return exploded.selectExpr(
        "substring(bytes, start, 3) AS trigram", "doc_id"
    ).distinct()


def find_candidate_docs(
    postings: DataFrame, queries: Sequence[TrigramQuery]
) -> DataFrame:
    """Return each ``doc_id`` that satisfies any query, with per-query match flags in ``meets``."""
    query_trigrams = sorted(set().union(*(query.trigrams() for query in queries)))
    hits = postings.where(F.col("trigram").isin(query_trigrams)).groupBy("doc_id")
    match_flags = F.array(*(query.holds_for(F.col("trigrams")) for query in queries))
    hits = hits.agg(F.collect_set("trigram").alias("trigrams"))
    return hits.select("doc_id", match_flags.alias("meets")).where(
        F.array_contains("meets", True)
    )


def build_trigram_query(pattern: str) -> TrigramQuery | None:
    """Build a query that every matching text satisfies, or return None if no trigram is required.

    Java-only regex syntax also returns None.
    """
    try:
        with warnings.catch_warnings(action="error"):
            return _query_for_sequence(syntax.parse(pattern))
    except (re.error, FutureWarning):
        return None


def _query_for_sequence(nodes: Iterable[tuple]) -> TrigramQuery | None:
    """Expand each run of literal nodes and require all trigrams of at least one expansion."""
    clauses, literal_run = [], {""}
    for node in nodes:
        expansions = _expand_literals([node])
        if extended_run := _cross_concat(literal_run, expansions):
            literal_run = extended_run
            continue
        clauses += [
            _query_for_literals(literal_run),
            None if expansions else _query_for_node(*node),
        ]
        literal_run = expansions or {""}
    return _all_of([*clauses, _query_for_literals(literal_run)])


def _query_for_node(opcode: int, args: tuple) -> TrigramQuery | None:
    if opcode is syntax.SUBPATTERN or (opcode in _REPEAT_OPCODES and args[0] > 0):
        return _query_for_sequence(args[-1])
    if opcode is syntax.BRANCH:
        return _any_of([_query_for_sequence(branch) for branch in args[-1]])
    return None


def _expand_literals(nodes: Iterable[tuple]) -> set[str] | None:
    """Return all strings the nodes can match, lower-cased, or None if too many or not ASCII."""
    expansions = {""}
    for opcode, args in nodes:
        alternatives = [None]
        if opcode is syntax.LITERAL and " " <= chr(args) <= "~":
            alternatives = [{chr(args).lower()}]
        elif opcode is syntax.IN and (syntax.LITERAL, ord("[")) in args:
            raise re.error("Java may read this as a class inside a class")
        elif opcode is syntax.IN and len(args) <= _MAX_CHAR_CLASS_SIZE:
            alternatives = [_expand_literals([member]) for member in args]
        elif opcode is syntax.SUBPATTERN:
            alternatives = [_expand_literals(args[-1])]
        elif opcode is syntax.BRANCH:
            alternatives = [_expand_literals(branch) for branch in args[-1]]
        elif opcode in _REPEAT_OPCODES and args[:2] == (0, 1):
            alternatives = [{""}, _expand_literals(args[-1])]
        if None in alternatives or not (
            expansions := _cross_concat(expansions, set().union(*alternatives))
        ):
            return None
    return expansions


def _cross_concat(prefixes: set[str], suffixes: set[str] | None) -> set[str] | None:
    if suffixes is None or len(prefixes) * len(suffixes) > _MAX_EXPANSIONS:
        return None
    return {prefix + suffix for prefix in prefixes for suffix in suffixes}


def _query_for_literals(literals: set[str]) -> TrigramQuery | None:
    encoded = (literal.encode() for literal in literals)
    trigram_lists = (
        [text[i : i + 3] for i in range(len(text) - 2)] for text in encoded
    )
    return _any_of([_all_of(trigrams) for trigrams in trigram_lists])


def _all_of(parts: list) -> TrigramQuery | None:
    required = frozenset(parts) - {None}
    return TrigramQuery(True, required) if required else None


def _any_of(parts: list) -> TrigramQuery | None:
    return None if None in parts else TrigramQuery(False, frozenset(parts))
