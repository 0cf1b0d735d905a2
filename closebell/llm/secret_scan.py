"""Scan text for credentials with a trigram index, using only built-in DataFrame functions.

Each rule's regex runs only on candidate documents that pass the trigram prefilter. A rule with no
required trigrams runs on every document.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.functions.evaluation import evaluate_once
from closebell.llm.frames import prepare_join_side, pack_rows
from closebell.llm.trigram_index import (
    find_candidate_docs,
    build_trigram_postings,
    build_trigram_query,
)


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that reports the leftmost, non-overlapping matches of a Java regex.

    The pattern must not match the empty string. A match is reported only if its capture ``group``
    (the whole match by default) has at least ``min_length`` characters.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        min_length=12,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*"
    ),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_login", r"://[^\s:/@]{1,64}:[^\s:/@]{3,128}@"),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    postings: DataFrame | None = None,
) -> DataFrame:
    """Add or replace a ``secrets`` column with the ``kind``, ``start`` and ``end`` of each match.

    Offsets are zero-based code point positions in the full ``text``, with exclusive ends. Matches
    are sorted by start offset, then by rule order, and matches from different rules may overlap.
    Pass ``postings`` to reuse the stored output of ``build_trigram_postings`` for these documents.

    Null or empty text has no matches. Rows with the same ``doc_id``, including null, share postings
    but are verified individually. Empty input produces empty output.
    """
    if not rules:
        raise ValueError("There must be at least one rule")
    queries = {
        rule: query for rule in rules if (query := build_trigram_query(rule.pattern))
    }
    df = pack_rows(docs.drop("secrets"))
    if queries:
        postings = build_trigram_postings(docs) if postings is None else postings
        candidates = prepare_join_side(
            find_candidate_docs(postings, list(queries.values()))
        )
        df = df.join(candidates, F.expr("row.doc_id <=> doc_id"), "left")
    is_candidate = {rule: F.col("meets")[i] for i, rule in enumerate(queries)}

    text, rule_spans = F.col("row.text"), []
    for rule_idx, rule in enumerate(rules):
        spans = F.when(
            text.rlike(rule.pattern), _find_match_spans(text, rule, rule_idx)
        )
        rule_spans.append(
            F.when(is_candidate[rule], spans) if rule in is_candidate else spans
        )
    kinds = F.lit([rule.kind for rule in rules])
    secrets = F.transform(
        F.sort_array(F.flatten(F.array_compact(F.array(*rule_spans)))),
        lambda span: F.struct(
            kinds[span["rule"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        ),
    )
    return df.select("row", evaluate_once(secrets).alias("secrets")).select(
        "row.*", "secrets"
    )


def _find_match_spans(text: Column, rule: SecretRule, rule_idx: int) -> Column:
    """Return the spans of a rule's matches.

    Spark returns the matches and the gaps between them, so offsets come from summing their lengths.
    """

    def match_lengths(group: int) -> Column:
        return F.transform(
            F.regexp_extract_all(text, F.lit(rule.pattern), group), F.length
        )

    def build_span(end: Column, match: Column) -> Column:
        start = (end - match["whole"]).alias("start")
        span = F.struct(start, F.lit(rule_idx).alias("rule"), end.alias("end"))
        return F.when(match["judged"] >= rule.min_length, span)

    offset_deltas = F.zip_with(
        F.split(text, rule.pattern), match_lengths(0), lambda gap, n: F.length(gap) + n
    )
    matches = F.arrays_zip(
        match_lengths(0).alias("whole"), match_lengths(rule.group).alias("judged")
    )
    return F.array_compact(F.zip_with(_prefix_sums(offset_deltas), matches, build_span))


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums in O(n log n) by adding the array to itself shifted by 1, 2, 4, etc."""

    def add_shifted(sums: Column, shift: Column) -> Column:
        next_sums = F.transform(
            sums, lambda x, i: x + F.ifnull(F.get(sums, i - shift), F.lit(0))
        )
        return F.when(shift < F.size(sums), next_sums).otherwise(sums)

    shifts = F.expr(f"array({', '.join(str(1 << power) for power in range(31))})")
    return F.aggregate(shifts, values, add_shifted)
