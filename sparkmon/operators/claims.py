"""Detect overstated claims that are not negated or qualified by the surrounding text."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from sparkmon.functions.sql import quote_identifiers, literal, present
from sparkmon.operators.grouping import extend

# Claims that a project usually cannot substantiate.
CLAIMS = (
    "production-ready",
    "production ready",
    "100% reproducible",
    "fully reproducible",
    "zero-downtime",
    "zero downtime",
    "battle-tested",
    "enterprise-grade",
    "infinitely scalable",
    "state-of-the-art",
)

# Phrases that make a claim acceptable when they appear on the same line.
QUALIFIERS = {
    "fully reproducible": ("within one machine", "on one machine", "same machine")
}

# Nearby phrases indicating that a claim is being negated or discussed rather than asserted.
NEGATIONS = (
    "not ",
    "no ",
    "never",
    "cannot",
    "can't",
    "would need",
    "would require",
    "unqualified",
    "do not",
    "don't",
    "is a claim about",
    "avoid",
    "refus",
    "stops short",
    "0 failed",
)

LINES_BEFORE = 1
LINES_AFTER = 2


def _contains_any(text_expr: str, phrases: Iterable[str]) -> str:
    """Return a SQL predicate that is true if the text contains any of the phrases (case-insensitive)."""
    pattern = "|".join(rf"\Q{phrase}\E" for phrase in phrases)
    return f"({text_expr} RLIKE {literal('(?i)' + pattern)})" if pattern else "FALSE"


def unqualified_claims(
    documents_df: DataFrame, id_cols: Sequence[str], text_col: str = "content"
) -> DataFrame:
    """Return one row per unqualified claim, with its ``line_no`` and ``phrase``.

    Skips questions, as well as table rows that answer 'no'.
    """
    newline_pattern, trailing_newline_pattern, table_row_pattern = (
        literal(pattern) for pattern in (r"\r?\n", r"\r?\n\z", r"\A\s*\|")
    )
    split_df = extend(
        documents_df.filter(_contains_any(text_col, CLAIMS)),
        lines=f"split(regexp_replace({text_col}, {trailing_newline_pattern}, ''), {newline_pattern})",
    )
    context_start = f"greatest(i - {LINES_BEFORE}, 0)"
    context_expr = f"array_join(slice(lines, {context_start} + 1, i - {context_start} + 1 + {LINES_AFTER}), ' ')"
    asserts_claim = f"""{_contains_any('line', CLAIMS)} AND NOT contains(line, '?')
        AND NOT (line RLIKE {table_row_pattern} AND {_contains_any('line', ['**no**'])}) AND NOT {_contains_any(context_expr, NEGATIONS)}"""
    phrases_expr = present(
        f"IF({_contains_any('line', [claim])} AND NOT {_contains_any('line', QUALIFIERS.get(claim, ()))}, {literal(claim)}, NULL)"
        for claim in CLAIMS
    )
    line_matches_expr = f"posexplode(transform(lines, (line, i) -> IF({asserts_claim}, {phrases_expr}, NULL))) AS (i, phrases)"
    lines_df = split_df.selectExpr(*quote_identifiers(id_cols), line_matches_expr)
    return lines_df.selectExpr(
        *quote_identifiers(id_cols), "i + 1 AS line_no", "explode(phrases) AS phrase"
    )
