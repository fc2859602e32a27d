"""Text column expressions: positional score parsing and literal pattern tests.

All are built-in Spark expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def escape_like(term: str, escape: str = "\\") -> str:
    """Escape LIKE wildcards so `%` and `_` in a term match literally."""
    return term.replace(escape, escape * 2).replace("%", escape + "%").replace("_", escape + "_")


def contains_term(c: str | Column, term: str, ignore_case: bool = True) -> Column:
    """True when the text contains `term` literally; NULL text gives NULL.

    Written as LIKE so that a case-sensitive test can be pushed to the scan.
    """
    pattern = f"%{escape_like(term)}%"
    col = _col(c)
    return col.ilike(pattern) if ignore_case else col.like(pattern)


def first_match_label(c: str | Column, rules, ignore_case: bool = True) -> Column:
    """The label of the first (label, term) rule whose term the text contains; NULL if none."""
    expr = None
    for label, term in rules:
        cond = contains_term(c, term, ignore_case)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def text_before(c: str | Column, marker: str) -> Column:
    """Text before the first `marker`, untrimmed; NULL when the marker is absent."""
    col = _col(c)
    p = F.instr(col, marker)
    return F.when(p > 0, F.substring(col, F.lit(1), p - 1))


def bracket_positions(c: str | Column) -> tuple[Column, Column, Column]:
    """1-based positions of the first '(', '=' and ')' (0 when absent)."""
    col = _col(c)
    return F.instr(col, "("), F.instr(col, "="), F.instr(col, ")")


def percentile_length(c: str | Column) -> Column:
    """Length of the percentile text: from two characters after '=' up to ')'."""
    _, e, close = bracket_positions(c)
    return close - e - 2


def text_between(c: str | Column) -> Column:
    """The percentile text: starts two characters after the first '=', ends before the first ')'.

    A zero length gives '' and a negative one (no ')' or ')' before '=') NULL.
    """
    col = _col(c)
    _, e, _ = bracket_positions(col)
    length = percentile_length(col)
    return F.when(length == 0, F.lit("")).when(length > 0, F.substring(col, e + 2, length))


def frailty_score_text(c: str | Column, strict: bool = False) -> Column:
    """Score part of a frailty entry such as '0.21 (pct = 85)' -> '0.21 '."""
    col = _col(c)
    score = text_before(col, "(")
    if strict:
        score = F.when(
            col.isNotNull() & (F.instr(col, "(") == 0),
            F.raise_error(F.concat(F.lit("frailty entry has no '(': "), col)),
        ).otherwise(score)
    return score


def frailty_percentile_text(c: str | Column, strict: bool = False) -> Column:
    """Percentile part of a frailty entry such as '0.21 (pct = 85)' -> '85'."""
    col = _col(c)
    pct = text_between(col)
    if strict:
        pct = F.when(
            col.isNotNull() & (percentile_length(col) < 0),
            F.raise_error(F.concat(F.lit("malformed frailty percentile: "), col)),
        ).otherwise(pct)
    return pct


def frailty_parse_failure(c: str | Column) -> Column:
    """First reason a frailty entry gives no usable score or percentile; NULL when it parses."""
    col = _col(c)
    p, _, _ = bracket_positions(col)
    length = percentile_length(col)
    return (
        F.when(col.isNull(), F.lit("null value"))
        .when(p == 0, F.lit("no bracket"))
        .when(length < 0, F.lit("bad percentile"))
        .when(length == 0, F.lit("empty percentile"))
    )


def clean_code(c: str | Column) -> Column:
    """A code with all white space and dots removed and ASCII letters upper-cased."""
    lower = "abcdefghijklmnopqrstuvwxyz"
    stripped = F.regexp_replace(_col(c), r"[\s.]", "")
    return F.translate(stripped, lower, lower.upper())


def sorted_join(pairs: Column, sep: str = ", ") -> Column:
    """Join an array of (value, n) structs into text, each value n times, in value order.

    Used to build code lists from per-value counts, so a list never needs the
    raw rows of a group in one place.
    """
    ordered = F.array_sort(pairs)
    repeated = F.transform(ordered, lambda x: F.array_repeat(x.getField("value"), x.getField("n").cast("int")))
    return F.concat_ws(sep, F.flatten(repeated))


def number_in(text: str) -> Column:
    """Digits with an optional point as a number, NULL for any other text.

    A cast alone would also take `NaN`, `inf`, `1e3` and `1d`.
    """
    plain = F.trim(F.col(text))
    return F.when(plain.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"), plain.try_cast("double"))
