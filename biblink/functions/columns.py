"""Scalar column expressions for publication records.

Everything here builds a ``Column`` from built-in Spark functions, so the
expressions stay inside whole-stage code generation and need no Python
worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The research-area taxonomy: each area and its four conference venues,
# matched exactly (case, spaces and suffixes count).
AREA_VENUES: dict[str, tuple[str, ...]] = {
    "Database": ("SIGMOD Conference", "VLDB", "ICDE", "PODS"),
    "Theory": ("STOC", "FOCS", "SODA", "ICALP"),
    "Systems": ("SIGCOMM", "ISCA", "HPCA", "PLDI"),
    "ML-AI": ("ICML", "NIPS", "AAAI", "IJCAI"),
}
UNKNOWN_AREA = "UNKNOWN"
# Area order used by the collaboration report (decade by decade, areas in this order).
AREA_ORDER: tuple[str, ...] = ("Database", "ML-AI", "Theory", "Systems")
# Tie-break order for an author's main area.
MAIN_AREA_ORDER: tuple[str, ...] = ("Database", "Theory", "Systems", "ML-AI")
# Decades covered by the average-collaborator report.
REPORT_DECADES: tuple[int, ...] = (1950, 1960, 1970, 1980, 1990, 2000, 2010)

_INT_TEXT = r"\A[+-]?[0-9]+\z"
_FOUR_DIGITS = r"\A[0-9]{4}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def area_of(venue: Column | str, taxonomy: dict[str, tuple[str, ...]] | None = None) -> Column:
    """Research area of a venue by exact match; ``UNKNOWN`` otherwise (null and '' included)."""
    venue = _col(venue)
    taxonomy = taxonomy or AREA_VENUES
    expr = None
    for area, venues in taxonomy.items():
        cond = venue.isin(list(venues))
        expr = F.when(cond, F.lit(area)) if expr is None else expr.when(cond, F.lit(area))
    return expr.otherwise(F.lit(UNKNOWN_AREA)) if expr is not None else F.lit(UNKNOWN_AREA)


def decade_of(year: Column | str) -> Column:
    """Decade of a year text: ``y - y % 10`` for an optional sign and ASCII digits
    that fit a 32-bit integer, truncated toward zero; 0 for anything else.

    White space is not trimmed, so ``' 1999'`` and ``'1999.0'`` give 0.
    """
    year = _col(year)
    y = F.when(year.rlike(_INT_TEXT), year.try_cast("int"))
    return F.coalesce(y - y % 10, F.lit(0)).cast("int")


def four_digit_year(year: Column | str) -> Column:
    """The year as an int when the text is exactly four ASCII digits, else null."""
    year = _col(year)
    return F.when(year.rlike(_FOUR_DIGITS), year.cast("int"))


def nonempty_names(authors: Column | str) -> Column:
    """The author list without null or '' entries, in order and with repeats; [] for null."""
    authors = _col(authors)
    return F.filter(
        F.coalesce(authors, F.array().cast("array<string>")),
        lambda x: x.isNotNull() & (x != F.lit("")),
    )


def team_size(authors: Column | str, distinct: bool = False) -> Column:
    """Number of non-empty names on a paper (repeats counted unless ``distinct``)."""
    names = nonempty_names(authors)
    if distinct:
        names = F.array_distinct(names)
    return F.size(names)


def title_words(title: Column | str) -> Column:
    """Maximal runs of Unicode letters and digits, lower-cased; [] for a null title."""
    title = _col(title)
    return F.filter(
        F.transform(F.split(F.coalesce(title, F.lit("")), r"[^\p{L}\p{Nd}]+"), lambda w: F.lower(w)),
        lambda w: w != F.lit(""),
    )
