"""Author occurrences and co-author pairs.

Author lists are arrays.  Unnesting uses ``explode``; pairs use ``posexplode``
followed by ``explode(slice(...))`` so that no row ever holds all pairs of a
large team, and the pair count per paper stays n(n-1)/2 as the question demands.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biblink.functions.columns import nonempty_names


def authorships(papers: DataFrame, keep: list[str] | None = None,
                authors_col: str = "authors") -> DataFrame:
    """One row per non-empty author occurrence: the ``keep`` columns plus ``author``.

    A name listed twice on one paper gives two rows.
    """
    keep = list(keep or [])
    return papers.select(*keep, F.explode(nonempty_names(authors_col)).alias("author"))


def paper_counts(authorship_rows: DataFrame, by: list[str] | None = None,
                 name: str = "n_papers") -> DataFrame:
    """Occurrences per author (and ``by`` columns); a partial-then-final hash aggregate."""
    keys = list(by or []) + ["author"]
    return authorship_rows.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def team_pairs(papers: DataFrame, names: Column, keep: list[str] | None = None) -> DataFrame:
    """(a, b) for every two entries of the array ``names``, the earlier one first."""
    keep = list(keep or [])
    with_names = papers.select(*keep, names.alias("_names"))
    first = with_names.select(*keep, "_names", F.posexplode("_names").alias("_i", "a"))
    rest = F.slice(F.col("_names"), F.col("_i") + 2, F.size("_names") - F.col("_i") - 1)
    return first.select(*keep, "a", F.explode(rest).alias("b"))


def positional_pairs(papers: DataFrame, keep: list[str] | None = None,
                     authors_col: str = "authors") -> DataFrame:
    """(a, b) for every pair of byline positions i < j after '' names are removed.

    (a, b) and (b, a) are different pairs, and a name repeated on a paper
    gives the self-pair (x, x).  Duplicates across papers are kept.
    """
    keep = list(keep or [])
    return team_pairs(papers, nonempty_names(authors_col), keep)


def unordered_pairs(papers: DataFrame, keep: list[str] | None = None,
                    authors_col: str = "authors") -> DataFrame:
    """(a, b) with a < b in binary order for every two different names of one paper.

    Each paper's names are de-duplicated first, so a pair appears once per paper.
    """
    keep = list(keep or [])
    names = F.array_sort(F.array_distinct(nonempty_names(authors_col)))
    return team_pairs(papers, names, keep)
