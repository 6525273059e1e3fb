"""Shared inputs of the bibliography jobs, and DuckDB text used by their SQL statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biblink.functions.columns import AREA_VENUES
from biblink.sources import tables


def all_papers(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """Both stored tables as one: kind, pub_key, title, venue, year, authors."""
    a = articles.select(F.lit("article").alias("kind"), "pub_key", "title",
                        F.col("journal").alias("venue"), "year", "authors")
    i = inproceedings.select(F.lit("inproceedings").alias("kind"), "pub_key", "title",
                             F.col("booktitle").alias("venue"), "year", "authors")
    return a.unionByName(i)


def read_bibliography(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.articles(spark, tables_dir), tables.inproceedings(spark, tables_dir)


# --- DuckDB text for the SQL statements that state what a job returns ---------------

def sql_area(col: str) -> str:
    """DuckDB CASE expression for the exact venue-to-area map."""
    whens = " ".join(
        f"WHEN {col} IN ({', '.join(repr(v) for v in venues)}) THEN '{area}'"
        for area, venues in AREA_VENUES.items())
    return f"(CASE {whens} ELSE 'UNKNOWN' END)"


def sql_decade(col: str) -> str:
    """DuckDB decade of a year text (optional sign and digits fitting an int, else 0)."""
    y = f"TRY_CAST({col} AS INTEGER)"
    return (f"(CASE WHEN regexp_full_match({col}, '[+-]?[0-9]+') AND {y} IS NOT NULL "
            f"THEN CAST({y} - {y} % 10 AS INTEGER) ELSE 0 END)")


def sql_year4(col: str) -> str:
    return f"(CASE WHEN regexp_full_match({col}, '[0-9]{{4}}') THEN CAST({col} AS INTEGER) END)"


def sql_names(col: str) -> str:
    """DuckDB list of the non-empty names of an author list ([] for null)."""
    return f"list_filter(coalesce({col}, []::VARCHAR[]), lambda x: x IS NOT NULL AND x <> '')"


SQL_ALL_PAPERS = (
    "(SELECT 'article' AS kind, pub_key, title, journal AS venue, year, authors FROM articles "
    "UNION ALL SELECT 'inproceedings' AS kind, pub_key, title, booktitle AS venue, year, authors "
    "FROM inproceedings)"
)
