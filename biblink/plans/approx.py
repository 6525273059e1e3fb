"""Approximate overviews that stay cheap on very large collections.

* Distinct authors per area and decade: HyperLogLog++ (``approx_count_distinct``),
  so each group keeps a fixed-size sketch instead of its set of names.
* Team-size quantiles: ``percentile_approx`` (a mergeable quantile summary).
* Frequent authors and title words: ``approx_top_k``, a mergeable summary of
  frequent items, so only one summary per task and group is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biblink.functions.columns import area_of, decade_of, team_size, title_words
from biblink.operators.authorship import authorships
from biblink.operators.topk import top_k, top_k_per_group
from biblink.plans.common import all_papers, read_bibliography
from biblink.sources import tables

# Relative standard deviation of the distinct-count sketch (about 1%).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summary: rank error about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000
# Items that a frequency summary tracks; counts are then well within 0.1% of all occurrences.
SUMMARY_CAPACITY = 10000


def frequent_values(df: DataFrame, item: str, k: int, keys: list[str] | None = None, capacity: int = SUMMARY_CAPACITY) -> DataFrame:
    """``keys..., item, est_count`` for about the 2 ``k`` most frequent values (of each group), from one bounded summary."""
    found = F.expr(f"approx_top_k(`{item}`, {max(2 * k, 1)}, {max(capacity, 2 * k)})")
    return (df.groupBy(*(keys or [])).agg(found.alias("found")).select(*(keys or []), F.inline("found"))
            .withColumnsRenamed({"item": item, "count": "est_count"}).where(F.col(item).isNotNull()))


def approx_distinct_authors_by_decade_area(inproceedings: DataFrame) -> DataFrame:
    """Exact paper counts and estimated distinct authors per area and decade."""
    labeled = inproceedings.select(area_of("booktitle").alias("area"), decade_of("year").alias("decade"),
                                   "authors")
    papers = labeled.groupBy("area", "decade").agg(F.count(F.lit(1)).alias("n_papers"))
    names = (authorships(labeled, keep=["area", "decade"]).groupBy("area", "decade")
             .agg(F.approx_count_distinct("author", DISTINCT_RSD).alias("est")))
    return (papers.join(names, ["area", "decade"], "left")
            .select("area", "decade", "n_papers",
                    F.coalesce("est", F.lit(0)).cast("double").alias("est_authors")))


def approx_distinct_authors_by_decade_area_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_authors_by_decade_area(tables.inproceedings(spark, tables_dir))


def approx_team_size_quantiles(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """Exact paper counts and approximate median, 90th and 99th percentile team size per kind."""
    sizes = all_papers(articles, inproceedings).select("kind", team_size("authors").alias("size"))
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = sizes.groupBy("kind").agg(F.count(F.lit(1)).alias("n_papers"), q.alias("q"))
    return out.select("kind", "n_papers", F.col("q")[0].cast("int").alias("p50"),
                      F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99"))


def approx_team_size_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_team_size_quantiles(*read_bibliography(spark, tables_dir))


def approx_top_authors(articles: DataFrame, inproceedings: DataFrame, k: int = 20,
                       capacity: int = SUMMARY_CAPACITY) -> DataFrame:
    """The k most frequent author names over both tables, with approximate counts."""
    rows = authorships(all_papers(articles, inproceedings).select("authors"))
    counts = frequent_values(rows, "author", k, capacity=capacity)
    return top_k(counts, [F.col("est_count").desc(), F.col("author").asc()], k)


def approx_top_authors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_top_authors(*read_bibliography(spark, tables_dir))


def approx_title_word_counts(inproceedings: DataFrame, k: int = 25,
                             capacity: int = SUMMARY_CAPACITY) -> DataFrame:
    """Up to k most frequent title words per area, with approximate counts."""
    words = inproceedings.select(area_of("booktitle").alias("area"),
                                 F.explode(title_words("title")).alias("word"))
    counts = frequent_values(words, "word", k, ["area"], capacity)
    best = top_k_per_group(counts, ["area"], [F.col("est_count").desc(), F.col("word").asc()], k)
    return best.select("area", "word", "est_count")


def approx_title_word_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_title_word_counts(tables.inproceedings(spark, tables_dir))
