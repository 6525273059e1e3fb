"""Author, venue and decade questions over the stored journal and conference tables.

Every job groups by its output key once, so each is a single shuffle of
(pre-aggregated) rows; author lists are unnested with ``explode`` and counted
with partial-then-final hash aggregation, so a very prolific author is summed
map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from biblink.functions.columns import (
    AREA_VENUES,
    MAIN_AREA_ORDER,
    UNKNOWN_AREA,
    area_of,
    decade_of,
    four_digit_year,
    nonempty_names,
    team_size,
    title_words,
)
from biblink.functions.text import collapse_white_space, nfkc
from biblink.operators.authorship import authorships, paper_counts
from biblink.operators.similarity import similar_pairs
from biblink.operators.topk import top_k, top_k_per_group
from biblink.plans.common import (
    SQL_ALL_PAPERS,
    all_papers,
    read_bibliography,
    sql_area,
    sql_decade,
    sql_names,
    sql_year4,
)
from biblink.sinks.reports import format_lines, write_report_lines
from biblink.sources import tables

# --------------------------------------------------------------------------------------
# Area labels


def label_areas(inproceedings: DataFrame, taxonomy: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """Every conference paper with its research area from the exact venue map.

    ``taxonomy`` maps each area to its venues (the built-in four areas by
    default).  Re-labelling an already labelled table gives the same rows: an
    existing ``area`` column is replaced, never duplicated.
    """
    base = inproceedings.drop("area") if "area" in inproceedings.columns else inproceedings
    return base.withColumn("area", area_of("booktitle", taxonomy))


LABEL_AREAS_SQL = f"SELECT *, {sql_area('booktitle')} AS area FROM inproceedings"


def label_areas_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return label_areas(tables.inproceedings(spark, tables_dir))


# --------------------------------------------------------------------------------------
# Top authors


def _area_authorships(inproceedings: DataFrame) -> DataFrame:
    return authorships(label_areas(inproceedings).select("area", "authors"), keep=["area"])


def top_authors_by_area(inproceedings: DataFrame, area: str = "Database", k: int = 20) -> DataFrame:
    """The ``k`` most prolific conference authors of one area (ties by name).

    The area filter is a venue ``IN`` list, so it reaches the Parquet scan.
    """
    venues = AREA_VENUES.get(area)
    papers = inproceedings.filter(F.col("booktitle").isin(list(venues))) if venues else \
        label_areas(inproceedings).filter(F.col("area") == area)
    counts = paper_counts(authorships(papers.select("authors")))
    return top_k(counts, [F.col("n_papers").desc(), F.col("author").asc()], k)


TOP_AUTHORS_BY_AREA_SQL = f"""
SELECT author, count(*) AS n_papers
FROM (SELECT unnest({sql_names('authors')}) AS author FROM inproceedings
      WHERE {sql_area('booktitle')} = 'Database')
GROUP BY author ORDER BY n_papers DESC, author LIMIT 20
"""


def top_authors_by_area_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_authors_by_area(tables.inproceedings(spark, tables_dir))


def write_top_authors_report(top: DataFrame, path: str) -> None:
    """Write the rows of :func:`top_authors_by_area` as ``author<tab>n_papers`` lines, the most prolific first."""
    write_report_lines(format_lines(top, ["author", "n_papers"]), path, order=[F.desc("n_papers"), "author"])


def top_authors_all_areas(inproceedings: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most prolific authors of each of the four areas, ranked 1..k."""
    rows = _area_authorships(inproceedings).filter(F.col("area") != UNKNOWN_AREA)
    counts = paper_counts(rows, by=["area"])
    ranked = top_k_per_group(counts, ["area"], [F.col("n_papers").desc(), F.col("author").asc()], k)
    return ranked.select("area", F.col("rank").cast("int").alias("rank"), "author", "n_papers")


TOP_AUTHORS_ALL_AREAS_SQL = f"""
SELECT area, CAST(rnk AS INTEGER) AS rank, author, n_papers FROM (
  SELECT area, author, n_papers,
         row_number() OVER (PARTITION BY area ORDER BY n_papers DESC, author) AS rnk
  FROM (SELECT area, author, count(*) AS n_papers
        FROM (SELECT {sql_area('booktitle')} AS area, unnest({sql_names('authors')}) AS author
              FROM inproceedings)
        WHERE area <> 'UNKNOWN' GROUP BY area, author))
WHERE rnk <= 20
"""


def top_authors_all_areas_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_authors_all_areas(tables.inproceedings(spark, tables_dir))


def top_authors_by_area_decade(inproceedings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most prolific conference authors of each area in each decade, ranked 1..k.

    Areas come from the exact venue map (unmapped venues are left out) and
    decades from the year text (a year that is not a plain integer falls to
    decade 0).  Counts are per author occurrence; ties break by name.  The
    per-group limit is applied within each input partition before the
    shuffle, so no group ships more than ``k`` rows per partition.
    """
    papers = label_areas(inproceedings).filter(F.col("area") != UNKNOWN_AREA).select(
        "area", decade_of("year").alias("decade"), "authors")
    counts = paper_counts(authorships(papers, keep=["area", "decade"]), by=["area", "decade"])
    ranked = top_k_per_group(counts, ["area", "decade"],
                             [F.col("n_papers").desc(), F.col("author").asc()], k)
    return ranked.select("area", "decade", F.col("rank").cast("int").alias("rank"), "author", "n_papers")


TOP_AUTHORS_BY_AREA_DECADE_SQL = f"""
SELECT area, decade, CAST(rnk AS INTEGER) AS rank, author, n_papers FROM (
  SELECT area, decade, author, n_papers,
         row_number() OVER (PARTITION BY area, decade ORDER BY n_papers DESC, author) AS rnk
  FROM (SELECT area, decade, author, count(*) AS n_papers
        FROM (SELECT {sql_area('booktitle')} AS area, {sql_decade('year')} AS decade,
                     unnest({sql_names('authors')}) AS author
              FROM inproceedings)
        WHERE area <> 'UNKNOWN' GROUP BY area, decade, author))
WHERE rnk <= 10
"""


def top_authors_by_area_decade_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_authors_by_area_decade(tables.inproceedings(spark, tables_dir))


# --------------------------------------------------------------------------------------
# Journal against conference output


def author_paper_counts(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """Journal and conference occurrences of every author name (0 when none).

    One union and one grouped aggregate with two conditional counts; it
    replaces two separate counts joined by an outer join.
    """
    rows = authorships(all_papers(articles, inproceedings).select("kind", "authors"), keep=["kind"])
    return rows.groupBy("author").agg(
        F.count_if(F.col("kind") == "article").alias("n_journal"),
        F.count_if(F.col("kind") == "inproceedings").alias("n_conference"),
    )


AUTHOR_PAPER_COUNTS_SQL = f"""
SELECT author, count(*) FILTER (WHERE kind = 'article') AS n_journal,
       count(*) FILTER (WHERE kind = 'inproceedings') AS n_conference
FROM (SELECT kind, unnest({sql_names('authors')}) AS author FROM {SQL_ALL_PAPERS})
GROUP BY author
"""


def author_paper_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return author_paper_counts(*read_bibliography(spark, tables_dir))


def journal_leaning_authors(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """Authors with strictly more journal than conference papers, with both counts."""
    counts = author_paper_counts(articles, inproceedings)
    return counts.filter(F.col("n_journal") > F.col("n_conference"))


JOURNAL_LEANING_AUTHORS_SQL = f"SELECT * FROM ({AUTHOR_PAPER_COUNTS_SQL}) WHERE n_journal > n_conference"


def journal_leaning_authors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journal_leaning_authors(*read_bibliography(spark, tables_dir))


def journal_leaning_author_count(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """One row: how many authors wrote strictly more journal than conference papers."""
    return journal_leaning_authors(articles, inproceedings).agg(F.count(F.lit(1)).alias("n_authors"))


JOURNAL_LEANING_AUTHOR_COUNT_SQL = f"SELECT count(*) AS n_authors FROM ({JOURNAL_LEANING_AUTHORS_SQL})"


def journal_leaning_author_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journal_leaning_author_count(*read_bibliography(spark, tables_dir))


# --------------------------------------------------------------------------------------
# Area profiles


def author_area_profile(inproceedings: DataFrame) -> DataFrame:
    """Per conference author: occurrences in each area and the area they publish most in.

    Ties for the main area go to the first of Database, Theory, Systems, ML-AI;
    the main area is null when all four known-area counts are 0.
    """
    rows = _area_authorships(inproceedings)
    cols = {"Database": "n_database", "Theory": "n_theory", "Systems": "n_systems",
            "ML-AI": "n_ml_ai", UNKNOWN_AREA: "n_unknown"}
    prof = rows.groupBy("author").agg(
        *[F.count_if(F.col("area") == a).alias(c) for a, c in cols.items()])
    n = len(MAIN_AREA_ORDER)
    best = F.greatest(*[
        F.struct(F.col(cols[a]).alias("n"), F.lit(n - i).alias("p"), F.lit(a).alias("area"))
        for i, a in enumerate(MAIN_AREA_ORDER)])
    main = F.when(best["n"] > 0, best["area"])
    return prof.select("author", *cols.values(), main.alias("main_area"))


AUTHOR_AREA_PROFILE_SQL = f"""
SELECT author, n_database, n_theory, n_systems, n_ml_ai, n_unknown,
  CASE WHEN greatest(n_database, n_theory, n_systems, n_ml_ai) = 0 THEN NULL
       WHEN n_database = greatest(n_database, n_theory, n_systems, n_ml_ai) THEN 'Database'
       WHEN n_theory = greatest(n_database, n_theory, n_systems, n_ml_ai) THEN 'Theory'
       WHEN n_systems = greatest(n_database, n_theory, n_systems, n_ml_ai) THEN 'Systems'
       ELSE 'ML-AI' END AS main_area
FROM (SELECT author,
        count(*) FILTER (WHERE area = 'Database') AS n_database,
        count(*) FILTER (WHERE area = 'Theory') AS n_theory,
        count(*) FILTER (WHERE area = 'Systems') AS n_systems,
        count(*) FILTER (WHERE area = 'ML-AI') AS n_ml_ai,
        count(*) FILTER (WHERE area = 'UNKNOWN') AS n_unknown
      FROM (SELECT {sql_area('booktitle')} AS area, unnest({sql_names('authors')}) AS author
            FROM inproceedings)
      GROUP BY author)
"""


def author_area_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return author_area_profile(tables.inproceedings(spark, tables_dir))


def multi_area_authors(inproceedings: DataFrame) -> DataFrame:
    """Authors with conference papers in two or more of the four known areas."""
    rows = _area_authorships(inproceedings).filter(F.col("area") != UNKNOWN_AREA)
    per = rows.groupBy("author").agg(F.array_sort(F.collect_set("area")).alias("areas"))
    return (per.select("author", F.size("areas").cast("int").alias("n_areas"), "areas")
            .filter(F.col("n_areas") >= 2))


MULTI_AREA_AUTHORS_SQL = f"""
SELECT author, CAST(len(areas) AS INTEGER) AS n_areas, areas FROM (
  SELECT author, list_sort(list_distinct(list(area))) AS areas
  FROM (SELECT {sql_area('booktitle')} AS area, unnest({sql_names('authors')}) AS author
        FROM inproceedings)
  WHERE area <> 'UNKNOWN' GROUP BY author)
WHERE len(areas) >= 2
"""


def multi_area_authors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return multi_area_authors(tables.inproceedings(spark, tables_dir))


def author_career_span(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """First and last four-digit publication year and distinct paper count per author.

    Names are de-duplicated per paper before unnesting; keys are unique per
    table, so (kind, pub_key, author) is distinct without another shuffle.
    """
    papers = all_papers(articles, inproceedings).select(
        four_digit_year("year").alias("y"),
        F.explode(F.array_distinct(nonempty_names("authors"))).alias("author"))
    out = papers.groupBy("author").agg(
        F.count(F.lit(1)).alias("n_papers"),
        F.min("y").alias("first_year"), F.max("y").alias("last_year"))
    return out.withColumn("span_years", (F.col("last_year") - F.col("first_year")).cast("int"))


AUTHOR_CAREER_SPAN_SQL = f"""
SELECT author, count(*) AS n_papers, min(y) AS first_year, max(y) AS last_year,
       CAST(max(y) - min(y) AS INTEGER) AS span_years
FROM (SELECT DISTINCT kind, pub_key, {sql_year4('year')} AS y,
             unnest(list_distinct({sql_names('authors')})) AS author FROM {SQL_ALL_PAPERS})
GROUP BY author
"""


def author_career_span_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return author_career_span(*read_bibliography(spark, tables_dir))


def solo_paper_share_by_area(inproceedings: DataFrame) -> DataFrame:
    """Per area: papers, single-author papers, papers without authors, and the solo share."""
    size = team_size("authors", distinct=True)
    out = label_areas(inproceedings).groupBy("area").agg(
        F.count(F.lit(1)).alias("n_papers"),
        F.count_if(size == 1).alias("n_solo"),
        F.count_if(size == 0).alias("n_no_author"))
    return out.withColumn("solo_share", F.col("n_solo") / F.col("n_papers"))


SOLO_PAPER_SHARE_BY_AREA_SQL = f"""
SELECT area, count(*) AS n_papers, count(*) FILTER (WHERE sz = 1) AS n_solo,
       count(*) FILTER (WHERE sz = 0) AS n_no_author,
       (count(*) FILTER (WHERE sz = 1))::DOUBLE / count(*) AS solo_share
FROM (SELECT {sql_area('booktitle')} AS area, len(list_distinct({sql_names('authors')})) AS sz
      FROM inproceedings)
GROUP BY area
"""


def solo_paper_share_by_area_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return solo_paper_share_by_area(tables.inproceedings(spark, tables_dir))


def area_papers_by_decade(inproceedings: DataFrame) -> DataFrame:
    """Conference papers and distinct authors per area and decade."""
    labeled = label_areas(inproceedings).select(
        "area", decade_of("year").alias("decade"), "authors")
    papers = labeled.groupBy("area", "decade").agg(F.count(F.lit(1)).alias("n_papers"))
    names = (authorships(labeled, keep=["area", "decade"]).distinct()
             .groupBy("area", "decade").agg(F.count(F.lit(1)).alias("n_authors")))
    return (papers.join(names, ["area", "decade"], "left")
            .select("area", "decade", "n_papers",
                    F.coalesce("n_authors", F.lit(0)).cast("bigint").alias("n_authors")))


AREA_PAPERS_BY_DECADE_SQL = f"""
SELECT p.area, p.decade, p.n_papers, coalesce(a.n_authors, 0) AS n_authors
FROM (SELECT {sql_area('booktitle')} AS area, {sql_decade('year')} AS decade, count(*) AS n_papers
      FROM inproceedings GROUP BY ALL) p
LEFT JOIN (SELECT area, decade, count(DISTINCT author) AS n_authors
           FROM (SELECT {sql_area('booktitle')} AS area, {sql_decade('year')} AS decade,
                        unnest({sql_names('authors')}) AS author FROM inproceedings)
           GROUP BY ALL) a USING (area, decade)
"""


def area_papers_by_decade_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return area_papers_by_decade(tables.inproceedings(spark, tables_dir))


# --------------------------------------------------------------------------------------
# Decades and team sizes


def papers_by_decade(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """Journal and conference papers per decade of publication (decade 0 = unknown)."""
    papers = all_papers(articles, inproceedings)
    return (papers.groupBy("kind", decade_of("year").alias("decade"))
            .agg(F.count(F.lit(1)).alias("n_papers")))


PAPERS_BY_DECADE_SQL = f"""
SELECT kind, {sql_decade('year')} AS decade, count(*) AS n_papers FROM {SQL_ALL_PAPERS} GROUP BY ALL
"""


def papers_by_decade_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return papers_by_decade(*read_bibliography(spark, tables_dir))


def year_decade_audit(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """Every raw year text per kind with its decade and paper count."""
    papers = all_papers(articles, inproceedings)
    out = papers.groupBy("kind", "year").agg(F.count(F.lit(1)).alias("n_papers"))
    return out.select("kind", "year", decade_of("year").alias("decade"), "n_papers")


YEAR_DECADE_AUDIT_SQL = f"""
SELECT kind, year, {sql_decade('year')} AS decade, count(*) AS n_papers FROM {SQL_ALL_PAPERS} GROUP BY ALL
"""


def year_decade_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return year_decade_audit(*read_bibliography(spark, tables_dir))


def team_size_by_decade(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """Author-list size statistics per kind and decade."""
    papers = all_papers(articles, inproceedings).select(
        "kind", decade_of("year").alias("decade"), team_size("authors").alias("size"))
    return papers.groupBy("kind", "decade").agg(
        F.count(F.lit(1)).alias("n_papers"),
        F.avg("size").alias("avg_authors"),
        F.max("size").cast("int").alias("max_authors"),
        F.count_if(F.col("size") == 1).alias("n_solo"),
        F.count_if(F.col("size") == 0).alias("n_no_author"))


TEAM_SIZE_BY_DECADE_SQL = f"""
SELECT kind, decade, count(*) AS n_papers, avg(sz) AS avg_authors, CAST(max(sz) AS INTEGER) AS max_authors,
       count(*) FILTER (WHERE sz = 1) AS n_solo, count(*) FILTER (WHERE sz = 0) AS n_no_author
FROM (SELECT kind, {sql_decade('year')} AS decade, len({sql_names('authors')}) AS sz FROM {SQL_ALL_PAPERS})
GROUP BY ALL
"""


def team_size_by_decade_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_size_by_decade(*read_bibliography(spark, tables_dir))


def new_authors_by_decade(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """How many authors have their first known (non-zero) decade in each decade."""
    rows = authorships(
        all_papers(articles, inproceedings).select(decade_of("year").alias("decade"), "authors"),
        keep=["decade"]).filter(F.col("decade") != 0)
    first = rows.groupBy("author").agg(F.min("decade").alias("decade"))
    return first.groupBy("decade").agg(F.count(F.lit(1)).alias("n_new_authors"))


NEW_AUTHORS_BY_DECADE_SQL = f"""
SELECT decade, count(*) AS n_new_authors FROM (
  SELECT author, min(decade) AS decade
  FROM (SELECT {sql_decade('year')} AS decade, unnest({sql_names('authors')}) AS author FROM {SQL_ALL_PAPERS})
  WHERE decade <> 0 GROUP BY author)
GROUP BY decade
"""


def new_authors_by_decade_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return new_authors_by_decade(*read_bibliography(spark, tables_dir))


# --------------------------------------------------------------------------------------
# Venues


def venue_paper_counts(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """Papers, distinct authors and year range per recorded venue; conference venues get an area."""
    papers = all_papers(articles, inproceedings)
    per_venue = papers.groupBy("kind", "venue").agg(
        F.count(F.lit(1)).alias("n_papers"),
        F.min(four_digit_year("year")).alias("first_year"),
        F.max(four_digit_year("year")).alias("last_year"))
    names = (authorships(papers.select("kind", "venue", "authors"), keep=["kind", "venue"])
             .distinct().groupBy("kind", "venue").agg(F.count(F.lit(1)).alias("n_authors")))
    joined = per_venue.join(
        names.withColumnRenamed("kind", "_k").withColumnRenamed("venue", "_v"),
        (F.col("kind") == F.col("_k")) & F.col("venue").eqNullSafe(F.col("_v")), "left")
    area = F.when(F.col("kind") == "inproceedings", area_of("venue"))
    return joined.select("kind", "venue", area.alias("area"), "n_papers",
                         F.coalesce("n_authors", F.lit(0)).cast("bigint").alias("n_authors"),
                         "first_year", "last_year")


VENUE_PAPER_COUNTS_SQL = f"""
SELECT p.kind, p.venue, CASE WHEN p.kind = 'inproceedings' THEN {sql_area('p.venue')} END AS area,
       p.n_papers, coalesce(a.n_authors, 0) AS n_authors, p.first_year, p.last_year
FROM (SELECT kind, venue, count(*) AS n_papers, min({sql_year4('year')}) AS first_year,
             max({sql_year4('year')}) AS last_year FROM {SQL_ALL_PAPERS} GROUP BY ALL) p
LEFT JOIN (SELECT kind, venue, count(DISTINCT author) AS n_authors
           FROM (SELECT kind, venue, unnest({sql_names('authors')}) AS author FROM {SQL_ALL_PAPERS})
           GROUP BY ALL) a ON p.kind = a.kind AND p.venue IS NOT DISTINCT FROM a.venue
"""


def venue_paper_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return venue_paper_counts(*read_bibliography(spark, tables_dir))


def unknown_venue_candidates(inproceedings: DataFrame) -> DataFrame:
    """Conference venue spellings that miss the area map only by case or white space.

    Raw venues are counted first; only the distinct spellings meet the
    16-row venue list, which is a fixed-size broadcast.
    """
    spark = inproceedings.sparkSession
    venue_rows = [(v, a) for a, vs in AREA_VENUES.items() for v in vs]
    venues = spark.createDataFrame(venue_rows, "match string, area string")
    venues = venues.withColumn("_norm", F.lower(collapse_white_space("match")))
    counts = (inproceedings.filter(F.col("booktitle").isNotNull())
              .groupBy("booktitle").agg(F.count(F.lit(1)).alias("n_papers")))
    all_venues = [v for v, _ in venue_rows]
    cand = counts.filter(~F.col("booktitle").isin(all_venues)).withColumn(
        "_norm", F.lower(collapse_white_space("booktitle")))
    return (cand.join(F.broadcast(venues), "_norm")
            .select("booktitle", "match", "area", "n_papers"))


def unknown_venue_candidates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unknown_venue_candidates(tables.inproceedings(spark, tables_dir))


# --------------------------------------------------------------------------------------
# Field defaults and normalised duplicates


def normalize_stored_fields(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """Both tables with the loader's defaults: '' for missing text, no '' names, [] for null lists."""
    papers = all_papers(articles, inproceedings)
    return papers.select(
        "kind", "pub_key",
        F.coalesce("title", F.lit("")).alias("title"),
        F.coalesce("venue", F.lit("")).alias("venue"),
        F.coalesce("year", F.lit("")).alias("year"),
        F.array_remove(F.coalesce("authors", F.array().cast("array<string>")), "").alias("authors"))


NORMALIZE_STORED_FIELDS_SQL = f"""
SELECT kind, pub_key, coalesce(title, '') AS title, coalesce(venue, '') AS venue,
       coalesce(year, '') AS year,
       list_filter(coalesce(authors, []::VARCHAR[]), lambda x: x IS NULL OR x <> '') AS authors
FROM {SQL_ALL_PAPERS}
"""


def normalize_stored_fields_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize_stored_fields(*read_bibliography(spark, tables_dir))


def _title_norm(title) -> F.Column:
    t = F.lower(collapse_white_space(nfkc(title)))
    return F.regexp_replace(t, r"\.\z", "")


def duplicate_titles(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """Groups of papers of either table whose titles match after light normalisation.

    Normalisation: NFKC, lower case, white space collapsed and trimmed, one
    final '.' removed.
    """
    papers = all_papers(articles, inproceedings).filter(F.col("title").isNotNull())
    normed = papers.select("pub_key", _title_norm(F.col("title")).alias("norm_title"))
    groups = normed.filter(F.col("norm_title") != "").groupBy("norm_title").agg(
        F.count(F.lit(1)).alias("n_papers"), F.array_sort(F.collect_list("pub_key")).alias("pub_keys"))
    return groups.filter(F.col("n_papers") >= 2)


def duplicate_titles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_titles(*read_bibliography(spark, tables_dir))


def name_norm(name: Column) -> Column:
    """A name in NFKC form and lower case, white space collapsed, without a final homonym number."""
    return F.regexp_replace(F.lower(collapse_white_space(nfkc(name))), r" [0-9]{4}\z", "")


def author_name_variants(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """Raw author names that normalise to the same name (case, spacing, homonym number).

    Occurrences are counted per raw name first, so the Python normalisation
    runs once per distinct name rather than once per occurrence.
    """
    rows = authorships(all_papers(articles, inproceedings).select("authors"))
    per_name = rows.groupBy("author").agg(F.count(F.lit(1)).alias("n"))
    grouped = per_name.withColumn("norm_name", name_norm(F.col("author"))).groupBy("norm_name").agg(
        F.array_sort(F.collect_list("author")).alias("variants"),
        F.sum("n").alias("n_occurrences"))
    return (grouped.select("norm_name", "variants", F.size("variants").cast("int").alias("n_variants"),
                           F.col("n_occurrences").cast("bigint").alias("n_occurrences"))
            .filter(F.col("n_variants") >= 2))


def author_name_variants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return author_name_variants(*read_bibliography(spark, tables_dir))


def near_duplicate_titles(articles: DataFrame, inproceedings: DataFrame, threshold: float = 0.8,
                          bands: int = 12, rows: int = 6) -> DataFrame:
    """Pairs of papers (a < b by key) whose title word sets have Jaccard similarity >= ``threshold``.

    Titles with fewer than 4 distinct words are ignored.  Candidates come from
    MinHash banding; with 12 bands of 6 hashes a pair at similarity 0.9 is
    found with probability above 0.999, and every returned similarity is exact.
    """
    papers = all_papers(articles, inproceedings).select(
        "pub_key", F.array_distinct(title_words("title")).alias("words"))
    sets = papers.filter(F.size("words") >= 4)
    return similar_pairs(sets, "pub_key", "words", threshold, bands, rows)


def near_duplicate_titles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return near_duplicate_titles(*read_bibliography(spark, tables_dir))
