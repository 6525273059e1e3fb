"""Link-graph jobs: parsing, degrees, audits, PageRank, HITS, components and hop distances.

Pages are the lines of a titles file (the page id is the 1-based line
number); links come from an adjacency-list file, one ``SRC: DST DST ...``
line per row.  Edge lists are derived once per job with ``explode`` and
grouped with partial aggregation, so hub pages that receive a large share of
all links are summed map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biblink.operators.graph import bfs_distances, connected_components, with_component_size
from biblink.operators.pagerank import PERSIST_EVERY, dealt_by_source, edge_partitions, propagate, scale_to_total
from biblink.operators.rank_updates import update_ranks
from biblink.operators.set_similarity import most_similar_sets
from biblink.operators.store import stored
from biblink.operators.topk import top_k
from biblink.session import ensure_checkpoint_dir
from biblink.sinks.guards import write_new_table
from biblink.sinks.reports import format_lines, write_report_lines
from biblink.sources import tables
from biblink.sources.linkgraph import (
    link_occurrences,
    merged_adjacency,
    number_lines,
    parse_lines,
    read_adjacency_text,
)

DAMPING = 0.85
ITERATIONS = 10


def _read(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.titles(spark, tables_dir), tables.link_lines(spark, tables_dir)


# DuckDB text: the parsed lines and their target occurrences.
SQL_PARSED_LINES = (
    "(SELECT line_no, CAST(trim(split_part(line, ':', 1)) AS BIGINT) AS src, "
    "list_transform(list_filter(regexp_split_to_array(substr(line, strpos(line, ':') + 1), '\\s+'), "
    "lambda t: t <> ''), lambda t: CAST(t AS BIGINT)) AS dsts FROM link_lines)"
)
SQL_OCCURRENCES = f"(SELECT src, unnest(dsts) AS dst FROM {SQL_PARSED_LINES})"

# --------------------------------------------------------------------------------------
# Parsing and degrees


def parse_link_lines(link_lines: DataFrame) -> DataFrame:
    """One row per source: all its targets (lines concatenated in order) and its line count."""
    return merged_adjacency(link_lines)


PARSE_LINK_LINES_SQL = f"""
SELECT src, flatten(list(dsts ORDER BY line_no)) AS dsts, CAST(count(*) AS INTEGER) AS n_lines
FROM {SQL_PARSED_LINES} GROUP BY src
"""


def parse_link_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_link_lines(tables.link_lines(spark, tables_dir))


def link_edges(link_lines: DataFrame) -> DataFrame:
    """Weighted edges: multiplicity of each (src, dst), the source's out-degree, and their ratio."""
    occ = link_occurrences(link_lines)
    pairs = occ.groupBy("src", "dst").agg(F.count(F.lit(1)).cast("int").alias("multiplicity"))
    degree = pairs.groupBy("src").agg(F.sum("multiplicity").cast("bigint").alias("out_degree"))
    return (pairs.join(degree, "src")
            .select("src", "dst", "multiplicity", "out_degree",
                    (F.col("multiplicity") / F.col("out_degree")).alias("weight")))


LINK_EDGES_SQL = f"""
SELECT src, dst, CAST(m AS INTEGER) AS multiplicity, out_degree, m / out_degree AS weight
FROM (SELECT src, dst, count(*) AS m, sum(count(*)) OVER (PARTITION BY src) AS out_degree
      FROM {SQL_OCCURRENCES} GROUP BY src, dst)
"""


def link_edges_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return link_edges(tables.link_lines(spark, tables_dir))


def out_degrees(link_lines: DataFrame) -> DataFrame:
    """Per source: target occurrences, distinct targets and number of lines."""
    lines = parse_lines(link_lines)
    per_src = lines.groupBy("src").agg(
        F.sum(F.size("dsts")).cast("bigint").alias("out_degree"),
        F.count(F.lit(1)).cast("int").alias("n_lines"))
    distinct = (lines.select("src", F.explode("dsts").alias("dst")).distinct()
                .groupBy("src").agg(F.count(F.lit(1)).alias("n_distinct_targets")))
    return (per_src.join(distinct, "src", "left")
            .select("src", "out_degree",
                    F.coalesce("n_distinct_targets", F.lit(0)).cast("bigint").alias("n_distinct_targets"),
                    "n_lines"))


OUT_DEGREES_SQL = f"""
SELECT l.src, l.out_degree, coalesce(d.nd, 0) AS n_distinct_targets, l.n_lines
FROM (SELECT src, CAST(sum(len(dsts)) AS BIGINT) AS out_degree, CAST(count(*) AS INTEGER) AS n_lines
      FROM {SQL_PARSED_LINES} GROUP BY src) l
LEFT JOIN (SELECT src, count(DISTINCT dst) AS nd FROM {SQL_OCCURRENCES} GROUP BY src) d USING (src)
"""


def out_degrees_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return out_degrees(tables.link_lines(spark, tables_dir))


def out_degree_distribution(titles: DataFrame, link_lines: DataFrame) -> DataFrame:
    """How many titled pages have each out-degree (0 for pages without a line)."""
    occ = link_occurrences(link_lines).groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    pages = titles.select("page_id").join(occ, titles["page_id"] == occ["src"], "left")
    return (pages.groupBy(F.coalesce("deg", F.lit(0)).cast("bigint").alias("out_degree"))
            .agg(F.count(F.lit(1)).alias("n_pages")))


OUT_DEGREE_DISTRIBUTION_SQL = f"""
SELECT CAST(coalesce(o.deg, 0) AS BIGINT) AS out_degree, count(*) AS n_pages
FROM titles t LEFT JOIN (SELECT src, count(*) AS deg FROM {SQL_OCCURRENCES} GROUP BY src) o
  ON t.page_id = o.src
GROUP BY 1
"""


def out_degree_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return out_degree_distribution(*_read(spark, tables_dir))


def dangling_and_untitled_pages(titles: DataFrame, link_lines: DataFrame) -> DataFrame:
    """Pages that leak rank: titled pages without out-links and untitled link targets."""
    occ = link_occurrences(link_lines)
    with_out = occ.select("src").distinct()
    in_links = occ.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_links"))
    pages = titles.select(F.col("page_id").alias("id"))
    dangling = (pages.join(with_out, pages["id"] == with_out["src"], "left_anti")
                .join(in_links, "id", "left")
                .select("id", F.lit("no_out_links").alias("kind"),
                        F.coalesce("in_links", F.lit(0)).cast("bigint").alias("in_links")))
    untitled = (in_links.join(pages, "id", "left_anti")
                .select("id", F.lit("untitled_target").alias("kind"), "in_links"))
    return dangling.unionByName(untitled)


DANGLING_AND_UNTITLED_PAGES_SQL = f"""
WITH occ AS {SQL_OCCURRENCES},
inl AS (SELECT dst AS id, count(*) AS in_links FROM occ GROUP BY dst)
SELECT t.page_id AS id, 'no_out_links' AS kind, coalesce(inl.in_links, 0) AS in_links
FROM titles t LEFT JOIN inl ON inl.id = t.page_id
WHERE t.page_id NOT IN (SELECT src FROM occ)
UNION ALL
SELECT id, 'untitled_target', in_links FROM inl WHERE id NOT IN (SELECT page_id FROM titles)
"""


def dangling_and_untitled_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dangling_and_untitled_pages(*_read(spark, tables_dir))


def reciprocal_links(link_lines: DataFrame) -> DataFrame:
    """Pairs a < b that link to each other, with the link counts in each direction."""
    pairs = (link_occurrences(link_lines).filter(F.col("src") != F.col("dst"))
             .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n")))
    fwd = pairs.filter(F.col("src") < F.col("dst")).select(
        F.col("src").alias("a"), F.col("dst").alias("b"), F.col("n").alias("n_ab"))
    back = pairs.filter(F.col("src") > F.col("dst")).select(
        F.col("dst").alias("a"), F.col("src").alias("b"), F.col("n").alias("n_ba"))
    return fwd.join(back, ["a", "b"])


RECIPROCAL_LINKS_SQL = f"""
WITH p AS (SELECT src, dst, count(*) AS n FROM {SQL_OCCURRENCES} WHERE src <> dst GROUP BY src, dst)
SELECT f.src AS a, f.dst AS b, f.n AS n_ab, r.n AS n_ba
FROM p f JOIN p r ON f.src = r.dst AND f.dst = r.src WHERE f.src < f.dst
"""


def reciprocal_links_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reciprocal_links(tables.link_lines(spark, tables_dir))


def in_degree_top_pages(titles: DataFrame, link_lines: DataFrame, k: int = 10) -> DataFrame:
    """The k pages linked from the most distinct sources, with their titles."""
    occ = link_occurrences(link_lines)
    per_pair = occ.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    per_dst = per_pair.groupBy(F.col("dst").alias("id")).agg(
        F.count(F.lit(1)).alias("in_sources"), F.sum("n").cast("bigint").alias("in_links"))
    best = top_k(per_dst, [F.col("in_sources").desc(), F.col("in_links").desc(), F.col("id").asc()], k)
    return (best.join(titles.select(F.col("page_id").alias("id"), "title"), "id", "left")
            .select("id", "title", "in_sources", "in_links"))


IN_DEGREE_TOP_PAGES_SQL = f"""
SELECT d.id, t.title, d.in_sources, d.in_links FROM (
  SELECT dst AS id, count(DISTINCT src) AS in_sources, count(*) AS in_links
  FROM {SQL_OCCURRENCES} GROUP BY dst ORDER BY in_sources DESC, in_links DESC, id LIMIT 10) d
LEFT JOIN titles t ON t.page_id = d.id
"""


def in_degree_top_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return in_degree_top_pages(*_read(spark, tables_dir))


def repeated_page_titles(titles: DataFrame) -> DataFrame:
    """Exact title texts carried by two or more page ids, with the sorted ids."""
    groups = titles.groupBy("title").agg(
        F.count(F.lit(1)).alias("n_ids"), F.array_sort(F.collect_list("page_id")).alias("page_ids"))
    return groups.filter(F.col("n_ids") >= 2)


REPEATED_PAGE_TITLES_SQL = """
SELECT title, count(*) AS n_ids, list_sort(list(page_id)) AS page_ids FROM titles
GROUP BY title HAVING count(*) >= 2
"""


def repeated_page_titles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeated_page_titles(tables.titles(spark, tables_dir))


_AUDIT_COLUMNS = ("n_titles", "n_blank_titles", "n_lines", "n_sources", "n_split_sources",
                  "n_empty_lines", "n_link_occurrences", "n_distinct_edges", "n_self_links",
                  "n_untitled_targets", "n_untitled_sources")


def link_graph_audit(titles: DataFrame, link_lines: DataFrame) -> DataFrame:
    """One row of health counts for the titles and links files.

    Three grouped passes produce all eleven counts: per source (its lines,
    empty lines and link occurrences, and whether it has a title), per
    distinct (source, target) pair (its multiplicity, and whether the target
    has a title), and over the titles.  Each pass ends in a one-row aggregate;
    their values are stacked as (name, value) rows and pivoted into one row.
    """
    pages = titles.select(F.col("page_id").alias("id"), F.lit(True).alias("titled"))
    lines = parse_lines(link_lines)
    per_src = lines.groupBy("src").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.size("dsts") == 0).alias("empty"),
        F.sum(F.size("dsts")).alias("occ"))
    src_stats = (per_src.join(pages, per_src["src"] == pages["id"], "left").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_lines"),
        F.count(F.lit(1)).alias("n_sources"),
        F.count_if(F.col("n") > 1).alias("n_split_sources"),
        F.coalesce(F.sum("empty"), F.lit(0)).alias("n_empty_lines"),
        F.coalesce(F.sum("occ"), F.lit(0)).alias("n_link_occurrences"),
        F.count_if(F.col("titled").isNull()).alias("n_untitled_sources")))
    pairs = (lines.select("src", F.explode("dsts").alias("dst"))
             .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("m")))
    targets = pairs.groupBy("dst").agg(F.count(F.lit(1)).alias("_k"))
    untitled = (targets.join(pages, targets["dst"] == pages["id"], "left")
                .agg(F.count_if(F.col("titled").isNull()).alias("n_untitled_targets")))
    edge_stats = pairs.agg(
        F.count(F.lit(1)).alias("n_distinct_edges"),
        F.coalesce(F.sum(F.when(F.col("src") == F.col("dst"), F.col("m"))), F.lit(0)).alias("n_self_links"))
    title_stats = titles.agg(F.count(F.lit(1)).alias("n_titles"),
                             F.count_if(F.col("title") == "").alias("n_blank_titles"))

    def as_rows(stats: DataFrame) -> DataFrame:
        return stats.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("name"), F.col(c).cast("bigint").alias("value")) for c in stats.columns])))

    stacked = as_rows(title_stats)
    for stats in (src_stats, edge_stats, untitled):
        stacked = stacked.unionByName(as_rows(stats))
    row = stacked.groupBy().pivot("name", list(_AUDIT_COLUMNS)).agg(F.first("value"))
    return row.select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in _AUDIT_COLUMNS])


LINK_GRAPH_AUDIT_SQL = f"""
WITH l AS {SQL_PARSED_LINES}, occ AS (SELECT src, unnest(dsts) AS dst FROM l),
s AS (SELECT src, count(*) AS n FROM l GROUP BY src)
SELECT (SELECT count(*) FROM titles) AS n_titles,
       (SELECT count(*) FROM titles WHERE title = '') AS n_blank_titles,
       (SELECT count(*) FROM l) AS n_lines,
       (SELECT count(*) FROM s) AS n_sources,
       (SELECT count(*) FROM s WHERE n > 1) AS n_split_sources,
       (SELECT count(*) FROM l WHERE len(dsts) = 0) AS n_empty_lines,
       (SELECT count(*) FROM occ) AS n_link_occurrences,
       (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM occ)) AS n_distinct_edges,
       (SELECT count(*) FROM occ WHERE src = dst) AS n_self_links,
       (SELECT count(DISTINCT dst) FROM occ WHERE dst NOT IN (SELECT page_id FROM titles)) AS n_untitled_targets,
       (SELECT count(*) FROM s WHERE src NOT IN (SELECT page_id FROM titles)) AS n_untitled_sources
"""


def link_graph_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return link_graph_audit(*_read(spark, tables_dir))


# --------------------------------------------------------------------------------------
# Ranking


def rank_edges(link_lines: DataFrame) -> DataFrame:
    """``src, dst, weight``: each pair's share multiplicity / out-degree of the source."""
    return link_edges(link_lines).select("src", "dst", "weight")


def pagerank(titles: DataFrame, link_lines: DataFrame, damping: float = DAMPING,
             iterations: int | None = ITERATIONS, tolerance: float | None = None,
             max_rounds: int = 500, state_dir: str | None = None,
             persist_every: int = PERSIST_EVERY) -> tuple[DataFrame, int]:
    """PageRank scaled to sum to 100, by the legacy ranking definition.

    Start 100/N on every titled page (N = title lines, blank ones included);
    each round gives every titled page the teleport term 100(1-d)/N plus the
    damped shares of its in-links from ranked sources.  Rank held by pages
    without out-links is not redistributed; ranks are rescaled to 100 once at
    the end.  Untitled link targets receive and pass on rank but get no
    teleport term.  Returns the ranks and the number of rounds run.  A
    fixed-round run writes its ranks every ``persist_every`` rounds.
    """
    spark = titles.sparkSession
    n = titles.count()
    if n == 0:
        return spark.createDataFrame([], "id bigint, rank double"), 0
    pages = titles.select(F.col("page_id").alias("id"))
    start = pages.select("id", F.lit(100.0 / n).alias("rank"))
    teleport = pages.select("id", F.lit(100.0 * (1.0 - damping) / n).alias("t"))
    ranks, k = propagate(rank_edges(link_lines), teleport, start, damping, rounds=iterations,
                         tolerance=tolerance, max_rounds=max_rounds, state_dir=state_dir,
                         persist_every=persist_every)
    return scale_to_total(ranks, 100.0), k


def pagerank_fixed_iterations(titles: DataFrame, link_lines: DataFrame, damping: float = DAMPING,
                              iterations: int = ITERATIONS, state_dir: str | None = None,
                              persist_every: int = PERSIST_EVERY) -> DataFrame:
    """PageRank after a fixed number of rounds (resumable through ``state_dir``)."""
    return pagerank(titles, link_lines, damping, iterations, state_dir=state_dir,
                    persist_every=persist_every)[0]


def _pagerank_sql(rounds: int = ITERATIONS, damping: float = DAMPING) -> str:
    ctes = [
        f"occ AS {SQL_OCCURRENCES}",
        "n AS (SELECT count(*)::DOUBLE AS n FROM titles)",
        "w AS (SELECT src, dst, count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY src) AS wt "
        "FROM occ GROUP BY src, dst)",
        "tele AS (SELECT page_id AS id, 100.0 * (1 - 0.85::DOUBLE) / n AS r FROM titles, n)",
        "r0 AS (SELECT page_id AS id, 100.0 / n AS r FROM titles, n)",
    ]
    for i in range(1, rounds + 1):
        ctes.append(
            f"r{i} AS (SELECT id, sum(r) AS r FROM (SELECT * FROM tele UNION ALL "
            f"SELECT w.dst AS id, {damping}::DOUBLE * r{i - 1}.r * w.wt AS r FROM w "
            f"JOIN r{i - 1} ON w.src = r{i - 1}.id) GROUP BY id)")
    last = f"r{rounds}"
    return ("WITH " + ",\n".join(ctes) +
            f"\nSELECT id, r * 100.0 / (SELECT sum(r) FROM {last}) AS rank FROM {last}")


PAGERANK_FIXED_ITERATIONS_SQL = _pagerank_sql()


def pagerank_fixed_iterations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pagerank_fixed_iterations(*_read(spark, tables_dir))


def pagerank_until_converged(titles: DataFrame, link_lines: DataFrame, damping: float = DAMPING,
                             tolerance: float = 1e-9, max_rounds: int = 500,
                             state_dir: str | None = None) -> DataFrame:
    """PageRank iterated until a round changes the ranks by less than ``tolerance`` (L1)."""
    ranks, k = pagerank(titles, link_lines, damping, iterations=None, tolerance=tolerance,
                        max_rounds=max_rounds, state_dir=state_dir)
    return ranks.withColumn("rounds", F.lit(k).cast("int"))


def pagerank_until_converged_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pagerank_until_converged(*_read(spark, tables_dir))


def write_page_ranks(titles: DataFrame, link_lines: DataFrame, path: str, damping: float = DAMPING,
                     tolerance: float = 1e-9) -> DataFrame:
    """Rank all pages until the ranks stand still and write ``id, rank, raw_rank`` to a new location.

    ``rank`` sums to 100; ``raw_rank`` is the rank before scaling, from which
    :func:`update_page_ranks` goes on.
    """
    n = titles.count()
    pages = titles.select(F.col("page_id").alias("id"))
    ranks = propagate(rank_edges(link_lines), pages.select("id", F.lit(100.0 * (1.0 - damping) / max(n, 1)).alias("t")),
                      pages.select("id", F.lit(100.0 / max(n, 1)).alias("rank")), damping, tolerance=tolerance)[0]
    return _write_ranks(ranks, path)


def _write_ranks(ranks: DataFrame, path: str) -> DataFrame:
    scaled = scale_to_total(ranks, 100.0).withColumnRenamed("rank", "scaled")
    write_new_table(ranks.join(scaled, "id").select("id", F.col("scaled").alias("rank"), F.col("rank").alias("raw_rank")), path)
    return ranks.sparkSession.read.schema("id bigint, rank double, raw_rank double").parquet(path)


def update_page_ranks(titles: DataFrame, old_lines: DataFrame, new_lines: DataFrame, ranks: DataFrame, path: str,
                      damping: float = DAMPING) -> DataFrame:
    """Ranks of a new edition of the links file, from the stored ranks of the old one and the links that differ.

    ``ranks`` is what :func:`write_page_ranks` or an earlier update wrote; the
    titles are those of both editions.  The new ranks go to the new location
    ``path``.  Returns ``id, old_rank, new_rank``, null where a page has no rank.
    A malformed line of either edition fails the job.
    """
    pages = titles.select(F.col("page_id").alias("id"))
    old, new = (stored(rank_edges(lines), "edition-links") for lines in (old_lines, new_lines))
    updated = _write_ranks(update_ranks(ranks.select("id", F.col("raw_rank").alias("rank")), old, new, pages, damping), path)
    return (ranks.select("id", F.col("rank").alias("old_rank")).join(updated.select("id", F.col("rank").alias("new_rank")), "id", "full"))


def top_pages(titles: DataFrame, ranks: DataFrame, k: int = 10) -> DataFrame:
    """The k highest-ranked titled pages (ties by id); untitled ids are left out."""
    titled = ranks.join(titles.select(F.col("page_id").alias("id"), "title"), "id")
    return top_k(titled, [F.col("rank").desc(), F.col("id").asc()], k).select("id", "title", "rank")


TOP_PAGES_SQL = f"""
WITH pr AS ({PAGERANK_FIXED_ITERATIONS_SQL})
SELECT pr.id, t.title, pr.rank FROM pr JOIN titles t ON t.page_id = pr.id
ORDER BY pr.rank DESC, pr.id LIMIT 10
"""


def top_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    titles, lines = _read(spark, tables_dir)
    return top_pages(titles, pagerank_fixed_iterations(titles, lines))


def related_pages(titles: DataFrame, link_lines: DataFrame, k: int = 10) -> DataFrame:
    """For every titled page the k pages most often linked to together with it, with their titles.

    The similarity of two pages is the share of sources with a link to both among
    those with a link to either; ties go to the smaller id.
    """
    titled = titles.select(F.col("page_id").alias("id"), "title")
    sources = link_occurrences(link_lines).select(F.col("dst").alias("id"), F.col("src").alias("element")).distinct()
    related = most_similar_sets(stored(sources.join(titled.select("id"), "id", "left_semi"), "page-sources"), k)
    return related.join(titled.toDF("related_id", "related_title"), F.col("other") == F.col("related_id")).select(
        "id", "rank", "related_id", "related_title", "n_shared", "similarity")


RELATED_PAGES_SQL = f"""
WITH links AS (SELECT DISTINCT src, dst FROM {SQL_OCCURRENCES} WHERE dst IN (SELECT page_id FROM titles)),
     sizes AS (SELECT dst, count(*) AS n FROM links GROUP BY dst),
     pairs AS (SELECT a.dst AS id, b.dst AS related_id, count(*) AS n_shared
               FROM links a JOIN links b ON a.src = b.src AND a.dst <> b.dst GROUP BY ALL),
     scored AS (SELECT id, related_id, n_shared, n_shared / (s.n + r.n - n_shared) AS similarity
                FROM pairs JOIN sizes s ON s.dst = id JOIN sizes r ON r.dst = related_id)
SELECT id, rank, related_id, title AS related_title, n_shared, similarity
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY similarity DESC, related_id) AS rank FROM scored)
JOIN titles ON page_id = related_id WHERE rank <= 10
"""


def related_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return related_pages(*_read(spark, tables_dir))


def write_top_pages_report(top: DataFrame, path: str) -> None:
    """Write the rows of :func:`top_pages` as ``id<tab>title<tab>rank`` lines, the highest rank first."""
    write_report_lines(format_lines(top, ["id", "title", "rank"]), path, order=[F.desc("rank"), "id"])


def rank_pages_from_files(spark: SparkSession, titles_path: str, links_path: str, ranks_path: str,
                          report_path: str, k: int = 10) -> DataFrame:
    """Rank the pages of a titles text file and an adjacency-list text file.

    Writes every page's rank to ``ranks_path`` and the ``k`` highest-ranked
    titled pages, in order, to ``report_path``, both as text.  Returns
    ``id, title, rank``; a link target without a title line has a null title.
    """
    ensure_checkpoint_dir(spark)
    titles = number_lines(spark, titles_path).select(F.col("id").alias("page_id"), "title").checkpoint()
    links = read_adjacency_text(spark, links_path)
    ranks = pagerank_fixed_iterations(titles, links)
    pages = (ranks.join(titles.withColumnRenamed("page_id", "id"), "id", "left")
             .select("id", "title", "rank").checkpoint())
    write_report_lines(format_lines(pages), ranks_path)
    write_top_pages_report(top_pages(titles, ranks, k), report_path)
    return pages


def personalized_pagerank(link_lines: DataFrame, seeds: list[int] | tuple[int, ...] = (1,),
                          damping: float = DAMPING, iterations: int = ITERATIONS,
                          state_dir: str | None = None) -> DataFrame:
    """PageRank whose random jumps return only to the seed pages; titles play no part."""
    spark = link_lines.sparkSession
    seed_ids = sorted(set(int(s) for s in seeds))
    if not seed_ids:
        raise ValueError("at least one seed page is needed")
    s = len(seed_ids)
    seed_df = spark.createDataFrame([(i,) for i in seed_ids], "id bigint")
    start = seed_df.select("id", F.lit(100.0 / s).alias("rank"))
    teleport = seed_df.select("id", F.lit(100.0 * (1.0 - damping) / s).alias("t"))
    ranks, _ = propagate(rank_edges(link_lines), teleport, start, damping, rounds=iterations,
                         state_dir=state_dir, persist_every=PERSIST_EVERY)
    return scale_to_total(ranks, 100.0)


def personalized_pagerank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return personalized_pagerank(tables.link_lines(spark, tables_dir))


def hits_scores(link_lines: DataFrame, rounds: int = 20) -> DataFrame:
    """Hub and authority scores after ``rounds`` rounds, each vector scaled to sum to 1.

    Links are the distinct (source, target) pairs.  A round is
    ``auth = A^T hub`` then ``hub = A auth``.  Scaling a vector by a positive
    number only rescales everything computed from it, so the rounds before
    the last compute ``hub = A A^T hub`` as one job (two joins, two grouped
    sums), store it and divide it by its sum to keep values in range; the
    last round also keeps its authority vector.  Both outputs are then scaled
    to sum to 1 (a vector that sums to 0 stays 0).
    """
    pairs = stored(link_occurrences(link_lines).distinct(), "distinct-links")
    nodes = stored(pairs.select(F.explode(F.array("src", "dst")).alias("id")).distinct(), "linked-pages")
    # Kept once by source and once by target, so that a round moves only scores.
    parts = edge_partitions(link_lines.sparkSession, pairs.count())
    by_source, with_hubs = dealt_by_source(pairs, parts)
    by_target, with_authorities = dealt_by_source(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst")), parts)

    def forward(hub: DataFrame) -> DataFrame:
        return with_hubs(hub).groupBy(F.col("dst").alias("id")).agg(F.sum("v").alias("v"))

    def backward(auth: DataFrame) -> DataFrame:
        return with_authorities(auth).groupBy(F.col("dst").alias("id")).agg(F.sum("v").alias("v"))

    def scaled(vec: DataFrame) -> DataFrame:
        total = vec.agg(F.sum("v")).first()[0] or 0.0
        return vec if total == 0.0 else vec.select("id", (F.col("v") / F.lit(float(total))).alias("v"))

    hub = nodes.select("id", F.lit(1.0).alias("v"))
    auth = None
    for r in range(1, rounds + 1):
        if r < rounds:
            hub = scaled(stored(backward(forward(hub)), "hub-scores"))
        else:
            auth = scaled(stored(forward(hub), "authority-scores"))
            hub = scaled(stored(backward(auth), "hub-scores"))
    by_source.unpersist()
    by_target.unpersist()
    if auth is None:
        auth = nodes.select("id", F.lit(0.0).alias("v"))
    return (nodes.join(hub.withColumnRenamed("v", "hub"), "id", "left")
            .join(auth.withColumnRenamed("v", "authority"), "id", "left")
            .select("id", F.coalesce("hub", F.lit(0.0)).alias("hub"),
                    F.coalesce("authority", F.lit(0.0)).alias("authority")))


def hits_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hits_scores(tables.link_lines(spark, tables_dir))


# --------------------------------------------------------------------------------------
# Reachability


def link_graph_components(titles: DataFrame, link_lines: DataFrame) -> DataFrame:
    """Weakly connected components labelled by their smallest page id, with sizes."""
    occ = link_occurrences(link_lines)
    nodes = (titles.select(F.col("page_id").alias("id"))
             .unionByName(occ.select(F.col("src").alias("id")))
             .unionByName(occ.select(F.col("dst").alias("id"))).distinct())
    return with_component_size(connected_components(nodes, occ))


def link_graph_components_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return link_graph_components(*_read(spark, tables_dir))


def link_hop_distance(link_lines: DataFrame, start: int = 1) -> DataFrame:
    """Fewest link hops from ``start`` to every page reachable by following links forward."""
    spark = link_lines.sparkSession
    origin = spark.createDataFrame([(int(start),)], "id bigint")
    dist = bfs_distances(link_occurrences(link_lines), origin, directed=True)
    return dist.select("id", F.col("dist").cast("int").alias("hops"))


def link_hop_distance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return link_hop_distance(tables.link_lines(spark, tables_dir))
