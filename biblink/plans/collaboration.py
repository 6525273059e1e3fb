"""Co-authorship: pairs, collaborator degrees per decade, area averages and the co-author graph.

The average-collaborator report covers 7 decades x 4 areas.  All 28 cells
come from one pass over the degree table: each (decade, author) row meets the
author's set of areas, and one grouped aggregate per decade gives the decade
totals and the four in-area parts; an outside cell is total minus inside.  No
cell is computed by its own pass and no decade x area fan-out of the degree
table is materialised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biblink.functions.columns import AREA_ORDER, REPORT_DECADES, UNKNOWN_AREA, area_of, decade_of, nonempty_names
from biblink.operators.authorship import authorships, positional_pairs, team_pairs, unordered_pairs
from biblink.operators.graph import (
    bfs_distances,
    connected_components,
    triangle_counts,
    with_component_size,
)
from biblink.operators.pagerank import PERSIST_EVERY, propagate
from biblink.operators.store import stored
from biblink.operators.topk import top_k
from biblink.plans.common import SQL_ALL_PAPERS, all_papers, read_bibliography, sql_area, sql_decade, sql_names
from biblink.sinks.reports import write_report_lines

# --------------------------------------------------------------------------------------
# Pairs and degrees per decade


def _papers_with_decade(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    return all_papers(articles, inproceedings).select(decade_of("year").alias("decade"), "authors")


def coauthor_pairs_by_decade(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """Distinct ordered byline pairs (a before b on some paper) per decade, both tables."""
    pairs = positional_pairs(_papers_with_decade(articles, inproceedings), keep=["decade"])
    return pairs.distinct()


SQL_POSITIONAL_PAIRS = f"""
(SELECT DISTINCT decade, n[i] AS a, n[j] AS b
 FROM (SELECT {sql_decade('year')} AS decade, {sql_names('authors')} AS n FROM {SQL_ALL_PAPERS}) p,
      range(1, len(n) + 1) r1(i), range(1, len(n) + 1) r2(j)
 WHERE i < j)
"""
COAUTHOR_PAIRS_BY_DECADE_SQL = f"SELECT * FROM {SQL_POSITIONAL_PAIRS}"


def coauthor_pairs_by_decade_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coauthor_pairs_by_decade(*read_bibliography(spark, tables_dir))


def collaborator_degrees_by_decade(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """Per decade and author: pairs with the author first plus pairs with the author second."""
    pairs = coauthor_pairs_by_decade(articles, inproceedings)
    ends = pairs.select("decade", F.explode(F.array("a", "b")).alias("author"))
    return ends.groupBy("decade", "author").agg(F.count(F.lit(1)).alias("degree"))


COLLABORATOR_DEGREES_BY_DECADE_SQL = f"""
SELECT decade, author, count(*) AS degree
FROM (SELECT decade, a AS author FROM {SQL_POSITIONAL_PAIRS}
      UNION ALL SELECT decade, b FROM {SQL_POSITIONAL_PAIRS})
GROUP BY decade, author
"""


def collaborator_degrees_by_decade_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return collaborator_degrees_by_decade(*read_bibliography(spark, tables_dir))


def area_members(inproceedings: DataFrame, taxonomy: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """Distinct (area, author) for the mapped areas: authors of conference papers there, any year."""
    labeled = inproceedings.select(area_of("booktitle", taxonomy).alias("area"), "authors").filter(
        F.col("area") != UNKNOWN_AREA)
    return authorships(labeled, keep=["area"]).distinct()


def _report_degrees(articles: DataFrame, inproceedings: DataFrame,
                    decades: tuple[int, ...] = REPORT_DECADES) -> DataFrame:
    """Per report decade and author: distinct names listed after the author plus distinct names listed before.

    Every author is sent the rest of each byline once; names are told apart and counted where they arrive.
    """
    papers = _papers_with_decade(articles, inproceedings).filter(F.col("decade").isin(list(decades)))
    bylines = papers.select("decade", nonempty_names("authors").alias("names"))
    places = bylines.select("decade", "names", F.posexplode("names").alias("place", "author"))
    sent = places.select("decade", "author", F.array_distinct(F.slice("names", F.lit(1), F.col("place"))).alias("before"),
                         F.array_distinct(F.slice("names", F.col("place") + 2, F.size("names"))).alias("after")).repartition("author")
    others = sent.select("decade", "author", F.explode(F.array(F.struct(F.lit(True).alias("first"), F.col("after").alias("names")),
                                                               F.struct(F.lit(False).alias("first"), F.col("before").alias("names")))).alias("side"))
    others = others.select("decade", "author", "side.first", F.explode("side.names").alias("other")).distinct()
    return others.groupBy("decade", "author").agg(F.count(F.lit(1)).alias("degree"))


def authors_outside_area(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """Per report decade and area: authors with collaborators that decade who never published there.

    Each degree row is repeated once per area by exploding the fixed list of
    four areas (a generator, not a join), then members are removed with an
    anti join on (area, author).
    """
    deg = _report_degrees(articles, inproceedings)
    fan = deg.select("decade", F.explode(F.array(*[F.lit(a) for a in AREA_ORDER])).alias("area"),
                     "author", "degree")
    return fan.join(area_members(inproceedings), ["area", "author"], "left_anti").select(
        "decade", "area", "author", "degree")


def authors_outside_area_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return authors_outside_area(*read_bibliography(spark, tables_dir))


def _grid(spark: SparkSession, decades: tuple[int, ...] = REPORT_DECADES,
          areas: tuple[str, ...] = AREA_ORDER) -> DataFrame:
    rows = [(d, a, i * len(areas) + j + 1) for i, d in enumerate(decades) for j, a in enumerate(areas)]
    return spark.createDataFrame(rows, "decade int, area string, line_no int")


def _decade_area_sums(deg: DataFrame, inproceedings: DataFrame, areas: tuple[str, ...] = AREA_ORDER,
                      taxonomy: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """Per decade and area: authors and degree sums of the whole decade and of the area's members.

    The degree table is read once: each (decade, author) row meets the
    author's set of areas (one entry per mapped area at most, so no author's
    row grows), and one grouped aggregate per decade yields the decade totals
    and every area's in-area count and sum, which are then stacked into one
    row per area.
    """
    member_of = (area_members(inproceedings, taxonomy).groupBy("author")
                 .agg(F.collect_set("area").alias("areas")))
    rows = deg.join(member_of, "author", "left")
    aggs = [F.count(F.lit(1)).alias("n_all"), F.sum("degree").alias("s_all")]
    for i, area in enumerate(areas):
        member = F.coalesce(F.array_contains("areas", area), F.lit(False))
        aggs += [F.count_if(member).alias(f"n_{i}"),
                 F.coalesce(F.sum(F.when(member, F.col("degree"))), F.lit(0)).alias(f"s_{i}")]
    per_decade = rows.groupBy("decade").agg(*aggs)
    cells = F.array(*[F.struct(F.lit(area).alias("area"), F.col(f"n_{i}").alias("n_in"),
                               F.col(f"s_{i}").alias("s_in")) for i, area in enumerate(areas)])
    return per_decade.select("decade", "n_all", "s_all", F.inline(cells))


def avg_collaborators(articles: DataFrame, inproceedings: DataFrame,
                      population: str = "outside", pairs: str = "positional",
                      decades: tuple[int, ...] = REPORT_DECADES, areas: tuple[str, ...] = AREA_ORDER,
                      taxonomy: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """Mean collaborator degree per decade and area; one row per cell (28 by default).

    ``population='outside'`` averages over authors who never published in the
    area (the legacy report's definition); ``'inside'`` over the area's own
    authors.  ``pairs='positional'`` counts ordered byline pairs (a name
    repeated on a paper pairs with itself); ``'unordered'`` counts distinct
    collaborators.  An empty cell has ``n_authors = 0`` and a null average.
    ``decades`` and ``areas`` choose the cells (in report order); ``taxonomy``
    maps areas to venues (the built-in map by default).
    """
    spark = articles.sparkSession
    decades, areas = tuple(decades), tuple(areas)
    if pairs == "positional":
        deg = _report_degrees(articles, inproceedings, decades)
    elif pairs == "unordered":
        papers = _papers_with_decade(articles, inproceedings).filter(F.col("decade").isin(list(decades)))
        up = unordered_pairs(papers, keep=["decade"]).distinct()
        deg = (up.select("decade", F.explode(F.array("a", "b")).alias("author"))
               .groupBy("decade", "author").agg(F.count(F.lit(1)).alias("degree")))
    else:
        raise ValueError("pairs must be 'positional' or 'unordered'")
    sums = _decade_area_sums(deg, inproceedings, areas, taxonomy)
    grid = _grid(spark, decades, areas).join(sums, ["decade", "area"], "left")
    n_in, s_in = F.coalesce("n_in", F.lit(0)), F.coalesce("s_in", F.lit(0))
    if population == "inside":
        cells = grid.select("decade", "area", "line_no", n_in.alias("n"), s_in.alias("s"))
    elif population == "outside":
        cells = grid.select("decade", "area", "line_no",
                            (F.coalesce("n_all", F.lit(0)) - n_in).alias("n"),
                            (F.coalesce("s_all", F.lit(0)) - s_in).alias("s"))
    else:
        raise ValueError("population must be 'outside' or 'inside'")
    return cells.select(
        "decade", "area", F.col("n").cast("bigint").alias("n_authors"),
        F.when(F.col("n") > 0, F.col("s").cast("double") / F.col("n")).alias("avg_collaborators"),
        "line_no")


def avg_collaborators_as_coded(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """The legacy report's average: positional pairs, authors outside the area."""
    return avg_collaborators(articles, inproceedings, "outside", "positional").drop("line_no")


_SQL_MEMBERS = f"""
(SELECT DISTINCT area, author FROM (SELECT {sql_area('booktitle')} AS area,
   unnest({sql_names('authors')}) AS author FROM inproceedings) WHERE area <> 'UNKNOWN')
"""
_SQL_GRID = """
(SELECT d.decade::INTEGER AS decade, a.area FROM (SELECT unnest([1950, 1960, 1970, 1980, 1990, 2000, 2010]) AS decade) d,
   (SELECT unnest(['Database', 'ML-AI', 'Theory', 'Systems']) AS area) a)
"""
AVG_COLLABORATORS_AS_CODED_SQL = f"""
WITH deg AS ({COLLABORATOR_DEGREES_BY_DECADE_SQL}), m AS {_SQL_MEMBERS}
SELECT g.decade, g.area, count(deg.author) AS n_authors, avg(deg.degree)::DOUBLE AS avg_collaborators
FROM {_SQL_GRID} g
LEFT JOIN deg ON deg.decade = g.decade
  AND NOT EXISTS (SELECT 1 FROM m WHERE m.area = g.area AND m.author = deg.author)
GROUP BY g.decade, g.area
"""


def avg_collaborators_as_coded_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return avg_collaborators_as_coded(*read_bibliography(spark, tables_dir))


def avg_collaborators_within_area(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """Mean number of distinct collaborators per decade among each area's own authors."""
    return avg_collaborators(articles, inproceedings, "inside", "unordered").drop("line_no")


AVG_COLLABORATORS_WITHIN_AREA_SQL = f"""
WITH p AS (SELECT DISTINCT decade, n[i] AS a, n[j] AS b
           FROM (SELECT {sql_decade('year')} AS decade, list_distinct({sql_names('authors')}) AS n
                 FROM {SQL_ALL_PAPERS}) p,
                range(1, len(n) + 1) r1(i), range(1, len(n) + 1) r2(j)
           WHERE n[i] < n[j]),
deg AS (SELECT decade, author, count(*) AS degree
        FROM (SELECT decade, a AS author FROM p UNION ALL SELECT decade, b FROM p) GROUP BY ALL),
m AS {_SQL_MEMBERS}
SELECT g.decade, g.area, count(deg.author) AS n_authors, avg(deg.degree)::DOUBLE AS avg_collaborators
FROM {_SQL_GRID} g
LEFT JOIN (deg JOIN m ON m.author = deg.author) ON deg.decade = g.decade AND m.area = g.area
GROUP BY g.decade, g.area
"""


def avg_collaborators_within_area_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return avg_collaborators_within_area(*read_bibliography(spark, tables_dir))


def collaborators_report_lines(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """The 28 cells as the legacy report's text lines, numbered in report order.

    The fixed text (spelling included) is the legacy report's, so existing readers of it keep working.  The average
    is the shortest decimal that reads back as the same double, or ``NaN``
    for an empty cell.
    """
    cells = avg_collaborators(articles, inproceedings, "outside", "positional")
    avg_text = F.when(F.col("avg_collaborators").isNull(), F.lit("NaN")).otherwise(
        F.col("avg_collaborators").cast("string"))
    line = F.concat(F.lit("The avg. number of collobrators at year  "), F.col("decade").cast("string"),
                    F.lit(" in the area "), F.col("area"), F.lit(" is :   "), avg_text)
    return cells.select("line_no", line.alias("line"))


def collaborators_report_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return collaborators_report_lines(*read_bibliography(spark, tables_dir))


def write_collaborators_report(articles: DataFrame, inproceedings: DataFrame, path: str) -> None:
    """Write the report lines as a text output, in line order."""
    write_report_lines(collaborators_report_lines(articles, inproceedings), path, order="line_no")


# --------------------------------------------------------------------------------------
# The weighted co-author graph


def coauthor_pair_weights(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """Unordered pairs of different names (a < b) with their number of joint papers."""
    pairs = unordered_pairs(all_papers(articles, inproceedings).select("authors"))
    return pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_papers"))


SQL_PAIR_WEIGHTS = f"""
(SELECT n[i] AS a, n[j] AS b, count(*) AS n_papers
 FROM (SELECT list_distinct({sql_names('authors')}) AS n FROM {SQL_ALL_PAPERS}) p,
      range(1, len(n) + 1) r1(i), range(1, len(n) + 1) r2(j)
 WHERE n[i] < n[j] GROUP BY ALL)
"""
COAUTHOR_PAIR_WEIGHTS_SQL = f"SELECT * FROM {SQL_PAIR_WEIGHTS}"


def coauthor_pair_weights_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coauthor_pair_weights(*read_bibliography(spark, tables_dir))


def top_coauthor_pairs(articles: DataFrame, inproceedings: DataFrame, k: int = 20) -> DataFrame:
    """The k pairs with the most joint papers (ties by a, then b)."""
    w = coauthor_pair_weights(articles, inproceedings)
    return top_k(w, [F.col("n_papers").desc(), F.col("a").asc(), F.col("b").asc()], k)


TOP_COAUTHOR_PAIRS_SQL = f"SELECT * FROM {SQL_PAIR_WEIGHTS} ORDER BY n_papers DESC, a, b LIMIT 20"


def top_coauthor_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_coauthor_pairs(*read_bibliography(spark, tables_dir))


def numbered_pairs(articles: DataFrame, inproceedings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Co-author pairs as ``src, dst, weight`` with ``src < dst``, and the ``author`` of each ``id``; both are stored.

    Ids rise with the names, so the smallest id of a group is its smallest name.
    Names are numbered before they are paired: a paper has far fewer names than
    pairs, so few texts are shuffled.
    """
    teams = all_papers(articles, inproceedings).select(F.array_distinct(nonempty_names("authors")).alias("team")).where(F.size("team") > 1)
    names = teams.select(F.explode("team").alias("author")).distinct()
    names = stored(names.repartitionByRange("author").sortWithinPartitions("author").withColumn("id", F.monotonically_increasing_id()), "coauthor-ids")
    papers = teams.withColumn("paper", F.monotonically_increasing_id())
    members = papers.select("paper", F.explode("team").alias("author")).join(names, "author")
    # Dealt out by paper first, so that numbers are shuffled one by one and not as partly filled lists.
    numbered = members.select("paper", "id").repartition("paper").groupBy("paper").agg(F.collect_list("id").alias("authors"))
    pairs = team_pairs(numbered, F.array_sort("authors")).groupBy(F.col("a").alias("src"), F.col("b").alias("dst"))
    return stored(pairs.agg(F.count("*").alias("weight")), "coauthor-pairs"), names


def _all_names(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    return (authorships(all_papers(articles, inproceedings).select("authors"))
            .select("author").distinct())


def coauthor_components(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """Connected groups of co-authors, labelled by their smallest name, with their sizes."""
    edges, names = numbered_pairs(articles, inproceedings)
    labels = with_component_size(stored(connected_components(names.select("id"), edges), "author-components"))
    groups = (labels.join(names, "id").join(names.select(F.col("id").alias("component"), F.col("author").alias("name")), "component")
              .select("author", F.col("name").alias("component"), "component_size"))
    alone = _all_names(articles, inproceedings).join(names, "author", "left_anti")
    return groups.unionByName(alone.select("author", F.col("author").alias("component"), F.lit(1).cast("bigint").alias("component_size")))


def coauthor_components_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coauthor_components(*read_bibliography(spark, tables_dir))


def most_frequent_author(articles: DataFrame, inproceedings: DataFrame) -> str | None:
    """The name with the most occurrences in both tables (ties by name); None if there are none."""
    counts = (authorships(all_papers(articles, inproceedings).select("authors"))
              .groupBy("author").agg(F.count(F.lit(1)).alias("n")))
    best = top_k(counts, [F.col("n").desc(), F.col("author").asc()], 1).collect()
    return best[0]["author"] if best else None


def collaboration_distance(articles: DataFrame, inproceedings: DataFrame,
                           source: str | None = None) -> DataFrame:
    """Fewest co-authorship steps from ``source`` (default: the most frequent name) to every
    connected author, the source included at distance 0."""
    spark = articles.sparkSession
    if source is None:
        source = most_frequent_author(articles, inproceedings)
    if source is None:
        return spark.createDataFrame([], "author string, distance int")
    edges, names = numbered_pairs(articles, inproceedings)
    dist = bfs_distances(edges, names.where(F.col("author") == source).select("id"), directed=False)
    others = dist.where("dist > 0").join(names, "id").select("author", F.col("dist").cast("int").alias("distance"))
    return others.unionByName(spark.createDataFrame([(source, 0)], "author string, distance int"))


def collaboration_distance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return collaboration_distance(*read_bibliography(spark, tables_dir))


def coauthor_pagerank(articles: DataFrame, inproceedings: DataFrame, damping: float = 0.85,
                      rounds: int = 10, state_dir: str | None = None) -> DataFrame:
    """PageRank over the weighted co-author graph (ranks sum to 1).

    Each pair is used in both directions; a node passes its rank to its
    neighbours in proportion to the pair weights.
    """
    pairs, names = numbered_pairs(articles, inproceedings)
    w = pairs.withColumnRenamed("weight", "n_papers")
    both = w.unionByName(w.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "n_papers"))
    strength = both.groupBy("src").agg(F.sum("n_papers").alias("ws"))
    edges = both.join(strength, "src").select(
        "src", "dst", (F.col("n_papers") / F.col("ws")).alias("weight"))
    nodes = strength.select(F.col("src").alias("id"))
    m = nodes.count()
    if m == 0:
        return articles.sparkSession.createDataFrame([], "author string, rank double")
    start = nodes.select("id", F.lit(1.0 / m).alias("rank"))
    teleport = nodes.select("id", F.lit((1.0 - damping) / m).alias("t"))
    ranks, _ = propagate(edges, teleport, start, damping, rounds=rounds, state_dir=state_dir,
                         persist_every=PERSIST_EVERY)
    return ranks.join(names, "id").select("author", "rank")


def coauthor_pagerank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coauthor_pagerank(*read_bibliography(spark, tables_dir))


def coauthor_triangle_count(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """Per author with co-authors: number of co-authors and of co-author triangles."""
    pairs, names = numbered_pairs(articles, inproceedings)
    return triangle_counts(pairs.select(F.col("src").alias("u"), F.col("dst").alias("v"))).join(names, "id").select("author", F.col("n_neighbors").alias("n_coauthors"), "n_triangles")


COAUTHOR_TRIANGLE_COUNT_SQL = f"""
WITH e AS (SELECT a, b FROM {SQL_PAIR_WEIGHTS}),
u AS (SELECT a AS x, b AS y FROM e UNION ALL SELECT b, a FROM e),
t AS (SELECT e1.a, e1.b, e2.b AS c FROM e e1 JOIN e e2 ON e1.b = e2.a JOIN e e3 ON e3.a = e1.a AND e3.b = e2.b),
tn AS (SELECT n, count(*) AS k FROM (SELECT a AS n FROM t UNION ALL SELECT b FROM t UNION ALL SELECT c FROM t) GROUP BY n)
SELECT u.x AS author, count(*) AS n_coauthors, coalesce(max(tn.k), 0) AS n_triangles
FROM u LEFT JOIN tn ON tn.n = u.x GROUP BY u.x
"""


def coauthor_triangle_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coauthor_triangle_count(*read_bibliography(spark, tables_dir))
