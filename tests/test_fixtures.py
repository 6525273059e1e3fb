"""Hand-worked cases on tiny tables built by the tests (names and keys are made up)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from biblink.functions.columns import decade_of
from biblink.plans import bibliography as B
from biblink.plans import collaboration as C
from biblink.plans import linkgraph as L

INPROC = [
    ("c1", "t", "VLDB", "1995", ["Ann", "Bob"]),
    ("c2", "t", "SIGMOD Conference", "1999", ["Bob", "Ann", "Cy"]),
    ("c3", "t", "STOC", "1991", ["Cy", "Dee"]),
    ("c4", "t", "NIPS", "2005", ["Eve"]),
    ("c5", "t", "vldb", "1998", ["Dee", "Fay"]),
    ("c6", "t", "ICDE", "2001", []),
    ("c7", "t", "PLDI", "2018", ["Gus", "Gus"]),
    ("c8", "t", "PODS", "", ["Ann"]),
]
ARTS = [
    ("j1", "t", "TODS", "1996", ["Ann", "Bob"]),
    ("j2", "t", "JACM", "1997", ["Fay", "Hal"]),
    ("j3", "t", "JACM", "2003", ["Eve", "Fay"]),
    ("j4", "t", "CACM", "1949", ["Hal", "Ivy"]),
    ("j5", "t", "CACM", "2004", []),
]


@pytest.fixture()
def papers(spark):
    inp = spark.createDataFrame(INPROC, "pub_key string, title string, booktitle string, year string, authors array<string>")
    art = spark.createDataFrame(ARTS, "pub_key string, title string, journal string, year string, authors array<string>")
    return art, inp


def test_label_areas_exact_and_idempotent(papers):
    _, inp = papers
    once = B.label_areas(inp)
    got = {r.pub_key: r.area for r in once.collect()}
    assert got["c1"] == "Database" and got["c5"] == "UNKNOWN" and got["c7"] == "Systems"
    assert sorted(map(tuple, B.label_areas(once).collect())) == sorted(map(tuple, once.collect()))


def test_top_authors(papers):
    _, inp = papers
    assert [tuple(r) for r in B.top_authors_by_area(inp, "Database").collect()] == [
        ("Ann", 3), ("Bob", 2), ("Cy", 1)]
    assert [tuple(r) for r in B.top_authors_by_area(inp, "Systems").collect()] == [("Gus", 2)]
    assert [tuple(r) for r in B.top_authors_by_area(inp, "Theory", k=1).collect()] == [("Cy", 1)]


def test_journal_leaning(papers):
    art, inp = papers
    names = sorted(r.author for r in B.journal_leaning_authors(art, inp).collect())
    assert names == ["Fay", "Hal", "Ivy"]
    assert B.journal_leaning_author_count(art, inp).first().n_authors == 3


def test_avg_collaborators_both_readings(papers):
    art, inp = papers
    coded = {(r.decade, r.area): (r.n_authors, r.avg_collaborators)
             for r in C.avg_collaborators_as_coded(art, inp).collect()}
    assert len(coded) == 28
    assert coded[(1990, "Database")] == (3, pytest.approx(5 / 3))
    assert coded[(1990, "ML-AI")] == (6, pytest.approx(14 / 6))
    assert coded[(1990, "Theory")] == (4, pytest.approx(9 / 4))
    assert coded[(2000, "Database")] == (2, pytest.approx(1.0))
    assert coded[(2010, "Database")] == (1, pytest.approx(2.0))
    assert coded[(2010, "Systems")] == (0, None)
    assert coded[(1950, "Theory")] == (0, None)
    inside = {(r.decade, r.area): (r.n_authors, r.avg_collaborators)
              for r in C.avg_collaborators_within_area(art, inp).collect()}
    assert inside[(1990, "Database")] == (3, pytest.approx(7 / 3))
    assert inside[(1990, "Theory")] == (2, pytest.approx(5 / 2))
    assert inside[(2000, "ML-AI")] == (1, pytest.approx(1.0))
    assert inside[(1990, "ML-AI")] == (0, None)


def test_report_lines(papers, scratch_dir, spark):
    art, inp = papers
    lines = [r.line for r in C.collaborators_report_lines(art, inp).orderBy("line_no").collect()]
    assert len(lines) == 28
    assert lines[0] == "The avg. number of collobrators at year  1950 in the area Database is :   NaN"
    assert "The avg. number of collobrators at year  2010 in the area Database is :   2.0" in lines
    out = scratch_dir + "/report"
    C.write_collaborators_report(art, inp, out)
    assert [r.value for r in spark.read.text(out).collect()] == lines


@pytest.mark.parametrize("text,decade", [
    ("1999", 1990), ("+1999", 1990), ("-1995", -1990), ("", 0), (" 1999", 0),
    ("1999.0", 0), ("99999999999", 0), (None, 0), ("1999\n", 0)])
def test_decade_rule(spark, text, decade):
    df = spark.createDataFrame([(text,)], "y string")
    assert df.select(decade_of("y").alias("d")).first().d == decade


def _rank_case(spark, titles_n, lines):
    titles = spark.createDataFrame([(i, f"p{i}") for i in range(1, titles_n + 1)], "page_id bigint, title string")
    links = spark.createDataFrame(list(enumerate(lines, 1)), "line_no bigint, line string")
    return titles, links


@pytest.mark.parametrize("n,lines,expected", [
    (3, ["1: 2", "2: 3", "3: 1"], {1: 33.333333, 2: 33.333333, 3: 33.333333}),
    (3, ["1: 2", "2: 3"], {1: 18.441678, 2: 34.117105, 3: 47.441217}),
    (3, ["1: 2 2 3"], {1: 25.974026, 2: 40.692641, 3: 33.333333}),
    (2, ["1: 1", "2:"], {1: 86.956522, 2: 13.043478}),
    (2, ["1: 9", "9: 2", "8: 1"], {1: 27.991603, 2: 48.215535, 9: 23.792862}),
    (3, ["1: 2", "2: 1", "3: 1"], {1: 45.633455, 2: 49.366545, 3: 5.0}),
    (3, ["1: 2", "1: 3"], {1: 25.974026, 2: 37.012987, 3: 37.012987}),
])
def test_pagerank_small_graphs(spark, n, lines, expected):
    titles, links = _rank_case(spark, n, lines)
    got = {r.id: round(r.rank, 6) for r in L.pagerank_fixed_iterations(titles, links).collect()}
    assert got == pytest.approx(expected, abs=1e-6)


def test_top_pages_skip_untitled(spark):
    titles, links = _rank_case(spark, 2, ["1: 9", "9: 2", "8: 1"])
    ranks = L.pagerank_fixed_iterations(titles, links)
    assert [r.id for r in L.top_pages(titles, ranks).collect()] == [2, 1]


def test_pagerank_empty_titles(spark):
    titles, links = _rank_case(spark, 0, ["1: 2"])
    assert L.pagerank_fixed_iterations(titles, links).count() == 0


@pytest.mark.parametrize("bad", ["1 2", "7", "1: x", "", "a: 1"])
def test_malformed_links_line_fails(spark, bad):
    titles, links = _rank_case(spark, 2, ["1: 2", bad])
    with pytest.raises(Exception, match="malformed links line 2"):
        L.parse_link_lines(links).collect()


def test_pagerank_resumes_from_last_round(spark, scratch_dir):
    titles, links = _rank_case(spark, 3, ["1: 2", "2: 3"])
    state = scratch_dir + "/state"
    L.pagerank_fixed_iterations(titles, links, iterations=4, state_dir=state, persist_every=1).collect()
    from biblink.operators.pagerank import completed_rounds
    assert completed_rounds(spark, state) == [1, 2, 3, 4]
    resumed = {r.id: round(r.rank, 6) for r in
               L.pagerank_fixed_iterations(titles, links, iterations=10, state_dir=state,
                                           persist_every=1).collect()}
    assert completed_rounds(spark, state) == list(range(1, 11))
    assert resumed == pytest.approx({1: 18.441678, 2: 34.117105, 3: 47.441217}, abs=1e-6)


def test_pagerank_writes_every_few_rounds_and_resumes(spark, scratch_dir):
    from biblink.operators.pagerank import completed_rounds
    titles, links = _rank_case(spark, 3, ["1: 2", "2: 3", "3: 1 1"])
    whole = {r.id: r.rank for r in L.pagerank_fixed_iterations(titles, links, iterations=12).collect()}
    state = scratch_dir + "/state"
    L.pagerank_fixed_iterations(titles, links, iterations=7, state_dir=state, persist_every=3).collect()
    assert completed_rounds(spark, state) == [3, 6, 7]
    resumed = {r.id: r.rank for r in L.pagerank_fixed_iterations(
        titles, links, iterations=12, state_dir=state, persist_every=3).collect()}
    assert completed_rounds(spark, state) == [3, 6, 7, 9, 12]
    assert resumed == pytest.approx(whole, abs=1e-9)


def test_parse_link_lines_merges_sources(spark):
    _, links = _rank_case(spark, 0, ["3:\t5  6 ", "1:2", "3: 7 5", "4:"])
    got = {r.src: (list(r.dsts), r.n_lines) for r in L.parse_link_lines(links).collect()}
    assert got == {3: ([5, 6, 7, 5], 2), 1: ([2], 1), 4: ([], 1)}


def test_collapse_and_area_candidates(spark):
    inp = spark.createDataFrame(
        [("k1", "t", "PODS ", "2000", ["A"]), ("k2", "t", " vldb ", "2000", ["A"]),
         ("k3", "t", "ICML (2)", "2000", ["A"]), ("k4", "t", "VLDB", "2000", ["A"]),
         ("k5", "t", None, "2000", ["A"])],
        "pub_key string, title string, booktitle string, year string, authors array<string>")
    got = sorted(tuple(r) for r in B.unknown_venue_candidates(inp).collect())
    assert got == [(" vldb ", "VLDB", "Database", 1), ("PODS ", "PODS", "Database", 1)]


def test_team_and_pairs_on_big_team(spark):
    names = [f"N{i:03d}" for i in range(300)]
    art = spark.createDataFrame([("j", "t", "J", "2001", names)],
                                "pub_key string, title string, journal string, year string, authors array<string>")
    inp = spark.createDataFrame([], "pub_key string, title string, booktitle string, year string, authors array<string>")
    assert C.coauthor_pairs_by_decade(art, inp).count() == 300 * 299 // 2
    deg = C.collaborator_degrees_by_decade(art, inp)
    assert deg.agg(F.sum("degree")).first()[0] == 300 * 299


def test_hot_source_split_gives_the_same_ranks(spark):
    from biblink.operators.pagerank import hot_sources, propagate
    # Page 1 links to 60 pages (twice to page 2, once to itself); the others link back sparsely.
    lines = ["1: " + " ".join(str(i) for i in range(1, 61)) + " 2", "2: 1 3", "3: 1", "4:", "61: 1 1"]
    titles, links = _rank_case(spark, 61, lines)
    edges = L.rank_edges(links)
    n = 61
    start = titles.select(F.col("page_id").alias("id"), F.lit(100.0 / n).alias("rank"))
    tele = titles.select(F.col("page_id").alias("id"), F.lit(100.0 * 0.15 / n).alias("t"))
    hot = {r.src: r.buckets for r in hot_sources(edges, 8, min_share=5).collect()}
    # 64 distinct pairs over 8 partitions: a share of 8 edges; page 1's 60 targets need 8 buckets.
    assert hot == {1: 8}
    split, _ = propagate(edges, tele, start, 0.85, rounds=10, hot_share=5)
    plain, _ = propagate(edges, tele, start, 0.85, rounds=10, hot_share=10 ** 9)
    a = {r.id: r.rank for r in split.collect()}
    b = {r.id: r.rank for r in plain.collect()}
    assert a == pytest.approx(b, rel=1e-12)


def test_avg_collaborators_with_chosen_cells_and_venue_map(papers):
    art, inp = papers
    full = {(r.decade, r.area): (r.n_authors, r.avg_collaborators)
            for r in C.avg_collaborators_as_coded(art, inp).collect()}
    part = C.avg_collaborators(art, inp, decades=(2000, 1990), areas=("Theory", "Database")).collect()
    assert [(r.decade, r.area, r.line_no) for r in sorted(part, key=lambda r: r.line_no)] == [
        (2000, "Theory", 1), (2000, "Database", 2), (1990, "Theory", 3), (1990, "Database", 4)]
    assert {(r.decade, r.area): (r.n_authors, r.avg_collaborators) for r in part} == \
        {k: full[k] for k in [(2000, "Theory"), (2000, "Database"), (1990, "Theory"), (1990, "Database")]}
    data = {"Data": ("VLDB", "vldb")}
    labels = {r.pub_key: r.area for r in B.label_areas(inp, data).collect()}
    assert (labels["c1"], labels["c5"], labels["c2"]) == ("Data", "Data", "UNKNOWN")
    out = C.avg_collaborators(art, inp, "outside", "positional", decades=(1990,), areas=("Data",),
                              taxonomy=data).collect()
    assert [(r.decade, r.area, r.n_authors, r.avg_collaborators) for r in out] == [(1990, "Data", 2, 2.0)]
    ins = C.avg_collaborators(art, inp, "inside", "unordered", decades=(1990,), areas=("Data",),
                              taxonomy=data).collect()
    assert [(r.n_authors, r.avg_collaborators) for r in ins] == [(4, 2.0)]


@pytest.mark.parametrize("parts", [1, 3, 8, 64])
def test_hot_sources_fit_in_one_row_per_partition(spark, parts):
    from biblink.operators.pagerank import hot_sources
    # Skewed out-degrees: source s has s * s edges, plus one very hot source.
    rows = [(s, d, 1.0) for s in range(1, 12) for d in range(s * s)] + [(99, d, 1.0) for d in range(500)]
    edges = spark.createDataFrame(rows, "src bigint, dst bigint, weight double")
    hot = hot_sources(edges, parts, min_share=1).collect()
    share = max(len(rows) // parts, 1)
    assert len(hot) < max(parts, 2)
    degree = {}
    for s, _, _ in rows:
        degree[s] = degree.get(s, 0) + 1
    assert {r.src: r.buckets for r in hot} == {
        s: -(-n // share) for s, n in degree.items() if n > share}
