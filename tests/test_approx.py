"""Approximate jobs checked against exact DuckDB answers within their stated error bounds."""

from __future__ import annotations

import unicodedata

import pytest

from biblink.plans import approx as A
from biblink.plans.common import SQL_ALL_PAPERS, sql_area, sql_decade, sql_names
from biblink.sources import tables
from tests.conftest import data_dir, duck_for

FOLDERS = ["odd", "sf0.01"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_authors_within_5_percent(spark, folder):
    d = data_dir(folder)
    exact = dict(((a, dec), (n, m)) for a, dec, n, m in duck_for(d).execute(f"""
        SELECT p.area, p.decade, p.n, coalesce(q.m, 0) FROM
        (SELECT {sql_area('booktitle')} AS area, {sql_decade('year')} AS decade, count(*) AS n
         FROM inproceedings GROUP BY ALL) p
        LEFT JOIN (SELECT area, decade, count(DISTINCT author) AS m FROM
          (SELECT {sql_area('booktitle')} AS area, {sql_decade('year')} AS decade,
                  unnest({sql_names('authors')}) AS author FROM inproceedings) GROUP BY ALL) q
        USING (area, decade)""").fetchall())
    got = A.approx_distinct_authors_by_decade_area(tables.inproceedings(spark, d)).collect()
    assert len(got) == len(exact)
    for r in got:
        n, m = exact[(r.area, r.decade)]
        assert r.n_papers == n
        assert abs(r.est_authors - m) <= 0.05 * m


@pytest.mark.parametrize("folder", FOLDERS)
def test_team_size_quantile_rank_error(spark, folder):
    d = data_dir(folder)
    sizes = {}
    for kind, sz in duck_for(d).execute(
            f"SELECT kind, len({sql_names('authors')}) FROM {SQL_ALL_PAPERS}").fetchall():
        sizes.setdefault(kind, []).append(sz)
    a, i = tables.articles(spark, d), tables.inproceedings(spark, d)
    for r in A.approx_team_size_quantiles(a, i).collect():
        s = sizes[r.kind]
        n = len(s)
        assert r.n_papers == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in s
            assert sum(x < v for x in s) <= (q + 0.01) * n
            assert sum(x <= v for x in s) >= (q - 0.01) * n


def _check_heavy(got, truth, total, k):
    ranked = sorted(truth.values(), reverse=True)
    kth = ranked[k - 1] if len(ranked) >= k else 0
    names = {name for name, _ in got}
    for name, est in got:
        assert abs(est - truth[name]) <= 0.001 * total
        assert truth[name] >= kth - 0.002 * total
    for name, c in truth.items():
        if c > kth + 0.002 * total:
            assert name in names


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_authors_heavy_hitters(spark, folder):
    d = data_dir(folder)
    truth = dict(duck_for(d).execute(
        f"SELECT author, count(*) FROM (SELECT unnest({sql_names('authors')}) AS author FROM {SQL_ALL_PAPERS}) GROUP BY 1").fetchall())
    a, i = tables.articles(spark, d), tables.inproceedings(spark, d)
    got = [(r.author, r.est_count) for r in A.approx_top_authors(a, i).collect()]
    assert len(got) == 20
    _check_heavy(got, truth, sum(truth.values()), 20)


def test_a_small_summary_keeps_the_frequent_values(spark):
    # Made-up item stream with a skewed head and a long tail.
    rows = [("hot",)] * 3000 + [("warm",)] * 1000 + [(f"t{i}",) for i in range(6000)] + [(None,)] * 50
    df = spark.createDataFrame(rows, "item string").repartition(7)
    got = {r.item: r.est_count for r in A.frequent_values(df, "item", 2, capacity=100).collect()}
    assert abs(got["hot"] - 3000) <= 400 and abs(got["warm"] - 1000) <= 400
    assert A.frequent_values(df.limit(0), "item", 2).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_title_words_per_area(spark, folder):
    d = data_dir(folder)
    rows = duck_for(d).execute(f"SELECT {sql_area('booktitle')}, title FROM inproceedings").fetchall()
    per_area: dict[str, dict[str, int]] = {}
    for area, title in rows:
        counts = per_area.setdefault(area, {})
        for w in _words(title):
            counts[w] = counts.get(w, 0) + 1
    got: dict[str, list] = {}
    for r in A.approx_title_word_counts(tables.inproceedings(spark, d)).collect():
        got.setdefault(r.area, []).append((r.word, r.est_count))
    for area, truth in per_area.items():
        _check_heavy(got.get(area, []), truth, sum(truth.values()), 25)
        assert len(got.get(area, [])) == min(25, len(truth))


def _words(title):
    """Maximal runs of Unicode letters (L*) and decimal digits (Nd), lower-cased."""
    out, cur = [], []
    for ch in (title or "").lower():
        cat = unicodedata.category(ch)
        if cat.startswith("L") or cat == "Nd":
            cur.append(ch)
        elif cur:
            out.append("".join(cur))
            cur = []
    if cur:
        out.append("".join(cur))
    return out


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_near_duplicate_titles_recall_and_precision(spark, folder):
    from biblink.plans.bibliography import near_duplicate_titles
    d = data_dir(folder)
    sets = {}
    for key, title in duck_for(d).execute(
            "SELECT pub_key, title FROM articles UNION ALL SELECT pub_key, title FROM inproceedings").fetchall():
        w = set(_words(title))
        if len(w) >= 4:
            sets[key] = frozenset(w)
    truth = _pairs_at_least(sets, 0.9)
    rows = near_duplicate_titles(tables.articles(spark, d), tables.inproceedings(spark, d)).collect()
    got = {(r.a, r.b): r.jaccard for r in rows}
    for (a, b), j in got.items():
        assert a < b
        exact = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        assert j == pytest.approx(exact) and exact >= 0.8
    if truth:
        assert len(truth & set(got)) >= 0.9 * len(truth)


def _pairs_at_least(sets, t):
    """All pairs with Jaccard >= t, exactly, by prefix filtering: such a pair shares a word
    among the first |s| - ceil(t |s|) + 1 words of each set in a global (rare-first) order."""
    import math
    freq = {}
    for w in sets.values():
        for x in w:
            freq[x] = freq.get(x, 0) + 1
    order = {}
    index = {}
    for k, w in sets.items():
        ws = sorted(w, key=lambda x: (freq[x], x))
        order[k] = ws
        for x in ws[:len(ws) - math.ceil(t * len(ws)) + 1]:
            index.setdefault(x, []).append(k)
    out = set()
    for ks in index.values():
        for i in range(len(ks)):
            for j in range(i + 1, len(ks)):
                a, b = sorted((ks[i], ks[j]))
                if (a, b) not in out and len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= t:
                    out.add((a, b))
    return out


def test_near_duplicates_with_a_large_group_of_copies(spark):
    from biblink.plans.bibliography import near_duplicate_titles
    inproc = "pub_key string, title string, booktitle string, year string, authors array<string>"
    arts = "pub_key string, title string, journal string, year string, authors array<string>"
    base = "Fast joins over compressed column stores"
    rows = [(f"c/{i:03d}", base if i % 2 else base.upper() + ".", "VLDB", "2000", ["A"]) for i in range(60)]
    rows += [("c/edit", base + " revisited", "VLDB", "2001", ["B"]),
             ("c/null", None, None, None, None),
             ("c/short", "Fast joins", "ICDE", "2002", [])]
    art_rows = [("j/copy", "fast  JOINS over compressed column-stores", "TODS", "2003", ["C"]),
                ("j/other", "Learning to rank with sparse gradients", "JMLR", "2004", ["D"])]
    got = {(r.a, r.b): r.jaccard for r in near_duplicate_titles(
        spark.createDataFrame(art_rows, arts), spark.createDataFrame(rows, inproc)).collect()}
    copies = [f"c/{i:03d}" for i in range(60)] + ["j/copy"]
    want_copies = {(a, b) for a in copies for b in copies if a < b}
    assert {p for p, j in got.items() if j == 1.0} == want_copies
    edits = {p: j for p, j in got.items() if "c/edit" in p}
    assert set(edits) == {tuple(sorted((c, "c/edit"))) for c in copies}
    assert all(j == pytest.approx(6 / 7) for j in edits.values())
    assert not any("c/null" in p or "c/short" in p or "j/other" in p for p in got)
