"""Graph jobs against plain-Python versions over the same tables."""

from __future__ import annotations

import collections
import re

import duckdb
import numpy as np
import pytest

from biblink.operators.pagerank import dealt_by_source
from biblink.plans import collaboration as C
from biblink.plans import linkgraph as L
from biblink.sources import tables
from tests.conftest import data_dir

FOLDER = "odd"


def _links():
    rows = duckdb.sql(f"SELECT line_no, line FROM '{data_dir(FOLDER)}/link_lines.parquet' ORDER BY line_no").fetchall()
    occ = []
    for _, line in rows:
        head, rest = line.split(":", 1)
        src = int(head.strip())
        for tok in re.split(r"\s+", rest.strip()):
            if tok:
                occ.append((src, int(tok)))
    return occ


def _titles():
    return [r[0] for r in duckdb.sql(f"SELECT page_id FROM '{data_dir(FOLDER)}/titles.parquet'").fetchall()]


def _papers():
    out = []
    for t in ("articles", "inproceedings"):
        for (authors,) in duckdb.sql(f"SELECT authors FROM '{data_dir(FOLDER)}/{t}.parquet'").fetchall():
            out.append([a for a in (authors or []) if a])
    return out


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = collections.defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def _bfs(adj, start):
    dist = {start: 0}
    frontier = [start]
    while frontier:
        nxt = []
        for u in frontier:
            for v in adj.get(u, ()):
                if v not in dist:
                    dist[v] = dist[u] + 1
                    nxt.append(v)
        frontier = nxt
    return dist


@pytest.fixture(scope="module")
def link_tables(spark):
    d = data_dir(FOLDER)
    return tables.titles(spark, d), tables.link_lines(spark, d)


@pytest.fixture(scope="module")
def bib_tables(spark):
    d = data_dir(FOLDER)
    return tables.articles(spark, d), tables.inproceedings(spark, d)


def test_link_graph_components(link_tables):
    occ = _links()
    nodes = set(_titles()) | {s for s, _ in occ} | {d for _, d in occ}
    want = _union_find(nodes, occ)
    got = {r.id: (r.component, r.component_size) for r in L.link_graph_components(*link_tables).collect()}
    assert got == want


def test_link_hop_distance(link_tables):
    adj = collections.defaultdict(set)
    for s, d in _links():
        adj[s].add(d)
    want = _bfs(adj, 1)
    got = {r.id: r.hops for r in L.link_hop_distance(link_tables[1], 1).collect()}
    assert got == want


def test_hits(link_tables):
    pairs = sorted(set(_links()))
    ids = sorted({s for s, _ in pairs} | {d for _, d in pairs})
    ix = {v: i for i, v in enumerate(ids)}
    a = np.zeros((len(ids), len(ids)))
    for s, d in pairs:
        a[ix[s], ix[d]] = 1.0
    hub = np.ones(len(ids))
    for _ in range(20):
        auth = a.T @ hub
        auth = auth / auth.sum() if auth.sum() else auth
        hub = a @ auth
        hub = hub / hub.sum() if hub.sum() else hub
    got = {r.id: (r.hub, r.authority) for r in L.hits_scores(link_tables[1]).collect()}
    assert set(got) == set(ids)
    for v in ids:
        assert got[v][0] == pytest.approx(hub[ix[v]], abs=1e-12)
        assert got[v][1] == pytest.approx(auth[ix[v]], abs=1e-12)


def _rank_rounds(edges, teleport, start, rounds=None, tol=None):
    out = collections.defaultdict(int)
    for s, _ in edges:
        out[s] += 1
    r = dict(start)
    k = 0
    while True:
        nxt = collections.defaultdict(float, teleport)
        for s, d in edges:
            if s in r:
                nxt[d] += 0.85 * r[s] / out[s]
        k += 1
        delta = sum(abs(nxt.get(v, 0.0) - r.get(v, 0.0)) for v in set(nxt) | set(r))
        r = dict(nxt)
        if rounds is not None and k >= rounds:
            break
        if tol is not None and (delta < tol or k >= 500):
            break
    total = sum(r.values())
    return {v: x * 100.0 / total for v, x in r.items()}, k


def test_personalized_pagerank(link_tables):
    occ = _links()
    want, _ = _rank_rounds(occ, {1: 15.0}, {1: 100.0}, rounds=10)
    got = {r.id: r.rank for r in L.personalized_pagerank(link_tables[1], [1]).collect()}
    assert got == pytest.approx(want, rel=1e-9, abs=1e-12)


def test_pagerank_until_converged(link_tables):
    occ = _links()
    pages = _titles()
    n = len(pages)
    want, k = _rank_rounds(occ, {p: 100 * 0.15 / n for p in pages}, {p: 100.0 / n for p in pages}, tol=1e-9)
    rows = L.pagerank_until_converged(*link_tables).collect()
    got = {r.id: r.rank for r in rows}
    assert {r.rounds for r in rows} == {k}
    assert got == pytest.approx(want, rel=1e-6)


def test_pagerank_until_converged_resumes(spark, link_tables, tmp_path):
    from biblink.operators.pagerank import completed_rounds
    state = str(tmp_path / "state")
    whole = L.pagerank_until_converged(*link_tables).collect()
    stopped = L.pagerank_until_converged(*link_tables, max_rounds=12, state_dir=state).collect()
    assert {r.rounds for r in stopped} == {12}
    assert completed_rounds(spark, state) == list(range(1, 13))
    resumed = L.pagerank_until_converged(*link_tables, state_dir=state).collect()
    assert {r.rounds for r in resumed} == {r.rounds for r in whole}
    assert {r.id: r.rank for r in resumed} == pytest.approx({r.id: r.rank for r in whole}, rel=1e-9)


def test_coauthor_components_and_distance(bib_tables):
    papers = _papers()
    names = {a for p in papers for a in p}
    edges = [(a, b) for p in papers for a in set(p) for b in set(p) if a < b]
    want = _union_find(names, edges)
    got = {r.author: (r.component, r.component_size) for r in C.coauthor_components(*bib_tables).collect()}
    assert got == want
    counts = collections.Counter(a for p in papers for a in p)
    source = min(counts, key=lambda a: (-counts[a], a))
    adj = collections.defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
        adj[b].add(a)
    got_d = {r.author: r.distance for r in C.collaboration_distance(*bib_tables).collect()}
    assert got_d == _bfs(adj, source)


def test_coauthor_pagerank(bib_tables):
    w = collections.Counter()
    for p in _papers():
        s = sorted(set(p))
        for i in range(len(s)):
            for j in range(i + 1, len(s)):
                w[(s[i], s[j])] += 1
    nodes = sorted({a for pair in w for a in pair})
    strength = collections.Counter()
    for (a, b), n in w.items():
        strength[a] += n
        strength[b] += n
    m = len(nodes)
    r = {v: 1.0 / m for v in nodes}
    for _ in range(10):
        nxt = {v: 0.15 / m for v in nodes}
        for (a, b), n in w.items():
            nxt[b] += 0.85 * r[a] * n / strength[a]
            nxt[a] += 0.85 * r[b] * n / strength[b]
        r = nxt
    got = {row.author: row.rank for row in C.coauthor_pagerank(*bib_tables).collect()}
    assert got == pytest.approx(r, rel=1e-9, abs=1e-15)
    assert sum(got.values()) == pytest.approx(1.0)


@pytest.mark.parametrize("hot_share", [2, 10000])
def test_values_meet_all_links_of_their_source(spark, hot_share):
    """Links stay where they are while values move to them, also those of a source split over partitions."""
    links = [(1, t) for t in range(20)] + [(2, 3), (3, 1)]
    kept, joined = dealt_by_source(spark.createDataFrame(links, "src bigint, dst bigint"), 4, hot_share)
    met = joined(spark.createDataFrame([(1, 0.5), (3, 2.0), (9, 1.0)], "id bigint, v double"))
    assert sorted((r.src, r.dst, r.v) for r in met.collect()) == sorted((s, t, {1: 0.5, 3: 2.0}[s]) for s, t in links if s != 2)
    kept.unpersist()
