"""People behind one name and communities, against plain versions."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import pytest

from biblink.operators import cores
from biblink.operators.store import stored
from biblink.sources.tables import ARTICLES_SCHEMA, INPROCEEDINGS_SCHEMA


def bibliography(spark, papers: dict[str, list]):
    """Papers by key; keys from "m" on are conference papers."""
    arts = [(k, "t", "j", "2000", a) for k, a in papers.items() if k < "m"]
    inps = [(k, "t", "b", "2000", a) for k, a in papers.items() if k >= "m"]
    return spark.createDataFrame(arts, ARTICLES_SCHEMA), spark.createDataFrame(inps, INPROCEEDINGS_SCHEMA)


def people(rows) -> dict[tuple, str | None]:
    """The person of each (name, kind, key): chains of papers with a second name in common."""
    papers = defaultdict(dict)
    for kind, key, names in rows:
        names = {n for n in names or [] if n}
        for name in names:
            papers[name][key] = kind, names - {name}
    found = {}
    for name, mine in papers.items():
        by_other = defaultdict(set)
        for key, (_, others) in mine.items():
            for other in others:
                by_other[other].add(key)
        left = set(mine)
        while left:
            group, todo = set(), [left.pop()]
            while todo:
                key = todo.pop()
                group.add(key)
                near = {k for other in mine[key][1] for k in by_other[other]} & left
                left -= near
                todo += near
            found |= {(name, mine[key][0], key): min(group) if mine[key][1] else None for key in group}
    return found


def plain_modularity(papers, community: dict[str, str]) -> float:
    weights = Counter(pair for names in papers for pair in combinations(sorted({n for n in names or [] if n}), 2))
    total = sum(weights.values())
    inside = sum(w for (a, b), w in weights.items() if community[a] == community[b])
    strength = Counter()
    for (a, b), w in weights.items():
        strength[community[a]] += w
        strength[community[b]] += w
    return inside / total - sum((s / (2 * total)) ** 2 for s in strength.values())


def test_core_numbers_follow_only_nodes_that_change(spark, monkeypatch):
    told = []

    def counted(df, job):
        table = stored(df, job)
        if job == "core-news":
            told.append(table.count())
        return table

    monkeypatch.setattr(cores, "stored", counted)
    group, path = [(a, b) for a in range(20) for b in range(a + 1, 20)], [(i, i + 1) for i in range(100, 111)]
    found = cores.core_numbers(spark.createDataFrame(group + path, "src bigint, dst bigint"))
    assert {r.id: r.core for r in found.collect()} == dict.fromkeys(range(20), 19) | dict.fromkeys(range(100, 112), 1)
    # Every node hears of its neighbours once; then the path gives way from its ends, two nodes at a time.
    assert told[0] == 32 and len(told) > 3 and max(told[1:]) <= 4
