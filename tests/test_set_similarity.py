"""The most similar sets against a comparison of all pairs, on random sets."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from biblink.operators.set_similarity import most_similar_sets


def plain(rows: set[tuple[int, int]], k: int) -> set[tuple]:
    sets = defaultdict(set)
    for i, element in rows:
        sets[i].add(element)
    found = set()
    for i, s in sets.items():
        near = sorted((-len(s & t) / len(s | t), j, len(s & t)) for j, t in sets.items() if j != i and s & t)[:k]
        found |= {(i, rank, j, shared, -score) for rank, (score, j, shared) in enumerate(near, 1)}
    return found


@pytest.mark.parametrize("k", [1, 3, 10])
@pytest.mark.parametrize("common", [0.0, 0.7])
def test_equals_comparison_of_all_pairs(spark, k, common):
    """Elements -1, -2 and -3 are in most sets, sets 200 to 219 are copies, and set 999 holds nearly everything."""
    rng = random.Random(k)
    rows = {(i, rng.randint(0, 60)) for i in range(150) for _ in range(rng.randint(1, 6))}
    rows |= {(i, -e) for i in range(150) for e in (1, 2, 3) if rng.random() < common}
    rows |= {(i, e) for i in range(200, 220) for e in (3, 5, 8)} | {(300 + e, 1000 + e) for e in range(3)} | {(999, e) for e in range(-3, 55)}
    got = most_similar_sets(spark.createDataFrame(list(rows), "id bigint, element bigint"), k)
    assert {tuple(r) for r in got.collect()} == plain(rows, k)


@pytest.mark.parametrize("rare", [1, 4, 20])
def test_any_share_of_rare_elements(spark, rare):
    """The result is the same whether most pairs share rare elements or only frequent ones."""
    rng = random.Random(rare)
    rows = {(i, int(60 * rng.random() ** 3)) for i in range(200) for _ in range(rng.randint(1, 8))}
    rows |= {(i, e) for i in range(200, 206) for e in (0, 1, 40)}
    got = most_similar_sets(spark.createDataFrame(list(rows), "id bigint, element bigint"), 3, rare)
    assert {tuple(r) for r in got.collect()} == plain(rows, 3)


def test_sets_are_not_paired_to_count_what_is_rare(spark):
    """A set is sent the lists of its elements, so a pair with a rare element is found and counted in one pass."""
    from biblink.operators import set_similarity

    links = spark.createDataFrame([(g, 2, False, e, 0, 0) for g, e in [(1, 7), (1, 8), (2, 7), (2, 8), (3, 8), (3, 9)]],
                                  "g bigint, n bigint, copied boolean, element bigint, step int, rest bigint")
    near = set_similarity._paired_by_rare(links, 1).select("g", "h", "shared").collect()
    assert {tuple(r) for r in near} == {(1, 2, 2), (2, 1, 2), (3, 1, 1)}


def test_no_sets(spark):
    assert most_similar_sets(spark.createDataFrame([], "id bigint, element bigint"), 3).count() == 0
