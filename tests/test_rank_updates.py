"""Updated ranks against ranking the new links from the start."""

from __future__ import annotations

import os
import random

import pytest

from biblink.plans import linkgraph as L


#: Low, so that ranks stand still after few rounds.
DAMPING = 0.5


def exact_ranks(n_pages: int, lines: list[str], damping: float = DAMPING) -> dict[int, float]:
    """Ranks of pages 1 to ``n_pages`` and of all that they feed, scaled to 100."""
    out: dict[int, list[int]] = {}
    for line in lines:
        src, dsts = line.split(":")
        out.setdefault(int(src), []).extend(map(int, dsts.split()))
    ranks = dict.fromkeys(range(1, n_pages + 1), 100 / n_pages)
    for _ in range(300):
        after = dict.fromkeys(range(1, n_pages + 1), 100 * (1 - damping) / n_pages)
        for src, dsts in out.items():
            for dst in dsts:
                if src in ranks:
                    after[dst] = after.get(dst, 0.0) + damping * ranks[src] / len(dsts)
        ranks = after
    total = sum(ranks.values())
    return {page: 100 * rank / total for page, rank in ranks.items()}


def update(spark, scratch_dir, n_pages, old, new):
    titles = spark.createDataFrame([(i, f"page {i}") for i in range(1, n_pages + 1)], "page_id bigint, title string")
    old, new = (spark.createDataFrame(list(enumerate(lines, 1)), "line_no bigint, line string") for lines in (old, new))
    ranks = L.write_page_ranks(titles, old, os.path.join(scratch_dir, "old"), DAMPING)
    return {r["id"]: (r["old_rank"], r["new_rank"]) for r in L.update_page_ranks(titles, old, new, ranks, os.path.join(scratch_dir, "new"), DAMPING).collect()}


def test_update_equals_ranking_anew(spark, scratch_dir):
    """Page 41 and the untitled pages 42 and 43, which link to each other, lose all links; 50 gets its first."""
    rng = random.Random(3)
    old = [f"{i}: {' '.join(str(rng.randint(1, 40)) for _ in range(rng.randint(0, 6)))}" for i in range(1, 40)]
    new = list(old)
    old += ["40: 41 42 42 1", "42: 43", "43: 42 5"]
    new[4], new[7] = "5: 5 5 9 50", "8:"
    new += ["40: 1", "42: 43", "43: 42 7", "50: 51"]
    found = update(spark, scratch_dir, 41, old, new)
    before, after = exact_ranks(41, old), exact_ranks(41, new)
    assert found.keys() == before.keys() | after.keys()
    for page, (old_rank, new_rank) in found.items():
        assert old_rank == (pytest.approx(before[page], rel=1e-6) if page in before else None), page
        assert new_rank == (pytest.approx(after[page], rel=1e-6) if page in after else None), page


def test_unchanged_links_keep_their_ranks(spark, scratch_dir):
    found = update(spark, scratch_dir, 3, ["1: 2 3", "2: 1"], ["2: 1", "1: 3 2"])
    assert len(found) == 3 and all(old == new for old, new in found.values())


def test_malformed_line_fails(spark, scratch_dir):
    with pytest.raises(Exception, match="2"):
        update(spark, scratch_dir, 3, ["1: 2 3"], ["1: 2", "2: x"])
    assert not os.path.exists(os.path.join(scratch_dir, "new"))
