"""Conversation repair against a search over all edits; the turns are made up for these tests."""

from __future__ import annotations

import random
from functools import cache

import pytest
from pyspark.sql import functions as F

from biblink.llm import conversation_repair as cr
from biblink.llm import jobs, sequences

NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def cheapest(turns: str) -> tuple[int, str, tuple]:
    """Cost, audit and kept turns (role, index; None for inserted ones) of the best of all edit sequences."""

    @cache
    def best(i: int, before: str, inserted: int):
        ways = [(0, "", ())] if i == len(turns) and before in ("", "a") else []
        if inserted < 3:
            ways += [(w[0] + 3, "I" + w[1], ((r, None), *w[2])) for r in NEXT[before] if r != "s" and (w := best(i, r, inserted + 1))]
        if i < len(turns):
            turn, cut = turns[i], 3 * turns[i].isupper()
            if w := best(i + 1, before, 0):
                ways.append((w[0] + 4, "D" + w[1], w[2]))
            for role in NEXT[before] if turn != "-" else "":
                if w := best(i + 1, role, 0):
                    if role == turn.lower():
                        ways.append((w[0] + cut, "K" + w[1], ((role, i), *w[2])))
                    elif role != "s":
                        ways.append((w[0] + cut + 3, "R" + w[1], ((role, i), *w[2])))
        return min(ways, key=lambda w: w[:2], default=None)

    return best(0, "", 0)


@pytest.mark.parametrize("block", [1, 2, 4, 99])
def test_blocks_of_turns_give_the_cheapest_edits(block):
    rng = random.Random(block)
    for _ in range(600):
        turns = "".join(rng.choices("suaoSUAO-", weights=[2, 5, 5, 1, 1, 2, 2, 1, 2], k=rng.randint(1, 9)))
        blocks = [turns[i:i + block] for i in range(0, len(turns), block)]
        cost, states = cr.route([cr.ranked(b) for b in blocks])
        found = [e for b, start, end, last in zip(blocks, [0, *states], states, [False] * (len(blocks) - 1) + [True], strict=False)
                 for e in cr.edits(b, start, end, last)]
        assert (cost, cr.audit("".join(found))) == cheapest(turns)[:2]


SCHEMA = "conv_id bigint, turn bigint, role string, text string, position string, step int, block string"


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(5)
    roles = ["system", "user", "user", "assistant", "assistant", None, "tool"]
    texts = ["Yes.", "Why?", "Cut off", "", None, " \n", "Fine. \n", "No!", "ünd so"]
    found = {n: [(rng.choice([None, *range(n)]) if n % 3 else t, rng.choice(roles), rng.choice(texts)) for t in range(n)] for n in range(1, 12)}
    found[20] = [(0, "user", "Same.")] * 9
    found[21] = [(t, ("user", "assistant")[t % 2], f"{t}.") for t in range(60)]
    return found


@pytest.mark.parametrize("block", [3, 512])
def test_tables_with_odd_rows(spark, conversations, block, monkeypatch):
    monkeypatch.setattr(cr, "BLOCK", block)
    rows = [(c, *turn, "x", 1, "y") for c, turns in conversations.items() for turn in turns]
    report, repaired = cr.repair(spark.createDataFrame(rows, SCHEMA))
    report = {r.conv_id: r for r in report.collect()}
    got: dict[int, list] = {}
    for r in sorted(repaired.collect(), key=lambda r: (r.conv_id, r.position, r.step)):
        got.setdefault(r.conv_id, []).append((r.role, r.text))
    assert report.keys() == conversations.keys()
    for c, turns in conversations.items():
        turns = sorted(((t, r or "", x or "") for t, r, x in turns), key=lambda t: (t[0] is not None, t[0] or 0, *t[1:]))
        codes, counts = "", {"blank": 0, "duplicate": 0, "truncated": 0}
        for i, (_, role, text) in enumerate(turns):
            fault = ("blank" if not text.strip() else "duplicate" if (role, text) in [t[1:] for t in turns[:i]]
                     else "truncated" if text.strip()[-1] not in ".!?" else None)
            if fault:
                counts[fault] += 1
            initial = role[:1] if role[:1] in ("s", "u", "a") else "o"
            codes += "-" if fault in ("blank", "duplicate") else initial.upper() if fault else initial
        cost, audit, kept = cheapest(codes)
        numbers = {t[0] for t in turns if t[0] is not None}
        assert {n: report[c][n] for n in counts} == counts
        assert (report[c].cost, report[c].audit) == (cost, audit)
        assert report[c].gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert report[c].illegal == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
        assert got.get(c, []) == [(NAMES[role], "") if i is None else (turns[i][1] if turns[i][1][:1] == role else NAMES[role], turns[i][2])
                                  for role, i in kept]


def test_conversations_that_lost_all_turns(spark):
    turns = spark.createDataFrame([], SCHEMA)
    (row,) = jobs.repaired_conversations(turns, spark.createDataFrame([(7,)], "conv_id bigint")).collect()
    assert tuple(row) == (7, 0, 0, 0, 0, 0, 0, "", jobs.EMPTY_SHA256)


def test_positions_and_totals_go_on_across_partitions(spark):
    rng = random.Random(6)
    rows = [(rng.choice([None, 1, 1, 1, 1, 2, 3]), i, i % 7) for i in range(500)]
    df = spark.createDataFrame(rows, "g int, i bigint, n bigint").repartition(5)
    with_totals = sequences.numbered(df, "g", [F.col("i")], [F.col("i")], so_far="n").collect()
    assert len(with_totals) == len(rows)
    for r in with_totals:
        before = [n for g, i, n in rows if g == r.g and i <= r.i]
        assert (r.position, r.so_far) == (len(before), sum(before))
