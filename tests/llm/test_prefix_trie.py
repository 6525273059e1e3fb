"""The conversation trie against one built in memory; the turns are made up for these tests."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from biblink.llm import prefix_trie as pt

SCHEMA = "conv_id bigint, turn bigint, role string, text string, top string, depth string, ending int"


def plain(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """conv_id, depth, parent, members, children, leaves, saved characters and the ids that end there."""
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def under(node):
        return [node] + [n for child in children[node] for n in under(child)]

    return {(min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]),
             sum(not children[n] for n in under(node)), sum((len(members[n]) - 1) * len(n[-1][1]) for n in under(node) if n),
             tuple(sorted(c for c in convs if len(conversations[c]) == len(node)))) for node, convs in members.items()}


def found(spark, conversations: dict[int, list[tuple]], extra: tuple = ("x", "y", 1)) -> set[tuple]:
    rows = [(c, t, role, text, *extra) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    random.Random(0).shuffle(rows)
    nodes, endings = pt.prefix_trie(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(c,) for c in conversations], "conv_id bigint"))
    ends = defaultdict(list)
    for r in endings.collect():
        ends[r.ending].append(r.conv_id)
    return {(*r[:-1], tuple(sorted(ends[r.ending])) if r.ending else ()) for r in nodes.collect()}


@pytest.mark.parametrize("limit", [1, 12, 20_000])
def test_nodes_equal_a_trie_in_memory(spark, limit, monkeypatch):
    monkeypatch.setattr(pt, "CONTAINER_TURNS", limit)
    rng = random.Random(limit)
    turn = lambda: (rng.choice(["user", "assistant"]), rng.choice(["a", "bé", "", "long text " * 3]))
    start = [turn(), turn()]
    conversations = {c: (start if c % 2 else []) + [turn() for _ in range(rng.choice([0, 0, 1, 2, 5]))] for c in range(3, 50)}
    conversations |= {c: conversations[5] for c in (1, 70, 71)} | {80: [], 81: []}
    assert found(spark, conversations) == plain(conversations)


def test_null_roles_and_texts_are_empty(spark):
    assert found(spark, {4: [(None, "a"), ("u", None)], 2: [("", "a"), ("u", "")], 9: [("a", ""), ("u", "")]}) == plain(
        {4: [("", "a"), ("u", "")], 2: [("", "a"), ("u", "")], 9: [("a", ""), ("u", "")]})


def test_only_turnless_conversations_and_none_at_all(spark):
    assert found(spark, {3: [], 2: []}) == {(2, 0, None, 2, 0, 1, 0, (2, 3))}
    nodes, _ = pt.prefix_trie(spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "conv_id bigint"))
    assert nodes.count() == 0
