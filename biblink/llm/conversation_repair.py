"""Cheapest repair of conversations whose turns were lost, doubled, cut or mislabelled.

A sound conversation is empty, or an optional system turn followed by pairs of
user and assistant turns.  Turns can be kept, given another role, deleted, or
inserted without text.  The cheapest way is a shortest path over the grammar's
states, one step per turn.  A step's weight is one integer: its cost in the high
digits, its audit letters in digits of their own further down.  So the smallest
sum settles cost and ties at once, and its low digits spell the audit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from biblink.llm.common import sized, stored
from biblink.llm.sequences import numbered

KEEP, RELABEL, DELETE, INSERT, CUT = 0, 3, 4, 3, 3

#: Turns of a conversation that are weighed together.
BLOCK = 512

#: Space, tab, line feed, vertical tab, form feed and carriage return.
_BLANKS = " \t\n\v\f\r"

#: By state (nothing yet, after system, user, assistant): the roles that may come next and the states they lead to.
_NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: By state: the turns to insert at the end.
_ENDING = ("", "ua", "a", "")
#: Audit letters by digit; 0 fills up a turn's three digits at the end.
_LETTERS = " DIKR"
_DIGITS, _TURN = 3, 9


def _insertions(state: int) -> list[tuple[int, str]]:
    """The states that inserted turns lead to, each by the shortest way, with the turns' roles."""
    found = {state: ""}
    for at, roles in (queue := [(state, "")]):
        for role, to in _NEXT[at].items():
            if role != "s" and to not in found:
                found[to] = roles + role
                queue.append((to, roles + role))
    return list(found.items())


def _steps(turn: str) -> tuple[dict[int, tuple[int, int, str]], ...]:
    """By state before and after a turn: the cheapest step's cost, letter digits and edits.

    ``turn`` is the role's initial, in upper case if the text is cut short, or
    "-" for a turn that has to go.  Edits are the roles of inserted turns (u, a)
    and then K, D, U or A for the turn itself.
    """
    table = []
    for state in range(len(_NEXT)):
        steps: dict[int, tuple[int, int, str]] = {}
        for at, roles in _insertions(state):
            own = [(at, DELETE, "D")]
            if turn != "-":
                cut = CUT if turn.isupper() else 0
                own += [(to, cut + (KEEP if role == turn.lower() else RELABEL), "K" if role == turn.lower() else role.upper())
                        for role, to in _NEXT[at].items() if role != "s" or turn.lower() == "s"]
            for to, cost, edit in own:
                digits = 0
                for letter in audit(roles + edit).ljust(_DIGITS):
                    digits = digits << 3 | _LETTERS.index(letter)
                step = cost + INSERT * len(roles), digits, roles + edit
                steps[to] = min(steps.get(to, step), step)
        table.append(steps)
    return tuple(table)


def audit(edits: str) -> str:
    """Edits as letters: Insert, Keep, Delete, Rerole."""
    return edits.translate(str.maketrans("uaUA", "IIRR"))


#: The steps for every kind of turn.
STEPS = {turn: _steps(turn) for turn in "suaoSUAO-"}


def weigh(turns: str) -> list[list[int | None]]:
    """By state before and after these turns: the smallest sum of step weights."""
    sums = []
    for start in range(len(_NEXT)):
        best: list[int | None] = [None] * len(_NEXT)
        best[start] = 0
        for i, turn in enumerate(turns, 1):
            after: list[int | None] = [None] * len(_NEXT)
            for state, steps in enumerate(STEPS[turn]):
                if best[state] is not None:
                    for to, (cost, digits, _) in steps.items():
                        weight = best[state] + (cost << _TURN * len(turns)) + (digits << _TURN * (len(turns) - i))
                        if after[to] is None or weight < after[to]:
                            after[to] = weight
            best = after
        sums.append(best)
    return sums


def edits(turns: str, start: int, end: int, last: bool) -> list[str]:
    """Every turn's edits on the cheapest way between two states; the last turn of a conversation ends it."""
    weight, state, found = weigh(turns)[start][end], start, []
    for i, turn in enumerate(turns, 1):
        digits = weight >> _TURN * (len(turns) - i) & (1 << _TURN) - 1
        state, edit = next((to, e) for to, (_, d, e) in STEPS[turn][state].items() if d == digits)
        found.append(edit)
    if last:
        found[-1] += _ENDING[state]
    return found


def ranked(turns: str) -> list[int | None]:
    """The sums of :func:`weigh` in a row, as 4 * cost + the rank of the letters among those from the same state.

    Steps end with a turn of the conversation, so the letters of two ways
    through a block differ before either ends: later blocks can't change their order.
    """
    low = (1 << _TURN * len(turns)) - 1
    found: list[int | None] = []
    for row in weigh(turns):
        order = sorted(w & low for w in row if w is not None)
        found += [None if w is None else 4 * (w >> _TURN * len(turns)) + order.index(w & low) for w in row]
    return found


def route(blocks: list[list[int | None]]) -> tuple[int, list[int]]:
    """The least cost of a conversation and the state after each of its blocks."""
    n = len(_NEXT)
    best, choices = [INSERT * len(roles) for roles in _ENDING], []
    for block in reversed(blocks):
        ways = [min((4 * best[to] + block[n * state + to], to) for to in range(n) if block[n * state + to] is not None)
                for state in range(n)]
        best = [way // 4 for way, _ in ways]
        choices.append([to for _, to in ways])
    state, states = 0, []
    for choice in reversed(choices):
        state = choice[state]
        states.append(state)
    return best[0], states


_INTS = T.ArrayType(T.IntegerType())


@F.arrow_udf(_INTS)
def _ranked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    known = lru_cache(4096)(ranked)  # short conversations look much alike
    for turns in batches:
        yield pa.array([known(t) for t in turns.to_pylist()], pa.list_(pa.int32()))


@F.arrow_udf(T.StructType([T.StructField("cost", T.LongType()), T.StructField("states", _INTS)]))
def _route(blocks: pa.Array) -> pa.Array:
    rows = [route(b) for b in blocks.to_pylist()]
    return pa.StructArray.from_arrays([pa.array([c for c, _ in rows], pa.int64()), pa.array([s for _, s in rows], pa.list_(pa.int32()))],
                                      names=["cost", "states"])


@F.arrow_udf(T.ArrayType(T.StringType()))
def _edits(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
    known = lru_cache(4096)(edits)
    for columns in batches:
        yield pa.array([known(*row) for row in zip(*[c.to_pylist() for c in columns], strict=True)], pa.list_(pa.string()))


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The faults and cheapest repair of every conversation, and the repaired turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored.  A conversation's rows count in the order of turn (null
    first), then role, then text.  Null roles and texts are empty; rows without
    ``conv_id`` are one conversation.

    The first table has a row for each conversation: ``gaps`` (turn numbers
    missing between the first and the last), the number of turns that are
    ``blank``, else ``duplicate`` (role and text came before), else
    ``truncated`` (not ended by ``.``, ``!`` or ``?``), ``illegal`` (neighbours
    that may not follow each other), the repair's ``cost`` and its ``audit``.
    The second holds ``conv_id``, ``role`` and ``text`` in the order of
    ``position`` and ``step``.

    A long conversation is weighed in blocks on many tasks; only a few numbers
    for each block meet in one place.
    """
    rows = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    start = F.left("text", F.lit(32))
    rows = numbered(rows, "conv_id", [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")],
                    [F.col("turn").asc_nulls_first(), F.col("role"), start])

    trimmed = F.rtrim("text", F.lit(_BLANKS))
    facts = rows.select("conv_id", "position", "turn", "role", F.md5("text").alias("digest"), (trimmed == "").alias("blank"),
                        (~F.right(trimmed, F.lit(1)).isin(".", "!", "?")).alias("truncated"))
    facts = stored(facts, "turn-facts")
    repeated = (facts.where("not blank").groupBy("conv_id", "role", "digest").agg(F.min("position").alias("first"), F.count("*").alias("n"))
                .where("n > 1").select(F.col("conv_id").alias("c"), F.col("role").alias("r"), F.col("digest").alias("d"), "first"))
    facts = facts.join(sized(stored(repeated, "repeated-turns")), F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("role") == F.col("r"))
                       & (F.col("digest") == F.col("d")), "left")
    duplicate = ~F.col("blank") & F.coalesce(F.col("position") > F.col("first"), F.lit(False))
    truncated = ~F.col("blank") & ~duplicate & F.col("truncated")
    initial = F.left("role", F.lit(1))
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    code = F.when(F.col("blank") | duplicate, "-").when(truncated, F.upper(initial)).otherwise(initial)

    block = F.floor((F.col("position") - 1) / BLOCK).alias("block")
    ordered = F.sort_array(F.collect_list(F.struct("position", code.alias("code"), initial.alias("initial"))))
    blocks = facts.groupBy("conv_id", block).agg(
        ordered.alias("turns"), *[F.count_if(fault).alias(name) for name, fault in (
            ("blank", F.col("blank")), ("duplicate", duplicate), ("truncated", truncated))])
    blocks = stored(blocks.select("conv_id", "block", "blank", "duplicate", "truncated", F.array_join("turns.code", "").alias("codes"),
                                  F.array_join("turns.initial", "").alias("initials")).withColumn("weights", _ranked("codes")), "turn-blocks")

    whole = blocks.groupBy("conv_id").agg(
        *[F.sum(n).alias(n) for n in ("blank", "duplicate", "truncated")],
        F.sort_array(F.collect_list(F.struct("block", "initials", "weights"))).alias("blocks"))
    initials = F.array_join("blocks.initials", "")
    whole = stored(whole.select("conv_id", "blank", "duplicate", "truncated", _route("blocks.weights").alias("route"),
                                (F.length(initials) - 1 - F.regexp_count(initials, F.lit("(?=su|ua|au)"))).cast("bigint").alias("illegal")),
                   "conversation-routes")
    steps = whole.select(F.col("conv_id").alias("c"), F.posexplode("route.states").alias("b", "end"), "route.states")
    steps = steps.select("c", "b", "end", F.when(F.col("b") == 0, 0).otherwise(F.get("states", F.col("b") - 1)).alias("start"),
                         (F.col("b") == F.size("states") - 1).alias("last"))
    edited = stored(blocks.join(steps, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("block") == F.col("b")))
                    .select("conv_id", "block", _edits("codes", "start", "end", "last").alias("edits")), "turn-edits")

    letters = F.translate(F.array_join("edits", ""), "uaUA", "IIRR")
    audits = edited.groupBy("conv_id").agg(F.array_join(F.sort_array(F.collect_list(F.struct("block", letters.alias("l"))))["l"], "").alias("audit"))
    gaps = facts.groupBy("conv_id").agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))

    def beside(left: DataFrame, right: DataFrame) -> DataFrame:
        right = right.withColumnRenamed("conv_id", "other")
        return left.join(right, F.col("conv_id").eqNullSafe(F.col("other"))).drop("other")

    report = beside(beside(whole, audits), gaps).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", F.col("route.cost").alias("cost"), "audit")

    each = edited.select(F.col("conv_id").alias("c"), "block", F.posexplode("edits").alias("i", "edits"))
    each = each.select("c", (F.col("block") * BLOCK + F.col("i") + 1).alias("p"), "edits")
    repaired = rows.join(each, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("position") == F.col("p"))).select(
        "conv_id", "position", F.posexplode(F.split("edits", "")).alias("step", "edit"), "role", "text").where("edit not in ('D', '')")
    role = F.when(F.col("edit") == "K", F.col("role")).when(F.upper("edit") == "U", "user").otherwise("assistant")
    return report, repaired.select("conv_id", "position", "step", role.alias("role"),
                                   F.when(F.col("edit") == F.upper("edit"), F.col("text")).otherwise("").alias("text"))
