"""A trie of conversations: one node for every distinct beginning, with the conversations that share it.

Built like a burst trie.  Conversations hang in containers below the nodes
reached so far.  A container with too many turns bursts: its node is settled and
the conversations move into one container for each next turn.  What is left is
small; Spark sorts each container's sequences of turns, and one sweep over them
yields the nodes.  A container with a single sequence is a plain chain of nodes
and needs no sweep, however long it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biblink.llm.common import sized, stored
from biblink.llm.sequences import numbered

#: Turns that a container may hold before it bursts.
CONTAINER_TURNS = 20_000

_NODE = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()),
                   ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ending", pa.string()),
                   ("top", pa.bool_())])
_NODE_DDL = ("conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
             "saved_tokens bigint, ending string, top boolean")


class _Node:
    """A node on the way from a container's top to the sequence at hand."""

    __slots__ = ("chars", "children", "conv", "ending", "leaves", "members", "saved")

    def __init__(self, chars: int) -> None:
        self.chars, self.conv, self.members, self.leaves, self.saved, self.ending = chars, None, 0, 0, 0, None
        self.children: list[list] = []

    def add(self, conv: int, members: int, leaves: int = 0, saved: int = 0) -> None:
        self.conv = conv if self.conv is None else min(self.conv, conv)
        self.members, self.leaves, self.saved = self.members + members, self.leaves + leaves, self.saved + saved


def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of containers whose sequences come in order.

    Columns: the container's top, its depth, its parent and the length of its
    last text; then the sequence's conversation, number of copies, ending,
    turns below the top and the lengths of their texts.
    """
    found: list[list] = []
    stack: list[_Node] = []
    container, turns = None, []

    def leave(keep: int) -> None:
        while len(stack) > keep:
            node = stack.pop()
            leaves, saved = node.leaves or 1, node.saved + (node.members - 1) * node.chars
            for child in node.children:
                child[2] = node.conv
            found.extend(node.children)
            row = [node.conv, container[1] + len(stack), container[2], node.members, len(node.children), leaves, saved, node.ending, not stack]
            if stack:
                stack[-1].add(node.conv, node.members, leaves, saved)
                stack[-1].children.append(row)
            else:
                found.append(row)

    def rows() -> pa.RecordBatch:
        batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found, strict=True), _NODE.types, strict=True)], schema=_NODE)
        found.clear()
        return batch

    for batch in batches:
        for *place, conv, copies, ending, path, chars in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            if place != container:
                leave(0)
                container, turns = place, []
                stack.append(_Node(place[3]))
            shared = next((i for i, (a, b) in enumerate(zip(turns, path, strict=False)) if a != b), min(len(turns), len(path)))
            leave(shared + 1)
            stack += map(_Node, chars[shared:])
            stack[-1].add(conv, copies)
            stack[-1].ending, turns = ending, path
        if found:
            yield rows()
    leave(0)
    if found:
        yield rows()


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and the ending that every conversation shares with its copies.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; each distinct
    ``conv_id`` of ``conversations`` counts, also one without turns, and no
    other.  Turns count in ascending order, null first, equal ones in an order
    set by their content; null roles and texts are empty.  Null ids are left out.

    Nodes: ``conv_id`` (their smallest conversation), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` and
    ``saved_tokens`` (characters that need no second copy in the subtree), and
    ``ending``, which names the conversations that end there (null: none).
    The second table maps ``conv_id`` to ``ending``.

    Equal conversations are one sequence with a count.  A round is needed for
    every turn that more than ``CONTAINER_TURNS`` turns of differing
    conversations have before them in common.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    key = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    ids = conversations.select(F.col("conv_id").cast("bigint").alias("conv_id")).where("conv_id is not null").distinct()
    rows = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), "turn", key.alias("key"), F.length(text).cast("bigint").alias("chars"))
    order = [F.col("turn").asc_nulls_first(), F.col("key")]
    rows = numbered(rows.where("conv_id is not null"), "conv_id", order, order, so_far="chars")

    # Equal conversations have equal hashes of their numbered turns, whatever order these are combined in.
    whole = rows.groupBy("conv_id").agg(F.count("*").alias("n_turns"), F.sum("chars").alias("total"),
                                        F.bit_xor(F.xxhash64("position", "key")).alias("a"), F.bit_xor(F.xxhash64("key", "position")).alias("b"))
    whole = stored(ids.join(whole, "conv_id", "left").select(
        "conv_id", F.coalesce("n_turns", F.lit(0)).alias("n_turns"), F.coalesce("total", F.lit(0)).alias("total"),
        F.concat_ws(":", F.coalesce("n_turns", F.lit(0)), "a", "b").alias("ending")), "whole-conversations")
    root = whole.agg(F.min("conv_id")).first()[0]
    live = whole.groupBy("ending").agg(F.min("conv_id").alias("conv"), F.count("*").alias("copies"), F.first("n_turns").alias("n_turns"),
                                       F.first("total").alias("total"))
    no_id = F.lit(None).cast("bigint")
    live = live.select("ending", "conv", "copies", "n_turns", "total", F.lit(root).cast("bigint").alias("top"), no_id.alias("parent"),
                       F.lit(0).cast("bigint").alias("chars"), F.array().cast("array<bigint>").alias("path"))

    burst, settled = [], []
    for depth in range(1 << 31):
        live = stored(live, "live-sequences")
        tops = live.groupBy("top").agg(F.count("*").alias("sequences"), F.sum(F.col("n_turns") - depth).alias("turns"))
        tops = tops.select("top", (F.col("sequences") == 1).alias("alone"),
                           ((F.col("sequences") > 1) & (F.col("turns") > CONTAINER_TURNS) | F.lit(depth == 0)).alias("bursts"))
        live = stored(live.join(sized(stored(tops, "containers")), "top").withColumn("depth", F.lit(depth).cast("bigint")), "contained-sequences")
        settled.append(live.where("not bursts"))
        full = live.where("bursts")
        nodes = stored(full.groupBy("top", "depth").agg(
            F.first("parent").alias("parent"), F.first("chars").alias("chars"), F.first("path").alias("path"), F.sum("copies").alias("n_convs"),
            F.max(F.when(F.col("n_turns") == depth, F.col("ending"))).alias("ending")), "burst-nodes")
        burst.append(nodes)
        following = rows.where(F.col("position") == depth + 1).select("conv_id", "key", F.col("chars").alias("next_chars"))
        moved = stored(full.where(F.col("n_turns") > depth).join(following, F.col("conv") == F.col("conv_id")), "moved-sequences")
        if moved.isEmpty():
            break
        below = moved.groupBy("top", "key").agg(F.min("conv").alias("next_top"))
        live = moved.join(sized(stored(below, "next-tops")), ["top", "key"]).select(
            "ending", "conv", "copies", "n_turns", "total", F.col("next_top").alias("top"), F.col("top").alias("parent"),
            F.col("next_chars").alias("chars"), F.concat("path", F.array("top")).alias("path"))

    def union(tables: list[DataFrame]) -> DataFrame:
        all_rows = tables[0]
        for table in tables[1:]:
            all_rows = all_rows.unionByName(table)
        return all_rows

    settled_rows = union(settled)
    at_top = F.col("position") == F.col("depth")
    chains = settled_rows.where("alone").drop("chars").join(rows, (F.col("conv") == F.col("conv_id")) & (F.col("position") >= F.col("depth"))).select(
        "conv_id", F.col("position").alias("depth"), F.when(at_top, F.col("parent")).otherwise(F.col("conv")).alias("parent_conv_id"),
        F.col("copies").alias("n_convs"), (F.col("position") < F.col("n_turns")).cast("bigint").alias("n_children"), F.lit(1).cast("bigint").alias("n_leaves"),
        ((F.col("copies") - 1) * (F.col("total") - F.col("so_far") + F.col("chars"))).alias("saved_tokens"),
        F.when(F.col("position") == F.col("n_turns"), F.col("ending")).alias("ending"), at_top.alias("top"))

    place = ["top", "depth", "parent", "chars"]
    later = rows.select("conv_id", "position", "key", F.col("chars").alias("turn_chars"))
    sequences = (settled_rows.where("not alone").join(later, (F.col("conv") == F.col("conv_id")) & (F.col("position") > F.col("depth")), "left")
                 .groupBy(*place, "conv", "copies", "ending")
                 .agg(F.sort_array(F.collect_list(F.when(F.col("position").isNotNull(), F.struct("position", "key", "turn_chars")))).alias("t"))
                 .select(*place, "conv", "copies", "ending", F.col("t.key").alias("keys"), F.col("t.turn_chars").alias("lengths")))
    swept = sequences.repartition("top", "depth").sortWithinPartitions("top", "depth", "keys").mapInArrow(sweep, _NODE_DDL)
    lower = stored(chains.unionByName(swept), "lower-nodes")

    # What lies below a burst node adds up along the path to the root.
    upper = union(burst).withColumn("path", F.concat("path", F.array("top")))
    below = lower.where("top").groupBy("parent_conv_id", F.col("depth") - 1).agg(
        F.count("*").alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved")).toDF("p", "d", "children", "leaves", "saved")
    upper = stored(upper.join(below, (F.col("top") == F.col("p")) & (F.col("depth") == F.col("d")), "left"), "upper-nodes")
    sums = upper.select(F.posexplode("path").alias("d", "p"), "leaves", (F.coalesce("saved", F.lit(0)) + (F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    sums = sums.groupBy("p", "d").agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    inner = upper.groupBy(F.col("parent").alias("q"), (F.col("depth") - 1).alias("e")).agg(F.count("*").alias("more"))
    upper = (upper.drop("p", "d").join(sums, (F.col("top") == F.col("p")) & (F.col("depth") == F.col("d")))
             .join(inner, (F.col("top") == F.col("q")) & (F.col("depth") == F.col("e")), "left")
             .select(F.col("top").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), "n_convs",
                     (F.coalesce("children", F.lit(0)) + F.coalesce("more", F.lit(0))).alias("n_children"),
                     F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"), "saved_tokens", "ending"))
    return lower.drop("top").unionByName(upper), whole.select("conv_id", "ending")
