"""Communities of a weighted graph by modularity, in the manner of Louvain but with simultaneous moves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biblink.operators.store import BROADCAST_ROWS, sized, stored

#: A level ends once fewer than this share of its nodes moves, or after MOST_ROUNDS.
SETTLED_SHARE, MOST_ROUNDS = 0.01, 20
#: Contraction goes on while it removes at least this share of the nodes.
WORTHWHILE_SHARE = 0.02


def modularity(edges: DataFrame, labels: DataFrame) -> float:
    """Modularity of ``labels`` (``id, community``) on undirected ``edges`` (``src, dst, weight``, each pair once)."""
    a, b = (labels.select(F.col("id").alias(end), F.col("community").alias(name)) for end, name in (("src", "a"), ("dst", "b")))
    e = edges.join(a, "src").join(b, "dst").select("a", "b", "weight")
    per = e.select(F.explode(F.array("a", "b")).alias("c"), (F.col("weight") / 2).alias("half"), (F.col("a") == F.col("b")).alias("inside"))
    per = per.groupBy("c").agg(F.sum("half").alias("half"), F.sum(F.when(F.col("inside"), F.col("half")).otherwise(0)).alias("inside"))
    total = per.agg(F.sum("half").alias("w"), F.sum("inside").alias("i"), F.sum(F.col("half") * F.col("half")).alias("s")).first()
    return total.i / total.w - total.s / total.w ** 2 if total.w else 0.0


def _settled(edges: DataFrame, nodes: DataFrame, twice: float) -> DataFrame:
    """``id, strength, c``: nodes moved to neighbouring communities while that raises modularity.

    All nodes choose at once, from the same state.  Only half of them, drawn
    anew each round, may then move; otherwise neighbours would swap places
    for ever.  ``twice`` is twice the weight of all edges.
    """
    n = nodes.count()

    def per_node(table: DataFrame) -> DataFrame:  # at most one row for each node
        return F.broadcast(table) if n <= BROADCAST_ROWS else table

    def with_totals(labels: DataFrame) -> DataFrame:
        totals = labels.groupBy("c").agg(F.sum("strength").alias("total"))
        return stored(labels.join(per_node(totals), "c").select("id", "strength", "c", "total"), "community-labels")

    state = with_totals(nodes.withColumn("c", F.col("id")))
    for turn in range(MOST_ROUNDS):
        there = per_node(state.select(F.col("id").alias("dst"), "c", "total"))
        pull = edges.where("src != dst").join(there, "dst").groupBy("src", "c").agg(F.sum("weight").alias("w"), F.first("total").alias("t"))
        here = per_node(state.select(F.col("id").alias("src"), "strength", F.col("c").alias("own"), F.col("total").alias("own_total")))
        at_home = F.col("c") == F.col("own")
        gain = F.col("w") - F.col("strength") * (F.col("t") - F.when(at_home, F.col("strength")).otherwise(0)) / twice
        choice = pull.join(here, "src").select("src", "c", "own", gain.alias("gain"), at_home.alias("at_home"),
                                               (-F.col("strength") * (F.col("own_total") - F.col("strength")) / twice).alias("alone"))
        best = choice.groupBy("src").agg(
            F.max(F.struct("gain", (-F.col("c")).alias("c"))).alias("best"), F.first("own").alias("own"),
            F.coalesce(F.max(F.when(F.col("at_home"), F.col("gain"))), F.first("alone")).alias("stay"))
        may_move = F.pmod(F.xxhash64("src", F.lit(turn)), F.lit(2)) == 0
        moves = stored(best.where(may_move & (F.col("best.gain") > F.col("stay") + 1e-9)).select(
            F.col("src").alias("id"), (-F.col("best.c")).alias("to")), "community-moves")
        moved = moves.count()
        if moved:
            state = with_totals(state.join(per_node(moves), "id", "left").select("id", "strength", F.coalesce("to", "c").alias("c")))
        if moved <= SETTLED_SHARE * n:
            break
    return state.select("id", "strength", "c")


def communities(edges: DataFrame) -> DataFrame:
    """``id, community`` for every node of undirected ``edges`` (``src, dst, weight``, bigint ids, each pair once).

    Nodes move to the neighbouring community that gains most modularity.  Then
    every community becomes one node of a smaller graph, and so on.  A round
    costs one pass over the edges of its level, summed by node and community
    before they are shuffled; ``community`` is the smallest id in it.
    """
    both = edges.select("src", "dst", "weight").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight"))
    both = stored(both, "community-edges")
    twice = both.agg(F.sum("weight")).first()[0]
    nodes = stored(both.groupBy("src").agg(F.sum("weight").alias("strength")).withColumnRenamed("src", "id"), "community-nodes")
    labels, n = nodes.select("id", F.col("id").alias("community")), nodes.count()
    while n:
        state = _settled(both, nodes, twice)
        groups = sized(state.select(F.col("id").alias("community"), "c"))
        labels = stored(labels.join(groups, "community").select("id", F.col("c").alias("community")), "communities")
        nodes = stored(state.groupBy("c").agg(F.sum("strength").alias("strength")).withColumnRenamed("c", "id"), "community-nodes")
        before, n = n, nodes.count()
        if n > (1 - WORTHWHILE_SHARE) * before:
            break
        a, b = (sized(state.select(F.col("id").alias(end), F.col("c").alias(name))) for end, name in (("src", "a"), ("dst", "b")))
        both = stored(both.join(a, "src").join(b, "dst").groupBy("a", "b").agg(F.sum("weight").alias("weight"))
                      .withColumnsRenamed({"a": "src", "b": "dst"}), "community-edges")
    names = labels.groupBy("community").agg(F.min("id").alias("first"))
    return labels.join(names, "community").select("id", F.col("first").alias("community"))
