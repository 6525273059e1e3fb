"""Core numbers: how deep a node lies among nodes that all have many neighbours."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biblink.operators.store import stored

#: Where a neighbour stands that has not said so yet: above every node.
UNKNOWN = (1 << 31) - 1


def _highest(core: Column, n_neighbors: Column, below: Column) -> Column:
    """The largest h up to ``core`` for which h neighbours stand at h or more.

    ``below`` has the neighbours that stand lower than ``core``: entries ``down``
    (minus their number) and ``n``.  Numbers taken away come before those added at the same place,
    so a sum on the way is never too large.
    """
    ahead = n_neighbors - F.aggregate(below, F.lit(0), lambda total, x: total + x["n"])
    start = F.struct(ahead.alias("seen"), F.least(core, ahead).alias("best"))
    return F.aggregate(F.sort_array(below), start, lambda acc, x: F.struct(
        (acc["seen"] + x["n"]).alias("seen"), F.greatest(acc["best"], F.least(-x["down"], acc["seen"] + x["n"])).alias("best")),
        lambda acc: acc["best"])


def _lower(entries: Column, core: str) -> Column:
    return F.filter(entries, lambda x: -x["down"] < F.col(core))


def core_numbers(edges: DataFrame) -> DataFrame:
    """``id, n_neighbors, core`` for every node of an undirected simple graph (``src, dst``, each pair once).

    ``core`` is the largest k for which the node belongs to a set in which all
    have k neighbours within the set.  Every node starts with its number of
    neighbours and then takes, round by round, the largest h for which h of its
    neighbours stand at h or more; when nothing changes, these are the core
    numbers (Lue et al., 2016).

    A node tells its neighbours only when its number has fallen, and remembers how
    many of them stand lower than itself.  So a round shuffles the edges of the nodes
    that the round before has changed, which soon are few.
    """
    spark = edges.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    # Kept partitioned and sorted by source, so that only the changed nodes move to meet their edges.
    both = both.repartition(parts, "src").sortWithinPartitions("src").persist(StorageLevel.MEMORY_AND_DISK)
    degrees = both.groupBy(F.col("src").alias("id")).agg(F.count("*").cast("int").alias("n_neighbors"))
    state = stored(degrees.select("id", "n_neighbors", F.col("n_neighbors").alias("core"), F.lit(UNKNOWN).alias("before"),
                                  F.array().cast("array<struct<down:int,n:int>>").alias("below")), "core-numbers")
    while True:
        fallen = state.where("core < before").select(F.col("id").alias("src"), "core", "before")
        if fallen.isEmpty():
            break
        # Dealt out by receiver first, so that each message is shuffled once.
        told = both.join(fallen, "src").select(F.col("dst").alias("id"), "core", "before").repartition("id")
        told = told.groupBy("id", "core", "before").agg(F.count("*").cast("int").alias("n")).groupBy("id").agg(
            F.flatten(F.collect_list(F.array(F.struct((-F.col("core")).alias("down"), "n"),
                                             F.struct((-F.col("before")).alias("down"), (-F.col("n")).alias("n"))))).alias("news"))
        # A node without news keeps its number and what it remembers.
        heard = state.join(stored(told, "core-news"), "id", "left").select(
            "id", "n_neighbors", F.col("core").alias("before"), F.col("news").isNotNull().alias("told"),
            F.when(F.col("news").isNull(), F.col("below")).otherwise(_lower(F.concat("below", "news"), "core")).alias("below"))
        heard = heard.withColumn("core", F.when(F.col("told"), _highest(F.col("before"), F.col("n_neighbors"), F.col("below"))).otherwise(F.col("before")))
        state = stored(heard.select("id", "n_neighbors", "core", "before", F.when(F.col("core") == F.col("before"), F.col("below")).otherwise(
            _lower(F.col("below"), "core")).alias("below")), "core-numbers")
    both.unpersist()
    return state.select("id", F.col("n_neighbors").cast("bigint").alias("n_neighbors"), F.col("core").cast("bigint").alias("core"))
