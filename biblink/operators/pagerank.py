"""Rank propagation with durable, resumable rounds.

One round is ``r'(v) = t(v) + d * sum over edges u->v of r(u) * w(u, v)``:
a join of the weighted edges with the current ranks, a union with the
teleport vector and one grouped sum.  Edges are prepared once and
kept partitioned by source; each round's ranks are written to
``state_dir/round-NNNNN`` before the next starts, so a stopped run resumes from its last completed
round and the lineage never grows beyond ``persist_every`` rounds.  Nothing is broadcast:
the rank vector grows with the graph, so the join stays a shuffle join that
adaptive execution may still turn into a broadcast when it is small.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from biblink.session import ensure_checkpoint_dir, new_state_dir

_ROUND_DIR = "round-{:05d}"
# Fixed-round runs write their ranks every this many rounds (and after the last); 1 repeats none after a stop.
PERSIST_EVERY = 1

#: Edges that one partition holds in a large graph.
EDGES_IN_PARTITION = 10_000_000

_ROUND_RE = re.compile(r"round-(\d{5})$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def completed_rounds(spark: SparkSession, state_dir: str) -> list[int]:
    """Round numbers whose rank files were fully written (a ``_SUCCESS`` marker exists)."""
    fs, root, jvm = _fs(spark, state_dir)
    if not fs.exists(root):
        return []
    done = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        m = _ROUND_RE.match(name)
        if m and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            done.append(int(m.group(1)))
    return sorted(done)


def edge_partitions(spark: SparkSession, n_edges: int) -> int:
    """As few partitions as keep every core busy and hold at most ``EDGES_IN_PARTITION`` edges each."""
    return max(spark.sparkContext.defaultParallelism, -(-n_edges // EDGES_IN_PARTITION))


def hot_sources(edges: DataFrame, parts: int, min_share: int = 10000) -> DataFrame:
    """``src, buckets`` for sources with more edges than an even share of one partition.

    The share is the edge count over ``parts`` (at least ``min_share``), so
    there are at most ``parts`` hot sources: the table is small by
    construction and safe to broadcast.  ``buckets`` is how many partitions a
    hot source's edges are spread over.
    """
    per_src = edges.groupBy("src").agg(F.count(F.lit(1)).alias("n"))
    total = per_src.agg(F.sum("n")).first()[0] or 0
    share = max(total // max(parts, 1), min_share)
    hot = per_src.filter(F.col("n") > share).select(
        "src", F.ceil(F.col("n") / F.lit(share)).cast("int").alias("buckets"))
    rows = hot.collect()
    return edges.sparkSession.createDataFrame(
        [(r["src"], r["buckets"]) for r in rows],
        T.StructType([T.StructField("src", edges.schema["src"].dataType),
                      T.StructField("buckets", T.IntegerType())]))


def _salt_of(dst, buckets):
    """The bucket of an edge: 0 for an ordinary source, a hash of the target for a hot one."""
    return F.when(buckets.isNull(), F.lit(0)).otherwise(
        F.pmod(F.xxhash64(dst), buckets.cast("long")).cast("int"))


def _salts(buckets):
    """Every bucket a rank must reach: [0] for an ordinary source, 0..buckets-1 for a hot one."""
    return F.when(buckets.isNull(), F.array(F.lit(0))).otherwise(
        F.sequence(F.lit(0), buckets - 1))


def dealt_by_source(edges: DataFrame, parts: int, hot_share: int = 10000) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``edges`` dealt out by ``src`` to ``parts`` partitions and kept there, and a function that joins values to them.

    The function takes one row per ``id`` and shuffles only these rows, never the
    edges.  Persisted edges keep their partitioning visible to the planner (a
    checkpoint would hide it).  A source with more edges than an even share of one
    partition is split over several salt buckets by target, and its row is copied to
    each bucket, so no task holds a hot source's edges alone.  Lost blocks
    are rebuilt from their lineage.
    """
    hot = hot_sources(edges, parts, hot_share)
    split = not hot.isEmpty()
    if split:
        kept = (edges.join(F.broadcast(hot), "src", "left").withColumn("salt", _salt_of(F.col("dst"), F.col("buckets"))).drop("buckets")
                .repartition(parts, "src", "salt").sortWithinPartitions("src", "salt"))
    else:
        kept = edges.repartition(parts, "src").sortWithinPartitions("src")
    kept = kept.persist(StorageLevel.MEMORY_AND_DISK)

    def joined(values: DataFrame) -> DataFrame:
        if not split:
            dealt = values.repartition(parts, "id")
            return kept.join(dealt, kept["src"] == dealt["id"])
        salted = values.join(F.broadcast(hot.withColumnRenamed("src", "id")), "id", "left").select(
            *values.columns, F.explode(_salts(F.col("buckets"))).alias("salt")).repartition(parts, "id", "salt")
        return kept.join(salted, (kept["src"] == salted["id"]) & (kept["salt"] == salted["salt"]))

    return kept, joined


def propagate(edges: DataFrame, teleport: DataFrame, start: DataFrame, damping: float,
              rounds: int | None = None, tolerance: float | None = None, max_rounds: int = 500,
              state_dir: str | None = None, persist_every: int = 1,
              hot_share: int = 10000) -> tuple[DataFrame, int]:
    """Run rank rounds; return the final (unscaled) ranks ``id, rank`` and the round count.

    ``edges``: ``src, dst, weight`` (the share of a source's rank that goes to
    ``dst``; rows of one pair may repeat).  ``teleport``: ``id, t``.
    ``start``: ``id, rank``.  With ``rounds`` the loop runs exactly that many
    rounds; otherwise it stops once the L1 change of a round is below
    ``tolerance`` or after ``max_rounds``.  With ``rounds``, ranks are written
    after every ``persist_every``-th round and after the last one, and the rounds
    in between stay in the plan, so a restart repeats at most
    ``persist_every - 1`` rounds.  The convergence test needs every round's
    change, so without ``rounds`` each round is written with it.  Sources
    with more than ``max(edges / partitions, hot_share)`` edges are split
    (see :func:`hot_sources`).
    """
    if persist_every < 1:
        raise ValueError("persist_every must be >= 1")
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    state_dir = state_dir or new_state_dir(spark, "ranks")
    limit = rounds if rounds is not None else max_rounds
    rank_schema = T.StructType([T.StructField("id", start.schema["id"].dataType),
                                T.StructField("rank", T.DoubleType())])
    k = max((done for done in completed_rounds(spark, state_dir) if done <= limit), default=0)
    if k:
        ranks = _read_ranks(spark, os.path.join(state_dir, _ROUND_DIR.format(k)), rank_schema)
        if k == limit or (rounds is None and _converged(spark, state_dir, k, tolerance)):
            return ranks.select("id", "rank"), k
    else:
        ranks = start.select("id", F.col("rank").cast("double").alias("rank"))
    e = (edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
         .withColumn("weight", F.col("weight") * F.lit(float(damping)))
         .persist(StorageLevel.MEMORY_AND_DISK))
    # Large partitions: shares of one target are summed within each before they are shuffled.
    parts = edge_partitions(spark, e.count())
    w, with_ranks = dealt_by_source(e, parts, hot_share)
    tele = (teleport.groupBy("id").agg(F.sum("t").alias("rank"))
            .repartition(parts, "id").persist(StorageLevel.MEMORY_AND_DISK))
    w.count()
    tele.count()
    e.unpersist()

    def write_round(df: DataFrame, k: int) -> DataFrame:
        path = os.path.join(state_dir, _ROUND_DIR.format(k))
        df.write.mode("errorifexists").parquet(path)
        return _read_ranks(spark, path, rank_schema)

    while k < limit:
        contrib = with_ranks(ranks).select(F.col("dst").alias("id"), (F.col("weight") * F.col("rank")).alias("rank"))
        nxt = contrib.unionByName(tele).groupBy("id").agg(F.sum("rank").alias("rank"))
        k += 1
        if rounds is not None:
            due = k % persist_every == 0 or k == limit
            ranks = write_round(nxt, k) if due else nxt
            continue
        # Convergence: each round is written together with every id's change
        # against the previous round (one job), and the change is summed from
        # the written files, so a round never recomputes its ranks.
        ranks = write_round(with_change(ranks, nxt), k)
        if _round_change(spark, state_dir, k) < tolerance:
            break
    # The returned ranks are read from written files, so the cached inputs can go.
    w.unpersist()
    tele.unpersist()
    return ranks.select("id", "rank"), k


def with_change(old: DataFrame, new: DataFrame) -> DataFrame:
    """``new`` ranks plus ``diff = |new - old|`` per id (a missing rank counts as 0).

    An id ranked before but not now keeps a row with a null rank, so its
    change is counted; readers of a round skip such rows.
    """
    joined = (new.select("id", F.col("rank").alias("new"))
              .join(old.select("id", F.col("rank").alias("old")), "id", "full"))
    diff = F.abs(F.coalesce("new", F.lit(0.0)) - F.coalesce("old", F.lit(0.0)))
    return joined.select("id", F.col("new").alias("rank"), diff.alias("diff"))


def _read_ranks(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).filter(F.col("rank").isNotNull())


def _round_change(spark: SparkSession, state_dir: str, k: int) -> float:
    """The L1 change of round ``k``, summed from its written ``diff`` column."""
    path = os.path.join(state_dir, _ROUND_DIR.format(k))
    df = spark.read.parquet(path)
    if "diff" not in df.columns:
        return float("inf")
    return float(df.agg(F.sum("diff")).first()[0] or 0.0)


def _converged(spark: SparkSession, state_dir: str, k: int, tolerance: float | None) -> bool:
    if tolerance is None:
        return False
    return _round_change(spark, state_dir, k) < tolerance


def scale_to_total(ranks: DataFrame, total: float = 100.0) -> DataFrame:
    """Multiply every rank by ``total / sum(rank)``.

    The sum is one scalar computed by a distributed aggregate; no window sends
    all rows to one task.  Empty input stays empty.
    """
    s = ranks.agg(F.sum("rank")).first()[0]
    if not s:
        return ranks.select("id", "rank")
    return ranks.select("id", (F.col("rank") * F.lit(float(total) / float(s))).alias("rank"))
