"""Iterative graph algorithms over edge DataFrames.

All loops keep their state in DataFrames, cut lineage each round by storing it
below the session's checkpoint folder (in columns, which takes a fraction of a
checkpoint's room), and pull only a single count per round to the driver to
decide whether to continue.
"""

from __future__ import annotations

from itertools import count

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biblink.operators.store import stored


def undirected_simple(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct undirected edges (u < v) without self-loops."""
    return (edges.filter(F.col(src) != F.col(dst))
            .select(F.least(src, dst).alias("u"), F.greatest(src, dst).alias("v"))
            .distinct())


def _large_star(e: DataFrame) -> DataFrame:
    both = e.select("u", "v").unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    mins = both.groupBy("u").agg(F.min("v").alias("mn")).select("u", F.least("u", "mn").alias("m"))
    return (both.join(mins, "u").filter(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(e: DataFrame) -> DataFrame:
    oriented = e.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    mins = (oriented.groupBy("u").agg(F.min("v").alias("mn"))
            .select("u", F.least("u", "mn").alias("m")))
    out = (oriented.join(mins, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
           .unionByName(mins.select("u", F.col("m").alias("v"))))
    return out.filter(F.col("u") != F.col("v")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Label every node with the smallest node of its connected component.

    ``nodes`` has one column ``id``; ``edges`` has ``src`` and ``dst`` (either
    direction, self-loops ignored).  Uses the alternating large-star /
    small-star algorithm (Kiveris et al., 2014), which needs O(log n) rounds
    and never gathers a node's neighbour list: each step is a grouped ``min``
    joined back to the edges.  Returns ``id, component``.
    """
    e = stored(undirected_simple(edges), "component-edges")
    prev_count = e.count()
    for _ in range(max_rounds):
        nxt = stored(_small_star(_large_star(e)), "component-edges")
        n = nxt.count()
        changed = n != prev_count or nxt.join(e, ["u", "v"], "left_anti").limit(1).count() > 0
        e, prev_count = nxt, n
        if not changed:
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    # After convergence every non-minimal node u has exactly one edge (u, min).
    parent = e.groupBy("u").agg(F.min("v").alias("component"))
    ids = nodes.select("id").distinct()
    return (ids.join(parent, ids["id"] == parent["u"], "left")
            .select("id", F.coalesce("component", "id").alias("component")))


def with_component_size(labels: DataFrame) -> DataFrame:
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("id", "component", "component_size")


def bfs_distances(edges: DataFrame, start: DataFrame, directed: bool = True) -> DataFrame:
    """Fewest hops from the ``start`` ids (column ``id``) to every reachable node.

    ``edges`` has ``src`` and ``dst``; with ``directed=False`` links are
    followed both ways.  The links stay partitioned by source, so a round moves
    only the newest nodes to meet them, and writes only the nodes that it
    reaches first.  Returns ``id, dist``.
    """
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    e = edges.select("src", "dst").filter(F.col("src") != F.col("dst"))
    if not directed:
        e = e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    e = e.repartition(parts, "src").distinct().sortWithinPartitions("src").persist(StorageLevel.MEMORY_AND_DISK)
    frontier = stored(start.select("id").distinct().withColumn("dist", F.lit(0)), "hop-distances")
    reached = frontier
    for d in count(1):
        met = e.join(frontier.select(F.col("id").alias("src")), "src").select(F.col("dst").alias("id")).distinct()
        frontier = stored(met.join(reached.select("id"), "id", "left_anti").withColumn("dist", F.lit(d)), "hop-distances")
        if frontier.isEmpty():
            break
        reached = reached.unionByName(frontier)
    e.unpersist()
    return reached


def triangle_counts(edges: DataFrame) -> DataFrame:
    """Triangles through each node of an undirected simple graph (``u < v`` rows).

    Edges are oriented from the endpoint of lower (degree, id) to the higher
    one, which bounds every node's out-degree by O(sqrt(m)), so its list of
    targets stays short however many neighbours it has.  Each node asks every
    target which of the later targets it also points to; every triangle is found
    exactly once, at its lowest node.  ``edges`` is read several times.  Returns
    ``id, n_neighbors, n_triangles`` for nodes with at least one edge.
    """
    deg = edges.select(F.explode(F.array("u", "v")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("deg"))
    deg = stored(deg, "node-degrees")
    u_end, v_end = (F.struct(F.col(f"d{end}").alias("deg"), F.col(end).alias("id")) for end in ("u", "v"))
    ranked = edges.join(deg.toDF("u", "du"), "u").join(deg.toDF("v", "dv"), "v")
    oriented = ranked.select(F.least(u_end, v_end)["id"].alias("x"), F.greatest(u_end, v_end).alias("y"))
    lists = oriented.repartition("x").groupBy("x").agg(F.transform(F.array_sort(F.collect_list("y")), lambda y: y["id"]).alias("ys"))
    lists = stored(lists, "higher-neighbours")
    asked = (lists.select("x", "ys", F.posexplode("ys").alias("place", "y"))
             .select("x", "y", F.slice("ys", F.col("place") + 2, F.size("ys")).alias("later")).where(F.size("later") > 0))
    closed = (asked.join(lists.toDF("y", "known"), "y").select("x", "y", F.array_intersect("later", "known").alias("zs"))
              .where(F.size("zs") > 0))
    corners = F.concat(F.array(F.struct(F.col("x").alias("id"), F.size("zs").alias("n")), F.struct(F.col("y").alias("id"), F.size("zs").alias("n"))),
                       F.transform("zs", lambda z: F.struct(z.alias("id"), F.lit(1).alias("n"))))
    per_node = closed.select(F.inline(corners)).groupBy("id").agg(F.sum("n").alias("n_triangles"))
    return (deg.join(per_node, "id", "left")
            .select("id", F.col("deg").alias("n_neighbors"),
                    F.coalesce("n_triangles", F.lit(0)).cast("bigint").alias("n_triangles")))
