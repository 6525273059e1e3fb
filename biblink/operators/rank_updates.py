"""Ranks brought up to date after some pages have changed their links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biblink.operators.store import stored

#: Links that a residual follows before the ranks are stored again.
HOPS = 4


def changed_edges(old: DataFrame, new: DataFrame) -> DataFrame:
    """``src, dst, change``: how much more of a source's rank goes to each target in ``new`` than in ``old``."""
    both = new.select("src", "dst", F.col("weight").alias("change")).unionByName(old.select("src", "dst", (-F.col("weight")).alias("change")))
    return both.groupBy("src", "dst").agg(F.sum("change").alias("change")).where("change != 0")


def fed_pages(pages: DataFrame, edges: DataFrame) -> DataFrame:
    """``id`` of all pages that rank can reach: ``pages`` and all that links lead to from there."""
    outside = stored(edges.join(pages, edges["dst"] == pages["id"], "left_anti").select("src", "dst").distinct(), "links-outside")
    reached = pages.select("id")
    frontier = stored(outside.join(reached, outside["src"] == reached["id"], "left_semi").select(F.col("dst").alias("id")).distinct(), "fed-pages")
    while not frontier.isEmpty():
        reached = reached.unionByName(frontier)
        steps = outside.join(frontier, outside["src"] == frontier["id"], "left_semi").select(F.col("dst").alias("id")).distinct()
        frontier = stored(steps.join(reached, "id", "left_anti"), "fed-pages")
    return reached


def update_ranks(ranks: DataFrame, old: DataFrame, new: DataFrame, pages: DataFrame, damping: float,
                 precision: float = 1e-8) -> DataFrame:
    """The unscaled ranks ``id, rank`` of the edges ``new``, from the ranks of the edges ``old``.

    ``old`` and ``new`` have ``src, dst, weight``; ``pages`` has the ``id`` of every
    page with a teleport term, the same for both.  The changed links leave each
    page a residual, the rank that it should have received and has not.  Each
    round takes in the residuals above ``precision`` of their page's rank and
    passes them on over ``HOPS`` new links; smaller ones wait until they have added
    up.  Pages that no change reaches keep their ranks, and without a change the
    ranks are returned as they are.

    A page that rank no longer reaches has no row; one that it newly reaches gets one.
    """
    changes = stored(changed_edges(old, new), "changed-links")
    if changes.isEmpty():
        return ranks.select("id", "rank")
    edges = stored(new.select("src", "dst", "weight"), "new-links")
    fed = stored(fed_pages(pages, edges), "ranked-pages")
    lost = stored(ranks.join(fed, "id", "left_anti").select("id", "rank"), "unranked-pages")
    # A page without rank passes none on, whatever links it has now.
    kept_changes = changes.join(lost, changes["src"] == lost["id"], "left_anti")
    gone = old.join(lost, old["src"] == lost["id"], "left_semi").select("src", "dst", (-F.col("weight")).alias("change"))
    due = (kept_changes.unionByName(gone).join(ranks.select(F.col("id").alias("src"), "rank"), "src")
           .groupBy(F.col("dst").alias("id")).agg(F.sum(damping * F.col("change") * F.col("rank")).alias("residual")))
    state = stored(fed.join(ranks.select("id", "rank"), "id", "left").join(due, "id", "left").na.fill(0.0, ["rank", "residual"]), "rank-residuals")
    # Each page also has a row of its own without a weight, so that a join with the links keeps what it has taken in.
    links = stored(edges.unionByName(fed.select(F.col("id").alias("src"), F.col("id").alias("dst"), F.lit(None).cast("double").alias("weight"))), "links-and-pages")
    own = F.col("weight").isNull()
    large = F.abs("residual") > precision * F.abs(F.col("rank") + F.col("residual"))
    while True:
        # What each page has taken in this round, and what has just arrived there.
        flow = state.where(large).select("id", F.lit(0.0).alias("taken"), F.col("residual").alias("arrived"))
        if flow.isEmpty():
            return state.select("id", "rank")
        for _ in range(HOPS):
            flow = (links.join(flow.withColumnRenamed("id", "src"), "src").select(
                F.col("dst").alias("id"), F.when(own, F.col("taken") + F.col("arrived")).otherwise(0.0).alias("taken"),
                F.when(own, 0.0).otherwise(damping * F.col("weight") * F.col("arrived")).alias("arrived"))
                .groupBy("id").agg(F.sum("taken").alias("taken"), F.sum("arrived").alias("arrived")))
        state = stored(state.join(flow, "id", "left").select(
            "id", (F.col("rank") + F.coalesce("taken", F.lit(0.0))).alias("rank"),
            (F.when(large, 0.0).otherwise(F.col("residual")) + F.coalesce("arrived", F.lit(0.0))).alias("residual")), "rank-residuals")
