"""The numbered co-author pairs that the jobs on the co-author graph start from."""

from __future__ import annotations

from pyspark.sql import functions as F

from biblink.operators import graph
from biblink.operators.graph import triangle_counts
from biblink.operators.pagerank import propagate
from biblink.operators.store import stored
from biblink.plans.collaboration import numbered_pairs
from biblink.sources.tables import ARTICLES_SCHEMA, INPROCEEDINGS_SCHEMA


def test_pairs_are_numbered_in_name_order_and_computed_once(spark):
    articles = spark.createDataFrame([("a1", "T", "J", "2001", ["Cy", "Ann", "Cy", ""]), ("a2", "T", "J", "2001", None),
                                      ("a3", "T", "J", "2001", ["Solo"])], ARTICLES_SCHEMA)
    papers = spark.createDataFrame([("p1", "T", "B", "2002", ["Bo", "Cy", None, "Ann"])], INPROCEEDINGS_SCHEMA)
    pairs, names = numbered_pairs(articles, papers)
    name = {row.id: row.author for row in names.collect()}
    assert [name[i] for i in sorted(name)] == ["Ann", "Bo", "Cy"]
    assert sorted((name[r.src], name[r.dst], r.weight) for r in pairs.collect()) == [("Ann", "Bo", 1), ("Ann", "Cy", 2), ("Bo", "Cy", 1)]
    # Every job reads the pairs more than once, so reading them must not pair the names anew.
    assert "Exchange" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_triangles_of_a_hub_are_found_without_pairing_its_neighbours(spark):
    # A hub with 300 neighbours, of which only 1 and 2 know each other.
    edges = spark.createDataFrame([(0, i) for i in range(1, 301)] + [(1, 2)], "u bigint, v bigint")
    got = {r.id: (r.n_neighbors, r.n_triangles) for r in triangle_counts(edges).collect()}
    assert got == {0: (300, 1), 1: (2, 1), 2: (2, 1)} | {i: (1, 0) for i in range(3, 301)}


def test_hop_search_writes_each_node_once(spark, monkeypatch):
    rows = []

    def counted(df, job):
        table = stored(df, job)
        rows.append(table.count())
        return table

    monkeypatch.setattr(graph, "stored", counted)
    path = spark.createDataFrame([(i, i + 1) for i in range(6)] + [(3, 3), (0, 1), (8, 9)], "src bigint, dst bigint")
    found = graph.bfs_distances(path, spark.createDataFrame([(2,)], "id bigint"), directed=False)
    assert {r.id: r.dist for r in found.collect()} == {i: abs(i - 2) for i in range(7)}
    assert sum(rows) == 7


def test_ranks_keep_edges_in_few_large_partitions(spark, monkeypatch):
    frame = type(spark.range(1))
    kept, persist = [], frame.persist

    def counted(df, *level):
        if set(df.columns) >= {"src", "dst", "weight"}:
            kept.append(df.rdd.getNumPartitions())
        return persist(df, *level)

    monkeypatch.setattr(frame, "persist", counted)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        edges = spark.createDataFrame([(1, 2, 1.0), (2, 1, 0.5), (2, 3, 0.5)], "src bigint, dst bigint, weight double")
        ids = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
        ranks, _ = propagate(edges, ids.select("id", F.lit(0.5).alias("t")), ids.select("id", F.lit(1.0).alias("rank")), 0.5, rounds=1)
        assert {r.id: r.rank for r in ranks.collect()} == {1: 0.75, 2: 1.0, 3: 0.75}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert kept[-1] == spark.sparkContext.defaultParallelism < 40
