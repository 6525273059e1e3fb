"""Exact top-k search by inner product: two cover trees, searched together."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors of a block, which one task indexes.
DATA_BLOCK, QUERY_BLOCK = 8192, 2048
#: A node with so few vectors isn't split.
LEAF = 64


@dataclass
class Node:
    """Vectors within ``radius`` of ``center``; in a leaf, ``rows`` are theirs."""

    center: np.ndarray
    radius: float
    rows: np.ndarray
    children: list[Node] = field(default_factory=list)


def cover_tree(vectors: np.ndarray, rows: np.ndarray, center: int | None = None) -> Node:
    """A cover tree over ``vectors[rows]``.

    Children's centers lie more than half the node's radius apart and cover its
    vectors within that half.  A node stays a leaf when that takes more centers
    than an eighth of its vectors: they then lie too evenly to be told apart by radius.
    """
    at = vectors[rows]
    middle = at.mean(axis=0) if center is None else vectors[center]
    far = np.sqrt(((at - middle) ** 2).sum(axis=1))
    # Slightly more than measured, for rounding: a bound too high costs time, one too low a result.
    node = Node(middle, float(far.max()) * (1 + 1e-9), rows)
    if len(rows) <= LEAF or node.radius == 0:
        return node
    nearest, owner, centers = np.full(len(rows), np.inf), np.zeros(len(rows), dtype=np.int64), []
    pick = int(far.argmin())
    while nearest.max() > node.radius / 2:
        if len(centers) * 8 > len(rows):
            return node
        gap = np.sqrt(((at - at[pick]) ** 2).sum(axis=1))
        closer = gap < nearest
        nearest[closer], owner[closer] = gap[closer], len(centers)
        centers.append(pick)
        pick = int(nearest.argmax())
    if len(centers) > 1:
        node.children = [cover_tree(vectors, rows[owner == c], int(rows[p])) for c, p in enumerate(centers)]
    return node


def search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
           k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest inner products of each query and their ids, ties to smaller ids.

    A pair of nodes is passed over when no vector of the one can score with a
    query of the other as high as the worst k-th score among that node's
    queries.  Missing results have the score -inf.
    """
    scores = np.full((len(queries), k), -np.inf)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)

    def bound(q: Node, d: Node) -> float:
        q_norm, d_norm = np.linalg.norm(q.center), np.linalg.norm(d.center)
        return float(q.center @ d.center + q.radius * d_norm + d.radius * q_norm + q.radius * d.radius) * (1 + 1e-9) + 1e-6

    open_pairs = [(np.inf, cover_tree(queries, np.arange(len(queries))), cover_tree(vectors, np.arange(len(vectors))))]
    while open_pairs:
        limit, q, d = open_pairs.pop()
        if limit < scores[q.rows, -1].min():
            continue
        if q.children and (q.radius >= d.radius or not d.children):
            pairs = [(bound(x, d), x, d) for x in q.children]
        elif d.children:
            pairs = [(bound(q, x), q, x) for x in d.children]
        else:
            product = queries[q.rows] @ vectors[d.rows].T
            product[query_ids[q.rows][:, None] == ids[d.rows]] = -np.inf
            best = np.hstack([scores[q.rows], product])
            level = -np.partition(-best, k - 1, axis=1)[:, k - 1]
            for i, row in enumerate(q.rows):
                near = np.flatnonzero(best[i] >= level[i])
                its = np.where(near < k, found[row][np.minimum(near, k - 1)], ids[d.rows][np.maximum(near - k, 0)])
                its[best[i][near] == -np.inf] = np.iinfo(np.int64).max
                top = np.lexsort((its, -best[i][near]))[:k]
                scores[row], found[row] = best[i][near][top], its[top]
            continue
        open_pairs += sorted(pairs, key=lambda p: p[0])  # the most promising pair comes next
    return scores, found


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id",
          vector_column: str = "embedding") -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score``: each query's ``k`` highest inner products.

    Queries are the rows where ``is_query`` holds; candidates are all rows but
    the query's own id.  Equal scores go to the smaller id.  Both sides are cut
    into blocks of bounded size, and a task searches one block of queries in one
    of candidates with a cover tree over each; every query then keeps the best
    of its blocks.  Vectors that are null or have a null or non-finite component
    take no part, and vectors are compared only with those of equal length.
    Components must be whole numbers for scores to be exact.
    """
    vector = F.col(vector_column).cast("array<double>")
    sound = vectors.select(F.col(id_column).alias("id"), vector.alias("vector"), is_query.alias("asks")).where(
        F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    counts = sound.agg(F.count("*").alias("rows"), F.count(F.when(F.col("asks"), 1)).alias("queries")).first()
    n_data, n_query = counts["rows"] // DATA_BLOCK + 1, counts["queries"] // QUERY_BLOCK + 1

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    size = F.size("vector").alias("size")
    data = sound.select("id", "vector", size, block(n_data).alias("data_block"), every(n_query).alias("query_block"))
    queries = (sound.where("asks")
               .select("id", "vector", size, block(n_query).alias("query_block"), every(n_data).alias("data_block")))

    def matrix(table: pa.Table) -> np.ndarray:
        return table["vector"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)

    def best(asked: pa.Table, held: pa.Table) -> pa.Table:
        ids = asked["id"].to_numpy()
        if asked.num_rows and held.num_rows:
            scores, found = search(matrix(asked), ids, matrix(held), held["id"].to_numpy(), k)
        else:
            scores, found = np.zeros((0, k)), np.zeros((0, k), dtype=np.int64)
            ids = ids[:0]
        real = scores.ravel() > -np.inf
        return pa.table({"query_id": np.repeat(ids, k)[real], "vec_id": found.ravel()[real], "score": scores.ravel()[real]})

    keys = ["size", "data_block", "query_block"]
    found = queries.groupBy(*keys).cogroup(data.groupBy(*keys)).applyInArrow(best, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
