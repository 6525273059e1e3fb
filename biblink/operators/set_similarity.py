"""The most similar sets of every set, found exactly without comparing all pairs.

Similarity is the number of common elements divided by the number in either set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from biblink.operators.store import stored
from biblink.operators.topk import top_k_per_group


#: Elements of at most this many different sets are rare.
RARE = 100


def _similarity(common: Column | str, n: Column | str, m: Column | str) -> Column:
    common, n, m = (F.col(c) if isinstance(c, str) else c for c in (common, n, m))
    return common / (n + m - common)


def _counted(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """``g, h, shared`` of distinct pairs ``g, h, n, m`` with common elements: the larger set is asked for those of the smaller one."""
    swap = (F.col("n") > F.col("m")) | ((F.col("n") == F.col("m")) & (F.col("g") > F.col("h")))
    pairs = pairs.select("g", "h", F.when(swap, F.col("h")).otherwise(F.col("g")).alias("small"), F.when(swap, F.col("g")).otherwise(F.col("h")).alias("large"))
    shared = (pairs.select("small", "large").distinct().join(links.select(F.col("g").alias("small"), "element"), "small")
              .join(links.select(F.col("g").alias("large"), "element"), ["large", "element"])
              .groupBy("small", "large").agg(F.count("*").alias("shared")))
    return pairs.join(shared, ["small", "large"]).select("g", "h", "shared")


def _paired_by_rare(links: DataFrame, k: int) -> DataFrame:
    """``g, n, p, h, m, q, copied, shared``: pairs with ``shared`` rare elements in common that can be among the ``k`` best of ``g``.

    ``n`` and ``m`` are the sizes of both sets, ``p`` and ``q`` how many of their elements are not rare;
    ``copied`` tells whether other sets equal ``h``.
    Every set is sent the lists of its elements once; all else happens where they arrive.
    """
    lists = links.where("step = 0").groupBy("element").agg(
        F.collect_list("g").alias("h"), F.collect_list(F.col("n").cast("int")).alias("m"), F.collect_list(F.col("rest").cast("int")).alias("q"),
        F.collect_list("copied").alias("copied"))
    lists = lists.where(F.size("h") > 1)
    sent = lists.select(F.inline(F.arrays_zip("h", "m", "q")).alias("g", "n", "p"), "h", "m", "q", "copied").repartition("g")
    pairs = (sent.select("g", "n", "p", F.inline(F.arrays_zip("h", "m", "q", "copied"))).where("g != h")
             .groupBy("g", "n", "p", "h", "m", "q", "copied").agg(F.count("*").alias("shared")))
    pairs = pairs.withColumns({"least": _similarity("shared", "n", "m"), "most": _similarity(F.col("shared") + F.least("p", "q"), "n", "m")})
    of_g = Window.partitionBy("g")
    placed = pairs.withColumn("place", F.row_number().over(of_g.orderBy(F.desc("least"), "h")))
    kth = F.max(F.when(F.col("place") == k, F.struct("least", (-F.col("h")).alias("id")))).over(of_g)
    return (placed.withColumn("kth", kth).where((F.col("place") <= k) | (F.struct("most", (-F.col("h")).alias("id")) > F.col("kth")))
            .select("g", "n", "p", "h", "m", "q", "copied", "shared"))


def most_similar_sets(elements: DataFrame, k: int, rare: int = RARE) -> DataFrame:
    """For every set its ``k`` most similar other sets that share an element; ties go to the smaller id.

    ``elements`` has distinct rows ``id, element``, both bigint.  Returns ``id,
    rank, other, n_shared, similarity``.

    * Equal sets are one group, so copies cost nothing.
    * Pairs with a rare element in common, one of at most ``rare`` groups, are
      found and counted from the lists of these elements.  What remains is pairs
      that share only frequent elements.
    * Every frequent element offers its ``k + 1`` smallest groups to all its
      groups.  That settles pairs with one common element, and gives each group
      a similarity that its k-th best reaches at least.
    * Pairs with more frequent elements in common: an element's groups are bucketed
      by size and by how many of their elements are as frequent or more.  Both
      bound the similarity, so a group meets only buckets that can improve on
      what it has.  An element that nearly every set has is hardly ever
      worth a look.
    """
    sets = elements.groupBy("id").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("element")).alias("a"),
                                      F.bit_xor(F.xxhash64("element", F.lit(1))).alias("b"))
    sets = stored(sets, "sets")
    groups = sets.groupBy("n", "a", "b").agg(F.min("id").alias("g"))
    members = stored(sets.join(groups, ["n", "a", "b"]).select("id", "g", "n"), "set-groups")
    sizes = members.groupBy("g").agg(F.first("n").alias("n"), F.count("*").alias("sets"))
    links = stored(elements.join(sizes, F.col("id") == F.col("g")).select("g", "n", (F.col("sets") > 1).alias("copied"), "element"), "set-elements")

    # The frequency of an element by steps of about a fifth, 0 if rare, and how many of
    # a group's frequent elements are as frequent as this one or more (for a rare one: all of them).
    step = F.when(F.count("*") > rare, F.floor(4 * F.log2(F.count("*")))).otherwise(0).cast("int")
    frequency = links.groupBy("element").agg(step.alias("step"))
    upward = Window.partitionBy("g").orderBy(F.desc("step"))
    links = stored(links.join(frequency, "element").withColumn("rest", F.count_if(F.col("step") > 0).over(upward)), "ranked-elements")
    frequent = links.where("step > 0").drop("step", "copied")

    near = stored(_paired_by_rare(links, k), "pairs-by-rare-elements")
    # Only where both sets have frequent elements is the number of common ones still open.
    settled = near.where("p = 0 or q = 0").withColumn("similarity", _similarity("shared", "n", "m")).withColumnRenamed("shared", "n_shared")
    unsettled = near.where("p > 0 and q > 0").select("g", "h", "n", "m", "shared")

    heads = top_k_per_group(frequent, ["element"], [F.col("n"), F.col("g")], k + 1).groupBy("element").agg(
        F.collect_list(F.struct(F.col("g").alias("h"), F.col("n").alias("m"))).alias("heads"))
    offered = stored(frequent.join(heads, "element").select("g", "n", F.inline("heads")).where("g != h").distinct(), "offered-sets")

    def judged(pairs: DataFrame) -> DataFrame:
        """The similarity of pairs ``g, h, n, m, shared``: ``shared`` rare elements and the frequent ones that they have in common."""
        pairs = pairs.groupBy("g", "h", "n", "m").agg(F.sum("shared").alias("shared"))
        n_shared = F.col("shared") + F.coalesce("more", F.lit(0))
        return (pairs.join(_counted(pairs, frequent).withColumnRenamed("shared", "more"), ["g", "h"], "left")
                .select("g", "h", n_shared.alias("n_shared"), _similarity(n_shared, "n", "m").alias("similarity")))

    first = stored(judged(unsettled.unionByName(offered.withColumn("shared", F.lit(0)))), "offered-similarities")
    # A group with more than k sets has its best ones in itself.
    crowded = F.col("sets") > k
    so_far = settled.where("p > 0").select("g", "h", "similarity").unionByName(first.drop("n_shared"))
    kth = top_k_per_group(so_far.select("g", F.col("h").alias("least_id"), F.col("similarity").alias("least")), ["g"],
                          [F.desc("least"), F.col("least_id")], k, "place").where(F.col("place") == k).drop("place")
    kth = sizes.join(frequent.select("g").distinct(), "g", "left_semi").join(kth, "g", "left")
    kth = stored(kth.select(
        "g", F.when(crowded, 1.0).otherwise(F.coalesce("least", F.lit(0.0))).alias("least"),
        F.when(crowded, F.lit(-(1 << 63))).otherwise(F.coalesce("least_id", F.lit((1 << 63) - 1))).alias("least_id")), "least-similarities")

    buckets = frequent.where("rest > 1").groupBy("element", F.col("n").alias("m"), F.col("rest").alias("rest_h")).agg(F.min("g").alias("first_h"))
    bound = _similarity(F.least("rest", "rest_h"), "n", "m")
    better = bound > F.col("least")
    reached = (frequent.where("rest > 1").join(kth, "g").join(buckets, "element")
               .where(better | ((bound == F.col("least")) & (F.col("first_h") <= F.col("least_id"))))
               .select("element", "g", "n", "m", "rest_h", F.when(better, F.lit((1 << 63) - 1)).otherwise(F.col("least_id")).alias("up_to")))
    inside = frequent.select("element", F.col("n").alias("m"), F.col("rest").alias("rest_h"), F.col("g").alias("h"))
    further = reached.join(inside, ["element", "m", "rest_h"]).where("h <= up_to and g != h").select("g", "h", "n", "m").distinct()
    further = stored(further.join(first, ["g", "h"], "left_anti"), "further-sets")
    second = judged(further.withColumn("shared", F.lit(0)))

    # From groups back to sets: the best groups, each with its first sets, and the group's own.
    columns = ["g", "h", "n_shared", "similarity"]
    own = sizes.where("sets > 1").select("g", F.col("g").alias("h"), F.col("n").alias("n_shared"), F.lit(1.0).alias("similarity"))
    firsts = top_k_per_group(members.select(F.col("g").alias("h"), F.col("id").alias("other")), ["h"], [F.col("other")], k + 1).drop("rank")
    several = settled.where("copied").select(columns).unionByName(first).unionByName(second).unionByName(own).join(firsts, "h")
    best = settled.where("not copied").select(columns).withColumn("other", F.col("h")).unionByName(several)
    best = top_k_per_group(best.drop("h"), ["g"], [F.desc("similarity"), F.col("other")], k + 1)
    entry = F.struct((-F.col("similarity")).alias("order"), "other", "n_shared", "similarity")
    lists = stored(best.groupBy("g").agg(F.sort_array(F.collect_list(entry)).alias("best")), "most-similar")
    others = F.slice(F.filter("best", lambda x: x["other"] != F.col("id")), 1, k)
    return members.join(lists, "g").select("id", F.posexplode(others).alias("place", "b")).select(
        "id", (F.col("place") + 1).alias("rank"), "b.other", "b.n_shared", "b.similarity")
