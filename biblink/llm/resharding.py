"""Documents moved between shards so that sizes match new capacities, moving the fewest bytes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from biblink.llm.common import fresh_name, sized, stored

#: Hashed blocks of a shard; running totals are formed within blocks, then across them.
BLOCKS = 256
#: The new shards of so many neighbouring documents are kept in one row.
STRETCH = 1000
#: New shards that every executor can hold (4 bytes each); beyond, the texts are shuffled to meet theirs.
PLACES_AT_HAND = 20_000_000
#: Documents are placed in turns, the largest first; each turn levels out what the ones before left uneven.
TURNS = (1.0, 0.25)


def fewest_bytes(sizes: Sequence[int], capacities: Sequence[int]) -> list[tuple[int, int, int]]:
    """A minimum-cost flow from shards of these ``sizes`` to these ``capacities``: (from, to, bytes).

    Staying costs nothing and every moved byte costs the same.  So the flow is
    cheapest when each shard first keeps all it has room for: any further flow
    uses equally dear arcs only, and sending surpluses to free room in order
    completes it.  Bytes beyond the total capacity stay where they are.
    """
    keep = [min(s, c) for s, c in zip(sizes, [*capacities, *[0] * len(sizes)], strict=False)]
    flow = [(i, i, k) for i, k in enumerate(keep) if k]
    room = [[i, c - (keep[i] if i < len(keep) else 0)] for i, c in enumerate(capacities)]
    room = [r for r in room if r[1] > 0]
    for i, size in enumerate(sizes):
        surplus = size - keep[i]
        while surplus and room:
            moved = min(surplus, room[-1][1])
            flow.append((i, room[-1][0], moved))
            surplus -= moved
            room[-1][1] -= moved
            if not room[-1][1]:
                room.pop()
        if surplus and i < len(capacities):
            flow.append((i, i, surplus))
        elif surplus:
            flow.append((i, len(capacities) - 1, surplus))
    return flow


def _running_total(rows: DataFrame, group: str, value: Column, into: str) -> DataFrame:
    """``rows`` with the sum of ``value`` over the rows of the group up to this one, in block and id order.

    Only one number per block is summed across blocks, so no task sees a whole group.
    """
    rows = rows.withColumn(into, value.cast("bigint"))
    earlier = Window.partitionBy(group).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (rows.groupBy(group, "block").agg(F.sum(into).alias("total"))
              .select(group, "block", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before")))
    within = (Window.partitionBy(group, "block").orderBy("doc_id", "size", "text_crc32", "old_slot")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return rows.join(blocks, [group, "block"]).withColumn(into, F.col("before") + F.sum(into).over(within)).drop("before")


def reshard(docs: DataFrame, old_shard: Column, old_shards: int, shares: Sequence[float], overhead: int = 16,
            id_column: str = "doc_id", text_column: str = "text", old_slot: Column | None = None) -> DataFrame:
    """A place for every document: ``doc_id``, ``size``, ``text_crc32``, ``old_shard``, ``old_slot``, ``shard``, ``slot``.

    ``old_shard`` gives the present shard (0 to ``old_shards`` - 1), ``shares``
    the part of all bytes that each new shard shall hold.  A minimum-cost flow
    over the shards says how many bytes go from where to where, and documents
    follow it in a hashed order, so moved ones are a fair sample.  ``slot``
    counts the documents of a shard from 0 without gaps.  ``old_slot``, if given,
    is the present one; with ``old_shard`` it tells rows with equal ids apart.

    A document's size is its UTF-8 length plus ``overhead``; a null text has
    length 0.  A null id is placed like any other; repeated rows each get a slot.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    measured = stored(docs.select(
        F.col(id_column).alias("doc_id"), (F.octet_length(text).cast("bigint") + overhead).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), old_shard.cast("int").alias("old_shard"),
        (F.lit(None) if old_slot is None else old_slot).cast("bigint").alias("old_slot"),
        F.pmod(F.xxhash64(F.lit("block"), F.col(id_column)), F.lit(BLOCKS)).cast("int").alias("block")), "document-sizes")
    found = measured.agg(F.sum("size").alias("bytes"), F.avg("size").alias("mean")).first()
    total, mean = found["bytes"] or 0, found["mean"] or 0.0
    turn = F.lit(len(TURNS))
    for i, part in reversed(list(enumerate(TURNS))):
        turn = F.when(F.col("size") > part * mean, i).otherwise(turn)
    measured = measured.withColumn("turn", turn)
    held = {(r["turn"], r["old_shard"]): r["bytes"]
            for r in measured.groupBy("turn", "old_shard").agg(F.sum("size").alias("bytes")).collect()}
    whole = sum(shares)
    filled, done, placed = [0] * len(shares), 0, None
    for i in range(len(TURNS) + 1):
        sizes = [held.get((i, s), 0) for s in range(old_shards)]
        done += sum(sizes)
        # What each shard shall hold after this turn, less what it holds already.
        room = [max(0, round(done * share / whole) - have) for share, have in zip(shares, filled, strict=True)]
        flow, reach = [], [0] * old_shards
        for source, target, n in fewest_bytes(sizes, room):
            flow.append((source, target, reach[source], reach[source] + n))
            reach[source] += n
        # At most one row for each old and each new shard.
        ways = docs.sparkSession.createDataFrame(flow, "old_shard int, shard int, low bigint, high bigint")
        rows = _running_total(measured.where(F.col("turn") == i), "old_shard", F.col("size"), "reach")
        middle = F.col("reach") - F.floor(F.col("size") / 2) - 1
        rows = stored(rows.join(F.broadcast(ways), "old_shard").where((middle >= F.col("low")) & (middle < F.col("high")))
                      .select("doc_id", "size", "text_crc32", "old_shard", "old_slot", "block", "shard"), "placed-documents")
        for r in rows.groupBy("shard").agg(F.sum("size").alias("bytes")).collect():
            filled[r["shard"]] += r["bytes"]
        placed = rows if placed is None else placed.unionByName(rows)
    assert sum(filled) == total
    return (_running_total(placed, "shard", F.lit(1), "slot")
            .select("doc_id", "size", "text_crc32", "old_shard", "old_slot", "shard", (F.col("slot") - 1).alias("slot")))


def write_shards(docs: DataFrame, shard: Column, path: str) -> DataFrame:
    """Write ``docs`` under ``path``, one folder for each value of ``shard``, and read them as :func:`read_shards` does."""
    docs.select("*", shard.cast("int").alias("shard")).write.option("compression", "zstd").partitionBy("shard").parquet(path)
    return read_shards(docs.sparkSession, path, docs.schema)


def read_shards(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The documents of all shard folders under ``path``, with their ``slot`` and ``shard``.

    A slot is a document's position in the files of its shard, from 0 without
    gaps.  So shard and slot name one row, whatever its id is.
    """
    file, row, before = (fresh_name([*schema.names, "shard"], name) for name in ("file", "row", "before"))
    files = spark.read.schema(StructType([*schema, StructField("shard", IntegerType())])).parquet(path)
    rows = files.select("*", F.col("_metadata.file_name").alias(file), F.col("_metadata.row_index").alias(row))
    earlier = Window.partitionBy("shard").orderBy(file).rowsBetween(Window.unboundedPreceding, -1)
    counts = (rows.groupBy("shard", file).agg(F.count("*").alias("n"))
              .select("shard", file, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias(before)))
    return (rows.join(sized(stored(counts, "shard-files")), ["shard", file])
            .select(*schema.names, (F.col(before) + F.col(row)).alias("slot"), "shard"))


def rewrite_shards(shards: DataFrame, places: DataFrame, path: str) -> DataFrame:
    """Write the shards that gain or lose documents under ``path``, one folder each.

    ``shards`` are the present files as :func:`read_shards` returns them, and
    ``places`` says by ``old_shard`` and ``old_slot`` which ``shard`` each row
    goes to.  Shards whose documents all stay are not written: their present
    files are still right.  Returns the documents of all shards, read from the
    new files and the untouched old ones.
    """
    moves = places.where("shard != old_shard").select("old_shard", "shard").distinct().collect()
    affected = sorted({shard for move in moves for shard in move})
    changed = F.col("shard").isin(affected)
    names = [c for c in shards.columns if c not in ("slot", "shard")]
    stretch, targets = (fresh_name(shards.columns, name) for name in ("stretch", "targets"))
    # One row holds the new shards of a whole stretch of slots, so the texts need not be shuffled to meet it.
    lists = stored(places.where(F.col("old_shard").isin(affected))
                   .groupBy(F.col("old_shard").alias("shard"), F.floor(F.col("old_slot") / STRETCH).alias(stretch))
                   .agg(F.sort_array(F.collect_list(F.struct("old_slot", "shard")))["shard"].alias(targets)), "new-shards")
    if lists.count() * STRETCH <= PLACES_AT_HAND:
        lists = F.broadcast(lists)
    (shards.where(changed).withColumn(stretch, F.floor(F.col("slot") / STRETCH)).join(lists, ["shard", stretch])
     .select(*names, F.col(targets)[(F.col("slot") % STRETCH).cast("int")].alias("shard"), "slot")
     .repartitionByRange("shard", "slot").drop("slot")
     .write.option("compression", "zstd").partitionBy("shard").parquet(path))
    new = read_shards(shards.sparkSession, path, shards.select(names).schema)
    return new.unionByName(shards.where(~changed))
