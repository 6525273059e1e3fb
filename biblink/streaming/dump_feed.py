"""Structured Streaming over the dump record feed.

The feed is read with ``readStream`` and a declared schema.  Keys are
resolved by a streaming aggregation: ``groupBy(pub_key)`` with
``max_by`` over the version order keeps exactly one winner per key in the
state store, whatever the arrival order.  Output mode ``update`` hands each
micro-batch only the keys whose winner changed, and ``foreachBatch`` appends
them to a change log folder named by the batch id.  A batch that is replayed
after a stop rewrites its own folder, so nothing is applied twice; the
streaming checkpoint makes the restart resume where it stopped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from biblink.operators.authorship import authorships, unordered_pairs
from biblink.plans.common import all_papers
from biblink.plans.dump import upsert_dump_into_collections_from
from biblink.session import new_state_dir
from biblink.sources.dump import PAPER_KINDS, parse_records, require_valid, winner_order
from biblink.sources import tables
from biblink.sources.tables import BIB_XML_SCHEMA, table_path

WINNER_FIELDS = ("title", "venue", "year", "mdate", "authors", "received_at", "record_id")


def read_feed(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The dump feed as a stream of ``bib_xml`` rows from Parquet files under ``path``.

    ``path`` is normally a folder that new files land in; a single file is
    streamed by watching its folder with a file-name filter.
    """
    reader = spark.readStream.schema(BIB_XML_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        reader = reader.option("pathGlobFilter", hpath.getName())
        path = hpath.getParent().toString()
    return reader.parquet(path)


def _batch_path(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch={batch_id:010d}")


def _write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    # Overwrite only this batch's own folder, so a replayed batch replaces itself.
    df.write.mode("overwrite").parquet(_batch_path(root, batch_id))


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _winner_stream(feed: DataFrame) -> DataFrame:
    recs = require_valid(parse_records(feed, PAPER_KINDS))
    payload = F.struct("kind", *WINNER_FIELDS)
    return recs.groupBy("pub_key").agg(F.max_by(payload, winner_order()).alias("w"))


class WinnerLog:
    """Folder of per-batch winner changes: ``<root>/batch=N`` with pub_key, w (the winning record) and batch."""

    def __init__(self, root: str):
        self.root = root

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        # Only a log without batches counts as empty; a storage error fails the job.
        batches = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(self.root, "batch=*"))
        found = batches.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(batches)
        if not found:
            return None
        df = spark.read.parquet(self.root)
        return df if before is None else df.filter(F.col("batch") < before)

    def winners(self, spark: SparkSession) -> DataFrame:
        """Current winner per key: the latest logged version (latest batch, then version order)."""
        log = self.read(spark)
        if log is None:
            schema = ("pub_key string, kind string, title string, venue string, year string, "
                      "mdate date, authors array<string>, received_at timestamp, record_id bigint")
            return spark.createDataFrame([], schema)
        best = log.groupBy("pub_key").agg(
            F.max_by("w", F.struct("batch", F.col("w.mdate"), F.col("w.received_at"),
                                   F.col("w.record_id"))).alias("w"))
        return best.select("pub_key", "w.*")


def consume_winners(spark: SparkSession, feed_path: str, state_dir: str | None = None,
                    max_files_per_trigger: int | None = None, on_batch=None) -> WinnerLog:
    """Run the winner stream over everything now in ``feed_path``; return its change log.

    ``on_batch(changes, batch_id, log)`` may add work per micro-batch (it runs
    before the batch's changes are logged, so it still sees the previous winners).
    """
    state_dir = state_dir or new_state_dir(spark, "dump-feed")
    log = WinnerLog(os.path.join(state_dir, "winners"))

    def handle(changes: DataFrame, batch_id: int) -> None:
        # Kept, so that the state is read and updated once however often the batch is used.
        changes = changes.withColumn("batch", F.lit(batch_id).cast("bigint")).persist()
        if on_batch is not None:
            on_batch(changes, batch_id, log)
        _write_batch(changes, log.root, batch_id)
        changes.unpersist()

    query = (_winner_stream(read_feed(spark, feed_path, max_files_per_trigger))
             .writeStream.outputMode("update").foreachBatch(handle)
             .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
             .trigger(availableNow=True).start())
    _run(query)
    return log


def stream_dump_ingest(spark: SparkSession, articles: DataFrame, inproceedings: DataFrame,
                       feed_path: str, state_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Stored tables upserted with the winning version of every key seen on the feed.

    Records of other kinds are skipped.  The result equals the batch upsert
    over the whole feed, whatever the batch sizes or arrival order.
    """
    log = consume_winners(spark, feed_path, state_dir, max_files_per_trigger)
    winners = log.winners(spark).select("kind", "pub_key", "title", "venue", "year", "authors")
    return upsert_dump_into_collections_from(articles, inproceedings, winners)


def stream_author_paper_counts(spark: SparkSession, feed_path: str, state_dir: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Running paper counts per author, maintained as +1/-1 deltas per micro-batch.

    When a key's winner changes, the previous winner's authors get -1 and the
    new winner's authors +1 (each name once per key).  The deltas are logged
    per batch id, so replays do not double count; the counts are their sums.
    """
    state_dir = state_dir or new_state_dir(spark, "author-counts")
    deltas_root = os.path.join(state_dir, "deltas")

    def authors_of(df: DataFrame, sign: int) -> DataFrame:
        return df.select(F.explode(F.array_distinct("w.authors")).alias("author"),
                         F.lit(sign).alias("d_papers"),
                         F.when(F.col("w.kind") == "article", F.lit(sign)).otherwise(F.lit(0)).alias("d_articles"))

    def on_batch(changes: DataFrame, batch_id: int, log: WinnerLog) -> None:
        previous = log.read(spark, before=batch_id)
        plus = authors_of(changes, 1)
        if previous is None:
            delta = plus
        else:
            old = (previous.join(changes.select("pub_key"), "pub_key", "left_semi")
                   .groupBy("pub_key").agg(F.max_by("w", "batch").alias("w")))
            delta = plus.unionByName(authors_of(old, -1))
        _write_batch(delta.groupBy("author").agg(F.sum("d_papers").alias("d_papers"),
                                                 F.sum("d_articles").alias("d_articles")),
                     deltas_root, batch_id)

    consume_winners(spark, feed_path, state_dir, max_files_per_trigger, on_batch=on_batch)
    deltas = spark.read.parquet(deltas_root)
    counts = deltas.groupBy("author").agg(F.sum("d_papers").cast("bigint").alias("n_papers"),
                                          F.sum("d_articles").cast("bigint").alias("n_articles"))
    return counts.filter(F.col("n_papers") > 0)


def stream_new_coauthor_pairs(spark: SparkSession, articles: DataFrame, inproceedings: DataFrame,
                              feed_path: str, state_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Co-author pairs that occur on a feed paper (winning versions) and on no stored paper.

    Stored papers whose key is on the feed are replaced by the feed version.
    Returns a, b, n_feed_papers and first_mdate.
    """
    log = consume_winners(spark, feed_path, state_dir, max_files_per_trigger)
    feed = log.winners(spark).select("kind", "pub_key", "mdate", "authors")
    stored = (all_papers(articles, inproceedings).select("kind", "pub_key", "authors")
              .join(feed.select("pub_key"), "pub_key", "left_anti"))
    feed_pairs = unordered_pairs(feed, keep=["mdate"])
    # Only names that occur on feed papers can form a pair that matters, so each
    # stored paper is first cut down to those names (a linear semi join); pairs
    # are formed from the reduced lists, never from whole stored bylines.
    feed_names = authorships(feed).select("author").distinct()
    kept = (authorships(stored, keep=["kind", "pub_key"]).join(feed_names, "author", "left_semi")
            .groupBy("kind", "pub_key").agg(F.collect_set("author").alias("authors"))
            .filter(F.size("authors") >= 2))
    stored_pairs = unordered_pairs(kept).select("a", "b").distinct()
    return (feed_pairs.join(stored_pairs, ["a", "b"], "left_anti")
            .groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_feed_papers"),
                                   F.min("mdate").alias("first_mdate")))


def stream_records_per_day(spark: SparkSession, feed_path: str, allowed_lag_days: int = 30,
                           state_dir: str | None = None, late_path: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily record counts by change date and kind, late records counted apart and set aside.

    Each record_id counts once (a streaming ``dropDuplicates``).  A record is
    late when the calendar date of ``received_at`` is more than
    ``allowed_lag_days`` after its ``mdate``; late records are also written,
    per batch, to the side output ``late_path``.  The counts are sums of
    per-batch counts, so they do not depend on arrival order or batch sizes.
    """
    state_dir = state_dir or new_state_dir(spark, "records-per-day")
    counts_root = os.path.join(state_dir, "counts")
    late_root = late_path or os.path.join(state_dir, "late")
    feed = read_feed(spark, feed_path, max_files_per_trigger).dropDuplicates(["record_id"])
    recs = parse_records(feed, extra=("xml",)).select(
        "record_id", "kind", "pub_key", "received_at", F.col("mdate").alias("day"), "xml",
        F.coalesce(F.datediff(F.to_date("received_at"), F.col("mdate")) > allowed_lag_days,
                   F.lit(False)).alias("late"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        _write_batch(batch.filter("late").drop("late"), late_root, batch_id)
        _write_batch(batch.groupBy("day", "kind").agg(
            F.count_if(~F.col("late")).alias("n_on_time"), F.count_if(F.col("late")).alias("n_late")),
            counts_root, batch_id)
        batch.unpersist()

    query = (recs.writeStream.foreachBatch(handle)
             .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
             .trigger(availableNow=True).start())
    _run(query)
    counts = spark.read.parquet(counts_root)
    return counts.groupBy("day", "kind").agg(F.sum("n_on_time").cast("bigint").alias("n_on_time"),
                                             F.sum("n_late").cast("bigint").alias("n_late"))


# --------------------------------------------------------------------------------------
# Jobs over a folder of stored tables: the bib_xml table is replayed as the feed.


def _feed(tables_dir: str) -> str:
    return table_path(tables_dir, "bib_xml")


def stream_dump_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_dump_ingest(spark, tables.articles(spark, tables_dir),
                              tables.inproceedings(spark, tables_dir), _feed(tables_dir))


def stream_author_paper_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_author_paper_counts(spark, _feed(tables_dir))


def stream_new_coauthor_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_new_coauthor_pairs(spark, tables.articles(spark, tables_dir),
                                     tables.inproceedings(spark, tables_dir), _feed(tables_dir))


def stream_records_per_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_records_per_day(spark, _feed(tables_dir))
