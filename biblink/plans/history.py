"""Every version of every paper, so that the bibliography can be read as it stood on any day."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from biblink.operators.store import stored
from biblink.plans.bibliography import normalize_stored_fields
from biblink.plans.common import read_bibliography
from biblink.session import new_state_dir
from biblink.sinks.guards import write_new_table
from biblink.sources import tables
from biblink.sources.dump import PAPER_KINDS, parse_records, require_valid

FIELDS = ("title", "venue", "year", "authors")


def dated_versions(bib_xml: DataFrame) -> DataFrame:
    """``kind, pub_key, valid_from`` and the fields of each paper's last delivered record of every change date.

    A paper record that is malformed or lacks its key or change date fails the job.
    """
    records = require_valid(parse_records(bib_xml, PAPER_KINDS))
    problem = F.concat(F.lit("dump record "), F.col("record_id").cast("string"), F.lit(" has no change date"))
    day = F.when(F.col("mdate").isNull(), F.raise_error(problem).cast("date")).otherwise(F.col("mdate"))
    last = records.groupBy("kind", "pub_key", day.alias("valid_from")).agg(
        F.max_by(F.struct(*FIELDS), F.struct("received_at", "record_id")).alias("fields"))
    return last.select("kind", "pub_key", "valid_from", "fields.*")


def paper_version_history(articles: DataFrame, inproceedings: DataFrame, bib_xml: DataFrame) -> DataFrame:
    """One row per version of a paper: ``version`` from 1, ``valid_from``, ``valid_to`` and its fields.

    The stored row comes first and has no ``valid_from``; the others follow by
    change date.  A version equal to the one before it is left out.  Each holds
    up to, not including, ``valid_to``, which is null for the last.  A paper's
    rows are at most one per day of change, however often it was delivered.
    """
    first = normalize_stored_fields(articles, inproceedings).withColumn("valid_from", F.lit(None).cast("date"))
    # Stored first, so a bad record ends the job before the history is begun.
    versions = stored(first.unionByName(dated_versions(bib_xml)), "paper-versions")
    # The stored row sorts first as null.
    by_day = Window.partitionBy("kind", "pub_key").orderBy("valid_from")
    now, before = F.struct(*FIELDS), F.lag(F.struct(*FIELDS)).over(by_day)
    changed = versions.withColumn("same", now.eqNullSafe(before)).where("not same")
    return changed.select("kind", "pub_key", F.row_number().over(by_day).alias("version"), "valid_from",
                          F.lead("valid_from").over(by_day).alias("valid_to"), *FIELDS)


def write_history(articles: DataFrame, inproceedings: DataFrame, bib_xml: DataFrame, path: str) -> DataFrame:
    """Write the history to a new location and read it back."""
    history = paper_version_history(articles, inproceedings, bib_xml)
    write_new_table(history, path)
    return history.sparkSession.read.schema(history.schema).parquet(path)


def bibliography_on(history: DataFrame, day: datetime.date) -> DataFrame:
    """The papers of a written history as they stood on ``day``: ``kind, pub_key`` and the fields."""
    began = F.col("valid_from").isNull() | (F.col("valid_from") <= F.lit(day))
    return history.where(began & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day)))).select("kind", "pub_key", *FIELDS)


def paper_version_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return write_history(*read_bibliography(spark, tables_dir), tables.bib_xml(spark, tables_dir),
                         os.path.join(new_state_dir(spark, "paper-history"), "history"))
