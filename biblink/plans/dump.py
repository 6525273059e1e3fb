"""Jobs over the raw dump feed: ingest, audit, key history and merges into the stored tables.

The winning version of a key is the one with the latest ``mdate``, then the
latest ``received_at``, then the highest ``record_id``; exact re-deliveries
share a record_id and count once.  Winners come from a grouped ``max_by``
(partial and final aggregation), never from a window over a key's rows, so a
key delivered very many times is still reduced map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biblink.functions.columns import area_of
from biblink.operators.store import stored
from biblink.plans.common import all_papers, read_bibliography
from biblink.session import ensure_checkpoint_dir
from biblink.sinks.guards import refuse_input_location, require_unique_key
from biblink.sources import tables
from biblink.sources.dump import PAPER_KINDS, dump_papers, parse_records, require_valid, winner_order
from biblink.sources.dump_file import read_dump_file

PAPER_COLUMNS = ("kind", "pub_key", "title", "venue", "year", "authors")


def _stored(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    return all_papers(articles, inproceedings)


# --------------------------------------------------------------------------------------
# Ingest


def ingest_bibliography(bib_xml: DataFrame) -> DataFrame:
    """Journal and conference papers parsed from dump records, one row per key.

    Text fields keep their full text with entities decoded and inline tags
    removed; a missing child is '' and a repeated one gives its last
    non-empty text; authors exclude editors and empty names.  A malformed or
    keyless article/inproceedings record fails the job.
    """
    won = dump_papers(bib_xml, by_kind=False)
    return won.select("kind", "pub_key", "title", "venue", "year", "mdate", "authors")


def ingest_bibliography_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_bibliography(tables.bib_xml(spark, tables_dir))


def write_bibliography(papers: DataFrame, articles_path: str, inproceedings_path: str) -> DataFrame:
    """Write ingested papers as an articles table and an inproceedings table.

    Both locations must be new and must not be read by the job.  The rows are
    computed once (checkpointed), so a malformed record fails the job before
    either table is written.  Returns those rows.
    """
    for path in (articles_path, inproceedings_path):
        refuse_input_location(papers, path)
    spark = papers.sparkSession
    ensure_checkpoint_dir(spark)
    rows = require_unique_key(papers, ["pub_key"], "ingested papers").checkpoint()
    (rows.filter(F.col("kind") == "article")
     .select("pub_key", "title", F.col("venue").alias("journal"), "year", "authors")
     .write.mode("errorifexists").parquet(articles_path))
    (rows.filter(F.col("kind") == "inproceedings")
     .select("pub_key", "title", F.col("venue").alias("booktitle"), "year", "authors")
     .write.mode("errorifexists").parquet(inproceedings_path))
    return rows


def read_dump_records(spark: SparkSession, xml_path: str, encoding: str = "UTF-8") -> DataFrame:
    """The journal and conference records of a whole XML dump file (or folder of files), one row each."""
    return read_dump_file(spark, xml_path, PAPER_KINDS, encoding).select(
        "record_id", F.lit(None).cast("string").alias("dump"), F.lit(None).cast("timestamp").alias("received_at"), "xml")


def ingest_bibliography_files(spark: SparkSession, xml_path: str, articles_path: str,
                              inproceedings_path: str, encoding: str = "UTF-8") -> DataFrame:
    """Load a whole XML dump file (or folder of files) into the two tables; return the loaded papers.

    Fails, writing nothing, if a paper record is malformed or lacks its key, or
    if two records share a key.
    """
    records = parse_records(read_dump_records(spark, xml_path, encoding), PAPER_KINDS, extra=("xml",))
    keyless = F.concat(F.lit("dump record without a key: "), F.substring("xml", 1, 200))
    records = require_valid(records.withColumn("pub_key", F.when(
        F.col("well_formed") & F.col("pub_key").isNull(), F.raise_error(keyless).cast("string")).otherwise(F.col("pub_key"))))
    return write_bibliography(records.select("kind", "pub_key", "title", "venue", "year", "mdate", "authors"),
                              articles_path, inproceedings_path)


# --------------------------------------------------------------------------------------
# Audits


def validate_dump_records(bib_xml: DataFrame) -> DataFrame:
    """One row per delivered record: kind, key, mdate, lag, copies, superseded and well-formedness."""
    recs = parse_records(bib_xml)
    per_id = recs.groupBy("record_id").agg(
        F.count(F.lit(1)).alias("n_copies"),
        F.first("kind").alias("kind"), F.first("pub_key").alias("pub_key"),
        F.first("mdate").alias("mdate"), F.first("received_at").alias("received_at"),
        F.first("well_formed").alias("well_formed"))
    keyed = per_id.filter(F.col("pub_key").isNotNull())
    best = keyed.groupBy("kind", "pub_key").agg(F.max(winner_order()).alias("_best"))
    out = per_id.join(best, ["kind", "pub_key"], "left")
    superseded = F.coalesce(winner_order() < F.col("_best"), F.lit(False)) & F.col("pub_key").isNotNull()
    return out.select(
        "record_id", "kind", "pub_key", "mdate",
        F.datediff(F.to_date("received_at"), F.col("mdate")).cast("int").alias("lag_days"),
        "n_copies", superseded.alias("superseded"), "well_formed")


def validate_dump_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate_dump_records(tables.bib_xml(spark, tables_dir))


def quarantine(validated: DataFrame) -> DataFrame:
    """Records that are not well-formed or lack a key, with the reason."""
    reason = (F.when(~F.col("well_formed"), F.lit("not well-formed"))
              .when(F.col("pub_key").isNull(), F.lit("no key")))
    return validated.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def write_quarantine(bib_xml: DataFrame, path: str) -> None:
    """Write the quarantined records, with the raw XML and the reason, to a new location."""
    bad = quarantine(validate_dump_records(bib_xml)).select("record_id", "reason")
    raw = bib_xml.dropDuplicates(["record_id"]).select("record_id", "dump", "received_at", "xml")
    out = bad.join(raw, "record_id")
    refuse_input_location(out, path)
    out.write.mode("errorifexists").parquet(path)


def dump_key_history(bib_xml: DataFrame) -> DataFrame:
    """Per kind and key: rows, deliveries, versions, change-date range, last arrival and the winner."""
    hashed = bib_xml.withColumn("_h", F.sha2("xml", 256))
    recs = parse_records(hashed, extra=("_h",)).filter(F.col("pub_key").isNotNull())
    return recs.groupBy("kind", "pub_key").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("record_id").alias("n_deliveries"),
        F.count_distinct("_h").alias("n_versions"),  # distinct texts, by SHA-256
        F.min("mdate").alias("first_mdate"), F.max("mdate").alias("last_mdate"),
        F.max("received_at").alias("last_received"),
        F.max_by("record_id", winner_order()).alias("winner_record_id"))


def dump_key_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dump_key_history(tables.bib_xml(spark, tables_dir))


_KIND_RE = r"\A\s*<([A-Za-z_][A-Za-z0-9_.:-]*)"
_KEY_RE = r"^\s*<[^>]*?\skey\s*=\s*(?:\"([^\"]*)\"|'([^']*)')"


def dump_records_per_kind(bib_xml: DataFrame) -> DataFrame:
    """Per dump and kind: rows, distinct records, distinct keys and the arrival range.

    Only the root tag is inspected, with two regular expressions; no record
    is fully parsed.
    """
    df = bib_xml.select(
        "dump", "record_id", "received_at",
        F.regexp_extract("xml", _KIND_RE, 1).alias("kind"),
        F.nullif(F.concat(F.regexp_extract("xml", _KEY_RE, 1), F.regexp_extract("xml", _KEY_RE, 2)),
                 F.lit("")).alias("key"))
    return df.groupBy("dump", "kind").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("record_id").alias("n_records"),
        F.count_distinct("key").alias("n_keys"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"))


DUMP_RECORDS_PER_KIND_SQL = """
SELECT dump, kind, count(*) AS n_rows, count(DISTINCT record_id) AS n_records,
       count(DISTINCT key) AS n_keys, min(received_at) AS first_received, max(received_at) AS last_received
FROM (SELECT dump, record_id, received_at, regexp_extract(xml, '^\\s*<([A-Za-z_][A-Za-z0-9_.:-]*)', 1) AS kind,
             nullif(regexp_extract(xml, '^\\s*<[^>]*?\\skey\\s*=\\s*("[^"]*"|''[^'']*'')', 1)[2:-2], '') AS key FROM bib_xml)
GROUP BY dump, kind
"""


def dump_records_per_kind_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dump_records_per_kind(tables.bib_xml(spark, tables_dir))


# --------------------------------------------------------------------------------------
# Dump against the stored tables


def dump_changes_vs_stored(articles: DataFrame, inproceedings: DataFrame, bib_xml: DataFrame) -> DataFrame:
    """Each dumped paper as new, unchanged or changed against its stored row, naming changed fields."""
    dump = dump_papers(bib_xml).select(*PAPER_COLUMNS)
    stored = _stored(articles, inproceedings).select(
        "kind", "pub_key",
        F.coalesce("title", F.lit("")).alias("s_title"),
        F.coalesce("venue", F.lit("")).alias("s_venue"),
        F.coalesce("year", F.lit("")).alias("s_year"),
        F.array_remove(F.coalesce("authors", F.array().cast("array<string>")), "").alias("s_authors"),
        F.lit(True).alias("_stored"))
    j = dump.join(stored, ["kind", "pub_key"], "left")
    fields = F.filter(F.array(
        F.when(F.col("authors") != F.col("s_authors"), F.lit("authors")),
        F.when(F.col("title") != F.col("s_title"), F.lit("title")),
        F.when(F.col("venue") != F.col("s_venue"), F.lit("venue")),
        F.when(F.col("year") != F.col("s_year"), F.lit("year"))), lambda x: x.isNotNull())
    changed = F.when(F.col("_stored").isNull(), F.array().cast("array<string>")).otherwise(fields)
    change = (F.when(F.col("_stored").isNull(), F.lit("new"))
              .when(F.size(changed) == 0, F.lit("unchanged")).otherwise(F.lit("changed")))
    return j.select("kind", "pub_key", change.alias("change"), changed.alias("changed_fields"))


def dump_changes_vs_stored_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    a, i = read_bibliography(spark, tables_dir)
    return dump_changes_vs_stored(a, i, tables.bib_xml(spark, tables_dir))


def insert_publications_by_key(articles: DataFrame, inproceedings: DataFrame,
                               bib_xml: DataFrame) -> DataFrame:
    """Winning dumped papers whose key is in neither stored table (the rows to append)."""
    dump = dump_papers(bib_xml, by_kind=False).select(*PAPER_COLUMNS)
    keys = articles.select("pub_key").unionByName(inproceedings.select("pub_key"))
    return dump.join(keys, "pub_key", "left_anti").select(*PAPER_COLUMNS)


def insert_publications_by_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    a, i = read_bibliography(spark, tables_dir)
    return insert_publications_by_key(a, i, tables.bib_xml(spark, tables_dir))


def append_new_papers(new_rows: DataFrame, articles_path: str, inproceedings_path: str) -> None:
    """Append rows (from :func:`insert_publications_by_key`) to the stored table of their kind.

    Existing rows are never rewritten.  Before anything is written, the job
    fails if an appended key already exists in either table or occurs twice
    among the new rows.
    """
    spark = new_rows.sparkSession
    stored_keys = (spark.read.parquet(articles_path).select("pub_key")
                   .unionByName(spark.read.parquet(inproceedings_path).select("pub_key")))
    ensure_checkpoint_dir(spark)
    rows = new_rows.checkpoint()  # parsed once, for the checks and both writes
    clash = rows.select("pub_key").join(stored_keys, "pub_key", "left_semi").limit(1).collect()
    if clash:
        raise ValueError(f"key already stored: {clash[0]['pub_key']}")
    dup = rows.groupBy("pub_key").count().filter("count > 1").limit(1).collect()
    if dup:
        raise ValueError(f"key would be stored twice: {dup[0]['pub_key']}")
    (rows.filter(F.col("kind") == "article")
     .select("pub_key", "title", F.col("venue").alias("journal"), "year", "authors")
     .write.mode("append").parquet(articles_path))
    (rows.filter(F.col("kind") == "inproceedings")
     .select("pub_key", "title", F.col("venue").alias("booktitle"), "year", "authors")
     .write.mode("append").parquet(inproceedings_path))


def upsert_dump_into_collections(articles: DataFrame, inproceedings: DataFrame,
                                 bib_xml: DataFrame) -> DataFrame:
    """Stored papers with every dumped key replaced by (or added as) its winning version.

    One anti join removes replaced stored rows; a union adds the dump rows.
    ``origin`` tells whether a row came from the dump or was kept as stored.
    A key delivered under both kinds has one winner.
    """
    return upsert_dump_into_collections_from(articles, inproceedings, dump_papers(bib_xml, by_kind=False))


def upsert_dump_into_collections_from(articles: DataFrame, inproceedings: DataFrame,
                                      winners: DataFrame) -> DataFrame:
    """Upsert already-resolved winning versions (one row per key) into the stored tables."""
    dump = winners.select(*PAPER_COLUMNS)
    stored = _stored(articles, inproceedings).select(*PAPER_COLUMNS)
    kept = stored.join(dump.select("kind", "pub_key"), ["kind", "pub_key"], "left_anti")
    return (kept.withColumn("origin", F.lit("stored"))
            .unionByName(dump.withColumn("origin", F.lit("dump"))))


def upsert_dump_into_collections_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    a, i = read_bibliography(spark, tables_dir)
    return upsert_dump_into_collections(a, i, tables.bib_xml(spark, tables_dir))


def write_merged_collections(merged: DataFrame, articles_path: str, inproceedings_path: str) -> None:
    """Write the upserted tables to new locations; fail if a key would occur twice in one."""
    for path in (articles_path, inproceedings_path):
        refuse_input_location(merged, path)
    # Merged once, for the check, which moves only keys, and for both writes.
    rows = stored(merged, "merged-papers")
    twice = rows.where("pub_key is not null").groupBy("kind", "pub_key").count().where("count > 1").first()
    if twice:
        raise ValueError(f"key occurs twice in merged collections: {twice['kind']}/{twice['pub_key']}")
    (rows.filter(F.col("kind") == "article")
     .select("pub_key", "title", F.col("venue").alias("journal"), "year", "authors")
     .write.mode("errorifexists").parquet(articles_path))
    (rows.filter(F.col("kind") == "inproceedings")
     .select("pub_key", "title", F.col("venue").alias("booktitle"), "year", "authors")
     .write.mode("errorifexists").parquet(inproceedings_path))


def set_area_by_key(inproceedings: DataFrame, bib_xml: DataFrame) -> DataFrame:
    """Stored conference papers with ``area`` set from the dump's winning version of their key.

    Rows whose key has no dumped version get a null area; dumped keys absent
    from the stored table are not added.  Other columns are unchanged.
    """
    updates = (dump_papers(bib_xml).filter(F.col("kind") == "inproceedings")
               .select("pub_key", area_of("venue").alias("area")))
    base = inproceedings.drop("area") if "area" in inproceedings.columns else inproceedings
    return base.join(updates, "pub_key", "left").select(*base.columns, "area")


def set_area_by_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return set_area_by_key(tables.inproceedings(spark, tables_dir), tables.bib_xml(spark, tables_dir))
