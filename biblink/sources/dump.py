"""Raw bibliography dump records: parse, audit and pick the winning version per key.

Each ``bib_xml`` row holds one complete XML element as delivered.  Parsing is
Spark's own ``from_xml`` with a declared schema, after two JVM-side rewrites:
named HTML entities become numeric references and inline formatting tags are
dropped (their text stays).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biblink.functions.xml import (
    decode_named_entities,
    last_nonempty,
    nothing_after_root,
    root_element,
    start_tag,
    strip_inline_tags,
)

# Record kinds that become stored papers, and the child that names their venue.
PAPER_KINDS = ("article", "inproceedings")
VENUE_FIELD = {"article": "journal", "inproceedings": "booktitle"}

# Every child is read as an array so repeats keep all their values.
RECORD_SCHEMA = (
    "_key string, _mdate string, _publtype string, author array<string>, "
    "title array<string>, journal array<string>, booktitle array<string>, "
    "year array<string>, _corrupt string"
)
XML_OPTIONS = {
    "ignoreSurroundingSpaces": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
}

PARSED_COLUMNS = ("record_id", "dump", "received_at", "kind", "pub_key", "mdate",
                  "title", "venue", "year", "authors", "well_formed")


def _to_date(text: Column) -> Column:
    return F.to_date(F.try_to_timestamp(text, F.lit("yyyy-MM-dd")))


def parse_records(bib_xml: DataFrame, kinds: tuple[str, ...] | None = None,
                  extra: tuple[str, ...] = ()) -> DataFrame:
    """Parse dump rows into typed records (one output row per input row).

    Output columns: record_id, dump, received_at, kind, pub_key, mdate (date),
    title, venue (journal or booktitle), year, authors (non-empty author
    elements in document order; editors excluded) and well_formed.  Missing
    children give '' and a repeated child gives its last non-empty text.  A
    malformed record still has the key and mdate of its start tag; text or a
    second element after the root makes a record malformed.
    ``kinds`` keeps only those root elements (filtered before parsing);
    ``extra`` names input columns to carry through unchanged.
    """
    df = bib_xml.withColumn("kind", root_element("xml"))
    if kinds is not None:
        df = df.filter(F.col("kind").isin(list(kinds)))
    prepared = strip_inline_tags(decode_named_entities(F.col("xml")))
    rec = F.from_xml(prepared, RECORD_SCHEMA, XML_OPTIONS)
    df = df.withColumn("_r", rec).withColumn("_tag", F.when(
        F.col("_r._corrupt").isNotNull(), F.from_xml(start_tag(prepared), "_key string, _mdate string")))
    venue = (F.when(F.col("kind") == "article", last_nonempty("_r.journal"))
             .when(F.col("kind") == "inproceedings", last_nonempty("_r.booktitle"))
             .otherwise(F.coalesce(last_nonempty("_r.booktitle"), last_nonempty("_r.journal"))))
    authors = F.filter(F.coalesce(F.col("_r.author"), F.array().cast("array<string>")),
                       lambda x: x.isNotNull() & (x != F.lit("")))
    return df.select(
        "record_id", "dump", "received_at", "kind",
        F.coalesce("_r._key", "_tag._key").alias("pub_key"),
        _to_date(F.coalesce("_r._mdate", "_tag._mdate")).alias("mdate"),
        last_nonempty("_r.title").alias("title"),
        venue.alias("venue"),
        last_nonempty("_r.year").alias("year"),
        authors.alias("authors"),
        (F.col("_r._corrupt").isNull() & F.col("kind").isNotNull() & nothing_after_root(F.col("xml")))
        .alias("well_formed"),
        *extra,
    )


def require_valid(records: DataFrame) -> DataFrame:
    """Fail the job when a record is not well-formed or lacks its key.

    The check replaces ``pub_key`` itself, which every downstream step keys on,
    so column pruning cannot drop it and the XML is parsed only once.  The error
    names the offending record_id; nothing downstream is written when it fires.
    """
    bad = ~F.col("well_formed") | F.col("pub_key").isNull()
    msg = F.concat(F.lit("dump record "), F.col("record_id").cast("string"),
                   F.when(~F.col("well_formed"), F.lit(" is not well-formed XML"))
                   .otherwise(F.lit(" has no key attribute")))
    return records.withColumn(
        "pub_key", F.when(bad, F.raise_error(msg).cast("string")).otherwise(F.col("pub_key")))


def winner_order() -> Column:
    """Version order of a key: latest mdate, then latest received_at, then highest record_id."""
    return F.struct("mdate", "received_at", "record_id")


def winning_versions(records: DataFrame, by_kind: bool = True) -> DataFrame:
    """One row per key (and kind): the version that ranks highest by :func:`winner_order`.

    A grouped ``max_by`` keeps the plan a partial-plus-final hash aggregate, so a
    key delivered many times never gathers its versions in one task.  Exact
    duplicate rows share a record_id and so count once.
    """
    keys = ["kind", "pub_key"] if by_kind else ["pub_key"]
    payload_cols = [c for c in records.columns if c not in keys]
    payload = F.struct(*payload_cols)
    won = records.groupBy(*keys).agg(F.max_by(payload, winner_order()).alias("_w"))
    return won.select(*keys, "_w.*")


def dump_papers(bib_xml: DataFrame, by_kind: bool = True, validate: bool = True) -> DataFrame:
    """Winning article and inproceedings versions of a dump, one per key.

    Columns: kind, pub_key, title, venue, year, mdate, authors, record_id,
    received_at.  With ``validate`` a malformed or keyless paper record fails
    the job.
    """
    recs = parse_records(bib_xml, PAPER_KINDS)
    if validate:
        recs = require_valid(recs)
    recs = recs.select("kind", "pub_key", "title", "venue", "year", "mdate", "authors",
                       "record_id", "received_at")
    return winning_versions(recs, by_kind=by_kind)
