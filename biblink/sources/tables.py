"""Stored tables of a bibliography and a link graph, read from a folder of Parquet files.

A table ``name`` lives at ``<tables_dir>/<name>.parquet``.  Schemas are
declared so a scan never infers and so column pruning and filter pushdown
reach the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

ARTICLES_SCHEMA = "pub_key string, title string, journal string, year string, authors array<string>"
INPROCEEDINGS_SCHEMA = "pub_key string, title string, booktitle string, year string, authors array<string>"
BIB_XML_SCHEMA = "record_id bigint, dump string, received_at timestamp, xml string"
TITLES_SCHEMA = "page_id bigint, title string"
LINK_LINES_SCHEMA = "line_no bigint, line string"
VENUE_AREAS_SCHEMA = "venue string, area string"

SCHEMAS = {
    "articles": ARTICLES_SCHEMA,
    "inproceedings": INPROCEEDINGS_SCHEMA,
    "bib_xml": BIB_XML_SCHEMA,
    "titles": TITLES_SCHEMA,
    "link_lines": LINK_LINES_SCHEMA,
    "venue_areas": VENUE_AREAS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "articles")


def inproceedings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "inproceedings")


def bib_xml(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bib_xml")


def titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "titles")


def link_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "link_lines")


def venue_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "venue_areas")


def read_collection(spark: SparkSession, fmt: str, path: str | None = None,
                    schema: str | None = None, **options: str) -> DataFrame:
    """Partitioned read of a whole stored collection in any Spark data source format.

    ``fmt`` is passed through (``parquet``, ``json``, ``orc``, or a connector such
    as ``mongodb`` when its package is on the classpath); ``options`` go to the
    reader unchanged.
    """
    reader = spark.read.format(fmt).options(**options)
    if schema:
        reader = reader.schema(schema)
    return reader.load(path) if path else reader.load()
