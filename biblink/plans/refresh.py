"""One run that brings the stored bibliography up to date and rewrites its reports.

The steps run in order, and each writes to its own new folder under ``out_dir``:

1. ``collections/``: the stored tables with every dumped key replaced by (or
   added as) its winning version;
2. ``labeled/inproceedings``: the merged conference papers with their
   research area, partitioned by area so area reports read one folder;
3. ``reports/``: top authors of every area, the journal-leaning authors and
   their count, papers per decade, and the average-collaborator report lines.

Every step reads what the previous step wrote, never the lineage behind it,
so the reports describe exactly the merged tables, the plans stay short, and
a lost executor recomputes from committed files only.  The locations must be
new; a run never overwrites its own input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biblink.plans import bibliography, collaboration, dump
from biblink.session import new_state_dir
from biblink.sinks.guards import write_new_table
from biblink.sources import tables

OUTPUT_COLUMNS = "output string, path string, format string, n_rows bigint"


def _written(spark: SparkSession, name: str, path: str, fmt: str) -> DataFrame:
    """Row count of one written output, read back from its files."""
    df = spark.read.text(path) if fmt == "text" else spark.read.parquet(path)
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(name).alias("output"), F.lit(path).alias("path"), F.lit(fmt).alias("format"), "n_rows")


def refresh_bibliography_reports(articles: DataFrame, inproceedings: DataFrame, bib_xml: DataFrame,
                                 out_dir: str, k: int = 20) -> DataFrame:
    """Merge a dump, relabel areas and rewrite the author and collaboration reports.

    Returns one row per written output (``output, path, format, n_rows``),
    counted from the written files.
    """
    spark = articles.sparkSession
    coll = os.path.join(out_dir, "collections")
    art_path, inp_path = os.path.join(coll, "articles"), os.path.join(coll, "inproceedings")
    merged = dump.upsert_dump_into_collections(articles, inproceedings, bib_xml)
    dump.write_merged_collections(merged, art_path, inp_path)

    new_art = spark.read.schema(tables.ARTICLES_SCHEMA).parquet(art_path)
    new_inp = spark.read.schema(tables.INPROCEEDINGS_SCHEMA).parquet(inp_path)

    labeled_path = os.path.join(out_dir, "labeled", "inproceedings")
    write_new_table(bibliography.label_areas(new_inp), labeled_path, partition_by=["area"])

    reports = os.path.join(out_dir, "reports")
    outputs = [("articles", art_path, "parquet"), ("inproceedings", inp_path, "parquet"),
               ("labeled_inproceedings", labeled_path, "parquet")]
    parquet_reports = {
        "top_authors_by_area": bibliography.top_authors_all_areas(new_inp, k=k),
        "journal_leaning_authors": bibliography.journal_leaning_authors(new_art, new_inp),
        "journal_leaning_author_count": bibliography.journal_leaning_author_count(new_art, new_inp),
        "papers_by_decade": bibliography.papers_by_decade(new_art, new_inp),
    }
    for name, df in parquet_reports.items():
        path = os.path.join(reports, name)
        write_new_table(df, path)
        outputs.append((name, path, "parquet"))
    lines_path = os.path.join(reports, "avg_collaborators")
    collaboration.write_collaborators_report(new_art, new_inp, lines_path)
    outputs.append(("avg_collaborators", lines_path, "text"))

    summary = [_written(spark, name, path, fmt) for name, path, fmt in outputs]
    out = summary[0]
    for df in summary[1:]:
        out = out.unionByName(df)
    return out


def refresh_bibliography_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh into a new folder under the session's shared checkpoint folder."""
    a, i = tables.articles(spark, tables_dir), tables.inproceedings(spark, tables_dir)
    out_dir = new_state_dir(spark, "bibliography-refresh")
    return refresh_bibliography_reports(a, i, tables.bib_xml(spark, tables_dir), out_dir)
