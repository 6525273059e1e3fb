"""Physical plans of the core jobs: bounded top-k, no Python evaluation, partitioned windows."""

from __future__ import annotations

import pytest

from biblink.plans import bibliography, collaboration, dump, linkgraph
from biblink.sources import tables
from tests.conftest import data_dir


def _plan(df) -> str:
    df.collect()  # settle the adaptive plan
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


def test_global_top_k_keeps_k_rows_per_task(spark, folder):
    plan = _plan(bibliography.top_authors_by_area(tables.inproceedings(spark, folder)))
    assert "TakeOrderedAndProject" in plan


def test_per_group_top_k_limits_before_the_shuffle(spark, folder):
    plan = _plan(bibliography.top_authors_by_area_decade(tables.inproceedings(spark, folder)))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "windowspecdefinition(area" in plan


@pytest.mark.parametrize("job", [
    lambda s, d: bibliography.label_areas(tables.inproceedings(s, d)),
    lambda s, d: bibliography.journal_leaning_author_count(tables.articles(s, d), tables.inproceedings(s, d)),
    lambda s, d: collaboration.avg_collaborators_as_coded(tables.articles(s, d), tables.inproceedings(s, d)),
    lambda s, d: dump.ingest_bibliography(tables.bib_xml(s, d)),
    lambda s, d: linkgraph.rank_edges(tables.link_lines(s, d)),
], ids=["label_areas", "journal_leaning_count", "avg_collaborators", "ingest", "rank_edges"])
def test_core_jobs_run_without_python(spark, folder, job):
    plan = _plan(job(spark, folder))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_area_filter_reaches_the_scan(spark, folder):
    df = bibliography.top_authors_by_area(tables.inproceedings(spark, folder), area="Theory")
    plan = _plan(df)
    assert "PushedFilters: [In(booktitle" in plan or "PushedFilters: [IsNotNull(booktitle), In(booktitle" in plan
    assert "ReadSchema: struct<booktitle:string,authors:array<string>>" in plan


def test_report_degrees_move_each_byline_once(spark):
    """Both ends of a pair are counted where the byline arrives; a repeated name pairs with itself."""
    columns = "pub_key string, title string, {} string, year string, authors array<string>"
    arts = spark.createDataFrame([("p", "", "", "1999", ["x", "y", "x", ""]), ("q", "", "", "1998", ["y", "x"])], columns.format("journal"))
    degrees = collaboration._report_degrees(arts, spark.createDataFrame([], columns.format("booktitle")))
    assert degrees._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert {tuple(r) for r in degrees.collect()} == {(1990, "x", 4), (1990, "y", 2)}
