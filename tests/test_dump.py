"""Dump records: parsing, winning versions, upserts and the refresh run, on built XML rows.

The records, names and keys below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from biblink.plans import bibliography, collaboration, dump
from biblink.plans.refresh import refresh_bibliography_reports

BIB = "record_id bigint, dump string, received_at timestamp, xml string"
INPROC = "pub_key string, title string, booktitle string, year string, authors array<string>"
ARTS = "pub_key string, title string, journal string, year string, authors array<string>"


def _t(day: int) -> dt.datetime:
    return dt.datetime(2026, 3, day, 12, 0, 0)


RECORDS = [
    # entities, inline tags, an editor, an empty author, a repeated year whose last copy is empty
    (1, "bib-2026-03", _t(2), '<inproceedings mdate="2026-03-01" key="conf/vldb/A1">'
     '<author>J&uuml;rgen M&ouml;ller</author><author></author><author>Ann &amp; Bo</author>'
     '<editor>Ed Itor</editor><title>On <i>k</i>-cores &eacute;t&eacute; &#233;</title>'
     '<booktitle>VLDB</booktitle><year>2001</year><year></year></inproceedings>'),
    # the same key again: an older change date loses although it arrives later
    (2, "bib-2026-03", _t(5), '<inproceedings mdate="2026-02-01" key="conf/vldb/A1">'
     '<author>Old</author><title>Old title</title><booktitle>VLDB</booktitle><year>2001</year>'
     '</inproceedings>'),
    # an exact copy of a row (same record_id) counts once
    (2, "bib-2026-03", _t(5), '<inproceedings mdate="2026-02-01" key="conf/vldb/A1">'
     '<author>Old</author><title>Old title</title><booktitle>VLDB</booktitle><year>2001</year>'
     '</inproceedings>'),
    # equal change dates: the later arrival wins
    (3, "bib-2026-03", _t(3), '<article mdate="2026-03-01" key="journals/x/B1">'
     '<author>Cy</author><title>First</title><journal>TODS</journal><year>1999</year></article>'),
    (4, "bib-2026-03", _t(4), '<article mdate="2026-03-01" key="journals/x/B1">\n'
     '<author>Cy</author>\n<title>Second</title>\n<journal>TODS</journal>\n<year>1999</year>\n</article>'),
    # missing children become ''; no authors gives an empty list
    (5, "bib-2026-04", _t(6), '<inproceedings mdate="2026-03-02" key="conf/x/C1"></inproceedings>'),
    # other record kinds are not papers
    (6, "bib-2026-04", _t(7), '<www mdate="2026-03-02" key="homepages/x/D1"><author>Dee</author></www>'),
    (7, "bib-2026-04", _t(8), '<proceedings mdate="2026-03-02" key="conf/x/2001">'
     '<editor>Ed</editor><title>Proc</title></proceedings>'),
]


@pytest.fixture()
def bib(spark):
    return spark.createDataFrame(RECORDS, BIB)


def test_ingest_parses_and_resolves_versions(spark, bib):
    got = {r.pub_key: r for r in dump.ingest_bibliography(bib).collect()}
    assert set(got) == {"conf/vldb/A1", "journals/x/B1", "conf/x/C1"}
    a1 = got["conf/vldb/A1"]
    assert a1.kind == "inproceedings" and a1.venue == "VLDB" and a1.year == "2001"
    assert a1.authors == ["Jürgen Möller", "Ann & Bo"]
    assert a1.title == "On k-cores été é"
    assert got["journals/x/B1"].title == "Second" and got["journals/x/B1"].venue == "TODS"
    c1 = got["conf/x/C1"]
    assert (c1.title, c1.venue, c1.year, c1.authors) == ("", "", "", [])


@pytest.mark.parametrize("bad", [
    '<article mdate="2026-03-01" key="journals/x/Z"><title>unclosed</article>',
    '<inproceedings mdate="2026-03-01"><title>no key</title></inproceedings>',
])
def test_malformed_paper_record_fails(spark, bad):
    rows = RECORDS[:1] + [(99, "bib-2026-05", _t(9), bad)]
    with pytest.raises(Exception, match="dump record 99"):
        dump.ingest_bibliography(spark.createDataFrame(rows, BIB)).collect()


def _stored(spark):
    inp = spark.createDataFrame([
        ("conf/vldb/A1", "Stale", "VLDB", "2000", ["Old"]),
        ("conf/icml/K1", "Kept", "ICML", "2015", ["Kim", "Lee"]),
        ("conf/stoc/K2", None, None, None, None),
    ], INPROC)
    art = spark.createDataFrame([
        ("journals/x/B1", "Stale", "TODS", "1998", ["Cy"]),
        ("journals/y/K3", "Kept too", "JACM", "1985", ["Kim", "Kim"]),
    ], ARTS)
    return art, inp


def test_upsert_replaces_whole_rows_and_adds_new_keys(spark, bib):
    art, inp = _stored(spark)
    got = {(r.kind, r.pub_key): r for r in dump.upsert_dump_into_collections(art, inp, bib).collect()}
    assert len(got) == 6
    a1 = got[("inproceedings", "conf/vldb/A1")]
    assert a1.origin == "dump" and a1.year == "2001" and a1.authors == ["Jürgen Möller", "Ann & Bo"]
    assert got[("article", "journals/x/B1")].title == "Second"
    assert got[("inproceedings", "conf/x/C1")].origin == "dump"
    assert got[("inproceedings", "conf/stoc/K2")].origin == "stored"
    assert got[("article", "journals/y/K3")].authors == ["Kim", "Kim"]


def test_insert_only_appends_new_keys(spark, bib):
    art, inp = _stored(spark)
    got = {r.pub_key for r in dump.insert_publications_by_key(art, inp, bib).collect()}
    assert got == {"conf/x/C1"}


def test_refresh_writes_reports_of_the_merged_tables(spark, bib, scratch_dir):
    art, inp = _stored(spark)
    out = os.path.join(scratch_dir, "refresh")
    summary = {r.output: r for r in refresh_bibliography_reports(art, inp, bib, out, k=5).collect()}
    assert set(summary) == {"articles", "inproceedings", "labeled_inproceedings", "top_authors_by_area",
                            "journal_leaning_authors", "journal_leaning_author_count",
                            "papers_by_decade", "avg_collaborators"}
    assert summary["articles"].n_rows == 2 and summary["inproceedings"].n_rows == 4
    assert summary["avg_collaborators"].n_rows == 28
    new_art = spark.read.parquet(summary["articles"].path)
    new_inp = spark.read.parquet(summary["inproceedings"].path)
    labeled = spark.read.parquet(summary["labeled_inproceedings"].path)
    assert {(r.pub_key, r.area) for r in labeled.collect()} == {
        ("conf/vldb/A1", "Database"), ("conf/icml/K1", "ML-AI"),
        ("conf/stoc/K2", "UNKNOWN"), ("conf/x/C1", "UNKNOWN")}
    top = spark.read.parquet(summary["top_authors_by_area"].path)
    assert sorted(map(tuple, top.collect())) == sorted(
        map(tuple, bibliography.top_authors_all_areas(new_inp, k=5).collect()))
    count = spark.read.parquet(summary["journal_leaning_author_count"].path).first()
    assert count.n_authors == bibliography.journal_leaning_author_count(new_art, new_inp).first().n_authors
    lines = [r.value for r in spark.read.text(summary["avg_collaborators"].path).collect()]
    want = collaboration.collaborators_report_lines(new_art, new_inp).orderBy("line_no").collect()
    assert lines == [r.line for r in want]


def test_refresh_refuses_an_existing_folder(spark, bib, scratch_dir):
    art, inp = _stored(spark)
    out = os.path.join(scratch_dir, "again")
    refresh_bibliography_reports(art, inp, bib, out).count()
    with pytest.raises(Exception):
        refresh_bibliography_reports(art, inp, bib, out).count()
    # The first run's output is still there and whole.
    assert spark.read.parquet(os.path.join(out, "collections", "articles")).count() == 2


# Papers rendered to a dump-style XML file and read back; names and keys are made up.
FILE_PAPERS = [
    ("article", "journals/tods/Ab01", "Joins &amp; <i>k</i>-way merges", "TODS", "2001", ["Zoë Ab", "Bo Ce"]),
    ("inproceedings", "conf/vldb/Cd02", "Caf&eacute; scheduling", "VLDB", "2002", ["Cy Dee"]),
    ("article", "journals/jacm/Ef03", "Plain title", "JACM", "1999", []),
    ("inproceedings", "conf/stoc/Gh04", "Lower bounds<sup>2</sup>", "STOC", "", ["Gi Ha", "Gi Ha"]),
]
WANT_TEXT = {"journals/tods/Ab01": "Joins & k-way merges", "conf/vldb/Cd02": "Café scheduling",
             "conf/stoc/Gh04": "Lower bounds2"}


def _render(kind, key, title, venue, year, authors) -> str:
    venue_tag = "journal" if kind == "article" else "booktitle"
    kids = "".join(f"<author>{a}</author>\n" for a in authors)
    kids += f"<title>{title}</title>\n<{venue_tag}>{venue}</{venue_tag}>\n"
    kids += f"<year>{year}</year>\n" if year else ""
    return f'<{kind} mdate="2020-01-01" key="{key}">\n{kids}</{kind}>\n'


def test_ingest_whole_file_round_trip_across_splits(spark, scratch_dir):
    body = ['<?xml version="1.0" encoding="UTF-8"?>\n<!DOCTYPE dblp SYSTEM "dblp.dtd">\n<dblp>\n']
    for i, p in enumerate(FILE_PAPERS):
        body.append(_render(*p))
        if i == 1:
            body.append('<www mdate="2020-01-01" key="homepages/x/Y">\n<author>Not A Paper</author>\n</www>\n')
            body.append('<proceedings mdate="2020-01-01" key="conf/vldb/2002">\n<editor>Ed</editor>\n'
                        '<title>Proceedings</title>\n</proceedings>\n')
    body.append("</dblp>\n")
    xml_path = os.path.join(scratch_dir, "dump.xml")
    with open(xml_path, "w", encoding="utf-8") as f:
        f.write("".join(body))
    out_a, out_i = os.path.join(scratch_dir, "articles"), os.path.join(scratch_dir, "inproceedings")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    try:
        assert spark.read.option("lineSep", ' key="').text(xml_path).rdd.getNumPartitions() > 3
        dump.ingest_bibliography_files(spark, xml_path, out_a, out_i)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    got = {r.pub_key: ("article", r.title, r.journal, r.year, r.authors)
           for r in spark.read.parquet(out_a).collect()}
    got.update({r.pub_key: ("inproceedings", r.title, r.booktitle, r.year, r.authors)
                for r in spark.read.parquet(out_i).collect()})
    want = {key: (kind, WANT_TEXT.get(key, title), venue, year, authors)
            for kind, key, title, venue, year, authors in FILE_PAPERS}
    assert got == want


def test_writes_never_touch_their_input(spark, scratch_dir):
    from biblink.sinks.guards import refuse_input_location
    table = os.path.join(scratch_dir, "t")
    spark.range(3).repartition(2).write.parquet(table)
    df = spark.read.parquet(table)
    part = sorted(p for p in os.listdir(table) if p.endswith(".parquet"))[0]
    for bad in (table, os.path.join(table, "sub"), os.path.join(table, part), scratch_dir):
        with pytest.raises(ValueError, match="refusing"):
            refuse_input_location(df, bad)
    refuse_input_location(df, os.path.join(scratch_dir, "t2"))


def test_validate_dump_records(spark, bib, scratch_dir):
    got = {r.record_id: r for r in dump.validate_dump_records(bib).collect()}
    want = {  # record_id: kind, key, lag_days, n_copies, superseded
        1: ("inproceedings", "conf/vldb/A1", 1, 1, False),
        2: ("inproceedings", "conf/vldb/A1", 32, 2, True),
        3: ("article", "journals/x/B1", 2, 1, True),
        4: ("article", "journals/x/B1", 3, 1, False),
        5: ("inproceedings", "conf/x/C1", 4, 1, False),
        6: ("www", "homepages/x/D1", 5, 1, False),
        7: ("proceedings", "conf/x/2001", 6, 1, False),
    }
    assert {k: (r.kind, r.pub_key, r.lag_days, r.n_copies, r.superseded) for k, r in got.items()} == want
    assert all(r.well_formed for r in got.values())
    assert got[2].mdate == dt.date(2026, 2, 1)


def test_quarantine_keeps_bad_records_with_a_reason(spark, scratch_dir):
    rows = RECORDS[:1] + [
        (97, "bib-2026-05", _t(9), '<article mdate="2026-03-01" key="journals/x/Z"><title>unclosed</article>'),
        (98, "bib-2026-05", _t(9), '<inproceedings mdate="2026-03-01"><title>no key</title></inproceedings>')]
    out = os.path.join(scratch_dir, "quarantine")
    dump.write_quarantine(spark.createDataFrame(rows, BIB), out)
    got = {r.record_id: r for r in spark.read.parquet(out).collect()}
    assert set(got) == {97, 98}
    assert all(r.reason for r in got.values())


def test_dump_key_history(spark, bib):
    got = {(r.kind, r.pub_key): (r.n_rows, r.n_deliveries, r.n_versions, r.first_mdate, r.last_mdate,
                                 r.last_received, r.winner_record_id)
           for r in dump.dump_key_history(bib).collect()}
    d = dt.date
    assert got == {
        ("inproceedings", "conf/vldb/A1"): (3, 2, 2, d(2026, 2, 1), d(2026, 3, 1), _t(5), 1),
        ("article", "journals/x/B1"): (2, 2, 2, d(2026, 3, 1), d(2026, 3, 1), _t(4), 4),
        ("inproceedings", "conf/x/C1"): (1, 1, 1, d(2026, 3, 2), d(2026, 3, 2), _t(6), 5),
        ("www", "homepages/x/D1"): (1, 1, 1, d(2026, 3, 2), d(2026, 3, 2), _t(7), 6),
        ("proceedings", "conf/x/2001"): (1, 1, 1, d(2026, 3, 2), d(2026, 3, 2), _t(8), 7),
    }


def test_dump_changes_vs_stored(spark, bib):
    inp = spark.createDataFrame([
        ("conf/vldb/A1", "Stale", "VLDB", "2000", ["Old"]),
        ("conf/x/C1", None, None, None, None),          # nulls compare as '' and []
    ], INPROC)
    art = spark.createDataFrame([("journals/x/B1", "First", "TODS", "1999", ["Cy", ""])], ARTS)
    got = {(r.kind, r.pub_key): (r.change, r.changed_fields)
           for r in dump.dump_changes_vs_stored(art, inp, bib).collect()}
    assert got == {
        ("inproceedings", "conf/vldb/A1"): ("changed", ["authors", "title", "year"]),
        ("article", "journals/x/B1"): ("changed", ["title"]),
        ("inproceedings", "conf/x/C1"): ("unchanged", []),
    }
    only_new = dump.dump_changes_vs_stored(art.limit(0), inp.limit(0), bib).collect()
    assert {r.change for r in only_new} == {"new"} and len(only_new) == 3


def test_set_area_by_key(spark, bib):
    art, inp = _stored(spark)
    inp = inp.unionByName(spark.createDataFrame([("conf/x/C1", "t", "ICML", "2020", ["X"])], INPROC))
    got = {r.pub_key: r for r in dump.set_area_by_key(inp, bib).collect()}
    assert {k: r.area for k, r in got.items()} == {
        "conf/vldb/A1": "Database", "conf/icml/K1": None, "conf/stoc/K2": None, "conf/x/C1": "UNKNOWN"}
    # Other fields are left as stored.
    assert (got["conf/vldb/A1"].title, got["conf/vldb/A1"].year) == ("Stale", "2000")
    assert got["conf/x/C1"].booktitle == "ICML"
    assert art.count() == 2


def test_merged_papers_are_written_only_with_unique_keys(spark, tmp_path):
    rows = [("article", "a", "t", "v", "1999", ["x"], "stored"), ("inproceedings", "a", "t", "v", "1999", ["x"], "stored")]
    merged = "kind string, pub_key string, title string, venue string, year string, authors array<string>, origin string"
    dump.write_merged_collections(spark.createDataFrame(rows, merged), str(tmp_path / "a1"), str(tmp_path / "i1"))
    assert spark.read.parquet(str(tmp_path / "a1")).count() == spark.read.parquet(str(tmp_path / "i1")).count() == 1
    with pytest.raises(ValueError, match="occurs twice in merged collections: article/a"):
        dump.write_merged_collections(spark.createDataFrame(rows + rows[:1], merged), str(tmp_path / "a2"), str(tmp_path / "i2"))
    assert not (tmp_path / "a2").exists()
