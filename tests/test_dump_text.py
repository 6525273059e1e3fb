"""Dump records with unusual but valid text, bad records, and whole files in another encoding.

The records, names and keys below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from biblink.plans import dump
from biblink.sources.dump_file import RecordCutter
from biblink.streaming import dump_feed

BIB = "record_id bigint, dump string, received_at timestamp, xml string"
DAY = dt.datetime(2026, 3, 2)


def _records(spark, *texts):
    return spark.createDataFrame([(i, "bib-2026-03", DAY, text) for i, text in enumerate(texts, 1)], BIB)


def test_entities_that_only_html5_names(spark):
    bib = _records(spark, '<article key="a/1"><title>&Zcaron;&uuml; &lt; &NotEqualTilde;</title></article>')
    assert dump.ingest_bibliography(bib).first().title == "Žü < ≂̸"


def test_validation_reads_the_start_tag_and_what_follows_the_root(spark):
    bib = _records(
        spark,
        '<article mdate="2026-03-01" key="a/1&amp;2"><title>never closed</article>',
        "<article key='a/2' mdate='2026-03-01'><title>t</title></article> trailing",
        '<article key="a/3"><title>t</title></article><article key="a/4"></article>',
        '<book key="b/1"><booktitle>t</booktitle></book>\n<!-- a comment -->\n',
        '<www key="w/1"/>',
        '<www key="w/2"/>text')
    got = {r.record_id: (r.pub_key, r.well_formed) for r in dump.validate_dump_records(bib).collect()}
    assert got == {1: ("a/1&2", False), 2: ("a/2", False), 3: ("a/3", False), 4: ("b/1", True),
                   5: ("w/1", True), 6: ("w/2", False)}
    assert {r.pub_key for r in dump.dump_key_history(bib).collect()} == {"a/1&2", "a/2", "a/3", "b/1", "w/1", "w/2"}
    assert {r.kind: r.n_keys for r in dump.dump_records_per_kind(bib).collect()} == {"article": 3, "book": 1, "www": 2}


def test_a_key_of_both_kinds_has_one_winner(spark, scratch_dir):
    bib = _records(spark, '<article mdate="2026-03-01" key="x/1"><title>new</title></article>',
                   '<inproceedings mdate="2026-02-01" key="x/1"><title>old</title></inproceedings>')
    stored = [spark.createDataFrame([], f"pub_key string, title string, {venue} string, year string, authors array<string>")
              for venue in ("journal", "booktitle")]
    feed = os.path.join(scratch_dir, "feed")
    bib.write.parquet(feed)
    for merged in (dump.upsert_dump_into_collections(*stored, bib), dump_feed.stream_dump_ingest(spark, *stored, feed)):
        assert [(r.kind, r.title) for r in merged.collect()] == [("article", "new")]


def _load(spark, folder, text, encoding="ISO-8859-1"):
    path = os.path.join(folder, "dump.xml")
    with open(path, "w", encoding=encoding) as file:
        file.write(f'<?xml version="1.0" encoding="{encoding}"?>\n<bibliography>{text}</bibliography>\n')
    return dump.ingest_bibliography_files(spark, path, os.path.join(folder, "a"), os.path.join(folder, "i"), encoding)


GOOD = '<article mdate="2020-01-02" key="a/{0}" publtype="x"><author>Zoë É</author><title> a\n b </title></article>'


@pytest.mark.parametrize("split_bytes", ["50", "1000000"])
def test_file_in_latin_1(spark, scratch_dir, split_bytes):
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        got = _load(spark, scratch_dir, GOOD.format(1) + '<www key="w/1"><author>W</author></www>' + GOOD.format(2)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert {r.pub_key: (r.title, r.mdate, r.authors) for r in got} == {
        f"a/{i}": (" a\n b ", dt.date(2020, 1, 2), ["Zoë É"]) for i in (1, 2)}
    assert spark.read.parquet(os.path.join(scratch_dir, "a")).count() == 2


@pytest.mark.parametrize("bad,message", [
    ('<article mdate="2020-01-01"><title>no key</title></article>', "without a key"),
    ('<article key="a/9"><title>never closed', "never closed|not well-formed|without a key"),
    ('<article key="a/9"><title>t</article>', "not well-formed"),
    (GOOD.format(1), "key occurs twice"),
])
def test_bad_records_in_a_file_stop_the_load(spark, scratch_dir, bad, message):
    with pytest.raises(Exception, match=message):
        _load(spark, scratch_dir, GOOD.format(1) + bad + GOOD.format(2))
    assert not os.path.exists(os.path.join(scratch_dir, "a")) and not os.path.exists(os.path.join(scratch_dir, "i"))


# Well-formed text around and inside records that must not mislead the reader.
ODD_RECORDS = """
<!-- <article key="no/1"><title>commented out</title></article> -->
<article
  mdate="2020-01-02"
  key="a/1"><title>key on its own line</title></article><article key='a/2'><title>single quotes</title></article >
<inproceedings key = "c/1" note="1 > 0 /" ><title>text with key="x" and <![CDATA[</inproceedings> &uuml; <i>]]>!</title></inproceedings>
<www key="w/1"><title>no paper</title><!-- </article> --></www><article key="a/3"/>
<articles key="no/2"></articles><?note <article key="no/3"> ?>
<article key="a/4"><!-- </article> --><title>comment<!-- <i> --> inside</title><?x </article>?></article>
"""
ODD_TITLES = {"a/1": "key on its own line", "a/2": "single quotes", "c/1": 'text with key="x" and </inproceedings> &uuml; <i>!', "a/3": "",
              "a/4": "comment inside"}


@pytest.mark.parametrize("split_bytes", [40, 101, 1 << 20])
def test_any_well_formed_file_loads_however_it_is_split(spark, scratch_dir, split_bytes):
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    try:
        got = _load(spark, scratch_dir, ODD_RECORDS).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert {r.pub_key: r.title for r in got} == ODD_TITLES and len(got) == len(ODD_TITLES)


def test_pieces_of_any_size_give_the_same_records():
    text = f"<!DOCTYPE b [<!ENTITY a '<article>'>]><b>{ODD_RECORDS}</b>"
    whole = RecordCutter(("article", "inproceedings"))
    want = list(whole.feed(text, last=True))
    assert len(want) == len(ODD_TITLES)
    for size in range(1, 40):
        cutter = RecordCutter(("article", "inproceedings"))
        assert [x for i in range(0, len(text), size) for x in cutter.feed(text[i:i + size])] + list(cutter.feed("", last=True)) == want
