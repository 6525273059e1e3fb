"""Malformed records stop a job with their id, and odd but valid lines are read."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from biblink.plans import linkgraph
from biblink.sources.linkgraph import parse_lines
from biblink.streaming import dump_feed

ARTS = "pub_key string, title string, journal string, year string, authors array<string>"
INPROC = "pub_key string, title string, booktitle string, year string, authors array<string>"
FEED = "record_id bigint, dump string, received_at timestamp, xml string"


@pytest.mark.parametrize("stream", ["ingest", "counts", "pairs"])
@pytest.mark.parametrize("xml", ["<article mdate='2026-01-01'><title>No key</title></article>",
                                 "<article key='a/1' mdate='2026-01-01'><title>Never closed</article>"])
def test_streams_fail_on_a_bad_paper_record(spark, scratch_dir, stream, xml):
    feed = os.path.join(scratch_dir, "feed")
    spark.createDataFrame([(4711, "bib-2026-01", dt.datetime(2026, 1, 2), xml)], FEED).write.parquet(feed)
    stored = spark.createDataFrame([], ARTS), spark.createDataFrame([], INPROC)
    with pytest.raises(Exception, match="4711"):
        if stream == "ingest":
            dump_feed.stream_dump_ingest(spark, *stored, feed).collect()
        elif stream == "counts":
            dump_feed.stream_author_paper_counts(spark, feed).collect()
        else:
            dump_feed.stream_new_coauthor_pairs(spark, *stored, feed).collect()


def test_any_white_space_around_a_link_source(spark):
    lines = spark.createDataFrame([(1, "\t3: 5"), (2, " 4\t:\t6  7 ")], "line_no bigint, line string")
    assert [(r.src, list(r.dsts)) for r in parse_lines(lines).orderBy("line_no").collect()] == [(3, [5]), (4, [6, 7])]


def test_fewer_rounds_than_an_earlier_run_wrote(spark, scratch_dir):
    titles = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "page_id bigint, title string")
    links = spark.createDataFrame([(1, "1: 2 3"), (2, "2: 3"), (3, "3: 1")], "line_no bigint, line string")
    state = os.path.join(scratch_dir, "ranks")
    linkgraph.pagerank_fixed_iterations(titles, links, iterations=5, state_dir=state).collect()
    again = linkgraph.pagerank_fixed_iterations(titles, links, iterations=1, state_dir=state).collect()
    fresh = linkgraph.pagerank_fixed_iterations(titles, links, iterations=1).collect()
    assert {r.id: r.rank for r in again} == pytest.approx({r.id: r.rank for r in fresh})
