"""Streaming jobs over the dump feed equal their batch counterparts, whatever the file order.

The feed is the ``odd`` bib_xml table (copies, late records, re-delivered
keys) cut into four Parquet files in an order unrelated to arrival time and
consumed one file per micro-batch.  A run that stops after two files and
resumes from its checkpoint must give the same final result.
"""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from biblink.plans import dump
from biblink.sources import tables
from biblink.sources.dump import dump_papers, parse_records
from biblink.streaming import dump_feed as S
from tests.conftest import canon, data_dir

N_FILES = 4


def _write_feed(folder: str, files: list[int]) -> str:
    """Write the chosen quarters of the shuffled odd feed into ``folder`` (one file each)."""
    t = pq.read_table(os.path.join(data_dir("odd"), "bib_xml.parquet"))
    # A fixed scramble of the rows: sort by a multiplicative hash of the record id.
    order = pc.sort_indices(pc.bit_wise_and(pc.multiply(t["record_id"], 2654435761), 0xFFFFFF))
    t = t.take(order)
    os.makedirs(folder, exist_ok=True)
    size = (t.num_rows + N_FILES - 1) // N_FILES
    for i in files:
        pq.write_table(t.slice(i * size, size), os.path.join(folder, f"part-{i}.parquet"))
    return folder


@pytest.fixture()
def odd(spark):
    d = data_dir("odd")
    return tables.articles(spark, d), tables.inproceedings(spark, d), tables.bib_xml(spark, d)


def test_feed_files_cover_the_table(scratch_dir):
    feed = _write_feed(os.path.join(scratch_dir, "feed"), list(range(N_FILES)))
    n = sum(pq.read_metadata(os.path.join(feed, f)).num_rows for f in os.listdir(feed))
    assert n == pq.read_metadata(os.path.join(data_dir("odd"), "bib_xml.parquet")).num_rows


def test_stream_ingest_equals_batch_upsert(spark, odd, scratch_dir):
    art, inp, bib = odd
    feed = _write_feed(os.path.join(scratch_dir, "feed"), list(range(N_FILES)))
    got = S.stream_dump_ingest(spark, art, inp, feed, os.path.join(scratch_dir, "state"),
                               max_files_per_trigger=1)
    want = dump.upsert_dump_into_collections(art, inp, bib)
    assert got.columns == ["kind", "pub_key", "title", "venue", "year", "authors", "origin"]
    assert canon(tuple(r) for r in got.collect()) == canon(tuple(r) for r in want.collect())


def _author_counts_batch(bib):
    won = dump_papers(bib)
    occ = won.select("kind", F.explode(F.array_distinct("authors")).alias("author"))
    return occ.groupBy("author").agg(F.count(F.lit(1)).alias("n_papers"),
                                     F.count_if(F.col("kind") == "article").alias("n_articles"))


def test_stream_author_counts_resume_without_double_counting(spark, odd, scratch_dir):
    _, _, bib = odd
    feed = os.path.join(scratch_dir, "feed")
    state = os.path.join(scratch_dir, "state")
    _write_feed(feed, [2, 0])
    S.stream_author_paper_counts(spark, feed, state, max_files_per_trigger=1).collect()
    _write_feed(feed, [3, 1])
    got = S.stream_author_paper_counts(spark, feed, state, max_files_per_trigger=1)
    want = _author_counts_batch(bib)
    assert canon(tuple(r) for r in got.collect()) == canon(tuple(r) for r in want.collect())


def test_stream_records_per_day_equals_batch(spark, odd, scratch_dir):
    _, _, bib = odd
    feed = _write_feed(os.path.join(scratch_dir, "feed"), list(range(N_FILES)))
    late = os.path.join(scratch_dir, "late")
    got = S.stream_records_per_day(spark, feed, allowed_lag_days=30, state_dir=os.path.join(scratch_dir, "s"),
                                   late_path=late, max_files_per_trigger=1)
    recs = parse_records(bib.dropDuplicates(["record_id"]))
    lag = F.datediff(F.to_date("received_at"), F.col("mdate"))
    want = recs.groupBy(F.col("mdate").alias("day"), "kind").agg(
        F.count_if(~F.coalesce(lag > 30, F.lit(False))).alias("n_on_time"),
        F.count_if(F.coalesce(lag > 30, F.lit(False))).alias("n_late"))
    rows = got.collect()
    assert canon(tuple(r) for r in rows) == canon(tuple(r) for r in want.collect())
    set_aside = spark.read.parquet(late)
    assert set_aside.count() == sum(r.n_late for r in rows)
    assert set_aside.select("record_id").distinct().count() == set_aside.count()


def test_stream_new_coauthor_pairs_equals_batch(spark, odd, scratch_dir):
    art, inp, bib = odd
    feed = _write_feed(os.path.join(scratch_dir, "feed"), list(range(N_FILES)))
    got = S.stream_new_coauthor_pairs(spark, art, inp, feed, os.path.join(scratch_dir, "state"),
                                      max_files_per_trigger=1).collect()
    feed_papers = [(r.pub_key, r.mdate, r.authors) for r in dump_papers(bib).collect()]
    feed_keys = {k for k, _, _ in feed_papers}
    stored_pairs = set()
    for df in (art, inp):
        for r in df.select("pub_key", "authors").collect():
            if r.pub_key in feed_keys:
                continue
            names = sorted({n for n in (r.authors or []) if n})
            stored_pairs.update((a, b) for i, a in enumerate(names) for b in names[i + 1:])
    want = {}
    for _, mdate, authors in feed_papers:
        names = sorted({n for n in (authors or []) if n})
        for i, a in enumerate(names):
            for b in names[i + 1:]:
                if (a, b) not in stored_pairs:
                    n, first = want.get((a, b), (0, mdate))
                    want[(a, b)] = (n + 1, min(first, mdate))
    assert {(r.a, r.b): (r.n_feed_papers, r.first_mdate) for r in got} == want
