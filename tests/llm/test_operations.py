"""The corpus operations on small built tables, odd rows included.

The texts are made up for these tests.
"""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from biblink.llm import jobs, mixing, packing, repeats, resharding, token_store, vector_search, warc
from biblink.llm.near_duplicates import near_duplicates
from biblink.llm.quality import judge_documents, measure_documents

SCHEMA = "doc_id bigint, text string, source string, n string, id string, rate double"


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijé", k=rng.randint(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    near = words(1, 300).split()
    shared = words(2, 60)
    texts = [words(1, 300), " ".join([*near[:150], "new", *near[151:]]), words(1, 300).upper().replace("É", "é"), None, "", " \n ",
             "one two", "ONE  two", f"{words(3, 90)} {shared}\n{words(4, 90)}", f"{words(5, 40)}. {shared} {words(6, 50)}",
             " ".join(["again"] * 200), "\n".join(["the same line of words"] * 9 + [words(7, 200)]), words(8, 9000), words(9, 30) + " # * $ %"]
    return [(i, t, None if i == 6 else f"s{i % 2}", "x", "y", 1.0) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates(docs, empty):
    got = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    assert got == {i: {1: 0, 2: 0, 7: 6}.get(i, i) for i in range(14)}
    assert near_duplicates(empty).count() == 0


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("crowded", [1, 1000])
def test_repeats(docs, empty, rows, keep_first, crowded, monkeypatch):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    texts, seen = {r[0]: (r[1] or "").encode() for r in rows}, {}
    for name, data in texts.items():
        for i in range(len(data) - 199):
            seen.setdefault(data[i:i + 200], []).append((name, i))
    gone = {name: set() for name in texts}
    for places in seen.values():
        for name, i in places[1:] if keep_first else places if len(places) > 1 else []:
            gone[name].update(range(i, i + 200))
    want = {name: bytes(b for i, b in enumerate(data) if i not in gone[name]) for name, data in texts.items()}
    assert {r.doc_id: bytes(r.kept) for r in repeats.remove_repeats(docs, keep_first=keep_first).collect()} == want
    assert repeats.remove_repeats(empty).count() == 0


@pytest.mark.parametrize("crowded", [1, 1000])
def test_repeats_of_exact_length(spark, crowded, monkeypatch):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    shared = words(40, 40).replace("é", "e")[:100]
    texts = [(0, f"1{shared[:99]}2"), (1, f"3{shared[:99]}4"), (2, f"5{shared}6"), (3, f"7{shared}8"), (4, "9" + shared[:97])]
    docs = spark.createDataFrame([(i, t + words(50 + i, 30)) for i, t in texts], "doc_id bigint, text string")
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in repeats.remove_repeats(docs, length=100, keep_first=False).collect()}
    assert got == {0: [], 1: [], 2: [(1, 101)], 3: [(1, 101)], 4: []}


@pytest.mark.parametrize("crowded", [1, 1000])
def test_repeats_with_null_and_equal_ids(spark, crowded, monkeypatch):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    shared = words(20, 50)
    texts = [(i, f"{words(21 + n, 20)} {shared} {words(31 + n, 20)}") for n, i in enumerate([7, 7, None, None, 3])]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    size = len(shared.encode())
    cut = lambda keep: {r.text: sum(s.end - s.start for s in r.spans) for r in repeats.remove_repeats(docs, keep_first=keep).collect()}
    assert all(size <= n < size + 9 for n in cut(False).values())
    got = cut(True)
    whole = [i for i, text in texts if not got[text]]
    assert len(got) == 5 and whole == [None] and all(size <= n < size + 9 for n in got.values() if n)


def test_quality(docs, empty):
    got = {r.doc_id: r.rules for r in judge_documents(measure_documents(docs)).collect()}
    assert [i for i, r in got.items() if r.base_failed] == [i for i in got if i in (3, 4, 5, 6, 7, 10)]
    assert {i for i, r in got.items() if r.kept} == {0, 1, 2, 8, 9, 12}
    assert (got[10].n_repeat_words, got[11].n_dup_lines, got[13].n_symbols) == (200, 8, 4)
    assert judge_documents(measure_documents(empty)).count() == 0


def test_token_files(spark, docs, empty, scratch_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_store.write_tokens(docs, os.path.join(scratch_dir, "a"), path, 2)
    got = token_store.read_tokens(spark, os.path.join(scratch_dir, "a")).orderBy("doc_id").collect()
    at = 0
    for r in got:
        assert r.start == at and len(r.ids) == 4 * r.n_tokens and r.ids[-4:] == b"\2\0\0\0"
        at += r.n_tokens
    assert len(got) == 14
    token_store.write_tokens(empty, os.path.join(scratch_dir, "b"), path, 2)
    assert token_store.read_tokens(spark, os.path.join(scratch_dir, "b")).count() == 0


def test_packing(docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    got = packing.pack_documents(docs, path, 0).groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("whole")).collect()
    assert len(got) == 14 and all(r.n == r.whole for r in got)
    assert packing.pack_documents(empty, path, 0).count() == 0


def test_mixing_reaches_target_shares(spark, empty):
    many = spark.range(20000).select(F.col("id").alias("doc_id"), F.lit("word " * 5).alias("text"),
                                     F.when(F.col("id") % 10 == 0, "small").when(F.col("id") % 10 == 1, None).otherwise("large").alias("source"))
    mixed = mixing.mix_sources(many, {"small": 2.0, "large": 1.0, None: 1.0})
    share = {r.source: r["count"] / 20000 for r in mixed.groupBy("source").count().collect()}
    assert share == pytest.approx({"small": 0.5, "large": 0.25, None: 0.25}, abs=0.02)
    assert mixed.columns == many.columns
    assert mixing.mix_sources(empty).count() == 0


def test_resharding(spark, empty):
    many = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") % 700).cast("int")).alias("text"))
    got = resharding.reshard(many, F.col("doc_id") % 4, 4, [1.0] * 5).collect()
    sizes, slots = [0] * 5, [[] for _ in range(5)]
    for r in got:
        sizes[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert len(got) == 3000 and max(sizes) - min(sizes) < 700
    assert all(sorted(s) == list(range(len(s))) for s in slots)
    assert sum(r["size"] for r in got if r.shard != r.old_shard) < 0.22 * sum(sizes)
    assert resharding.reshard(empty, F.lit(0), 1, [1.0, 1.0]).count() == 0


def test_rewritten_shards_hold_every_row(spark, scratch_dir):
    # Shards 0 and 2 stay as they are; some ids are null or occur twice.
    many = spark.range(900).select(F.when(F.col("id") % 10 > 0, F.floor(F.col("id") / 2)).alias("doc_id"),
                                   F.concat(F.lit("text "), F.col("id") + 1000).alias("text"), (F.col("id") % 3).alias("part"))
    old = resharding.write_shards(many, F.col("part"), os.path.join(scratch_dir, "old"))
    places = resharding.reshard(old, F.col("shard"), 3, [1.0, 0.5, 1.0, 0.5], old_slot=F.col("slot"))
    got = resharding.rewrite_shards(old, places, os.path.join(scratch_dir, "new"))
    key = lambda r: (r.text, r.doc_id, r.part)
    assert sorted(map(key, got.collect())) == sorted(map(key, many.collect()))
    slots = {r.shard: sorted(r.slots) for r in got.groupBy("shard").agg(F.collect_list("slot").alias("slots")).collect()}
    assert len(slots) == 4 and all(s == list(range(len(s))) for s in slots.values())
    assert {f for f in os.listdir(os.path.join(scratch_dir, "new")) if "=" in f} == {"shard=1", "shard=3"}
    none = resharding.write_shards(many.limit(0), F.col("part"), os.path.join(scratch_dir, "none"))
    places = resharding.reshard(none, F.col("shard"), 3, [1.0], old_slot=F.col("slot"))
    assert resharding.rewrite_shards(none, places, os.path.join(scratch_dir, "none-new")).count() == 0


def test_archives(spark, scratch_dir):
    pages = spark.createDataFrame([(3, "http://a/\r\nb", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "u", None), (5, "u", ""), (4, "u", "x\r\n\r\ny")],
                                  "page_id bigint, url string, html string")
    warc.write_archives(pages, os.path.join(scratch_dir, "w"))
    got = {r.record_id: (r.record_type, r.refers_to, r.payload_bytes, r.problem) for r in warc.read_archives(spark, os.path.join(scratch_dir, "w")).collect()}
    assert got == {"<urn:page:1>": ("response", None, 9, None), "<urn:page:3>": ("revisit", "<urn:page:1>", 9, None),
                   "<urn:page:2>": ("response", None, 0, None), "<urn:page:5>": ("revisit", "<urn:page:2>", 0, None),
                   "<urn:page:4>": ("response", None, 6, None)}


def test_archived_pages_without_id(spark, scratch_dir):
    pages = spark.createDataFrame([(None, "u", "a"), (1, "u", "b"), (2, "u", "b")], "page_id bigint, url string, html string")
    pages.write.parquet(os.path.join(scratch_dir, "pages.parquet"))
    got = {(r.page_id, r.payload_bytes, r.refers_to) for r in jobs.archived_pages_job(spark, scratch_dir).collect()}
    assert got == {(None, 1, None), (1, 1, None), (2, 1, 1)}


def test_vectors_that_cannot_take_part(spark):
    vectors = spark.createDataFrame([(0, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, None), (4, [1.0, None]), (5, [float("nan"), 1.0]),
                                     (6, [float("inf"), 1.0]), (7, [-1.0, 0.0]), (50, [1.0])], "vec_id bigint, embedding array<double>")
    got = vector_search.top_k(vectors, F.col("vec_id") % 50 == 0, k=2).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 5.0), (0, 2, 2, 5.0)]
