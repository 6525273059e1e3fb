"""Every stage of the corpus pipeline on rows with nulls, empty texts and repeated ids.

The texts are made up for these tests.
"""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest

import corpus_pipeline as pipeline
from biblink.llm import jobs

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, copy string, shard int, slot int"


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijkl", k=rng.randint(3, 9))) for _ in range(n))


LONG, OTHER, SHARED = words(1, 200), words(2, 200), words(3, 60)
TEXTS = [(1, LONG), (2, LONG.replace(" ", "  ", 3)), (3, OTHER), (3, words(4, 200)), (3, words(4, 200)), (None, words(5, 200)), (None, words(6, 200)),
         (4, None), (5, ""), (6, "too short"), (7, f"{words(7, 80)} {SHARED}"), (8, f"{SHARED} {words(8, 80)}")]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", None if i == 7 else "web", len(t or ""), "c", 1, 2) for i, t in TEXTS]
    return spark.createDataFrame(rows, SCHEMA).coalesce(1)


def texts(df) -> Counter:
    return Counter((r.doc_id, r.text) for r in df.collect())


def test_quality_keeps_clean_documents(spark, docs):
    kept = pipeline.keep_good_documents(spark, docs, "")
    assert kept.columns == docs.columns
    assert texts(kept) == Counter(t for t in TEXTS if len((t[1] or "").split()) >= 20)


def test_one_of_similar_stays_and_different_texts_with_one_id_both_do(spark, docs):
    kept = pipeline.keep_one_of_similar(spark, docs, "")
    assert kept.columns == docs.columns
    assert texts(kept) == Counter(TEXTS) - Counter([TEXTS[1], TEXTS[3]])
    unique = docs.where("doc_id in (1, 2, 4, 7)")
    assert {r.doc_id for r in pipeline.keep_one_of_similar(spark, unique, "").collect()} == {1, 4, 7}


def test_repeated_passages_go_but_the_first(spark, docs):
    kept = texts(pipeline.cut_repeated_passages(spark, docs.where("doc_id >= 4 or doc_id is null"), ""))
    assert (7, TEXTS[10][1]) in kept and not any(SHARED in (t or "") for i, t in kept if i == 8)
    assert {i for i, _ in kept} == {None, 4, 5, 6, 7, 8} and sum(i is None for i, _ in kept.elements()) == 2


def test_mixing_repeats_whole_documents(spark, docs):
    mixed = pipeline.mix_to_weights(spark, docs, "")
    assert mixed.columns == docs.columns and set(texts(mixed)) <= set(TEXTS)


def test_packing_places_every_document(spark, docs):
    pieces = pipeline.pack_sequences(spark, docs, "").collect()
    assert sum(r.start == 0 for r in pieces) == len(TEXTS)


def test_all_stages_in_a_row(spark, docs, scratch_dir):
    docs.write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    assert {r.doc_id for r in pipeline.run(spark, scratch_dir).collect()} <= {None, 1, 3, 7, 8}
    docs.limit(0).write.parquet(os.path.join(scratch_dir, "none", "documents.parquet"))
    assert pipeline.run(spark, os.path.join(scratch_dir, "none")).count() == 0


def test_jobs_take_documents_with_columns_of_their_own_names(spark, docs, scratch_dir):
    docs.write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    assert jobs.mixed_sources_job(spark, scratch_dir).columns == [*docs.columns, "copy_"]
    places = jobs.balanced_shards_job(spark, scratch_dir).collect()
    assert Counter(r.doc_id for r in places) == Counter(i for i, _ in TEXTS)
