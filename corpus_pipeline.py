"""From raw documents to packed training sequences, one written stage after the other.

``STAGES`` names the stages in order.  Each takes the session, the documents
its predecessor kept and the folder of the tables, and returns a DataFrame; all
but the last return documents again, with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biblink.llm import jobs
from biblink.llm.common import fresh_name, stored
from biblink.llm.mixing import mix_sources
from biblink.llm.near_duplicates import near_duplicates
from biblink.llm.packing import pack_documents
from biblink.llm.quality import judge_documents, measure_documents
from biblink.llm.repeats import remove_repeats
from biblink.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    rules = fresh_name(docs.columns, "rules")
    return judge_documents(measure_documents(docs, rules), rules).where(F.col(rules)["kept"]).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near-duplicates.

    Where ids are missing or repeated, rows are told apart by a stored number
    instead, so each is a document of its own and the one with the smallest number stays.
    """
    name = "doc_id"
    ids = docs.groupBy("doc_id").agg(F.count("*").alias("n"))
    if not ids.where("n > 1 or doc_id is null").isEmpty():
        name = fresh_name(docs.columns, "row")
        docs = stored(docs.withColumn(name, F.monotonically_increasing_id()), "numbered-rows")
    extra = near_duplicates(docs, id_column=name).where("component_id < doc_id").select(F.col("doc_id").alias("extra_id"))
    kept = docs.join(extra, docs[name] == extra["extra_id"], "left_anti")
    return kept if name == "doc_id" else kept.drop(name)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut out every 200-byte string that has occurred before; drop documents of which nothing is left.

    A character that a cut leaves half of goes too.
    """
    spans, kept = fresh_name(docs.columns, "spans"), fresh_name(docs.columns, "kept")
    cut = remove_repeats(docs, length=200, spans=spans, kept=kept)
    whole = F.regexp_replace(F.make_valid_utf8(F.col(kept).cast("string")), "\N{REPLACEMENT CHARACTER}", "")
    changed = F.size(spans) > 0
    return (cut.withColumn("text", F.when(changed, whole).otherwise(F.col("text")))
            .withColumn("n_chars", F.when(changed, F.length("text").cast("bigint")).otherwise(F.col("n_chars")))
            .where(~changed | (F.trim("text") != "")).select(docs.columns))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents so that a source's share grows with the square root of its size."""
    return mix_sources(docs, temperature=0.5)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of 1024."""
    return pack_documents(docs, jobs.tokenizer_file("byte_bpe_50k.json"), end_id=0)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written and read again by the next."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
