"""The corpus operations applied to whole stored tables, with production parameters.

Each job takes a session and the folder that holds the tables.  Tokenizer files
are looked up in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from biblink.llm import (
    byte_pairs,
    conversation_repair,
    mixing,
    near_duplicates,
    packing,
    prefix_trie,
    quality,
    repeats,
    resharding,
    sequences,
    token_counts,
    token_store,
    vector_search,
    warc,
)
from biblink.llm.common import fresh_name
from biblink.session import new_state_dir
from biblink.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token files of all documents, read back: position, length and checksum of each document's ids."""
    path = new_state_dir(spark, "token-files")
    token_store.write_tokens(read_table(spark, tables_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return token_store.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, one row per piece with its ids' checksum."""
    pieces = packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def mixed_sources_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents repeated towards shares that grow with the square root of each source's size.

    The last column numbers a document's copies; it is ``copy``, or ``copy_`` if the documents have such a column.
    """
    docs = read_table(spark, tables_dir, "documents")
    return mixing.mix_sources(docs, temperature=0.5, copy_column=fresh_name(docs.columns, "copy"))


def piece_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and greedy word pieces of every document."""
    vocabulary = token_counts.byte_level_vocabulary(tokenizer_file("byte_bpe_50k.json"))
    return token_counts.count_pieces(read_table(spark, tables_dir, "documents"), vocabulary)


def judged_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's rule measures and whether the rules, weighed by source, keep it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    rules = quality.judge_documents(quality.measure_documents(docs).drop("text"))
    return rules.select("doc_id", *[F.col(f"rules.{name}") for name in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")])


def balanced_shards_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that lie hashed over 32 shards, moved to 40 shards of equal size and read back from the shard files.

    Columns ``shard`` and ``slot`` say where a row lies; the documents' own columns of these names are left out.
    """
    hashed = F.pmod(F.xxhash64("doc_id"), F.lit(32)).cast("int")
    shards = resharding.write_shards(read_table(spark, tables_dir, "documents").drop("shard", "slot"), hashed, new_state_dir(spark, "shards"))
    places = resharding.reshard(shards, old_shard=F.col("shard"), old_shards=32, shares=[1.0] * 40, old_slot=F.col("slot"))
    moved = resharding.rewrite_shards(shards, places, new_state_dir(spark, "moved-shards"))
    text = F.coalesce("text", F.lit(""))
    return moved.select("doc_id", (F.octet_length(text).cast("bigint") + 16).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
                        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), hashed.alias("old_shard"))


def archived_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to web archives and read back: size, digest and kind of each record."""
    path = new_state_dir(spark, "page-archives")
    warc.write_archives(read_table(spark, tables_dir, "pages"), path)
    records = warc.read_archives(spark, path).where("problem is null")

    def page(urn: str) -> Column:
        return F.regexp_extract(urn, r"^<urn:page:(-?\d+)>$", 1).try_cast("bigint")

    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          F.when(F.col("refers_to").isNotNull(), page("refers_to")).alias("refers_to"))


def nearest_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 vectors with the highest inner product for every 50th one, on components in units of 1/256."""
    vectors = read_table(spark, tables_dir, "embeddings").select(
        "vec_id", F.transform(F.col("embedding").cast("array<double>"), lambda x: F.when(
            F.isnan(x) | (F.abs(x) == float("inf")), x).otherwise(F.floor(256 * x).cast("double"))).alias("embedding"))
    found = vector_search.top_k(vectors, F.col("vec_id") % 50 == 0, k=5)
    return found.withColumn("score", F.col("score").cast("bigint"))


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near-duplicates: 5-word shingles, similarity of 0.8 or more."""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"))


def repeats_removed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without the 200-byte strings that occur more than once."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    cut = repeats.remove_repeats(docs, length=200, keep_first=False)
    return cut.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("bigint").alias("n_bytes"),
                      F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"]).alias("n_removed"),
                      F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def byte_pair_round_trip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document, and the bytes that the ids decode to, as digests."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    ids = read_table(spark, tables_dir, "documents").select("doc_id", byte_pairs.encoded("text", ranks).alias("ids"))
    return ids.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
                      F.sha2(byte_pairs.decoded("ids", ranks), 256).alias("decoded_sha256"))


#: SHA-256 of no bytes.
EMPTY_SHA256 = hashlib.sha256().hexdigest()


def repaired_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, repair cost and audit of every conversation in ``conversations``, with a digest of its repaired turns.

    The digest is that of ``role:text`` lines.  A conversation without turns is sound and empty.
    """
    report, repaired = conversation_repair.repair(turns)
    digests = sequences.joined_digest(repaired.withColumn("line", F.concat("role", F.lit(":"), "text")), "conv_id", ["position", "step"], "line", "\n")
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return (conversations.select("conv_id").distinct().join(report, "conv_id", "left").join(digests, "conv_id", "left")
            .select("conv_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts], F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("sha256", F.lit(EMPTY_SHA256)).alias("repaired_sha256")))


def conversation_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The trie of all conversations, with a digest of the ids that end at each node."""
    nodes, endings = prefix_trie.prefix_trie(turns, conversations)
    ids = sequences.joined_digest(endings.withColumn("id", F.col("conv_id").cast("string")), "ending", ["conv_id"], "id", ",")
    return nodes.join(ids, "ending", "left").select(
        *nodes.drop("ending").columns, F.coalesce("sha256", F.lit(EMPTY_SHA256)).alias("ends_sha256"))
