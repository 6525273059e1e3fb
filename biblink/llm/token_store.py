"""Token ids of a corpus in compact files, in document order, and their reader."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from biblink.llm import simple8b
from biblink.llm.tokens import TextEncoder

#: Ids that a stored segment gathers from consecutive documents before it closes.
SEGMENT_IDS = 1 << 18

#: One row of a token file: consecutive documents and their ids, packed.
SEGMENT = ("part int, part_start bigint, n_ids bigint, doc_ids array<bigint>, doc_tokens array<bigint>, "
           "words binary, block_offsets binary, wide_ids binary")


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int,
                 id_column: str = "doc_id", text_column: str = "text") -> None:
    """Write the ids of every text, each followed by ``end_id``, in ascending document order.

    Documents are sorted by id across the files, so file order is document
    order.  A row of a file holds the ids of consecutive documents as 64-bit
    Simple-8b words, with the word offset of every block of ids.  Spark's own
    Parquet writer stores the rows, so a repeated task leaves no half-written
    file and any store that Spark reaches will do.  A null or empty text has
    the end id alone; a null document id sorts first; repeated rows are all kept.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = TextEncoder(tokenizer_file), end_id.to_bytes(4, "little")
        part, written = TaskContext.get().partitionId(), 0
        names, ids, n = [], [], 0

        def close() -> pa.RecordBatch:
            nonlocal written, names, ids, n
            words, offsets, wide = simple8b.encode(np.frombuffer(b"".join(ids), "<u4"))
            row = {"part": part, "part_start": written, "n_ids": n, "doc_ids": names,
                   "doc_tokens": [len(x) // 4 for x in ids], "words": words.astype("<u8").tobytes(),
                   "block_offsets": offsets.astype("<i8").tobytes(), "wide_ids": wide.astype("<u8").tobytes()}
            written += n
            names, ids, n = [], [], 0
            return pa.RecordBatch.from_pylist([row], schema=schema)

        schema = pa.schema([("part", pa.int32()), ("part_start", pa.int64()), ("n_ids", pa.int64()),
                            ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())),
                            ("words", pa.binary()), ("block_offsets", pa.binary()), ("wide_ids", pa.binary())])
        for batch in batches:
            for name, text in zip(batch.column(0), batch.column(1), strict=True):
                names.append(name.as_py())
                ids.append(encoder.encode(text.as_py()) + end)
                n += len(ids[-1]) // 4
                if n >= SEGMENT_IDS:
                    yield close()
        if ids:
            yield close()

    ordered = (docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    ordered.mapInArrow(segments, SEGMENT).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of :func:`write_tokens`: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before this one; ``ids`` are
    little-endian unsigned 32-bit integers, the end id included.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = simple8b.decode(np.frombuffer(row["words"], "<u8"), np.frombuffer(row["block_offsets"], "<i8"),
                                      np.frombuffer(row["wide_ids"], "<u8"), row["n_ids"]).astype("<u4").tobytes()
                tokens = np.array(row["doc_tokens"], dtype=np.int64)
                before = np.cumsum(tokens) - tokens
                data = [ids[4 * a:4 * (a + b)] for a, b in zip(before.tolist(), tokens.tolist(), strict=True)]
                yield pa.record_batch(
                    [pa.array(np.full(len(tokens), row["part"], dtype=np.int32)), pa.array(row["doc_ids"], pa.int64()),
                     pa.array(before + row["part_start"]), pa.array(tokens), pa.array(data, pa.binary())],
                    names=["part", "doc_id", "start", "n_tokens", "ids"])

    files = spark.read.schema(SEGMENT).parquet(path)
    # One total for each written partition, so this running sum stays small however large the corpus is.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    base = (files.groupBy("part").agg(F.sum("n_ids").alias("ids"))
            .select("part", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("base")))
    return (files.mapInArrow(documents, "part int, doc_id bigint, start bigint, n_tokens bigint, ids binary")
            .join(F.broadcast(base), "part")
            .select("doc_id", (F.col("base") + F.col("start")).alias("start"), "n_tokens", "ids"))
