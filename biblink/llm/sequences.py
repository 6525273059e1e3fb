"""Rows in order within their group: positions, running totals and digests, for groups of any size."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from biblink.llm.common import stored


def numbered(df: DataFrame, group: str, order: Sequence[Column], spread: Sequence[Column], **totals: str) -> DataFrame:
    """``df`` with each row's 1-based ``position`` in its group, and running totals; stored in sorted order.

    ``order`` sorts the rows of a group.  ``totals`` maps new columns to the
    bigint columns that they sum up, from the group's first row to this one.
    Neither may hold nulls; the group may, and all its nulls are one group.

    The rows are range-partitioned by the group and by ``spread`` (short keys
    that never fall along ``order``), so a large group lies in many partitions.
    A partition numbers its own rows; what its first group has in earlier
    partitions is added after that.
    """
    sums = {"position": None, **totals}
    schema = ",".join([f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema] + [f"{n} bigint" for n in sums] + ["part int", "first boolean"])

    def running(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, groups, last, carried = TaskContext.get().partitionId(), 0, None, dict.fromkeys(sums, 0)
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            values = batch.column(group)
            codes = pc.dictionary_encode(values, null_encoding="encode").indices.to_numpy(zero_copy_only=False)
            new = np.diff(codes, prepend=codes[0]) != 0
            new[0] = last is not None and values[0].as_py() != last[0]
            start = np.maximum.accumulate(np.where(new, np.arange(n), -1))
            columns = []
            for name, source in sums.items():
                amount = np.ones(n, np.int64) if source is None else batch.column(source).to_numpy()
                reached = np.cumsum(amount)
                total = reached - np.where(start >= 0, (reached - amount)[start], -carried[name])
                carried[name] = int(total[-1])
                columns.append(pa.array(total))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *columns, pa.array(np.full(n, part, np.int32)), pa.array(groups + np.cumsum(new) == 0)],
                names=[*batch.schema.names, *sums, "part", "first"])
            groups, last = groups + int(new.sum()), (values[-1].as_py(),)

    rows = stored(df.repartitionByRange(group, *spread).sortWithinPartitions(group, *order).mapInArrow(running, schema), "numbered")
    earlier = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # At most one row for each partition: that of a first group which began in an earlier one.
    begun = (rows.groupBy("part", group).agg(*[F.max_by(n, "position").alias(n) for n in sums])
             .select("part", *[F.sum(n).over(earlier).alias(f"{n}_before") for n in sums]).where("position_before is not null"))
    added = [(F.col(n) + F.when(F.col("first"), F.coalesce(f"{n}_before", F.lit(0))).otherwise(0)).alias(n) for n in sums]
    return rows.join(F.broadcast(begun), "part", "left").select(*[F.col(f"`{c}`") for c in df.columns], *added)


def joined_digest(df: DataFrame, group: str, order: Sequence[str], value: str, separator: str) -> DataFrame:
    """``group`` and ``sha256``: the digest of each group's ``value`` texts in order, with ``separator`` between them.

    SHA-256 reads its input from front to end, so a group's texts stream
    through one task; only one batch of them is in memory at a time.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, digest = None, None

        def row() -> pa.RecordBatch:
            return pa.record_batch([pa.array([name], batch.schema.field(0).type), pa.array([digest.hexdigest()])], names=[group, "sha256"])

        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if digest is None or key != name:
                    if digest is not None:
                        yield row()
                    name, digest = key, hashlib.sha256(text.encode())
                else:
                    digest.update((separator + text).encode())
        if digest is not None:
            yield row()

    ordered = df.repartition(group).sortWithinPartitions(group, *order).select(group, value)
    return ordered.mapInArrow(digests, f"{group} {df.schema[group].dataType.simpleString()}, sha256 string")
