"""Passages that occur more than once in a corpus, found by suffix order and cut out.

A byte belongs to a repeat when it lies in a string of ``length`` bytes that
starts elsewhere too.  Such strings are matched by their anchors: of all k-byte
grams in a string, the one with the smallest hash.  Equal strings have equal
anchors at equal places, so only places that share an anchor are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from biblink.llm.common import Steps, fresh_name, stored

#: Longer texts are searched in pieces of so many bytes.
PIECE = 1 << 22
#: An anchor with more different surroundings than this is compared string by string.
CROWDED = 1000
#: Bytes of passages that are put into suffix order at a time.
BUFFER = 1 << 20

_BASE = 0x5851F42D4C957F2D
_BYTES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)


class RangeHash:
    """64-bit hashes of any byte ranges of a text, from one pass over it."""

    _powers = np.ones(1, dtype=np.uint64)
    _inverse = np.ones(1, dtype=np.uint64)

    def __init__(self, data: bytes) -> None:
        n = len(data) + 1
        if n > len(RangeHash._powers):
            size = 1 << n.bit_length()
            for name, base in (("_powers", _BASE), ("_inverse", pow(_BASE, -1, 1 << 64))):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(RangeHash, name, np.multiply.accumulate(steps))
        self.sums = np.zeros(n, dtype=np.uint64)
        np.cumsum(_BYTES[np.frombuffer(data, np.uint8)] * RangeHash._powers[:n - 1], out=self.sums[1:])

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        value = (self.sums[end] - self.sums[start]) * RangeHash._inverse[:len(self.sums)][start]
        value ^= value >> np.uint64(32)
        value *= np.uint64(0x9E3779B97F4A7C15)
        return value ^ value >> np.uint64(29)


def anchors(data: bytes, length: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchors of all ``length``-byte strings of a text: place, hash, and hash of the surroundings.

    The surroundings are the bytes that strings with this anchor can cover.
    """
    found = []
    for at in range(0, max(len(data) - length + 1, 0), PIECE):
        piece = data[at:at + PIECE + length - 1]
        hashes = RangeHash(piece)
        grams = hashes.of(slice(0, len(piece) - gram + 1), slice(gram, None))
        # Smallest hash first; of equal ones the last.  The low bits hold the place.
        lowest = grams & np.uint64((1 << 64) - (1 << 24)) | np.uint64((1 << 24) - 1) - np.arange(len(grams), dtype=np.uint64)
        window, span = length - gram + 1, 1
        while 2 * span <= window:
            lowest = np.minimum(lowest[:-span], lowest[span:])
            span *= 2
        if span < window:
            lowest = np.minimum(lowest[:span - window], lowest[window - span:])
        lowest = lowest[np.concatenate([[True], lowest[1:] != lowest[:-1]])]
        place = (1 << 24) - 1 - (lowest & np.uint64((1 << 24) - 1)).astype(np.int64)
        found.append((place + at, grams[place]))
    if not found:
        return (np.zeros(0, dtype=np.int64), *[np.zeros(0, dtype=np.uint64)] * 2)
    place, value = (np.concatenate(x) for x in zip(*found, strict=True))
    place, first = np.unique(place, return_index=True)
    value = value[first]
    around = np.zeros(len(place), dtype=np.uint64)
    for at in range(0, len(data), PIECE):
        mine = slice(*np.searchsorted(place, [at, at + PIECE]))
        low = max(at - length, 0)
        hashes = RangeHash(data[low:at + PIECE + length])
        start = np.maximum(place[mine] - (length - gram), 0) - low
        end = np.minimum(place[mine] + length, len(data)) - low
        around[mine] = hashes.of(start, end) + (place[mine] - low - start).astype(np.uint64) * np.uint64(_BASE) + (end - start).astype(np.uint64)
    return place, value, around


def longest_factors(data: np.ndarray, starts: np.ndarray, group: np.ndarray, position: np.ndarray,
                    length: int, whole_only: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """For each suffix of ``data`` at ``starts``: its longest match with an earlier and with a later one.

    Suffixes match only within their ``group``; ``position`` says which is
    earlier.  In suffix order, the longest match with an earlier suffix is with
    the nearest smaller position before or after it.  Lengths are exact in
    steps of 8 bytes, and for the whole ``length``, at which they end.  With
    ``whole_only``, shorter matches count as none, which saves measuring them.
    """
    steps, rest = divmod(length, 8)
    padded = np.concatenate([data, np.zeros(8 * steps + 8, dtype=np.uint8)])
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)[:len(data) + 8 * steps]
    words = np.ascontiguousarray(words).view(">u8").ravel()
    ranks = {1: np.unique(words, return_inverse=True)[1]}  # by length in words

    def doubled(low: np.ndarray, high: np.ndarray, by: int) -> np.ndarray:
        high = np.concatenate([high[8 * by:], np.zeros(8 * by, dtype=np.int64)])
        return np.unique(low.astype(np.uint64) << np.uint64(32) | high.astype(np.uint64), return_inverse=True)[1]

    size = 1
    while 2 * size <= steps:
        ranks[2 * size] = doubled(ranks[size], ranks[size], size)
        size *= 2
    if not steps:
        whole = np.zeros(len(words), dtype=np.int64)
    else:
        whole = ranks[size] if size == steps else doubled(ranks[size], ranks[size], steps - size)
    if rest:
        # The last bytes, fewer than a word, decide between strings whose words are all equal.
        whole = doubled(whole, np.unique(words >> np.uint64(64 - 8 * rest), return_inverse=True)[1], steps)
    order = np.lexsort((position, whole[starts], group))
    at, owner, place = starts[order], group[order], position[order]
    # Common length of neighbours, from the longest ranks down.
    common = np.zeros(len(order), dtype=np.int64)  # with the suffix before
    if whole_only:
        common[1:] = (steps + bool(rest)) * (whole[at[1:]] == whole[at[:-1]])
    for size in sorted(ranks, reverse=True) if not whole_only else ():
        for _ in range(2 if size == max(ranks) else 1):
            here, there = at[1:] + 8 * common[1:], at[:-1] + 8 * common[1:]
            common[1:] += size * ((common[1:] + size <= steps) & (ranks[size][here] == ranks[size][there]))
    if rest and not whole_only:
        common[1:] += whole[at[1:]] == whole[at[:-1]]
    common[1:] *= owner[1:] == owner[:-1]

    def nearest(place: np.ndarray, common: np.ndarray) -> np.ndarray:
        """Common length with the nearest suffix before, in suffix order, that has a smaller position."""
        link, shared = np.arange(len(place)) - 1, common.copy()
        todo = np.flatnonzero(shared > 0)
        while len(todo := todo[(shared[todo] > 0) & (place[link[todo]] > place[todo])]):
            # All suffixes between a suffix and its link have larger positions, so links can be followed.
            past = link[todo]
            shared[todo] = np.minimum(shared[todo], shared[past])
            link[todo] = link[past]
        return shared

    after = np.append(common[1:], 0)[::-1]
    results = []
    for sign in (1, -1):
        best = np.maximum(nearest(sign * place, common), nearest(sign * place[::-1], after)[::-1])
        result = np.empty_like(best)
        result[order] = np.minimum(8 * best, length)
        results.append(result)
    return results[0], results[1]


def _repeated_ranges(rows: pa.Table, length: int, gram: int, keep_first: bool) -> pa.Table:
    """The bytes of these passages in strings with a match among passages of their anchor (an earlier one with ``keep_first``)."""
    left = rows["anchor_at"].to_numpy()
    passages = [p.as_py() for p in rows["passage"]]
    sizes = np.array([len(p) for p in passages], dtype=np.int64)
    begin = np.cumsum(sizes) - sizes
    n_starts = np.maximum(np.minimum(left + 1, sizes - length + 1), 0)
    row = np.repeat(np.arange(len(sizes)), n_starts)
    offset = np.arange(len(row)) - np.repeat(np.cumsum(n_starts) - n_starts, n_starts)
    # Equal strings have the anchor at the same place, so suffixes are grouped by anchor and distance from it.
    anchor = np.unique(rows["anchor"].to_numpy(), return_inverse=True)[1]
    group = anchor[row] * length + left[row] - offset
    rank = np.empty(len(sizes), dtype=np.int64)
    rank[np.lexsort((rows["place"].to_numpy(), rows["id"].to_numpy(), rows["turn"].to_numpy()))] = np.arange(len(sizes))
    earlier, later = longest_factors(np.frombuffer(b"".join(passages), np.uint8), begin[row] + offset, group, rank[row], length, whole_only=True)
    hit = np.flatnonzero((earlier if keep_first else np.maximum(earlier, later)) >= length)
    row, start = row[hit], rows["place"].to_numpy()[row[hit]] - left[row[hit]] + offset[hit]
    # Strings of a passage that overlap or touch are one range.
    first = np.flatnonzero(np.diff(row, prepend=-1).astype(bool) | (np.diff(start, prepend=0) > length))
    last = np.append(first[1:], len(hit)) - 1 if len(first) else first
    return pa.table({"id": rows["id"].to_numpy()[row[first]], "start": start[first], "end": start[last] + length})


def find_repeats(texts: DataFrame, steps: Steps, length: int = 200, keep_first: bool = True) -> DataFrame:
    """``id``, ``start``, ``end``: byte ranges of ``texts`` (``id``, ``text``, ``turn``) that are repeats.

    With ``keep_first``, a string's first occurrence (by turn, id and place) is
    not reported.  Ranges may overlap.  Ids are unique; ids and turns are filled.
    The result reads tables in ``steps``, which may go once it is stored.
    """
    gram = length // 3

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = [anchors((t.as_py() or "").encode(), length, gram) for t in part.column(1)]
                place, value, around = (np.concatenate(x) for x in zip(*found, strict=True))
                ids, turns = (np.repeat(part.column(i).to_numpy(), [len(x[0]) for x in found]) for i in (0, 2))
                yield pa.record_batch([pa.array(x) for x in (value.view(np.int64), around.view(np.int64), turns, ids, place)],
                                      names=["anchor", "around", "turn", "id", "place"])

    marked = steps.store(texts.select("id", "text", "turn").mapInArrow(
        mark, "anchor bigint, around bigint, turn bigint, id bigint, place bigint"), "anchors")
    again = marked.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    marked = steps.store(marked.join(steps.store(again, "anchors-found-again"), "anchor"), "repeated-anchors")
    steps.remove("anchors", "anchors-found-again")
    # Where even the surroundings are equal, so is every string with this anchor.
    kinds = (marked.groupBy("anchor", "around").agg(F.min(F.struct("turn", "id", "place")).alias("first"), F.count("*").alias("n")))
    kinds = steps.store(kinds, "anchor-surroundings")
    same = marked.join(kinds.where("n > 1").select("anchor", "around", "first"), ["anchor", "around"])
    if keep_first:
        same = same.where(F.struct("turn", "id", "place") != F.col("first"))
    ranges = same.select("id", (F.col("place") - (length - gram)).alias("start"), (F.col("place") + length).alias("end"))

    # Of surroundings that differ, one passage each is compared with the others of its anchor.
    several = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    open_kinds = kinds.join(several, "anchor").select("anchor", "first.id", "first.place", (F.col("kinds") > CROWDED).alias("crowded"))
    places = open_kinds.groupBy("id").agg(F.collect_list(F.struct("anchor", "place", "crowded")).alias("places"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for turn, name, text, its in zip(*batch.columns, strict=True):
                data, rows = text.as_py().encode(), []
                for spot in its.as_py():
                    at = spot["place"]
                    low, high = max(at - (length - gram), 0), min(at + length, len(data))
                    if spot["crowded"]:
                        hashes = RangeHash(data[low:high]).of(slice(0, high - low - length + 1), slice(length, None)).view(np.int64)
                        rows += [(h, turn.as_py(), name.as_py(), low + i, 0, None) for i, h in enumerate(hashes[:at - low + 1].tolist())]
                    else:
                        rows.append((spot["anchor"], turn.as_py(), name.as_py(), at, at - low, data[low:high]))
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds_of, strict=True)], names=names)

    names, kinds_of = ["anchor", "turn", "id", "place", "anchor_at", "passage"], [*[pa.int64()] * 5, pa.binary()]
    passages = steps.store(texts.join(places.hint("merge"), "id").select("turn", "id", "text", "places").mapInArrow(
        cut, "anchor bigint, turn bigint, id bigint, place bigint, anchor_at bigint, passage binary"), "passages")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, last = [], 0, None
        for batch in batches:
            anchor = batch.column(0).to_numpy()
            bounds = [0, *(np.flatnonzero(anchor[1:] != anchor[:-1]) + 1).tolist(), batch.num_rows]
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                if a == b:
                    continue
                if size > BUFFER and anchor[a] != last:
                    yield from _repeated_ranges(pa.Table.from_batches(held), length, gram, keep_first).to_batches()
                    held, size = [], 0
                held.append(batch.slice(a, b - a))
                size, last = size + (b - a) * 2 * length, anchor[a]
        if held:
            yield from _repeated_ranges(pa.Table.from_batches(held), length, gram, keep_first).to_batches()

    compared = (passages.where("passage is not null").repartition("anchor").sortWithinPartitions("anchor")
                .mapInArrow(compare, "id bigint, start bigint, end bigint"))
    # Crowded anchors: one row for each string, matched by its own hash with a partial count in every task.
    strings = passages.where("passage is null").select("anchor", "turn", "id", F.col("place").alias("start")).distinct()
    found = strings.groupBy("anchor").agg(F.min(F.struct("turn", "id", "start")).alias("first"), F.count("*").alias("n")).where("n > 1")
    crowded = strings.join(found, "anchor")
    if keep_first:
        crowded = crowded.where(F.struct("turn", "id", "start") != F.col("first"))
    return ranges.unionByName(compared).unionByName(crowded.select("id", "start", (F.col("start") + length).alias("end")))


def remove_repeats(docs: DataFrame, length: int = 200, keep_first: bool = True, id_column: str = "doc_id",
                   text_column: str = "text", spans: str = "spans", kept: str = "kept") -> DataFrame:
    """``docs`` with the columns ``spans`` (removed byte ranges) and ``kept`` (the remaining bytes).

    Removes every byte in a ``length``-byte string that starts elsewhere too, in
    the same document or another; with ``keep_first``, only where the string
    has occurred before.  Texts are judged as given, not as left after removals.
    A null text is an empty one.  Occurrences are ordered by id, null ids first;
    rows with an equal id are documents of their own, in any order.
    """
    # Ids can be null or repeated, so rows are told apart by a number that is written with them.
    row = fresh_name(docs.columns, "row")
    docs = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents", compression="zstd")
    turn = F.coalesce(F.col(id_column).cast("bigint"), F.lit(-(1 << 63))) if keep_first else F.lit(0).cast("bigint")
    texts = docs.select(F.col(row).alias("id"), F.col(text_column).alias("text"), turn.alias("turn")).where("text is not null")
    steps = Steps()
    found = find_repeats(texts, steps, length, keep_first)
    # Ranges of a document that touch become one, first those of each task, then all.
    earlier = Window.partitionBy("id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    opened = found.distinct().withColumn("new", F.coalesce(F.col("start") > F.max("end").over(earlier), F.lit(True)).cast("int"))
    run = Window.partitionBy("id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = (opened.withColumn("run", F.sum("new").over(run)).groupBy("id", "run")
              .agg(F.greatest(F.min("start"), F.lit(0)).alias("start"), F.max("end").alias("end")))
    removed = stored(merged.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed")), "repeats")
    steps.remove()
    marker = fresh_name(docs.columns, "removed")
    removed = removed.select(F.col("id").alias(fresh_name([*docs.columns, marker], "id")), F.col("removed").alias(marker))
    data = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    size = F.octet_length(data).cast("bigint")
    ranges = F.transform(F.coalesce(F.col(marker), F.array().cast("array<struct<start:bigint,end:bigint>>")),
                         lambda r: F.struct(r["start"].alias("start"), F.least(r["end"], size).alias("end")))
    # What remains lies between the end of one range and the start of the next.
    starts = F.concat(F.array(F.lit(0).cast("bigint")), F.transform(spans, lambda r: r["end"]))
    ends = F.concat(F.transform(spans, lambda r: r["start"]), F.array(size))
    pieces = F.zip_with(starts, ends, lambda a, b: F.substring(data, (a + 1).cast("int"), (b - a).cast("int")))
    rest = F.when(F.size(spans) == 0, data).otherwise(F.unhex(F.array_join(F.transform(pieces, lambda p: F.hex(p)), "")))
    joined = docs.join(removed.hint("merge"), docs[row] == removed[removed.columns[0]], "left")
    return joined.select(*[docs[c] for c in docs.columns if c != row], ranges.alias(spans)).withColumn(kept, rest)
