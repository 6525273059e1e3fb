"""Near-duplicate documents: an exact n-gram Jaccard join over groups with equal prefixes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biblink.llm.common import Steps, sized, stored
from biblink.operators.graph import connected_components

#: Shingles in a larger share of the documents come last in every prefix.
COMMON_SHARE = 0.002
#: Distinct words whose hashes a task remembers at a time.
MEMO_WORDS = 500_000


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= MEMO_WORDS:
            self.clear()
        self[word] = value = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        return value


def shingle_set(text: str | None, size: int, hashes: _WordHashes) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct ``size``-word shingles; ASCII letters count in lower case.

    A text of fewer words has one shingle, all of it; a text without words none.
    """
    words = (text or "").encode().lower().split()  # of bytes, both steps know ASCII only
    n = min(size, len(words))
    if not n:
        return np.zeros(0, dtype=np.uint64)
    ids = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    mixed = np.full(len(ids) - n + 1, n, dtype=np.uint64)
    for i in range(n):
        mixed = (mixed ^ ids[i:len(ids) - n + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def _per_document(docs: DataFrame, size: int, schema: str, row: Callable[[int, np.ndarray], tuple]) -> DataFrame:
    """``row(doc_id, shingle set)`` of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                rows = [row(i.as_py(), shingle_set(t.as_py(), size, hashes)) for i, t in zip(*part.columns, strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                                                 names=names)

    types = {"bigint": pa.int64(), "binary": pa.binary(), "array<bigint>": pa.list_(pa.int64())}
    names, kinds = zip(*[(name, types[kind]) for name, kind in (c.split() for c in schema.split(", "))], strict=True)
    return docs.mapInArrow(run, schema)


def common_shingles(docs: DataFrame, size: int, share: float = COMMON_SHARE) -> np.ndarray:
    """Shingles in at least ``share`` of all documents, sorted.

    A shingle that common is as common in one task's documents at least, so
    each task reports only those.  There are at most (mean set size / share).
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, sets, n = _WordHashes(), [], 0
        shingles, counts = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                texts = batch.column(0).slice(at, 2000)
                sets = [shingle_set(t.as_py(), size, hashes) for t in texts]
                found, times = np.unique(np.concatenate(sets), return_counts=True)
                # Shingles seen once in 2000 documents are let go: none of them reaches the share.
                found, times = found[times > 1], times[times > 1]
                merged, place = np.unique(np.concatenate([shingles, found]), return_inverse=True)
                counts = np.bincount(place, weights=np.concatenate([counts, times]), minlength=len(merged)).astype(np.int64)
                shingles, n = merged, n + len(texts)
        often = counts >= share * n
        yield pa.record_batch([pa.array(shingles[often].view(np.int64)), pa.array(counts[often])], names=["shingle", "n"])

    total = docs.count()
    found = (docs.select("text").mapInArrow(count, "shingle bigint, n bigint").groupBy("shingle").agg(F.sum("n").alias("n"))
             .where(F.col("n") >= share * total).select("shingle").toPandas()["shingle"])
    return np.sort(found.to_numpy(dtype=np.int64).view(np.uint64))


def _close(a: str, b: str, percent: int) -> Column:
    """Whether two sets can still be similar enough, by their sizes and parity maps.

    A parity map has one bit for the parity of the elements that hash to it, so
    two maps differ in at most as many bits as the sets do in elements.  A map
    has at least a bit per element, in a power of two of words; of two lengths,
    the longer is folded once.  (Sets that differ more in size aren't similar.)
    """

    def folded(parity: Column, other: Column) -> Column:
        half = (F.size(parity) / 2).cast("int")
        return F.when(F.size(parity) <= F.size(other), parity).otherwise(F.zip_with(
            F.slice(parity, 1, half), F.slice(parity, half + 1, half), lambda x, y: x.bitwiseXOR(y)))

    n, m, p, q = (F.col(f"{x}.{c}") for c in ("n", "parity") for x in (a, b))
    differ = F.aggregate(F.zip_with(folded(p, q), folded(q, p), lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, x: s + x)
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & ((100 + percent) * differ <= (100 - percent) * (n + m))


def _verified(pairs: DataFrame, texts: DataFrame, size: int, percent: int, job: str) -> DataFrame:
    """The pairs (``src``, ``dst``) whose sets of shingles are similar enough, stored; the sets are removed again."""
    steps = Steps()
    pairs = steps.store(pairs, "pairs")
    ids = pairs.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    sets = steps.store(_per_document(texts.join(sized(steps.store(ids, "paired-ids")), "id", "left_semi").dropDuplicates(["id"]), size,
                                "id bigint, shingles binary", lambda name, s: (name, s.tobytes())), "paired-sets")

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column(2), batch.column(3), strict=True):
                x, y = np.frombuffer(a.as_py(), np.uint64), np.frombuffer(b.as_py(), np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    a, b = (sets.select(F.col("id").alias(end), F.col("shingles").alias(name)) for end, name in (("src", "a"), ("dst", "b")))
    links = stored(pairs.join(a, "src").join(b, "dst").select("src", "dst", "a", "b").mapInArrow(similar, "src bigint, dst bigint"), job)
    steps.remove()
    return links


def near_duplicates(docs: DataFrame, percent: int = 80, size: int = 5, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``: groups of documents linked by similar texts.

    Two documents are linked when their sets of ``size``-word shingles have a
    Jaccard similarity of at least ``percent`` / 100; ``component_id`` is the
    smallest id that links lead to.

    Sets that similar share a shingle among the first few of each, in any fixed
    order: here the common shingles last, the others by hash.  Equal sets count
    once, and sets of equal size and prefix form one group, so only groups are
    joined on shingles.  First every set is compared with its group's first set,
    and that with the first group it shares a shingle with.  This joins most
    copies at a cost in proportion to the data.  Then the groups are expanded,
    and sets that share a prefix shingle but lie in different components are
    compared one by one, so no link between components is missed.

    A null or blank text is linked with nothing; a null id stays null and alone;
    rows with an equal id count as one document with the links of all of them.
    """
    texts = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(texts, size))

    def signature(name: int, shingles: np.ndarray) -> tuple:
        n = len(shingles)
        if not n:
            return name, 0, None, None, None, None
        at = np.minimum(np.searchsorted(common.value, shingles), max(len(common.value) - 1, 0))
        late = common.value[at] == shingles if len(common.value) else np.zeros(n, dtype=bool)
        prefix = np.concatenate([shingles[~late], shingles[late]])[:n - (percent * n + 99) // 100 + 1]
        bits = 64 << ((n - 1) // 64).bit_length()
        odd = np.bincount((shingles >> np.uint64(20)).astype(np.int64) % bits, minlength=bits) % 2
        return (name, n, blake2b(shingles.tobytes(), digest_size=16).digest(), blake2b(prefix.tobytes(), digest_size=16).digest(),
                prefix.view(np.int64), np.packbits(odd.astype(np.uint8)).view(np.int64))

    signed = stored(_per_document(texts, size, "id bigint, n bigint, set_key binary, prefix_key binary, "
                                  "prefix array<bigint>, parity array<bigint>", signature), "signatures")
    # One row for each distinct set, named after its first document; then one for each group of equal size and prefix.
    members = stored(signed.where("n > 0 and id is not null").groupBy("n", "set_key").agg(
        F.min("id").alias("id"), F.first("prefix_key").alias("prefix_key")), "shingle-sets")
    groups = stored(members.groupBy("n", "prefix_key").agg(F.min("id").alias("group"), F.count("*").alias("sets")), "prefix-groups")
    placed = (signed.select(F.col("id").alias("group"), "prefix").join(sized(groups.select("group")), "group", "left_semi")
              .select("group", F.explode("prefix").alias("shingle")))
    shared = placed.groupBy("shingle").agg(F.min("group").alias("center"), F.count("*").alias("groups")).where("groups > 1")
    shared = stored(placed.join(shared.drop("groups"), "shingle").unionByName(
        groups.where("sets > 1").select("group", F.xxhash64(F.lit("group"), "group").alias("shingle"), F.col("group").alias("center"))),
        "shared-shingles")

    # The sets that may have a link.
    grouped = members.join(groups.select("n", "prefix_key", "group"), ["n", "prefix_key"]).select("id", "group")
    grouped = grouped.join(shared.select("group").distinct(), "group")
    grouped = stored(grouped.join(signed.select("id", "n", "parity").dropDuplicates(["id"]), "id"), "candidate-sets")
    centers = grouped.select(F.col("id").alias("dst"), F.struct("n", "parity").alias("b"))
    first = grouped.where("id != group").select("id", "n", "parity", F.col("group").alias("dst"))
    between = (shared.groupBy("group").agg(F.min("center").alias("dst")).where("group != dst")
               .join(grouped.where("id = group").drop("group"), F.col("group") == F.col("id")).select("id", "n", "parity", "dst"))
    links = (first.unionByName(between).join(centers, "dst").select(F.struct("n", "parity").alias("a"), "b", F.col("id").alias("src"), "dst")
             .where(_close("a", "b", percent)).select("src", "dst"))
    links = _verified(links, texts, size, percent, "links-to-centers")
    component = stored(connected_components(grouped.select("id"), links), "components-by-center")

    # Expand the groups that share a shingle across components, and only those.
    labeled = stored(grouped.join(component, "id"), "labeled-sets")
    spread = shared.select("shingle", "group").join(
        labeled.groupBy("group").agg(F.min("component").alias("low"), F.max("component").alias("high")), "group")
    mixed = spread.groupBy("shingle").agg(F.min("low").alias("low"), F.max("high").alias("high")).where("low < high")
    spread = stored(shared.select("shingle", "group").join(mixed.select("shingle"), "shingle").join(labeled, "group").drop("group"),
                    "mixed-shingles")
    pairs = (spread.alias("a").join(spread.alias("b"), (F.col("a.shingle") == F.col("b.shingle"))
                                    & (F.col("a.component") < F.col("b.component")) & _close("a", "b", percent))
             .select(F.col("a.id").alias("src"), F.col("b.id").alias("dst")).distinct())
    links = links.unionByName(_verified(pairs, texts, size, percent, "links-between-components"))

    # Back from sets to documents: every document joins the first one with an equal set.
    named = signed.select("id", "n", "set_key").join(
        members.select("n", "set_key", F.col("id").alias("set_id")), ["n", "set_key"], "left")
    copies = named.where("id != set_id").select(F.col("id").alias("src"), F.col("set_id").alias("dst"))
    repeated = signed.groupBy("id").count().where("count > 1").limit(1).count() > 0
    if repeated:  # an id with several texts ties their sets together
        links = links.unionByName(copies)
    component = stored(connected_components(members.select("id").unionByName(copies.select(F.col("src").alias("id")))
                                            if repeated else members.select("id"), links), "set-components")
    return (named.join(component.withColumnRenamed("id", "set_id"), "set_id", "left")
            .select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "id").alias("component_id")))
