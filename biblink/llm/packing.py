"""Documents packed into training sequences of a fixed length, by harmonic classes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biblink.llm.tokens import TextEncoder

#: Tokens that one packing cell gathers before it closes its sequences.
CELL_TOKENS = 1 << 20

PIECES = ("doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, ...]:
    """Place documents of the given token counts into sequences of at most ``capacity`` tokens.

    Returns equally long arrays, one entry per piece: document, start within
    it, length, sequence, offset within that.

    A document of between ``capacity / (k + 1)`` and ``capacity / k`` tokens
    falls into class k, and a sequence of that class takes k whole documents.
    Documents of class 1, longer ones and those left over when a class has too
    few for one more sequence are cut: first to fill the gaps of the class
    sequences, then into full sequences.  What remains is cut into sequences
    whose lengths are powers of two, so no padding is needed.
    """
    lengths = np.asarray(lengths, dtype=np.int64)
    per_bin = capacity // np.maximum(lengths, 1)
    whole = np.flatnonzero((per_bin > 1) & (lengths > 0))
    whole = whole[np.argsort(per_bin[whole], kind="stable")]
    # Within a class, every run of k documents makes one sequence.
    _, first, size = np.unique(per_bin[whole], return_index=True, return_counts=True)
    rank = np.arange(len(whole)) - np.repeat(first, size)
    full = rank < np.repeat(size - size % np.maximum(per_bin[whole[first]], 1), size)
    placed = whole[full]
    slot = rank[full] % per_bin[placed]
    bin_of = np.cumsum(slot == 0) - 1
    n_bins = int(bin_of[-1]) + 1 if len(placed) else 0
    used = np.bincount(bin_of, weights=lengths[placed], minlength=n_bins).astype(np.int64)
    # Keep as many class sequences as the documents to be cut can fill up.
    spare = int(lengths.sum() - used.sum())
    gaps = np.cumsum(capacity - used)
    freed = used.sum() - np.cumsum(used)
    n_bins = int(np.count_nonzero(gaps <= spare + freed))
    placed, bin_of = placed[bin_of < n_bins], bin_of[bin_of < n_bins]
    used = used[:n_bins]

    before = np.cumsum(lengths[placed]) - lengths[placed]
    offset = before - (np.cumsum(used) - used)[bin_of]
    pieces = [(placed, np.zeros_like(placed), lengths[placed], bin_of, offset)]

    cut = np.setdiff1d(np.flatnonzero(lengths), placed)
    total = int(lengths[cut].sum())
    if total:
        rest = total - int((capacity - used).sum())
        tail = [1 << b for b in reversed(range(capacity.bit_length())) if (rest % capacity) >> b & 1]
        room = np.concatenate([capacity - used, np.full(rest // capacity, capacity), tail]).astype(np.int64)
        base = np.concatenate([used, np.zeros(len(room) - n_bins, dtype=np.int64)])
        doc_end, room_end = np.cumsum(lengths[cut]), np.cumsum(room)
        ends = np.union1d(doc_end, room_end[room > 0])
        starts = np.concatenate([[0], ends[:-1]])
        doc = np.searchsorted(doc_end, starts, side="right")
        seq = np.searchsorted(room_end, starts, side="right")
        pieces.append((cut[doc], starts - (doc_end - lengths[cut])[doc], ends - starts, seq,
                       base[seq] + starts - (room_end - room)[seq]))
    return tuple(np.concatenate(column) for column in zip(*pieces, strict=True))


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 1024,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The token ids of every document, laid out in sequences of at most ``capacity`` tokens.

    One row per piece: ``doc_id``, ``start`` (tokens of its document before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens`` (with the
    end id), ``sequence_id`` and ``offset`` in that sequence.  A sequence holds
    ``capacity`` tokens or a power of two, so none needs padding.

    Each task packs its own documents, in cells of about a million tokens;
    nothing is shuffled.  A null or empty text is a document of the end id
    alone; repeated rows are packed like any others; other columns are ignored.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = TextEncoder(tokenizer_file), end_id.to_bytes(4, "little")
        next_sequence = TaskContext.get().partitionId() << 33
        names, ids, tokens = [], [], 0

        def close() -> pa.RecordBatch:
            nonlocal next_sequence, names, ids, tokens
            lengths = np.array([len(x) // 4 for x in ids], dtype=np.int64)
            doc, start, length, seq, offset = pack_lengths(lengths, capacity)
            data = [ids[d][4 * s:4 * (s + n)] for d, s, n in zip(doc.tolist(), start.tolist(), length.tolist(), strict=True)]
            out = pa.record_batch(
                [pa.array([names[d] for d in doc], pa.int64()), pa.array(start), pa.array(length),
                 pa.array(data, pa.binary()), pa.array(lengths[doc]), pa.array(seq + next_sequence),
                 pa.array(offset)],
                names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            next_sequence += int(seq.max()) + 1
            names, ids, tokens = [], [], 0
            return out

        for batch in batches:
            for name, text in zip(batch.column(0), batch.column(1), strict=True):
                names.append(name.as_py())
                ids.append(encoder.encode(text.as_py()) + end)
                tokens += len(ids[-1]) // 4
                if tokens >= CELL_TOKENS:
                    yield close()
        if ids:
            yield close()

    return docs.select(F.col(id_column).cast("bigint"), F.col(text_column)).mapInArrow(pack, PIECES)
