"""Token counts by greedy longest match, without building the tokens."""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Distinct words whose counts a task remembers at a time.
MEMO_WORDS = 300_000


class PieceCounter(dict):
    """How many pieces greedy longest-match splitting cuts a word into, by word.

    The vocabulary forms a trie.  Where a word can't go on from a node, the
    node's failure link leads to the node for what is left after popping the
    longest pieces read so far, and ``popped`` says how many those are.  So
    every byte of a word is read once, and no piece is ever built.

    ``continuation`` is the mark that vocabulary entries inside a word carry
    (``##`` in word-piece files, empty where they carry none).
    """

    def __init__(self, vocabulary: Iterable[bytes], word_start: bytes = b"", continuation: bytes = b"") -> None:
        super().__init__()
        self.word_start = word_start
        self.child: dict[int, int] = {}  # (node * 256 + byte) -> node
        ends, parents = {0: False}, [(0, 0)]
        inner = 0
        for piece in [continuation, *vocabulary]:
            node = 0
            for byte in piece:
                key = node << 8 | byte
                if key not in self.child:
                    self.child[key] = len(parents)
                    parents.append((node, byte))
                node = self.child[key]
            ends[node] = bool(piece) and piece != continuation or ends.get(node, False)
            if piece == continuation:
                inner = node
        self.inner = inner
        self.fail, self.popped = [-1] * len(parents), [0] * len(parents)
        below: dict[int, list[int]] = {}
        for node, (parent, _) in enumerate(parents[1:], 1):
            below.setdefault(parent, []).append(node)
        queue = deque(below.get(0, []))
        while queue:
            node = queue.popleft()
            queue.extend(below.get(node, []))
            if node == inner:
                continue
            if ends.get(node):
                self.fail[node], self.popped[node] = inner, 1
                continue
            parent, byte = parents[node]
            at, popped = self.fail[parent], self.popped[parent]
            while at >= 0 and (at << 8 | byte) not in self.child:
                popped += self.popped[at]
                at = self.fail[at]
            if at >= 0:
                self.fail[node], self.popped[node] = self.child[at << 8 | byte], popped

    def count(self, word: bytes) -> int:
        """Pieces of ``word``; 1 (the unknown piece) if the vocabulary can't cover it."""
        child, fail, popped = self.child, self.fail, self.popped
        node = pieces = 0
        for byte in word:
            while (node << 8 | byte) not in child:
                pieces += popped[node]
                node = fail[node]
                if node < 0:
                    return 1
            node = child[node << 8 | byte]
        while node != self.inner:
            pieces += popped[node]
            node = fail[node]
            if node < 0:
                return 1
        return pieces

    def __missing__(self, word: str) -> int:
        if len(self) >= MEMO_WORDS:
            self.clear()
        self[word] = pieces = self.count(self.word_start + word.encode())
        return pieces


def byte_level_vocabulary(tokenizer_file: str) -> list[bytes]:
    """The entries of a byte-level BPE tokenizer file, as the bytes they stand for."""
    with open(tokenizer_file, encoding="utf-8") as file:
        entries = json.load(file)["model"]["vocab"]
    # Printable bytes stand for themselves in such files, the others for the characters from U+0100 on.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}
    return [bytes(byte_of[c] for c in entry) for entry in entries if all(c in byte_of for c in entry)]


def count_pieces(docs: DataFrame, vocabulary: list[bytes], word_start: bytes = b" ", continuation: bytes = b"",
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_pieces`` of every document.

    Words are separated by white space; each is split greedily into the longest
    vocabulary entries, starting with ``word_start``.  A null, empty or blank
    text has no words and no pieces.  Repeated rows are counted like any others.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # its size is the vocabulary's, not the data's

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = PieceCounter(shared.value, word_start, continuation)
        for batch in batches:
            n_words, n_pieces = [], []
            for text in batch.column(1):
                words = (text.as_py() or "").split()
                n_words.append(len(words))
                n_pieces.append(sum(map(pieces.__getitem__, words)))
            yield pa.record_batch([batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_pieces, pa.int64())],
                                  names=["doc_id", "n_words", "n_pieces"])

    return (docs.select(F.col(id_column).cast("bigint"), F.col(text_column))
            .mapInArrow(count, "doc_id bigint, n_words bigint, n_pieces bigint"))
