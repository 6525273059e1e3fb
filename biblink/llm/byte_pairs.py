"""Byte-level BPE ids of whole texts by dynamic programming over prefixes, and their decoding.

For every prefix of a piece of text exactly one token can be the last one of
the prefix's encoding.  ``PrefixTokens`` stores that token for each prefix, so
the ids of a piece are read off from its end, an append only adds prefixes, and
an edit changes the stored tokens near it alone.

A token can follow another if merging their bytes by rank would keep the two
apart; all encodings are chains of such pairs.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Splits a text into pieces that are encoded one by one: contractions, words, numbers, symbols, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Distinct pieces remembered at a time, and the characters of the longest one remembered.
MEMO_PIECES, MEMO_CHARS = 300_000, 40

_NEVER = 1 << 62
#: Bytes of a piece whose prefixes are filled in order.
_DEEP = 400


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file (one base64 token and its rank per line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class _Follows(dict):
    """Whether the second token of a pair can come directly after the first in an encoding."""

    def __init__(self, pairs: BytePairs) -> None:
        super().__init__()
        self.pairs = pairs

    def __missing__(self, pair: tuple[int, int]) -> bool:
        self[pair] = answer = self.pairs.reached(pair[1]) and self.pairs.apart(*pair, _NEVER)
        return answer


class BytePairs:
    """A vocabulary of byte strings with merge ranks; a rank is also the token's id."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.token = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self._halves: dict[int, tuple[int, int] | None] = {ranks[t]: None for t in ranks if len(t) == 1}
        self.follows = _Follows(self)

    def halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge gives this one; None for a byte, and for a token that merges never reach."""
        if token not in self._halves:
            data = self.token[token]
            self._halves[token] = next(
                ((a, b) for a, b in ((self.ranks.get(data[:i]), self.ranks.get(data[i:])) for i in range(1, len(data)))
                 if a is not None and b is not None and self.reached(a) and self.reached(b) and self.apart(a, b, token)), None)
        return self._halves[token]

    def reached(self, token: int) -> bool:
        """Whether merging this token's own bytes by rank ends in the token."""
        return len(self.token[token]) == 1 or self.halves(token) is not None

    def apart(self, left: int, right: int, limit: int) -> bool:
        """Whether no merge of a rank below ``limit`` joins the two tokens while they are built.

        Goes back in time: the two parts that meet at the border exist together
        until one of them is merged away from it, at ``left_end`` or ``right_end``.
        Of two equal merges the one further left comes first.
        """
        token, ranks = self.token, self.ranks
        left_end = right_end = limit
        while True:
            joined = ranks.get(token[left] + token[right])
            if joined is not None and joined < left_end and joined < right_end:
                return False
            left_born = left if len(token[left]) > 1 else -1
            right_born = right if len(token[right]) > 1 else -1
            if left_born < 0 and right_born < 0:
                return True
            if left_born > right_born:
                left_end, left = left_born, self.halves(left)[1]
            else:
                right_end, right = right_born + 1, self.halves(right)[0]


class PrefixTokens:
    """The last token of every prefix of one piece, kept through appends and edits.

    A prefix's token is found when it is first asked for, from those of shorter prefixes.
    """

    def __init__(self, pairs: BytePairs, data: bytes = b"") -> None:
        self.pairs, self.data, self.last = pairs, b"", [-1]
        self.append(data)

    def append(self, data: bytes) -> None:
        """Add bytes at the end; no stored token changes."""
        self.data += data
        self.last += [None] * len(data)

    def replace(self, start: int, end: int, data: bytes) -> int:
        """Put ``data`` in place of the bytes from ``start`` to ``end``; returns how many prefixes were computed anew.

        Behind the edit the work stops once as many stored tokens in a row as
        the longest token has bytes come out as before: later ones depend on
        nothing else.
        """
        before = self.filled()[end + 1:]
        self.data = self.data[:start] + data + self.data[end:]
        edited, same = start + len(data), 0
        self.last[start + 1:] = [None] * (len(data) + len(before))
        for at in range(start + 1, len(self.last)):
            token = self.last_token(at)
            if at > edited:
                same = same + 1 if token == before[at - edited - 1] else 0
                if same == self.pairs.longest:
                    self.last[at + 1:] = before[at - edited:]
                    return at - start
        return len(self.data) - start

    def last_token(self, end: int) -> int:
        """The last token of the first ``end`` bytes' encoding."""
        found = self.last[end]
        if found is None:
            pairs, data = self.pairs, self.data
            ranks, follows = pairs.ranks, pairs.follows
            for start in range(max(0, end - pairs.longest), end):
                token = ranks.get(data[start:end])
                if token is not None and (follows[self.last_token(start), token] if start else pairs.reached(token)):
                    self.last[end] = found = token
                    break
            else:
                raise ValueError(f"no token for the byte {data[end - 1]}")
        return found

    def filled(self) -> list[int]:
        """The last tokens of all prefixes, shortest first (so that none has to wait for many shorter ones)."""
        for end in range(1, len(self.last)):
            self.last_token(end)
        return self.last

    def ids(self) -> list[int]:
        """The ids of the piece; a piece that is itself in the vocabulary is that one token."""
        if self.data in self.pairs.ranks:
            return [self.pairs.ranks[self.data]]
        if len(self.data) > _DEEP:
            self.filled()
        found, end = [], len(self.data)
        while end:
            found.append(self.last_token(end))
            end -= len(self.pairs.token[found[-1]])
        return found[::-1]


class _Pieces(dict):
    """Ids of pieces as little-endian 32-bit integers."""

    def __init__(self, pairs: BytePairs) -> None:
        super().__init__()
        self.pairs = pairs

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode()
        whole = self.pairs.ranks.get(data)
        ids = np.array([whole] if whole is not None else PrefixTokens(self.pairs, data).ids(), "<i4").tobytes()
        if len(piece) <= MEMO_CHARS:
            if len(self) >= MEMO_PIECES:
                self.clear()
            self[piece] = ids
        return ids


def encoded(text: Column | str, ranks_file: str, pattern: str = SPLIT_PATTERN) -> Column:
    """The ids of a text column as ``array<int>``; none for a null or empty text."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces, split = _Pieces(BytePairs(read_ranks(ranks_file))), regex.compile(pattern).findall
        for batch in batches:
            ids = [b"".join(map(pieces.__getitem__, split(t))) if t else b"" for t in batch.to_pylist()]
            ends = np.cumsum([0] + [len(i) // 4 for i in ids])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))

    return encode(text)


def decoded(ids: Column | str, ranks_file: str) -> Column:
    """The bytes that an ``array<int>`` of ids stands for; empty for null or no ids."""

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ranks = read_ranks(ranks_file)
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        table = pa.array(tokens, pa.binary())
        for batch in batches:
            lists = pc.fill_null(batch, [])
            parts = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))]), pa.int32()),
                table.take(lists.flatten()))
            yield pc.binary_join(parts, b"")

    return decode(ids)
