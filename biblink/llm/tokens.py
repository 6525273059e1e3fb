"""Token ids of whole texts, encoded once per distinct word rather than once per word."""

from __future__ import annotations

import re
from unicodedata import is_normalized

from tokenizers import Tokenizer

#: Distinct words remembered at a time; at most about 200 bytes each.
MEMO_WORDS = 300_000
#: Longer pieces (encoded data, addresses) rarely repeat and are not remembered.
MEMO_CHARS = 40

#: Latin, Greek and Cyrillic letters come before this one.
_LAST_LETTER = "\u0530"

_GAP_BEFORE_WORD = re.compile(r" (?=\S)")
_UNEVEN_GAP = re.compile(r" (?:\s|$)")


class _Letters(dict):
    """What the tokenizer's steps before its model make of a letter; empty if that isn't one piece.

    Letters in a row always make one piece, so a word's is that of its letters,
    perhaps after a mark for the space.  It can go straight to the model.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__()
        self.tokenizer = tokenizer

    def steps(self, text: str) -> str:
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(text)
        return pieces[0][0] if len(pieces) == 1 else ""

    def __missing__(self, letter: str) -> str:
        self[letter] = piece = self.steps(letter)
        return piece


class _Words(dict):
    """Ids by word, each standing after ``before`` (a space, or nothing)."""

    def __init__(self, tokenizer: Tokenizer, before: str, bare: _Words | None = None) -> None:
        super().__init__()
        self.tokenizer, self.before = tokenizer, before
        self.bare = self if bare is None else bare
        self.letters = _Letters(tokenizer)
        self.mark = self.letters.steps(before + "a").removesuffix("a")

    def __missing__(self, word: str) -> bytes:
        ids = self._encode(word)
        if len(word) <= MEMO_CHARS:
            if len(self) >= MEMO_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def _encode(self, word: str) -> bytes:
        head, line_end, tail = word.partition("\n")
        if line_end and head and tail and not head[-1].isspace() and not tail[0].isspace():
            return self[head] + self.bare._plain("\n") + self.bare[tail]
        if word[-1:] in (".", ",") and word[:-1].isalpha():
            return self[word[:-1]] + self.bare[word[-1]]
        if word.isalpha() and max(word) < _LAST_LETTER and is_normalized("NFC", word):
            letters = [self.letters[c] for c in word]
            if all(letters):
                piece = self.mark + "".join(letters)
                return b"".join([t.id.to_bytes(4, "little") for t in self.tokenizer.model.tokenize(piece)])
        return self._plain(self.before + word)

    def _plain(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return b"".join([i.to_bytes(4, "little") for i in ids])


class TextEncoder:
    """Encodes texts with a tokenizer file whose pre-tokenizer separates words at spaces.

    That holds for byte-level and word-end BPE files: neither joins characters
    across a space that a word follows, so a text's ids are those of its words
    (each with its leading space), one after the other.
    """

    def __init__(self, path: str) -> None:
        tokenizer = Tokenizer.from_file(path)
        self._first = _Words(tokenizer, "")
        self._rest = _Words(tokenizer, " ", self._first)

    def encode(self, text: str | None) -> bytes:
        """The ids as little-endian unsigned 32-bit integers; none for a null text."""
        if not text:
            return b""
        words = _GAP_BEFORE_WORD.split(text) if _UNEVEN_GAP.search(text) else text.split(" ")
        first = self._first[words[0]] if words[0] else b""
        return first + b"".join(map(self._rest.__getitem__, words[1:]))
