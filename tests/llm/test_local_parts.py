"""The array-level parts of the corpus operations against plain versions, on random input."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from biblink.llm import repeats, resharding, simple8b, vector_search, warc
from biblink.llm.packing import pack_lengths
from biblink.llm.token_counts import PieceCounter
from biblink.llm.tokens import TextEncoder


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_by_word_ids_equal_those_of_whole_texts(file):
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    texts = ["", " ", "a  b", "a \n b", "\n\n", "a\n\nb c\n", "don't stop's 's", "x  y　z", "ab\x1ccd \x1c e",
             "<|endoftext|> a", " lead", "trail ", "tab\tx", "éa é İstanbul ﬁ Σας.", "a . , b.", "I'll.\nI'm"]
    encoder, plain = TextEncoder(path), Tokenizer.from_file(path)
    for text in texts:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_simple8b_round_trip():
    rng = np.random.default_rng(1)
    for bits in [*range(1, 64), 64]:
        values = rng.integers(0, (1 << bits) - 1, int(rng.integers(0, 1500)), dtype=np.uint64, endpoint=True)
        assert (simple8b.decode(*simple8b.encode(values), len(values)) == values).all()


def test_packing_places_every_token_once_without_padding():
    rng = np.random.default_rng(2)
    for _ in range(100):
        lengths, capacity = rng.integers(0, 3000, int(rng.integers(0, 80))), int(rng.choice([8, 64, 1024]))
        doc, start, size, seq, offset = pack_lengths(lengths, capacity)
        for owner, at, total in ((doc, start, lengths), (seq, offset, None)):
            reached: dict[int, int] = {}
            for i in np.lexsort((at, owner)):
                assert reached.get(owner[i], 0) == at[i]
                reached[owner[i]] = at[i] + size[i]
            if total is None:
                assert all(n == capacity or n < capacity and n & n - 1 == 0 for n in reached.values())
            else:
                assert all(reached.get(i, 0) == n for i, n in enumerate(total))


def test_piece_counts_equal_greedy_matching():
    random.seed(3)
    word = lambda most: bytes(random.choice(b"abc") for _ in range(random.randint(1, most)))
    for mark in (b"", b"##") * 200:
        entries = {word(5) for _ in range(10)} | ({mark + word(4) for _ in range(8)} if mark else set())
        counter = PieceCounter(entries, continuation=mark)
        for text in (word(10) for _ in range(10)):
            at = pieces = 0
            while at < len(text):
                end = next((e for e in range(len(text), at, -1) if (mark if at else b"") + text[at:e] in entries), None)
                at, pieces = (end, pieces + 1) if end else (len(text), -1)
            assert counter.count(text) == (pieces if pieces > 0 else 1)


def test_flow_moves_only_surpluses():
    flow = resharding.fewest_bytes([10, 0, 7], [4, 6, 4, 3])
    assert sum(n for a, b, n in flow if a != b) == 9
    assert [sum(n for _, b, n in flow if b == shard) for shard in range(4)] == [4, 6, 4, 3]


def test_longest_factors_equal_direct_comparison():
    random.seed(4)
    data = bytes(random.choice(b"ab") for _ in range(400)) * 2
    starts = np.arange(0, 700, 3)
    group, position = starts % 2, np.array(random.sample(range(1000), len(starts)))
    earlier, later = repeats.longest_factors(np.frombuffer(data, np.uint8), starts, group, position, 48)
    common = lambda i, j: next((k for k in range(0, 48, 8) if data[i + k:i + k + 8] != data[j + k:j + k + 8]), 48)
    for i, start in enumerate(starts):
        near = [(position[j] < position[i], common(start, starts[j])) for j in range(len(starts)) if j != i and group[j] == group[i]]
        assert earlier[i] == max([n for before, n in near if before], default=0)
        assert later[i] == max([n for before, n in near if not before], default=0)


def test_tree_search_equals_full_search():
    rng = np.random.default_rng(5)
    centers = rng.integers(-900, 900, (12, 6))
    vectors = (centers[rng.integers(0, 12, 900)] + rng.integers(-3, 4, (900, 6))).astype(float)
    ids, queries = rng.permutation(900), np.arange(0, 900, 9)
    scores, found = vector_search.search(vectors[queries], ids[queries], vectors, ids, 4)
    for row, q in enumerate(queries):
        best = sorted((-float(vectors[q] @ vectors[i]), ids[i]) for i in range(900) if i != q)[:4]
        assert [(-s, i) for s, i in zip(scores[row], found[row], strict=True)] == best


@pytest.mark.parametrize("packed", [True, False])
def test_salvage_reads_on_after_damage(packed):
    # Records and damage made up for this test.
    body = b"HTTP/1.1 200 OK\r\n\r\npage WARC/1.1\r\n text"
    records = [b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:%d>\r\nContent-Length: %d\r\n\r\n" % (i, len(body))
               + body + b"\r\n\r\n" for i in range(5)]
    parts = [gzip.compress(r, mtime=0) if packed else r for r in records]
    broken = bytearray(parts[2])
    broken[len(broken) // 2 if packed else 2] ^= 0xFF
    data = b"".join([*parts[:2], bytes(broken), *parts[3:], parts[0][:20]])
    rows = list(warc.salvage(data))
    assert [r["record_id"] for r in rows if "record_id" in r] == [f"<urn:page:{i}>" for i in (0, 1, 3, 4)]
    gaps = [(r["offset"], r["length"]) for r in rows if "problem" in r]
    assert gaps == [(len(parts[0] + parts[1]), len(broken)), (len(data) - 20, 20)]
    assert sum(r["length"] for r in rows) == len(data)


def test_salvage_reads_all_records_of_a_gzip_member():
    # Records and damage made up for this test.
    records = [b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:%d>\r\nContent-Length: 4\r\n\r\ntext\r\n\r\n" % i for i in range(5)]
    read = lambda data: [r.get("record_id", r.get("problem")) for r in warc.salvage(data)]
    names = [f"<urn:page:{i}>" for i in range(5)]
    whole = gzip.compress(b"".join(records), mtime=0)
    assert read(whole) == names
    broken = records[0].replace(b"Length: 4", b"Length: 3")
    member = gzip.compress(broken + records[1] + b"rest", mtime=0)
    rows = list(warc.salvage(member + whole))
    assert [r.get("record_id", r.get("problem")) for r in rows] == ["length", names[1], "start", *names]
    assert [(r["offset"], r["member_offset"], r["member_length"]) for r in rows[:3]] == [
        (0, 0, len(broken)), (0, len(broken), len(records[1])), (0, len(broken + records[1]), 4)]
    assert read(whole[:-8]) == [*names, "truncated"]


@pytest.mark.parametrize(("kind", "block", "payload"), [
    ("text/plain", b"one\r\n\r\ntwo", b"one\r\n\r\ntwo"), ("application/warc-fields", b"software: x\r\n", b"software: x\r\n"),
    ("Application/HTTP; msgtype=response", b"HTTP/1.1 200 OK\r\n\r\none\r\n\r\ntwo", b"one\r\n\r\ntwo")])
def test_payload_and_digest_of_any_record(kind, block, payload):
    # Records made up for this test.
    sha1, sha256 = hashlib.sha1(payload), hashlib.sha256(payload)
    base32 = base64.b32encode(sha1.digest()).decode()
    read = lambda digest: warc.parse_record(b"WARC/1.1\r\nContent-Type: %s\r\nWARC-Payload-Digest: %s\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (
        kind.encode(), digest.encode(), len(block), block))
    for digest in (f"sha1:{base32}", f"sha1:{sha1.hexdigest()}", f"sha256:{sha256.hexdigest()}", "blake3:abc"):
        assert read(digest)["payload"] == payload
    assert read(f"sha1:{base32}")["payload_digest"] == base32
    assert read(f"sha256:{'0' * 64}") == read(f"sha1:{'A' * 32}") == "digest"
