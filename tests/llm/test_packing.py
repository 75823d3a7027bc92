"""Packings against the exact optimum on small cases, and packed pieces against the tokenizer."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from pathlytics.llm.bins import best_fit, pack
from pathlytics.llm.packing import pack_documents
from pathlytics.llm.tables import read_documents


def bins_of(packing, counts, capacity):
    used = Counter()
    for pattern, times in packing:
        assert times > 0 and sum(pattern) <= capacity
        for size in pattern:
            used[size] += times
    assert used == Counter({s: n for s, n in counts.items() if n})
    return sum(times for _, times in packing)


def optimum(items, capacity):
    items = sorted(items, reverse=True)
    best = len(items)

    def place(k, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if k == len(items):
            best = len(bins)
            return
        for room in set(bins):
            if room >= items[k]:
                rest = list(bins)
                rest.remove(room)
                place(k + 1, [*rest, room - items[k]])
        place(k + 1, [*bins, capacity - items[k]])

    place(0, [])
    return best


def test_packings_reach_the_optimum():
    rng, gained = random.Random(5), 0
    for _ in range(300):
        items = [rng.randint(15, 55) for _ in range(12)]
        counts = Counter(items)
        found = bins_of(pack(counts, 100), counts, 100)
        simple = bins_of(best_fit(counts, 100), counts, 100)
        assert found == optimum(items, 100)
        gained += found < simple
    assert gained


def lower_bound(counts, capacity):
    """Items over half a bin share none; small ones can only use the room beside them (Martello and Toth's second bound)."""
    best = 0
    for k in range(capacity // 2 + 1):
        alone = sum(n for s, n in counts.items() if s > capacity - k)
        large = {s: n for s, n in counts.items() if capacity / 2 < s <= capacity - k}
        room = sum((capacity - s) * n for s, n in large.items())
        small = sum(s * n for s, n in counts.items() if k <= s <= capacity / 2)
        best = max(best, alone + sum(large.values()) + max(0, -(-(small - room) // capacity)))
    return best


def test_large_histograms():
    rng = random.Random(1)
    counts = {size: rng.randint(0, 10 ** 9) for size in range(1, 1025)}
    found = bins_of(pack(counts, 1024), counts, 1024)
    assert found <= lower_bound(counts, 1024) * 1.002
    assert pack({}, 1024) == []
    assert bins_of(pack({1: 5000}, 1024), {1: 5000}, 1024) == 5


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as f:
        return f.read()


def check(docs, tokenizer):
    library, bins, pieces = Tokenizer.from_str(tokenizer), defaultdict(list), defaultdict(Counter)
    for r in pack_documents(docs, tokenizer, with_ids=True).collect():
        bins[r.sequence_id].append((r.offset, r.length))
        assert zlib.crc32(np.array(r.ids, "<u4")) == r.ids_crc32 and len(r.ids) == r.length
        pieces[r.doc_id][(r.piece, r.start, r.length, r.ids_crc32)] += 1
    texts = defaultdict(list)
    for r in docs.collect():
        texts[r.doc_id].append(r.text or "")
    assert texts.keys() == pieces.keys()
    for doc_id, own in texts.items():
        want = Counter()
        for text in own:
            ids = np.array([*library.encode(text, add_special_tokens=False).ids, 2], "<u4")
            first = len(ids) if len(ids) <= 1024 else len(ids) % 1024 or 1024
            cuts = [0, *range(first, len(ids), 1024), len(ids)]
            for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                want[(k, a, b - a, zlib.crc32(ids[a:b]))] += 1
        assert pieces[doc_id] == want, doc_id
    for own in bins.values():
        own.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(own, own[1:])) and own[0][0] == 0 and sum(own[-1]) <= 1024
    return bins, sum(n for own in bins.values() for _, n in own)


def test_all_documents(spark, small_root, tokenizer):
    bins, tokens = check(read_documents(spark, small_root), tokenizer)
    assert len(bins) <= -(-tokens // 1024) + 2


def test_odd_texts(spark, tokenizer):
    texts = [None, "", " ", "a  b   c", "x <|endoftext|> y\n\n<|endoftext|>", "\xa0  b  \n z", "\x1c a\x1c  b\x85 ", "don't we'll 'S",
             "tab\t\t x \r\n\r\n  y", "é\U0001f600  12 345!? ", "word " * 1023, "word " * 1024, "z" * 50000]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, "lost"), (3, "again"), (3, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    check(docs, tokenizer)
    assert pack_documents(docs.limit(0), tokenizer).count() == 0
