"""Similarity links and their groups against all pairs compared by brute force."""

import random
from collections import Counter

from pathlytics.llm import jaccard_join
from pathlytics.llm.jaccard_join import similar_documents
from pathlytics.llm.tables import read_documents
from tests.llm.test_near_dedup import shingles


def expected(rows):
    sets = [shingles(text) for _, text in rows]
    root = list(range(len(rows)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    holders = {}
    for k, own in enumerate(sets):
        for shingle in own:
            holders.setdefault(shingle, []).append(k)
    common = Counter((a, b) for at in holders.values() for i, a in enumerate(at) for b in at[i + 1:])
    for (a, b), n in common.items():
        if 100 * n >= 80 * (len(sets[a]) + len(sets[b]) - n):
            root[find(a)] = find(b)
    least = {}
    for k, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            least[find(k)] = min(least.get(find(k), doc_id), doc_id)
    return Counter((doc_id, len(sets[k]), least.get(find(k))) for k, (doc_id, _) in enumerate(rows))


def check(docs):
    assert Counter(map(tuple, similar_documents(docs).collect())) == expected([(r.doc_id, r.text) for r in docs.collect()])


def test_all_documents(spark, mid_root):
    check(read_documents(spark, mid_root))


def test_odd_rows_and_a_large_group(spark):
    rng = random.Random(3)
    base = [f"w{rng.randrange(10 ** 6)}" for _ in range(120)]
    rows = [(i, t) for i, t in enumerate([None, "", " \n", "One two", "one TWO", "a b c d e", "a b c d e f", "x " * 5000, "\xc4 b", "\xe4 b"])]
    rows += [(None, "one two"), (3, "One two"), (None, None)]
    for i in range(300):
        words = list(base)
        for _ in range(rng.randrange(5)):
            words[rng.randrange(len(words))] = f"v{i}"
        rows.append((100 + i, " ".join(words)))
    docs = spark.createDataFrame([(a, b, 1, "x") for a, b in rows], "doc_id long, text string, node int, key string")
    check(docs)
    assert similar_documents(docs.limit(0)).count() == 0


def test_chains_of_edits_within_common_columns(spark, monkeypatch):
    # Made-up pages that share a long template. Each chain changes a few words at a time, so that its ends are
    # linked through its middle only, and small blocks make the groups meet in many of them.
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 2000)
    rng = random.Random(8)
    word = lambda: f"w{rng.randrange(10 ** 6)}"
    template, rows = [word() for _ in range(60)], []
    for chain in range(12):
        page = template + [word() for _ in range(40)]
        for step in range(12):
            rows.append((len(rows), " ".join(page)))
            at = 60 + rng.randrange(38)
            page[at:at + 2] = [word(), word()]
    check(spark.createDataFrame(rows, "doc_id long, text string"))
