"""Ranked search against scores computed document by document."""

import math
import random
import re
from collections import Counter

from pathlytics.llm import lexical_search
from pathlytics.llm.lexical_search import build_index, search
from pathlytics.llm.tables import read_documents
from pathlytics.sources.tables import table_path

TERM = re.compile("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def expected(docs, items, top=10):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)]
    number, total = len(counts), sum(c.total() for _, c in counts)
    held = Counter(term for _, c in counts for term in c)
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, c in counts:
            m = 10 + 90 * c.total() * number // total
            score = sum(math.floor(1000 * math.log((2 * number + 2) / (2 * held[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in set(terms(text)) if t in c)
            if score > 0:
                scores.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out)


def check(docs, items):
    found = sorted(map(tuple, search(build_index(docs), items).collect()))
    assert found == expected([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()])


def test_all_documents(spark, mid_root):
    check(read_documents(spark, mid_root), spark.read.parquet(table_path(mid_root, "benchmark")))


def test_odd_texts_ties_and_split_strata(spark, monkeypatch):
    # Made-up texts of few words, so that many scores are equal; strata are split and queries searched in blocks.
    monkeypatch.setattr(lexical_search, "PART_DOCUMENTS", 7)
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 5)
    rng = random.Random(4)
    words = ["Red", "red", "GREEN", "gr\xfcn", "\xc4pfel", "中文", "x1", "it's", "a_b", "\x7f", "!!", "\U0001f600"]
    texts = [" ".join(rng.choices(words, k=rng.randrange(9))) for _ in range(300)] + [None, "", "...", "red " * 30_000]
    docs = spark.createDataFrame([(k, t, "z", 0) for k, t in enumerate(texts)], "doc_id long, text string, terms string, n int")
    items = spark.createDataFrame([(1, "red x1 RED"), (2, None), (3, ""), (4, "nowhere"), (5, "\xc4pfel gr\xfcn 中文"), (6, "it's a_b \U0001f600")],
                                  "item_id long, text string")
    check(docs, items)
    assert search(build_index(docs.limit(0)), items).count() == 0 and search(build_index(docs), items.limit(0)).count() == 0
