"""Near-duplicate groups against all pairs compared by brute force."""

import random
import re
from collections import Counter

from pathlytics.llm.near_dedup import drop_near_copies, near_duplicate_report
from pathlytics.llm.tables import read_documents

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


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
        if 100 * n >= 75 * (len(sets[a]) + len(sets[b]) - n):
            root[find(a)] = find(b)
    least = {}
    for k, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            least[find(k)] = min(least.get(find(k), doc_id), doc_id)
    return Counter((doc_id, len(sets[k]), least.get(find(k))) for k, (doc_id, _) in enumerate(rows))


def check(docs):
    rows = near_duplicate_report(docs).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in rows) == expected([(r.doc_id, r.text) for r in docs.collect()])
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows if r.doc_id is not None)


def test_all_documents(spark, mid_root):
    check(read_documents(spark, mid_root).select("doc_id", "text"))


def test_odd_rows_and_a_large_group(spark):
    rng = random.Random(3)
    base = [f"w{rng.randrange(10 ** 6)}" for _ in range(120)]
    rows = [(i, t) for i, t in enumerate([None, "", " \n", "One two", "one TWO", "a b c d e", "a b c d e f", "x " * 5000, "\xc4 b", "\xe4 b"])]
    rows += [(None, "one two"), (3, "One two")]
    for i in range(300):
        words = list(base)
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = f"v{i}"
        rows.append((100 + i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    check(docs)
    left = drop_near_copies(docs)
    assert left.columns == docs.columns and 10 <= left.count() < 60
    assert near_duplicate_report(docs.limit(0)).count() == 0


def test_documents_of_shared_passages(spark):
    # Made-up pages of a common template and three passages. No two of the first 1,600 share more than one
    # passage; each of the others shares two with one of them, which is its only near-duplicate.
    rng = random.Random(5)
    words = lambda n: " ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(n))
    template, pools = [words(70) for _ in range(4)], [[words(40) for _ in range(40)] for _ in range(3)]
    page = lambda *passages: " ".join(part for pair in zip(template, [*passages, ""]) for part in pair)
    chosen = [(i, j, (i + j) % 40) for i in range(40) for j in range(40)]
    rows = [(k, page(*(pool[c] for pool, c in zip(pools, at)))) for k, at in enumerate(chosen)]
    twins = {1600 + k: 41 * k for k in range(40)}
    rows += [(k, page(pools[0][chosen[of][0]], pools[1][chosen[of][1]], words(40))) for k, of in twins.items()]
    found = near_duplicate_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found if r.doc_id != r.component_id} == twins
