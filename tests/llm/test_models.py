"""Gradients against differences, held-out quality, and word counts against plain Python."""

import math
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from pathlytics.llm import gru, jobs, language_model, toxicity
from pathlytics.llm.tables import read_documents
from tests.conftest import data_dir

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
ODD = [None, "", " \n", "word", "\U0001f600 é " * 3, "x " * 30000, "y" * 100000]


def test_recurrent_gradients():
    random = np.random.default_rng(0)
    inputs, weights, start = random.normal(size=(5, 3, 12)), random.normal(size=(4, 12)), np.zeros((3, 4))
    mask, aim = (random.random((5, 3)) < 0.7).astype(float), random.normal(size=(5, 3, 4))
    loss = lambda: float((gru.forward(inputs, start, weights, mask)[0] * aim).sum())
    by_input, by_weight = gru.backward(aim, gru.forward(inputs, start, weights, mask)[1])
    for array, grad in ((inputs, by_input), (weights, by_weight)):
        for at in zip(*(random.integers(0, n, 12) for n in array.shape)):
            array[at] += 1e-2
            up = loss()
            array[at] -= 2e-2
            slope = (up - loss()) / 2e-2
            array[at] += 1e-2
            assert abs(slope - grad[at]) < 2e-2 * max(1, abs(slope))


def test_toxic_held_out_documents(spark):
    root = data_dir("sf0.1")  # the smaller tables hold out four toxic documents only
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    rows = jobs.toxicity_job(spark, root).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and r.predicted == (r.score >= 0.5) for r in rows)
    own = [(r.score, labels[r.doc_id]) for r in rows if r.held_out and r.doc_id in labels]
    pairs = [(a > b) + (a == b) / 2 for a, x in own if x for b, y in own if not y]
    assert sum(pairs) / len(pairs) > 0.85


def test_toxicity_of_odd_rows(spark):
    docs = spark.createDataFrame([*enumerate(ODD), (None, "lost"), (3, "word")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(8)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        rows = toxicity.score_documents(docs, known).collect()
        assert len(rows) == len(ODD) + 2 and all(0 <= r.score <= 1 for r in rows)
    assert toxicity.score_documents(docs.limit(0), labels).count() == 0


def words(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER)), None]


def check_counts(docs, rows):
    texts = docs.collect()
    out = lambda doc_id: doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2
    seen = Counter(w for r in texts if not out(r.doc_id) for w in words(r.text))
    total, size = seen.total(), math.log10(seen.total() + len(seen) + 1)
    want = sorted(((r.doc_id, out(r.doc_id), len(t), sum(seen[w] > 0 for w in t), total, sum(math.log10(seen[w] + 1) - size for w in t))
                   for r in texts for t in [words(r.text)]), key=repr)
    found = sorted(((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in rows), key=repr)
    assert [r[:5] for r in found] == [r[:5] for r in want]
    assert np.allclose([r[5] for r in found], [r[5] for r in want])


def test_language_model_beats_word_counts(spark, mid_root):
    docs = read_documents(spark, mid_root).select("doc_id", "text")
    rows = language_model.score_documents(docs).collect()
    check_counts(docs, rows)
    own = [r for r in rows if r.held_out]
    assert sum(r.score for r in own) > sum(r.base_score for r in own)


def test_rare_counts_are_joined(spark, monkeypatch):
    monkeypatch.setattr(language_model, "HEAD_WORDS", 3)
    docs = spark.createDataFrame([*enumerate(ODD), (None, "Word lost"), (3, "word"), *[(i, f"a b{i % 7} c{i}") for i in range(20, 60)]],
                                 "doc_id long, text string")
    check_counts(docs, language_model.score_documents(docs).collect())
    assert language_model.score_documents(docs.where(F.lit(False))).count() == 0


def test_chances_sum_to_one():
    counts = language_model.Counts(np.arange(10, 16, dtype=np.uint64), np.array([9, 5, 4, 2, 1, 1]), 22, 6)
    model = language_model.LanguageModel(counts)
    after = np.arange(language_model.VOCABULARY + 1)[None, :]
    chances, _ = model.window(np.zeros_like(after), after, np.ones((after.size, language_model.SIZE), np.float32))
    assert abs(np.exp(chances).sum() - 1) < 1e-4
