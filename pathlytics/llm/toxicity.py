"""Toxicity scores from a bidirectional gated recurrent network.

A text is read in overlapping windows. Each word enters by its own embedding and
by those of its first and last characters; one recurrent layer reads the window
forwards, one backwards, attention pools their states, and a text is as toxic as
its worst window. The network is trained in numpy on a bounded, balanced sample
of labelled documents and then scores every window of every text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathlytics.llm.gru import Adagrad, backward, forward, sigmoid
from pathlytics.llm.hashing import WordHasher
from pathlytics.llm.words import batches_of_texts

WINDOW, STRIDE = 32, 16
SIZE = 8
EDGE_ROWS = 1 << 12
# Words need this many training texts for an embedding of their own; the others share one.
WORD_TEXTS = 3
SLOTS = 1 << 20
SAMPLE = {0: 1500, 1: 500}
# Texts that training reads, each as often as it takes to reach this number.
TEXTS_READ = 8000
BATCH_TEXTS = 32


class Reader:
    """Turns texts into windows of table rows; ``vocabulary`` holds the hashes of the words with their own rows."""

    def __init__(self, vocabulary: np.ndarray):
        self.hasher, self.vocabulary = WordHasher(), np.concatenate([np.zeros(1, np.uint64), vocabulary])
        self.slots = np.zeros(SLOTS, np.int32)
        self.slots[self.vocabulary % np.uint64(SLOTS)] = np.arange(len(self.vocabulary))

    def rows(self, words: np.ndarray) -> np.ndarray:
        heads, tails = self.hasher.edges
        own = self.slots[words % np.uint64(SLOTS)]
        own = np.where(self.vocabulary[own] == words, own, 0)
        return np.stack([heads % np.uint64(EDGE_ROWS), tails % np.uint64(EDGE_ROWS) + np.uint64(EDGE_ROWS),
                         own + 2 * EDGE_ROWS], axis=1).astype(np.int32)


def frequent_words(texts: list[str]) -> np.ndarray:
    """Hashes of the words that stand in at least ``WORD_TEXTS`` of the texts."""
    seen = [np.unique(words[a:b]) for _, words, firsts in WordHasher().blocks(texts) for a, b in zip(firsts, firsts[1:])]
    words, number = np.unique(np.concatenate([np.empty(0, np.uint64), *seen]), return_counts=True)
    return words[number >= WORD_TEXTS]


def read_windows(reader: Reader, texts: list[str], stride: int = STRIDE):
    """For runs of texts: table rows of each window's words (words, windows, 3), which are real, and each window's text.

    Windows start every ``stride`` words until the text is covered; a text without
    words has one empty window.
    """
    for first, words, firsts in reader.hasher.blocks(texts):
        ids = reader.rows(words)
        lengths = np.diff(firsts)
        number = 1 + np.maximum(0, -(-(lengths - WINDOW) // stride))
        owner = np.repeat(np.arange(len(lengths)), number)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(number) - number, number)
        at = (firsts[:-1][owner] + within * stride) + np.arange(WINDOW)[:, None]
        real = at < firsts[1:][owner]
        rows = ids[np.where(real, at, 0)] if len(ids) else np.zeros((*at.shape, 3), np.int32)
        yield rows, real.astype(np.float32), owner + first


class ToxicityModel:
    def __init__(self, words: int = 0, params: dict[str, np.ndarray] | None = None, seed: int = 11):
        random = np.random.default_rng(seed)
        draw = lambda scale, *shape: random.normal(0, scale, shape).astype(np.float32)
        self.params = params or {
            "table": draw(0.05, 2 * EDGE_ROWS + 1 + words, 6 * SIZE), "ahead": draw(0.2, SIZE, 3 * SIZE), "back": draw(0.2, SIZE, 3 * SIZE),
            "attend": draw(0.2, 2 * SIZE), "out": draw(0.2, 2 * SIZE), "bias": np.zeros(1, np.float32)}

    def logits(self, rows: np.ndarray, real: np.ndarray):
        """One logit per window, and what the training step needs."""
        p, start = self.params, np.zeros((real.shape[1], SIZE), np.float32)
        inputs = p["table"][rows[..., 0]]
        inputs += p["table"][rows[..., 1]]
        inputs += p["table"][rows[..., 2]]
        ahead, one = forward(inputs[..., :3 * SIZE], start, p["ahead"], real)
        back, two = forward(inputs[::-1, :, 3 * SIZE:], start, p["back"], real[::-1])
        states = np.concatenate([ahead, back[::-1]], axis=2)
        weight = np.exp(np.clip(states @ p["attend"], -30, 30)) * real
        weight /= weight.sum(axis=0) + 1e-9
        pooled = np.einsum("tb,tbh->bh", weight, states)
        return pooled @ p["out"] + p["bias"][0], (one, two, states, weight, pooled)

    def train_step(self, learner: Adagrad, rows: np.ndarray, real: np.ndarray, owner: np.ndarray, labels: np.ndarray) -> None:
        """One step on whole texts; a text's loss is that of a soft maximum over its windows."""
        p = self.params
        logit, (one, two, states, weight, pooled) = self.logits(rows, real)
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        which = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(owner)))
        share = np.exp(logit - np.maximum.reduceat(logit, starts)[which])
        share /= np.add.reduceat(share, starts)[which]
        text_logit = np.add.reduceat(share * logit, starts)
        error = (sigmoid(text_logit) - labels) / len(labels)
        grad = (share * (1 + logit - text_logit[which]) * error[which]).astype(np.float32)
        to_pooled = grad[:, None] * p["out"]
        to_score = weight * np.einsum("tbh,bh->tb", states - pooled, to_pooled)
        to_states = weight[..., None] * to_pooled + to_score[..., None] * p["attend"]
        ahead, ahead_weights = backward(to_states[..., :SIZE], one)
        back, back_weights = backward(to_states[::-1, :, SIZE:], two)
        inputs = np.concatenate([ahead, back[::-1]], axis=2)
        steps = {"out": pooled.T @ grad, "bias": grad.sum(keepdims=True), "attend": np.einsum("tb,tbh->h", to_score, states),
                 "ahead": ahead_weights, "back": back_weights}
        used = real > 0
        learner.step_rows("table", rows[used].T.ravel(), np.tile(inputs[used], (3, 1)))
        for name, value in steps.items():
            learner.step(name, value)


def train(texts: list[str], labels: list[int], texts_read: int = TEXTS_READ) -> tuple[ToxicityModel, np.ndarray]:
    """Fit a model to labelled texts, whose every word is read; also gives its vocabulary."""
    vocabulary, random = frequent_words(texts), np.random.default_rng(1)
    model, reader = ToxicityModel(len(vocabulary)), Reader(vocabulary)
    learner, target = Adagrad(model.params, 0.05), np.array(labels, np.float32)
    for _ in range(-(-texts_read // len(texts)) if texts else 0):
        order = random.permutation(len(texts))
        for at in range(0, len(order), BATCH_TEXTS):
            chosen = order[at:at + BATCH_TEXTS]
            for rows, real, owner in read_windows(reader, [texts[k] for k in chosen], WINDOW):
                model.train_step(learner, rows, real, owner, target[chosen][np.unique(owner)])
    return model, vocabulary


def score_texts(model: ToxicityModel, reader: Reader, texts: list[str]) -> np.ndarray:
    out = np.full(len(texts), -np.inf, np.float32)
    for rows, real, owner in read_windows(reader, texts):
        for at in range(0, len(owner), 4096):
            part = slice(at, at + 4096)
            np.maximum.at(out, owner[part], model.logits(rows[:, part], real[:, part])[0])
    return sigmoid(out.astype(np.float64))


def score_documents(docs: DataFrame, labels: DataFrame, sample: dict[int, int] = SAMPLE) -> DataFrame:
    """Toxicity of every whole text: ``doc_id, held_out, score, predicted``.

    ``labels`` (``doc_id, toxic``) is used only where crc32 of the id modulo 5 is
    not 0; the texts of at most ``sample[label]`` labelled ids, chosen by hash,
    are sent to the driver for training. Null and empty texts get the score of a
    text without words. Every row stays; without usable labels, or with one label
    only, the model follows what there is.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    known = labels.where("toxic in (0, 1)").select(F.col("doc_id").cast("long"), "toxic").where(~held_out)
    # Only ids and labels are sorted; the few texts are then fetched in one scan.
    chosen = [r for label, most in sample.items() for r in known.where(F.col("toxic") == label).distinct().orderBy(F.xxhash64("doc_id"), "doc_id")
              .limit(most).collect()]
    sampled = docs.sparkSession.createDataFrame(chosen, "doc_id long, toxic int")
    rows = docs.select("doc_id", "text").join(F.broadcast(sampled), "doc_id").groupBy("doc_id", "toxic").agg(F.min("text").alias("text")).collect()
    rows.sort(key=lambda r: (r.doc_id, r.toxic))
    model, vocabulary = train([r.text or "" for r in rows], [r.toxic for r in rows])
    shared = docs.sparkSession.sparkContext.broadcast((model.params, vocabulary))

    def run(batches):
        own, reader = ToxicityModel(params=shared.value[0]), Reader(shared.value[1])
        for part, texts in batches_of_texts(batches):
            score = score_texts(own, reader, texts)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("held_out"), pa.array(score),
                                              pa.array((score >= 0.5).astype(np.int32))], names=["doc_id", "held_out", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long"), "text", held_out.alias("held_out")).mapInArrow(
        run, "doc_id long, held_out boolean, score double, predicted int")
