"""Log-likelihood of whole documents from a gated recurrent language model.

Word counts over all training documents give the vocabulary, its classes and the
chances of rare words. A recurrent layer predicts the class of the next word and
then the word within it, so a step computes two short softmaxes instead of one
over all words. Words outside the vocabulary form one class, in which a word has
its smoothed share of that class's corpus count. States are carried from window
to window, so that a document is scored as one sequence, however long.

Training is truncated back-propagation in numpy: a short start on a few documents
gives common weights, then every part of the corpus refines a copy on all its
training documents, and the copies are averaged.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pathlytics.llm.gru import Adagrad, backward, forward
from pathlytics.llm.hashing import WordHasher
from pathlytics.llm.tables import keep
from pathlytics.llm.words import BATCH, batches_of_texts

SIZE = 16
CLASSES, CLASS_WORDS = 32, 64
VOCABULARY = CLASSES * CLASS_WORDS
# Counts of this many words go to every task; those of rarer words are joined.
HEAD_WORDS = 100_000
WINDOW = 32
TEXTS_IN_STEP = 250
START_TEXTS = 500
END = np.uint64(1)  # stands for the end of a text among the word hashes


def held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))


@dataclass
class Counts:
    """Frequent words (hash and count, most frequent first) and the totals of all words."""

    words: np.ndarray
    counts: np.ndarray
    tokens: int
    types: int

    def __post_init__(self):
        self.order = np.argsort(self.words)
        self.sorted = self.words[self.order]
        self.rare_tokens = self.tokens - int(self.counts[:VOCABULARY].sum())
        self.rare_types = max(0, self.types - VOCABULARY)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Rank of each word, or the number of frequent words where it is none of them."""
        if not len(self.words):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.sorted, hashes), len(self.words) - 1)
        return np.where(self.sorted[at] == hashes, self.order[at], len(self.words))


def token_hashes(hasher: WordHasher, texts: list[str]) -> list[np.ndarray]:
    """Word hashes of each text with its end behind them."""
    return [np.append(words[a:b], END) for _, words, firsts in hasher.blocks(texts) for a, b in zip(firsts, firsts[1:])]


def count_words(docs: DataFrame) -> DataFrame:
    """``word, n`` over all whole texts, ends of texts included."""

    def run(batches):
        hasher = WordHasher()
        for _, texts in batches_of_texts(batches):
            words, number = np.unique(np.concatenate(token_hashes(hasher, texts)), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(number)], names=["word", "n"])

    return docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


class LanguageModel:
    def __init__(self, counts: Counts, params: dict[str, np.ndarray] | None = None):
        self.counts = counts
        if params:
            self.params = params
            return
        random = np.random.default_rng(3)
        draw = lambda *shape: random.normal(0, 0.1, shape).astype(np.float32)
        known = np.zeros(VOCABULARY)
        known[:len(counts.counts[:VOCABULARY])] = counts.counts[:VOCABULARY]
        share = np.log(np.append(known.reshape(CLASSES, -1).sum(axis=1), counts.rare_tokens) + 1)
        self.params = {"table": draw(VOCABULARY + 1, 3 * SIZE), "state": draw(SIZE, 3 * SIZE), "class": draw(SIZE, CLASSES + 1),
                       "class_bias": share.astype(np.float32), "word": draw(CLASSES, SIZE, CLASS_WORDS),
                       "word_bias": np.log(known.reshape(CLASSES, -1) + 0.5).astype(np.float32)}

    def window(self, before: np.ndarray, after: np.ndarray, state: np.ndarray, learner: Adagrad | None = None):
        """Natural-log chances of the words ``after`` (steps, texts; -1 behind a text's end), and the next state."""
        p = self.params
        states, cache = forward(p["table"][before], state, p["state"])
        real = np.flatnonzero(after.ravel() >= 0)
        flat, target = states.reshape(-1, SIZE)[real], after.ravel()[real]
        classes = np.minimum(target // CLASS_WORDS, CLASSES)
        logits = flat @ p["class"] + p["class_bias"]
        logits -= logits.max(axis=1, keepdims=True)
        chance = np.exp(logits)
        total = chance.sum(axis=1, keepdims=True)
        every = np.arange(len(real))
        out = logits[every, classes] - np.log(total[:, 0])
        if learner:
            error = chance / total
            error[every, classes] -= 1
            scale = np.float32(1 / max(1, len(real)))
            to_flat, changes = error @ p["class"].T, {"class": flat.T @ error * scale, "class_bias": error.sum(axis=0) * scale}
            word_change, bias_change = np.zeros_like(p["word"]), np.zeros_like(p["word_bias"])
        order = np.argsort(classes, kind="stable")
        bounds = np.searchsorted(classes[order], np.arange(CLASSES + 1))
        for k in range(CLASSES):
            own = order[bounds[k]:bounds[k + 1]]
            if len(own):
                logits = flat[own] @ p["word"][k] + p["word_bias"][k]
                logits -= logits.max(axis=1, keepdims=True)
                chance = np.exp(logits)
                total, word = chance.sum(axis=1, keepdims=True), target[own] % CLASS_WORDS
                out[own] += logits[np.arange(len(own)), word] - np.log(total[:, 0])
                if learner:
                    error = chance / total
                    error[np.arange(len(own)), word] -= 1
                    to_flat[own] += error @ p["word"][k].T
                    word_change[k], bias_change[k] = flat[own].T @ error * scale, error.sum(axis=0) * scale
        if learner:
            grads = np.zeros((states.shape[0] * states.shape[1], SIZE), np.float32)
            grads[real] = to_flat * scale
            inputs, changes["state"] = backward(grads.reshape(states.shape), cache)
            learner.step_rows("table", before.ravel(), inputs.reshape(-1, 3 * SIZE))
            for name, value in (changes | {"word": word_change, "word_bias": bias_change}).items():
                learner.step(name, value)
        chances = np.zeros(after.size)
        chances[real] = out
        return chances.reshape(after.shape), states[-1]

    def run(self, texts: list[np.ndarray], learner: Adagrad | None = None) -> np.ndarray:
        """Sum of the log chances of each text (arrays of word ranks), without what rare words cost within their class."""
        scores = np.zeros(len(texts))
        by_length = sorted(range(len(texts)), key=lambda k: -len(texts[k]))
        step = TEXTS_IN_STEP if learner else len(texts) or 1
        for first in range(0, len(texts), step):
            group = by_length[first:first + step]
            lengths = np.array([len(texts[k]) for k in group])
            state = np.zeros((len(group), SIZE), np.float32)
            last = np.full(len(group), min(int(self.counts.find(np.array([END]))[0]), VOCABULARY))
            for at in range(0, int(lengths[0]), WINDOW):
                active = int(np.searchsorted(-lengths, -at))
                steps = min(WINDOW, int(lengths[0]) - at)
                after = np.full((steps, active), -1, np.int64)
                for k, text in enumerate(group[:active]):
                    part = texts[text][at:at + steps]
                    after[:len(part), k] = part
                before = np.concatenate([last[None, :active], np.maximum(after[:-1], 0)])
                chances, state = self.window(before, after, state[:active], learner)
                scores[group[:active]] += chances.sum(axis=0)
                last = np.maximum(after[-1], 0)
        return scores


def _ranks(counts: Counts, tokens: list[np.ndarray]) -> list[np.ndarray]:
    """Ranks within the vocabulary, with one rank for all rare words."""
    flat = np.minimum(counts.find(np.concatenate(tokens)), VOCABULARY)
    if len(counts.words) < VOCABULARY:
        flat[flat >= len(counts.words)] = VOCABULARY
    return np.split(flat, np.cumsum([len(t) for t in tokens])[:-1])


def train(docs: DataFrame, counts: Counts) -> dict[str, np.ndarray]:
    """Weights averaged over copies that each learned from one part of all ``docs``."""
    model, hasher = LanguageModel(counts), WordHasher()
    start = [r.text or "" for r in docs.orderBy(F.xxhash64("doc_id"), "doc_id").select("text").limit(START_TEXTS).collect()]
    if not start:
        return model.params
    model.run(_ranks(counts, token_hashes(hasher, start)), Adagrad(model.params, 0.05))
    shared = docs.sparkSession.sparkContext.broadcast((counts, model.params))

    def refine(batches):
        counts, params = shared.value
        own = LanguageModel(counts, {name: p.copy() for name, p in params.items()})
        learner, hasher, seen = Adagrad(own.params, 0.02), WordHasher(), 0
        for batch in batches:
            # Whole batches, so that texts that learn in step are about as long as each other.
            texts = [text or "" for text in batch.column("text").to_pylist()]
            seen += len(texts)
            if texts:
                own.run(_ranks(counts, token_hashes(hasher, texts)), learner)
        if seen:
            flat = np.concatenate([p.ravel() for p in own.params.values()]).astype(np.float64)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat * seen), pa.array(np.full(len(flat), seen))],
                                             names=["place", "value", "weight"])

    merged = (docs.select("text").mapInArrow(refine, "place long, value double, weight long")
              .groupBy("place").agg((F.sum("value") / F.sum("weight")).alias("value")).toPandas().sort_values("place").value.to_numpy(np.float32))
    parts = np.split(merged, np.cumsum([p.size for p in model.params.values()])[:-1])
    return {name: part.reshape(p.shape) for (name, p), part in zip(model.params.items(), parts)}


def score_documents(docs: DataFrame) -> DataFrame:
    """Log-likelihood of every whole text under the model and under plain word counts.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``, both scores in log10. Documents whose id's crc32 modulo 7 is 2 are
    held out of all counts and training. A null or empty text is one end token.
    Every row stays, whatever its id; an empty table gives an empty one.
    """
    training = docs.where(~held_out()).select("doc_id", "text")
    counted = keep(count_words(training), "word-counts")
    tokens, types = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    head = counted.orderBy(F.desc("n"), "word").limit(HEAD_WORDS).toPandas()
    counts = Counts(head.word.to_numpy(np.int64).view(np.uint64), head.n.to_numpy(np.int64), tokens, types)
    shared = docs.sparkSession.sparkContext.broadcast((counts, train(training, counts)))

    def run(batches):
        counts, params = shared.value
        model, hasher = LanguageModel(counts, params), WordHasher()
        known_counts = np.append(counts.counts, 0)
        for batch in batches:
            texts = [text or "" for text in batch.column("text").to_pylist()]
            tokens = [t for at in range(0, len(texts), BATCH) for t in token_hashes(hasher, texts[at:at + BATCH])]
            if not tokens:
                continue
            score = model.run(_ranks(counts, tokens)) / np.log(10)
            found, rest = [], []
            for own in tokens:
                rank = counts.find(own)
                count, rare = known_counts[rank], (rank >= VOCABULARY) & (rank < len(counts.words))
                logs = np.log10(count + 1.0)
                found.append((len(own), int((count > 0).sum()), logs.sum(), int(((rank >= VOCABULARY) | (count == 0)).sum()), logs[rare].sum()))
                rest.append(own[count == 0].view(np.int64))
            lengths, known, logs, n_rare, rare_logs = zip(*found)
            yield pa.RecordBatch.from_arrays(
                [batch.column("_row"), batch.column("doc_id"), batch.column("held_out"), pa.array(lengths, pa.int64()), pa.array(known, pa.int64()),
                 pa.array(logs), pa.array(n_rare, pa.int64()), pa.array(score + np.array(rare_logs)), pa.array(rest, pa.list_(pa.int64()))],
                names=["row", "doc_id", "held_out", "n_tokens", "known", "logs", "n_rare", "score", "rest"])

    numbered = docs.select(F.monotonically_increasing_id().alias("_row"), F.col("doc_id").cast("long"), "text", held_out().alias("held_out"))
    scored = keep(numbered.mapInArrow(run, "row long, doc_id long, held_out boolean, n_tokens long, known long, logs double, "
                                           "n_rare long, score double, rest array<long>"), "scored")
    # Words too rare for the shared counts: their counts are joined and summed up by document.
    tail = (scored.select("row", F.explode("rest").alias("word")).join(counted, "word")
            .groupBy("row").agg(F.count("*").alias("tail_known"), F.sum(F.log10(F.col("n") + 1)).alias("tail_logs")))
    tail_logs = F.coalesce("tail_logs", F.lit(0.0))
    return scored.drop("rest").join(tail, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("known") + F.coalesce("tail_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + tail_logs - F.col("n_tokens") * float(np.log10(tokens + types + 1))).alias("base_score"),
        (F.col("score") + tail_logs - F.col("n_rare") * float(np.log10(counts.rare_tokens + counts.rare_types + 1))).alias("score"))
