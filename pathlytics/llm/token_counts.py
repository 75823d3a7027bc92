"""Exact token counts of every prefix of a text.

How many tokens ``text[:i]`` has follows from a shorter prefix: the count up to
the last finished word, plus the tokens of the part of the word that ``i`` has
reached. The counts of a word's own prefixes are worked out once for all texts;
in a long word, such as a text without spaces, each follows from that of the
prefix without its last token.
With the whole array at hand, the count of a text, a cut at a token budget and
the count after a cut are look-ups; nothing is encoded again.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from pathlytics.llm.piece_codec import BPE, MARKER, NORMAL, USER_DEFINED, pieces_keep_letters_apart, words_are_separate
from pathlytics.llm.words import WordTable, batches_of_texts, marker_words

LETTERS = regex.compile(r"\p{L}+")
# Words up to this length have their prefixes encoded one by one.
SHORT_WORD = 64


class PrefixWalk:
    """Token counts of every prefix of a text under a BPE model, in time proportional to its length.

    A prefix without its last token is encoded as it would be by itself. So the
    last token of a prefix is the one that stays apart from the last token before it.
    """

    def __init__(self, pieces: dict[str, float]):
        self.scores, self.longest = pieces, max(map(len, pieces))
        self.stay_apart = lru_cache(1 << 20)(lambda left, right: self.merge(left + right) == [left, right])

    def merge(self, text: str) -> list[str]:
        """The tokens of a short text: the best-scored pair is joined first, the leftmost of equal ones."""
        parts = list(text)
        while True:
            pairs = [(-self.scores[a + b], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not pairs:
                return parts
            at = min(pairs)[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def counts(self, text: str) -> np.ndarray:
        """The number of tokens of ``text[:i]`` at ``i``; a character without a piece counts as its bytes."""
        counts, last = np.zeros(len(text) + 1, np.int32), [""] * (len(text) + 1)
        for end in range(1, len(text) + 1):
            for start in range(max(0, end - self.longest), end):
                token = text[start:end]
                if (token in self.scores or start == end - 1) and (start == 0 or self.stay_apart(last[start], token)):
                    break
            last[end] = token
            counts[end] = counts[start] + (1 if token in self.scores else len(token.encode()))
        return counts


class PrefixCounter:
    """Prefix counts for a SentencePiece model whose pieces stay within words."""

    def __init__(self, data: bytes):
        if not words_are_separate(data):
            raise ValueError("prefix counts need a model with marked words, kept spaces and no piece across words")
        self.model = SentencePieceProcessor(model_proto=data)
        # The space that opens a word is a token of its own until a letter follows.
        self.open_word = np.int32(len(self.model.encode("a ")) - len(self.model.encode("a"))).tobytes()
        self.split_letters = pieces_keep_letters_apart(data)
        proto = ModelProto.FromString(data)
        can_walk = proto.trainer_spec.model_type == BPE and proto.trainer_spec.byte_fallback and all(p.type != USER_DEFINED for p in proto.pieces)
        self.walk = PrefixWalk({p.piece: p.score for p in proto.pieces if p.type == NORMAL}) if can_walk else None
        self.words = WordTable(self._word_prefixes)

    def _prefixes(self, chunks: Iterable[str], before: str = "") -> dict[str, np.ndarray]:
        """For each chunk the tokens that its first character, its first two, and so on add to those of ``before``."""
        chunks = list(set(chunks))
        prefixes = [before + chunk[:k] for chunk in chunks for k in range(1, len(chunk) + 1)]
        distinct = list(set(prefixes))
        known = dict(zip(distinct, map(len, self.model.encode(distinct, num_threads=1))))
        counts = np.fromiter(map(known.__getitem__, prefixes), np.int32, len(prefixes)) - np.int32(len(self.model.encode(before)))
        ends = np.cumsum([len(chunk) for chunk in chunks], dtype=np.int64).tolist()
        return {chunk: counts[start:end] for chunk, start, end in zip(chunks, [0, *ends], ends)}

    def _word_prefixes(self, words: list[str]) -> list[bytes]:
        """For each word the token counts after its opening space, its first character, its second, and so on."""
        short = [word for word in words if len(word) <= SHORT_WORD or not self.walk]
        known = dict(zip(short, self._short_word_prefixes(short)))
        return [known[word] if word in known else self.walk.counts(MARKER + word.replace(" ", MARKER))[1:].tobytes() for word in words]

    def _short_word_prefixes(self, words: list[str]) -> list[bytes]:
        """The same by encoding every prefix.

        Where no piece joins a letter with anything else, a word's leading letters
        and the signs behind them are counted apart: there are far fewer of each.
        """
        leading = [LETTERS.match(word) if self.split_letters else None for word in words]
        cuts = [match.end() if match else len(word) for match, word in zip(leading, words)]
        heads = self._prefixes(word[:cut] for cut, word in zip(cuts, words))
        tails = self._prefixes((word[cut:] for cut, word in zip(cuts, words)), before="a")
        out = []
        for word, cut in zip(words, cuts):
            head = heads[word[:cut]]
            out.append(self.open_word + head.tobytes() + ((tails[word[cut:]] + head[-1]).tobytes() if cut < len(word) else b""))
        return out

    def count(self, texts: list[str]) -> list[np.ndarray]:
        """For each text an array with the token count of ``text[:i]`` at ``i``, from 0 to its length."""
        split = [marker_words(text) for text in texts]
        known, out = self.words.of(split), []
        for words in split:
            if not words:
                out.append(np.zeros(1, np.int32))
                continue
            counts = np.frombuffer(b"".join(map(known.__getitem__, words)), np.int32).copy()
            sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
            totals = counts[np.cumsum(sizes) - 1]
            counts += np.repeat(np.cumsum(totals, dtype=np.int32) - totals, sizes)
            counts[0] = 0  # the first word has no space before it
            out.append(counts)
        return out


@cache
def load_counter(data: bytes) -> PrefixCounter:
    """One counter for each worker process, which keeps the words that it has seen."""
    return PrefixCounter(data)


def longest_prefix(counts: np.ndarray, budget: int) -> int:
    """The length of the longest prefix of at most ``budget`` tokens (a further letter can join tokens, so counts may fall)."""
    return int(np.flatnonzero(counts <= budget)[-1])


def count_tokens(docs: DataFrame, model: bytes, limit: int = 4096, with_prefixes: bool = False) -> DataFrame:
    """Token counts of every whole text.

    Returns ``doc_id, n_bytes, n_tokens, over_limit, fits``: ``fits`` is the
    number of characters that can stay so that the text has at most ``limit``
    tokens. ``prefix_counts`` is added if asked for. Null and empty texts have no
    tokens; every row stays, whatever its id.
    """
    names = ["doc_id", "n_bytes", "n_tokens", "over_limit", "fits", *(["prefix_counts"] if with_prefixes else [])]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        counter = load_counter(shared.value)
        for part, texts in batches_of_texts(batches):
            counts = counter.count(texts)
            totals = np.array([c[-1] for c in counts], dtype=np.int64)
            columns = [part.column("doc_id"), pa.array([len(t.encode()) for t in texts], pa.int64()), pa.array(totals),
                       pa.array(totals > limit), pa.array([longest_prefix(c, limit) for c in counts], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns + ([pa.array(counts, pa.list_(pa.int32()))] if with_prefixes else []), names=names)

    schema = "doc_id long, n_bytes long, n_tokens long, over_limit boolean, fits long" + ", prefix_counts array<int>" * with_prefixes
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)
