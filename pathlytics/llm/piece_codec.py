"""SentencePiece models run by the tokenizers library.

The model's protobuf is parsed and its parts are rebuilt: the normaliser with its
character map, the word marker, the scored pieces and the byte fallback. Unigram
models keep their scores. BPE models need merge rules, which follow from the
pieces: each pair of pieces that joins into another one, best score first.
"""

from __future__ import annotations

import os
import zlib
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto
from tokenizers import Regex, Tokenizer, decoders, models, normalizers

from pathlytics.llm.words import WordTable, batches_of_texts, marker_words

MARKER = "▁"
NORMAL, USER_DEFINED, BYTE = 1, 4, 6
UNIGRAM, BPE = 1, 2


def _merges(pieces: list, ids: dict[str, int]) -> list[tuple[str, str]]:
    ranked = []
    for piece in pieces:
        if piece.type == NORMAL:
            text = piece.piece
            ranked += [(-piece.score, ids[text[:k]], ids[text[k:]], text[:k], text[k:])
                       for k in range(1, len(text)) if text[:k] in ids and text[k:] in ids]
    return [(left, right) for *_, left, right in sorted(ranked)]


@cache
def load_tokenizer(data: bytes) -> Tokenizer:
    """A tokenizer with the ids of the serialized SentencePiece model."""
    proto = ModelProto.FromString(data)
    pieces, kind, rules = list(proto.pieces), proto.trainer_spec.model_type, proto.normalizer_spec
    fallback, unknown = proto.trainer_spec.byte_fallback, proto.trainer_spec.unk_id
    if kind == UNIGRAM:
        model = models.Unigram([(p.piece, p.score) for p in pieces], unknown, fallback)
    elif kind == BPE:
        ids = {p.piece: k for k, p in enumerate(pieces)}
        model = models.BPE(ids, _merges(pieces, {p: k for p, k in ids.items() if pieces[k].type == NORMAL}),
                           unk_token=pieces[unknown].piece, fuse_unk=True, byte_fallback=fallback)
    else:
        raise ValueError("only unigram and BPE models can be rebuilt")
    tokenizer = Tokenizer(model)
    steps = [normalizers.Precompiled(rules.precompiled_charsmap)] if rules.precompiled_charsmap else []
    if rules.remove_extra_whitespaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    steps += [normalizers.Prepend(MARKER)] if rules.add_dummy_prefix else []
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARKER)])
    tokenizer.decoder = decoders.Sequence([decoders.Replace(MARKER, " "), decoders.ByteFallback(), decoders.Fuse(),
                                           *([decoders.Strip(" ", 1, 0)] if rules.add_dummy_prefix else [])])
    return tokenizer


@cache
def words_are_separate(data: bytes) -> bool:
    """Whether a text's ids are those of its words: marked words, spaces kept, no piece that runs on into the next word."""
    proto = ModelProto.FromString(data)
    rules = proto.normalizer_spec
    crossing = any(MARKER in p.piece.lstrip(MARKER) for p in proto.pieces)
    return bool(rules.add_dummy_prefix and not rules.remove_extra_whitespaces and not rules.precompiled_charsmap and not crossing)


@cache
def pieces_keep_letters_apart(data: bytes) -> bool:
    """Whether no piece joins a letter with anything else but the marker before it."""
    letter = regex.compile(r"\p{L}")
    joined = [p.piece.lstrip(MARKER) for p in ModelProto.FromString(data).pieces if p.type in (NORMAL, USER_DEFINED)]
    return all(len(letter.findall(piece)) in (0, len(piece)) for piece in joined)


class Encoder:
    """Encodes batches of texts with all cores that the task has."""

    def __init__(self, data: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "true"
        self.tokenizer, self.by_word = load_tokenizer(data), words_are_separate(data)
        # An empty word is a space at the end of a text, which only its marker stands for.
        self.last_space = self.tokenizer.encode("a ").ids[len(self.tokenizer.encode("a").ids):]
        self.words = WordTable(self._word_ids)
        proto = ModelProto.FromString(data)
        self.opening_space = proto.normalizer_spec.add_dummy_prefix
        self.bytes_of = [bytes([int(p.piece[1:-1], 16)]) if p.type == BYTE else p.piece.replace(MARKER, " ").encode() for p in proto.pieces]

    def _word_ids(self, words: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(words)
        return [np.array(e.ids if word else self.last_space, "<u4").tobytes() for word, e in zip(words, encoded)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if not self.by_word:
            return [np.array(e.ids if t else [], "<u4") for t, e in zip(texts, self.tokenizer.encode_batch_fast(texts))]
        split = [marker_words(t) for t in texts]
        known = self.words.of(split)
        return [np.frombuffer(b"".join(map(known.__getitem__, words)), "<u4") for words in split]

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        """The texts of the ids, put together from the bytes of each piece."""
        texts = [b"".join(map(self.bytes_of.__getitem__, x.tolist())) for x in ids]
        return [(t[1:] if self.opening_space and t[:1] == b" " else t).decode(errors="replace") for t in texts]


@cache
def load_encoder(data: bytes) -> Encoder:
    """One encoder for each worker process, which keeps the words that it has seen."""
    return Encoder(data)


@cache
def load_library(data: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=data)


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """Token ids of every whole text, decoded again and compared with the model's own library.

    Returns ``doc_id, n_tokens, ids_crc32, round_trip, parity`` and ``ids``:
    ``round_trip`` tells whether decoding gives the text back, ``parity`` whether
    the SentencePiece library gives the same ids. Null and empty texts have no
    tokens; every row stays, whatever its id.
    """
    names = ["doc_id", "n_tokens", "ids_crc32", "round_trip", "parity", "ids"]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        encoder, library = load_encoder(shared.value), load_library(shared.value)
        for part, texts in batches_of_texts(batches):
            ids = encoder.encode(texts)
            columns = [part.column("doc_id"), pa.array(map(len, ids), pa.int64()), pa.array([zlib.crc32(x) for x in ids], pa.int64()),
                       pa.array([a == b for a, b in zip(encoder.decode(ids), texts)]),
                       pa.array([np.array_equal(a, b) for a, b in zip(ids, library.encode(texts, num_threads=1))]),
                       pa.array([x.astype("i4") for x in ids], pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = "doc_id long, n_tokens long, ids_crc32 long, round_trip boolean, parity boolean, ids array<int>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)
