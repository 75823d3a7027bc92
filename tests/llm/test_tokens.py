"""Ids and counts against the tokenizer libraries run on whole texts."""

import os

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from pathlytics.llm.piece_codec import MARKER, Encoder, encode_documents
from pathlytics.llm.tables import read_documents
from pathlytics.llm.token_counts import PrefixCounter, count_tokens, longest_prefix

ODD = ["", " ", "   ", "a", " a", "a ", "  a  b   ", "a▁b ▁ c", "\n\n a\t\tb \r\n", "  x 　  y", "<s> </s> <unk> <0x0A>",
       "\U0001f600é\u0000z", "ال 12345 !!??", "x" * 3000, "of the " * 300]


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def test_every_prefix(model):
    library, counter = SentencePieceProcessor(model_proto=model), PrefixCounter(model)
    texts = [t[:80] for t in ODD]
    for text, counts in zip(texts, counter.count(texts)):
        assert counts.tolist() == [len(library.encode(text[:i])) for i in range(len(text) + 1)], repr(text)
    assert longest_prefix(np.array([0, 1, 2, 3, 2, 3, 4]), 2) == 4


def test_every_prefix_of_long_words(model):
    library, counter = SentencePieceProcessor(model_proto=model), PrefixCounter(model)
    texts = [("one,two\nthree;" * 20)[:200], "x" * 150, " " * 140 + "the", "\u4e2d\u6587\U0001f600\xe9" * 40, "eW91IGNhbiByZWFkIHRoaXM" * 8, "a  b" + "thereinafter" * 12 + " c"]
    for text, counts in zip(texts, counter.count(texts)):
        assert counts.tolist() == [len(library.encode(text[:i])) for i in range(len(text) + 1)], repr(text)
    text = "".join(f"{k},{k * k}\n" for k in range(80_000))
    assert counter.count([text])[0][-1] == len(library.encode(text))


def test_counts_of_all_documents(spark, small_root, model):
    library = SentencePieceProcessor(model_proto=model)
    docs = read_documents(spark, small_root).select("doc_id", "text").union(
        spark.createDataFrame([(None, None), *[(-1 - i, t) for i, t in enumerate(ODD)]], "doc_id long, text string"))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = count_tokens(docs, model, limit=1000).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n = len(library.encode(texts[r.doc_id]))
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(texts[r.doc_id].encode()), n, n > 1000)
        assert len(library.encode(texts[r.doc_id][:r.fits])) <= 1000
    assert count_tokens(docs.limit(0), model).count() == 0


def test_encoding_matches_the_library_and_decodes(spark, small_root, model):
    docs = read_documents(spark, small_root).select("doc_id", "text").union(
        spark.createDataFrame([(None, None), *[(-1 - i, t) for i, t in enumerate(ODD)]], "doc_id long, text string"))
    rows = encode_documents(docs, model).collect()
    assert len(rows) == docs.count()
    assert [r.doc_id for r in rows if not r.parity] == []
    assert all(len(r.ids) == r.n_tokens for r in rows)
    # A marker in the text is read as a space, and so comes back as one.
    assert [r.doc_id for r in rows if not r.round_trip] == [-1 - ODD.index("a▁b ▁ c")]


def test_unigram_model():
    """A hand-written model with scores, bytes and an unknown character."""
    proto = ModelProto()
    proto.trainer_spec.model_type, proto.trainer_spec.byte_fallback = 1, True
    proto.normalizer_spec.name, proto.normalizer_spec.add_dummy_prefix = "identity", True
    proto.normalizer_spec.remove_extra_whitespaces = False
    proto.normalizer_spec.escape_whitespaces = True
    pieces = [("<unk>", 0, 2), ("<s>", 0, 3), ("</s>", 0, 3), *[(f"<0x{b:02X}>", 0, 6) for b in range(256)],
              (MARKER, -3, 1), ("a", -4, 1), ("b", -4.5, 1), ("ab", -5, 1), ("ba", -4.9, 1), (MARKER + "a", -4.2, 1), ("bab", -7, 1)]
    for text, score, kind in pieces:
        proto.pieces.add(piece=text, score=score, type=kind)
    data = proto.SerializeToString()
    texts = ["abab ba", "a", "bbaabab  ab", "", "abxé ba"]
    library, encoder = SentencePieceProcessor(model_proto=data), Encoder(data)
    ids = encoder.encode(texts)
    assert [x.tolist() for x in ids] == library.encode(texts)
    assert encoder.decode(ids) == texts
