"""The fast encoder against the tokenizers library."""

import os
import random

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from pathlytics.llm.byte_bpe import Encoder


@pytest.fixture(scope="module")
def data():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as file:
        return file.read()


def test_same_ids_for_texts_of_every_script(data):
    encoder, library, rng = Encoder(data), Tokenizer.from_str(data), random.Random(1)
    assert encoder.fast
    parts = [" ", "  ", "\n", "\t\r", "\x0b\x1c\x1f\x85\xa0", "   　", "​﻿", "\0", "don't", "'LL", "'s", "word", " The",
             "ÀÉ", "ǅ", "ß", "٣", "²", "Ⅷ", "½", "7", "世界", "한국", "ไทย", "é", "👩‍👧", "_", "…", "!?", "<|endoftext|>", "<|endo", "\U0001F1E6", "\U000E0001", "͸"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(20_000)]
    texts += [chr(c) + "a" + chr(c) for c in range(0x3100) if not 0xD800 <= c < 0xE000]
    expected = library.encode_batch_fast(texts, add_special_tokens=False)
    wrong = [text for text, e in zip(texts, expected) if encoder.encode(text) != e.ids]
    assert not wrong


def test_very_long_words(data):
    encoder, library = Encoder(data), Tokenizer.from_str(data)
    for text in ("ab" * 1_000_000, " " * 500_000 + "x", "\n" * 500_000, "é" * 300_000):
        assert encoder.encode(text) == library.encode(text, add_special_tokens=False).ids


def test_other_tokenizers_keep_their_own_rules():
    library = Tokenizer(models.BPE({"a": 0, "b": 1, "ab": 2}, [("a", "b")]))
    library.pre_tokenizer = pre_tokenizers.Whitespace()
    encoder = Encoder(library.to_str())
    assert encoder.fast is None and encoder.encode("ab ba") == [2, 1, 0]
