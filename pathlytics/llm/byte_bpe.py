"""Fast encoding with byte-level BPE tokenizers of the tokenizers library.

The tokenizer's vocabulary also serves tiktoken, which merges bytes by the rank of
the token that they form and gives the same ids in about a fifth of the time.
Texts that hold a special token's string, and tokenizers that work in any other
way, are left to the tokenizers library.
"""

from __future__ import annotations

import json
from functools import cache

from tiktoken import Encoding
from tokenizers import Tokenizer

# How byte-level tokenizers split a text before they merge.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_of_letter() -> dict[str, int]:
    """The letters that stand for bytes in a vocabulary: printable bytes as they are, the others from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


def _ranks(settings: dict) -> dict[bytes, int] | None:
    """The bytes of every token with its id, or None unless ids alone decide how bytes merge and texts split."""
    model, split, letters = settings["model"], settings["pre_tokenizer"] or {}, _byte_of_letter()
    plain = (model.get("type") == "BPE" and split.get("type") == "ByteLevel" and split.get("use_regex", True)
             and not split.get("add_prefix_space") and not settings["normalizer"] and not settings["truncation"] and not settings["padding"]
             and not any(model.get(name) for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")))
    if not plain:
        return None
    special = {token["content"] for token in settings["added_tokens"]}
    vocab = {token: k for token, k in model["vocab"].items() if token not in special}
    merged = [vocab.get("".join(pair.split(" ") if isinstance(pair, str) else pair), -1) for pair in model["merges"]]
    in_order = all(a < b for a, b in zip([-1, *merged], merged))
    if not in_order or len(merged) + 256 != len(vocab) or not letters.keys() <= vocab.keys():
        return None
    return {bytes(map(letters.__getitem__, token)): k for token, k in vocab.items()}


class Encoder:
    def __init__(self, data: str):
        settings = json.loads(data)
        self.tokenizer, ranks = Tokenizer.from_str(data), _ranks(settings)
        self.special = [token["content"] for token in settings["added_tokens"]]
        self.fast = Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}) if ranks else None

    def encode(self, text: str) -> list[int]:
        """The ids that the tokenizers library gives for the whole text, without added special tokens."""
        if self.fast and not any(token in text for token in self.special):
            return self.fast.encode_ordinary(text)
        return self.tokenizer.encode(text, add_special_tokens=False).ids


@cache
def load_encoder(data: str) -> Encoder:
    return Encoder(data)
