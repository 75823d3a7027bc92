"""Encoding texts word by word, with each distinct word encoded once per batch of texts.

The SentencePiece models used here have no token that starts in one word and ends
after the space behind it, so a text's tokens are those of its words, each taken
together with the space in front of it.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa

BATCH = 1000
SPACE_CHUNK = re.compile(" *[^ ]+| +")


class WordTable:
    """What ``compute`` gives for each word; forgotten as a whole once there are too many."""

    def __init__(self, compute: Callable[[list[str]], Iterable], limit: int = 400_000):
        self.compute, self.limit, self.known = compute, limit, {}

    def of(self, texts: list[list[str]]) -> dict:
        """A table that holds every word of the texts."""
        missing = [word for word in set().union(*texts) if word not in self.known]
        if len(self.known) + len(missing) > self.limit:
            self.known = {}
            missing = list(set().union(*texts))
        self.known.update(zip(missing, self.compute(missing)))
        return self.known


def marker_words(text: str) -> list[str]:
    """Words for a SentencePiece model that marks each word with one leading space.

    The marker itself counts as a space. Of several spaces the word keeps all but
    the first, which its marker stands for.
    """
    text = text.replace("▁", " ")
    if not text:
        return []
    if text[0] != " " and text[-1] != " " and "  " not in text:
        return text.split(" ")
    first, *rest = SPACE_CHUNK.findall(text)
    return [first, *[chunk[1:] for chunk in rest]]


def batches_of_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Small batches and their texts, null as empty."""
    for batch in batches:
        for at in range(0, batch.num_rows, BATCH):
            part = batch.slice(at, BATCH)
            yield part, [text or "" for text in part.column("text").to_pylist()]
