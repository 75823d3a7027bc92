"""Packing tokenized documents into training sequences of fixed length.

Texts are encoded where they are read. Documents longer than a sequence are cut
into full pieces behind a shorter first one. How often each piece length occurs
(one number for each length) is all that the packing search needs; its patterns
are then dealt out to the pieces by their rank among pieces of equal length.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pathlytics.llm.bins import Packing, pack
from pathlytics.llm.byte_bpe import load_encoder
from pathlytics.llm.tables import keep, shuffle_width
from pathlytics.llm.words import batches_of_texts

RANK_BITS = 40
PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, with_ids: bool) -> DataFrame:
    """Token pieces of every whole text, each text closed by ``end_id``; only the first piece of a long one is short."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches):
        encoder = load_encoder(shared.value)
        for part, texts in batches_of_texts(batches):
            out = []
            for doc_id, text in zip(part.column("doc_id").to_pylist(), texts):
                ids = np.array([*encoder.encode(text), end_id], "<u4")
                n = len(ids)
                starts = [0, *range(n % capacity or capacity, n, capacity)] if n > capacity else [0]
                for piece, (start, stop) in enumerate(zip(starts, [*starts[1:], n])):
                    own = ids[start:stop]
                    out.append((doc_id, piece, start, stop - start, zlib.crc32(own), *([own.astype("i4")] if with_ids else [])))
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)],
                                             names=["doc_id", "piece", "start", "length", "ids_crc32", "ids"][:5 + with_ids])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECE + ", ids array<int>" * with_ids)


def _places(packing: Packing) -> tuple[np.ndarray, ...]:
    """For runs of ranks within a length: first code (length and rank), first sequence, copies in a sequence, offset."""
    runs, next_rank, sequence = [], {}, 0
    for pattern, times in packing:
        offset = 0
        for length in sorted(set(pattern), reverse=True):
            copies = pattern.count(length)
            rank = next_rank.get(length, 0)
            runs.append(((length << RANK_BITS) + rank, sequence, copies, offset))
            next_rank[length] = rank + copies * times
            offset += copies * length
        sequence += times
    return tuple(np.array(c, dtype=np.int64) for c in zip(*sorted(runs))) if runs else (np.zeros(1, np.int64),) * 4


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2, with_ids: bool = False) -> DataFrame:
    """Place every document in sequences of at most ``capacity`` tokens.

    ``tokenizer`` is the JSON of a byte-level BPE tokenizer. Returns one row per
    piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset`` (and
    ``ids`` if asked for); offsets in a sequence are gapless from 0. A null or
    empty text is the end token alone. Repeated rows are packed as often as they
    occur; no documents give no rows.
    """
    pieces = keep(cut_pieces(docs, tokenizer, capacity, end_id, with_ids), "pieces")
    # Pieces of one length are numbered in groups of bounded size, so that a very common length is many tasks' work.
    groups = max(shuffle_width(docs.sparkSession), pieces.count() // 1_000_000)
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    sizes = keep(dealt.groupBy("length", "_group").agg(F.count("*").alias("n")), "piece-lengths")
    counts = {r.length: r.n for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    codes, sequences, copies, offsets = _places(pack(counts, capacity))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        code = (length.to_numpy() << RANK_BITS) + rank.to_numpy()
        at = np.searchsorted(codes, code, side="right") - 1
        bins, copy = np.divmod(code - codes[at], copies[at])
        return pd.DataFrame({"sequence_id": sequences[at] + bins, "offset": offsets[at] + copy * length.to_numpy()})

    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    first = sizes.select("length", "_group", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_first"))
    within = Window.partitionBy("length", "_group").orderBy("doc_id", "piece")
    ranked = dealt.withColumn("_rank", F.row_number().over(within) - 1).join(first, ["length", "_group"])
    return (ranked.withColumn("_at", place("length", F.col("_first") + F.col("_rank")))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "_at.sequence_id", "_at.offset", *(["ids"] if with_ids else [])))
