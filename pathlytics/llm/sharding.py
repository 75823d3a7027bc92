"""Equal-sized shards by histogram sort.

Documents are ordered by a 63-bit key: 40 bits of the text's hash, then 23 bits
of the document's. Shard boundaries are found without sorting anything: the
exact bytes and rows below candidate boundaries are counted across all
partitions, and only the intervals that still hold a wanted boundary are probed
again with finer candidates. Once every boundary meets the tolerance, the rows
are exchanged once, to slices whose first position is already known.

Equal texts are neighbours in that order and share a shard; a boundary cuts
through copies of one text only where keeping them together would move it by
more than ``group_slack`` of a shard.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pathlytics.llm.tables import keep, shuffle_width, text_or_empty

KEY_BITS = 63
TEXT_BITS = 40
# Bits that each round of probes adds to the boundaries; the first four stay within the text's part of the key.
ROUNDS = (12, 8, 8, 12, 8, 8, 7)


@dataclass
class Interval:
    """All keys that start with one prefix: where they begin and what they weigh."""

    low: int
    size: int
    rows: int


def _count_below(facts: DataFrame, shift: int, parents: list[int] | None, parent_shift: int) -> dict[int, Interval]:
    probed = facts if parents is None else facts.where(F.shiftright("_key", parent_shift).isin(parents))
    counted = (probed.groupBy(F.shiftright("_key", shift).alias("prefix"))
               .agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect())
    return {r.prefix: Interval(r.prefix << shift, r.size, r.n) for r in counted}


def _refinement(intervals: list[Interval], targets: list[float], slack: float, max_rows: int) -> set[int]:
    """First keys of the intervals that need finer probes."""
    ends = np.cumsum([i.size for i in intervals])
    wanted = {i.low for i in intervals if i.rows > max_rows}
    for target in targets:
        at = int(np.searchsorted(ends, target))
        inside = min(ends[at] - target, target - (ends[at] - intervals[at].size))
        if inside > slack:
            wanted.add(intervals[at].low)
    return wanted


def find_intervals(facts: DataFrame, shards: int, tolerance: float, group_slack: float,
                   max_rows: int) -> tuple[list[Interval], list[int]]:
    """Exactly counted key intervals in order, and the shard of each."""
    intervals, parents, shift, used = [], None, KEY_BITS, 0
    targets: list[float] = []
    for bits in ROUNDS:
        parent_shift, shift, used = shift, shift - bits, used + bits
        found = _count_below(facts, shift, parents, parent_shift)
        refined = set() if parents is None else {p << parent_shift for p in parents}
        intervals = sorted([i for i in intervals if i.low not in refined] + list(found.values()), key=lambda i: i.low)
        if not intervals:
            return [], []
        total = sum(i.size for i in intervals)
        targets = [total * k / shards for k in range(1, shards)]
        slack = (group_slack if used >= TEXT_BITS else tolerance) * total / shards
        again = _refinement(intervals, targets, slack, max_rows)
        parents = sorted(i.low >> shift for i in found.values() if i.low in again)
        if not parents:
            break
    # A boundary lies at the interval border nearest to its target. Borders inside one text's copies
    # (they exist where a hot text was divided to spread its rows) count only where no other is near.
    borders = np.concatenate([[0], np.cumsum([i.size for i in intervals])])
    text_of = [i.low >> (KEY_BITS - TEXT_BITS) for i in intervals]
    whole = np.array([True] + [a != b for a, b in zip(text_of, text_of[1:])] + [True])
    cuts = []
    for target in targets:
        away = np.abs(borders - target)
        best = int(np.argmin(np.where(whole, away, np.inf)))
        if away[best] > group_slack * borders[-1] / shards:
            best = int(np.argmin(away))
        cuts.append(best)
    cuts.sort()
    return intervals, [bisect_right(cuts, k) for k in range(len(intervals))]


def shard_documents(docs: DataFrame, shards: int = 8, tolerance: float = 0.01, group_slack: float = 0.05,
                    with_text: bool = False) -> DataFrame:
    """Assign every document to one of ``shards`` shards of nearly equal bytes.

    Returns ``doc_id, size, text_crc32, shard, slot`` (and ``text`` if asked):
    ``size`` is the text's UTF-8 bytes plus one, ``slot`` the gapless position in
    the shard. A null text weighs one byte; null and repeated ids are rows like
    any other; no documents give no rows. Other columns are ignored.
    """
    text = text_or_empty()
    columns = [F.col("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
               F.shiftleft(F.shiftrightunsigned(F.xxhash64(text), 64 - TEXT_BITS), KEY_BITS - TEXT_BITS)
               .bitwiseOR(F.shiftrightunsigned(F.xxhash64(F.col("doc_id"), text), 64 - KEY_BITS + TEXT_BITS)).alias("_key")]
    facts = keep(docs.select(*columns, *(["text"] if with_text else [])), "shard-facts")
    spark = docs.sparkSession
    rows = facts.count()
    max_rows = min(2_000_000, max(1, rows // (4 * shuffle_width(spark))))
    intervals, shard_of = find_intervals(facts, shards, tolerance, group_slack, max_rows)

    # Neighbouring intervals of a shard join into slices of about max_rows; each knows its first slot.
    lows, slice_shard, first_slot = [0], [0], [0]
    filled, slot = 0, 0
    for k, interval in enumerate(intervals):
        new_shard = k > 0 and shard_of[k] != shard_of[k - 1]
        slot = 0 if new_shard else slot
        if k == 0 or new_shard or filled + interval.rows > max_rows:
            lows.append(interval.low)
            slice_shard.append(shard_of[k])
            first_slot.append(slot)
            filled = 0
        filled += interval.rows
        slot += interval.rows
    bounds, starts, owners = np.array(lows[1:] or [0]), np.array(first_slot[1:] or [0]), np.array(slice_shard[1:] or [0])

    @F.pandas_udf("slice long, shard int, first long")
    def place(key: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(bounds, key.to_numpy(), side="right") - 1
        return pd.DataFrame({"slice": at, "shard": owners[at].astype("int32"), "first": starts[at]})

    order = Window.partitionBy("_at.slice").orderBy("_key", "doc_id")
    return (facts.withColumn("_at", place("_key"))
            .withColumn("slot", F.col("_at.first") + F.row_number().over(order) - 1)
            .select("doc_id", "size", "text_crc32", F.col("_at.shard").alias("shard"), "slot",
                    *(["text"] if with_text else [])))


def write_shards(docs: DataFrame, path: str, shards: int = 8) -> None:
    """Write the documents' texts as one folder per shard, in slot order within each file."""
    placed = shard_documents(docs, shards, with_text=True)
    placed.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
