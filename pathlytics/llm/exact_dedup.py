"""Exact de-duplication with an extendible-hash index on shared files.

Each text, less its ASCII white space, is an entry under the leading bits of its
SHA-256. A directory of key prefixes names the bucket of every entry; while a
bucket is overfull, the directory doubles and the bucket is split in two. One
task owns each bucket: it reads the bucket's entries in key order, chains those
whose keys collide and compares their bytes. Copies are merged where they are
read, before anything is exchanged, so that a text that fills a third of the
table reaches its owner as one entry for each batch.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathlytics.llm.tables import keep, numbered, shuffle_width, without_rows

SPACE = b" \t\n\v\f\r"
KEY_BITS = 63
MAX_DEPTH = 20
BUCKET_BYTES = 64 << 20
MEMBER = "row long, doc_id long, key long, digest binary"
ENTRY = "copies long, points long, keep_id long, keep_row long, body binary"


def _better(a: tuple, b: tuple) -> tuple:
    """Of two (points, doc_id, row): the longer text, then the smaller id, null last, then the first row."""
    rank = lambda x: (-x[0], x[1] is None, x[1] or 0, x[2])
    return min(a, b, key=rank)


def _fingerprint(key_bits: int):
    """Every row with its key and digest; the first row of each text in a batch also carries the batch's entry."""

    def run(batches):
        for batch in batches:
            rows, ids, texts = (batch.column(n).to_pylist() for n in ("_row", "doc_id", "text"))
            out = {n: [] for n in ("row", "doc_id", "key", "digest")}
            entries: dict[bytes, list] = {}
            for at, (row, doc_id, text) in enumerate(zip(rows, ids, texts)):
                text = text or ""
                body = text.encode().translate(None, SPACE)
                digest = hashlib.sha256(body).digest()
                for name, value in zip(out, (row, doc_id, int.from_bytes(digest[:8]) >> 64 - key_bits, digest)):
                    out[name].append(value)
                mine = (len(text), doc_id, row)
                if known := entries.get(digest):
                    known[1], known[2] = known[1] + 1, _better(known[2], mine)
                else:
                    entries[digest] = [at, 1, mine, body]
            extra = {n: [None] * len(rows) for n in ("copies", "points", "keep_id", "keep_row", "body")}
            for at, copies, best, body in entries.values():
                for name, value in zip(extra, (copies, *best, body)):
                    extra[name][at] = value
            types = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 4 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip((out | extra).values(), types)],
                                             names=[*out, *extra])

    return run


def grow_directory(weights: np.ndarray, capacity: int) -> np.ndarray:
    """Bucket of each directory slot, for the bytes under each prefix of the greatest depth.

    The directory starts with one slot and doubles while a bucket is overfull;
    only overfull buckets are split, so several slots can name one bucket.
    """
    bucket, depth = np.zeros(1, dtype=np.int64), 0
    while True:
        held = np.bincount(bucket, weights.reshape(len(bucket), -1).sum(axis=1), minlength=len(bucket))
        full = held[bucket] > capacity
        if not full.any() or len(bucket) == len(weights):
            return bucket
        depth += 1
        bucket = np.where(np.repeat(full, 2), np.arange(2 ** depth), np.repeat(bucket * 2, 2))


def _resolve_chains(batches):
    """One row for each distinct text of the owned buckets, whose entries arrive in key order."""
    schema = pa.schema([("key", pa.int64()), ("digest", pa.binary()), ("group_size", pa.int64()), ("keep_id", pa.int64()),
                        ("keep_row", pa.int64())])
    key, chain = None, []

    def groups(links):
        return [(link[1], link[2], link[3], link[4][1], link[4][2]) for link in links]

    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if row["key"] != key:
                done += groups(chain)
                key, chain = row["key"], []
            best = (row["points"], row["keep_id"], row["keep_row"])
            for link in chain:
                if link[0] == row["body"]:
                    link[3], link[4] = link[3] + row["copies"], _better(link[4], best)
                    break
            else:
                chain.append([row["body"], key, row["digest"], row["copies"], best])
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done) if done else [[]] * 5, schema)], schema=schema)
    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*groups(chain)) if chain else [[]] * 5, schema)], schema=schema)


def find_copies(rows: DataFrame, key_bits: int = KEY_BITS, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Groups of equal texts, for rows with ``_row, doc_id, text``.

    Returns one row for each given one: ``row, doc_id, keep_id, group_size, kept,
    text_sha256``. Texts are equal if they are so without ASCII white space; null
    counts as empty. The longest original text stays, then the smallest id (null
    last), then the first row, so exactly one row of a group is kept even where
    ids repeat. An empty table gives an empty one.
    """
    spark = rows.sparkSession
    index = keep(rows.select("_row", "doc_id", "text").mapInArrow(_fingerprint(key_bits), f"{MEMBER}, {ENTRY}"), "dedup-index")
    entries = index.where(F.col("copies").isNotNull())

    total = entries.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    capacity = min(bucket_bytes, total // (8 * shuffle_width(spark)) + 1)
    depth = min(MAX_DEPTH, key_bits, int(total // capacity + 1).bit_length() + 2)
    slot = F.shiftright("key", key_bits - depth)
    weights = np.zeros(2 ** depth)
    for r in entries.groupBy(slot.alias("slot")).agg(F.sum(F.octet_length("body")).alias("bytes")).collect():
        weights[r.slot] = r.bytes
    buckets = grow_directory(weights, capacity)
    shift = depth - (len(buckets).bit_length() - 1)
    directory = spark.createDataFrame(list(enumerate(buckets.tolist())), "slot long, bucket long")

    # At most 2 ** MAX_DEPTH slots of two numbers.
    owned = (entries.withColumn("slot", F.shiftright("key", key_bits - depth + shift))
             .join(F.broadcast(directory), "slot")
             .select("bucket", "key", "digest", "copies", "points", "keep_id", "keep_row", "body")
             .repartition(shuffle_width(spark), "bucket").sortWithinPartitions("bucket", "key"))
    groups = owned.mapInArrow(_resolve_chains, "key long, digest binary, group_size long, keep_id long, keep_row long")
    copied = keep(groups.where("group_size > 1").drop("key"), "copied-texts")
    members = index.select("row", "doc_id", "digest")
    return (members.join(copied, "digest", "left")
            .select("row", "doc_id", F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    F.coalesce(F.col("keep_row") == F.col("row"), F.lit(True)).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def duplicate_report(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``."""
    return find_copies(docs.select(F.monotonically_increasing_id().alias("_row"), "doc_id", "text")).drop("row")


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents without further copies of a text, their columns unchanged."""
    rows = numbered(docs)
    found = find_copies(rows.select("_row", "_doc.doc_id", "_doc.text"))
    return without_rows(rows, found.where(~F.col("kept")).select(F.col("row").alias("_row")))
