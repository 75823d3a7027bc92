"""Similarity join of documents on their n-grams, as a blocked sparse matrix product.

Texts are the rows of a matrix, five-word shingles its columns. The product of the
matrix with its transpose holds the overlap of every two texts. Only few of its
entries can matter: of two texts that are similar enough, the rarer fifth of either's
shingles holds one of the other's. So each text enters with that part alone, and
columns that the same texts share are merged into one with a weight.

A column of few texts adds its weight to each of their pairs, and pairs whose sum
stays below what their sizes ask for are discarded. A column of many texts first
brings each of them to the texts that share most with the others. Where several
groups are left in it, blocks of texts of like size are multiplied in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pathlytics.llm.components import components
from pathlytics.llm.hashing import WordHasher, mix
from pathlytics.llm.near_dedup import shingle_rows, shingle_sets
from pathlytics.llm.tables import keep
from pathlytics.llm.words import batches_of_texts

PERCENT = 80
# Shingles share this many counters; what a counter says decides only their order.
COUNTERS, SLICE = 1 << 22, 1 << 14
FEW_TEXTS = 12
HUBS = 3
BLOCK_SHINGLES = 200_000
# Texts of which one is at least 80% as large as the other are at most one band apart.
BAND = 1.26
# Bits of the filter that keeps rows without a partner out of a shuffle.
FILTER_BITS = 1 << 25


def likely_in(rows: DataFrame, name: str, wanted: DataFrame) -> DataFrame:
    """The rows whose ``name`` occurs in ``wanted``, and a few others: what is left to join with it.

    The filter is broadcast. It has at most one row for every 64 bits, half a million, whatever the input.
    """
    word, bit = (F.expr(e) for e in (f"pmod(xxhash64({name}), {FILTER_BITS}L) div 64", f"cast(pmod(xxhash64({name}), 64L) as int)"))
    bits = wanted.select(word.alias("_word"), bit.alias("_bit")).groupBy("_word").agg(F.expr("bit_or(shiftleft(1L, _bit))").alias("_bits"))
    return rows.withColumn("_word", word).join(F.broadcast(bits), "_word").where(F.getbit("_bits", bit) == 1).drop("_word", "_bits")


def _counter_of(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64(COUNTERS - 1)).astype(np.int64)


def _nodes(sets: list[np.ndarray]) -> pa.Array:
    """A number for each set that equal sets share."""
    return pa.array([mix(s).sum(dtype=np.uint64).view(np.int64) if len(s) else None for s in sets], pa.int64())


def _sizes(batches):
    hasher = WordHasher()
    for part, texts in batches_of_texts(batches):
        sets = list(shingle_sets(hasher, texts))
        yield pa.RecordBatch.from_arrays([part.column("row"), part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), _nodes(sets)],
                                         names=["row", "doc_id", "n_shingles", "node"])


def _count_shingles(batches):
    hasher, counts = WordHasher(), np.zeros(COUNTERS, np.uint32)
    for _, texts in batches_of_texts(batches):
        counts += np.bincount(_counter_of(np.concatenate(list(shingle_sets(hasher, texts)))), minlength=COUNTERS).astype(np.uint32)
    used = [k for k in range(0, COUNTERS, SLICE) if counts[k:k + SLICE].any()]
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array([counts[k:k + SLICE].tobytes() for k in used], pa.binary())],
                                     names=["at", "counts"])


def _add_counts(batches):
    total = {}
    for batch in batches:
        for at, counts in zip(batch.column("at").to_pylist(), batch.column("counts").to_pylist()):
            total[at] = total.get(at, 0) + np.frombuffer(counts, np.uint32)
    yield pa.RecordBatch.from_arrays([pa.array(total, pa.int32()), pa.array([c.tobytes() for c in total.values()], pa.binary())], names=["at", "counts"])


def shingle_counts(texts: DataFrame) -> np.ndarray:
    """How often texts hold a shingle of each counter: 16 MB, whatever the number of texts."""
    schema, counts = "at int, counts binary", np.zeros(COUNTERS, np.uint32)
    for row in texts.select("text").mapInArrow(_count_shingles, schema).repartition("at").mapInArrow(_add_counts, schema).collect():
        counts[row["at"]:row["at"] + SLICE] = np.frombuffer(row.counts, np.uint32)
    return counts


def _rarest(shared):
    """Each text's rarest shingles: as many as it takes for a similar text to share one."""
    def run(batches):
        hasher = WordHasher()
        for _, texts in batches_of_texts(batches):
            sets, chosen = list(shingle_sets(hasher, texts)), []
            for own in sets:
                # The sets are sorted, so shingles of one count keep one order everywhere.
                order = np.argsort(shared.value[_counter_of(own)], kind="stable")
                chosen.append(own[order[:len(own) - -(-PERCENT * len(own) // 100) + 1]].view(np.int64))
            yield pa.RecordBatch.from_arrays([_nodes(sets), pa.array([len(s) for s in sets], pa.int64()), pa.array(chosen, pa.list_(pa.int64()))],
                                             names=["node", "size", "shingles"])
    return run


def columns(rows: DataFrame) -> DataFrame:
    """The matrix entries that matter, as written rows ``key, n, weight, node, size``.

    ``key`` is a column of ``n`` texts, standing for ``weight`` columns with the same texts.
    """
    counts = rows.sparkSession.sparkContext.broadcast(shingle_counts(rows))
    rarest = rows.select("text").mapInArrow(_rarest(counts), "node long, size long, shingles array<long>").where("size > 0")
    once = rarest.groupBy("node").agg(F.first(F.struct("size", "shingles")).alias("own"))
    entries = keep(once.select("node", "own.*"), "rarest-shingles").select("node", "size", F.explode("shingles").alias("key"))
    of_key = entries.groupBy("key").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("one"), F.bit_xor(F.xxhash64("node", F.lit(1))).alias("two"))
    merged = keep(of_key.where("n > 1").groupBy("n", "one", "two").agg(F.min("key").alias("key"), F.count("*").alias("weight")).drop("one", "two"), "columns")
    return keep(likely_in(entries, "key", merged).join(merged, "key"), "entries")


def _need(a: str, b: str) -> F.Column:
    """A hundred and eighty times the least overlap of two similar texts."""
    return PERCENT * (F.col(a) + F.col(b))


def overlapping_pairs(entries: DataFrame) -> DataFrame:
    """Pairs ``a, b`` from columns of few texts, less those that cannot overlap enough."""
    few = F.col("n") <= FEW_TEXTS
    # What columns of many texts may add to any of a text's overlaps.
    more = entries.where(~few).groupBy("node").agg(F.sum("weight").alias("more"))
    side = lambda name: entries.where(few).select("key", "weight", F.col("node").alias(name), F.col("size").alias(f"size_{name}"))
    small, large = F.least("size_a", "size_b"), F.greatest("size_a", "size_b")
    pairs = (side("a").join(side("b").drop("weight"), "key").where((F.col("a") < F.col("b")) & (small * 100 >= large * PERCENT))
             .groupBy("a", "b", "size_a", "size_b").agg(F.sum("weight").alias("common")))
    for name in "ab":
        pairs = pairs.join(more.select(F.col("node").alias(name), F.col("more").alias(f"more_{name}")), name, "left")
    unread = F.ceil(large * PERCENT / 100) - 1
    most = F.col("common") + F.least(F.coalesce("more_a", F.lit(0)), F.coalesce("more_b", F.lit(0))) + unread
    return pairs.where(most * (100 + PERCENT) >= _need("size_a", "size_b")).select("a", "b")


def hub_pairs(entries: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of each text in columns of many with the texts that stand in the middle of most of them."""
    many = entries.where(F.col("n") > FEW_TEXTS)
    shared = many.groupBy("node").agg(F.sum(F.col("n") * F.col("weight")).alias("shared"))
    hubs = many.join(shared, "node").groupBy("key").agg(F.max(F.struct("shared", "node"))["node"].alias("hub"))
    met = (many.join(hubs, "key").where("node <> hub").groupBy("node", "size", "hub").agg(F.sum("weight").alias("weight")))
    best = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("weight"), "hub"))
    # A text that shares little with a hub is left to the blocks.
    return met.where(F.col("weight") * 25 >= F.col("size")).withColumn("best", best).where(F.col("best") <= HUBS).select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct()


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs that are similar enough by their full sets."""
    one, two = (sets.select(F.col("node").alias(n), F.col("shingles").alias(f"_{n}")) for n in "ab")
    common = F.size(F.array_intersect("_a", "_b"))
    return keep(pairs.join(one, "a").join(two, "b").where(common * (100 + PERCENT) >= (F.size("_a") + F.size("_b")) * PERCENT).select("a", "b"), "links")


def multiply_block(block: pa.Table) -> pa.Table:
    """Links ``a, b`` between texts of the two halves of a block, only as many as join their groups."""
    node, first, second = (block.column(c).to_numpy(zero_copy_only=False) for c in ("node", "in_first", "in_second"))
    group = np.unique(block.column("root").to_numpy(), return_inverse=True)[1]
    sets = block.column("shingles").combine_chunks()
    size = sets.value_lengths().to_numpy().astype(np.int64)
    ends = np.concatenate([[0], np.cumsum(size)])
    column = np.unique(sets.flatten().to_numpy(), return_inverse=True)[1]
    others = np.flatnonzero(second)
    theirs = np.concatenate([column[ends[b]:ends[b + 1]] for b in others])
    starts = np.cumsum(size[others]) - size[others]
    row, links = np.zeros(column.max() + 1, np.int64), []
    for a in np.flatnonzero(first):
        if (group[others] == group[a]).all():
            continue
        mine = column[ends[a]:ends[a + 1]]
        row[mine] = 1
        overlap = np.add.reduceat(row[theirs], starts)
        row[mine] = 0
        for b in others[overlap * (100 + PERCENT) >= (size[a] + size[others]) * PERCENT]:
            if group[a] != group[b]:
                links.append((node[a], node[b]))
                group[group == group[b]] = group[a]
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def block_links(entries: DataFrame, roots: DataFrame, sets_of) -> DataFrame:
    """Links between different groups (``node, root``) that stand in one column of many texts.

    The columns of a shared passage hold almost the same texts. Those whose most
    popular column is the same one meet there, and need not meet in any other.
    """
    many = entries.where(F.col("n") > FEW_TEXTS).join(roots, "node", "left").select("key", "n", "node", "size", F.coalesce("root", "node").alias("root"))
    by_root = many.groupBy("key", "root").agg(F.count("*").alias("texts"))
    mixed = by_root.groupBy("key").agg(F.max(F.struct("texts", "root")).alias("group"), F.count("*").alias("groups")).where("groups > 1")
    rows = keep(many.join(mixed.drop("groups"), "key"), "mixed-columns")
    popular = rows.groupBy("node").agg(F.max(F.struct("n", "key"))["key"].alias("popular"))
    rows = keep(rows.join(popular, "node"), "popular-columns")
    elsewhere = (rows.where("popular <> key").groupBy("key", "popular").agg(F.count("*").alias("texts"))
                 .groupBy("key").agg(F.max(F.struct("texts", "popular")).alias("other")))
    # Of the largest group, or of the most texts that meet elsewhere, no two need to meet here.
    main = F.when(F.col("other.texts") > F.col("group.texts"), F.col("popular") == F.col("other.popular")).otherwise(F.col("root") == F.col("group.root"))
    rows = rows.join(elsewhere, "key", "left").select("key", "node", "size", "root", main.alias("main"), F.floor(F.log(BAND, "size")).alias("band"))
    rest = rows.where("not main").select("key").distinct()
    rows = keep(rows.join(rest, "key", "left_semi"), "texts-to-compare")
    parts = rows.groupBy("key", "main", "band").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).alias("parts"))
    rows = rows.join(parts, ["key", "main", "band"]).withColumn("block", F.struct("main", "band", F.pmod(F.xxhash64("node"), "parts").alias("part")))
    every_part = F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)
    blocks = parts.select("key", F.explode(F.transform(every_part, lambda part: F.struct("main", "band", part.alias("part")))).alias("block"))
    tiles = (blocks.select("key", F.col("block").alias("first")).join(blocks.select("key", F.col("block").alias("second")), "key")
             .where("first <= second and not (first.main and second.main) and abs(first.band - second.band) <= 1"))
    placed = tiles.select("key", F.col("first").alias("block"), "first", "second").union(
        tiles.where("first <> second").select("key", "second", "first", "second"))
    met = rows.join(placed, ["key", "block"]).select("key", "first", "second", "node", "root", (F.col("block") == F.col("first")).alias("in_first"),
                                                     (F.col("block") == F.col("second")).alias("in_second"))
    return keep(met.join(sets_of(rows), "node").groupBy("key", "first", "second").applyInArrow(multiply_block, "a long, b long"), "block-links")


def similar_documents(docs: DataFrame) -> DataFrame:
    """Groups of documents (``doc_id, text``) linked by a Jaccard similarity of 0.8 or more.

    Returns one row per document: ``doc_id, n_shingles, component_id``, the smallest
    id that links lead to. Null and empty texts have no shingles and are linked with
    nothing; a text of fewer than five words has one, all of it. Repeated rows are
    linked with each other; a row without id belongs to its group but never names it.
    """
    rows = keep(docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text"), "rows")
    sizes = keep(rows.mapInArrow(_sizes, "row long, doc_id long, n_shingles long, node long"), "sizes")

    def sets_of(nodes: DataFrame) -> DataFrame:
        wanted = keep(sizes.join(nodes.select("node").distinct(), "node").groupBy("node").agg(F.min("row").alias("row")), "wanted-rows")
        return keep(likely_in(rows, "row", wanted).join(wanted, "row", "left_semi").select("text").mapInArrow(shingle_rows, "node long, shingles array<long>"), "shingle-sets")

    entries = columns(rows)
    pairs = keep(overlapping_pairs(entries).union(hub_pairs(entries)).distinct(), "pairs")
    roots = keep(components(confirmed(pairs, sets_of(pairs.select(F.explode(F.array("a", "b")).alias("node"))))), "roots")
    missed = block_links(entries, roots, sets_of)
    if not missed.isEmpty():
        roots = keep(components(missed.union(roots)), "roots")
    grouped = sizes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = grouped.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("least"))
    return grouped.join(least, "root", "left").select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))
