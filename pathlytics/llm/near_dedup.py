"""Near-duplicate documents by an inverted join of MinHash signatures.

A text's set of five-word shingles is reduced to 64 minimum hashes. Texts with
equal sets are merged first. Each remaining text is posted under its (coordinate,
value) pairs. Two texts as similar as wanted agree in at least ``MIN_MATCHES``
coordinates (a pair at the threshold fails this about once in 100,000), so they
meet in one of the rarest ``COORDINATES - MIN_MATCHES + 1`` postings of both:
only this prefix is merged, and the long lists behind it are skipped; there the
signatures are compared directly. What agrees often enough is confirmed on the
full shingle sets.

Short lists give all their pairs. In a long list each text first meets those with
the most common signature, which stand in the middle of a group of edited copies.
Where a long list still holds several groups after that, its texts are joined
again, now exactly and by their rarest passages: see ``_missed_links``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pathlytics.llm.components import components
from pathlytics.llm.hashing import WordHasher, mix
from pathlytics.llm.tables import keep, numbered, without_rows
from pathlytics.llm.words import batches_of_texts

SHINGLE = 5
PERCENT = 75
COORDINATES = 64
MIN_MATCHES = 32
PREFIX = COORDINATES - MIN_MATCHES + 1
SHORT_LIST = 16
MIDDLES = 4
BLOCK_PASSAGES = 100_000
_RANDOM = np.random.default_rng(7)
TURNS = _RANDOM.integers(0, 2 ** 64, (COORDINATES, 2), dtype=np.uint64) | np.uint64(1)
PLACES = _RANDOM.integers(0, 2 ** 64, SHINGLE, dtype=np.uint64) | np.uint64(1)


def shingle_sets(hasher: WordHasher, texts: list[str]):
    """Each text's sorted distinct shingle hashes; a text of fewer words has one shingle, a text without words none."""
    for _, words, firsts in hasher.blocks(texts):
        n = max(0, len(words) - SHINGLE + 1)
        windows = mix(sum((words[k:k + n] * PLACES[k] for k in range(SHINGLE)), np.zeros(n, np.uint64)))
        for start, stop in zip(firsts, firsts[1:]):
            if stop - start >= SHINGLE:
                yield np.unique(windows[start:stop - SHINGLE + 1])
            else:
                yield mix(np.array([np.sum(words[start:stop] * PLACES[:stop - start]) + np.uint64(stop - start)]))[:stop - start]


def _sketch(batches):
    hasher = WordHasher()
    for part, texts in batches_of_texts(batches):
        sets = list(shingle_sets(hasher, texts))
        sizes = np.array([len(s) for s in sets])
        full = np.flatnonzero(sizes)
        signatures = np.zeros((len(sets), COORDINATES), np.int32)
        if len(full):
            flat, starts = np.concatenate(sets), np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
            for k, (turn, factor) in enumerate(TURNS):
                lowest = np.minimum.reduceat((flat ^ turn) * factor, starts)
                signatures[full, k] = (mix(lowest) >> np.uint64(32)).astype(np.uint32).view(np.int32)
        node = np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [part.column("_row"), part.column("doc_id"), pa.array(sizes.astype(np.int64)), pa.array(node, mask=sizes == 0),
             pa.ListArray.from_arrays(np.arange(0, signatures.size + 1, COORDINATES, dtype=np.int32), pa.array(signatures.ravel()))],
            names=["row", "doc_id", "n_shingles", "node", "signature"])


def shingle_rows(batches):
    hasher = WordHasher()
    for _, texts in batches_of_texts(batches):
        sets = [s for s in shingle_sets(hasher, texts) if len(s)]
        yield pa.RecordBatch.from_arrays([pa.array([mix(s).sum(dtype=np.uint64).view(np.int64) for s in sets], pa.int64()),
                                          pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], names=["node", "shingles"])


def _agreeing(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose signatures agree in enough coordinates, with the number of ``matches``."""
    one, two = (texts.select(F.col("node").alias(n), F.col("signature").alias(f"_{n}")) for n in "ab")
    agree = F.size(F.filter(F.zip_with("_a", "_b", lambda x, y: x == y), lambda same: same))
    return pairs.join(one, "a").join(two, "b").select("a", "b", agree.alias("matches")).where(F.col("matches") >= MIN_MATCHES)


def candidates(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs ``a, b, matches`` of texts (``node, signature``) that agree in enough coordinates.

    Also returns the long lists, ``key, node``, of which not every pair was compared.
    """
    posted = texts.select("node", "copies", F.posexplode("signature")).select(
        "node", "copies", F.shiftleft(F.col("pos").cast("long"), 32).bitwiseOR(F.col("col").cast("long").bitwiseAND(0xFFFFFFFF)).alias("key"))
    shared = posted.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    own = posted.join(shared, "key").groupBy("node").agg(F.sort_array(F.collect_list(F.struct("n", "key"))).alias("keys"),
                                                         F.sum("n").alias("common"), F.first("copies").alias("copies"))
    # Coordinates that no other text shares come first in the prefix and have nothing to merge.
    left = F.lit(PREFIX - COORDINATES) + F.size("keys")
    prefix = keep(own.where(left > 0).select("node", "common", "copies", F.explode(F.slice("keys", F.lit(1), left)).alias("k"))
                  .select("node", "common", "copies", "k.n", "k.key"), "prefix-postings")
    short = prefix.where(F.col("n") <= SHORT_LIST).select("key", "node")
    pairs = short.select("key", F.col("node").alias("a")).join(short.select("key", F.col("node").alias("b")), "key").where("a < b")
    long_lists = prefix.where(F.col("n") > SHORT_LIST)
    # Of equally common signatures the most copied text counts first, then a few by chance.
    rank = lambda k: F.struct("common", F.col("copies") if k == 0 else F.xxhash64("node", F.lit(k)), "node")
    middles = long_lists.groupBy("key").agg(F.array(*[F.max(rank(k))["node"] for k in range(MIDDLES)]).alias("middles"))
    stars = (long_lists.join(middles, "key").groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("middles"))).alias("m"))
             .select("node", F.explode("m").alias("b")).where(F.col("node") != F.col("b"))
             .select(F.least("node", "b").alias("a"), F.greatest("node", "b").alias("b")))
    met = pairs.select("a", "b").union(stars).distinct()
    return keep(_agreeing(met, texts), "candidates"), long_lists.select("key", "node")


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    one, two = (sets.select(F.col("node").alias(n), F.col("shingles").alias(f"_{n}")) for n in "ab")
    common = F.size(F.array_intersect("_a", "_b"))
    union = F.size("_a") + F.size("_b") - common
    return keep(pairs.join(one, "a").join(two, "b").where(common * 100 >= union * PERCENT).select("a", "b"), "confirmed")


def _block_links(block: pa.Table) -> pa.Table:
    """Links ``a, b`` between texts of the blocks ``low`` and ``high``, only as many as join their groups."""
    node, size, own, low, high = (block.column(c).to_numpy() for c in ("node", "n_shingles", "block", "low", "high"))
    group = np.unique(block.column("root").to_numpy(), return_inverse=True)[1]
    lists, weights = (block.column(c).combine_chunks() for c in ("passages", "weights"))
    ends = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
    passage, weight = np.unique(lists.flatten().to_numpy(), return_inverse=True)[1], weights.flatten().to_numpy()
    others = np.flatnonzero(own == high)
    theirs = np.concatenate([passage[ends[b]:ends[b + 1]] for b in others])
    starts = np.concatenate([[0], np.cumsum(np.diff(ends)[others])[:-1]])
    held = np.zeros(passage.max() + 1, np.int64)
    links = []
    for a in np.flatnonzero(own == low):
        mine = slice(ends[a], ends[a + 1])
        held[passage[mine]] = weight[mine]
        common = np.add.reduceat(held[theirs], starts)
        held[passage[mine]] = 0
        for b in others[common * 100 >= (size[a] + size[others] - common) * PERCENT]:
            if group[a] != group[b]:
                links.append((node[a], node[b]))
                group[group == group[b]] = group[a]
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def _missed_links(long_lists: DataFrame, roots: DataFrame, texts: DataFrame, sets: DataFrame) -> DataFrame:
    """Links ``a, b`` between different groups (``node, root``) that share a long list.

    Shingles that stand in exactly the same texts form a passage, so a text is a
    short list of passages with their numbers of shingles. Two texts that are
    similar enough have a passage in common that begins in the rarest quarter of
    either's shingles. Texts are posted under these passages only, and all pairs
    of different groups in a posting list are compared: one by one where they are
    few for the list's length, and otherwise block by block. The largest group's
    texts need not meet each other.
    """
    listed = long_lists.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    several = F.min("root") < F.max("root")
    mixed = listed.groupBy("key").agg(several.alias("several")).where("several")
    unsettled = listed.join(mixed, "key", "left_semi").select("node", "root").distinct()
    shingles = keep(sets.join(unsettled, "node").select("node", "root", F.size("shingles").alias("n_shingles"), F.explode("shingles").alias("shingle")),
                    "shingles")
    shared = shingles.groupBy("shingle").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("passage")).where("n > 1")
    held = shingles.join(shared, "shingle").groupBy("node", "root", "n_shingles", "n", "passage").agg(F.count("*").alias("weight"))
    of_text = Window.partitionBy("node")
    # Shingles of no other text are the rarest and come before all passages.
    behind = F.sum("weight").over(of_text.orderBy(F.desc("n"), F.desc("passage")).rowsBetween(Window.unboundedPreceding, 0))
    held = keep(held.withColumn("posted", (F.col("n_shingles") - behind) * 100 <= F.col("n_shingles") * (100 - PERCENT))
                .withColumn("width", F.count("*").over(of_text)), "passages")

    posted = held.where("posted").select("passage", "node", "root", "width")
    by_group = posted.groupBy("passage", "root").agg(F.count("*").alias("n"), F.sum("width").alias("width"))
    blocks = lambda width: F.ceil(width / BLOCK_PASSAGES)
    lists = keep(by_group.groupBy("passage").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("within"), F.sum("width").alias("all"),
        F.max(F.struct("width", "root")).alias("main"), several.alias("several")).where("several").select(
        "passage", F.col("main.root").alias("main"), blocks(F.col("main.width")).alias("mains"), blocks(F.col("all") - F.col("main.width")).alias("others"),
        (F.col("n") * F.col("n") - F.col("within") <= F.col("n") * SHORT_LIST).alias("few")), "passage-lists")
    short = posted.join(lists.where("few").select("passage", "main"), "passage")
    one, two = (short.select("passage", "main", F.col("node").alias(n), F.col("root").alias(f"root_{n}")) for n in "ab")
    pairs = (one.where("root_a <> main").join(two.drop("main"), "passage").where("root_a <> root_b")
             .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())

    long = posted.join(lists.where("not few"), "passage")
    is_main, chance = F.col("root") == F.col("main"), F.xxhash64("node")
    long = long.withColumn("block", F.when(is_main, F.col("others") + F.pmod(chance, "mains")).otherwise(F.pmod(chance, "others")))
    long = long.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("others") - 1 + F.when(is_main, 0).otherwise(F.col("mains")))))
    contents = held.groupBy("node", "n_shingles").agg(F.collect_list(F.struct("passage", F.col("weight").cast("int").alias("weight"))).alias("held")).select(
        "node", "n_shingles", F.col("held.passage").alias("passages"), F.col("held.weight").alias("weights"))
    met = long.select("passage", "node", "root", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    found = met.join(contents, "node").groupBy("passage", "low", "high").applyInArrow(_block_links, "a long, b long")
    return keep(found.union(_confirmed(_agreeing(pairs, texts), sets)), "missed-links")


def find_near_copies(rows: DataFrame) -> DataFrame:
    """Groups of near-duplicates, for rows with ``_row, doc_id, text``.

    Returns one row for each: ``row, doc_id, n_shingles, component_id, kept``.
    ``component_id`` is the smallest id in the group. A null or empty text is
    linked with nothing; a row without id belongs to its group but does not name
    it. Only the first row of the group's smallest id has ``first`` set, where ids
    repeat. An empty table gives an empty one.
    """
    sketches = keep(rows.select("_row", "doc_id", "text").mapInArrow(
        _sketch, "row long, doc_id long, n_shingles long, node long, signature array<int>"), "sketches")
    texts = sketches.where("n_shingles > 0").groupBy("node").agg(F.first("signature").alias("signature"), F.min("row").alias("row"),
                                                                  F.count("*").alias("copies"))
    texts = keep(texts, "texts")
    found, long_lists = candidates(texts)
    nodes = found.select(F.col("a").alias("node")).union(found.select("b")).union(long_lists.select("node")).distinct()
    wanted = texts.join(nodes, "node", "left_semi").select(F.col("row").alias("_row"))
    sets = keep(rows.join(wanted, "_row", "left_semi").select("text").mapInArrow(shingle_rows, "node long, shingles array<long>"), "shingle-sets")

    # Each text's best partner first; other pairs need confirming only where that has not joined them already.
    ends = found.union(found.select("b", "a", "matches"))
    best = ends.groupBy("a").agg(F.max(F.struct("matches", "b")).alias("m")).select(
        F.least("a", "m.b").alias("a"), F.greatest("a", "m.b").alias("b")).distinct()
    links = _confirmed(best, sets)
    roots = keep(components(links), "roots")
    named = lambda n: roots.select(F.col("node").alias(n), F.col("root").alias(f"root_{n}"))
    open_pairs = (found.select("a", "b").join(named("a"), "a", "left").join(named("b"), "b", "left")
                  .where(F.coalesce("root_a", "a") != F.coalesce("root_b", "b")).select("a", "b").join(best, ["a", "b"], "left_anti"))
    roots = keep(components(links.union(_confirmed(open_pairs, sets))), "roots")
    missed = _missed_links(long_lists, roots, texts, sets)
    if not missed.isEmpty():
        roots = keep(components(missed.union(roots)), "roots")

    grouped = sketches.drop("signature").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    named_groups = (grouped.where(F.col("root").isNotNull()).groupBy("root")
                    .agg(F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row")).alias("first"), F.count("*").alias("n"))
                    .where("n > 1").select("root", F.col("first.doc_id").alias("least_id"), F.col("first.row").alias("first_row")))
    own = F.col("first_row").isNull()
    return grouped.join(keep(named_groups, "groups"), "root", "left").select(
        "row", "doc_id", "n_shingles", F.when(own, F.col("doc_id")).otherwise(F.col("least_id")).alias("component_id"),
        (own | F.coalesce(F.col("doc_id") == F.col("least_id"), F.lit(False))).alias("kept"),
        (own | (F.col("first_row") == F.col("row"))).alias("first"))


def near_duplicate_report(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``."""
    return find_near_copies(keep(docs.select(F.monotonically_increasing_id().alias("_row"), "doc_id", "text"), "rows")).drop("row", "first")


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """The documents with one of each group of near-duplicates, their columns unchanged."""
    rows = numbered(docs)
    found = find_near_copies(rows.select("_row", "_doc.doc_id", "_doc.text"))
    return without_rows(rows, found.where(~F.col("first")).select(F.col("row").alias("_row")))
