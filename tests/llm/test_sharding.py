"""Shards are balanced, gapless and keep copies together."""

from collections import defaultdict

from pathlytics.llm.sharding import shard_documents, write_shards
from pathlytics.llm.tables import read_documents


def check(rows, n, limit):
    assert len(rows) == n
    shards = defaultdict(list)
    for r in rows:
        shards[r.shard].append(r)
    for own in shards.values():
        assert sorted(r.slot for r in own) == list(range(len(own)))
    total = sum(r["size"] for r in rows)
    assert max(sum(r["size"] for r in own) for own in shards.values()) <= total / 8 * limit
    return shards


def test_all_documents(spark, mid_root):
    docs = read_documents(spark, mid_root)
    shards = check(shard_documents(docs).collect(), docs.count(), 1.1)
    assert set(shards) == set(range(8))


def test_copies_share_a_shard_unless_too_many(spark):
    rows = [(i, f"text {i // 2} " + "pad " * 20, i) for i in range(4000)]
    placed = shard_documents(spark.createDataFrame(rows, "doc_id long, text string, shard long")).collect()
    shard = {r.doc_id: r.shard for r in placed}
    check(placed, 4000, 1.05)
    assert all(shard[i] == shard[i + 1] for i in range(0, 4000, 2))
    # A third of all rows are one text: it has to be divided.
    rows = [(i, "same" if i % 3 == 0 else f"own{i}") for i in range(6000)]
    check(shard_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect(), 6000, 1.1)


def test_odd_rows(spark):
    rows = [(None, None), (None, ""), (1, None), (1, "é" * 50000), (2, "x"), (2, "x")]
    placed = shard_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r["size"] for r in placed) == [1, 1, 1, 2, 2, 100001]
    check(placed, 6, 8)
    assert shard_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_written_shards_hold_every_text(spark, small_root, tmp_path):
    docs = read_documents(spark, small_root)
    write_shards(docs, str(tmp_path / "shards"))
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert back.select("doc_id", "text").exceptAll(docs.select("doc_id", "text")).count() == 0
    assert back.count() == docs.count()
