"""Groups of equal texts against a plain Python grouping, with chains forced by short keys."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from pathlytics.llm.exact_dedup import drop_copies, duplicate_report, find_copies, grow_directory
from pathlytics.llm.tables import read_documents


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id is None, doc_id or 0, doc_id))
    out = Counter()
    for body, own in groups.items():
        own.sort()
        for k, member in enumerate(own):
            out[(member[3], own[0][3], len(own), k == 0, hashlib.sha256(body.encode()).hexdigest())] += 1
    return out


def check(found, docs):
    assert Counter(tuple(r) for r in found.collect()) == expected((r.doc_id, r.text) for r in docs.collect())


def test_all_documents(spark, mid_root):
    docs = read_documents(spark, mid_root).select("doc_id", "text")
    check(duplicate_report(docs), docs)


def test_odd_rows_and_colliding_keys(spark):
    rows = [(1, "a b"), (2, "ab"), (3, "a  b"), (4, None), (5, ""), (None, " \n"), (7, " "), (7, "dup"), (7, "dup"),
            (8, "x" * 200000)] + [(100 + i, f"t{i % 50}") for i in range(400)] + [(i, "hot") for i in range(1000, 1300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    check(duplicate_report(docs), docs)
    few_keys = find_copies(docs.withColumn("_row", F.monotonically_increasing_id()), key_bits=3, bucket_bytes=50)
    check(few_keys.drop("row"), docs)
    assert duplicate_report(docs.limit(0)).count() == 0


def test_one_copy_stays_with_all_its_columns(spark):
    docs = spark.createDataFrame([(1, "a b", "k"), (1, "a b", "k"), (None, "c", None), (2, "ab", "z")],
                                 "doc_id long, text string, digest string")
    left = drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted(left.collect(), key=str) == sorted([(1, "a b", "k"), (None, "c", None)], key=str)


def test_directory_splits_only_overfull_buckets():
    weights = np.array([1, 1, 1, 1, 9, 9, 0, 0.0])
    assert grow_directory(weights, 10).tolist() == [0, 0, 0, 0, 4, 5, 6, 6]
    assert grow_directory(weights, 100).tolist() == [0]
