"""Quality counts against a plain Python count, and the host rule on small made-up rows."""

import re

from pyspark.sql import types as T

from pathlytics.llm import quality
from pathlytics.llm.tables import read_documents

SCHEMA = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                       T.StructField("source", T.StringType()), T.StructField("_host", T.StringType())])


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen = {}
    for i in range(len(words) - 7):
        seen.setdefault(tuple(words[i:i + 8]), []).append(i)
    repeated = {i + k for at in seen.values() if len(at) > 1 for i in at for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)),
            len(repeated), failed)


def check(docs):
    texts = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    rows = quality.quality_report(docs).collect()
    found = sorted(((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
                    for r in rows), key=repr)
    assert found == sorted(((i, *expected(t)) for i, t in texts), key=repr)
    assert not [r for r in rows if r.base_failed and r.kept]
    return rows


def test_counts_of_all_documents(spark, small_root):
    rows = check(read_documents(spark, small_root))
    assert sum(r.kept for r in rows) > len(rows) / 2


def test_odd_texts(spark):
    eight = "a b c d e f g h "
    texts = [None, "", " \t\n", "one", eight, eight * 2, "x y z\x1cq é\U0001f600 " * 9, "same line\n\n \nsame line\r\nsame line",
             "a " * 3000, eight + "x " + eight + "y " + "b c d e f g h x " * 2, "#*$%&|<> <b>" * 5, "w" * 100000]
    rows = [(i, t, None, "clash") for i, t in enumerate(texts)] + [(None, "lost id", "s", None), (5, eight * 2, None, "clash")]
    check(spark.createDataFrame(rows, SCHEMA))
    assert quality.quality_report(spark.createDataFrame([], SCHEMA)).count() == 0


def test_bad_host_gets_strict_limits(spark):
    clean = " ".join(f"word{i}" for i in range(100))
    doubtful = clean + " *" * 15
    broken = clean + " *" * 60
    rows = [(i, broken if i < 90 else doubtful if i < 95 else clean, "https://Bad.example:80/p", "") for i in range(100)]
    rows += [(100 + i, doubtful if i < 5 else clean, f"http://site{i % 9}.example/", "") for i in range(100)]
    rows += [(200, broken, "few.example", ""), (201, doubtful, "few.example", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = {r.doc_id for r in quality.keep_good_documents(docs).collect()}
    # Clean pages stay even on the bad host; doubtful ones go only there.
    assert kept == set(range(95, 200)) | {201}
    assert quality.keep_good_documents(docs).columns == docs.columns
