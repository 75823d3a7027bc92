"""Quality rules per document and per host.

Every document is measured with built-in SQL functions. Documents that break a
rule are counted by host; each host's failure rate is shrunk towards the mean of
all hosts with a beta prior fitted to their rates, so that a host with three bad
pages is not condemned. A document is rejected if it breaks a rule itself, or if
its host's shrunk rate is over one half and it comes near to breaking one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pathlytics.llm.tables import keep, text_or_empty

WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MAX_SYMBOLS_PER_100_WORDS = 25
MAX_DUPLICATE_LINES_PERCENT = 30
MIN_DUPLICATE_LINES = 3
# On a host with a bad record, documents fail at this share of each limit.
STRICT_SHARE = 0.5
BAD_HOST_RATE = 0.5
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def host_of(source: Column) -> Column:
    """The host of a URL, or the whole source where it is a plain name; null counts as an empty name."""
    return F.coalesce(F.regexp_extract(F.lower(source), r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/@]*@)?([^/:?#]*)", 1), F.lit(""))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add a struct ``_m`` with the word, symbol, line and repetition counts of each text.

    Words are runs without ASCII white space. ``n_repeat_words`` counts the words
    covered by eight-word windows that occur at least twice in the text.
    """
    joined = lambda name, step: F.transform(name, lambda h, i: F.xxhash64(h, F.get(name, i + step)))
    n_windows = F.size("_words") - (WINDOW - 1)
    same = lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False))
    return (docs
            .withColumn("_words", F.array_remove(F.split(text_or_empty(text), "[ \\t-\\r]+"), ""))
            .withColumn("_lines", F.filter(F.split(text_or_empty(text), "\n"), lambda x: x.rlike("[^ \\t-\\r]")))
            # Hashes of one, two, four and then eight words in a row.
            .withColumn("_hash1", F.when(n_windows >= 2, F.transform("_words", lambda w: F.xxhash64(w))))
            .withColumn("_hash2", joined("_hash1", 1))
            .withColumn("_hash4", joined("_hash2", 2))
            .withColumn("_hash8", joined("_hash4", 4))
            .withColumn("_windows", F.when(n_windows >= 2, F.slice("_hash8", 1, n_windows)))
            # Only texts with a repeated window are sorted, to bring equal windows together.
            .withColumn("_sorted", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), F.sort_array(
                F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
            .withColumn("_repeats", F.sort_array(F.transform(F.filter(
                "_sorted", lambda s, j: same(F.get("_sorted", j - 1), s) | same(F.get("_sorted", j + 1), s)), lambda s: s["i"])))
            .withColumn("_covered", F.transform("_repeats", lambda p, j: F.least(
                F.lit(WINDOW), F.coalesce(F.get("_repeats", j + 1) - p, F.lit(WINDOW)))))
            .withColumn("_joined", F.array_join("_words", ""))
            .withColumn("_m", F.struct(
                F.size("_words").cast("long").alias("n_words"),
                F.length("_joined").cast("long").alias("word_chars"),
                (F.length("_joined") - F.length(F.regexp_replace("_joined", "[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
                (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
                F.coalesce(F.aggregate("_covered", F.lit(0), lambda a, x: a + x), F.lit(0)).cast("long").alias("n_repeat_words"),
                F.size("_lines").cast("long").alias("n_lines")))
            .drop("_words", "_lines", "_hash1", "_hash2", "_hash4", "_hash8", "_windows", "_sorted", "_repeats", "_covered", "_joined"))


def _breaks_rule(share: float) -> Column:
    """Whether a document exceeds ``share`` of any limit on repetition, symbols or repeated lines."""
    over = [(F.col("_m.n_repeat_words") * 100, F.col("_m.n_words") * MAX_REPEATED_PERCENT),
            (F.col("_m.n_symbols") * 100, F.col("_m.n_words") * MAX_SYMBOLS_PER_100_WORDS),
            (F.when(F.col("_m.n_dup_lines") >= MIN_DUPLICATE_LINES, F.col("_m.n_dup_lines") * 100).otherwise(0), F.col("_m.n_lines") * MAX_DUPLICATE_LINES_PERCENT)]
    return reduce(lambda a, b: a | b, [value > limit * share for value, limit in over])


def host_verdicts(judged: DataFrame) -> DataFrame:
    """Hosts whose shrunk failure rate is too high, from rows of ``_host`` and ``_failed``.

    The prior is the beta distribution with the mean and the between-host
    variance of the observed rates, each host weighing the same.
    """
    hosts = judged.groupBy("_host").agg(F.count("*").alias("n"), F.sum(F.col("_failed").cast("long")).alias("bad"))
    rate = F.col("bad") / F.col("n")
    seen = hosts.agg(F.avg(rate).alias("mean"), F.var_pop(rate).alias("var"), F.avg(1 / F.col("n")).alias("inverse")).first()
    mean = min(max(seen["mean"] or 0.0, 1e-6), 1 - 1e-6)
    # What the rates vary by beyond the noise of counting documents.
    between = max((seen["var"] or 0.0) - mean * (1 - mean) * (seen["inverse"] or 0.0), 1e-6)
    strength = min(max(mean * (1 - mean) / between - 1, 1.0), 1e4)
    shrunk = (F.col("bad") + strength * mean) / (F.col("n") + strength)
    # Written first: with its true size known, the few bad hosts are broadcast and no document moves to its host's task.
    return keep(hosts.where(shrunk > BAD_HOST_RATE).select("_host", shrunk.alias("_host_rate")), "bad-hosts")


def judge(docs: DataFrame) -> DataFrame:
    """Each document with its counts ``_m``, ``_base_failed`` and ``_kept``; all given columns stay.

    An empty or null text has no words and fails. Repeated rows are judged alike,
    and count for their host as often as they occur. No documents give no rows.
    """
    own = docs.select(F.struct("*").alias("_doc"))
    measured = measure(own, "_doc.text").withColumn("_host", host_of(F.col("_doc.source")))
    base = ((F.col("_m.n_words") < MIN_WORDS)
            | (F.col("_m.n_repeat_words") * 100 > F.col("_m.n_words") * MAX_REPEATED_PERCENT))
    judged = keep(measured.withColumn("_base_failed", base).withColumn("_failed", base | _breaks_rule(1.0)), "quality")
    rejected = F.col("_failed") | (F.col("_host_rate").isNotNull() & _breaks_rule(STRICT_SHARE))
    return judged.join(host_verdicts(judged), "_host", "left").withColumn("_kept", ~rejected)


def quality_report(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, its counts, ``base_failed`` and ``kept``."""
    return judge(docs.select("doc_id", "text", "source")).select(
        "_doc.doc_id", *[f"_m.{name}" for name in MEASURES], F.col("_base_failed").alias("base_failed"),
        F.col("_kept").alias("kept"))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their columns unchanged."""
    return judge(docs).where("_kept").select("_doc.*")
