"""Ranked lexical search over an index whose documents are grouped by length.

A term that occurs ``tf`` times in a document adds ``weight * impact`` to its score.
The impact depends on ``tf`` and on the document's length normaliser ``m`` only, so
documents of equal ``m`` form a stratum: within it a term's postings are sorted by
``tf``, each ``tf`` has one impact, and a term's first impact bounds all it can add.
A query visits the strata in the order of their bounds and stops at the first that
cannot reach its results any more. All arithmetic is in whole numbers.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pathlytics.llm.tables import keep
from pathlytics.llm.words import batches_of_texts

# ASCII letters and digits and everything beyond ASCII belong to terms; A-Z are read as a-z.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
# A stratum with more documents than this is kept in several parts.
PART_DOCUMENTS = 1000
# Queries are searched in blocks of about this many terms.
BLOCK_TERMS = 1_000_000
STRATUM = ("m long, docs array<long>, terms binary, firsts array<int>, tfs array<int>, ends array<int>, places array<int>")


def terms_of(text: str) -> list[bytes]:
    return text.encode().translate(TERM_BYTES).split()


@dataclass
class LexicalIndex:
    strata: DataFrame
    documents: int  # with at least one term
    terms: int  # of all documents, repeats included


def _term_counts(batches):
    for part, texts in batches_of_texts(batches):
        counts = [Counter(terms_of(text)) for text in texts]
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array([c.total() for c in counts], pa.int64()), pa.array([b" ".join(c) for c in counts], pa.binary()),
             pa.array([np.fromiter(c.values(), np.int32, len(c)) for c in counts], pa.list_(pa.int32()))],
            names=["doc_id", "n", "terms", "tfs"])


def _stratum(group: pa.Table) -> pa.Table:
    """One row with all postings of the group's documents: by term, then by falling ``tf``, then by document."""
    group = group.sort_by("doc_id")
    numbers, place, flat = {}, [], []
    for k, terms in enumerate(group.column("terms").to_pylist()):
        own = terms.split()
        flat += [numbers.setdefault(term, len(numbers)) for term in own]
        place.append(np.full(len(own), k, np.int32))
    term, place = np.array(flat, np.int32), np.concatenate(place)
    tf = group.column("tfs").combine_chunks().flatten().to_numpy()
    order = np.lexsort((place, -tf, term))
    term, tf, place = term[order], tf[order], place[order]
    runs = np.flatnonzero(np.diff(term, prepend=-1) | np.diff(tf, prepend=0))
    firsts = np.searchsorted(term[runs], np.arange(len(numbers)))
    row = [group.column("m")[0].as_py(), group.column("doc_id").to_pylist(), b" ".join(numbers), firsts, tf[runs], np.append(runs[1:], len(term)), place]
    kinds = [pa.int64(), pa.list_(pa.int64()), pa.binary(), *[pa.list_(pa.int32())] * 4]
    return pa.table({name: pa.array([value], kind) for name, value, kind in zip(["m", "docs", "terms", "firsts", "tfs", "ends", "places"], row, kinds)})


def build_index(docs: DataFrame) -> LexicalIndex:
    """Index every document (``doc_id, text``) by all of its terms.

    Documents without terms, null texts among them, match nothing and are left
    out, as are rows without an id, which no result could name.
    """
    counted = keep(docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _term_counts, "doc_id long, n long, terms binary, tfs array<int>").where("n > 0"), "term-counts")
    documents, terms = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    m = F.expr(f"10 + (90 * n * {documents}) div {max(terms, 1)}")
    placed = counted.select(m.alias("m"), "doc_id", "terms", "tfs")
    parts = placed.groupBy("m").agg(F.ceil(F.count("*") / PART_DOCUMENTS).alias("parts"))
    part = F.pmod(F.xxhash64("doc_id"), "parts")
    strata = placed.join(parts, "m").withColumn("part", part).groupBy("m", "part").applyInArrow(_stratum, STRATUM)
    return LexicalIndex(keep(strata, "strata"), documents, terms)


def _document_numbers(strata: DataFrame, wanted: set[bytes]) -> dict[bytes, int]:
    """How many documents hold each of the terms."""
    shared = strata.sparkSession.sparkContext.broadcast(wanted)

    def run(batches):
        found = Counter()
        for batch in batches:
            for row in batch.to_pylist():
                starts = [0, *row["ends"]]
                edges = [starts[k] for k in row["firsts"]] + [starts[-1]]
                for k, term in enumerate(row["terms"].split()):
                    if term in shared.value:
                        found[term] += edges[k + 1] - edges[k]
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), pa.array(found.values(), pa.int64())], names=["term", "n"])

    rows = strata.select("terms", "firsts", "ends").mapInArrow(run, "term binary, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    return {bytes(row.term): row.n for row in rows}


class Searcher:
    """The best documents for each of several queries, over any number of strata."""

    def __init__(self, queries: list[list[int]], weights: dict[bytes, tuple[int, int]], top: int):
        self.weights, self.top, self.best = weights, top, [[] for _ in queries]
        self.flat = np.array([t for q in queries for t in q], np.int64)
        self.lengths = np.array([len(q) for q in queries], np.int64)
        self.queries = queries

    def _read(self, row: dict):
        """What each wanted term adds to which documents of a stratum, and the most that each can add."""
        tfs, starts, firsts = np.array(row["tfs"], np.int64), np.array([0, *row["ends"]]), [*row["firsts"], len(row["tfs"])]
        kinds, which = np.unique(tfs, return_inverse=True)
        impacts = (1_000_000_000 * kinds // (1000 * kinds + 8 * row["m"]))[which]
        every, places, added, most = np.repeat(impacts, np.diff(starts)), np.array(row["places"]), {}, np.zeros(len(self.weights), np.int64)
        for k, term in enumerate(row["terms"].split()):
            if term in self.weights:
                number, weight = self.weights[term]
                own = slice(starts[firsts[k]], starts[firsts[k + 1]])
                added[number] = places[own], weight * every[own]
                most[number] = weight * impacts[firsts[k]]
        return np.array(row["docs"]), added, most

    def visit(self, rows: list[dict]) -> None:
        strata = [self._read(row) for row in rows]
        full = self.lengths > 0
        starts = (np.cumsum(self.lengths) - self.lengths)[full]
        bounds = np.zeros((len(self.queries), len(strata)), np.int64)
        for k, (_, _, most) in enumerate(strata):
            bounds[full, k] = np.add.reduceat(most[self.flat], starts) if full.any() else 0
        for query, best, bound in zip(self.queries, self.best, bounds):
            for k in np.argsort(-bound, kind="stable"):
                if bound[k] == 0 or len(best) == self.top and bound[k] < best[0][0]:
                    break
                docs, added, _ = strata[k]
                held = [added[t] for t in query if t in added]
                # Scores stay far below 2**53, so that sums of doubles are exact.
                scores = np.bincount(np.concatenate([p for p, _ in held]), np.concatenate([v for _, v in held]), len(docs)).astype(np.int64)
                least = max(1, best[0][0]) if len(best) == self.top else 1
                chosen = np.flatnonzero(scores >= least)
                if len(chosen) > self.top:
                    chosen = chosen[np.lexsort((docs[chosen], -scores[chosen]))[:self.top]]
                for pair in zip(scores[chosen].tolist(), (-docs[chosen]).tolist()):
                    (heapq.heappush if len(best) < self.top else heapq.heappushpop)(best, pair)


def _search_block(index: LexicalIndex, items: list, top: int) -> DataFrame:
    spark = index.strata.sparkSession
    queries = [sorted(set(terms_of(row.text or ""))) for row in items]
    held = _document_numbers(index.strata, set().union(*queries))
    weight = lambda n: math.floor(1000 * math.log((2 * index.documents + 2) / (2 * n + 1)))
    weights = {term: (k, weight(n)) for k, (term, n) in enumerate(sorted(held.items()))}
    numbered = [[weights[term][0] for term in query if term in weights] for query in queries]
    shared = spark.sparkContext.broadcast((numbered, weights, [row.item_id for row in items]))

    def run(batches):
        searcher = Searcher(*shared.value[:2], top)
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                searcher.visit(batch.slice(at, 64).to_pylist())
        found = [(k, item, -doc, score) for k, (item, best) in enumerate(zip(shared.value[2], searcher.best)) for score, doc in best]
        yield pa.RecordBatch.from_pylist([dict(zip(["query", "item_id", "doc_id", "score"], row)) for row in found],
                                         pa.schema([(name, pa.int64()) for name in ["query", "item_id", "doc_id", "score"]]))

    return index.strata.mapInArrow(run, "query long, item_id long, doc_id long, score long")


def search(index: LexicalIndex, items: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` documents with the highest scores for each item (``item_id, text``): ``item_id, rank, doc_id, score``.

    Equal scores go by ascending ``doc_id``; documents that share no term with the
    item are never returned. An item without terms, or with a null text, has no
    rows. Items that share an id are ranked each by itself.
    """
    items = items.select(F.col("item_id").cast("long"), "text")
    characters = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks, found = 1 + characters // (4 * BLOCK_TERMS), None
    for block in range(blocks):
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        rows = keep(_search_block(index, chosen.collect(), top).withColumn("block", F.lit(block)), "search-results")
        found = rows if found is None else found.union(rows)
    order = Window.partitionBy("block", "query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")
