"""Whitening of embeddings: uncorrelated components of equal variance.

Entries are read as whole numbers, so sums are exact. Each task reduces its centred
rows to a small triangle by QR, and the triangles are merged in a tree; the last one
has the singular values and right singular vectors of all rows. The covariance
matrix itself, whose condition is the square of theirs, is never formed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathlytics.llm.bidiagonal import right_singular_vectors
from pathlytics.llm.tables import keep

SCALE, OFFSET = 1024, 100_000
# Entries beyond this have no exact whole number; their rows count as not finite.
LARGEST = float(1 << 40)
# Squared singular values below this share of the largest are rounding errors.
NO_VARIANCE = 1e-24
BLOCK_ROWS = 4096
MERGED = 16


def whole_numbers(embedding: str) -> F.Column:
    return F.transform(embedding, lambda c: F.floor(c.cast("double") * SCALE).cast("long") + OFFSET)


def usable(embeddings: DataFrame) -> DataFrame:
    """``vec_id, x`` of the rows whose vector is complete and finite and has the most common length."""
    finite = F.forall("embedding", lambda c: F.coalesce(~F.isnan(c) & (F.abs(c.cast("double")) < LARGEST), F.lit(False)))
    rows = embeddings.where(F.coalesce(finite, F.lit(False)) & (F.size("embedding") > 0))
    lengths = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.where(F.size("embedding") == (lengths["size"] if lengths else 0)).select(
        F.col("vec_id").cast("long"), whole_numbers("embedding").alias("x"))


def _matrices(batches, name: str, size: int, kind):
    for batch in batches:
        values = batch.column(name).flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(-1, size)
        for at in range(0, len(values), BLOCK_ROWS):
            yield batch.slice(at, BLOCK_ROWS), values[at:at + BLOCK_ROWS]


def _triangle(blocks, size: int):
    """One row with the triangle of all the blocks' rows."""
    r = np.empty((0, size))
    for block in blocks:
        r = np.linalg.qr(np.concatenate([r, block]), mode="r")
    if len(r):
        yield pa.RecordBatch.from_arrays([pa.array([r.ravel()], pa.list_(pa.float64()))], names=["r"])


def reduce_rows(rows: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """A square triangle with the singular values of the centred rows."""
    size = len(sums)
    parts = keep(rows.select("x").mapInArrow(
        lambda batches: _triangle(((x * n - sums) / n for _, x in _matrices(batches, "x", size, np.int64)), size), "r array<double>"), "triangles")
    number = parts.count()
    while number > 1:
        number = -(-number // MERGED)
        parts = keep(parts.repartition(number).mapInArrow(
            lambda batches: _triangle((r for _, r in _matrices(batches, "r", size, float)), size), "r array<double>"), "triangles")
    r = np.array(parts.first().r).reshape(-1, size)
    return np.concatenate([r, np.zeros((size - len(r), size))])


def whiten(embeddings: DataFrame, components: int = 8) -> DataFrame:
    """The leading whitened components of every complete, finite vector (``vec_id, embedding``).

    Returns one row for each vector and component, from 1 by falling variance:
    ``vec_id, component, n, deviation, whitened, explained, identity_error``. ``n`` is
    the number of vectors, ``deviation`` the exact sum over dimensions of
    ``(n * x - sum)**2`` (null where it exceeds a long), ``explained`` the component's share of the whole variance, and
    ``identity_error`` how far the result's covariance is from the identity.
    Vectors that are null, empty, of unusual length, or with a null, infinite or
    NaN entry have no rows. Repeated rows count and are returned as often as they
    occur. Components without variance are left out, so that equal vectors, or a
    single one, give an empty result.
    """
    rows = keep(usable(embeddings), "whole-numbers")
    totals = rows.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("s"), F.count("*").alias("n")).orderBy("pos").collect()
    n, sums = totals[0].n if totals else 0, np.array([t.s for t in totals], np.int64)
    values, directions = right_singular_vectors(reduce_rows(rows, n, sums), components) if n else (np.zeros(0), np.empty((0, 0)))
    components = int(np.sum(values[:components] > NO_VARIANCE * max(values, default=0)))
    directions = directions[:, :components] / np.sqrt(values[:components] / max(n, 1))
    schema = "vec_id long, deviation long, whitened array<double>"

    def project(batches):
        for part, x in _matrices(batches, "x", len(sums), np.int64):
            centred = x * n - sums
            fits = np.square(centred.astype(float)).sum(axis=1) < 2.0 ** 63 * (1 - 1e-9)
            whitened = centred / n @ directions
            yield pa.RecordBatch.from_arrays([part.column("vec_id"), pa.array(np.square(centred).sum(axis=1), mask=~fits),
                                              pa.array(list(whitened), pa.list_(pa.float64()))], names=["vec_id", "deviation", "whitened"])

    found = keep(rows.mapInArrow(project, schema) if components else rows.limit(0).select(
        "vec_id", F.lit(0).cast("long").alias("deviation"), F.array().cast("array<double>").alias("whitened")), "whitened")
    share = F.element_at(F.array(*[F.lit(float(v / values.sum())) for v in values[:components]] or [F.lit(0.0)]), F.col("component"))
    return found.select("vec_id", "deviation", F.posexplode("whitened").alias("pos", "whitened")).select(
        "vec_id", (F.col("pos") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened").select(
        "*", share.alias("explained"), F.lit(identity_error(found, components)).alias("identity_error"))


def identity_error(found: DataFrame, components: int) -> float:
    """The largest absolute entry of the covariance of ``whitened`` less the identity."""
    w = lambda k: F.col("whitened")[k]
    pairs = [(a, b) for a in range(components) for b in range(a, components)]
    if not pairs:
        return 0.0
    row = found.agg(*[F.covar_pop(w(a), w(b)) for a, b in pairs]).first()
    return max(abs(value - (a == b)) for value, (a, b) in zip(row, pairs))
