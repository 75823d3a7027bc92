"""Size checks before broadcasting a join side.

A side is broadcast only when counting it proves it small. Beyond the bound
the plain DataFrame is returned and Spark shuffles both sides (adaptive
execution may still pick a broadcast at run time from measured sizes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    The count runs on the (small, dimension-like) side only.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
