"""Per-group top-k.

Ranking filters directly on ``row_number`` so that Catalyst plans a partial
``WindowGroupLimit`` before the shuffle: every map task keeps at most ``k``
rows per group, so a group with millions of candidates ships only ``k`` rows
per task across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows ranked ``1..m`` (``m <= k``) within each ``by`` group.

    ``order`` should end with a unique column so that ties are broken the same
    way on every run and under every partitioning.
    """
    window = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(window)).where(F.col(rank_col) <= k)
