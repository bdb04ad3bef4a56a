"""Counting and per-group ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_dense(df: DataFrame, partition: Sequence[str], order: Sequence[Column],
                k: int, rank_col: str) -> DataFrame:
    """Rows whose dense rank within ``partition`` under ``order`` is at most k.

    Ties share a rank, so more than k rows can pass.  Spark plans a rank
    filter on a window as a partial ``WindowGroupLimit`` before the shuffle
    and a final one after it, so a partition with very many rows (one hot
    customer) sends only its local top k per task across the network.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return (df.withColumn(rank_col, F.dense_rank().over(w).cast("bigint"))
            .where(F.col(rank_col) <= k))


def preview(df: DataFrame, n: int, order: Sequence[Column | str]) -> DataFrame:
    """The first n rows under a total order (planned as a top-n sort)."""
    return df.orderBy(*order).limit(n)
