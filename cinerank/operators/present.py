"""Presentation: pivot ranked rows into fixed columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pivot_slots(df: DataFrame, key: str, value: Column,
                slots: Sequence[tuple[str, Column]]) -> DataFrame:
    """One row per key with one column per named slot: the greatest value
    among the key's rows matching the slot's condition, null if none.

    Written as conditional aggregation, so the output columns are fixed
    whatever values occur, and the aggregate combines map-side.
    """
    return df.groupBy(key).agg(
        *[F.max(F.when(cond, value)).alias(name) for name, cond in slots])
