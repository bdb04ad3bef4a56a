"""Data-quality checks on the rental log and its references."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def reasons_array(checks: Sequence[tuple[str, Column]]) -> Column:
    """An array of the names whose condition holds, in the given order."""
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
                    lambda x: x.isNotNull())


def dangling_references(child: DataFrame, column: str, parent: DataFrame,
                        parent_key: str, link: str) -> DataFrame:
    """One row: link, checked (non-null values), missing (values absent from
    the parent's key) and missing_values (distinct such values)."""
    keys = parent.select(F.col(parent_key).alias("_pk")).distinct()
    values = child.select(F.col(column).alias("_v")).where(F.col("_v").isNotNull())
    return (values.join(keys, F.col("_v") == F.col("_pk"), "left")
            .agg(F.count(F.lit(1)).alias("checked"),
                 F.count(F.when(F.col("_pk").isNull(), F.lit(1))).alias("missing"),
                 F.count_distinct(F.when(F.col("_pk").isNull(), F.col("_v"))).alias("missing_values"))
            .select(F.lit(link).alias("link"), "checked", "missing", "missing_values"))


def event_time(rental: DataFrame) -> Column:
    """The moment a log row describes: its return if it has one, else its rental."""
    return F.coalesce(rental["return_date"], rental["rental_date"])


def hours_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(3_600_000_000.0)
