"""Peer comparison: percent rank, averages and shares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def descending_percent_rank(rows: DataFrame, group: str, value: str,
                            weight: Column | None = None) -> DataFrame:
    """group, value, p: the percent rank of each distinct value within its
    group when the rows are ordered by value descending.

    p = (weight of rows with a strictly greater value) / (group weight - 1),
    or 0 for a group of weight 1; each row counts ``weight`` times (1 by
    default).  This is exactly ``percent_rank()`` over the repeated rows, but
    computed from a histogram of (group, value) with partial aggregation, so
    a group with millions of rows never lands in one window task: the
    window runs over the distinct values only, which are few because counts
    summing to N take at most sqrt(2N) distinct values.
    """
    w = F.lit(1) if weight is None else weight
    hist = rows.groupBy(group, value).agg(F.sum(w).cast("bigint").alias("_w"))
    whole = Window.partitionBy(group)
    above = (Window.partitionBy(group).orderBy(F.col(value).desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    return (hist
            .withColumn("_n", F.sum("_w").over(whole))
            .withColumn("_above", F.coalesce(F.sum("_w").over(above), F.lit(0)))
            .select(group, value,
                    F.when(F.col("_n") > 1,
                           F.col("_above").cast("double") / (F.col("_n") - 1).cast("double"))
                    .otherwise(F.lit(0.0)).alias("p")))


def top_percent(p: Column) -> Column:
    """Percent rank as a whole 'top X%' figure: round(100 * p) half away
    from zero, with 0 raised to 1, so the best in a group is in the top 1%."""
    pct = F.round(F.lit(100.0) * p, 0).cast("bigint")
    return F.when(pct == 0, F.lit(1).cast("bigint")).otherwise(pct)


def floor_mean(df: DataFrame, group: str, value: str, alias: str) -> DataFrame:
    """group, floor(mean(value)) as a 64-bit integer."""
    return df.groupBy(group).agg(F.floor(F.avg(value)).cast("bigint").alias(alias))


def share_percent(part: Column, whole: Column, digits: int = 2) -> Column:
    """100 * part / whole in double precision, rounded half away from zero."""
    return F.round(F.lit(100.0) * part.cast("double") / whole.cast("double"), digits)
