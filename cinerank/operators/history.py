"""What a change log said at past moments, and what happened after them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAY = 86_400_000_000  # microseconds


def rental_histories(rental: DataFrame, key: str, moments: Sequence[tuple[dt.datetime, dt.datetime | None]],
                     ahead_days: int, recent_days: Sequence[int]) -> DataFrame:
    """One row per moment and ``key`` (a column of the log) with a rental before or after it.

    A moment is ``(at, judged)``.  Its past is read from the rows written up to ``at``,
    as a job running then would have seen it; what came in the ``ahead_days`` after it is
    read from the rows written up to ``judged`` (None: all rows).  Columns: ``at``, the key,
    ``rentals`` (all before ``at``), ``recent_<n>`` (in the last n days), ``idle_days`` since
    the latest (null without one) and ``ahead`` (rentals after ``at``).  Rentals without a
    date or key don't count.

    The log is read and merged once for all moments.
    """
    cuts = list(dict.fromkeys(cut for moment in moments for cut in moment))

    def stamp(at: dt.datetime):
        return F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz")

    versions = []
    for i, cut in enumerate(cuts):
        seen = F.col("last_update") if cut is None else F.when(F.col("last_update") <= stamp(cut), F.col("last_update"))
        versions += [F.max_by(key, seen).alias(f"key_{i}"), F.max_by("rental_date", seen).alias(f"date_{i}")]
    merged = rental.groupBy("rental_id").agg(*versions)

    events = []
    for at, judged in moments:
        for cut, past in ((at, True), (judged, False)):
            i = cuts.index(cut)
            age = F.timestamp_diff("MICROSECOND", F.col(f"date_{i}"), stamp(at)) / DAY
            wanted = (age > 0) if past else (age <= 0) & (age > -ahead_days)
            events.append(F.when(wanted & F.col(f"key_{i}").isNotNull(), F.struct(
                stamp(at).alias("at"), F.col(f"key_{i}").alias(key), age.alias("age"))))
    age = F.col("e.age")
    return (merged.select(F.explode(F.array_compact(F.array(*events))).alias("e"))
            .groupBy("e.at", f"e.{key}")
            .agg(F.count_if(age > 0).alias("rentals"),
                 *[F.count_if((age > 0) & (age <= n)).alias(f"recent_{n}") for n in recent_days],
                 F.min(F.when(age > 0, age)).alias("idle_days"),
                 F.count_if(age <= 0).alias("ahead")))
