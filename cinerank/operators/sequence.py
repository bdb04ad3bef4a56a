"""Order statistics of each key's sorted timestamps without one task per key."""

from __future__ import annotations

import datetime as dt
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Ship this module's task code with the job, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EPOCH = dt.datetime(1970, 1, 1)
_SUMMARY = "part int, k long, n long, first long, last long, max_gap long"


def _summaries(batches):
    """Per partition (sorted by key, then time): one summary per key run."""
    carry = None
    for pdf in batches:
        if pdf.empty:
            continue
        part = int(pdf["part"].iloc[0])
        k = pdf["k"].to_numpy()
        t = pdf["t"].to_numpy()
        starts_mask = np.ones(len(k), dtype=bool)
        starts_mask[1:] = k[1:] != k[:-1]
        gaps = np.zeros(len(k), dtype=np.int64)
        gaps[1:] = t[1:] - t[:-1]
        gaps[starts_mask] = 0
        starts = np.flatnonzero(starts_mask)
        ends = np.append(starts[1:], len(k)) - 1
        n = ends - starts + 1
        first, last = t[starts].copy(), t[ends].copy()
        max_gap = np.maximum.reduceat(gaps, starts)
        keys = k[starts]
        if carry is not None and carry[1] == keys[0]:
            joined_gap = int(t[0] - carry[4])
            n[0] += carry[2]
            first[0] = carry[3]
            max_gap[0] = max(int(max_gap[0]), carry[5], joined_gap)
        elif carry is not None:
            yield pd.DataFrame([carry], columns=["part", "k", "n", "first", "last", "max_gap"])
        if len(keys) > 1:
            yield pd.DataFrame({"part": part, "k": keys[:-1], "n": n[:-1], "first": first[:-1],
                                "last": last[:-1], "max_gap": max_gap[:-1]})
        carry = (part, int(keys[-1]), int(n[-1]), int(first[-1]), int(last[-1]), int(max_gap[-1]))
    if carry is not None:
        yield pd.DataFrame([carry], columns=["part", "k", "n", "first", "last", "max_gap"])


def sorted_gaps(df: DataFrame, key: str, ts: str, partitions: int | None = None) -> DataFrame:
    """key, n, first_us, last_us, max_gap_us over each key's non-null
    timestamps (repeats kept), in microseconds since 1970.

    The rows are range-partitioned on (key, time), so a key holding a large
    share of all rows is split over many tasks instead of one window
    partition.  Each task summarises its sorted runs in vectorised pandas
    code; the gaps across task boundaries are then added from the small
    per-(task, key) summaries, ordered by task.
    """
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    micros = F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), F.col(ts))
    points = (df.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
              .select(F.col(key).cast("bigint").alias("k"), micros.alias("t")))
    ranged = (points.repartitionByRange(parts, "k", "t").sortWithinPartitions("k", "t")
              .withColumn("part", F.spark_partition_id()))
    summary = ranged.mapInPandas(_summaries, _SUMMARY)
    by_part = Window.partitionBy("k").orderBy("part")
    edges = summary.withColumn("_edge", F.col("first") - F.lag("last").over(by_part))
    return (edges.groupBy("k")
            .agg(F.sum("n").alias("n"), F.min("first").alias("first_us"),
                 F.max("last").alias("last_us"),
                 F.greatest(F.max("max_gap"), F.coalesce(F.max("_edge"), F.lit(0))).alias("max_gap_us"))
            .withColumnRenamed("k", key))
