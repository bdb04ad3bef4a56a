"""Rendering logged conversations for chat training.

Chat logs often hold a snapshot after every turn, so most logged conversations
are the beginning of a longer one.  Each prefix of a conversation gets a rolling
hash over its turns; a conversation whose last hash is the hash of a shorter
prefix of another one is dropped, and of equal conversations the one with the
smallest id stays.  The remaining ones are rendered with turn markers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinerank.llm.work import stored

#: Turn numbers that one part of a rendered conversation spans.
PART_TURNS = 1024
#: A prefix hash is three running sums of 40-bit turn hashes.
LANES = ("_a", "_b", "_c")
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def _turns(conversations: DataFrame) -> DataFrame:
    return conversations.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"),
        F.col("role").cast("string"), F.col("text").cast("string"),
        F.floor(F.coalesce(F.col("turn").cast("long"), F.lit(-1)) / PART_TURNS).alias("part"))


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """``(conv_id, part, length, _a, _b, _c)`` after every turn.

    A long conversation is summed in parts that start from the totals of the
    earlier parts, so no task has to hold it whole.
    """
    said = [F.col("role").isNull(), F.col("role"), F.col("text").isNull(), F.col("text")]
    marks = turns.select("conv_id", "part", "turn", F.xxhash64(F.lit(1), *said).alias("x"),
                         F.xxhash64(F.lit(2), *said).alias("y")).distinct()
    in_part = Window.partitionBy("conv_id", "part").orderBy("turn", "x", "y")
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)

    def continued(name: str, rows: DataFrame, value: Column, total: Column) -> DataFrame:
        """Running ``value`` of a conversation from running values of its parts."""
        sizes = rows.groupBy("conv_id", "part").agg(total.alias("_size"))
        before = sizes.select("conv_id", "part",
                              F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
        return (rows.withColumn(name, value).join(before, ["conv_id", "part"])
                .withColumn(name, F.col(name) + F.col("_before")).drop("_before"))

    rows = stored(continued("length", marks, F.row_number().over(in_part), F.count("*")), "turn-hashes")
    for k, lane in enumerate(LANES):
        rows = rows.withColumn(lane, F.shiftrightunsigned(F.xxhash64(F.lit(k), "length", "x", "y"), 24))
    sums = rows.groupBy("conv_id", "part").agg(*[F.sum(c).alias(f"{c}_size") for c in LANES])
    before = sums.select("conv_id", "part", *[
        F.coalesce(F.sum(f"{c}_size").over(earlier), F.lit(0)).alias(f"{c}_before") for c in LANES])
    running = Window.partitionBy("conv_id", "part").orderBy("length")
    return (rows.select("conv_id", "part", "length", *[F.sum(c).over(running).alias(c) for c in LANES])
            .join(before, ["conv_id", "part"])
            .select("conv_id", "part", "length", *[(F.col(c) + F.col(f"{c}_before")).alias(c) for c in LANES]))


def maximal_conversations(hashes: DataFrame) -> DataFrame:
    """``(conv_id, turns)`` of the conversations that no other one continues."""
    key = ["length", *LANES]
    lengths = hashes.groupBy("conv_id").agg(F.max("length").alias("turns"))
    marked = hashes.join(lengths, "conv_id")
    whole = marked.where("length = turns").groupBy(*key).agg(F.min("conv_id").alias("conv_id"))
    begun = marked.where("length < turns").select(*key).distinct()
    return whole.join(begun, key, "left_anti").select("conv_id", F.col("length").alias("turns"))


def render(conversations: DataFrame) -> DataFrame:
    """``(conv_id, part, turns, text)`` of every maximal conversation.

    ``turns`` is the length of the whole conversation.  Its text is the
    parts in order; one that numbers its turns below ``PART_TURNS`` has a single
    part 0.  Turns are ordered by number, those without one come first (part
    -1), and exact repeats of a turn are dropped.  A missing role is written
    as ``unknown`` and a missing text as empty.  Turn markers inside a text are
    broken up, so that no text can open or close a turn.  Rows without a
    ``conv_id`` belong to no conversation and are left out.
    """
    turns = _turns(conversations).where("conv_id is not null")
    hashes = stored(prefix_hashes(turns), "prefix-hashes")
    kept = stored(maximal_conversations(hashes), "maximal")
    parts = hashes.select("conv_id", "part").distinct().join(kept, "conv_id")

    def plain(text: Column) -> Column:
        return reduce(lambda t, mark: F.replace(t, F.lit(mark), F.lit(f"< {mark[1:]}")), (OPEN, CLOSE), text)

    said = F.transform("said", lambda t: F.concat(
        F.lit(OPEN), plain(F.coalesce(t["role"], F.lit("unknown"))), F.lit("\n"),
        plain(F.coalesce(t["text"], F.lit(""))), F.lit(f"{CLOSE}\n")))
    # Turns with one number are ordered as the hashes order them.
    order = [F.xxhash64(F.lit(k), F.col("role").isNull(), "role", F.col("text").isNull(), "text").alias(n)
             for k, n in ((1, "x"), (2, "y"))]
    return (turns.join(parts, ["conv_id", "part"])
            .groupBy("conv_id", "part", F.col("turns"))
            .agg(F.array_distinct(F.sort_array(F.collect_list(
                F.struct("turn", *order, "role", "text")))).alias("said"))
            .select("conv_id", "part", "turns", F.array_join(said, "").alias("text")))


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged conversation that no longer one contains, rendered."""
    return render(spark.read.parquet(f"{folder.rstrip('/')}/conversations.parquet"))
