"""Interleaving sources at target weights by proportional-fair scheduling.

Each source's documents are cut into blocks.  A source with share ``w`` of the
mix has to place its j-th block in the slots from ``floor((j - 1) / w)`` up to
``ceil(j / w)``; taking the released block with the earliest deadline in every
slot meets all these windows, so that at any point of the mix every source is
less than one block away from its share.

Shares are whole numbers out of ``PERIOD``, so the schedule repeats after
``PERIOD`` slots.  One period is worked out once, and every block of the corpus
then finds its slot by arithmetic, whatever the corpus size.  When a source has
no blocks left its slots stay empty and the others go on at their proportions.

A source too small for a slot in every period shares a stream with others of
about its weight.  The stream is scheduled like a source, and its members take
turns.  So any number of sources keep to their shares: turns keep a member of m
within 1 - 1/m of its part of the stream, and the stream's own deviation adds less
than 1/m.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinerank.llm.work import documents, small_side, stored

PERIOD = 1000
#: Documents in a block.
BLOCK_DOCUMENTS = 32
#: Documents numbered by one task at a time: at least this many, and as many as
#: keep a large table's number of groups around ``GROUPS``.
GROUP_DOCUMENTS, GROUPS = 5_000, 1_000_000
#: Name of the stream for all sources that given shares don't name.
REST = "(other sources)"


def schedule(shares: dict[str, int]) -> list[str]:
    """The stream of every slot of one period; shares are positive whole
    numbers and the period is their sum."""
    period = sum(shares.values())
    released: dict[int, list[tuple[int, str]]] = {}
    for name, share in shares.items():
        for j in range(share):
            released.setdefault(j * period // share, []).append((-(-(j + 1) * period // share), name))
    ready: list[tuple[int, str]] = []
    slots = []
    for slot in range(period):
        for block in released.get(slot, ()):
            heapq.heappush(ready, block)
        slots.append(heapq.heappop(ready)[1])
    return slots


def _whole_shares(weights: dict[str, float]) -> dict[str, int]:
    """Weights as whole numbers, one at least, that add up to about ``PERIOD``."""
    total = sum(weights.values())
    return {name: max(1, round(weight * PERIOD / total)) for name, weight in weights.items()}


def tempered_streams(docs: DataFrame, power: float = 0.5) -> tuple[DataFrame, dict[str, int]]:
    """The stream of every source, and the streams' shares.

    A source weighs its document count to ``power``, which lets small sources
    weigh more than their size.  Rows without a source are one more source.
    Small ones share a stream with those of up to twice their weight.
    """
    sizes = stored(docs.groupBy(docs["source"].cast("string").alias("source")).agg(
        F.pow(F.count("*"), F.lit(power)).alias("weight")), "sources")
    total = sizes.agg(F.sum("weight")).first()[0] or 1.0
    own = F.col("weight") * PERIOD >= total
    halvings = F.floor(F.log2(total / F.col("weight"))).cast("string")
    streams = sizes.select("source", "weight", F.when(own, F.concat(F.lit("source "), F.coalesce("source", F.lit(""))))
                           .otherwise(F.concat(F.lit("small sources "), halvings)).alias("stream"))
    weights = streams.groupBy("stream").agg(F.sum("weight").alias("weight")).orderBy("stream").collect()  # few streams
    return streams.select("source", "stream"), _whole_shares({r.stream: r.weight for r in weights})


def given_streams(docs: DataFrame, shares: dict[str, int]) -> tuple[DataFrame, dict[str, int]]:
    """The same for given shares by source.  The sources not named, and rows without
    a source, take turns in the stream ``REST`` (one slot per period unless given)."""
    name = F.col("source")
    streams = stored(docs.select(docs["source"].cast("string").alias("source")).distinct().withColumn(
        "stream", F.when(name.isin([s for s in shares if s != REST]), name).otherwise(REST)), "sources")
    rest = {} if REST in shares or streams.where(F.col("stream") == REST).isEmpty() else {REST: 1}
    return streams, shares | rest


def _numbered(rows: DataFrame, group: str, order: list[str], groups: int) -> DataFrame:
    """``rows`` with ``_number``, counted from 0 within ``group``.  No task sorts a
    whole group: it is cut by a hash into ``groups`` parts, which follow each other."""
    rows = rows.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(groups)))
    sizes = rows.groupBy(group, "_part").agg(F.count("*").alias("_n"))
    begins = stored(sizes.select(F.col(group).alias("_group"), F.col("_part").alias("_p"), (F.sum("_n").over(
        Window.partitionBy(group).orderBy("_part")) - F.col("_n")).alias("_begin")), "mix-parts")
    within = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order))
    return rows.withColumn("_within", within).join(
        begins, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_p"))).withColumn(
        "_number", F.col("_begin") + F.col("_within") - 1).drop("_part", "_within", "_begin", "_group", "_p")


def interleave(docs: DataFrame, shares: dict[str, int] | None = None) -> DataFrame:
    """``docs`` in mixed order, with the columns ``mix_stream``, ``mix_block``
    (number within the source), ``mix_slot`` and ``mix_position`` (ascending).

    Every row is placed exactly once.  ``shares`` maps sources to whole numbers
    (see :func:`given_streams`); without it, :func:`tempered_streams` sets them.
    Within a source the order is a fixed shuffle by ``doc_id``.  Input columns
    with the names of the new ones are replaced.  An empty table stays empty.
    """
    spark = docs.sparkSession
    streams, shares = given_streams(docs, shares) if shares else tempered_streams(docs)
    seen: dict[str, int] = {}
    slots = []
    for slot, name in enumerate(schedule(shares)):
        slots.append((name, seen.get(name, 0), slot))
        seen[name] = seen.get(name, 0) + 1
    period = spark.createDataFrame(slots, "_stream string, _turn long, _slot long")
    counts = streams.groupBy("stream").agg(F.count("*").alias("_members"))
    names = spark.createDataFrame(list(shares.items()), "stream string, _share long").join(counts, "stream")
    turns = stored(_numbered(streams, "stream", ["source"], streams.count() // GROUP_DOCUMENTS + 1).join(
        names, "stream").select(F.col("source").alias("_name"), F.col("stream").alias("_stream"), "_share", "_members",
                                F.col("_number").alias("_member")), "mix-turns")

    new = ["mix_stream", "mix_block", "mix_slot", "mix_position"]
    kept = [c for c in docs.columns if c not in new]
    count = docs.count()
    rows = docs.select(F.struct(*[docs[c] for c in kept]).alias("_row"), docs["source"].cast("string").alias("_source"),
                       F.xxhash64(F.lit("mix"), docs["doc_id"]).alias("_order"), docs["doc_id"].alias("_id"))
    rows = _numbered(rows, "_source", ["_order", "_id"], count // max(GROUP_DOCUMENTS, count // GROUPS) + 1)
    block = F.floor(F.col("_number") / BLOCK_DOCUMENTS)
    placed = (rows.join(small_side(turns), F.col("_source").eqNullSafe(F.col("_name")))
              .withColumn("_at", block * F.col("_members") + F.col("_member"))  # number within the stream
              .withColumn("_turn", F.col("_at") % F.col("_share"))
              .join(F.broadcast(period), ["_stream", "_turn"])
              .withColumn("_at", F.floor(F.col("_at") / F.col("_share")) * len(slots) + F.col("_slot")))
    return placed.select(
        "_row.*", F.col("_stream").alias("mix_stream"), block.alias("mix_block"), F.col("_at").alias("mix_slot"),
        (F.col("_at") * BLOCK_DOCUMENTS + F.col("_number") % BLOCK_DOCUMENTS).alias("mix_position")).orderBy("mix_position")


def mixing_order(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in a mix of all sources."""
    return interleave(documents(spark, folder).select("doc_id", "source"))
