"""Suggest the top-ranked items of a group that a user has not seen."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerank.session import fresh_dir
from cinerank.sources.store import BROADCAST_ROWS, publish

#: First places of each group that most seeds stay within.
NEAR_PLACES = 1_000

#: An ordering: column names, each with whether it descends.
Order = Sequence[tuple[str, bool]]


def _sorted(order: Order) -> list[Column]:
    return [F.col(c).desc() if descends else F.col(c).asc() for c, descends in order]


def rank_in_groups(items: DataFrame, group: str, order: Order, rank_col: str) -> DataFrame:
    """``items`` with their dense rank within ``group``.

    A group can hold a large part of all items, so no task sorts one whole:
    items are ranked among those with the same value of the first ordering
    column, and the number of places before that value is added.  Those
    numbers come from a histogram with one row per group and value.
    """
    (lead, descends), rest = order[0], order[1:] or order[:1]
    places = (items.select(group, lead, *{c for c, _ in rest} - {lead}).distinct()
              .groupBy(F.col(group).alias("_g"), F.col(lead).alias("_v")).agg(F.count(F.lit(1)).alias("_n")))
    earlier = Window.partitionBy("_g").orderBy(*_sorted([("_v", descends)]))
    before = places.select("_g", "_v", (F.sum("_n").over(earlier) - F.col("_n")).alias("_before"))
    within = Window.partitionBy(group, lead).orderBy(*_sorted(rest))
    return (items.withColumn(rank_col, F.dense_rank().over(within))
            .join(before, F.col(group).eqNullSafe(F.col("_g")) & F.col(lead).eqNullSafe(F.col("_v")))
            .withColumn(rank_col, F.col(rank_col) + F.col("_before")).drop("_g", "_v", "_before"))


def _excluded_places(asked: DataFrame, places: DataFrame, on: list[str], rows: int, most: int) -> DataFrame:
    """``asked`` with the places of its items, up to its ``_limit``.

    ``places``, with about ``rows`` rows, is sent to every executor if it has at most ``most``.  Otherwise
    its first places are, if these are few enough, and only seeds with a higher limit need a shuffle.
    """
    within = F.col("_pos") <= F.col("_limit")
    near = places.where(F.col("_pos") <= NEAR_PLACES)
    if rows <= most:
        return asked.join(F.broadcast(places), on).where(within)
    if near.count() > most:
        return asked.join(places, on).where(within)
    far = F.col("_limit") > NEAR_PLACES
    return (asked.where(~far).join(F.broadcast(near), on).where(within)
            .unionByName(asked.where(far).join(places, on).where(within)))


def recommend_unseen(seeds: DataFrame, items: DataFrame, exclusions: DataFrame, *,
                     group: str, user: str, item: str, order: Order,
                     k: int, budget: Column, rank_partition: Sequence[str],
                     rank_col: str, most: int = BROADCAST_ROWS) -> DataFrame:
    """For every seed row (a user asking for items of one group), the items of
    that group the user is not excluded from, dense-ranked within
    ``rank_partition`` under ``order``; ranks 1..k are kept, ties included.

    Pairing every seed with every item of its group would emit all pairs of
    a group.  Instead the items are dense-ranked once per group, and a seed
    only asks for positions.  A position is gone for a user who is excluded from
    all its items; the first k that are left follow from the numbers of those
    that are gone.  Items meet the seeds last, so many items that tie for a
    position cost nothing before they are returned.  A seed whose exclusions hit
    at most ``budget`` items finds its top k within ``k + budget`` positions, so
    exclusions further down are dropped early.  More than ``most`` items are ranked
    once and stored.

    ``seeds`` must hold ``user`` and ``group``; ``items`` must hold distinct rows of
    ``group``, ``item`` and the columns of ``order``; ``exclusions`` holds ``user`` and
    ``item``.  Column names other than these must not clash.
    """
    items = items.where(F.col(group).isNotNull())
    ranked, count = rank_in_groups(items, group, order, "_pos"), items.count()
    if count > most:
        ranked = publish(ranked, fresh_dir(items.sparkSession, "places"))
    seeds = seeds.where(F.col(group).isNotNull())
    asks = seeds.groupBy(user, group).agg(F.max(F.lit(k) + budget).alias("_limit"))
    places = ranked.select(group, item, "_pos", F.count(F.lit(1)).over(Window.partitionBy(group, "_pos")).alias("_size"))
    seen = (_excluded_places(exclusions.select(user, item).join(asks, user), places, [group, item], count, most)
            .groupBy(user, group, "_pos").agg(F.collect_set(item).alias("_seen"), F.max("_size").alias("_size")))
    # The n-th position gone has (_pos - n) positions left before it.
    before = F.col("_pos") - F.row_number().over(Window.partitionBy(user, group).orderBy("_pos"))
    gone = (seen.where(F.size("_seen") == F.col("_size")).select(user, group, before.alias("_before"))
            .groupBy(user, group).agg(F.array(*[F.count_if(F.col("_before") < n) + n for n in range(1, k + 1)]).alias("_left")))
    first = F.array(*[F.lit(n).cast("bigint") for n in range(1, k + 1)])
    columns = [c for c, _ in order]
    final = Window.partitionBy(*rank_partition).orderBy(*_sorted(order))
    wanted = (seeds.join(gone, [user, group], "left")
              .withColumn("_pos", F.explode(F.coalesce("_left", first))).drop("_left")
              .join(ranked.select(group, "_pos", *columns).distinct(), [group, "_pos"])
              .withColumn(rank_col, F.dense_rank().over(final).cast("bigint"))
              .where(F.col(rank_col) <= k).drop(*columns))
    return (wanted.join(seen.select(user, group, "_pos", "_seen"), [user, group, "_pos"], "left")
            .join(ranked, [group, "_pos"])
            .where(F.col("_seen").isNull() | ~F.array_contains("_seen", F.col(item))).drop("_pos", "_seen"))
