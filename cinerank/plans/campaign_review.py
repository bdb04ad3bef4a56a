"""Looking back at the campaign: what changed between two runs, whether its
suggestions were rented, and which films its customers would like the shop to buy."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators.current import current_rentals
from cinerank.plans.campaign import DEFAULT_AS_OF, Campaign, campaign_as_of, stored_campaign
from cinerank.sources.tables import RentalTables


def run_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """customer_id, change, changed_columns: every customer of two campaign tables.

    ``change`` is 'added', 'removed', 'changed' or 'unchanged', and ``changed_columns``
    names the columns that differ, in their order.  Texts compare exactly; two nulls
    are equal.  A customer's repeated rows count as one.
    """
    columns = [c for c in old.columns if c != "customer_id"]
    runs = [run.groupBy(F.col("customer_id").alias(f"{side}_id")).agg(F.min(F.struct(*columns)).alias(side))
            for run, side in ((old, "old"), (new, "new"))]
    both = runs[0].join(runs[1], F.col("old_id").eqNullSafe(F.col("new_id")), "full")
    differ = F.filter(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns]),
                      lambda name: name.isNotNull())
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(F.size(differ) > 0, "changed").otherwise("unchanged"))
    return both.select(F.coalesce("old_id", "new_id").alias("customer_id"), change.alias("change"), F.when(
        change == "changed", differ).otherwise(F.array().cast("array<string>")).alias("changed_columns"))


def campaign_changes(spark: SparkSession, data_dir: str, old: str = DEFAULT_AS_OF,
                     new: str = "2024-10-01 00:00:00") -> DataFrame:
    """Which customers joined or left the campaign between two moments, and whose
    mail would differ."""
    return run_changes(campaign_as_of(spark, data_dir, old), campaign_as_of(spark, data_dir, new))


def suggestion_hits(suggestions: dict[str, DataFrame], rented: DataFrame) -> DataFrame:
    """method, customers, suggestions, hits, customers_hit, hit_rate: one row for each
    list of suggested ``(customer_id, film_id)``, also for an empty one.  A suggestion
    is a hit if ``rented`` holds the pair; repeats count once."""
    pair = ["customer_id", "film_id"]
    listed = reduce(DataFrame.unionByName, [
        rows.select(*pair).distinct().withColumn("method", F.lit(name)) for name, rows in suggestions.items()])
    hits = listed.join(rented.select(*pair).distinct().withColumn("hit", F.lit(1)), pair, "left")
    per_customer = hits.groupBy("method", "customer_id").agg(F.count(F.lit(1)).alias("n"), F.count("hit").alias("hits"))
    totals = per_customer.groupBy("method").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("n").alias("suggestions"), F.sum("hits").alias("hits"),
        F.count_if(F.col("hits") > 0).alias("customers_hit"))
    methods = listed.sparkSession.createDataFrame([(name,) for name in suggestions], "method string")
    counts = ["customers", "suggestions", "hits", "customers_hit"]
    return methods.join(totals, "method", "left").na.fill(0, counts).select(
        "method", *counts, F.try_divide(F.col("hits"), F.col("suggestions")).alias("hit_rate"))


def recommendation_backtest(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                            days: int = 90) -> DataFrame:
    """How many of the films that the campaign would have suggested at ``as_of`` its
    customers rented in the ``days`` from then, by kind of suggestion."""
    run = stored_campaign(spark, data_dir, as_of=as_of)
    popular = stored_campaign(spark, data_dir, as_of=as_of, most_popular_first=True)
    begin = F.lit(as_of).cast("timestamp_ntz")
    t = RentalTables(spark, data_dir)
    later = current_rentals(t.rental).where(
        (F.col("rental_date") >= begin) & (F.col("rental_date") < begin + F.make_dt_interval(F.lit(days))))
    rented = later.join(t.inventory.select("inventory_id", "film_id"), "inventory_id")
    return suggestion_hits({"genre_least_rented": run.genre_recommendations,
                            "genre_most_rented": popular.genre_recommendations,
                            "actor": run.actor_recommendations}, rented)


def fans_of_missing_films(c: Campaign) -> DataFrame:
    """film_id, title, genre_fans, actor_fans, fans: catalogue films without a copy, with
    the customers who favour one of their genres, one of their actors, or either.

    A film can have a large part of all customers as fans, so no list of them is
    made: each genre's and each actor's customers are a bitmap, and a film's
    are the union of its bitmaps.
    """
    films = c.tables.film.join(c.tables.inventory.select("film_id"), "film_id", "left_anti").select("film_id", "title")

    def fans(rows: DataFrame, taste: Column) -> DataFrame:
        return (rows.where(taste.isNotNull() & F.col("customer_id").isNotNull())
                .groupBy(taste.alias("taste"), F.bitmap_bucket_number("customer_id").alias("bucket"))
                .agg(F.bitmap_construct_agg(F.bitmap_bit_position("customer_id")).alias("bits")))

    t = c.tables
    genres = t.film_category.join(t.category.select("category_id", F.col("name").alias("taste")), "category_id")
    cast = t.film_actor.select("film_id", F.col("actor_id").alias("taste"))
    found = [films.select("film_id").join(tastes.select("film_id", "taste").distinct(), "film_id").join(liked, "taste")
             .select("film_id", "bucket", "bits", F.lit(kind).alias("kind"))
             for kind, tastes, liked in (("genre", genres, fans(c.top_genres, F.col("movie_genre"))),
                                         ("actor", cast, fans(c.top_actors, F.col("actor_id"))))]
    parts = found[0].unionByName(found[1]).groupBy("film_id", "bucket").agg(*[
        F.bitmap_count(F.bitmap_or_agg(bits)).alias(name) for name, bits in (
            ("genre_fans", F.when(F.col("kind") == "genre", F.col("bits"))),
            ("actor_fans", F.when(F.col("kind") == "actor", F.col("bits"))), ("fans", F.col("bits")))])
    counts = ["genre_fans", "actor_fans", "fans"]
    totals = parts.groupBy("film_id").agg(*[F.sum(n).alias(n) for n in counts])
    return films.join(totals, "film_id", "left").na.fill(0, counts).select("film_id", "title", *counts)


def purchase_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films the shop has no copy of, with the number of customers they would suit."""
    return fans_of_missing_films(stored_campaign(spark, data_dir))
