"""Shop analytics over current rentals: genre profiles and leaderboards,
customer activity, stock use, time trends and rating mix.

All of them start from the shared, pre-aggregated stages of
:class:`cinerank.plans.campaign.Campaign` (current rentals, customer x film
rentals, genre counts), so each reads the log through the same plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinerank.operators.current import current_rentals
from cinerank.operators.facts import by_cast_member, copy_labels, film_genres, label_rentals
from cinerank.operators.quality import hours_between
from cinerank.operators.ranking import top_k_dense
from cinerank.plans.campaign import Campaign, CampaignOptions, stage_store
from cinerank.plans.rental_log import quarantine_reasons
from cinerank.session import fresh_dir
from cinerank.sources.store import publish
from cinerank.sources.tables import RentalTables

# The moment overdue rentals still out are measured against.
OVERDUE_AS_OF = "2025-01-01 00:00:00"
_DAY_US = 86_400_000_000


def _campaign(spark: SparkSession, data_dir: str) -> Campaign:
    return Campaign(RentalTables(spark, data_dir), CampaignOptions())


def customer_genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-null genre of every customer: count, share of the
    customer's genre-labelled rentals and rank among their genres."""
    c = _campaign(spark, data_dir)
    totals = c.customer_totals.withColumnRenamed("total_rent", "_all")
    named = c.genre_counts.where(F.col("movie_genre").isNotNull())
    by_count = Window.partitionBy("customer_id").orderBy(F.col("total_rent").desc(), F.col("movie_genre").desc())
    ranked = named.withColumn("genre_rank", F.dense_rank().over(by_count).cast("bigint"))
    return (ranked.join(totals, "customer_id")
            .select("customer_id", "movie_genre", "total_rent",
                    (F.col("total_rent").cast("double") / F.col("_all")).alias("share"),
                    "genre_rank"))


def genre_leaderboard(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """The heaviest renters of each genre: dense ranks 1..places, ties kept."""
    counts = _campaign(spark, data_dir).genre_counts.where(F.col("movie_genre").isNotNull())
    return (top_k_dense(counts, ["movie_genre"], [F.col("total_rent").desc()], places, "position")
            .select("movie_genre", "customer_id", "total_rent", "position"))


def genre_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre: rentals, distinct renters, distinct films rented, floored
    rentals per renter and the largest count of one customer."""
    c = _campaign(spark, data_dir)
    audience = (c.genre_counts.where(F.col("movie_genre").isNotNull())
                .groupBy("movie_genre")
                .agg(F.sum("total_rent").cast("bigint").alias("rentals"),
                     F.count(F.lit(1)).alias("renters"),
                     F.max("total_rent").alias("max_rent")))
    films = (c.film_popularity.where(F.col("movie_genre").isNotNull())
             .groupBy("movie_genre").agg(F.count_distinct("film_id").alias("films_rented")))
    return (audience.join(films, "movie_genre", "left")
            .select("movie_genre", "rentals", "renters",
                    F.coalesce("films_rented", F.lit(0)).cast("bigint").alias("films_rented"),
                    F.floor(F.col("rentals") / F.col("renters")).cast("bigint").alias("avg_rent"),
                    "max_rent"))


def customer_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: rentals, distinct films and genres, first and last
    rental date and how many came back."""
    c = _campaign(spark, data_dir)
    genres = (c.genre_counts.where(F.col("movie_genre").isNotNull())
              .groupBy("customer_id").agg(F.count(F.lit(1)).alias("distinct_genres")))
    activity = (c.customer_films.groupBy("customer_id")
                .agg(F.sum("rentals").cast("bigint").alias("rentals"),
                     F.count("copy_film_id").alias("distinct_films"),
                     F.min("earliest_rental_date").alias("first_rental"),
                     F.max("latest_rental_date").alias("last_rental"),
                     F.sum("returned").cast("bigint").alias("returned")))
    return (activity.join(genres, "customer_id", "left")
            .select("customer_id", "rentals", "distinct_films",
                    F.coalesce("distinct_genres", F.lit(0)).cast("bigint").alias("distinct_genres"),
                    "first_rental", "last_rental", "returned"))


def _known_cast(t: RentalTables) -> DataFrame:
    """Distinct (film_id, actor_id) cast rows whose actor is in ``actor``."""
    return (t.film_actor.select("film_id", "actor_id").distinct()
            .join(t.actor.select("actor_id"), "actor_id"))


def actor_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per actor: current rentals of films they appear in, and distinct renters."""
    c = _campaign(spark, data_dir)
    t = c.tables
    cast = t.film_actor.select("film_id", "actor_id").distinct()
    per_customer = (by_cast_member(c.customer_films, "copy_film_id", cast, "inner", c.log_size)
                    .groupBy("customer_id", "actor_id").agg(F.sum("rentals").alias("_n")))
    per_actor = per_customer.groupBy("actor_id").agg(
        F.sum("_n").cast("bigint").alias("rentals"), F.count(F.lit(1)).alias("renters"))
    return (t.actor.select("actor_id", "first_name", "last_name")
            .join(per_actor, "actor_id", "left")
            .select("actor_id", "first_name", "last_name",
                    F.coalesce("rentals", F.lit(0)).cast("bigint").alias("rentals"),
                    F.coalesce("renters", F.lit(0)).cast("bigint").alias("renters")))


def top_actor_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """The actors with the most rentals in each genre (all of them on a tie)."""
    c = _campaign(spark, data_dir)
    t = c.tables
    genres = c.film_genres.where(F.col("movie_genre").isNotNull()).select("film_id", "movie_genre")
    per_pair = (c.film_rentals.where(F.col("film_id").isNotNull())
                .join(genres, "film_id").join(_known_cast(t), "film_id")
                .groupBy("movie_genre", "actor_id").agg(F.sum("rentals").cast("bigint").alias("rentals")))
    best = per_pair.groupBy("movie_genre").agg(F.max("rentals").alias("rentals"))
    return (per_pair.join(best, ["movie_genre", "rentals"])
            .join(t.actor.select("actor_id", "first_name", "last_name"), "actor_id")
            .select("movie_genre", "actor_id", "first_name", "last_name", "rentals"))


def repeat_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films a customer rented at least twice, with first and last date."""
    cf = _campaign(spark, data_dir).customer_films
    return (cf.where(F.col("copy_film_id").isNotNull() & (F.col("rentals") >= 2))
            .select("customer_id", F.col("copy_film_id").alias("film_id"),
                    F.col("rentals").cast("bigint").alias("times"),
                    F.col("earliest_rental_date").alias("first_rental"),
                    F.col("latest_rental_date").alias("last_rental")))


def inventory_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every copy with its number of current rentals and latest rental date."""
    t = RentalTables(spark, data_dir)
    use = (current_rentals(t.rental, with_customer=False)
           .groupBy("inventory_id")
           .agg(F.count(F.lit(1)).alias("rentals"), F.max("rental_date").alias("last_rental")))
    return (t.inventory.select("inventory_id", "film_id", "store_id")
            .join(use, "inventory_id", "left")
            .select("inventory_id", "film_id", "store_id",
                    F.coalesce("rentals", F.lit(0)).cast("bigint").alias("rentals"),
                    "last_rental"))


def films_never_rented(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue films none of whose copies a current rental names."""
    t = RentalTables(spark, data_dir)
    rented_copies = (current_rentals(t.rental, with_customer=False)
                     .select("inventory_id").distinct())
    rented_films = (t.inventory.join(rented_copies, "inventory_id")
                    .select("film_id").distinct())
    copies = t.inventory.groupBy("film_id").agg(F.count(F.lit(1)).alias("copies"))
    return (t.film.select("film_id", "title")
            .join(rented_films, "film_id", "left_anti")
            .join(copies, "film_id", "left")
            .select("film_id", "title", F.coalesce("copies", F.lit(0)).cast("bigint").alias("copies")))


def _dated_genre_rows(c: Campaign, columns: list[str]) -> DataFrame:
    """Current rentals with ``columns`` labelled with each genre of their film."""
    t = c.tables
    labels = copy_labels(t.inventory, film_genres(t.film, t.film_category, t.category))
    return label_rentals(c.rental_current, labels, columns + ["movie_genre"])


def monthly_genre_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rentals and distinct renters of each genre per calendar month."""
    c = _campaign(spark, data_dir)
    rows = _dated_genre_rows(c, ["customer_id", "rental_date"])
    return (rows.where(F.col("rental_date").isNotNull() & F.col("movie_genre").isNotNull())
            .groupBy(F.trunc(F.to_date("rental_date"), "month").alias("month"), "movie_genre")
            .agg(F.count(F.lit(1)).alias("rentals"),
                 F.count_distinct("customer_id").alias("renters")))


def daily_counts(current: DataFrame) -> DataFrame:
    """day, rentals, renters, returns from current rentals, in one pass:
    each rental contributes a rental event and, if returned, a return event."""
    events = current.select(
        F.explode(F.array(
            F.struct(F.to_date("rental_date").alias("day"), F.lit(True).alias("out"),
                     F.col("customer_id").alias("customer_id")),
            F.struct(F.to_date("return_date").alias("day"), F.lit(False).alias("out"),
                     F.lit(None).cast("bigint").alias("customer_id")))).alias("e")).select("e.*")
    return (events.where(F.col("day").isNotNull())
            .groupBy("day")
            .agg(F.count(F.when(F.col("out"), F.lit(1))).alias("rentals"),
                 F.count_distinct(F.when(F.col("out"), F.col("customer_id"))).alias("renters"),
                 F.count(F.when(~F.col("out"), F.lit(1))).alias("returns")))


def daily_rental_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rentals, renters and returns per calendar day."""
    return daily_counts(_campaign(spark, data_dir).rental_current)


def store_genre_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each store's rentals per genre and the share of the store they take."""
    c = _campaign(spark, data_dir)
    t = c.tables
    genres = film_genres(t.film, t.film_category, t.category).withColumnRenamed("film_id", "g_film_id")
    labels = (t.inventory.select("inventory_id", "film_id", "store_id")
              .join(genres, F.col("film_id") == F.col("g_film_id"), "left")
              .select(F.col("inventory_id").alias("lab_inventory_id"), "store_id", "movie_genre"))
    per_pair = (c.rental_current.join(labels, F.col("inventory_id") == F.col("lab_inventory_id"))
                .groupBy("store_id", "movie_genre").agg(F.count(F.lit(1)).alias("rentals")))
    store = Window.partitionBy("store_id")  # a store has at most one row per genre
    return per_pair.select("store_id", "movie_genre", "rentals",
                           (F.col("rentals") / F.sum("rentals").over(store)).alias("share"))


def overdue_rentals(spark: SparkSession, data_dir: str,
                    as_of: str = OVERDUE_AS_OF) -> DataFrame:
    """Rentals returned after their due time, or still out past it at ``as_of``."""
    c = _campaign(spark, data_dir)
    t = c.tables
    durations = (t.inventory.select("inventory_id", F.col("film_id").alias("inv_film_id"))
                 .join(t.film.select("film_id", "rental_duration"),
                       F.col("inv_film_id") == F.col("film_id"))
                 .select(F.col("inventory_id").alias("lab_inventory_id"), "film_id", "rental_duration"))
    cutoff = F.lit(as_of).cast("timestamp_ntz")
    rows = (c.rental_current.where(F.col("rental_date").isNotNull())
            .join(durations, F.col("inventory_id") == F.col("lab_inventory_id"))
            .withColumn("due", F.timestamp_add("DAY", F.col("rental_duration"), F.col("rental_date"))))
    late = (F.col("return_date") > F.col("due")) | (F.col("return_date").isNull() & (cutoff > F.col("due")))
    end = F.coalesce(F.col("return_date"), cutoff)
    days = F.floor(F.timestamp_diff("MICROSECOND", F.col("due"), end) / F.lit(_DAY_US))
    return rows.where(late).select("rental_id", "customer_id", "film_id", "due", "return_date",
                                   days.cast("bigint").alias("days_late"))


def rental_duration_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long returned rentals of each genre stayed out, in days."""
    c = _campaign(spark, data_dir)
    rows = _dated_genre_rows(c, ["rental_date", "return_date"])
    days = hours_between(F.col("rental_date"), F.col("return_date")) / F.lit(24.0)
    return (rows.where(F.col("rental_date").isNotNull() & F.col("return_date").isNotNull()
                       & (F.col("return_date") >= F.col("rental_date")))
            .groupBy("movie_genre")
            .agg(F.count(F.lit(1)).alias("returned"), F.avg(days).alias("mean_days"),
                 F.max(days).alias("max_days")))


def genre_affinity_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more a customer favours each genre than the shop as a whole:
    (customer's share of the genre) / (shop's share of the genre)."""
    counts = _campaign(spark, data_dir).genre_counts.where(F.col("movie_genre").isNotNull())
    shop = counts.groupBy("movie_genre").agg(F.sum("total_rent").alias("_g"))
    # At most one row per genre, so the shop-wide total is a window over a tiny table.
    shop = shop.withColumn("_all", F.sum("_g").over(Window.partitionBy(F.lit(0))))
    own = counts.withColumn("_c", F.sum("total_rent").over(Window.partitionBy("customer_id")))
    lift = (F.col("total_rent") / F.col("_c")) / (F.col("_g") / F.col("_all"))
    return (own.join(shop, "movie_genre")
            .select("customer_id", "movie_genre", "total_rent", lift.alias("lift")))


def rating_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's rentals by film rating, case and spacing of the stored
    rating ignored."""
    c = _campaign(spark, data_dir)
    t = c.tables
    ratings = t.film.select(F.col("film_id").alias("r_film_id"),
                            F.upper(F.trim("rating")).alias("rating"))
    return (c.customer_films.where(F.col("film_id").isNotNull())
            .join(ratings, F.col("film_id") == F.col("r_film_id"))
            .groupBy("customer_id", "rating").agg(F.sum("rentals").cast("bigint").alias("rentals")))


def top_genres_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's favourite genre in each calendar quarter."""
    c = _campaign(spark, data_dir)
    rows = _dated_genre_rows(c, ["customer_id", "rental_date"])
    counts = (rows.where(F.col("rental_date").isNotNull() & F.col("movie_genre").isNotNull())
              .groupBy("customer_id", F.trunc(F.to_date("rental_date"), "quarter").alias("quarter"),
                       "movie_genre")
              .agg(F.count(F.lit(1)).alias("total_rent")))
    return (top_k_dense(counts, ["customer_id", "quarter"],
                        [F.col("total_rent").desc(), F.col("movie_genre").desc()], 1, "_r")
            .select("customer_id", "quarter", "movie_genre", "total_rent"))


def customer_rental_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical and longest pause between a customer's rentals, in days."""
    from cinerank.operators.sequence import sorted_gaps

    gaps = sorted_gaps(_campaign(spark, data_dir).rental_current, "customer_id", "rental_date")
    day = F.lit(float(_DAY_US))
    return (gaps.where(F.col("n") >= 2)
            .select("customer_id", F.col("n").cast("bigint").alias("rentals_dated"),
                    ((F.col("last_us") - F.col("first_us")) / day / (F.col("n") - 1)).alias("mean_gap_days"),
                    (F.col("max_gap_us") / day).alias("max_gap_days")))


def _sound_rentals(t: RentalTables) -> DataFrame:
    """Current rentals that break no data rule."""
    checked = quarantine_reasons(current_rentals(t.rental, with_customer=False), t.inventory)
    return checked.where(F.size("reasons") == 0)


def revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rentals, renters and revenue per month and store, with totals per
    month (no store), per store (no month) and overall (neither).

    A rental earns its film's rate once.  The customers of a group are counted
    from one row per customer, so a large store is not gathered in one task.
    """
    t = RentalTables(spark, data_dir)
    copies = t.inventory.join(t.film.select("film_id", "rental_rate"), "film_id").select(
        "inventory_id", "store_id", "rental_rate")
    sales = (_sound_rentals(t).join(copies, "inventory_id")
             .select(F.trunc("rental_date", "month").alias("month"), "store_id", "customer_id", "rental_rate")
             .groupBy("month", "store_id", "customer_id")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("rental_rate").alias("earned")))
    each = sales.cube("month", "store_id", "customer_id").agg(
        F.sum("n").alias("n"), F.sum("earned").alias("earned"), F.grouping("customer_id").alias("all"),
        F.grouping("month").alias("g_month"), F.grouping("store_id").alias("g_store"))
    return (each.where("all = 0").groupBy("g_month", "g_store", "month", "store_id")
            .agg(F.sum("n").cast("bigint").alias("rentals"), F.count(F.lit(1)).alias("renters"),
                 F.sum("earned").cast("decimal(14,2)").alias("revenue"))
            .select("month", "store_id", "rentals", "renters", "revenue"))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the customers who first rented in a month rent again in
    each later one."""
    rented = _sound_rentals(RentalTables(spark, data_dir)).select(
        "customer_id", F.trunc("rental_date", "month").alias("month")).distinct()
    began = rented.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    sizes = began.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    months = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    return (rented.join(began, "customer_id").groupBy("cohort", months.cast("bigint").alias("months_since"))
            .agg(F.count(F.lit(1)).alias("active")).join(sizes, "cohort")
            .select("cohort", "months_since", "cohort_size", "active",
                    (F.col("active") / F.col("cohort_size")).alias("retention")))


def _rated(rows: DataFrame, value: str, coarse: Column, score: str) -> DataFrame:
    """``rows`` with a ``score`` from 1 to 5: one more than the fifths of all rows
    whose ``value`` is smaller; a null is smaller than anything.

    Places are counted among the values that share ``coarse``, which must grow
    with the value, and added to the sizes of the coarse steps before.
    """
    counts = rows.groupBy(coarse.alias("_step"), F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
    steps = counts.groupBy(F.col("_step").alias("_s")).agg(F.sum("_n").alias("_size"))
    steps = steps.select("_s", (F.sum("_size").over(Window.orderBy("_s")) - F.col("_size")).alias("_before"),
                         F.sum("_size").over(Window.partitionBy()).alias("_all"))
    within = Window.partitionBy("_step").orderBy("_value")
    scores = (counts.withColumn("_less", F.sum("_n").over(within) - F.col("_n"))
              .join(steps, F.col("_step").eqNullSafe(F.col("_s")))
              .select("_value", F.expr("1 + 5 * (_before + _less) div _all").cast("bigint").alias(score)))
    return rows.join(scores, F.col(value).eqNullSafe(F.col("_value"))).drop("_value")


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's latest rental, number of rentals and spend, each with a
    score from 1 to 5 among all customers.  Equal values have equal scores.

    One row per customer is stored first, so the log is read once for all scores.
    """
    t = RentalTables(spark, data_dir)
    rates = t.inventory.join(t.film.select("film_id", "rental_rate"), "film_id").select("inventory_id", "rental_rate")
    customers = (current_rentals(t.rental).join(rates, "inventory_id", "left").groupBy("customer_id")
                 .agg(F.max("rental_date").alias("last_rental"), F.count(F.lit(1)).alias("rentals"),
                      F.coalesce(F.sum("rental_rate"), F.lit(0)).cast("decimal(14,2)").alias("spend")))
    customers = publish(customers, fresh_dir(spark, "cinerank", "customer_values"))
    minute = F.timestamp_diff("MINUTE", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("last_rental"))
    rated = _rated(customers, "last_rental", minute, "recency_score")
    rated = _rated(rated, "rentals", F.col("rentals"), "frequency_score")
    return _rated(rated, "spend", F.floor("spend"), "spend_score").select(
        "customer_id", "last_rental", "rentals", "spend", "recency_score", "frequency_score", "spend_score")


def stock_shortages(spark: SparkSession, data_dir: str, until: str = OVERDUE_AS_OF) -> DataFrame:
    """Per store and film: its copies, the most of them out at one moment and the
    hours during which all were out, up to ``until``.

    A copy is out from its rental to its return; overlapping rentals of one copy
    count once.  Windows hold the rentals of one copy, then of one film in a store.
    """
    t = RentalTables(spark, data_dir)
    end = F.lit(until).cast("timestamp_ntz")
    out = (_sound_rentals(t)
           .select("inventory_id", F.col("rental_date").alias("start"),
                   F.least(F.coalesce("return_date", end), end).alias("stop"))
           .where("start < stop"))
    earlier = Window.partitionBy("inventory_id").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    # What a rental adds to the time its copy was already out.
    out = (out.withColumn("start", F.greatest("start", F.max("stop").over(earlier))).where("start < stop")
           .join(t.inventory.select("inventory_id", "store_id", "film_id"), "inventory_id"))
    changes = (out.select("store_id", "film_id", F.explode(F.array(
                   F.struct(F.col("start").alias("at"), F.lit(1).alias("step")),
                   F.struct(F.col("stop").alias("at"), F.lit(-1).alias("step")))).alias("c"))
               .groupBy("store_id", "film_id", "c.at").agg(F.sum("c.step").alias("step")))
    by_time = Window.partitionBy("store_id", "film_id").orderBy("at")
    levels = changes.select("store_id", "film_id", F.sum("step").over(by_time).alias("n_out"),
                            hours_between(F.col("at"), F.lead("at").over(by_time)).alias("hours"))
    copies = t.inventory.groupBy("store_id", "film_id").agg(F.count(F.lit(1)).alias("copies"))
    return (copies.join(levels, ["store_id", "film_id"], "left").groupBy("store_id", "film_id", "copies")
            .agg(F.coalesce(F.max("n_out"), F.lit(0)).cast("bigint").alias("peak_out"),
                 F.coalesce(F.sum(F.when(F.col("n_out") == F.col("copies"), F.col("hours"))), F.lit(0.0))
                 .alias("hours_sold_out")))


def campaign_stock_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per film that the campaign suggests: the customers it is suggested to and
    the copies that all stores have of it."""
    t, options = RentalTables(spark, data_dir), CampaignOptions()
    run = Campaign(t, options, stage=stage_store(spark, data_dir, options).stage)
    offers = (run.genre_recommendations.select("customer_id", "film_id")
              .union(run.actor_recommendations.select("customer_id", "film_id")).distinct())
    customers = offers.groupBy("film_id").agg(F.count(F.lit(1)).alias("customers"))
    copies = t.inventory.groupBy("film_id").agg(F.count(F.lit(1)).alias("copies"))
    return (customers.join(copies, "film_id").join(t.film.select("film_id", "title"), "film_id")
            .select("film_id", "title", "customers", "copies",
                    (F.col("customers") / F.col("copies")).alias("customers_per_copy")))
