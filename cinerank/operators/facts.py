"""Labelled rental facts and the catalogue dimensions behind them.

The catalogue (films, genres, cast, copies) is joined into small copy-level
and film-level dimensions first, so the rental log, the only table that
grows with traffic, is shuffled once to meet its labels instead of once per
dimension.  Category is a fixed-size lookup and is broadcast; for the other
dimensions the planner and adaptive execution pick a broadcast only when the
measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and a
sort-merge join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.sources.store import BROADCAST_ROWS, small_side


def film_genres(film: DataFrame, film_category: DataFrame, category: DataFrame) -> DataFrame:
    """film_id, title, movie_genre: one row per film and genre row.

    A film without genre rows, or with a genre id missing from ``category``,
    gets a row with a null genre; a film in two genres gets two rows.
    """
    fc = film_category.select(F.col("film_id").alias("fc_film_id"), "category_id")
    # The genre lookup is small, but its size comes from the data: the
    # planner broadcasts it when its measured size is under the threshold.
    cat = category.select(F.col("category_id").alias("cat_id"),
                          F.col("name").alias("movie_genre"))
    return (film.select("film_id", "title")
            .join(fc, F.col("film_id") == F.col("fc_film_id"), "left")
            .join(cat, F.col("category_id") == F.col("cat_id"), "left")
            .select("film_id", "title", "movie_genre"))


def film_cast(film: DataFrame, film_actor: DataFrame, actor: DataFrame) -> DataFrame:
    """film_id, title, actor_id, first_name, last_name: one row per film and
    distinct cast row.  A film without cast has one row with null actor
    fields; a cast row naming an unknown actor has null actor fields."""
    fa = film_actor.select(F.col("film_id").alias("fa_film_id"),
                           F.col("actor_id").alias("fa_actor_id")).distinct()
    return (film.select("film_id", "title")
            .join(fa, F.col("film_id") == F.col("fa_film_id"), "left")
            .join(actor.select("actor_id", "first_name", "last_name"),
                  F.col("fa_actor_id") == F.col("actor_id"), "left")
            .select("film_id", "title", "actor_id", "first_name", "last_name"))


#: Rentals whose customers one task counts per actor.
TASK_RENTALS = 150_000


def by_cast_member(customer_films: DataFrame, film: str, cast: DataFrame, how: str, rentals: int) -> DataFrame:
    """customer_id, rentals, latest_rental_date, actor_id: rows of ``customer_films`` for every
    ``(film_id, actor_id)`` row of ``cast`` with the id in their column ``film``.

    A film's cast travels as one list.  It is unfolded only where all films of a customer have come
    together, so one row per customer and film is shuffled instead of one per cast member, and counts
    per customer and actor need no further shuffle.  Lists of a catalogue small enough to be sent to
    every executor join there, and others before, by film.  ``rentals``, about the size of the log, sets
    the number of tasks, so that the counts one task holds don't grow with the log.
    """
    lists = cast.groupBy(F.col("film_id").alias("cast_film_id")).agg(
        F.collect_list(F.struct("actor_id")).alias("cast"))  # the struct keeps null ids
    rows = customer_films.select("customer_id", film, "rentals", "latest_rental_date")
    members = cast.count() // 2  # an id in a list takes less than half of a row
    tasks = 1 + rentals // TASK_RENTALS
    if members <= BROADCAST_ROWS:
        rows = rows.repartition(tasks, "customer_id")
    rows = (rows.join(small_side(lists, members), F.col(film) == F.col("cast_film_id"), how)
            .select("customer_id", "rentals", "latest_rental_date", F.col("cast.actor_id").alias("cast")))
    if members > BROADCAST_ROWS:
        rows = rows.repartition(tasks, "customer_id")
    return rows.select("customer_id", "rentals", "latest_rental_date", F.explode_outer("cast").alias("actor_id"))


def actor_counts(customer_films: DataFrame, film: DataFrame, film_actor: DataFrame, actor: DataFrame,
                 rentals: int) -> DataFrame:
    """customer_id, actor_id, first_name, last_name, total_rent, latest_rental_date: the
    rentals of each customer per actor of :func:`film_cast`; those without a known actor form a
    group.  Names are added to the finished counts."""
    names = actor.groupBy(F.col("actor_id").alias("known_actor"), "first_name", "last_name").agg(
        F.count(F.lit(1)).alias("copies"))
    ids = names.select("known_actor").distinct().withColumn("first_name", F.lit("")).withColumn("last_name", F.lit(""))
    cast = film_cast(film, film_actor, ids.withColumnRenamed("known_actor", "actor_id"))
    counts = (by_cast_member(customer_films, "film_id", cast, "left", rentals).groupBy("customer_id", "actor_id")
              .agg(F.sum("rentals").alias("n"), F.max("latest_rental_date").alias("latest_rental_date")))
    return (counts.join(small_side(names), F.col("actor_id") == F.col("known_actor"), "left")
            .select("customer_id", "actor_id", "first_name", "last_name",
                    (F.col("n") * F.coalesce("copies", F.lit(1))).cast("bigint").alias("total_rent"),
                    "latest_rental_date"))


def copy_labels(inventory: DataFrame, film_dim: DataFrame) -> DataFrame:
    """Attach a film-level dimension to every copy: inventory_id plus the
    dimension's columns, null when the copy names an unknown film."""
    dim = film_dim.withColumnRenamed("film_id", "dim_film_id")
    return (inventory.select("inventory_id", F.col("film_id").alias("inv_film_id"))
            .join(dim, F.col("inv_film_id") == F.col("dim_film_id"), "left")
            .drop("inv_film_id")
            .withColumnRenamed("dim_film_id", "film_id"))


def label_rentals(current: DataFrame, labels: DataFrame, columns: list[str]) -> DataFrame:
    """Left-join rentals to copy labels by inventory_id; a rental whose copy
    is null or unknown keeps one row with null labels."""
    lab = labels.withColumnRenamed("inventory_id", "lab_inventory_id")
    return (current.join(lab, F.col("inventory_id") == F.col("lab_inventory_id"), "left")
            .select(*columns))


def rental_genre_facts(current: DataFrame, inventory: DataFrame, film: DataFrame,
                       film_category: DataFrame, category: DataFrame) -> DataFrame:
    """customer_id, rental_id, film_id, title, movie_genre for every current
    rental and genre of its film; at least one row per rental."""
    labels = copy_labels(inventory, film_genres(film, film_category, category))
    return label_rentals(current, labels,
                         ["customer_id", "rental_id", "film_id", "title", "movie_genre"])


def rental_actor_facts(current: DataFrame, inventory: DataFrame, film: DataFrame,
                       film_actor: DataFrame, actor: DataFrame) -> DataFrame:
    """customer_id, rental_id, rental_date, film_id, title, actor_id,
    first_name, last_name for every current rental and cast row of its film."""
    labels = copy_labels(inventory, film_cast(film, film_actor, actor))
    return label_rentals(current, labels,
                         ["customer_id", "rental_id", "rental_date", "film_id", "title",
                          "actor_id", "first_name", "last_name"])


def customer_film_rentals(current: DataFrame, inventory: DataFrame, film: DataFrame) -> DataFrame:
    """customer_id, copy_film_id, film_id, rentals, earliest_rental_date,
    latest_rental_date, returned per customer and film of the copy.

    ``copy_film_id`` is the film the copy names in ``inventory`` (null for an
    unknown copy); ``film_id`` is the same id when the film is in ``film``
    and null otherwise.  This is the log pre-aggregated before any fan-out
    over genres or cast: every per-genre and per-actor count is a sum over
    these rows, so the joins with the bridge tables see one row per customer
    and film instead of one per rental.
    """
    known = film.select(F.col("film_id").alias("known_film_id"))
    labels = (inventory.select("inventory_id", F.col("film_id").alias("copy_film_id"))
              .join(known, F.col("copy_film_id") == F.col("known_film_id"), "left")
              .withColumnRenamed("known_film_id", "film_id"))
    labels = small_side(labels, inventory.count())  # two ids per copy
    return (label_rentals(current, labels, ["customer_id", "copy_film_id", "film_id",
                                             "rental_date", "return_date"])
            .groupBy("customer_id", "copy_film_id", "film_id")
            .agg(F.count(F.lit(1)).alias("rentals"),
                 F.min("rental_date").alias("earliest_rental_date"),
                 F.max("rental_date").alias("latest_rental_date"),
                 F.count("return_date").alias("returned")))
