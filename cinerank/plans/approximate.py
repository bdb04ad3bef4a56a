"""Approximate and sampled jobs: sketches where an exact answer would need
a large distinct or order statistic, and a reproducible sample.

Spark's sketches are mergeable aggregates (HyperLogLog++ registers, a
quantile summary), so they combine map-side like any other aggregate and
their memory per group is fixed, whatever the group's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.plans.campaign import Campaign, CampaignOptions
from cinerank.sources.tables import RentalTables

# HyperLogLog++ relative standard deviation: 1%, so the 5% bound is five
# standard deviations away.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000
SAMPLE_SEED = 20240101
SAMPLE_FRACTION = 0.01
_SAMPLE_BUCKETS = 1_000_000


def _campaign(spark: SparkSession, data_dir: str) -> Campaign:
    return Campaign(RentalTables(spark, data_dir), CampaignOptions())


def _rentals_with_copy_film(c: Campaign) -> DataFrame:
    inv = c.tables.inventory.select(F.col("inventory_id").alias("inv_id"), "film_id")
    return c.rental_current.join(inv, F.col("inventory_id") == F.col("inv_id"), "left")


def approx_renters_per_film(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct renters and rentals of every rented catalogue film.

    A film has few renters beside the size of a sketch, so they are counted:
    rentals are first added up per film and customer.
    """
    c = _campaign(spark, data_dir)
    films = c.tables.film.select(F.col("film_id").alias("known_id"))
    return (_rentals_with_copy_film(c)
            .join(films, F.col("film_id") == F.col("known_id"))
            .groupBy("film_id", "customer_id").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("film_id").agg(F.count(F.lit(1)).alias("renters_est"), F.sum("n").alias("rentals")))


def approx_daily_renters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct renters and exact rentals per calendar day."""
    c = _campaign(spark, data_dir)
    return (c.rental_current.where(F.col("rental_date").isNotNull())
            .groupBy(F.to_date("rental_date").alias("day"))
            .agg(F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("bigint").alias("renters_est"),
                 F.count(F.lit(1)).alias("rentals")))


def approx_genre_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of rentals per renter in each genre."""
    counts = _campaign(spark, data_dir).genre_counts.where(F.col("movie_genre").isNotNull())
    q = F.percentile_approx("total_rent", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (counts.groupBy("movie_genre")
            .agg(F.count(F.lit(1)).alias("n_renters"), q.alias("_q"))
            .select("movie_genre", "n_renters",
                    *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(["q50", "q90", "q99"])]))


def approx_top_genre_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The favourite-genre percentile for very large genres.

    The percentile is already computed from a (genre, count) histogram whose
    size is bounded by the distinct counts, not by the number of renters, so
    the exact figure costs no more than a sketch would; it is returned as is.
    """
    return _campaign(spark, data_dir).top_genre_percentile


def heavy_hitter_films(spark: SparkSession, data_dir: str, share: float = 0.001) -> DataFrame:
    """Films that each take at least ``share`` of all current rentals.

    Counts per film come from one aggregation pass with map-side combining,
    so they are exact; the threshold needs the total, a single number.
    """
    rentals = _rentals_with_copy_film(_campaign(spark, data_dir))
    counts = rentals.groupBy("film_id").agg(F.count(F.lit(1)).alias("count_est"))
    total = counts.agg(F.sum("count_est").alias("_total"))  # one row, from the same grouped counts
    return (counts.crossJoin(F.broadcast(total))
            .where(F.col("film_id").isNotNull() & (F.col("count_est") >= share * F.col("_total")))
            .select("film_id", "count_est", (F.col("count_est") / F.col("_total")).alias("share_est")))


def sample_rentals(facts: DataFrame, fraction: float = SAMPLE_FRACTION,
                   seed: int = SAMPLE_SEED) -> DataFrame:
    """Keep each rental with probability ``fraction``, with all its rows.

    The decision is a seeded hash of rental_id, so it is the same on every
    run, independent of partitioning, and the same for every genre row of a
    rental.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col("rental_id")), F.lit(_SAMPLE_BUCKETS))
    return facts.where(bucket < F.lit(int(round(fraction * _SAMPLE_BUCKETS))))


def sampled_rental_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible one-percent sample of labelled rentals."""
    return sample_rentals(_campaign(spark, data_dir).rental_genre_facts)
