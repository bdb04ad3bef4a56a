"""Jobs on the rental log itself: current state, validation and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from cinerank.operators.current import current_rentals, latest_versions
from cinerank.operators.quality import (dangling_references, event_time, hours_between,
                                        reasons_array)
from cinerank.session import fresh_dir
from cinerank.sources.store import VersionedTable
from cinerank.sources.tables import SCHEMAS, RentalTables

# Rental dates before this are placeholders (the log holds 1970-01-01 rows).
EARLIEST_VALID_RENTAL = "2000-01-01 00:00:00"


def upsert_latest(state: VersionedTable, updates: DataFrame, key: str = "rental_id",
                  version_col: str = "last_update", version: int | None = None) -> DataFrame:
    """Merge ``updates`` into the stored state: per key the row with the
    greatest ``version_col`` wins, so an older row never replaces a newer
    one and an exact repeat changes nothing."""
    previous = state.read()
    merged = updates if previous is None else previous.unionByName(updates)
    return state.commit(latest_versions(merged, key, version_col), version)


def rental_current(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Merge the appended rental log into its current state (one row per
    rental_id, its latest version) and store it at ``target``."""
    log = RentalTables(spark, data_dir).rental
    state = VersionedTable(spark, target or fresh_dir(spark, "cinerank", "rental_current"))
    return upsert_latest(state, log)


def quarantine_reasons(current: DataFrame, inventory: DataFrame) -> DataFrame:
    """Current rentals with an array of the data rules each one breaks."""
    copies = inventory.select(F.col("inventory_id").alias("_copy")).distinct()
    r = current.join(copies, F.col("inventory_id") == F.col("_copy"), "left")
    checks = [
        ("no_customer", F.col("customer_id").isNull()),
        ("no_copy", F.col("inventory_id").isNull()),
        ("unknown_copy", F.col("inventory_id").isNotNull() & F.col("_copy").isNull()),
        ("bad_rental_date", F.col("rental_date").isNull()
         | (F.col("rental_date") < F.lit(EARLIEST_VALID_RENTAL).cast("timestamp_ntz"))
         | (F.col("rental_date") > F.col("last_update"))),
        ("return_before_rental", F.col("return_date").isNotNull() & F.col("rental_date").isNotNull()
         & (F.col("return_date") < F.col("rental_date"))),
    ]
    return r.select(*current.columns, reasons_array(checks).alias("reasons"))


def rental_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split the current rentals into a clean set and a quarantined set that
    carries every broken rule, in one write: ``out_dir/quarantined=true``
    holds the rentals set aside and ``out_dir/quarantined=false`` the clean
    ones, so together they hold every current rental exactly once."""
    t = RentalTables(spark, data_dir)
    out = out_dir or fresh_dir(spark, "cinerank", "rental_quarantine")
    checked = quarantine_reasons(current_rentals(t.rental, with_customer=False), t.inventory)
    (checked.withColumn("quarantined", F.size("reasons") > 0)
     .write.mode("overwrite").partitionBy("quarantined").parquet(out))
    return _split_part(spark, out, checked.schema, True)


def _split_part(spark: SparkSession, out: str, schema: StructType, quarantined: bool) -> DataFrame:
    """One side of the split; reading the parent folder finds a side without rows too."""
    both = spark.read.schema(StructType([*schema, StructField("quarantined", BooleanType())])).parquet(out)
    return both.where(F.col("quarantined") == quarantined).drop("quarantined")


def clean_rentals(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clean set written by :func:`rental_quarantine`."""
    return _split_part(spark, out_dir, SCHEMAS["rental"], False)


def rental_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rental_id: log rows, distinct versions, exact repeats, first and
    last update, and whether its versions name more than one copy."""
    log = RentalTables(spark, data_dir).rental
    distinct_rows = log.groupBy(*log.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (distinct_rows.groupBy("rental_id")
            .agg(F.sum("_n").cast("bigint").alias("rows"),
                 F.count(F.lit(1)).cast("bigint").alias("versions"),
                 F.min("last_update").alias("first_update"),
                 F.max("last_update").alias("last_update"),
                 (F.count_distinct("inventory_id")
                  + F.max(F.col("inventory_id").isNull().cast("int"))).alias("_copies"))
            .select("rental_id", "rows", "versions",
                    (F.col("rows") - F.col("versions")).alias("repeats"),
                    "first_update", "last_update", (F.col("_copies") > 1).alias("copy_changed")))


def late_rental_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct log rows written more than 24 hours after the event they record."""
    log = RentalTables(spark, data_dir).rental
    rows = log.select("rental_id", "last_update", event_time(log).alias("event_time")).distinct()
    delay = hours_between(F.col("event_time"), F.col("last_update"))
    return (rows.where(F.col("event_time").isNotNull())
            .select("rental_id", "last_update", "event_time", delay.alias("delay_hours"))
            .where(F.col("delay_hours") > 24.0))


def reference_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each link between the tables, how many references point nowhere."""
    t = RentalTables(spark, data_dir)
    current = current_rentals(t.rental, with_customer=False)
    parts = [
        dangling_references(current, "inventory_id", t.inventory, "inventory_id",
                            "rental.inventory_id->inventory"),
        dangling_references(t.inventory, "film_id", t.film, "film_id", "inventory.film_id->film"),
        dangling_references(t.film_category, "film_id", t.film, "film_id",
                            "film_category.film_id->film"),
        dangling_references(t.film_category, "category_id", t.category, "category_id",
                            "film_category.category_id->category"),
        dangling_references(t.film_actor, "film_id", t.film, "film_id", "film_actor.film_id->film"),
        dangling_references(t.film_actor, "actor_id", t.actor, "actor_id",
                            "film_actor.actor_id->actor"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def film_snapshot(film: DataFrame, film_category: DataFrame, category: DataFrame,
                  film_actor: DataFrame, inventory: DataFrame) -> DataFrame:
    """One row per film: sorted genres, sorted cast ids, copies and stores."""
    genres = (film_category.join(category.select("category_id", "name"), "category_id")
              .groupBy("film_id").agg(F.array_sort(F.collect_set("name")).alias("genres")))
    cast = film_actor.groupBy("film_id").agg(F.array_sort(F.collect_set("actor_id")).alias("cast_ids"))
    stock = inventory.groupBy("film_id").agg(F.count(F.lit(1)).alias("copies"),
                                             F.count_distinct("store_id").alias("stores"))
    return (film.select("film_id", "title")
            .join(genres, "film_id", "left").join(cast, "film_id", "left")
            .join(stock, "film_id", "left")
            .select("film_id", "title",
                    F.coalesce("genres", F.array().cast("array<string>")).alias("genres"),
                    F.coalesce("cast_ids", F.array().cast("array<bigint>")).alias("cast_ids"),
                    F.coalesce("copies", F.lit(0)).cast("bigint").alias("copies"),
                    F.coalesce("stores", F.lit(0)).cast("bigint").alias("stores")))


def catalog_snapshot(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load the catalogue tables with their declared schemas and store one
    film-level table for downstream jobs."""
    t = RentalTables(spark, data_dir)
    out = target or fresh_dir(spark, "cinerank", "catalog_snapshot")
    snap = film_snapshot(t.film, t.film_category, t.category, t.film_actor, t.inventory)
    snap.write.mode("overwrite").parquet(out)
    return spark.read.schema(snap.schema).parquet(out)
