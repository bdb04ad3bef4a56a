"""Structured Streaming over the rental log.

The log is read as a file stream with its declared schema.  Each
micro-batch is applied in ``foreachBatch`` to stored tables whose updates are
numbered by batch id.  A batch always starts from the latest state older than its
own id, so a batch replayed after a stop (Spark replays the
last batch whose commit was not recorded) recomputes exactly the same
state: no loss and no double counting, whatever the batch boundaries.

A later version can move a rental to another copy, genre, customer or day, or
drop it (null customer).  So a batch becomes a list of changes: the rentals it
names as they were, counted negatively, and as they are now.  Derived counts
only add these changes up.  All tables but the campaign are kept in buckets
(:class:`~cinerank.sources.store.BucketTable`), and a batch reads and rewrites only
those it touches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators.current import latest_versions
from cinerank.plans.campaign import Campaign, CampaignOptions
from cinerank.session import fresh_dir
from cinerank.sources.store import BucketTable, StageStore, VersionedTable, is_directory, summed
from cinerank.sources.tables import SCHEMAS, RentalTables, table_path

HOURS_LATE = 24


def rental_log_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """The rental table at ``path`` (a folder of Parquet files, or one file)
    as a stream with the declared schema."""
    reader = spark.readStream.schema(SCHEMAS["rental"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_directory(spark, path):
        return reader.parquet(path)
    parent, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(parent)


def run_stream(stream: DataFrame, apply, checkpoint: str) -> None:
    """Process everything available now, then stop; progress is recorded
    in ``checkpoint``, so a later call resumes after the last batch."""
    query = (stream.writeStream.foreachBatch(apply)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


@dataclass
class RentalStateTables:
    """The tables a rental-log stream maintains under one folder.

    ``outputs`` chooses the derived tables besides the current rentals:
    "genre_counts", "top_genres", "daily", "copies_out" and "campaign".
    """
    spark: SparkSession
    catalog: RentalTables
    root: str
    outputs: tuple[str, ...] = ()
    buckets: int = 32

    def __post_init__(self):
        def table(name, schema, key):
            return BucketTable(self.spark, f"{self.root}/{name}", schema, key, self.buckets)

        genre = "customer_id bigint, movie_genre string, total_rent bigint"
        self._tables = {
            "current": table("current", SCHEMAS["rental"], "rental_id"),
            "genre_counts": table("genre_counts", genre, "customer_id"),
            "top_genres": table("top_genres", f"{genre}, genre_rank bigint", "customer_id"),
            "daily_customers": table("daily_customers", "day date, customer_id bigint, rentals bigint, returns bigint",
                                     "day"),
            "daily": table("daily", "day date, rentals bigint, renters bigint, returns bigint", "day"),
            "copy_rentals": table("copy_rentals", "inventory_id bigint, rental_id bigint, rental_date timestamp_ntz, "
                                  "is_out boolean, n bigint", "inventory_id"),
            "copies_out": table("copies_out", "inventory_id bigint, is_out boolean", "inventory_id"),
            "campaign": VersionedTable(self.spark, f"{self.root}/campaign"),
        }

    def table(self, name: str) -> BucketTable | VersionedTable:
        return self._tables[name]

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        current = self.table("current")
        updates = latest_versions(batch, "rental_id", "last_update").persist()
        before = current.around(updates, batch_id).join(updates.select("rental_id"), "rental_id", "left_semi")
        after = latest_versions(before.unionByName(updates), "rental_id", "last_update")
        changes = before.withColumn("n", F.lit(-1)).unionByName(after.withColumn("n", F.lit(1))).persist()
        try:
            current.update(updates, lambda old: latest_versions(old.unionByName(updates), "rental_id", "last_update"),
                           batch_id)
            if {"genre_counts", "top_genres"} & set(self.outputs):
                self._count_genres(changes, batch_id)
            if "daily" in self.outputs:
                self._count_days(changes, batch_id)
            if "copies_out" in self.outputs:
                self._follow_copies(changes, batch_id)
            if "campaign" in self.outputs:
                stages = StageStore(self.spark, f"{self.root}/campaign_stages/v={batch_id}")
                self.table("campaign").commit(
                    Campaign(self.catalog, CampaignOptions(), stage=stages.stage,
                             current=current.read().where("customer_id IS NOT NULL")).campaign_output, batch_id)
        finally:
            changes.unpersist()
            updates.unpersist()

    def _keep(self, source: str, target: str, delta: DataFrame, amounts: list[str], batch_id: int, derive) -> None:
        """Add ``delta`` to ``source`` and derive ``target`` anew in the buckets touched."""
        delta = summed(delta, amounts).persist()
        self.table(source).add(delta, amounts, batch_id)
        if target in self.outputs:
            self.table(target).update(
                delta, lambda _: derive(self.table(source).around(delta, batch_id + 1)), batch_id)
        delta.unpersist()

    def _count_genres(self, changes: DataFrame, batch_id: int) -> None:
        def counts(sign: int) -> DataFrame:
            rentals = changes.where((F.col("n") == sign) & F.col("customer_id").isNotNull()).drop("n")
            return Campaign(self.catalog, current=rentals).genre_counts.withColumn(
                "total_rent", F.col("total_rent") * sign)

        def top(rows: DataFrame) -> DataFrame:
            return Campaign(self.catalog, stage=lambda name, build: rows if name == "genre_counts" else build()).top_genres

        self._keep("genre_counts", "top_genres", counts(1).unionByName(counts(-1)), ["total_rent"], batch_id, top)

    def _count_days(self, changes: DataFrame, batch_id: int) -> None:
        none = F.lit(0)
        delta = changes.where("customer_id IS NOT NULL").select("customer_id", F.explode(F.array(
            F.struct(F.to_date("rental_date").alias("day"), F.col("n").alias("rentals"), none.alias("returns")),
            F.struct(F.to_date("return_date").alias("day"), none.alias("rentals"), F.col("n").alias("returns"))))
            .alias("e")).select("e.day", "customer_id", "e.rentals", "e.returns").where("day IS NOT NULL")
        self._keep("daily_customers", "daily", delta, ["rentals", "returns"], batch_id, lambda rows: rows.groupBy("day").agg(
            F.sum("rentals").alias("rentals"), F.count_if(F.col("rentals") > 0).alias("renters"),
            F.sum("returns").alias("returns")))

    def _follow_copies(self, changes: DataFrame, batch_id: int) -> None:
        delta = changes.where("inventory_id IS NOT NULL AND rental_date IS NOT NULL").select(
            "inventory_id", "rental_id", "rental_date", F.col("return_date").isNull().alias("is_out"), "n")
        self._keep("copy_rentals", "copies_out", delta, ["n"], batch_id, lambda rows: rows.groupBy("inventory_id").agg(
            F.max_by("is_out", F.struct("rental_date", "rental_id")).alias("is_out")))


def maintain(spark: SparkSession, data_dir: str, outputs: tuple[str, ...], root: str | None = None,
             source: str | None = None, files_per_batch: int | None = None, buckets: int = 32) -> RentalStateTables:
    """Stream the rental log (``source``, default the folder's rental
    table) into the tables under ``root``, new ones cut into ``buckets``, and return them."""
    root = root or fresh_dir(spark, "cinerank", "rental_stream")
    tables = RentalStateTables(spark, RentalTables(spark, data_dir), root, outputs, buckets)
    stream = rental_log_stream(spark, source or table_path(data_dir, "rental"), files_per_batch)
    run_stream(stream, tables.apply, f"{root}/_checkpoint")
    return tables


def rental_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current-rental table kept up to date from the streamed log."""
    return maintain(spark, data_dir, ()).table("current").read()


def streaming_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rentals per customer and genre kept up to date from the streamed log."""
    return maintain(spark, data_dir, ("genre_counts",)).table("genre_counts").read()


def streaming_top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's two favourite genres kept current from the streamed log."""
    return maintain(spark, data_dir, ("top_genres",)).table("top_genres").read()


def streaming_daily_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rentals, renters and returns kept current from the streamed log;
    every day stays open, so rows arriving late still count."""
    return maintain(spark, data_dir, ("daily",)).table("daily").read()


def shelf_stock(inventory: DataFrame, copies_out: DataFrame) -> DataFrame:
    """Per store and film: its copies, and those that are not out."""
    return (inventory.select("inventory_id", "store_id", "film_id").join(copies_out, "inventory_id", "left")
            .groupBy("store_id", "film_id")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_if(~F.coalesce("is_out", F.lit(False))).alias("on_shelf")))


def streaming_shelf_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies of every film on each store's shelves, kept current from the streamed log.
    A copy is out if its latest rental has no return date."""
    tables = maintain(spark, data_dir, ("copies_out",))
    return shelf_stock(tables.catalog.inventory, tables.table("copies_out").read())


def campaign_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored campaign table, replaced after each batch of the streamed
    log so that it always equals a full rebuild on the rows seen so far.
    The log merge is incremental; the campaign itself depends on global
    figures (averages, percentiles, popularity) and is rebuilt from the
    merged state."""
    return maintain(spark, data_dir, ("campaign",)).table("campaign").read()


class LogQuality:
    """Per hour of writing: log rows, exact repeats and late rows.

    The rows of each hour are kept once, with their number of repeats, so a repeat is found
    in whichever batch it comes.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 32):
        self.seen = BucketTable(spark, f"{root}/seen", "hour timestamp_ntz, rental_id bigint, last_update timestamp_ntz, "
                                "late boolean, n bigint", "hour", buckets)
        self.totals = BucketTable(spark, f"{root}/quality", "hour timestamp_ntz, rows bigint, repeats bigint, late bigint",
                                  "hour", buckets)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        at = F.col("last_update")  # has no time zone, and date_trunc would give it the session's
        hour = F.make_timestamp_ntz(F.year(at), F.month(at), F.day(at), F.hour(at), F.lit(0), F.lit(0))
        event = F.coalesce(F.col("return_date"), F.col("rental_date"))
        late = event.isNotNull() & (
            F.timestamp_diff("MICROSECOND", event, F.col("last_update")) > HOURS_LATE * 3_600_000_000)
        new = summed(batch.select(hour.alias("hour"), "rental_id", "last_update", late.alias("late"), F.lit(1).alias("n")),
                     ["n"]).persist()
        self.seen.add(new, ["n"], batch_id)
        self.totals.update(new, lambda _: self.seen.around(new, batch_id + 1).groupBy("hour").agg(
            F.sum("n").alias("rows"), F.sum(F.col("n") - 1).alias("repeats"),
            F.sum(F.when(F.col("late"), F.col("n")).otherwise(0)).alias("late")), batch_id)
        new.unpersist()

    def result(self) -> DataFrame:
        return self.totals.read()


def streaming_log_quality(spark: SparkSession, data_dir: str, root: str | None = None,
                          source: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Volume, exact repeats and late rows per hour of the streamed log."""
    root = root or fresh_dir(spark, "cinerank", "log_quality")
    quality = LogQuality(spark, root)
    stream = rental_log_stream(spark, source or table_path(data_dir, "rental"), files_per_batch)
    run_stream(stream, quality.apply, f"{root}/_checkpoint")
    return quality.result()
