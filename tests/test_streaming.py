"""Streaming jobs give the batch answer whatever the batches, and resume."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cinerank.operators.current import current_rentals, latest_versions
from cinerank.plans import analytics, campaign, rental_log
from cinerank.sources.store import BucketTable
from cinerank.streaming import rental_stream as S
from compare import rows_of, same_rows


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def split_log(spark, folder):
    """The log in three appends of shuffled rows (any order, any split)."""
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/log"
    log = spark.read.parquet(f"{folder}/rental.parquet")
    parts = log.withColumn("_p", F.pmod(F.xxhash64("rental_id", "last_update"), F.lit(3)))
    return src, [parts.where(F.col("_p") == i).drop("_p") for i in range(3)]


def same(a, b):
    ok, msg = same_rows(rows_of(a), rows_of(b, a.columns))
    assert ok, msg


def shelves_at_once(spark, folder):
    for name in ("rental", "inventory"):
        spark.read.parquet(f"{folder}/{name}.parquet").createOrReplaceTempView(f"shelf_{name}")
    return spark.sql("""
        WITH versions AS (SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) AS v FROM shelf_rental),
        latest AS (SELECT *, row_number() OVER (PARTITION BY inventory_id ORDER BY rental_date DESC, rental_id DESC) AS r
                   FROM versions WHERE v = 1 AND rental_date IS NOT NULL)
        SELECT store_id, film_id, count(*) AS copies, count_if(r IS NULL OR return_date IS NOT NULL) AS on_shelf
        FROM shelf_inventory LEFT JOIN (SELECT * FROM latest WHERE r = 1) USING (inventory_id) GROUP BY ALL""")


def test_stream_matches_batch_and_resumes(spark, folder, split_log):
    src, parts = split_log
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/state"
    outputs = ("genre_counts", "top_genres", "daily", "copies_out", "campaign")
    parts[0].write.mode("append").parquet(src)
    S.maintain(spark, folder, outputs, root=root, source=src, files_per_batch=2, buckets=4)
    for p in parts[1:]:
        p.coalesce(1).write.mode("append").parquet(src)
    # A second run with the same folder resumes after the first run's batches.
    tables = S.maintain(spark, folder, outputs, root=root, source=src, files_per_batch=1, buckets=4)
    assert len(tables.table("current").places.versions()) >= 3
    same(tables.table("current").read(), rental_log.rental_current(spark, folder))
    same(tables.table("genre_counts").read(), campaign.genre_counts(spark, folder))
    same(tables.table("top_genres").read(), campaign.top_genres(spark, folder))
    same(tables.table("daily").read(), analytics.daily_rental_counts(spark, folder))
    same(S.shelf_stock(tables.catalog.inventory, tables.table("copies_out").read()), shelves_at_once(spark, folder))
    same(tables.table("campaign").read(), campaign.campaign_plan(spark, folder))


def test_replayed_batch_changes_nothing(spark, folder, split_log):
    src, parts = split_log
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/state"
    tables = S.RentalStateTables(spark, campaign.RentalTables(spark, folder), root, ("genre_counts",))
    tables.apply(parts[0], 0)
    tables.apply(parts[1], 1)
    tables.apply(parts[1], 1)  # the same batch again, as after a stop before its commit
    tables.apply(parts[2], 2)
    same(tables.table("genre_counts").read(), campaign.genre_counts(spark, folder))


def test_log_quality_any_split(spark, folder, split_log):
    src, parts = split_log
    whole = S.LogQuality(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    whole.apply(spark.read.parquet(f"{folder}/rental.parquet"), 0)
    pieces = S.LogQuality(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    for i, p in enumerate(parts):
        pieces.apply(p, i)
    same(pieces.result(), whole.result())
    log = spark.read.parquet(f"{folder}/rental.parquet")
    assert whole.result().agg(F.sum("rows")).first()[0] == log.count()
    assert whole.result().agg(F.sum("repeats")).first()[0] == log.count() - log.distinct().count()


def test_small_batch_rewrites_only_what_it_touches(spark, folder, tmp_path):
    log = spark.read.parquet(f"{folder}/rental.parquet")
    tables = S.RentalStateTables(spark, campaign.RentalTables(spark, folder), str(tmp_path), ("daily", "top_genres"))
    tables.apply(log, 0)
    one = log.where("customer_id IS NOT NULL AND rental_date IS NOT NULL").orderBy("rental_id").limit(1)
    gone = one.withColumn("customer_id", F.lit(None).cast("bigint")).withColumn(
        "last_update", F.lit("2030-01-01").cast("timestamp_ntz"))
    tables.apply(gone, 1)
    for name, most in (("current", 1), ("genre_counts", 1), ("top_genres", 1), ("daily", 2)):
        written = list((tmp_path / name / "rows" / "v=1").glob("bucket=*"))
        assert 1 <= len(written) <= most, name
    whole = log.unionByName(gone)
    same(tables.table("current").read(), latest_versions(whole, "rental_id", "last_update"))
    same(tables.table("daily").read(), analytics.daily_counts(current_rentals(whole)))
    tables.apply(gone, 2)  # nothing new
    assert not (tmp_path / "daily" / "rows" / "v=2").exists()


def test_bucket_that_empties_stays_empty(spark, tmp_path):
    table = BucketTable(spark, str(tmp_path), "k bigint, n bigint", "k", 4)
    for version, rows in enumerate(([(1, 2), (2, 1)], [(1, -2)], [], [(2, 5), (None, 1)])):
        table.add(spark.createDataFrame(rows, "k bigint, n bigint"), ["n"], version)
    again = BucketTable(spark, str(tmp_path), "k bigint, n bigint", "k", 9)  # the stored number of buckets counts
    again.add(spark.createDataFrame([(1, 7)], "k bigint, n bigint"), ["n"], 4)
    assert {tuple(r) for r in again.read().collect()} == {(1, 7), (2, 6), (None, 1)}
