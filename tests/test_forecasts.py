"""Forecasts: what they learn from, and how good they are."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cinerank.operators.history import rental_histories
from cinerank.plans import forecasts
from cinerank.sources.tables import SCHEMAS
from fixture_tables import shop_tables


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def day(n, hour=0):
    return dt.datetime(2024, 1, 1, hour) + dt.timedelta(days=n)


def test_histories_see_only_what_was_written_by_then(spark):
    log = spark.createDataFrame([
        (1, 7, 1, day(0), None, day(0)),
        (1, 8, 1, day(0), day(12), day(12)),  # a later version names another customer
        (1, 8, 1, day(0), day(12), day(12)),  # the same row again
        (2, 7, 1, day(5), day(6), day(6)),
        (3, 7, 1, day(10), None, day(10)),    # at the moment itself: not yet past
        (4, 7, 1, day(9), None, day(15)),     # written too late to be known
        (5, None, 1, day(3), None, day(3)),
        (6, 9, 1, None, None, day(3)),
        (7, 7, 1, day(20), None, day(20)),    # after the days ahead
    ], SCHEMAS["rental"])
    rows = rental_histories(log, "customer_id", [(day(10), None), (day(4), day(6))], 10, (5,)).collect()
    assert {(r["at"], r.customer_id): tuple(r)[2:] for r in rows} == {
        (day(10), 7): (2, 1, 5.0, 1), (day(4), 7): (1, 1, 4.0, 1)}


def chance_of_order(rows):
    """How often a lapsed customer's score is above that of one who stayed; ties count half."""
    rank, below = {}, 0
    scores = sorted(s for s, _ in rows)
    for i, s in enumerate(scores):
        rank.setdefault(s, [i, i])[1] = i
    gone = [sum(rank[s]) / 2 for s, lapsed in rows if lapsed]
    below = sum(gone) - len(gone) * (len(gone) - 1) / 2
    return below / (len(gone) * (len(rows) - len(gone)))


def test_lapse_risk_is_calibrated_and_orders_customers(spark, folder):
    rows = forecasts.lapse_risk(spark, folder).collect()
    assert len({r.customer_id for r in rows}) == len(rows) >= 500
    assert all(0 <= r.risk <= 1 for r in rows)
    assert abs(sum(r.risk for r in rows) - sum(r.lapsed for r in rows)) <= 0.05 * len(rows)
    assert chance_of_order([(r.risk, r.lapsed) for r in rows]) >= chance_of_order(
        [(-r.rentals, r.lapsed) for r in rows]) - 0.02


def test_demand_forecast_beats_the_last_weeks(spark, folder):
    rows = forecasts.film_demand_forecast(spark, folder).collect()
    before = {r.film_id: r.actual for r in forecasts.film_demand_forecast(
        spark, folder, forecasts.FORECAST_AT - dt.timedelta(days=28)).collect()}
    total = sum(r.actual for r in rows)
    assert total >= 1000 and abs(sum(r.forecast for r in rows) - total) <= 0.15 * total
    assert sum(abs(r.forecast - r.actual) for r in rows) <= 0.95 * sum(abs(before[r.film_id] - r.actual) for r in rows)


def test_later_rows_change_outcomes_only(spark, folder, tmp_path):
    cut = F.lit(str(forecasts.FORECAST_AT)).cast("timestamp_ntz")
    log = spark.read.parquet(f"{folder}/rental.parquet")
    log.where(F.col("last_update") <= cut).write.parquet(f"{tmp_path}/rental.parquet")
    spark.read.parquet(f"{folder}/inventory.parquet").write.parquet(f"{tmp_path}/inventory.parquet")
    for job, key, value in ((forecasts.lapse_risk, "customer_id", "risk"),
                            (forecasts.film_demand_forecast, "film_id", "forecast")):
        whole, known = ({r[key]: r[value] for r in job(spark, d).collect()} for d in (folder, str(tmp_path)))
        assert whole == pytest.approx(known, abs=1e-6)


def test_short_and_empty_logs(spark, tmp_path):
    for name, rentals in (("short", None), ("empty", [])):
        shop = shop_tables(spark, rentals=rentals)
        for table in ("rental", "inventory"):
            getattr(shop, table).write.parquet(f"{tmp_path}/{name}/{table}.parquet")
        risks = forecasts.lapse_risk(spark, f"{tmp_path}/{name}").collect()
        assert len(risks) == (0 if rentals == [] else 5) and all(0 <= r.risk <= 1 and r.lapsed for r in risks)
        films = forecasts.film_demand_forecast(spark, f"{tmp_path}/{name}").collect()
        assert sorted((r.film_id, r.actual) for r in films) == [(f, 0) for f in range(1, 12)]
        assert all(r.forecast == pytest.approx(0, abs=0.01) for r in films)
