"""Forecasts learned from the rental log: who will stop renting, and how often films will go out.

Both replay the log at earlier moments, learn how the past seen then led to what
followed, and apply that to the moment asked for.  Rows written after that moment
reach only the column that says what really happened.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseMatrix
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators.history import rental_histories
from cinerank.session import fresh_dir
from cinerank.sources.store import publish
from cinerank.sources.tables import RentalTables

FORECAST_AT = dt.datetime(2024, 9, 1)
#: Most rentals are written to the log on their return, so outcomes of the last days aren't known yet.
SETTLED_DAYS = 14
LESSONS = 3
LESSON_STEP_DAYS = 28


def _moments(at: dt.datetime, ahead_days: int) -> list[tuple[dt.datetime, dt.datetime | None]]:
    """``at`` itself, judged by the whole log, and earlier moments whose outcome was known at ``at``."""
    last = at - dt.timedelta(days=ahead_days + SETTLED_DAYS)
    return [(at, None)] + [(last - dt.timedelta(days=LESSON_STEP_DAYS * i), at) for i in range(LESSONS)]


def lapse_risk(spark: SparkSession, data_dir: str, at: dt.datetime = FORECAST_AT, ahead_days: int = 90) -> DataFrame:
    """For every customer known at ``at``: the probability that they rent nothing in the
    ``ahead_days`` that follow, and whether they did.

    A logistic model of how much and how lately they rented, in which more or later
    rentals never raise the risk.  A log that shows only one outcome before ``at`` gives every
    customer the same risk, drawn towards one half.
    """
    seen = rental_histories(RentalTables(spark, data_dir).rental, "customer_id", _moments(at, ahead_days),
                            ahead_days, (90, 365)).where("rentals > 0")
    seen = seen.select("at", "customer_id", "rentals", (F.col("ahead") == 0).alias("lapsed"),
                       F.log1p("rentals").alias("much"), F.log1p("recent_365").alias("year"),
                       F.log1p("recent_90").alias("quarter"), (-F.log1p("idle_days")).alias("late"))
    seen = publish(seen, fresh_dir(spark, "cinerank", "lapse_risk"))
    features = ["much", "year", "quarter", "late"]
    rows = VectorAssembler(inputCols=features, outputCol="features").transform(
        seen.withColumn("label", F.col("lapsed").cast("double")))
    now = F.col("at") == F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz")
    lessons = rows.where(~now)
    n, n_lapsed = lessons.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if 0 < n_lapsed < n:
        model = LogisticRegression(
            regParam=1e-4, upperBoundsOnCoefficients=DenseMatrix(1, len(features), [0.0] * len(features))).fit(lessons)
        rows = model.transform(rows.where(now)).withColumn("risk", vector_to_array("probability")[1])
    else:
        rows = rows.where(now).withColumn("risk", F.lit((n_lapsed + 1) / (n + 2)))
    return rows.select("customer_id", "rentals", "risk", "lapsed")


def film_demand_forecast(spark: SparkSession, data_dir: str, at: dt.datetime = FORECAST_AT,
                         ahead_days: int = 28) -> DataFrame:
    """For every film with a copy: the expected number of rentals in the ``ahead_days`` from
    ``at``, and the actual one.

    A linear model of the film's rentals in the last weeks, months and year.  Films
    with many rentals vary more, so they weigh less per rental.
    """
    t = RentalTables(spark, data_dir)
    windows = (28, 84, 364)
    moments = _moments(at, ahead_days)
    copies = rental_histories(t.rental, "inventory_id", moments, ahead_days, windows)
    counts = [f"recent_{n}" for n in windows]
    films = (t.inventory.select("inventory_id", "film_id")
             .withColumn("at", F.explode(F.array(*[F.lit(m.isoformat(sep=" ")).cast("timestamp_ntz") for m, _ in moments])))
             .join(copies, ["inventory_id", "at"], "left").groupBy("film_id", "at")
             .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in (*counts, "ahead")]))
    films = publish(films, fresh_dir(spark, "cinerank", "film_demand"))
    rows = VectorAssembler(inputCols=counts, outputCol="features").transform(
        films.withColumn("weight", 1 / (1 + F.col(counts[-1]))))
    now = F.col("at") == F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz")
    lessons = rows.where(~now)
    if lessons.isEmpty():  # no film has a copy
        return films.select("film_id", F.lit(0.0).alias("forecast"), F.col("ahead").alias("actual"))
    model = LinearRegression(labelCol="ahead", weightCol="weight", regParam=1e-6, solver="normal").fit(lessons)
    return model.transform(rows.where(now)).select(
        "film_id", F.greatest("prediction", F.lit(0.0)).alias("forecast"), F.col("ahead").alias("actual"))
