"""Comparing campaign runs, replaying suggestions and films to buy, on the
hand-checked shop of ``fixture_tables`` and on the stored tables."""

import datetime as dt
import os

import pytest

from cinerank.plans import campaign, campaign_review
from cinerank.plans.campaign import Campaign
from fixture_tables import STAMP, rental_rows, shop_tables

RUN = "customer_id long, first_genre string, actor string"


def test_changes_between_runs(spark):
    """The rows are made up for the test."""
    old = spark.createDataFrame([(1, "Action", None), (1, "Action", None), (2, "Drama", "Bo"), (3, None, "Al"), (4, "a", "b")], RUN)
    new = spark.createDataFrame([(1, "Action", None), (3, "", "Al "), (4, "a", "b"), (5, "Comedy", None)], RUN)
    want = {1: ("unchanged", []), 2: ("removed", []), 3: ("changed", ["first_genre", "actor"]), 4: ("unchanged", []), 5: ("added", [])}
    assert {r[0]: (r[1], r[2]) for r in campaign_review.run_changes(old, new).collect()} == want
    swapped = {"added": "removed", "removed": "added"}
    assert {r[0]: (r[1], r[2]) for r in campaign_review.run_changes(new, old).collect()} == {
        k: (swapped.get(change, change), columns) for k, (change, columns) in want.items()}


def test_hits_are_suggested_films_rented_later(spark):
    pairs = "customer_id long, film_id long"
    suggested = {"a": spark.createDataFrame([(1, 1), (1, 1), (1, 2), (2, 1), (3, 9)], pairs), "none": spark.createDataFrame([], pairs)}
    rented = spark.createDataFrame([(1, 1), (1, 1), (1, 2), (2, 2), (None, 9)], pairs)
    rows = {r.method: tuple(r)[1:] for r in campaign_review.suggestion_hits(suggested, rented).collect()}
    assert rows == {"a": (3, 4, 2, 1, 0.5), "none": (0, 0, 0, 0, None)}


def test_missing_films_count_their_fans(spark):
    """Two more films without a copy: one of genre Action with actor 1, one with neither."""
    films = [(f, title, None, 2005, 3, None, 90, "PG", None, STAMP) for f, title in ((20, "LIMA"), (21, "MIKE"))]
    shop = Campaign(shop_tables(spark, extra_films=films, extra_film_category=[(20, 1, STAMP), (21, 99, STAMP)],
                                extra_film_actor=[(1, 20, STAMP), (1, 20, STAMP)]))
    genre = {r.customer_id for r in shop.top_genres.collect() if r.movie_genre == "Action"}
    actor = {r.customer_id for r in shop.top_actors.collect() if r.actor_id == 1}
    rows = {tuple(r) for r in campaign_review.fans_of_missing_films(shop).collect()}
    assert genre and actor and rows == {(20, "LIMA", len(genre), len(actor), len(genre | actor)), (21, "MIKE", 0, 0, 0)}


@pytest.mark.parametrize("size", ["sf0.001"])
def test_backtest_reads_only_what_was_known(spark, data_root, size):
    folder = os.path.join(data_root, size)
    rows = {r.method: r for r in campaign_review.recommendation_backtest(spark, folder).collect()}
    assert set(rows) == {"genre_least_rented", "genre_most_rented", "actor"}
    for r in rows.values():
        assert 0 <= r.customers_hit <= min(r.hits, r.customers) and r.hits <= r.suggestions
    offered = campaign.stored_campaign(spark, folder, as_of=campaign.DEFAULT_AS_OF).genre_recommendations
    assert rows["genre_least_rented"].suggestions == offered.select("customer_id", "film_id").distinct().count()


def test_past_campaign_equals_the_present_one_once_all_is_known(spark):
    shop = shop_tables(spark)
    later = [(r[0], r[1], 101, r[3], None, r[5] + dt.timedelta(days=900)) for r in rental_rows()[:3]]
    log = shop_tables(spark, rentals=rental_rows() + later).rental
    now = sorted(map(str, Campaign(shop).campaign_output.collect()))
    past = Campaign(shop, current=campaign.rentals_as_of(log, "2006-01-01 00:00:00")).campaign_output
    assert sorted(map(str, past.collect())) == now
