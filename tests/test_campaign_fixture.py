"""The campaign on the hand-checked shop of ``fixture_tables``."""

from collections import defaultdict

import pytest

from cinerank.plans.campaign import Campaign, CampaignOptions
from fixture_tables import shop_tables


@pytest.fixture(scope="module")
def shop(spark):
    return shop_tables(spark)


def by_customer(df, value, order=None):
    out = defaultdict(list)
    rows = df.collect()
    if order:
        rows = sorted(rows, key=lambda r: tuple(r[c] for c in order))
    for r in rows:
        out[r["customer_id"]].append(value(r))
    return dict(out)


def test_top_genres(shop):
    top = Campaign(shop).top_genres
    got = by_customer(top, lambda r: (r.genre_rank, r.movie_genre, r.total_rent), ["genre_rank"])
    assert got == {
        1: [(1, "Action", 3), (2, "Comedy", 1)],
        2: [(1, "Comedy", 2), (2, "Action", 2)],
        3: [(1, "Action", 5), (2, "Drama", 1)],
        4: [(1, "Comedy", 2)],
        5: [(1, "Comedy", 3), (2, "Drama", 1)],
    }


@pytest.mark.parametrize("popular, expected", [
    (False, {(1, 1): [4, 5, 3], (1, 2): [8, 7], (2, 1): [8], (2, 2): [4, 5, 1], (3, 1): [1],
             (3, 2): [11], (4, 1): [6, 7], (5, 1): [8], (5, 2): [10]}),
    (True, {(1, 1): [2, 3, 4], (1, 2): [7, 8], (2, 1): [8], (2, 2): [1, 4, 5], (3, 1): [1],
            (3, 2): [11], (4, 1): [6, 7], (5, 1): [8], (5, 2): [10]}),
])
def test_genre_recommendations(shop, popular, expected):
    recs = Campaign(shop, CampaignOptions(most_popular_first=popular)).genre_recommendations
    got = defaultdict(list)
    for r in sorted(recs.collect(), key=lambda r: (r.recommendation_order, r.movie)):
        got[(r.customer_id, r.genre_rank)].append(r.film_id)
    assert dict(got) == expected
    assert recs.count() == 15


@pytest.mark.parametrize("weighted, expected", [
    (True, {1: [29], 2: [33], 3: [1], 4: [33], 5: [1]}),
    (False, {1: [33], 2: [33], 3: [1], 4: [33], 5: [1]}),
])
def test_percentile(shop, weighted, expected):
    pct = Campaign(shop, CampaignOptions(weighted_percentile=weighted)).top_genre_percentile
    assert by_customer(pct, lambda r: r.percentile) == expected


def test_insights(shop):
    c = Campaign(shop)
    avg = {r.movie_genre: r.avg_rent for r in c.genre_average.collect()}
    assert avg == {"Action": 2, "Comedy": 2, "Drama": 1}
    first = c.first_genre_insights.collect()
    assert len(first) == 6
    assert {r.customer_id: r.average_comparison for r in first if r.customer_id} == {
        1: 1, 2: 0, 3: 3, 4: 0, 5: 1}
    assert [r for r in first if r.customer_id is None][0].asDict() == {
        "customer_id": None, "movie_genre": None, "total_rent": None,
        "average_comparison": None, "percentile": None}
    assert by_customer(c.customer_totals, lambda r: r.total_rent) == {
        1: [4], 2: [4], 3: [6], 4: [2], 5: [5]}
    assert by_customer(c.second_genre_insights, lambda r: r.percentage) == {
        1: [25.0], 2: [50.0], 3: [16.67], 5: [20.0]}


def test_actor_branch(shop):
    c = Campaign(shop)
    assert by_customer(c.top_actors, lambda r: (r.actor_id, r.total_rent)) == {
        1: [(1, 4)], 2: [(2, 2)], 3: [(1, 3)], 4: [(None, 2)], 5: [(1, 3)]}
    sizes = by_customer(c.recommendation_exclusions, lambda r: r.film_id)
    assert {k: len(v) for k, v in sizes.items()} == {1: 7, 2: 8, 3: 7, 4: 3, 5: 6}
    recs = by_customer(c.actor_recommendations, lambda r: r.film_id, ["actor_rank"])
    assert recs == {1: [2, 10, 11], 3: [6], 5: [1]}
    assert c.rental_actor_facts.count() == 24
    assert c.customer_actor_counts.count() == 9
    assert c.actor_film_popularity.count() == 11
    assert c.rental_genre_facts.count() == 21
    assert c.film_popularity.count() == 10


def test_campaign_table(shop):
    rows = {r.customer_id: r for r in Campaign(shop).campaign_output.collect()}
    assert sorted(rows) == [1, 3, 5]
    one = rows[1]
    assert (one.first_genre, one.genre_1_movie_1, one.genre_1_movie_2, one.genre_1_movie_3) == (
        "Action", "Delta 9", "Echo Park", "Charlie'S War")
    assert (one.second_genre, one.genre_2_movie_1, one.genre_2_movie_2, one.genre_2_movie_3) == (
        "Comedy", "Hotel 3rd", "Golf Day", None)
    assert (one.actor, one.actor_movie_1, one.actor_movie_2, one.actor_movie_3) == (
        "Ann O'Neil", "Bravo-Two", "Juliet", "Kilo")
    assert one.insight_genre_1 == ("You've watched 3 Action films, that's 1 more than the store "
                                   "average and puts you in the top 29% of Action gurus!")
    assert one.insight_genre_2 == ("You've watched 1 Comedy films making up 25 of your entire "
                                   "viewing history!")
    assert one.insight_actor == ("You've watched 4 films featuring Ann O'Neil! Here are some "
                                 "other films Ann stars in that might interest you!")
    assert (rows[3].genre_1_movie_1, rows[3].genre_2_movie_1, rows[3].actor_movie_1) == (
        "Alpha Run", "Kilo", "Foxtrot")
    assert (rows[5].genre_1_movie_1, rows[5].genre_2_movie_1, rows[5].actor_movie_1) == (
        "Hotel 3rd", "Juliet", "Alpha Run")


def test_empty_log_keeps_schemas(spark, shop):
    empty = shop_tables(spark, rentals=[])
    full, none = Campaign(shop), Campaign(empty)
    for stage in ["rental_genre_facts", "genre_counts", "top_genres", "genre_recommendations",
                  "top_genre_percentile", "second_genre_insights", "top_actors",
                  "actor_recommendations", "campaign_output"]:
        df = getattr(none, stage)
        assert df.count() == 0, stage
        assert df.schema == getattr(full, stage).schema, stage
