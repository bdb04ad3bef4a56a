"""Why customers do or do not reach the campaign table."""

from types import SimpleNamespace

from cinerank.plans.campaign import eligibility


def plan(rows) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def test_eligibility_needs_no_join(spark):
    def ids(*customers):
        return spark.createDataFrame([(c,) for c in customers], "customer_id long")

    genres = spark.createDataFrame([(1, 1, "Action"), (1, 2, "Drama"), (2, 1, None), (3, 1, "Action"), (3, 2, None)],
                                   "customer_id long, genre_rank long, movie_genre string")
    found = eligibility(SimpleNamespace(
        rental_current=ids(1, 1, 2, 3), top_genres=genres, genre_recommendations=ids(1, 1, 3),
        actor_recommendations=ids(1), campaign_output=ids(1, 1)))
    assert {r.customer_id: (r.in_campaign, r.reasons) for r in found.collect()} == {
        1: (True, []), 2: (False, ["single_genre", "null_first_genre", "no_genre_suggestion", "no_actor_suggestion"]),
        3: (False, ["no_actor_suggestion"])}
    assert "Join" not in plan(found)
