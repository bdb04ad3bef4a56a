"""Counts per customer: what they hold, and that they stay cheap on a large log."""

import re

from cinerank.operators.facts import actor_counts, customer_film_rentals


def plan(rows) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def test_cast_is_unfolded_after_a_customers_films_met(spark):
    films = spark.createDataFrame([(1, 10, 2, 5), (1, 11, 1, 7), (1, None, 4, 1), (2, 12, 3, 2)],
                                  "customer_id long, film_id long, rentals long, latest_rental_date long")
    film = spark.createDataFrame([(10, "A"), (11, "B"), (12, "C")], "film_id long, title string")
    cast = spark.createDataFrame([(10, 1), (10, 1), (10, 2), (11, 1), (11, 98), (11, 99)], "film_id long, actor_id long")
    actor = spark.createDataFrame([(1, "ANN", None), (2, "BOB", "STONE")],
                                  "actor_id long, first_name string, last_name string")
    found = actor_counts(films, film, cast, actor, rentals=1_000_000)
    assert {tuple(r) for r in found.collect()} == {
        (1, 1, "ANN", None, 3, 7), (1, 2, "BOB", "STONE", 2, 5),
        (1, None, None, None, 6, 7),  # two unknown actors of film 11, and an unknown film
        (2, None, None, None, 3, 2)}
    unfolded = plan(found).split("Generate explode", 1)
    assert len(unfolded) == 2 and not re.search(r"Exchange hashpartitioning\(customer_id", unfolded[0])


def test_copies_go_to_the_log(spark):
    log = spark.createDataFrame([(1, 5, 3, None), (1, 5, 4, 4), (2, 6, 9, None), (2, None, 1, 2)],
                                "customer_id long, inventory_id long, rental_date long, return_date long")
    copies = spark.createDataFrame([(5, 10), (6, 77)], "inventory_id long, film_id long")
    film = spark.createDataFrame([(10,)], "film_id long")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the tables were large
    try:
        found = customer_film_rentals(log, copies, film)
        assert {tuple(r) for r in found.collect()} == {
            (1, 10, 10, 2, 3, 4, 1), (2, 77, None, 1, 9, 9, 0), (2, None, None, 1, 1, 1, 1)}
        assert "Exchange hashpartitioning(inventory_id" not in plan(found)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
