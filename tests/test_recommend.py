"""Suggestions of unseen items where many items share a place."""

from pyspark.sql import functions as F

from cinerank.operators.recommend import recommend_unseen


def test_tied_items_join_after_the_ranking(spark):
    # Items 10-13 share the first place, 20 and 21 the second, 30 and 40 have one each.
    items = spark.createDataFrame([("a", i, i // 10) for i in (10, 11, 12, 13, 20, 21, 30, 40)],
                                  "genre string, film long, place long")
    seen = spark.createDataFrame([(1, 20), (1, 21), (1, 21), (2, 10), (2, 30), (3, 99)], "customer long, film long")
    asking = spark.createDataFrame([(1, "a"), (2, "a"), (3, "a"), (4, "a"), (4, "b"), (4, None)],
                                   "customer long, genre string")
    found = recommend_unseen(
        asking, items, seen, group="genre", user="customer", item="film", order=[("place", False)],
        k=2, budget=F.lit(3), rank_partition=["customer"], rank_col="position")
    rows = {}
    for r in found.collect():
        rows.setdefault(r.customer, set()).add((r.film, r.position))
    first = {(i, 1) for i in (10, 11, 12, 13)}
    both = first | {(20, 2), (21, 2)}
    assert rows == {1: first | {(30, 2)}, 2: both - {(10, 1)}, 3: both, 4: both}
    steps = [line for line in found._jdf.queryExecution().optimizedPlan().toString().split("\n")
             if "Join" in line or "Window" in line]
    assert "Join" in steps[0]


def test_large_catalogues_are_shuffled_for_few_seeds_only(spark, monkeypatch):
    # Ten films, more than may be sent to the executors; customer 2 can ask beyond the first three places.
    monkeypatch.setattr("cinerank.operators.recommend.NEAR_PLACES", 3)
    items = spark.createDataFrame([("a", i, i) for i in range(10)], "genre string, film long, place long")
    seen = spark.createDataFrame([(1, 0), (1, 7), *((2, i) for i in (0, 1, 2, 4, 5))], "customer long, film long")
    asking = spark.createDataFrame([(1, "a", 1), (2, "a", 5), (3, "a", 0)], "customer long, genre string, own long")

    def suggested(most):
        return recommend_unseen(
            asking, items, seen, group="genre", user="customer", item="film", order=[("place", False)], k=2,
            budget=F.col("own"), rank_partition=["customer"], rank_col="position", most=most)

    want = {(1, 1), (1, 2), (2, 3), (2, 6), (3, 0), (3, 1)}
    for most in (100, 5, 1):
        assert {(r.customer, r.film) for r in suggested(most).collect()} == want
    assert "Union" in suggested(5)._jdf.queryExecution().optimizedPlan().toString()
