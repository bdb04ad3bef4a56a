"""Reports on the hand-checked shop, stored as a data folder."""

import datetime as dt
from decimal import Decimal

import pytest

from cinerank.plans import analytics, campaign, rental_log
from cinerank.sources.tables import SchemaMismatch
from fixture_tables import STAMP, shop_tables


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("shop")
    shop = shop_tables(spark, extra_films=[(12, "alpha run", None, 2005, 3, Decimal("2.50"), 90, "PG", None, STAMP)])
    for name, table in vars(shop).items():
        if name == "film":
            table = table.fillna({"rental_rate": 2})
        table.write.parquet(f"{root}/{name}.parquet")
    return str(root)


def test_clean_log_has_empty_quarantine(spark, folder, tmp_path):
    assert rental_log.rental_quarantine(spark, folder, str(tmp_path / "q")).count() == 0
    assert rental_log.clean_rentals(spark, str(tmp_path / "q")).count() == 21


def test_titles_shared_whatever_their_capitals(spark, folder):
    assert [tuple(r) for r in campaign.shared_titles(spark, folder).collect()] == [("Alpha Run", 2, [1, 12])]
    assert spark.sql("SELECT TITLE('ßA don''t')").first()[0] == "ßa Don'T"


def test_revenue_and_retention(spark, folder):
    june = dt.date(2005, 6, 1)
    rows = {tuple(r) for r in analytics.revenue_report(spark, folder).collect()}
    assert rows == {(m, s, 21, 5, Decimal("42.00")) for m in (june, None) for s in (1, None)}
    assert [tuple(r) for r in analytics.retention_cohorts(spark, folder).collect()] == [(june, 0, 5, 5, 1.0)]


def test_customer_scores(spark, folder):
    rows = {r.customer_id: tuple(r)[2:] for r in analytics.customer_value_scores(spark, folder).collect()}
    assert rows == {1: (4, Decimal(8), 1, 2, 2), 2: (4, Decimal(8), 2, 2, 2), 3: (6, Decimal(12), 3, 5, 5),
                    4: (2, Decimal(4), 4, 1, 1), 5: (5, Decimal(10), 5, 4, 4)}


def test_hours_without_a_copy_left(spark, tmp_path):
    def at(day, hour=0):
        return dt.datetime(2024, 1, day, hour)

    out = [(109, at(1), at(3)), (109, at(2, 12), at(2, 18)), (209, at(2), at(4)), (209, at(4), at(5)),
           (109, at(5), at(6)), (108, dt.datetime(2024, 12, 31), None)]
    rentals = [(i, 1, copy, start, stop, stop or start) for i, (copy, start, stop) in enumerate(out)]
    for name, table in vars(shop_tables(spark, rentals, extra_inventory=[(209, 9, 1, STAMP)])).items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    rows = {r.film_id: tuple(r)[2:] for r in analytics.stock_shortages(spark, str(tmp_path)).collect()}
    assert rows == {f: (1, 0, 0.0) for f in range(1, 12)} | {8: (1, 1, 24.0), 9: (2, 2, 24.0)}


def test_stock_of_suggested_films(spark, folder):
    offers = {(r.customer_id, r.film_id) for job in (campaign.genre_recommendations, campaign.actor_recommendations)
              for r in job(spark, folder).collect()}
    rows = {r.film_id: (r.customers, r.copies) for r in analytics.campaign_stock_check(spark, folder).collect()}
    assert rows == {film: (sum(f == film for _, f in offers), 1) for _, film in offers}


def test_missing_column_is_an_error(spark, folder, tmp_path):
    from pyspark.errors import AnalysisException

    for name in ("rental", "inventory", "film", "film_category", "category", "film_actor", "actor"):
        table = spark.read.parquet(f"{folder}/{name}.parquet")
        table.drop("return_date").write.parquet(str(tmp_path / f"{name}.parquet"))
    with pytest.raises((AnalysisException, SchemaMismatch), match="return_date"):
        analytics.overdue_rentals(spark, str(tmp_path)).count()


def test_campaign_tables_can_be_queried_by_name(spark, folder, tmp_path):
    spark.sql(f"CREATE DATABASE shop_test LOCATION '{tmp_path}/shop_test'")
    first = {r.table_name: (r.rows, r.customers) for r in campaign.campaign_tables(spark, folder, "shop_test").collect()}
    assert len(first) == 13 and first["actor_film_counts"][1] is None
    plain = campaign.campaign_plan(spark, folder)
    assert sorted(spark.table("shop_test.final_output").collect()) == sorted(plain.collect())
    again = {r.table_name: (r.rows, r.customers) for r in campaign.campaign_tables(spark, folder, "shop_test").collect()}
    assert again == first
    # The tables live with their database, not in the scratch folder.
    assert all(f.startswith(f"file://{tmp_path}/shop_test/") for f in spark.table("shop_test.top_actors").inputFiles())
    spark.sql("CREATE DATABASE shop_other LOCATION '{0}/shop_other'".format(tmp_path))
    spark.sql("CREATE TABLE shop_other.top_actors (mine INT) USING parquet")
    with pytest.raises(ValueError, match="top_actors"):
        campaign.campaign_tables(spark, folder, "shop_other")


def test_published_table_is_replaced_and_previewed(spark, folder, tmp_path):
    genres = sorted(campaign.top_genres(spark, folder).collect())
    for _ in range(2):
        assert sorted(campaign.publish_top_genres(spark, folder, str(tmp_path / "top")).collect()) == genres
    assert [tuple(r) for r in campaign.preview_top_genres(spark, folder).collect()] == [
        (1, "Action", 3, 1), (1, "Comedy", 1, 2), (2, "Comedy", 2, 1), (2, "Action", 2, 2)]


def test_stopped_campaign_resumes_after_its_last_table(spark, folder, tmp_path):
    """A folder without the marker of a committed write is what a stopped run leaves."""
    work = str(tmp_path / "work")
    whole = sorted(campaign.build_campaign(spark, folder, work_dir=work).collect())
    for name in ("campaign_output", "top_actors"):
        (tmp_path / "work" / name / "_SUCCESS").unlink()
    untouched = (tmp_path / "work" / "top_genres" / "_SUCCESS").stat().st_mtime_ns
    assert sorted(campaign.build_campaign(spark, folder, work_dir=work).collect()) == whole
    assert (tmp_path / "work" / "campaign_output" / "_SUCCESS").exists()
    assert (tmp_path / "work" / "top_genres" / "_SUCCESS").stat().st_mtime_ns == untouched
