"""The customer-affinity campaign: favourite genres and actor, peer
comparisons, unseen-film suggestions and one mailing row per customer.

:class:`Campaign` composes every stage lazily from the source tables.  Each
stage is a property; the optional ``stage`` hook lets :func:`build_campaign`
store every intermediate as its own table and resume a stopped run, while
plain use keeps one lazy plan per stage.

Lineage (each arrow is a DataFrame dependency)::

    rental -> current rentals -> customer x film rentals --+--> genre counts
    inventory, film, film_category, category -> film genres   |    -> top genres, averages, totals
    film_actor, actor -> film cast ----------------------------+--> actor counts -> top actors
    top genres + film popularity - rented films -> genre suggestions
    top actors + actor film popularity - (rented + offered) -> actor suggestions
    messages + pivots -> campaign table (inner joins on customer_id)

Semantics kept on purpose: genre suggestions rank the least rented films
first unless ``most_popular_first``; the favourite-genre percentile counts
each renter once per top genre unless ``weighted=False``; ranks are dense, so
ties can yield more than k suggestions and namesake favourite actors yield
two campaign rows; a customer with one genre, a null favourite genre, or no
suggestion of either kind gets no campaign row.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.functions.text import register_title, render, title_case
from cinerank.operators.compare import (descending_percent_rank, floor_mean,
                                        share_percent, top_percent)
from cinerank.operators.current import current_rentals
from cinerank.operators.facts import (actor_counts, customer_film_rentals, film_cast, film_genres,
                                      rental_actor_facts, rental_genre_facts)
from cinerank.operators.present import pivot_slots
from cinerank.operators.ranking import top_k_dense
from cinerank.operators.recommend import recommend_unseen
from cinerank.sources.store import StageStore, input_fingerprint
from cinerank.sources.tables import RentalTables
from cinerank.session import shared_dir

FIRST_GENRE_TEMPLATE = (
    "You've watched {total_rent} {movie_genre} films, that's {average_comparison}"
    " more than the {shop} average and puts you in the top {percentile}% of"
    " {movie_genre} gurus!")
SECOND_GENRE_TEMPLATE = (
    "You've watched {total_rent} {movie_genre} films making up {percentage}"
    " of your entire viewing history!")
ACTOR_TEMPLATE = (
    "You've watched {total_rent} films featuring {first_name} {last_name}!"
    " Here are some other films {first_name} stars in that might interest you!")

CAMPAIGN_COLUMNS = [
    "customer_id", "first_genre", "genre_1_movie_1", "genre_1_movie_2", "genre_1_movie_3",
    "second_genre", "genre_2_movie_1", "genre_2_movie_2", "genre_2_movie_3",
    "actor", "actor_movie_1", "actor_movie_2", "actor_movie_3",
    "insight_genre_1", "insight_genre_2", "insight_actor",
]

SOURCE_TABLES = ("rental", "inventory", "film", "film_category", "category",
                 "film_actor", "actor")


@dataclass(frozen=True)
class CampaignOptions:
    """Parameters of the campaign.  The defaults reproduce the shop's
    original report; the two flags switch to the readings its text asks for."""
    genre_suggestions: int = 3
    actor_suggestions: int = 3
    most_popular_first: bool = False
    weighted_percentile: bool = True
    shop: str = "store"
    first_genre_template: str = FIRST_GENRE_TEMPLATE
    second_genre_template: str = SECOND_GENRE_TEMPLATE
    actor_template: str = ACTOR_TEMPLATE


def _no_store(name: str, build: Callable[[], DataFrame]) -> DataFrame:
    return build()


class Campaign:
    """Every stage of the campaign over one set of source tables.

    ``tables`` needs the attributes rental, inventory, film, film_category,
    category, film_actor and actor (a :class:`RentalTables` or any object
    holding DataFrames).  ``current`` replaces the current-rental stage, for
    example to rebuild the campaign as of a past moment.
    """

    TOP_GENRES = 2

    def __init__(self, tables, options: CampaignOptions | None = None,
                 stage: Callable[[str, Callable[[], DataFrame]], DataFrame] = _no_store,
                 current: DataFrame | None = None):
        self.tables = tables
        self.options = options or CampaignOptions()
        self._stage = stage
        self._current = current

    # -- sources and dimensions ---------------------------------------------

    @cached_property
    def rental_current(self) -> DataFrame:
        """Current rentals with a customer (the reduced log)."""
        if self._current is not None:
            return self._stage("rental_current", lambda: self._current)
        return self._stage("rental_current", lambda: current_rentals(self.tables.rental))

    @cached_property
    def log_size(self) -> int:
        """Rows of the log, or of the current rentals given instead."""
        return (self.tables.rental if self._current is None else self.rental_current).count()

    @cached_property
    def film_genres(self) -> DataFrame:
        t = self.tables
        return film_genres(t.film, t.film_category, t.category)

    @cached_property
    def film_cast(self) -> DataFrame:
        t = self.tables
        return film_cast(t.film, t.film_actor, t.actor)

    @cached_property
    def customer_films(self) -> DataFrame:
        """customer_id, copy_film_id, film_id, rentals and rental dates."""
        t = self.tables
        return self._stage("customer_films", lambda: customer_film_rentals(
            self.rental_current, t.inventory, t.film))

    @cached_property
    def film_rentals(self) -> DataFrame:
        """film_id, rentals: current rentals per known film (null for unknown)."""
        return self.customer_films.groupBy("film_id").agg(F.sum("rentals").alias("rentals"))

    # -- genre branch ---------------------------------------------------------

    @cached_property
    def rental_genre_facts(self) -> DataFrame:
        t = self.tables
        return self._stage("rental_genre_facts", lambda: rental_genre_facts(
            self.rental_current, t.inventory, t.film, t.film_category, t.category))

    @cached_property
    def genre_counts(self) -> DataFrame:
        """customer_id, movie_genre, total_rent: rentals per customer and genre."""
        def build():
            fg = self.film_genres.select(F.col("film_id").alias("fg_film_id"), "movie_genre")
            return (self.customer_films
                    .join(fg, F.col("film_id") == F.col("fg_film_id"), "left")
                    .groupBy("customer_id", "movie_genre")
                    .agg(F.sum("rentals").cast("bigint").alias("total_rent")))
        return self._stage("genre_counts", build)

    @cached_property
    def top_genres(self) -> DataFrame:
        """Each customer's top two genres: count descending, then genre name
        descending (null last)."""
        return self._stage("top_genres", lambda: top_k_dense(
            self.genre_counts, ["customer_id"],
            [F.col("total_rent").desc(), F.col("movie_genre").desc_nulls_last()],
            self.TOP_GENRES, "genre_rank"))

    @cached_property
    def film_popularity(self) -> DataFrame:
        """film_id, title, movie_genre, total_rent over all customers; the
        group of unknown films scores 0."""
        def build():
            fg = self.film_genres.withColumnRenamed("film_id", "fg_film_id")
            return (self.film_rentals
                    .join(fg, F.col("film_id") == F.col("fg_film_id"), "left")
                    .groupBy("film_id", "title", "movie_genre")
                    .agg(F.sum("rentals").alias("_n"))
                    .select("film_id", "title", "movie_genre",
                            F.when(F.col("film_id").isNull(), F.lit(0))
                            .otherwise(F.col("_n")).cast("bigint").alias("total_rent")))
        return self._stage("film_popularity", build)

    @cached_property
    def genre_recommendations(self) -> DataFrame:
        """Up to k unrented films per top genre, least rented first (most
        rented first with ``most_popular_first``), then title."""
        o = self.options

        def build():
            seeds = (self.top_genres.where(F.col("movie_genre").isNotNull())
                     .select("customer_id", "movie_genre", "genre_rank",
                             F.col("total_rent").alias("_budget")))
            items = (self.film_popularity.where(F.col("movie_genre").isNotNull())
                     .select("movie_genre", "film_id", F.col("title").alias("movie"),
                             F.col("total_rent").alias("total_watched")))
            exclusions = self.customer_films.select("customer_id", "film_id")
            recs = recommend_unseen(
                seeds, items, exclusions, group="movie_genre", user="customer_id",
                item="film_id", order=[("total_watched", o.most_popular_first), ("movie", False)],
                k=o.genre_suggestions, budget=F.col("_budget"),
                rank_partition=["customer_id", "genre_rank"], rank_col="recommendation_order")
            return recs.select("customer_id", "movie_genre", "genre_rank", "movie", "film_id",
                               "recommendation_order", "total_watched")
        return self._stage("genre_recommendations", build)

    @cached_property
    def top_genre_percentile(self) -> DataFrame:
        """customer_id, movie_genre, total_rent, percentile: the 'top X%'
        standing in the favourite genre among that genre's renters."""
        def build():
            counts = self.genre_counts
            if self.options.weighted_percentile:
                weights = self.top_genres.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_w"))
                population = counts.join(weights, "customer_id")
                ranks = descending_percent_rank(population, "movie_genre", "total_rent",
                                                F.col("_w"))
            else:
                ranks = descending_percent_rank(counts, "movie_genre", "total_rent")
            first = (self.top_genres
                     .where((F.col("genre_rank") == 1) & F.col("movie_genre").isNotNull())
                     .select("customer_id", "movie_genre", "total_rent"))
            return (first.join(ranks, ["movie_genre", "total_rent"])
                    .select("customer_id", "movie_genre", "total_rent",
                            top_percent(F.col("p")).alias("percentile")))
        return self._stage("top_genre_percentile", build)

    @cached_property
    def genre_average(self) -> DataFrame:
        return self._stage("genre_average", lambda: floor_mean(
            self.genre_counts, "movie_genre", "total_rent", "avg_rent"))

    @cached_property
    def first_genre_insights(self) -> DataFrame:
        """Favourite-genre count against the genre's average, with the
        percentile; a genre nobody favours gives one all-null row."""
        def build():
            pct = self.top_genre_percentile
            matched = (pct.join(self.genre_average, "movie_genre")
                       .select("customer_id", "movie_genre", "total_rent",
                               (F.col("total_rent") - F.col("avg_rent")).alias("average_comparison"),
                               "percentile"))
            favoured = pct.select("movie_genre").distinct()
            nobody = (self.genre_average.join(favoured, "movie_genre", "left_anti")
                      .select(*[F.lit(None).cast(t).alias(c) for c, t in [
                          ("customer_id", "bigint"), ("movie_genre", "string"),
                          ("total_rent", "bigint"), ("average_comparison", "bigint"),
                          ("percentile", "bigint")]]))
            return matched.unionByName(nobody)
        return self._stage("first_genre_insights", build)

    @cached_property
    def customer_totals(self) -> DataFrame:
        return self._stage("customer_totals", lambda: self.genre_counts.groupBy("customer_id")
                           .agg(F.sum("total_rent").cast("bigint").alias("total_rent")))

    @cached_property
    def second_genre_insights(self) -> DataFrame:
        def build():
            totals = self.customer_totals.withColumnRenamed("total_rent", "_all")
            return (self.top_genres.where(F.col("genre_rank") == 2)
                    .join(totals, "customer_id")
                    .select("customer_id", "movie_genre", "total_rent",
                            share_percent(F.col("total_rent"), F.col("_all")).alias("percentage")))
        return self._stage("second_genre_insights", build)

    # -- actor branch ---------------------------------------------------------

    @cached_property
    def rental_actor_facts(self) -> DataFrame:
        t = self.tables
        return self._stage("rental_actor_facts", lambda: rental_actor_facts(
            self.rental_current, t.inventory, t.film, t.film_actor, t.actor))

    @cached_property
    def customer_actor_counts(self) -> DataFrame:
        """customer_id, actor_id, first_name, last_name, total_rent,
        latest_rental_date; null actor fields form a group."""
        t = self.tables
        return self._stage("customer_actor_counts", lambda: actor_counts(
            self.customer_films, t.film, t.film_actor, t.actor, self.log_size))

    @cached_property
    def top_actors(self) -> DataFrame:
        def build():
            ranked = top_k_dense(
                self.customer_actor_counts, ["customer_id"],
                [F.col("total_rent").desc(), F.col("latest_rental_date").desc_nulls_last(),
                 F.col("first_name").asc_nulls_first(), F.col("last_name").asc_nulls_first()],
                1, "_rank")
            return ranked.select("customer_id", "actor_id", "first_name", "last_name",
                                 "total_rent")
        return self._stage("top_actors", build)

    @cached_property
    def recommendation_exclusions(self) -> DataFrame:
        """Films each customer rented or was offered by genre."""
        return self._stage("recommendation_exclusions", lambda: (
            self.customer_films.select("customer_id", "film_id")
            .unionByName(self.genre_recommendations.select("customer_id", "film_id"))
            .distinct()))

    @cached_property
    def actor_film_popularity(self) -> DataFrame:
        """film_id, actor_id, title, rental_count: distinct rentals of each
        film, attached to each of its cast members."""
        def build():
            cast = self.film_cast.select(F.col("film_id").alias("fc_film_id"), "actor_id", "title")
            return (self.film_rentals
                    .join(cast, F.col("film_id") == F.col("fc_film_id"), "left")
                    .select("film_id", "actor_id", "title",
                            F.col("rentals").cast("bigint").alias("rental_count"))
                    .distinct())
        return self._stage("actor_film_popularity", build)

    @cached_property
    def actor_recommendations(self) -> DataFrame:
        """Up to k films with the customer's favourite actor that they have
        neither rented nor been offered, most rented first, then title."""
        def build():
            offered = self.genre_recommendations.groupBy("customer_id").agg(
                F.count(F.lit(1)).alias("_offered"))
            seeds = (self.top_actors.where(F.col("actor_id").isNotNull())
                     .join(offered, "customer_id", "left")
                     .withColumn("_budget", F.col("total_rent") + F.coalesce("_offered", F.lit(0)))
                     .drop("_offered"))
            items = (self.actor_film_popularity.where(F.col("actor_id").isNotNull())
                     .select("actor_id", "film_id", "title", "rental_count"))
            recs = recommend_unseen(
                seeds, items, self.recommendation_exclusions, group="actor_id",
                user="customer_id", item="film_id",
                order=[("rental_count", True), ("title", False)],
                k=self.options.actor_suggestions, budget=F.col("_budget"),
                rank_partition=["customer_id"], rank_col="actor_rank")
            name = F.concat(F.coalesce("first_name", F.lit("")), F.lit(" "),
                            F.coalesce("last_name", F.lit("")))
            return recs.select("customer_id", name.alias("name"), "total_rent", "title",
                               "film_id", "actor_id", "actor_rank")
        return self._stage("actor_recommendations", build)

    # -- presentation ---------------------------------------------------------

    @cached_property
    def first_genre_message(self) -> DataFrame:
        o = self.options
        return self._stage("first_genre_message", lambda: self.first_genre_insights.select(
            "customer_id", "movie_genre",
            render(o.first_genre_template, {
                "total_rent": F.col("total_rent"), "movie_genre": F.col("movie_genre"),
                "average_comparison": F.col("average_comparison"),
                "percentile": F.col("percentile"), "shop": F.lit(o.shop)}).alias("insight")))

    @cached_property
    def second_genre_message(self) -> DataFrame:
        o = self.options
        return self._stage("second_genre_message", lambda: self.second_genre_insights.select(
            "customer_id", "movie_genre",
            render(o.second_genre_template, {
                "total_rent": F.col("total_rent"), "movie_genre": F.col("movie_genre"),
                "percentage": F.col("percentage")}).alias("insight")))

    @cached_property
    def actor_message(self) -> DataFrame:
        o = self.options

        def build():
            first = title_case(F.coalesce("first_name", F.lit("")))
            last = title_case(F.coalesce("last_name", F.lit("")))
            named = self.top_actors.select("customer_id", "total_rent",
                                           first.alias("_f"), last.alias("_l"))
            return named.select(
                "customer_id", F.concat("_f", F.lit(" "), "_l").alias("actor_name"),
                render(o.actor_template, {"total_rent": F.col("total_rent"),
                                          "first_name": F.col("_f"),
                                          "last_name": F.col("_l")}).alias("insight"))
        return self._stage("actor_message", build)

    @cached_property
    def wide_genre_recommendations(self) -> DataFrame:
        k = self.options.genre_suggestions
        slots = [(f"genre_{g}_movie_{n}",
                  (F.col("genre_rank") == g) & (F.col("recommendation_order") == n))
                 for g in range(1, self.TOP_GENRES + 1) for n in range(1, k + 1)]
        return self._stage("wide_genre_recommendations", lambda: pivot_slots(
            self.genre_recommendations, "customer_id", title_case("movie"), slots))

    @cached_property
    def wide_actor_recommendations(self) -> DataFrame:
        k = self.options.actor_suggestions
        slots = [(f"actor_movie_{n}", F.col("actor_rank") == n) for n in range(1, k + 1)]
        return self._stage("wide_actor_recommendations", lambda: pivot_slots(
            self.actor_recommendations, "customer_id", title_case("title"), slots))

    @cached_property
    def campaign_output(self) -> DataFrame:
        """One mailing row per customer (two for namesake favourite actors)."""
        def build():
            t1 = self.first_genre_message.select(
                "customer_id", F.col("movie_genre").alias("first_genre"),
                F.col("insight").alias("insight_genre_1"))
            t2 = self.second_genre_message.select(
                "customer_id", F.col("movie_genre").alias("second_genre"),
                F.col("insight").alias("insight_genre_2"))
            t3 = self.actor_message.select(
                "customer_id", F.col("actor_name").alias("actor"),
                F.col("insight").alias("insight_actor"))
            joined = (t1.join(t2, "customer_id").join(t3, "customer_id")
                      .join(self.wide_genre_recommendations, "customer_id")
                      .join(self.wide_actor_recommendations, "customer_id"))
            wide_cols = [c for c in self.wide_genre_recommendations.columns if c != "customer_id"]
            actor_cols = [c for c in self.wide_actor_recommendations.columns if c != "customer_id"]
            half = len(wide_cols) // 2
            return joined.select("customer_id", "first_genre", *wide_cols[:half],
                                 "second_genre", *wide_cols[half:], "actor", *actor_cols,
                                 "insight_genre_1", "insight_genre_2", "insight_actor")
        return self._stage("campaign_output", build)


#: Raise this when a stage computes something else, so that tables stored by
#: earlier code are not taken for current ones.
STAGE_LOGIC = 2


def campaign_fingerprint(spark: SparkSession, data_dir: str, options: CampaignOptions, **more) -> str:
    """A short hash of the input files, the options and whatever else (``more``)
    decides the campaign's results."""
    return input_fingerprint(spark, RentalTables(spark, data_dir).input_paths(SOURCE_TABLES),
                             asdict(options) | {"stage_logic": STAGE_LOGIC} | more)


def stage_store(spark: SparkSession, data_dir: str, options: CampaignOptions, **more) -> StageStore:
    """Where the campaign's stages are stored: a folder below the cluster's shared
    checkpoint location, named by their fingerprint."""
    return StageStore(spark, shared_dir(spark, "cinerank", "campaign",
                                        campaign_fingerprint(spark, data_dir, options, **more)))


def build_campaign(spark: SparkSession, data_dir: str, output_path: str | None = None,
                   work_dir: str | None = None,
                   options: CampaignOptions | None = None) -> DataFrame:
    """Run the whole campaign, storing every intermediate as its own table.

    Stages live under ``work_dir`` (default: the folder of :func:`stage_store`).
    A stage whose table committed is read instead of rebuilt, so
    a stopped run resumes after its last completed table and a re-run on the
    same input leaves the same tables.  The campaign table is also written to
    ``output_path`` when given, replacing the previous run.
    """
    options = options or CampaignOptions()
    store = StageStore(spark, work_dir) if work_dir else stage_store(spark, data_dir, options)
    result = Campaign(RentalTables(spark, data_dir), options, stage=store.stage).campaign_output
    if output_path:
        result.write.mode("overwrite").parquet(output_path)
        result = spark.read.parquet(output_path)
    return result


#: Stages that depend on the order of genre suggestions.
AFTER_GENRE_ORDER = ("genre_recommendations", "wide_genre_recommendations", "recommendation_exclusions",
                     "actor_recommendations", "wide_actor_recommendations", "campaign_output")

#: The campaign's tables for SQL users, and the stage that each one holds.
NAMED_TABLES = {
    "movie_table": "rental_genre_facts",
    "top_category": "top_genres",
    "movie_recommendations": "genre_recommendations",
    "genre_count": "genre_counts",
    "category_percentile": "top_genre_percentile",
    "first_category_insights": "first_genre_insights",
    "second_category_insights": "second_genre_insights",
    "actor_info": "rental_actor_facts",
    "top_actors": "top_actors",
    "actor_film_exclusions": "recommendation_exclusions",
    "actor_film_counts": "actor_film_popularity",
    "actor_recommendations": "actor_recommendations",
    "final_output": "campaign_output",
}


#: Marks the tables that :func:`campaign_tables` made and may point elsewhere.
TABLE_COMMENT = "Campaign result"


def campaign_tables(spark: SparkSession, data_dir: str, database: str = "default") -> DataFrame:
    """Run the campaign and leave its results as tables of ``database`` that SQL
    can query by name; returns ``(table_name, rows, customers)``, one row per table.

    The campaign's stages are stored in the database's own folder, in one named by a
    fingerprint of the input, and the tables point there; a new run points them at its
    own stages.  A table of the same name that isn't a campaign result is an error.
    """
    home = spark.catalog.getDatabase(database).locationUri.rstrip("/")
    store = StageStore(spark, f"{home}/campaign_{campaign_fingerprint(spark, data_dir, CampaignOptions())}")
    run = Campaign(RentalTables(spark, data_dir), CampaignOptions(), stage=store.stage)
    known = {t.name: t.description for t in spark.catalog.listTables(database) if not t.isTemporary}
    foreign = sorted(name for name in NAMED_TABLES if known.get(name, TABLE_COMMENT) != TABLE_COMMENT)
    if foreign:
        raise ValueError(f"{database} has other tables named {', '.join(foreign)}")
    sizes = []
    for name, stage in NAMED_TABLES.items():
        getattr(run, stage)
        table, path = f"{database}.{name}", store.path(stage)
        if name in known:
            spark.sql(f"ALTER TABLE {table} SET LOCATION :path", args={"path": path})
            spark.catalog.refreshTable(table)
        else:
            spark.catalog.createTable(table, path=path, source="parquet", description=TABLE_COMMENT)
        rows = spark.table(table)
        customers = F.count_distinct("customer_id") if "customer_id" in rows.columns else F.lit(None).cast("bigint")
        sizes.append(rows.agg(F.count(F.lit(1)).alias("rows"), customers.alias("customers"))
                     .select(F.lit(name).alias("table_name"), "rows", "customers"))
    return reduce(DataFrame.unionByName, sizes)


# -- jobs: each takes (spark, data folder) and returns its result -----------

def _campaign(spark: SparkSession, data_dir: str, **options) -> Campaign:
    return Campaign(RentalTables(spark, data_dir), CampaignOptions(**options))


def stored_campaign(spark: SparkSession, data_dir: str, as_of=None, most_popular_first: bool = False) -> Campaign:
    """The campaign with stored stages, so that its log is read once however many
    stages a job uses; with ``as_of``, as it would have been at that moment.  Both
    orders of genre suggestions share all other stages."""
    tables, options = RentalTables(spark, data_dir), CampaignOptions()
    store = stage_store(spark, data_dir, options, **({} if as_of is None else {"as_of": str(as_of)}))
    current = None if as_of is None else rentals_as_of(tables.rental, as_of)
    if not most_popular_first:
        return Campaign(tables, options, stage=store.stage, current=current)
    own = {name: f"{name}_popular" for name in AFTER_GENRE_ORDER}
    return Campaign(tables, CampaignOptions(most_popular_first=True), current=current,
                    stage=lambda name, build: store.stage(own.get(name, name), build))


def rental_genre_facts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _campaign(spark, data_dir).rental_genre_facts


def genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _campaign(spark, data_dir).genre_counts


def top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return _campaign(spark, data_dir).top_genres


def film_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return _campaign(spark, data_dir).film_popularity


def genre_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_campaign(spark, data_dir).genre_recommendations


def genre_recommendations_popular(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_campaign(spark, data_dir, most_popular_first=True).genre_recommendations


def top_genre_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    return _campaign(spark, data_dir).top_genre_percentile


def top_genre_percentile_unweighted(spark: SparkSession, data_dir: str) -> DataFrame:
    return _campaign(spark, data_dir, weighted_percentile=False).top_genre_percentile


def genre_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return _campaign(spark, data_dir).genre_average


def first_genre_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    return _campaign(spark, data_dir).first_genre_insights


def customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _campaign(spark, data_dir).customer_totals


def second_genre_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    return _campaign(spark, data_dir).second_genre_insights


def rental_actor_facts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _campaign(spark, data_dir).rental_actor_facts


def customer_actor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _campaign(spark, data_dir).customer_actor_counts


def top_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    return _campaign(spark, data_dir).top_actors


def recommendation_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_campaign(spark, data_dir).recommendation_exclusions


def actor_film_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return _campaign(spark, data_dir).actor_film_popularity


def actor_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_campaign(spark, data_dir).actor_recommendations


def first_genre_message(spark: SparkSession, data_dir: str) -> DataFrame:
    return _campaign(spark, data_dir).first_genre_message


def second_genre_message(spark: SparkSession, data_dir: str) -> DataFrame:
    return _campaign(spark, data_dir).second_genre_message


def actor_message(spark: SparkSession, data_dir: str) -> DataFrame:
    return _campaign(spark, data_dir).actor_message


def wide_genre_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_campaign(spark, data_dir).wide_genre_recommendations


def wide_actor_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_campaign(spark, data_dir).wide_actor_recommendations


def campaign_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored campaign job (every stage kept as a table, resumable)."""
    return build_campaign(spark, data_dir)


def campaign_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The campaign as one lazy plan, without storing intermediates."""
    return _campaign(spark, data_dir).campaign_output


def title_case_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """The film catalogue with every title in the project's title case."""
    film = RentalTables(spark, data_dir).film
    return film.withColumn("title", title_case("title"))


def shared_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films that share a title whatever its capitals, found with the SQL
    function ``title``; the function stays available in the session."""
    register_title(spark)
    return spark.sql("""
        SELECT title(film.title) AS title, count(*) AS films, array_sort(collect_list(film_id)) AS film_ids
        FROM {film} AS film GROUP BY title(film.title) HAVING count(*) > 1""",
                     film=RentalTables(spark, data_dir).film)


def title_case_actor_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The actor table with first and last names in the project's title case."""
    actor = RentalTables(spark, data_dir).actor
    return (actor.withColumn("first_name", title_case("first_name"))
            .withColumn("last_name", title_case("last_name")))


def publish_top_genres(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Store the top genres as a table; a repeated run replaces it, so the
    table read back holds each row exactly once."""
    from cinerank.session import fresh_dir
    from cinerank.sources.store import publish

    top = _campaign(spark, data_dir).top_genres
    path = target or fresh_dir(spark, "cinerank", "top_genres")
    publish(top, path)
    return publish(top, path)


def preview_top_genres(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """The first n top-genre rows by customer, then rank: a quick look."""
    from cinerank.operators.ranking import preview

    return preview(_campaign(spark, data_dir).top_genres, n, ["customer_id", "genre_rank"])


# The moment the campaign is rebuilt for when no other is given.
DEFAULT_AS_OF = "2024-07-01 00:00:00"


def rentals_as_of(rental: DataFrame, as_of) -> DataFrame:
    """Current rentals as the log stood at ``as_of``: only rows written by
    then count, and rentals not yet started (or undated) are dropped."""
    from cinerank.operators.current import latest_versions

    t = F.lit(as_of).cast("timestamp_ntz")
    current = latest_versions(rental.where(F.col("last_update") <= t), "rental_id", "last_update")
    return current.where(F.col("customer_id").isNotNull() & F.col("rental_date").isNotNull()
                         & (F.col("rental_date") < t))


def campaign_as_of(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The campaign table as it would have been built at ``as_of``; the
    catalogue tables are used as they are now."""
    return stored_campaign(spark, data_dir, as_of=as_of).campaign_output


REASONS = ("single_genre", "null_first_genre", "no_genre_suggestion", "no_actor_suggestion")


def eligibility(c: Campaign) -> DataFrame:
    """customer_id, in_campaign, reasons: why each customer with a current
    rental does or does not reach the campaign table."""
    marks = ("rents", "second_genre", "null_first", "genre_offer", "actor_offer", "mailed")

    def marked(rows: DataFrame, **found: Column) -> DataFrame:
        return rows.select("customer_id", *[found.get(m, F.lit(False)).alias(m) for m in marks])

    yes = F.lit(True)
    # One grouping instead of joins: no table of customers is ever sent to every executor.
    rows = reduce(DataFrame.unionByName, [
        marked(c.rental_current, rents=yes),
        marked(c.top_genres, second_genre=F.col("genre_rank") == 2,
               null_first=(F.col("genre_rank") == 1) & F.col("movie_genre").isNull()),
        marked(c.genre_recommendations, genre_offer=yes), marked(c.actor_recommendations, actor_offer=yes),
        marked(c.campaign_output, mailed=yes)])
    base = rows.groupBy("customer_id").agg(*[F.bool_or(m).alias(m) for m in marks]).where("rents")
    checks = [("single_genre", ~F.col("second_genre")), ("null_first_genre", F.col("null_first")),
              ("no_genre_suggestion", ~F.col("genre_offer")), ("no_actor_suggestion", ~F.col("actor_offer"))]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
                       lambda x: x.isNotNull())
    return base.select("customer_id", F.col("mailed").alias("in_campaign"),
                       reasons.alias("reasons"))


def campaign_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every customer: whether they reach the campaign table, and why not."""
    return eligibility(stored_campaign(spark, data_dir))
