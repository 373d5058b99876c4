"""Named jobs over a folder of raw source tables.

Each job takes a ``SparkSession`` and the folder holding the five raw tables
(``businesses``, ``checkins``, ``users``, ``reviews``, ``tips``, each stored as
``<name>.parquet``) and returns a DataFrame. Report jobs build the warehouse
tables they need lazily from the raw lines, so Spark prunes everything else.
Jobs that must write put their files under ``spark.checkpoint.dir``: a folder
named after the source folder for tables that a rerun replaces, a fresh folder
per run for anything else.
"""

from __future__ import annotations

import hashlib
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from reviewmart.plans import businesses as biz
from reviewmart.plans import (
    competitors, dashboard, enforced, levels, loads, locations, marts, quality, refresh, reviews, shown_ratings, sketches,
    social, word_of_mouth, words,
)
from reviewmart.plans.staging import read_staged
from reviewmart.plans.warehouse import WAREHOUSE_TABLES, Warehouse, counted_users, known_reviews
from reviewmart.session import checkpoint_root, new_work_dir
from reviewmart.sources.files import read_source, read_sources


def _wh(spark: SparkSession, source_dir: str) -> Warehouse:
    return Warehouse.from_dir(spark, source_dir)


def _located_reviews(wh: Warehouse) -> DataFrame:
    return locations.located_reviews(wh.fact_review, wh.businesses, wh.hot_review_businesses)


def _monthly_reviews(wh: Warehouse) -> DataFrame:
    return marts.monthly_reviews(wh.fact_review, wh.businesses)


def _stable_dir(spark: SparkSession, purpose: str, source_dir: str) -> str:
    """A folder under the checkpoint root that is the same for every run over the
    same source folder, so a rerun replaces what the previous run wrote."""
    digest = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/reviewmart/{purpose}/{digest}"


# Sources ---------------------------------------------------------------------------


def scan_tip_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tips written as headerless CSV and read back by position."""
    tips = read_source(spark, source_dir, "tips")
    return loads.tip_csv_round_trip(spark, tips, new_work_dir(spark, "tips-csv"))


# Staging ---------------------------------------------------------------------------


def stage_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).staged["staged_users"]


def stage_friends(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).staged["staged_friends"]


def stage_elite(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).staged["staged_elite"]


def stage_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).staged["staged_reviews"]


def stage_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the four staged tables (replacing a previous run's) and counts them."""
    src = read_sources(spark, source_dir)
    return loads.stage_sources(spark, src["users"], src["reviews"], _stable_dir(spark, "staged", source_dir))


# Warehouse tables ------------------------------------------------------------------


def dim_location(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).dim_location


def dim_business(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).dim_business


def business_key_map(spark: SparkSession, source_dir: str) -> DataFrame:
    from reviewmart.plans.warehouse import business_key_map as key_map

    return key_map(read_source(spark, source_dir, "businesses"))


def dense_business_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    from reviewmart.operators.keys import dense_keys

    return dense_keys(read_source(spark, source_dir, "businesses"), "business_id", "business_key")


def dim_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).dim_attributes


def dim_user(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).dim_user


def dim_elite_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).dim_elite_year


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).dim_date


def dim_date_all_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).dim_date_all_facts


def fact_checkin(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).fact_checkin


def fact_checkin_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).fact_checkin_events


def fact_review(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).fact_review


def fact_review_with_text(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).fact_review_with_text


def fact_tip(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).fact_tip


def _staged_warehouse(spark: SparkSession, source_dir: str, purpose: str) -> Warehouse:
    """The warehouse over users and reviews that are staged to Parquet first."""
    from reviewmart.plans.staging import write_staged

    src = read_sources(spark, source_dir)
    paths = write_staged(src["users"], src["reviews"], _stable_dir(spark, purpose, source_dir))
    return Warehouse(src, read_staged(spark, paths))


def build_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stages users and reviews to Parquet, builds the six warehouse tables from the
    raw businesses and check-ins and the staged tables, and counts their rows."""
    wh = _staged_warehouse(spark, source_dir, "build-staged")
    tables = wh.tables(WAREHOUSE_TABLES)
    with _facts_cached(wh):
        rows = loads.table_row_counts(tables).collect()
        loads.require_distinct_keys(tables)
    # Six counts, one per table.
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def load_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the six warehouse tables to Parquet folders, replacing earlier loads."""
    wh = _wh(spark, source_dir)
    with _facts_cached(wh):
        return loads.load_warehouse(spark, wh.tables(WAREHOUSE_TABLES), _stable_dir(spark, "warehouse", source_dir))


def load_enforced_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loads the rows of the six warehouse tables that keep the target schema's constraints,
    sets the others aside with their reason, and counts both."""
    wh = _staged_warehouse(spark, source_dir, "enforced-staged")
    with _facts_cached(wh):
        return enforced.load_enforced_warehouse(spark, wh.tables(WAREHOUSE_TABLES), _stable_dir(spark, "enforced", source_dir))


def refresh_stored_warehouse(spark: SparkSession, sources: dict[str, DataFrame], store_dir: str) -> DataFrame:
    """Brings the warehouse stored under ``store_dir`` up to date with a new delivery of the
    sources, and counts what was added, removed and changed. A new store takes all rows."""
    from reviewmart.plans.staging import write_staged

    paths = write_staged(sources["users"], sources["reviews"], new_work_dir(spark, "refresh-staged"))
    wh = Warehouse(sources, read_staged(spark, paths))
    with _facts_cached(wh):
        return refresh.refresh_warehouse(spark, wh.tables(WAREHOUSE_TABLES), store_dir)


@contextmanager
def _facts_cached(wh: Warehouse):
    """Keeps the check-in and review facts cached while an action uses each of them
    twice (for the calendar and for themselves), and releases them afterwards."""
    facts = [wh.fact_checkin.persist(StorageLevel.MEMORY_AND_DISK), wh.fact_review.persist(StorageLevel.MEMORY_AND_DISK)]
    try:
        yield
    finally:
        for fact in facts:
            fact.unpersist()


# Loads and validation ----------------------------------------------------------------


def incremental_review_load(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Adds the source folder's new reviews to the table at ``target_dir``, by default a
    fresh one. Loading the same folder again changes nothing."""
    src = read_sources(spark, source_dir)
    target = target_dir or new_work_dir(spark, "review-load")
    delivery = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return loads.incremental_review_load(spark, src["reviews"], src["businesses"], src["users"], target, delivery)


def quarantine_bad_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    src = read_sources(spark, source_dir)
    base = _stable_dir(spark, "validated", source_dir)
    return loads.quarantine_bad_reviews(
        spark, src["reviews"], src["businesses"], src["users"], f"{base}/valid_reviews", f"{base}/quarantine"
    )


def rating_shown_to_author(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each review, the rating that its business showed when it was written."""
    src = read_sources(spark, source_dir)
    known = known_reviews(src["reviews"], src["businesses"], src["users"], ["review_id", "business_id", "user_id", "stars", "date"])
    return shown_ratings.rating_shown_to_author(known, read_source(spark, source_dir, "review_feed"))


# Location questions --------------------------------------------------------------


def businesses_per_location(spark: SparkSession, source_dir: str) -> DataFrame:
    return locations.businesses_per_location(read_source(spark, source_dir, "businesses"))


def open_share_per_city(spark: SparkSession, source_dir: str) -> DataFrame:
    return locations.open_share_per_city(read_source(spark, source_dir, "businesses"))


def parking_per_location(spark: SparkSession, source_dir: str) -> DataFrame:
    return locations.parking_per_location(read_source(spark, source_dir, "businesses"))


def categories_per_location(spark: SparkSession, source_dir: str) -> DataFrame:
    return locations.categories_per_location(read_source(spark, source_dir, "businesses"))


def top_businesses_per_location(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return locations.top_businesses_per_location(wh.fact_review, wh.businesses)


def visitors_per_location(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return locations.visitors_per_location(wh.fact_checkin, wh.fact_review, wh.businesses)


def top_reviewers_per_city(spark: SparkSession, source_dir: str) -> DataFrame:
    return locations.top_reviewers_per_city(_located_reviews(_wh(spark, source_dir)))


def monthly_reviews_per_city(spark: SparkSession, source_dir: str) -> DataFrame:
    return locations.monthly_reviews_per_city(_monthly_reviews(_wh(spark, source_dir)))


def approx_distinct_reviewers_per_city(spark: SparkSession, source_dir: str) -> DataFrame:
    return locations.approx_distinct_reviewers_per_city(_located_reviews(_wh(spark, source_dir)))


def approx_median_stars_per_city(spark: SparkSession, source_dir: str) -> DataFrame:
    return locations.approx_median_stars_per_city(_located_reviews(_wh(spark, source_dir)))


# Datamarts and cubes -------------------------------------------------------------


def review_datamart(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return marts.review_datamart(wh.fact_review, wh.businesses, wh.user_names, marts.REVIEW_MART_VIEW,
                                 wh.hot_review_businesses, wh.hot_review_users)


def checkin_datamart(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return marts.checkin_datamart(wh.fact_checkin, wh.businesses)


def review_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.review_cube(_monthly_reviews(_wh(spark, source_dir)))


def review_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.review_rollup(_monthly_reviews(_wh(spark, source_dir)))


def checkin_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return marts.checkin_cube(marts.checkin_datamart(wh.fact_checkin, wh.businesses, view=None))


# Reviews, tips and check-ins -------------------------------------------------------


def review_length_by_stars(spark: SparkSession, source_dir: str) -> DataFrame:
    return reviews.review_length_by_stars(read_source(spark, source_dir, "reviews"))


def approx_review_length_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return reviews.approx_review_length_quantiles(read_source(spark, source_dir, "reviews"))


def reactions_per_business(spark: SparkSession, source_dir: str) -> DataFrame:
    return reviews.reactions_per_business(_wh(spark, source_dir).fact_review)


def star_histogram_per_business(spark: SparkSession, source_dir: str) -> DataFrame:
    return reviews.star_histogram_per_business(_wh(spark, source_dir).fact_review)


def user_review_span(spark: SparkSession, source_dir: str) -> DataFrame:
    return reviews.user_review_span(_wh(spark, source_dir).fact_review)


def review_gaps_per_user(spark: SparkSession, source_dir: str) -> DataFrame:
    return reviews.review_gaps_per_user(_wh(spark, source_dir).fact_review)


def business_rating_rolling(spark: SparkSession, source_dir: str) -> DataFrame:
    return reviews.business_rating_rolling(_wh(spark, source_dir).fact_review)


def elite_vs_regular_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return reviews.elite_vs_regular_ratings(wh.fact_review, wh.staged["staged_elite"], wh.hot_review_users)


def tips_per_business_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return reviews.tips_per_business_month(_wh(spark, source_dir).fact_tip)


def checkins_by_weekday_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    return reviews.checkins_by_weekday_hour(_wh(spark, source_dir).fact_checkin_events)


def busiest_checkin_day_per_business(spark: SparkSession, source_dir: str) -> DataFrame:
    return reviews.busiest_checkin_day_per_business(_wh(spark, source_dir).fact_checkin)


# Businesses --------------------------------------------------------------------------


def businesses_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return biz.businesses_per_category(read_source(spark, source_dir, "businesses"))


def top_categories_per_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return biz.top_categories_per_state(read_source(spark, source_dir, "businesses"))


def business_weekly_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    return biz.business_weekly_hours(read_source(spark, source_dir, "businesses"))


def attribute_value_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    return biz.attribute_value_domains(read_source(spark, source_dir, "businesses"))


# Friend graph and elite years ----------------------------------------------------------


def friend_degree_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return social.degree_distribution_from_counts(counted_users(read_source(spark, source_dir, "users"), ["user_id"]))


def reciprocal_friend_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return social.reciprocal_friend_pairs(_wh(spark, source_dir).staged["staged_friends"])


def audit_friend_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return social.audit_friend_edges(wh.staged["staged_friends"], wh.users)


def friend_components(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return social.friend_components(wh.users, wh.staged["staged_friends"])


def elite_users_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return social.elite_users_per_year(_wh(spark, source_dir).staged["staged_elite"])


# Quality ---------------------------------------------------------------------------


def check_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_primary_keys(read_sources(spark, source_dir))


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return quality.check_foreign_keys(wh.sources, wh.staged["staged_friends"])


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_not_null_report(_wh(spark, source_dir).tables(WAREHOUSE_TABLES))


def check_column_limits(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_column_limits_report(_wh(spark, source_dir).tables(WAREHOUSE_TABLES))


def profile_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.profile_sources(read_sources(spark, source_dir))


def source_duplicate_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.source_duplicate_lines(read_sources(spark, source_dir))


def warehouse_control_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return quality.warehouse_control_totals(wh.sources, wh.fact_checkin, wh.fact_review)


def preview_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.preview_reviews(read_source(spark, source_dir, "reviews"))


# Streams ---------------------------------------------------------------------------
# Each run consumes the source lines that have landed and stops. With a ``work_dir``,
# a run goes on from where the last one with that folder stopped; without, it starts
# afresh and covers the whole source.


def _stream_source(source_dir: str, name: str) -> str:
    """A glob naming ``<name>.parquet`` in the source folder, whether it is one file or
    a folder of files; a file stream source takes folders and globs, not single files."""
    return f"{source_dir.rstrip('/')}/{{{name}.parquet}}"


def _stream_dirs(spark: SparkSession, purpose: str, work_dir: str | None) -> tuple[str, str]:
    base = work_dir.rstrip("/") if work_dir else new_work_dir(spark, purpose)
    return f"{base}/output", f"{base}/checkpoint"


def stream_review_ingest(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    from reviewmart.streaming import review_ingest

    target, checkpoint = _stream_dirs(spark, "review-ingest", work_dir)
    return review_ingest(spark, _stream_source(source_dir, "reviews"), target, checkpoint)


def stream_daily_review_counts(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    from reviewmart.streaming import daily_review_counts

    target, checkpoint = _stream_dirs(spark, "daily-review-counts", work_dir)
    return daily_review_counts(spark, _stream_source(source_dir, "reviews"), target, checkpoint)


def stream_checkin_daily_counts(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    from reviewmart.streaming import checkin_daily_counts

    target, checkpoint = _stream_dirs(spark, "checkin-daily-counts", work_dir)
    businesses = read_source(spark, source_dir, "businesses")
    return checkin_daily_counts(spark, _stream_source(source_dir, "checkins"), businesses, target, checkpoint)


def stream_business_running_rating(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    from reviewmart.streaming import business_running_rating

    target, checkpoint = _stream_dirs(spark, "business-running-rating", work_dir)
    src = read_sources(spark, source_dir)
    return business_running_rating(
        spark, _stream_source(source_dir, "reviews"), src["businesses"], src["users"], target, checkpoint
    )


def stream_late_review_report(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    from reviewmart.streaming import late_review_report

    target, checkpoint = _stream_dirs(spark, "late-review-report", work_dir)
    return late_review_report(spark, _stream_source(source_dir, "reviews"), target, checkpoint)


# Learned models ----------------------------------------------------------------------


def review_star_predictor(spark: SparkSession, source_dir: str) -> DataFrame:
    from reviewmart.plans.learning import review_star_predictor as predict

    return predict(_wh(spark, source_dir).fact_review_with_text)


def business_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    from reviewmart.plans.learning import business_recommendations as recommend

    return recommend(_wh(spark, source_dir).fact_review)


# Further reports ---------------------------------------------------------------------


def category_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return biz.category_ratings(wh.businesses, wh.fact_review)


def user_signup_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    users = counted_users(read_source(spark, source_dir, "users"), ["user_id", "member_since", "review_count"])
    return social.user_signup_cohorts(users.withColumnRenamed("member_since", "created_date"))


# Generic operators on the source tables ----------------------------------------------
# Each job applies one operator of reviewmart.operators or reviewmart.functions to the
# raw tables the way the warehouse builders use it, so the operator can be run and
# inspected on its own.


def project_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Business address fields selected under the warehouse's location names."""
    from reviewmart.operators import project_columns as project

    mapping = {"business_id": "business_id", "address": "street_address", "postal_code": "postal_code",
               "city": "city", "state": "state"}
    return project(read_source(spark, source_dir, "businesses"), mapping)


def rename_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users with the warehouse's names for the member fields."""
    from reviewmart.operators import rename_columns as rename

    return rename(read_source(spark, source_dir, "users"),
                  {"name": "first_name", "fans": "follower_count", "member_since": "created"})


def drop_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews without their text, as the review fact carries them."""
    from reviewmart.operators import drop_columns as drop

    return drop(read_source(spark, source_dir, "reviews"), ["text", "no_such_column"])


def derive_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review keys with their day and integer useful count computed from the text fields."""
    from reviewmart.functions import parse_day, parse_int
    from reviewmart.operators import derive_columns as derive

    reviews = read_source(spark, source_dir, "reviews").select("review_id", "date", "useful")
    return derive(reviews, {"review_day": parse_day("date"), "useful_count": parse_int("useful")})


def filter_sentinel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Friend-list tokens without the sentinels ``None`` and ``""``."""
    from reviewmart.operators import explode_delimited, filter_sentinel as keep_real

    users = read_source(spark, source_dir, "users").select("user_id", "friends")
    return keep_real(explode_delimited(users, "friends", "friend_id"), "friend_id", ["None", ""])


def fill_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users' compliment counters with NULL read as 0."""
    from reviewmart.operators import fill_nulls as fill
    from reviewmart.schemas import COMPLIMENT_COLUMNS

    users = read_source(spark, source_dir, "users").select("user_id", *COMPLIMENT_COLUMNS)
    return fill(users, COMPLIMENT_COLUMNS, 0)


def explode_delimited(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per visit token of each check-in line (a NULL list gives none)."""
    from reviewmart.operators import explode_delimited as explode

    return explode(read_source(spark, source_dir, "checkins"), "date", "visit")


def flatten_struct(spark: SparkSession, source_dir: str) -> DataFrame:
    """Businesses with their 39 raw attributes as top-level columns."""
    from reviewmart.operators import flatten_struct as flatten

    return flatten(read_source(spark, source_dir, "businesses"), "attributes", ["business_id"])


def surrogate_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct user ids with their hashed surrogate key."""
    from reviewmart.operators import surrogate_key as with_key

    return with_key(read_source(spark, source_dir, "users").select("user_id").distinct(), ["user_id"], "user_key")


def key_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """The user natural-key to surrogate-key map of the user dimension."""
    from reviewmart.operators import key_map as keys

    return keys(surrogate_key(spark, source_dir), "user_id", "user_key")


def attach_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct user with the number of review lines naming them, 0 when none."""
    from reviewmart.operators import attach_counts as attach

    users = read_source(spark, source_dir, "users").select("user_id").distinct()
    return attach(users, read_source(spark, source_dir, "reviews"), "user_id", "review_lines")


def lookup_key_left(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check-in lines with their business key, NULL for unknown businesses."""
    from reviewmart.operators import lookup_key_left as lookup
    from reviewmart.plans.warehouse import business_key_map as key_table

    businesses = read_source(spark, source_dir, "businesses")
    return lookup(read_source(spark, source_dir, "checkins"), key_table(businesses), "business_id")


def lookup_key_inner(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review ids with their user key; reviews of unknown users are dropped."""
    from reviewmart.operators import lookup_key_inner as lookup

    reviews = read_source(spark, source_dir, "reviews").select("review_id", "user_id")
    return lookup(reviews, key_map(spark, source_dir), "user_id")


def count_by(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review lines per business id, repeated lines included."""
    from reviewmart.operators import count_by as counts

    return counts(read_source(spark, source_dir, "reviews"), ["business_id"], "review_lines")


def daily_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review lines per business and review day (NULL day its own group)."""
    from reviewmart.functions import parse_day
    from reviewmart.operators import daily_counts as per_day

    return per_day(read_source(spark, source_dir, "reviews"), "business_id", parse_day("date"), "review_lines")


def distinct_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The distinct (state, city) pairs of the business lines."""
    from reviewmart.operators import distinct_rows as distinct

    return distinct(read_source(spark, source_dir, "businesses"), ["state", "city"])


def value_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct opening-hours value of each weekday, NULL included, with its lines."""
    from reviewmart.operators import flatten_struct as flatten, value_domains as domains

    hours = flatten(read_source(spark, source_dir, "businesses"), "hours", ["business_id"])
    return domains(hours, exclude=["business_id"])


def profile_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every column of the review lines with its type, the line count and its NULLs."""
    from reviewmart.operators import profile_table as profile

    return profile(read_source(spark, source_dir, "reviews"), "reviews")


def preview_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 business lines with the smallest ids (then the other columns)."""
    from reviewmart.operators import preview_rows as preview

    businesses = read_source(spark, source_dir, "businesses").drop("attributes", "hours")
    return preview(businesses, 20, order_by=businesses.columns)


def union_distinct(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct business id that reviews, check-ins or tips refer to."""
    from reviewmart.operators import union_distinct as union

    frames = [read_source(spark, source_dir, t).select("business_id") for t in ("reviews", "checkins", "tips")]
    return union(frames)


def union_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review and tip lines as one typed list of dated events, repeats kept."""
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    from reviewmart.functions import parse_day
    from reviewmart.operators import union_all as union

    schema = T.StructType([T.StructField("source", T.StringType()), T.StructField("business_id", T.StringType()),
                           T.StructField("user_id", T.StringType()), T.StructField("day", T.DateType())])
    frames = [
        read_source(spark, source_dir, t).select(F.lit(t).alias("source"), "business_id", "user_id",
                                                 parse_day("date").alias("day"))
        for t in ("reviews", "tips")
    ]
    return union(frames, schema)


def parse_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each review line's date text and the day read from it."""
    from reviewmart.functions import parse_day as day

    return read_source(spark, source_dir, "reviews").select("review_id", "date", day("date").alias("day"))


def lenient_cast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each tip's compliment count text cast to an integer, NULL where it is not one."""
    from reviewmart.functions import lenient_cast as cast

    tips = read_source(spark, source_dir, "tips")
    return tips.select("business_id", "user_id", "compliment_count",
                       cast("compliment_count", "bigint").alias("compliment_number"))


def date_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct review day with its calendar parts and ISO week."""
    from reviewmart.functions import parse_day as day
    from reviewmart.plans.warehouse import calendar

    days = read_source(spark, source_dir, "reviews").select(day("date").alias("date"))
    return calendar(days)


def row_sum(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each user line's reactions, cool + funny + useful (NULL if any is NULL)."""
    from reviewmart.functions import row_sum as total

    users = read_source(spark, source_dir, "users")
    return users.select("user_id", total(["cool", "funny", "useful"]).alias("reactions"))


def clean_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each business's raw and cleaned credit-card flag."""
    from pyspark.sql import functions as F

    from reviewmart.functions import clean_flag as flag

    raw = F.col("attributes.BusinessAcceptsCreditCards")
    return read_source(spark, source_dir, "businesses").select(
        "business_id", raw.alias("raw"), flag(raw).alias("accepts_credit_cards"))


def clean_enum(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each business's raw and cleaned WiFi value (``no`` reads as NULL)."""
    from pyspark.sql import functions as F

    from reviewmart.functions import clean_enum as enum
    from reviewmart.schemas import ENUM_NULL_TOKENS

    raw = F.col("attributes.WiFi")
    return read_source(spark, source_dir, "businesses").select(
        "business_id", raw.alias("raw"), enum(raw, ENUM_NULL_TOKENS["WiFi"]).alias("wifi"))


def clean_flag_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each business's raw parking literal and the parking kinds it marks true."""
    from pyspark.sql import functions as F

    from reviewmart.functions import clean_flag_map as flag_map

    raw = F.col("attributes.BusinessParking")
    parking = flag_map(raw)
    kinds = F.array_sort(F.map_keys(F.map_filter(parking, lambda k, v: F.coalesce(v, F.lit(False)))))
    return read_source(spark, source_dir, "businesses").select(
        "business_id", raw.alias("raw"), F.array_join(kinds, ",").alias("true_kinds"))


def tip_datamart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tips joined to their business, author and calendar, registered as ``tip_mart``."""
    wh = _wh(spark, source_dir)
    return marts.tip_datamart(wh.fact_tip, wh.businesses, wh.user_names, marts.TIP_MART_VIEW,
                              wh.hot_tip_keys["business_id"], wh.hot_tip_keys["user_id"])


def flag_share_per_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """True, false and unknown counts of every flag attribute per location."""
    return locations.flag_share_per_location(read_source(spark, source_dir, "businesses"))


def checkin_heatmap_per_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check-in visits per location, ISO weekday and hour."""
    wh = _wh(spark, source_dir)
    return reviews.checkin_heatmap_per_location(wh.fact_checkin_events, wh.businesses)


def reviewer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many of the reviewers who started in a year still write in each later year."""
    return reviews.reviewer_retention(_wh(spark, source_dir).fact_review)


def audit_declared_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declared review counts and mean stars against those of the delivered reviews."""
    src = read_sources(spark, source_dir)
    return quality.audit_declared_ratings(src["businesses"], src["users"], src["reviews"])


# The friend graph, places and words ----------------------------------------------------


def member_influence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members by their influence in the friend graph: being listed by influential ones counts more."""
    wh = _wh(spark, source_dir)
    return social.member_influence(wh.users, wh.staged["staged_friends"])


def word_of_mouth_per_business(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews of each business, and those written after a friend of the author had reviewed it."""
    wh = _wh(spark, source_dir)
    return word_of_mouth.word_of_mouth_per_business(wh.fact_review, wh.staged["staged_friends"], wh.hot_review_users)


def nearest_competitor(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each open business the nearest other one that shares a category."""
    return competitors.nearest_competitor(read_source(spark, source_dir, "businesses"))


def location_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """The dashboards' table of all location measures, written anew on each run."""
    wh = _wh(spark, source_dir)
    table = dashboard.location_dashboard(wh.fact_checkin, wh.fact_review, wh.businesses)
    return dashboard.write_location_dashboard(spark, table, _stable_dir(spark, "dashboard", source_dir))


def category_word_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the reviews that use a word rate the businesses of each category."""
    wh = _wh(spark, source_dir)
    return words.category_word_ratings(wh.sources["reviews"], wh.fact_review, wh.businesses, wh.hot_review_businesses)


def review_search(spark: SparkSession, source_dir: str, searches=words.SEARCHES) -> DataFrame:
    """Indexes all review texts by word and answers ``searches`` with ten reviews each."""
    wh = _wh(spark, source_dir)
    index_dir = _stable_dir(spark, "word-index", source_dir)
    words.write_word_index(wh.sources["reviews"], wh.fact_review, index_dir)
    return words.search_index(spark, index_dir, searches)


def friend_triangles(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many of each member's friends are friends with each other."""
    wh = _wh(spark, source_dir)
    return social.friend_triangles(wh.users, wh.staged["staged_friends"])


def category_associations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which categories businesses list together."""
    return biz.category_associations(read_source(spark, source_dir, "businesses"))


def checkin_level_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months in which a business's visits moved to a lastingly higher or lower level."""
    return levels.checkin_level_shifts(_wh(spark, source_dir).fact_checkin)


def reviewer_sketches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores a summary of each location's reviewers per month and estimates from them the
    distinct reviewers of every trailing twelve months."""
    wh = _wh(spark, source_dir)
    stored = sketches.write_reviewer_sketches(
        spark, sketches.reviewer_sketches(wh.fact_review, wh.businesses), _stable_dir(spark, "reviewer-sketches", source_dir))
    return sketches.trailing_reviewers(stored)
