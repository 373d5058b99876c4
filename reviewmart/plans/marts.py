"""Datamarts (facts joined to their dimensions as flat tables for SQL users) and
cubes (aggregates with every subtotal, labelled by a grouping bitmask)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewmart.functions import date_key_to_date, date_parts
from reviewmart.operators.joins import skew_safe_join
from reviewmart.plans.warehouse import distinct_businesses

REVIEW_MART_VIEW = "review_mart"
CHECKIN_MART_VIEW = "checkin_mart"


def _calendar_columns(date_key_col: str = "date_key") -> list:
    """Date, year, month and week of a ``yyyymmdd`` key, NULL for a NULL key. These are
    exactly the calendar dimension's values for that key, computed in place instead
    of joined."""
    d = date_key_to_date(date_key_col)
    parts = date_parts(d)
    return [d.alias("date"), parts["year"].alias("year"), parts["month"].alias("month"), parts["week"].alias("week")]


def review_datamart(
    fact_review: DataFrame, businesses: DataFrame, user_names: DataFrame, view: str | None = REVIEW_MART_VIEW,
    hot_businesses=None, hot_users=None,
) -> DataFrame:
    """One row per review fact with its business (name, categories, location), author
    first name (``user_names`` holds ``user_id, first_name``, for example the user
    dimension) and calendar parts, registered as a temporary view for SQL. Hot business
    and user ids (found in ``fact_review`` unless given) are split off the joins."""
    business = distinct_businesses(
        businesses, ["business_id", "name", "categories", "city", "state", "postal_code"]
    ).select(
        "business_id",
        F.col("name").alias("business_name"),
        "categories",
        "city",
        "state",
        "postal_code",
    )
    users = user_names.select("user_id", "first_name")
    mart = (
        skew_safe_join(
            skew_safe_join(fact_review, business, "business_id", "left", hot_businesses),
            users, "user_id", "left", hot_users,
        )
        .select(
            "review_id",
            "stars",
            "cool",
            "funny",
            "useful",
            "business_id",
            "business_name",
            "categories",
            "city",
            "state",
            "postal_code",
            "user_id",
            "first_name",
            *_calendar_columns(),
        )
    )
    if view:
        mart.createOrReplaceTempView(view)
    return mart


def checkin_datamart(fact_checkin: DataFrame, businesses: DataFrame, view: str | None = CHECKIN_MART_VIEW) -> DataFrame:
    """One row per check-in fact row with its business name and location (NULL for
    unknown businesses) and calendar parts, registered as a temporary view."""
    business = distinct_businesses(businesses, ["business_id", "name", "city", "state"]).select(
        "business_id", F.col("name").alias("business_name"), "city", "state"
    )
    # A business has at most one check-in fact row per day, so no key is hot here.
    mart = fact_checkin.join(business, "business_id", "left").select(
        "business_id", "visit_count", "business_name", "city", "state", *_calendar_columns()
    )
    if view:
        mart.createOrReplaceTempView(view)
    return mart


TIP_MART_VIEW = "tip_mart"


def tip_datamart(fact_tip: DataFrame, businesses: DataFrame, user_names: DataFrame, view: str | None = TIP_MART_VIEW,
                 hot_businesses=None, hot_users=None) -> DataFrame:
    """One row per tip fact with its business name and location, author first name
    and calendar parts, registered as a temporary view for SQL."""
    business = distinct_businesses(businesses, ["business_id", "name", "city", "state"]).select(
        "business_id", F.col("name").alias("business_name"), "city", "state"
    )
    users = user_names.select("user_id", "first_name")
    mart = skew_safe_join(
        skew_safe_join(fact_tip, business, "business_id", "left", hot_businesses),
        users, "user_id", "left", hot_users,
    ).select(
        "business_id", "user_id", "compliment_count", "text", "business_name", "city", "state", "first_name",
        *_calendar_columns(),
    )
    if view:
        mart.createOrReplaceTempView(view)
    return mart


def olap_cube(mart: DataFrame, dims, measures: dict, mode: str = "cube") -> DataFrame:
    """Aggregates ``measures`` (name -> aggregate column) over every subset of ``dims``
    (``cube``) or every prefix of them (``rollup``). ``grouping_level`` is a bitmask
    with one bit per dimension, the first dimension highest, set when that
    dimension is rolled up; it tells a subtotal's NULL from a NULL value."""
    dims = list(dims)
    grouped = mart.cube(*dims) if mode == "cube" else mart.rollup(*dims)
    aggs = [F.grouping_id().cast("int").alias("grouping_level")] + [agg.alias(name) for name, agg in measures.items()]
    return grouped.agg(*aggs).select(*dims, "grouping_level", *measures.keys())


def monthly_reviews(fact_review: DataFrame, businesses: DataFrame) -> DataFrame:
    """Reviews, rated reviews and summed stars per business and month (NULL for undated
    reviews), with the business's location. Reviews are summed before they meet the
    business table, so a business adds at most one row per month to the join."""
    month = F.trunc(date_key_to_date("date_key"), "month")
    months = fact_review.groupBy("business_id", month.alias("month_start")).agg(
        F.count(F.lit(1)).alias("reviews"), F.count("stars").alias("rated"), F.sum("stars").alias("stars_sum")
    )
    parts = date_parts(F.col("month_start"))
    return months.join(distinct_businesses(businesses, ["business_id", "city", "state"]), "business_id").select(
        "state", "city", "month_start", parts["year"].alias("year"), parts["month"].alias("month"),
        "reviews", "rated", "stars_sum",
    )


def review_measures() -> dict:
    """Review count and mean stars over rows of :func:`monthly_reviews`."""
    return {
        "review_count": F.sum("reviews").cast("bigint"),
        "avg_stars": F.try_divide(F.sum("stars_sum"), F.sum("rated")),
    }


def review_cube(months: DataFrame) -> DataFrame:
    """Review counts and mean stars over every subset of (state, city, year), from
    :func:`monthly_reviews`."""
    return olap_cube(months, ["state", "city", "year"], review_measures(), "cube")


def review_rollup(months: DataFrame) -> DataFrame:
    """Review counts and mean stars along state > city > year > month, from
    :func:`monthly_reviews`."""
    return olap_cube(months, ["state", "city", "year", "month"], review_measures(), "rollup")


def checkin_cube(checkin_mart: DataFrame) -> DataFrame:
    """Visit totals and distinct known businesses over every subset of (state, year)."""
    return olap_cube(
        checkin_mart,
        ["state", "year"],
        {
            "visit_count": F.sum("visit_count").cast("bigint"),
            "business_count": F.count_distinct("business_id"),
        },
        "cube",
    )
