"""Questions asked per location, a location being the pair (state, city) exactly as
given: case, blanks and accents matter and NULL forms its own group.

Every query aggregates its facts down to one row per business (or per business
and user) before it meets the business table, so the joins carry aggregates,
never raw fact rows, and a hot business or city costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reviewmart.functions import clean_flag_map, clean_tokens, has_true_entry
from reviewmart.operators.joins import skew_safe_join
from reviewmart.plans.marts import review_measures
from reviewmart.plans.warehouse import distinct_businesses

LOCATION = ("state", "city")


def business_locations(businesses: DataFrame) -> DataFrame:
    """``business_id, state, city`` of every distinct business."""
    return distinct_businesses(businesses, ["business_id", *LOCATION])


def businesses_per_location(businesses: DataFrame, by=LOCATION) -> DataFrame:
    """Distinct businesses per location."""
    lines = distinct_businesses(businesses, ["business_id", *by])
    return lines.groupBy(*by).agg(F.count(F.lit(1)).alias("business_count"))


def open_share_per_city(businesses: DataFrame, by=LOCATION) -> DataFrame:
    """Businesses, open businesses (``is_open = 1``) and their share per location."""
    b = distinct_businesses(businesses, ["business_id", *by, "is_open"])
    agg = b.groupBy(*by).agg(
        F.count(F.lit(1)).alias("business_count"),
        F.count_if(F.col("is_open") == 1).alias("open_count"),
    )
    return agg.withColumn("open_share", (F.col("open_count") / F.col("business_count")).cast("double"))


def parking_per_location(businesses: DataFrame, by=LOCATION) -> DataFrame:
    """Businesses per location whose cleaned ``BusinessParking`` map holds a true entry."""
    lines = distinct_businesses(businesses, ["business_id", *by, F.col("attributes.BusinessParking").alias("parking")])
    parking = has_true_entry(clean_flag_map("parking"))
    return lines.groupBy(*by).agg(F.count_if(parking).alias("parking_count"))


def business_categories(businesses: DataFrame) -> DataFrame:
    """``business_id, state, city, category``: one row per distinct category a business
    lists (split at commas, trimmed, empty tokens dropped)."""
    b = distinct_businesses(businesses, ["business_id", *LOCATION, "categories"])
    return b.select(
        "business_id", *LOCATION, F.explode(F.array_distinct(clean_tokens("categories"))).alias("category")
    )


def categories_per_location(businesses: DataFrame, by=LOCATION) -> DataFrame:
    """Distinct categories per location, 0 for a location whose businesses list none."""
    cats = business_categories(businesses).select(*by, "category").distinct()
    counts = cats.groupBy(*by).agg(F.count(F.lit(1)).alias("category_count"))
    locations = businesses.select(*by).distinct()
    return _null_safe_left(locations, counts, by, "category_count")


def _null_safe_left(left: DataFrame, right: DataFrame, keys, value: str, default=0) -> DataFrame:
    """Left join on keys that may be NULL, matching NULL to NULL: every column of
    ``left`` plus ``value`` from ``right``, ``default`` where nothing matched."""
    cond = [left[k].eqNullSafe(right[k]) for k in keys]
    joined = left.join(right, cond, "left")
    rest = [left[c] for c in left.columns]
    return joined.select(*rest, F.coalesce(right[value], F.lit(default)).alias(value))


def top_businesses_per_location(
    fact_review: DataFrame, businesses: DataFrame, k: int = 3, by=LOCATION
) -> DataFrame:
    """The ``k`` best businesses of each location by mean review stars, then review
    count, then business id. Reviews are reduced to one row per business first; the
    ranking window keeps only ``k`` rows per location inside each task before its
    shuffle, so a city with a huge number of businesses never lands whole in one task."""
    per_business = (
        fact_review.where(F.col("stars").isNotNull())
        .groupBy("business_id")
        .agg(F.avg("stars").alias("avg_stars"), F.count(F.lit(1)).alias("review_count"))
    )
    located = per_business.join(business_locations(businesses), "business_id", "inner")
    order = Window.partitionBy(*by).orderBy(F.desc("avg_stars"), F.desc("review_count"), F.asc("business_id"))
    ranked = located.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select(*by, "business_id", "avg_stars", "review_count", "rank")


def visitors_per_location(
    fact_checkin: DataFrame, fact_review: DataFrame, businesses: DataFrame, by=LOCATION
) -> DataFrame:
    """Check-in visits and distinct reviewers per location. Check-ins name no user, so
    visits stand for visitors. Each fact is aggregated on its own first: visits per
    business, and distinct (business, user) pairs, which keep a hot business spread
    over its many users."""
    locations = business_locations(businesses)
    visits = (
        fact_checkin.where(F.col("business_id").isNotNull())
        .groupBy("business_id")
        .agg(F.sum("visit_count").alias("visit_count"))
        .join(locations, "business_id")
        .groupBy(*by)
        .agg(F.sum("visit_count").alias("visit_count"))
    )
    reviewers = (
        fact_review.select("business_id", "user_id")
        .distinct()
        .join(locations, "business_id")
        .select(*by, "user_id")
        .distinct()
        .groupBy(*by)
        .agg(F.count(F.lit(1)).alias("reviewer_count"))
    )
    all_locations = locations.select(*by).distinct()
    out = _null_safe_left(all_locations, visits, by, "visit_count")
    return _null_safe_left(out, reviewers, by, "reviewer_count").select(*by, "visit_count", "reviewer_count")


def located_reviews(fact_review: DataFrame, businesses: DataFrame, hot_businesses=None) -> DataFrame:
    """Author, stars and location of every review."""
    reviews = fact_review.select("business_id", "user_id", "stars")
    return skew_safe_join(reviews, business_locations(businesses), "business_id", "inner", hot_businesses)


def top_reviewers_per_city(reviews: DataFrame, k: int = 3, by=LOCATION) -> DataFrame:
    """The ``k`` users with the most reviews of each location's businesses, ties broken
    by user id. Counts are aggregated per (location, user) before ranking."""
    per_user = reviews.groupBy(*by, "user_id").agg(F.count(F.lit(1)).alias("review_count"))
    order = Window.partitionBy(*by).orderBy(F.desc("review_count"), F.asc("user_id"))
    ranked = per_user.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select(*by, "rank", "user_id", "review_count")


def monthly_reviews_per_city(months: DataFrame, by=LOCATION) -> DataFrame:
    """Reviews and mean stars per location and calendar month with reviews, from
    :func:`reviewmart.plans.marts.monthly_reviews`."""
    measures = [measure.alias(name) for name, measure in review_measures().items()]
    return months.where(F.col("month_start").isNotNull()).groupBy(*by, "month_start").agg(*measures)


def approx_distinct_reviewers_per_city(reviews: DataFrame, rsd: float = 0.01, by=LOCATION) -> DataFrame:
    """HyperLogLog++ estimate of distinct reviewers per location. Each task keeps a
    fixed-size sketch per location, so a hot location costs no more than a cold one."""
    return reviews.groupBy(*by).agg(F.approx_count_distinct("user_id", rsd).alias("approx_reviewers"))


def approx_median_stars_per_city(reviews: DataFrame, accuracy: int = 10000, by=LOCATION) -> DataFrame:
    """Exact count and approximate median stars per location; the quantile sketch's
    rank error is at most ``1/accuracy`` of the group size."""
    rated = reviews.where(F.col("stars").isNotNull())
    return rated.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("stars", 0.5, accuracy).alias("median_stars"),
    )


def flag_share_per_location(businesses: DataFrame, by=LOCATION) -> DataFrame:
    """For each location and flag attribute (cleaned to true, false or unknown): the
    distinct businesses and how many say true, false or nothing. The 24 flags are
    unpivoted into rows and counted in one aggregation."""
    from reviewmart.functions import clean_flag
    from reviewmart.schemas import FLAG_ATTRIBUTES

    lines = distinct_businesses(businesses, ["business_id", *by, "attributes"])
    flags = lines.select(*by, *[clean_flag(F.col(f"attributes.{a}")).alias(a) for a in FLAG_ATTRIBUTES])
    long = flags.unpivot(list(by), list(FLAG_ATTRIBUTES), "attribute", "flag")
    return long.groupBy(*by, "attribute").agg(
        F.count(F.lit(1)).alias("business_count"),
        F.count_if(F.col("flag")).alias("true_count"),
        F.count_if(~F.col("flag")).alias("false_count"),
        F.count_if(F.col("flag").isNull()).alias("unknown_count"),
    )
