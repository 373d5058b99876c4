"""Review, tip and check-in reports over the warehouse facts.

Per-entity time series (gaps between a user's reviews, a business's trailing
90-day rating) are computed on daily aggregates: an entity has at most one row
per calendar day there, so a hot business or member cannot make a window
partition larger than the number of days in the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reviewmart.functions import date_key_to_date
from reviewmart.operators.joins import skew_safe_join
from reviewmart.plans.staging import distinct_reviews


def review_length_by_stars(reviews: DataFrame) -> DataFrame:
    """Per stars value (NULL included): distinct reviews, reviews with text, and the
    mean and maximum text length in code points."""
    r = distinct_reviews(reviews, ["review_id", "stars", F.length("text").alias("length")])
    return r.groupBy("stars").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.count("length").alias("text_count"),
        F.avg("length").alias("avg_length"),
        F.max("length").cast("bigint").alias("max_length"),
    )


def approx_review_length_quantiles(reviews: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate 50th, 90th and 99th percentiles of text length per
    stars value, from one mergeable quantile sketch per group and task."""
    r = distinct_reviews(reviews, ["review_id", "stars", F.length("text").alias("length")]).where(F.col("length").isNotNull())
    agg = r.groupBy("stars").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("length", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return agg.select("stars", "n", *[F.col("q")[i].cast("bigint").alias(name) for i, name in
                                       enumerate(["p50", "p90", "p99"])])


def reactions_per_business(fact_review: DataFrame) -> DataFrame:
    """Reviews and cool, funny and useful totals per business (NULLs ignored)."""
    return fact_review.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.coalesce(F.sum("cool"), F.lit(0)).cast("bigint").alias("cool_total"),
        F.coalesce(F.sum("funny"), F.lit(0)).cast("bigint").alias("funny_total"),
        F.coalesce(F.sum("useful"), F.lit(0)).cast("bigint").alias("useful_total"),
    )


def star_histogram_per_business(fact_review: DataFrame) -> DataFrame:
    """Reviews per business and stars value that occurs (NULL stars its own value)."""
    return fact_review.groupBy("business_id", "stars").agg(F.count(F.lit(1)).alias("review_count"))


def user_review_span(fact_review: DataFrame) -> DataFrame:
    """Per reviewer: first and last review day, reviews and distinct businesses."""
    day = date_key_to_date("date_key")
    return fact_review.groupBy("user_id").agg(
        F.min(day).alias("first_date"),
        F.max(day).alias("last_date"),
        F.count(F.lit(1)).alias("review_count"),
        F.count_distinct("business_id").alias("business_count"),
    )


def review_gaps_per_user(fact_review: DataFrame) -> DataFrame:
    """For every dated review: its position in the user's order (day, then review id)
    and the days since the user's previous review.

    Two levels keep windows small: a per-user window runs over daily counts
    (reviews before each day, previous review day), and a per-(user, day) window
    ranks the reviews of one day. The two meet in a join on (user, day).
    """
    r = fact_review.where(F.col("date_key").isNotNull()).select(
        "review_id", "user_id", date_key_to_date("date_key").alias("review_date")
    )
    daily = r.groupBy("user_id", "review_date").agg(F.count(F.lit(1)).alias("n"))
    by_user = Window.partitionBy("user_id").orderBy("review_date")
    daily = daily.select(
        "user_id",
        "review_date",
        F.coalesce(F.sum("n").over(by_user.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.lag("review_date").over(by_user).alias("prev_date"),
    )
    within_day = Window.partitionBy("user_id", "review_date").orderBy("review_id")
    ranked = r.withColumn("day_rank", F.row_number().over(within_day))
    joined = ranked.join(daily, ["user_id", "review_date"])
    return joined.select(
        "review_id",
        "user_id",
        "review_date",
        (F.col("before") + F.col("day_rank")).cast("int").alias("seq"),
        F.when(F.col("day_rank") > 1, F.lit(0))
        .otherwise(F.datediff("review_date", "prev_date"))
        .cast("int")
        .alias("gap_days"),
    )


def business_rating_rolling(fact_review: DataFrame, days: int = 90) -> DataFrame:
    """On every day a business was reviewed: its reviews and mean stars over the
    ``days`` days ending that day. Reviews are first summed per business and day,
    and the range window runs over those daily rows."""
    day = date_key_to_date("date_key")
    daily = (
        fact_review.where(F.col("date_key").isNotNull())
        .groupBy("business_id", day.alias("review_date"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("stars").alias("stars_sum"),
            F.count("stars").alias("stars_n"),
        )
        .withColumn("_day", F.unix_date("review_date"))
    )
    w = Window.partitionBy("business_id").orderBy("_day").rangeBetween(-(days - 1), 0)
    return daily.select(
        "business_id",
        "review_date",
        F.sum("n").over(w).cast("bigint").alias("window_count"),
        (F.sum("stars_sum").over(w) / F.sum("stars_n").over(w)).alias("window_avg_stars"),
    )


def elite_vs_regular_ratings(fact_review: DataFrame, elite: DataFrame, hot_users=None) -> DataFrame:
    """Reviews and mean stars per calendar year, split by whether the author was elite
    in that year. ``hot_users`` are members holding a large share of the reviews
    (found in ``fact_review`` unless given)."""
    years = (
        elite.where(F.col("year").isNotNull())
        .select("user_id", "year")
        .distinct()
        .withColumn("is_elite", F.lit(True))
    )
    dated = fact_review.where(F.col("date_key").isNotNull()).select(
        "user_id", "stars", F.floor(F.col("date_key") / 10000).cast("int").alias("year")
    )
    # A hot member's elite years (a few dozen at most) are broadcast to that member's reviews.
    flagged = skew_safe_join(dated, years, ["user_id", "year"], "left", hot_users, split_on="user_id")
    flagged = flagged.fillna(False, subset=["is_elite"])
    return flagged.groupBy("year", "is_elite").agg(
        F.count(F.lit(1)).alias("review_count"), F.avg("stars").alias("avg_stars")
    )


def tips_per_business_month(fact_tip: DataFrame) -> DataFrame:
    """Tips and summed compliments per business and month (NULL month for undated tips)."""
    month = F.trunc(date_key_to_date("date_key"), "month")
    return fact_tip.groupBy("business_id", month.alias("month_start")).agg(
        F.count(F.lit(1)).alias("tip_count"),
        F.coalesce(F.sum("compliment_count"), F.lit(0)).cast("bigint").alias("compliment_total"),
    )


def checkins_by_weekday_hour(fact_checkin_events: DataFrame) -> DataFrame:
    """Visits and distinct known businesses per ISO weekday (1 Monday) and hour."""
    t = F.col("visit_time")
    timed = fact_checkin_events.where(t.isNotNull()).select(
        "business_id",
        ((F.dayofweek(t) + 5) % 7 + 1).cast("int").alias("weekday"),
        F.hour(t).cast("int").alias("hour"),
    )
    return timed.groupBy("weekday", "hour").agg(
        F.count(F.lit(1)).alias("visit_count"), F.count_distinct("business_id").alias("business_count")
    )


def busiest_checkin_day_per_business(fact_checkin: DataFrame) -> DataFrame:
    """Per known business: the day with the most visits (earliest among ties), its
    visits and the business's visits over all dated rows. One aggregation: the
    maximum of (visits, -day) picks the day, so no per-business sort is needed."""
    dated = fact_checkin.where(F.col("business_id").isNotNull() & F.col("date_key").isNotNull())
    best = dated.groupBy("business_id").agg(
        F.max(F.struct(F.col("visit_count").alias("v"), (-F.col("date_key")).alias("neg_day"))).alias("best"),
        F.sum("visit_count").cast("bigint").alias("total_visits"),
    )
    return best.select(
        "business_id",
        date_key_to_date(-F.col("best.neg_day")).alias("busiest_date"),
        F.col("best.v").alias("visit_count"),
        "total_visits",
    )


def checkin_heatmap_per_location(fact_checkin_events: DataFrame, businesses: DataFrame) -> DataFrame:
    """Visits per location, ISO weekday and hour, for known businesses. Visits are first
    counted per business, weekday and hour (at most 168 rows per business), and only
    those counts meet the business table."""
    from reviewmart.plans.locations import business_locations

    t = F.col("visit_time")
    per_business = (
        fact_checkin_events.where(t.isNotNull() & F.col("business_id").isNotNull())
        .groupBy(
            "business_id",
            ((F.dayofweek(t) + 5) % 7 + 1).cast("int").alias("weekday"),
            F.hour(t).cast("int").alias("hour"),
        )
        .agg(F.count(F.lit(1)).alias("visits"))
    )
    located = per_business.join(business_locations(businesses), "business_id")
    return located.groupBy("state", "city", "weekday", "hour").agg(
        F.sum("visits").cast("bigint").alias("visit_count"), F.count(F.lit(1)).alias("business_count")
    )


def reviewer_retention(fact_review: DataFrame) -> DataFrame:
    """Per year in which reviewers started and number of years since: how many of them
    there are, and how many wrote a review in that later year."""
    years = (
        fact_review.where(F.col("date_key").isNotNull())
        .select("user_id", F.floor(F.col("date_key") / 10000).cast("int").alias("year"))
        .distinct()
    )
    started = years.withColumn("cohort_year", F.min("year").over(Window.partitionBy("user_id")))
    active = started.groupBy("cohort_year", (F.col("year") - F.col("cohort_year")).alias("years_after")).agg(
        F.count(F.lit(1)).alias("active_count")
    )
    # Everyone is active in the year of their first review, so that row holds the cohort's size.
    size = F.max(F.when(F.col("years_after") == 0, F.col("active_count"))).over(Window.partitionBy("cohort_year"))
    return active.select("cohort_year", "years_after", size.alias("cohort_size"), "active_count").withColumn(
        "active_share", F.col("active_count") / F.col("cohort_size")
    )
