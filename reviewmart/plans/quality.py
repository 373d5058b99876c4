"""Data-quality reports over the raw sources and the built warehouse."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewmart.operators.aggregates import preview_rows, profile_table
from reviewmart.operators.joins import hot_keys_by_column
from reviewmart.operators.quality import check_column_limits, check_foreign_key, check_not_null, check_primary_key
from reviewmart.plans.staging import distinct_lines, distinct_reviews
from reviewmart.schemas import INT_RANGE_COLUMNS, NATURAL_KEYS, TEXT_LENGTH_LIMITS


def _union(frames) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_primary_keys(sources: dict[str, DataFrame]) -> DataFrame:
    """NULL or repeated natural keys of the keyed source tables, every line counted."""
    return _union([check_primary_key(sources[t], key, t) for t, key in NATURAL_KEYS.items()])


def check_foreign_keys(sources: dict[str, DataFrame], friends: DataFrame) -> DataFrame:
    """References to unknown businesses or users, per referring column and missing id,
    counting distinct source lines (friend edges for ``users.friends``)."""
    businesses = sources["businesses"].select("business_id")
    users = sources["users"].select("user_id")
    reviews = distinct_reviews(sources["reviews"], ["review_id", "business_id", "user_id"])
    checkins = distinct_lines(sources["checkins"])
    tips = sources["tips"].distinct()
    # Hot ids come from samples of the raw columns; a check-in line is unique per business.
    hot_reviews = hot_keys_by_column(sources["reviews"], ["business_id", "user_id"])
    hot_tips = hot_keys_by_column(sources["tips"], ["business_id", "user_id"])
    hot_friends = hot_keys_by_column(friends, ["friend_id"])["friend_id"]
    return _union(
        [
            check_foreign_key(reviews, "business_id", businesses, "business_id", "reviews.business_id",
                              hot_reviews["business_id"]),
            check_foreign_key(checkins, "business_id", businesses, "business_id", "checkins.business_id", []),
            check_foreign_key(tips, "business_id", businesses, "business_id", "tips.business_id",
                              hot_tips["business_id"]),
            check_foreign_key(reviews, "user_id", users, "user_id", "reviews.user_id", hot_reviews["user_id"]),
            check_foreign_key(tips, "user_id", users, "user_id", "tips.user_id", hot_tips["user_id"]),
            check_foreign_key(friends, "friend_id", users, "user_id", "users.friends", hot_friends),
        ]
    )


def check_not_null_report(tables: dict[str, DataFrame]) -> DataFrame:
    """NULLs per column of each warehouse table."""
    return _union([check_not_null(df, name) for name, df in tables.items()])


def check_column_limits_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Values beyond the target schema's declared lengths and integer ranges."""
    frames = []
    for name in ("dim_location", "dim_business", "dim_user", "fact_checkin"):
        frames.append(
            check_column_limits(tables[name], name, TEXT_LENGTH_LIMITS.get(name), INT_RANGE_COLUMNS.get(name, ()))
        )
    return _union(frames)


def profile_sources(sources: dict[str, DataFrame]) -> DataFrame:
    """Every top-level column of every source table with its type, the table's line
    count and the column's NULL count."""
    return _union([profile_table(df, name).drop("position") for name, df in sources.items()])


def source_duplicate_lines(sources: dict[str, DataFrame]) -> DataFrame:
    """Lines, distinct lines and repeated lines per source table. Lines are compared by a
    digest of all their columns, so no text or list is shuffled."""
    frames = []
    for name, df in sources.items():
        digests = df.select(F.md5(F.to_json(F.struct("*"))).alias("digest"))
        copies = digests.groupBy("digest").agg(F.count(F.lit(1)).alias("copies"))
        counts = copies.agg(
            F.coalesce(F.sum("copies"), F.lit(0)).alias("line_count"), F.count(F.lit(1)).alias("distinct_line_count")
        )
        frames.append(
            counts.select(
                F.lit(name).alias("table_name"),
                "line_count",
                "distinct_line_count",
                (F.col("line_count") - F.col("distinct_line_count")).alias("repeated_lines"),
            )
        )
    return _union(frames)


def scalar_row(values: dict[str, DataFrame]) -> DataFrame:
    """One row from several single-value aggregates (each a one-row, one-column
    DataFrame): the values are unioned as sparse rows and folded with ``max``."""
    frames = [df.select(F.col(df.columns[0]).cast("bigint").alias(name)) for name, df in values.items()]
    both = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return both.agg(*[F.max(name).alias(name) for name in values])


def warehouse_control_totals(sources: dict[str, DataFrame], fact_checkin: DataFrame,
                             fact_review: DataFrame) -> DataFrame:
    """Totals that reconcile the facts with their sources: check-in tokens against
    summed visits, and distinct reviews against kept plus orphaned reviews."""
    checkin_lines = distinct_lines(sources["checkins"])
    reviews = distinct_reviews(sources["reviews"], ["review_id"])

    def count(df):
        return df.agg(F.count(F.lit(1)))

    tokens = checkin_lines.where(F.col("date").isNotNull()).agg(F.sum(F.size(F.split("date", ","))))
    row = scalar_row(
        {
            "checkin_tokens": tokens,
            "total_visits": fact_checkin.agg(F.sum("visit_count")),
            "distinct_reviews": count(reviews),
            "fact_reviews": count(fact_review),
            "unkeyed_review_days": fact_review.agg(F.count_if(F.col("date_key").isNull())),
        }
    )
    return row.select(
        F.coalesce("checkin_tokens", F.lit(0)).alias("checkin_tokens"),
        F.coalesce("total_visits", F.lit(0)).alias("total_visits"),
        "distinct_reviews",
        "fact_reviews",
        (F.col("distinct_reviews") - F.col("fact_reviews")).alias("orphan_reviews"),
        "unkeyed_review_days",
    )


def audit_declared_ratings(businesses: DataFrame, users: DataFrame, reviews: DataFrame) -> DataFrame:
    """The review count and mean stars that each business and member declares, next to
    those of the delivered reviews naming it, whether or not the review's other party is
    known. Reviews are summed per id before they meet the declarations."""
    declared = distinct_lines(businesses, ["business_id", "review_count", "stars"]).select(
        F.lit("business").alias("entity"), F.col("business_id").alias("id"),
        F.col("review_count").alias("declared_count"), F.col("stars").alias("declared_stars"),
    ).union(distinct_lines(users, ["user_id", "review_count", "average_stars"]).select(F.lit("user"), "*"))
    delivered = distinct_reviews(reviews, ["review_id", "business_id", "user_id", "stars"])
    named = F.create_map(F.lit("business"), F.col("business_id"), F.lit("user"), F.col("user_id"))
    actual = delivered.select("stars", F.explode(named).alias("entity", "id")).groupBy("entity", "id").agg(
        F.count(F.lit(1)).alias("actual_count"), F.avg("stars").alias("actual_stars")
    )
    return declared.join(actual, ["entity", "id"], "left").fillna(0, subset=["actual_count"])


def preview_reviews(reviews: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` distinct review lines with the smallest review ids (byte order). The ids
    are found first; only their ``n`` reviews' lines are then fetched whole."""
    first = preview_rows(reviews.select(F.col("review_id").alias("first_id")).distinct(), n)
    lines = reviews.join(F.broadcast(first), F.col("review_id").eqNullSafe(F.col("first_id")), "left_semi")
    return preview_rows(distinct_reviews(lines), n, order_by=["review_id"])
