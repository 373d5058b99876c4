"""Reviews that follow a friend's: written after someone whom the author lists as a friend had
reviewed the same business.

A friend counts from the first day of theirs, so each business and reviewer is one row with
that day. An author's friends are one list, looked up once per business that the author
reviewed; members whose reviews are a large share of all are split off that lookup. Only
friends who wrote reviews are in the lists. The friends' own days are then found by business
and friend together, which spreads a much reviewed business over its reviewers. A lookup is
three 64-bit keys, as there is one for each review and friend of its author.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewmart.functions.keys import hash_key
from reviewmart.operators.joins import skew_safe_join


def _keys_of(spark, ids) -> list:
    return spark.createDataFrame([(i,) for i in ids], "id string").select(hash_key("id")).collect()


def word_of_mouth_per_business(fact_review: DataFrame, friends: DataFrame, hot_users=None) -> DataFrame:
    """``business_id, review_count, after_friend_count``: the dated reviews of each business,
    and those for which a friend of the author has a review of it on an earlier day."""
    days = fact_review.where(F.col("date_key").isNotNull()).groupBy("business_id", "user_id", "date_key").agg(
        F.count(F.lit(1)).alias("reviews")).select(F.col("business_id").alias("id"), hash_key("business_id").alias("business_id"), hash_key("user_id").alias("user_id"), "date_key", "reviews")
    reviewers = days.groupBy("business_id", "user_id").agg(F.min("date_key").alias("first_day"), F.max("date_key").alias("last_day"))

    edges = friends.where("user_id != friend_id").select(hash_key("user_id").alias("user_id"), hash_key("friend_id").alias("friend_id")).distinct()
    writers = reviewers.select(F.col("user_id").alias("friend_id")).distinct()
    lists = edges.join(writers, "friend_id", "left_semi").groupBy("user_id").agg(F.collect_list("friend_id").alias("friend_ids"))
    # Nobody can have been earlier than the business's first day.
    opened = reviewers.groupBy("business_id").agg(F.min("first_day").alias("opened"))
    later = reviewers.join(opened, "business_id").where("last_day > opened").select("business_id", "user_id")
    hot = None if hot_users is None else [r[0] for r in _keys_of(friends.sparkSession, hot_users)]
    asked = skew_safe_join(later, lists, "user_id", "inner", hot).select(
        "business_id", "user_id", F.explode("friend_ids").alias("friend_id"))
    earliest = asked.join(reviewers.select("business_id", F.col("user_id").alias("friend_id"), "first_day"), ["business_id", "friend_id"]).groupBy(
        "business_id", "user_id").agg(F.min("first_day").alias("friend_day"))

    follows = F.coalesce(F.col("date_key") > F.col("friend_day"), F.lit(False))
    return days.join(earliest, ["business_id", "user_id"], "left").groupBy(F.col("id").alias("business_id")).agg(
        F.sum("reviews").alias("review_count"),
        F.sum(F.when(follows, F.col("reviews")).otherwise(0)).alias("after_friend_count"))
