"""The rating that a business showed when an author wrote their review."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewmart.functions.dates import parse_timestamp


def rating_shown_to_author(reviews: DataFrame, feed: DataFrame) -> DataFrame:
    """``(review_id, business_id, stars, shown_count, shown_stars)`` for each of ``reviews`` (one
    row per review) with a real time: the other reviews of its business that have stars and had
    arrived before that time, and their mean stars. A review is on show from its first arrival
    in ``feed``; one that never arrived is never on show.

    Each review gives one event when it is written and one when it appears. Events are summed
    up within an hour, and the hours of a business before that, so a business with a large share
    of all reviews is spread over as many tasks as it has hours."""
    arrivals = feed.groupBy("review_id").agg(F.min("arrived_at").alias("shown_at"))
    dated = reviews.select("review_id", "business_id", "stars", parse_timestamp("date").alias("written_at"))
    moments = F.array(F.struct(F.col("written_at").alias("at"), F.lit(False).alias("appears")),
                      F.struct(F.col("shown_at").alias("at"), F.lit(True).alias("appears")))
    events = dated.join(arrivals, "review_id", "left").select("*", F.inline(moments)).where(
        F.col("at").isNotNull() & (~F.col("appears") | F.col("stars").isNotNull())).withColumn("hour", F.date_trunc("hour", "at"))
    rated = F.when(F.col("appears"), F.col("stars"))

    hours = events.groupBy("business_id", "hour").agg(F.count(rated).alias("n"), F.sum(rated).alias("total"))
    earlier = Window.partitionBy("business_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("business_id", "hour", F.sum("n").over(earlier).alias("n_earlier"), F.sum("total").over(earlier).alias("total_earlier"))
    # Of events at the same time, the written reviews come first: they don't see what appears then.
    within = Window.partitionBy("business_id", "hour").orderBy("at", "appears").rowsBetween(Window.unboundedPreceding, 0)
    seen = events.withColumn("n", F.count(rated).over(within)).withColumn("total", F.sum(rated).over(within)).where(~F.col("appears"))
    own = F.coalesce(F.col("stars").isNotNull() & (F.col("shown_at") < F.col("written_at")), F.lit(False))

    def both(column):
        return F.coalesce(column, F.lit(0)) + F.coalesce(f"{column}_earlier", F.lit(0))

    return seen.join(hours, ["business_id", "hour"]).select(
        "review_id", "business_id", "stars", (both("n") - own.cast("long")).alias("shown_count"),
        (both("total") - F.when(own, F.col("stars")).otherwise(0)).alias("shown_total"),
    ).select("review_id", "business_id", "stars", "shown_count",
             F.when(F.col("shown_count") > 0, F.col("shown_total") / F.col("shown_count")).alias("shown_stars"))
