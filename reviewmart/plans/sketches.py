"""Small summaries of each location's reviewers per month that can be merged at will.

A summary is a HyperLogLog sketch. The sketch of several months or places is the union of
theirs, in which a reviewer counts once, so one stored table answers for any of them without
going back to the reviews.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewmart.functions import date_key_to_date
from reviewmart.plans.locations import LOCATION, business_locations

#: Binary logarithm of a sketch's registers: a standard error below 1%, 16 KB at most. Sketches
#: of few reviewers are lists of them, smaller and nearly exact.
REGISTERS_LOG2 = 14


def reviewer_sketches(fact_review: DataFrame, businesses: DataFrame) -> DataFrame:
    """``state, city, month, reviewers``: a sketch of the users who reviewed a location's
    businesses in each month with a dated review. Reviews become one sketch per business and
    month before they meet the locations, whatever share of them a business holds."""
    month = F.trunc(date_key_to_date("date_key"), "month").alias("month")
    per_business = fact_review.where(F.col("date_key").isNotNull()).groupBy("business_id", month).agg(
        F.hll_sketch_agg("user_id", REGISTERS_LOG2).alias("reviewers"))
    return per_business.join(business_locations(businesses), "business_id").groupBy(*LOCATION, "month").agg(
        F.hll_union_agg("reviewers").alias("reviewers"))


def trailing_reviewers(sketches: DataFrame, months: int = 12) -> DataFrame:
    """``state, city, month, approx_reviewers``: distinct reviewers in the calendar months that
    end with each month of the table, from the sketches alone."""
    later = F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("later")
    own = F.col("later") == 0
    spread = sketches.select("*", later).withColumn("month", F.add_months("month", F.col("later")))
    merged = spread.groupBy(*LOCATION, "month").agg(F.hll_union_agg("reviewers").alias("reviewers"), F.max(own).alias("stored"))
    return merged.where("stored").select(*LOCATION, "month", F.hll_sketch_estimate("reviewers").alias("approx_reviewers"))


def write_reviewer_sketches(spark: SparkSession, sketches: DataFrame, path: str) -> DataFrame:
    """Replaces the table at ``path`` and returns what it holds."""
    sketches.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
