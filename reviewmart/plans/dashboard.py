"""One table of all location measures, for dashboards.

A place is a state and a city whose spellings are merged: outer blanks and case don't matter,
accents do. The measures are those of :mod:`reviewmart.plans.locations`, which are asked about
businesses whose city is already the place's, so a category or reviewer counts once a place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewmart.plans import locations
from reviewmart.plans.warehouse import distinct_businesses

MEASURES = ("business_count", "parking_count", "category_count", "visit_count", "reviewer_count")


def location_dashboard(fact_checkin: DataFrame, fact_review: DataFrame, businesses: DataFrame) -> DataFrame:
    """One row per place with a business: its usual spelling, the number of businesses, those
    with parking, categories, visits and reviewers, and the best rated business. Cities that
    are NULL or blank are one place per state, with a NULL city.

    Each measure has a row per place, so they are put together by grouping, in which NULL
    matches NULL, and not by joins."""
    trimmed = F.nullif(F.trim("city"), F.lit(""))
    placed = businesses.withColumn("city", F.lower(trimmed))
    spellings = distinct_businesses(businesses, ["business_id", "state", "city"]).select(
        "state", F.lower(trimmed).alias("city"), trimmed.alias("spelling")).groupBy("state", "city", "spelling").agg(
        F.count(F.lit(1)).alias("n"))
    usual = spellings.groupBy("state", "city").agg(F.min(F.struct(-F.col("n"), F.col("spelling"))).alias("usual")).select(
        "state", "city", "usual.spelling")
    best = locations.top_businesses_per_location(fact_review, placed, k=1)
    parts = [
        usual,
        locations.businesses_per_location(placed),
        locations.parking_per_location(placed),
        locations.categories_per_location(placed),
        locations.visitors_per_location(fact_checkin, fact_review, placed),
        best.select("state", "city", F.col("business_id").alias("best_business_id")),
    ]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return together.groupBy("state", "city").agg(
        F.max("spelling").alias("spelling"), *[F.coalesce(F.max(m), F.lit(0)).cast("bigint").alias(m) for m in MEASURES],
        F.max("best_business_id").alias("best_business_id"),
    ).select("state", F.col("spelling").alias("city"), *MEASURES, "best_business_id")


def write_location_dashboard(spark: SparkSession, dashboard: DataFrame, path: str) -> DataFrame:
    """Replaces the table at ``path`` and returns what it holds. It has a row per place, which
    is little, so it is one file."""
    dashboard.coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
