"""Business catalogue reports: categories, opening hours and attribute values."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reviewmart.functions import clean_tokens
from reviewmart.operators.aggregates import value_domains
from reviewmart.plans.locations import business_categories
from reviewmart.plans.warehouse import distinct_businesses
from reviewmart.schemas import ATTRIBUTES, WEEKDAYS
from reviewmart.session import checkpointed

_HOURS = r"^([0-9]{1,2}):([0-9]{1,2})-([0-9]{1,2}):([0-9]{1,2})$"


def businesses_per_category(businesses: DataFrame) -> DataFrame:
    """Distinct businesses listing each category, across all locations."""
    return business_categories(businesses).groupBy("category").agg(F.count(F.lit(1)).alias("business_count"))


def top_categories_per_state(businesses: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` categories listed by most businesses in each state, ties by name."""
    counts = business_categories(businesses).groupBy("state", "category").agg(
        F.count(F.lit(1)).alias("business_count")
    )
    order = Window.partitionBy("state").orderBy(F.desc("business_count"), F.asc("category"))
    ranked = counts.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("state", "rank", "category", "business_count")


def open_minutes(day) -> F.Column:
    """Open minutes of one ``H:M-H:M`` value: close minus open, plus a day when the
    close is not after the open (``0:0-0:0`` is 24 hours); NULL if unparseable."""
    day = F.col(day) if isinstance(day, str) else day

    def num(i):
        return F.regexp_extract(day, _HOURS, i).cast("int")

    opening, closing = num(1) * 60 + num(2), num(3) * 60 + num(4)
    minutes = closing - opening + F.when(closing <= opening, F.lit(1440)).otherwise(F.lit(0))
    return F.when(day.rlike(_HOURS), minutes)


def business_weekly_hours(businesses: DataFrame) -> DataFrame:
    """Days with parsed opening hours and total weekly open minutes per business."""
    b = distinct_businesses(businesses, ["business_id", "hours"]).where(F.col("hours").isNotNull())
    minutes = [open_minutes(F.col(f"hours.{d}")) for d in WEEKDAYS]
    open_days = sum((m.isNotNull().cast("int") for m in minutes[1:]), minutes[0].isNotNull().cast("int"))
    weekly = sum((F.coalesce(m, F.lit(0)).cast("bigint") for m in minutes[1:]),
                 F.coalesce(minutes[0], F.lit(0)).cast("bigint"))
    return b.select("business_id", open_days.cast("int").alias("open_days"), weekly.alias("weekly_minutes"))


def attribute_value_domains(businesses: DataFrame) -> DataFrame:
    """Every distinct raw value of each attribute over distinct business lines, NULL
    included, with the lines holding it, in one unpivot and one aggregation."""
    lines = distinct_businesses(businesses, ["business_id", "attributes"])
    attrs = lines.select(*[F.col(f"attributes.{a}").alias(a) for a in ATTRIBUTES])
    return value_domains(attrs, name_col="attribute", value_col="value", count_col="business_count")


def category_ratings(businesses: DataFrame, fact_review: DataFrame) -> DataFrame:
    """Per category: businesses listing it, their reviews and the mean of those reviews'
    non-NULL stars. Reviews are summed per business first, so the fan-out to each
    business's categories multiplies one row per business, not every review."""
    per_business = fact_review.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum("stars").alias("stars_sum"),
        F.count("stars").alias("stars_n"),
    )
    cats = business_categories(businesses).select("business_id", "category")
    joined = cats.join(per_business, "business_id", "left")
    return joined.groupBy("category").agg(
        F.count(F.lit(1)).alias("business_count"),
        F.coalesce(F.sum("reviews"), F.lit(0)).cast("bigint").alias("review_count"),
        (F.sum("stars_sum") / F.sum("stars_n")).alias("avg_stars"),
    )


def category_associations(businesses: DataFrame, least_share: float = 0.01, least_count: int = 5) -> DataFrame:
    """``given_categories, category, business_count, confidence, lift``: for each set of
    categories that at least ``least_count`` businesses and ``least_share`` of those with any
    category list together, and each category in it, how often businesses with the others
    list it too, and how much more often than all businesses do.

    Frequent sets are found with pattern trees, which Spark builds per group of categories, so
    sets that are rare are never counted."""
    lists = checkpointed(distinct_businesses(businesses, ["business_id", "categories"]).select(
        F.array_distinct(clean_tokens("categories")).alias("items")).where(F.size("items") > 0))
    n = lists.count()
    least = max(least_count, math.ceil(round(least_share * n, 6)))
    if n < least:
        return lists.sparkSession.createDataFrame(
            [], "given_categories string, category string, business_count bigint, confidence double, lift double")
    # Half a business below the least count, so that rounding can't move the limit.
    found = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / n).fit(lists).freqItemsets
    sets = checkpointed(found.select(F.array_sort("items").alias("items"), "freq"))
    rules = sets.where(F.size("items") > 1).select("items", F.col("freq").alias("business_count"), F.explode("items").alias("category")).select(
        F.array_remove("items", F.col("category")).alias("given"), "category", "business_count")
    given = sets.select(F.col("items").alias("given"), F.col("freq").alias("given_count"))
    alone = sets.where(F.size("items") == 1).select(F.get("items", F.lit(0)).alias("category"), F.col("freq").alias("category_count"))
    confidence = F.col("business_count") / F.col("given_count")
    return rules.join(given, "given").join(alone, "category").select(
        F.array_join("given", ", ").alias("given_categories"), "category", "business_count",
        confidence.alias("confidence"), (confidence / (F.col("category_count") / n)).alias("lift"))
