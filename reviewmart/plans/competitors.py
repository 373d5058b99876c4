"""The nearest competitor of each open business: the nearest other one that shares a category.

Places are points on a sphere in space, where neither the poles nor the 180th meridian are
special. Each business looks for others of its categories within a distance. Space is cut into
cubes twice as wide as this, so that all it can reach lies in eight of them. Those who find
nobody look again further away, until the whole sphere is in reach.

Only businesses without an answer go on, and within a category these are at least the last
distance apart from all others. So few of them share a cube however many businesses stand near
by, and the pairs compared stay in proportion to the businesses. Businesses at one address,
of which there may be thousands, never meet in pairs: there the smallest ids are the answer.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewmart.functions import clean_tokens
from reviewmart.plans.warehouse import distinct_businesses
from reviewmart.session import checkpointed

RADIUS_KM = 6371.0
#: Distances as shares of the sphere's radius, from about 100 m up to its diameter.
REACHES = [2.0**k for k in range(-16, 1, 2)] + [2.0]
#: Businesses still searching up to which their searches are sent to every executor.
MAX_BROADCAST_SEARCHES = 2000


def competing_businesses(businesses: DataFrame) -> DataFrame:
    """``business_id, latitude, longitude, categories`` of the distinct open businesses with a
    place on earth. Each place has one pair of coordinates: 180 degrees west becomes east, and
    the poles get longitude 0."""
    lines = distinct_businesses(businesses, ["business_id", "is_open", "latitude", "longitude", "categories"])
    longitude = F.when(F.abs("latitude") == 90, 0.0).when(F.col("longitude") == -180, 180.0).otherwise(F.col("longitude"))
    return lines.where((F.col("is_open") == 1) & F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)).select(
        "business_id", (F.col("latitude") + 0.0).alias("latitude"), (longitude + 0.0).alias("longitude"),
        F.coalesce(F.array_distinct(clean_tokens("categories")), F.array().cast("array<string>")).alias("categories"))


def chord(latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column) -> Column:
    """Straight distance through the sphere, as a share of its radius."""
    across = F.sin(F.radians(other_latitude - latitude) / 2)
    along = F.sin(F.radians(other_longitude - longitude) / 2)
    return 2 * F.sqrt(F.least(F.lit(1.0), across * across + F.cos(F.radians(latitude)) * F.cos(F.radians(other_latitude)) * along * along))


def _cube(width: float, shift: float = 0.0) -> list[Column]:
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return [F.floor((x + shift) / width) for x in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def _same_place(shops: DataFrame) -> DataFrame:
    """``business_id, competitor_id`` where one stands at the same coordinates."""
    place = ["category", "latitude", "longitude"]
    listed = shops.select("business_id", "latitude", "longitude", F.explode("categories").alias("category"))
    first = listed.groupBy(*place).agg(F.min("business_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    # The first of a place is the answer for all others there; its own answer is the second.
    met = listed.join(first, place)
    second = met.where("business_id != first").groupBy(*place).agg(F.min("business_id").alias("second"))
    own = first.join(second, place).select(F.col("first").alias("business_id"), F.col("second").alias("competitor_id"))
    others = met.where("business_id != first").select("business_id", F.col("first").alias("competitor_id"))
    return others.unionByName(own).groupBy("business_id").agg(F.min("competitor_id").alias("competitor_id"))


def _within_reach(searching: DataFrame, n_searching: int, places: DataFrame, reach: float) -> DataFrame:
    """``business_id, competitor_id, distance_km`` of those that have a competitor within ``reach``."""
    x, y, z = _cube(2 * reach)
    there = places.select("competitor_id", "other_latitude", "other_longitude", "category", x.alias("x"), y.alias("y"), z.alias("z"))
    around = F.explode(F.array(*[F.struct(*[F.lit(step).alias(axis) for step, axis in zip(steps, "xyz")]) for steps in product((0, 1), repeat=3)]))
    x, y, z = _cube(2 * reach, -reach)
    asking = searching.select("*", around.alias("step")).select(
        "business_id", "latitude", "longitude", F.explode("categories").alias("category"),
        (x + F.col("step.x")).alias("x"), (y + F.col("step.y")).alias("y"), (z + F.col("step.z")).alias("z"))
    # Spark's estimate leaves out that each business asks in many cubes: left to choose, it
    # would send millions of searches to every executor.
    asking = asking.hint("broadcast" if n_searching <= MAX_BROADCAST_SEARCHES else "merge")
    away = chord(F.col("latitude"), F.col("longitude"), F.col("other_latitude"), F.col("other_longitude"))
    # A little less than the reach, so that rounding can't hide a nearer one in another cube.
    near = asking.join(there, ["category", "x", "y", "z"]).where("business_id != competitor_id").select(
        "business_id", "competitor_id", away.alias("chord")).where(F.col("chord") <= (reach * (1 - 1e-9) if reach < 2 else 2.0))
    return near.groupBy("business_id").agg(F.min(F.struct("chord", "competitor_id")).alias("nearest")).select(
        "business_id", "nearest.competitor_id", (2 * RADIUS_KM * F.asin(F.col("nearest.chord") / 2)).alias("distance_km"))


def nearest_competitor(businesses: DataFrame) -> DataFrame:
    """``business_id, competitor_id, distance_km`` of every open business with coordinates;
    the last two are NULL if no other such business shares a category. Of equally near ones
    the smallest id counts."""
    shops = checkpointed(competing_businesses(businesses))
    found = [checkpointed(_same_place(shops).withColumn("distance_km", F.lit(0.0)))]
    places = shops.select(F.col("business_id").alias("competitor_id"), F.col("latitude").alias("other_latitude"),
                          F.col("longitude").alias("other_longitude"), "latitude", "longitude", F.explode("categories").alias("category"))
    searching = checkpointed(shops.where(F.size("categories") > 0).join(found[0], "business_id", "left_anti"))
    for reach in REACHES:
        n_searching = searching.count()
        if not n_searching:
            break
        found.append(checkpointed(_within_reach(searching, n_searching, places, reach)))
        searching = checkpointed(searching.join(found[-1], "business_id", "left_anti"))
    for more in found[1:]:
        found[0] = found[0].unionByName(more)
    return shops.select("business_id").join(found[0], "business_id", "left").select("business_id", "competitor_id", "distance_km")
