"""Explicit schemas of the raw source tables and of the attribute families.

Reading with a fixed schema avoids an inference pass over the input and keeps
every loosely typed field (dates, counts, packed lists) as text until the
staging and warehouse jobs type it on purpose.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Business attributes, grouped by how their raw text is cleaned.
FLAG_ATTRIBUTES = (
    "AcceptsInsurance", "BYOB", "BikeParking", "BusinessAcceptsBitcoin", "BusinessAcceptsCreditCards",
    "ByAppointmentOnly", "Caters", "CoatCheck", "Corkage", "DogsAllowed", "DriveThru", "GoodForDancing",
    "GoodForKids", "HappyHour", "HasTV", "Open24Hours", "OutdoorSeating", "RestaurantsCounterService",
    "RestaurantsDelivery", "RestaurantsGoodForGroups", "RestaurantsReservations", "RestaurantsTableService",
    "RestaurantsTakeOut", "WheelchairAccessible",
)
ENUM_ATTRIBUTES = ("AgesAllowed", "Alcohol", "BYOBCorkage", "NoiseLevel", "RestaurantsAttire", "Smoking", "WiFi")
DICT_ATTRIBUTES = (
    "Ambience", "BestNights", "BusinessParking", "DietaryRestrictions", "GoodForMeal", "HairSpecializesIn", "Music",
)
ORDINAL_ATTRIBUTES = ("RestaurantsPriceRange2",)
ATTRIBUTES = tuple(sorted(FLAG_ATTRIBUTES + ENUM_ATTRIBUTES + DICT_ATTRIBUTES + ORDINAL_ATTRIBUTES))

# Enum values that mean "no such thing" and clean to NULL, besides the literal None.
ENUM_NULL_TOKENS = {"Alcohol": ("none",), "WiFi": ("no",)}

WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")

COMPLIMENT_COLUMNS = (
    "compliment_hot", "compliment_more", "compliment_profile", "compliment_cute", "compliment_list",
    "compliment_note", "compliment_plain", "compliment_cool", "compliment_funny", "compliment_writer",
    "compliment_photos",
)


def _strings(names):
    return [T.StructField(n, T.StringType()) for n in names]


BUSINESS_SCHEMA = T.StructType(
    _strings(["business_id", "name", "address", "city", "state", "postal_code"])
    + [
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("stars", T.DoubleType()),
        T.StructField("review_count", T.LongType()),
        T.StructField("is_open", T.LongType()),
        T.StructField("attributes", T.StructType(_strings(ATTRIBUTES))),
        T.StructField("categories", T.StringType()),
        T.StructField("hours", T.StructType(_strings(WEEKDAYS))),
    ]
)

CHECKIN_SCHEMA = T.StructType(_strings(["business_id", "date"]))

USER_SCHEMA = T.StructType(
    _strings(["user_id", "name"])
    + [T.StructField("review_count", T.LongType()), T.StructField("member_since", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in ("useful", "funny", "cool")]
    + _strings(["elite", "friends"])
    + [T.StructField("fans", T.LongType()), T.StructField("average_stars", T.DoubleType())]
    + [T.StructField(c, T.LongType()) for c in COMPLIMENT_COLUMNS]
)

REVIEW_SCHEMA = T.StructType(
    _strings(["review_id", "user_id", "business_id"])
    + [T.StructField("stars", T.DoubleType()), T.StructField("useful", T.StringType())]
    + [T.StructField("funny", T.LongType()), T.StructField("cool", T.LongType())]
    + _strings(["text", "date"])
)

# The tips CSV has no header: five text fields in this position order.
TIP_SCHEMA = T.StructType(_strings(["business_id", "compliment_count", "date", "text", "user_id"]))

SOURCE_SCHEMAS = {
    "businesses": BUSINESS_SCHEMA,
    "checkins": CHECKIN_SCHEMA,
    "users": USER_SCHEMA,
    "reviews": REVIEW_SCHEMA,
    "tips": TIP_SCHEMA,
}

# Each arrival of a review at the ingest; its own table, read only by what needs arrivals.
REVIEW_FEED_SCHEMA = T.StructType(_strings(["review_id", "date"]) + [T.StructField("arrived_at", T.TimestampNTZType())])

# Natural key of each keyed source table; lines sharing a key are exact copies.
NATURAL_KEYS = {"businesses": "business_id", "checkins": "business_id", "users": "user_id", "reviews": "review_id"}

# Declared limits of the target warehouse schema, checked before a load.
TEXT_LENGTH_LIMITS = {
    "dim_location": {"address": 200, "postal_code": 20, "city": 50, "state": 70},
    "dim_business": {"categories": 128},
    "dim_user": {"first_name": 70},
}
INT_RANGE_COLUMNS = {
    "dim_user": ("friend_count", "compliment_count", "follower_count", "reaction_count", "elite_year_count"),
    "fact_checkin": ("visit_count",),
}
INT32_MIN, INT32_MAX = -2147483648, 2147483647
