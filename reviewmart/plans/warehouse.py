"""The dimensional warehouse: location, business, attribute, user, date and elite-year
dimensions, and the check-in, review and tip facts.

Keys are hashes of natural keys (:mod:`reviewmart.functions.keys`), so a fact
computes the key of its business or user itself and joins a dimension only to
decide which rows are orphans. ``location_key`` equals ``business_key`` because
every business has its own location row, and ``date_key`` is ``yyyymmdd``, so no
fact joins the calendar.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewmart.functions import (
    clean_enum,
    clean_flag,
    clean_flag_map,
    clean_price_range,
    date_key,
    date_key_to_date,
    date_parts,
    encode_parts,
    hash_key,
    parse_day,
    parse_int,
    parse_staged_date,
    parse_timestamp,
    clean_tokens,
    row_sum,
    split_tokens,
)
from reviewmart.operators.joins import attach_counts, hot_keys_by_column, keep_known, null_unknown
from reviewmart.plans import staging
from reviewmart.schemas import (
    ATTRIBUTES,
    COMPLIMENT_COLUMNS,
    DICT_ATTRIBUTES,
    ENUM_ATTRIBUTES,
    ENUM_NULL_TOKENS,
    FLAG_ATTRIBUTES,
)
from reviewmart.sources.files import read_sources

WAREHOUSE_TABLES = ("dim_location", "dim_business", "dim_user", "dim_date", "fact_checkin", "fact_review")
DIMENSIONS = ("dim_location", "dim_business", "dim_user", "dim_date", "dim_attributes", "dim_elite_year")


def distinct_businesses(businesses: DataFrame, cols=None) -> DataFrame:
    """Distinct business lines over ``cols`` (which must include ``business_id``)."""
    return staging.distinct_lines(businesses, cols)


def business_ids(businesses: DataFrame) -> DataFrame:
    return businesses.select("business_id").distinct()


def user_ids(users: DataFrame) -> DataFrame:
    return users.select("user_id").distinct()


# Dimensions -------------------------------------------------------------------------


def dim_location(businesses: DataFrame) -> DataFrame:
    """One row per business with its address fields as given; shared addresses are
    not merged. ``location_key`` equals the business key."""
    cols = ["business_id", "address", "postal_code", "city", "state"]
    return distinct_businesses(businesses, cols).select(hash_key("business_id").alias("location_key"), *cols)


def dim_business(businesses: DataFrame) -> DataFrame:
    """One row per business with its location key, name, packed categories and stars."""
    cols = ["business_id", "name", "categories", "stars"]
    return distinct_businesses(businesses, cols).select(
        hash_key("business_id").alias("business_key"),
        hash_key("business_id").alias("location_key"),
        "business_id",
        "name",
        "categories",
        "stars",
    )


def business_key_map(businesses: DataFrame) -> DataFrame:
    """``business_id -> business_key``, the same key :func:`dim_business` gives."""
    return business_ids(businesses).select("business_id", hash_key("business_id").alias("business_key"))


def dim_attributes(businesses: DataFrame) -> DataFrame:
    """One row per business with its 39 attributes cleaned: flags to boolean, enums
    unwrapped, dict literals to ``map<string,boolean>``, price range to int."""
    cols = []
    for name in ATTRIBUTES:
        raw = F.col(f"attributes.{name}")
        if name in FLAG_ATTRIBUTES:
            cleaned = clean_flag(raw)
        elif name in ENUM_ATTRIBUTES:
            cleaned = clean_enum(raw, ENUM_NULL_TOKENS.get(name, ()))
        elif name in DICT_ATTRIBUTES:
            cleaned = clean_flag_map(raw)
        else:
            cleaned = clean_price_range(raw)
        cols.append(cleaned.alias(name))
    lines = distinct_businesses(businesses, ["business_id", "attributes"])
    return lines.select(hash_key("business_id").alias("business_key"), "business_id", *cols)


def dim_user(staged_users: DataFrame, friends: DataFrame, elite: DataFrame) -> DataFrame:
    """One row per user with friend count (edges, repeats included), elite-year count,
    the sum of the 11 compliment counters and ``cool + funny + useful``; a NULL
    counter makes its sum NULL. The two counts are aggregated before the join."""
    users = attach_counts(staged_users, friends, "user_id", "friend_count")
    users = attach_counts(users, elite, "user_id", "elite_year_count")
    return _user_columns(users)


def _user_columns(users: DataFrame) -> DataFrame:
    return users.select(
        hash_key("user_id").alias("user_key"),
        "user_id",
        F.col("name").alias("first_name"),
        F.col("member_since").alias("created_date"),
        "average_stars",
        "review_count",
        F.col("fans").alias("follower_count"),
        "friend_count",
        "elite_year_count",
        row_sum(COMPLIMENT_COLUMNS).alias("compliment_count"),
        row_sum(["cool", "funny", "useful"]).alias("reaction_count"),
    )


def token_count(tokens) -> F.Column:
    """Number of elements of a token array; 0 for a NULL array."""
    return F.when(tokens.isNull(), F.lit(0)).otherwise(F.size(tokens)).cast("bigint")


def dim_user_from_lines(users: DataFrame) -> DataFrame:
    """:func:`dim_user` straight from raw user lines. A user's friend and elite-year
    rows are the valid tokens of its own (distinct) line, so their counts are the
    sizes of the cleaned token lists: no list is exploded, shuffled or joined back."""
    return _user_columns(counted_users(users, [c for c in users.columns if c not in ("friends", "elite")]))


def counted_users(users: DataFrame, cols) -> DataFrame:
    """One row per user with the given columns (``user_id`` among them), ``friend_count``
    and ``elite_year_count``. The lists are counted before repeated lines are dropped, so
    the shuffle carries two numbers in their place."""
    lines = staging.distinct_users(users, [
        *cols,
        token_count(clean_tokens("friends", drop=("None",))).alias("friend_count"),
        token_count(clean_tokens("elite")).alias("elite_year_count"),
    ])
    if "member_since" in cols:
        lines = lines.withColumn("member_since", parse_staged_date("member_since", bare_year=True))
    return lines


def calendar(days: DataFrame, col: str = "date") -> DataFrame:
    """Calendar rows for the distinct non-NULL days of ``days``: date key, date,
    calendar parts, ISO week and ISO week-numbering year."""
    d = F.col(col)
    parts = date_parts(d)
    return (
        days.select(d)
        .where(d.isNotNull())
        .distinct()
        .select(
            date_key(d).alias("date_key"),
            d.alias("date"),
            parts["year"].alias("year"),
            parts["month"].alias("month"),
            parts["day"].alias("day"),
            parts["week"].alias("week"),
            parts["iso_year"].alias("iso_year"),
        )
    )


def dim_date(*facts: DataFrame) -> DataFrame:
    """The calendar of every day observed in the given facts (by their ``date_key``);
    gaps are not filled and there is no NULL row."""
    keys = None
    for fact in facts:
        k = fact.select("date_key").where(F.col("date_key").isNotNull())
        keys = k if keys is None else keys.unionByName(k)
    days = keys.distinct().select(date_key_to_date("date_key").alias("date"))
    return calendar(days)


def dim_elite_year(elite: DataFrame, users: DataFrame) -> DataFrame:
    """One row per user and elite year with the user's account statistics."""
    years = elite.where(F.col("year").isNotNull()).select("user_id", "year").distinct()
    stats = users.select(
        "user_id", "user_key", "review_count", "follower_count", "average_stars", "friend_count",
        "compliment_count", "reaction_count",
    )
    return years.join(stats, "user_id", "inner")


# Facts ------------------------------------------------------------------------------


def checkin_visits(checkins: DataFrame, businesses: DataFrame) -> DataFrame:
    """One row per check-in token of the distinct check-in lines: the business id when
    it is known (else NULL) and the raw token. The business is looked up once per
    line, before the list is exploded."""
    # After de-duplication a business has one line, so no key can be hot here.
    lines = staging.distinct_lines(checkins, ["business_id", "date"])
    lines = null_unknown(lines, "business_id", business_ids(businesses), hot=[])
    return lines.select("business_id", F.explode(split_tokens("date")).alias("token"))


def fact_checkin(checkins: DataFrame, businesses: DataFrame) -> DataFrame:
    """Visits per business and day. Visits to unknown businesses merge under a NULL
    business; an empty list is one visit with a NULL day; a NULL list is none."""
    visits = checkin_visits(checkins, businesses).select("business_id", date_key(parse_day("token")).alias("date_key"))
    daily = visits.groupBy("business_id", "date_key").agg(F.count(F.lit(1)).alias("visit_count"))
    return daily.select(
        hash_key("business_id", "date_key").alias("checkin_key"),
        "business_id",
        hash_key("business_id").alias("business_key"),
        "date_key",
        "visit_count",
    )


def fact_checkin_events(checkins: DataFrame, businesses: DataFrame) -> DataFrame:
    """One row per visit with its full time (``timestamp_ntz``) and day key."""
    return checkin_visits(checkins, businesses).select(
        "business_id",
        parse_timestamp("token").alias("visit_time"),
        date_key(parse_day("token")).alias("date_key"),
    )


REVIEW_FACT_SOURCE_COLUMNS = ["review_id", "business_id", "user_id", "stars", "useful", "funny", "cool", "date"]


def known_reviews(reviews: DataFrame, businesses: DataFrame, users: DataFrame, cols=None,
                  hot_businesses=None, hot_users=None) -> DataFrame:
    """Distinct reviews (over ``cols``) whose business and user both exist. Hot
    business and user ids are found in a sample of the raw ``reviews`` unless given."""
    if hot_businesses is None or hot_users is None:
        hot = hot_keys_by_column(reviews, ["business_id", "user_id"])
        hot_businesses = hot["business_id"] if hot_businesses is None else hot_businesses
        hot_users = hot["user_id"] if hot_users is None else hot_users
    r = staging.distinct_reviews(reviews, cols)
    r = keep_known(r, "business_id", business_ids(businesses), hot=hot_businesses)
    return keep_known(r, "user_id", user_ids(users), hot=hot_users)


def fact_review(reviews: DataFrame, businesses: DataFrame, users: DataFrame, keep_text: bool = False,
                hot_businesses=None, hot_users=None) -> DataFrame:
    """One row per review whose business and user exist: keys, day key, stars and
    reactions (``useful`` read as an integer); the text only with ``keep_text``."""
    cols = [
        hash_key("review_id").alias("review_key"),
        "review_id",
        "business_id",
        "user_id",
        hash_key("business_id").alias("business_key"),
        hash_key("user_id").alias("user_key"),
        date_key(parse_day("date")).alias("date_key"),
        "stars",
        "cool",
        "funny",
        parse_int("useful").alias("useful"),
    ]
    source_cols = list(REVIEW_FACT_SOURCE_COLUMNS)
    if keep_text:
        cols.append("text")
        source_cols.append("text")
    return known_reviews(reviews, businesses, users, source_cols, hot_businesses, hot_users).select(*cols)


def fact_tip(tips: DataFrame, businesses: DataFrame, users: DataFrame, hot: dict | None = None) -> DataFrame:
    """One row per distinct tip line whose business and user exist. Tips have no id,
    so ``tip_key`` hashes the whole line. ``hot`` holds the hot business and user ids
    of the raw tips (found from a sample unless given)."""
    hot = hot if hot is not None else hot_keys_by_column(tips, ["business_id", "user_id"])
    hot_businesses, hot_users = hot["business_id"], hot["user_id"]
    t = tips.distinct()
    t = keep_known(t, "business_id", business_ids(businesses), hot=hot_businesses)
    t = keep_known(t, "user_id", user_ids(users), hot=hot_users)
    return t.select(
        hash_key(encode_parts(["business_id", "compliment_count", "date", "text", "user_id"])).alias("tip_key"),
        "business_id",
        "user_id",
        hash_key("business_id").alias("business_key"),
        hash_key("user_id").alias("user_key"),
        date_key(parse_day("date")).alias("date_key"),
        parse_int("compliment_count").alias("compliment_count"),
        "text",
    )


# The whole warehouse ---------------------------------------------------------------


class Warehouse:
    """Lazily built warehouse tables over raw source tables.

    ``businesses``, ``checkins`` and ``tips`` are raw; users and reviews may be raw
    or already staged (pass ``staged`` with the four staged tables). Every table is
    a lazy DataFrame built once per instance; nothing runs until an action.
    """

    def __init__(self, sources: dict[str, DataFrame], staged: dict[str, DataFrame] | None = None):
        self.sources = sources
        self._staged = staged

    @classmethod
    def from_dir(cls, spark: SparkSession, source_dir: str, fmt: str = "parquet") -> "Warehouse":
        return cls(read_sources(spark, source_dir, fmt))

    @cached_property
    def staged(self) -> dict[str, DataFrame]:
        if self._staged is not None:
            return self._staged
        return staging.staged_tables(self.sources["users"], self.sources["reviews"])

    @property
    def businesses(self) -> DataFrame:
        return self.sources["businesses"]

    @cached_property
    def users(self) -> DataFrame:
        """User ids (distinct) that references must match, read from the id column alone."""
        if self._staged is not None:
            return self._staged["staged_users"].select("user_id")
        return staging.distinct_lines(self.sources["users"], ["user_id"])

    @cached_property
    def user_names(self) -> DataFrame:
        """``user_id, first_name`` of every user: the narrow slice of the user
        dimension that datamarts need, without its counters."""
        users = self._staged["staged_users"] if self._staged is not None else self.sources["users"]
        return staging.distinct_lines(users, ["user_id", "name"]).withColumnRenamed("name", "first_name")

    @cached_property
    def dim_location(self) -> DataFrame:
        return dim_location(self.businesses)

    @cached_property
    def dim_business(self) -> DataFrame:
        return dim_business(self.businesses)

    @cached_property
    def dim_attributes(self) -> DataFrame:
        return dim_attributes(self.businesses)

    @cached_property
    def dim_user(self) -> DataFrame:
        if self._staged is None:
            return dim_user_from_lines(self.sources["users"])
        return dim_user(self.staged["staged_users"], self.staged["staged_friends"], self.staged["staged_elite"])

    @cached_property
    def dim_elite_year(self) -> DataFrame:
        return dim_elite_year(self.staged["staged_elite"], self.dim_user)

    @cached_property
    def fact_checkin(self) -> DataFrame:
        return fact_checkin(self.sources["checkins"], self.businesses)

    @cached_property
    def fact_checkin_events(self) -> DataFrame:
        return fact_checkin_events(self.sources["checkins"], self.businesses)

    def _reviews(self) -> DataFrame:
        """Reviews with their date as text, whether the input was raw or staged."""
        if self._staged is None:
            return self.sources["reviews"]
        return self.staged["staged_reviews"].withColumn("date", F.date_format("date", "yyyy-MM-dd"))

    @cached_property
    def _hot_review_keys(self) -> dict[str, list]:
        return hot_keys_by_column(self._reviews(), ["business_id", "user_id"])

    @property
    def hot_review_businesses(self) -> list:
        """Business ids holding a large share of the review lines (a short list)."""
        return self._hot_review_keys["business_id"]

    @property
    def hot_review_users(self) -> list:
        """User ids holding a large share of the review lines (a short list)."""
        return self._hot_review_keys["user_id"]

    @cached_property
    def fact_review(self) -> DataFrame:
        return fact_review(self._reviews(), self.businesses, self.users, False, self.hot_review_businesses,
                           self.hot_review_users)

    @cached_property
    def fact_review_with_text(self) -> DataFrame:
        return fact_review(self._reviews(), self.businesses, self.users, True, self.hot_review_businesses,
                           self.hot_review_users)

    @cached_property
    def hot_tip_keys(self) -> dict[str, list]:
        """Business and user ids holding a large share of the tip lines."""
        return hot_keys_by_column(self.sources["tips"], ["business_id", "user_id"])

    @cached_property
    def fact_tip(self) -> DataFrame:
        return fact_tip(self.sources["tips"], self.businesses, self.users, self.hot_tip_keys)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dim_date(self.fact_checkin, self.fact_review)

    @cached_property
    def dim_date_all_facts(self) -> DataFrame:
        return dim_date(self.fact_checkin, self.fact_review, self.fact_tip)

    def tables(self, names=WAREHOUSE_TABLES) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in names}


def build_warehouse(sources: dict[str, DataFrame], staged: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """The six warehouse tables with consistent keys, as lazy DataFrames."""
    return Warehouse(sources, staged).tables()
