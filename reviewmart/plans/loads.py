"""Jobs that write: staging tables, warehouse loads, incremental and validated loads.

Every write goes through Spark's file commit protocol: a table's files become
visible only when its job commits, so a job stopped part way leaves nothing
half-written in the target, and a rerun starts clean. Overwrites replace a
folder's contents; appends add files next to earlier ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewmart.functions import parse_day
from reviewmart.plans import staging
from reviewmart.plans.staging import table_row_counts
from reviewmart.plans.warehouse import WAREHOUSE_TABLES, business_ids, user_ids
from reviewmart.operators.joins import hot_keys_by_column, keep_known, skew_safe_join
from reviewmart.operators.quality import key_collisions
from reviewmart.plans.writes import write_parquet_tables
from reviewmart.sources.files import scan_csv, write_csv
from reviewmart.schemas import TIP_SCHEMA

#: The natural key that each table's hashed key stands for.
HASHED_KEYS = {
    "dim_location": ("location_key", ["business_id"]),
    "dim_business": ("business_key", ["business_id"]),
    "dim_user": ("user_key", ["user_id"]),
    "fact_checkin": ("checkin_key", ["business_id", "date_key"]),
    "fact_review": ("review_key", ["review_id"]),
    "fact_review_with_text": ("review_key", ["review_id"]),
    "fact_tip": ("tip_key", ["business_id", "user_id", "date_key", "compliment_count", "text"]),
}

# Load order: every dimension before the facts that refer to it.
LOAD_ORDER = (
    "dim_location",
    "dim_business",
    "dim_attributes",
    "dim_user",
    "dim_elite_year",
    "dim_date",
    "dim_date_all_facts",
    "fact_checkin",
    "fact_checkin_events",
    "fact_review",
    "fact_review_with_text",
    "fact_tip",
)


class KeyCollisionError(ValueError):
    """Two natural keys of one table have the same surrogate key."""


def require_distinct_keys(tables: dict[str, DataFrame]) -> None:
    """Raises :class:`KeyCollisionError` if a hashed key of any given table stands for two
    natural keys. All tables are looked through in one job; tables without their natural
    key's columns can't be checked and are passed over."""
    found = [key_collisions(tables[name], key, natural, name) for name, (key, natural) in HASHED_KEYS.items()
             if name in tables and {key, *natural} <= set(tables[name].columns)]
    if not found:
        return
    first = reduce(DataFrame.unionByName, found).limit(10).collect()
    if first:
        raise KeyCollisionError("surrogate keys with several natural keys, at most ten shown: "
                                + ", ".join(f"{row.table_name} {row.key_value}" for row in first))


def stage_sources(spark: SparkSession, users: DataFrame, reviews: DataFrame, target_dir: str) -> DataFrame:
    """Writes the four staged tables under ``target_dir`` (replacing earlier contents)
    and returns the rows each folder holds."""
    paths = staging.write_staged(users, reviews, target_dir)
    return table_row_counts(staging.read_staged(spark, paths))


def load_warehouse(spark: SparkSession, tables: dict[str, DataFrame], target_dir: str, only=None,
                   mode: str = "overwrite") -> DataFrame:
    """Writes the chosen tables (all given ones by default) to ``<target_dir>/<name>``,
    dimensions before facts, and returns the rows each written folder holds.
    ``overwrite`` replaces a folder, so a rerun gives the same result; ``append`` keeps
    earlier rows. Tables not chosen are left untouched. Raises :class:`KeyCollisionError` if a
    key in the written folders, earlier rows included, stands for two natural keys."""
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    chosen = list(only) if only is not None else list(tables)
    unknown = set(chosen) - set(tables)
    if unknown:
        raise ValueError(f"unknown tables: {sorted(unknown)}")
    paths = {name: f"{target_dir.rstrip('/')}/{name}" for name in chosen}
    # Every chosen dimension is written (concurrently) before any fact starts.
    dims = {name: tables[name] for name in chosen if not name.startswith("fact_")}
    facts = {name: tables[name] for name in chosen if name.startswith("fact_")}
    write_parquet_tables(dims, paths, mode)
    write_parquet_tables(facts, paths, mode)
    order = [t for t in LOAD_ORDER if t in chosen] + [t for t in chosen if t not in LOAD_ORDER]
    written = {name: spark.read.parquet(paths[name]) for name in order}
    require_distinct_keys(written)
    return table_row_counts(written)


def review_batches(reviews: DataFrame, delivery: str, split_year: int = 2020) -> dict[str, DataFrame]:
    """A delivery's reviews dated before ``split_year`` (or undated), then the rest, by a
    batch name that starts with the delivery's."""
    year = F.year(parse_day("date"))
    early = year.isNull() | (year < split_year)
    return {f"{delivery}-early": reviews.where(early), f"{delivery}-late": reviews.where(~early)}


def load_review_batch(spark: SparkSession, batch: DataFrame, businesses: DataFrame, users: DataFrame,
                      target_dir: str, batch_name: str) -> None:
    """Loads one batch into ``<target_dir>/batch=<batch_name>``: its distinct reviews
    whose business and user exist and whose id no other batch folder holds.

    Each batch owns its folder and replaces it on every run, so loading a batch
    again, or again after a stop part way (including one that left uncommitted
    files behind), leaves the same rows, and no review id is stored twice. Different
    batches therefore need different names."""
    hot = hot_keys_by_column(batch, ["business_id", "user_id"])
    rows = staging.distinct_reviews(batch, ["review_id", "business_id", "user_id", "stars", "date"])
    rows = keep_known(rows, "business_id", business_ids(businesses), hot=hot["business_id"])
    rows = keep_known(rows, "user_id", user_ids(users), hot=hot["user_id"])
    rows = rows.select("review_id", "business_id", "user_id", "stars", parse_day("date").alias("review_date"))
    loaded = _loaded_ids(spark, target_dir, batch_name)
    if loaded is not None:
        rows = rows.join(loaded, "review_id", "left_anti")
    rows.write.mode("overwrite").parquet(f"{target_dir.rstrip('/')}/batch={batch_name}")


def _loaded_ids(spark: SparkSession, target_dir: str, batch_name: str):
    """Review ids held by the other batches' folders, or None before the first load."""
    try:
        table = spark.read.parquet(target_dir)
    except Exception as err:  # a target that does not exist yet holds no ids
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise
    return table.where(F.col("batch") != batch_name).select("review_id")


def read_review_table(spark: SparkSession, target_dir: str) -> DataFrame:
    return spark.read.parquet(target_dir).drop("batch")


def incremental_review_load(spark: SparkSession, reviews: DataFrame, businesses: DataFrame, users: DataFrame,
                            target_dir: str, delivery: str) -> DataFrame:
    """Loads a delivery's early batch, then its late one, adding only unseen review ids,
    and returns the target table. ``delivery`` names what is loaded: the same name again
    reloads that delivery, another name adds to the table."""
    for name, batch in review_batches(reviews, delivery).items():
        load_review_batch(spark, batch, businesses, users, target_dir, name)
    return read_review_table(spark, target_dir)


def classify_reviews(reviews: DataFrame, businesses: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct reviews with ``reason``: the first failed rule among bad_date,
    bad_stars, unknown_business and unknown_user, or NULL for a valid review."""
    known_b = business_ids(businesses).withColumn("_b", F.lit(True))
    known_u = user_ids(users).withColumn("_u", F.lit(True))
    hot = hot_keys_by_column(reviews, ["business_id", "user_id"])
    r = skew_safe_join(staging.distinct_reviews(reviews), known_b, "business_id", "left", hot["business_id"])
    r = skew_safe_join(r, known_u, "user_id", "left", hot["user_id"])
    reason = (
        F.when(parse_day("date").isNull(), F.lit("bad_date"))
        .when(F.col("stars").isNull() | ~F.col("stars").between(1, 5), F.lit("bad_stars"))
        .when(F.col("_b").isNull(), F.lit("unknown_business"))
        .when(F.col("_u").isNull(), F.lit("unknown_user"))
    )
    return r.withColumn("reason", reason).drop("_b", "_u")


def quarantine_bad_reviews(spark: SparkSession, reviews: DataFrame, businesses: DataFrame, users: DataFrame,
                           valid_dir: str, quarantine_dir: str) -> DataFrame:
    """Writes valid reviews, unchanged, to ``valid_dir`` and failing ones with their
    reason to ``quarantine_dir``; returns ``(review_id, reason)`` of the failures."""
    classified = classify_reviews(reviews, businesses, users).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        classified.where(F.col("reason").isNull()).select(*reviews.columns).write.mode("overwrite").parquet(
            valid_dir
        )
        classified.where(F.col("reason").isNotNull()).select(*reviews.columns, "reason").write.mode(
            "overwrite"
        ).parquet(quarantine_dir)
    finally:
        classified.unpersist()
    return spark.read.parquet(quarantine_dir).select("review_id", "reason")


def tip_csv_round_trip(spark: SparkSession, tips: DataFrame, path: str) -> DataFrame:
    """Writes tips as headerless CSV and reads them back by position."""
    write_csv(tips.select(*TIP_SCHEMA.fieldNames()), path)
    return scan_csv(spark, path, TIP_SCHEMA)


__all__ = [
    "WAREHOUSE_TABLES",
    "classify_reviews",
    "incremental_review_load",
    "load_review_batch",
    "load_warehouse",
    "quarantine_bad_reviews",
    "review_batches",
    "stage_sources",
    "tip_csv_round_trip",
]


def load_warehouse_jdbc(tables: dict[str, DataFrame], url: str, properties: dict[str, str] | None = None,
                        only=None, mode: str = "append", table_names: dict[str, str] | None = None) -> None:
    """Writes the chosen warehouse tables into database tables, every dimension before
    any fact, by batched inserts from all partitions. ``append`` adds rows (a rerun
    repeats keys, which the database's primary keys reject); ``overwrite`` truncates
    each table first and keeps its definition."""
    from reviewmart.sources.jdbc import append_jdbc, overwrite_jdbc

    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    chosen = list(only) if only is not None else list(tables)
    names = table_names or {}
    write = append_jdbc if mode == "append" else overwrite_jdbc
    for group in ([t for t in chosen if not t.startswith("fact_")], [t for t in chosen if t.startswith("fact_")]):
        for name in group:
            write(tables[name], url, names.get(name, name), properties)
