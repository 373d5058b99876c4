"""Loading the warehouse under the target schema's constraints.

A database with these constraints would stop at the first row that breaks one. Here each
table is split: rows that keep all constraints are loaded, the others set aside with the first
reason that applies. Tables are loaded in the order of their references, and a reference must
name a row that was itself loaded, so what depends on a rejected row is rejected with it.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewmart.operators.joins import hot_keys_by_column, skew_safe_join
from reviewmart.plans.loads import require_distinct_keys
from reviewmart.schemas import INT32_MAX, INT32_MIN, INT_RANGE_COLUMNS, TEXT_LENGTH_LIMITS

REASONS = ("null", "limit", "reference")

#: Columns that may not be NULL; None stands for every column but those listed in NULLABLE.
REQUIRED: dict[str, tuple[str, ...] | None] = {
    "dim_location": None,
    "dim_date": None,
    "dim_business": ("stars",),
    "dim_user": None,
    "fact_checkin": ("business_key", "date_key", "visit_count"),
    "fact_review": ("business_key", "user_key", "date_key", "stars"),
}
NULLABLE = {"dim_user": ("review_count",)}

#: Key columns and the table in which each must occur, in load order.
REFERENCES = {
    "dim_location": {},
    "dim_date": {},
    "dim_user": {},
    "dim_business": {"location_key": "dim_location"},
    "fact_checkin": {"business_key": "dim_business", "date_key": "dim_date"},
    "fact_review": {"business_key": "dim_business", "user_key": "dim_user", "date_key": "dim_date"},
}


def _any(conditions) -> Column:
    return reduce(or_, conditions, F.lit(False))


def with_reason(df: DataFrame, name: str, loaded: dict[str, DataFrame]) -> DataFrame:
    """``df`` with ``reason``: the first of :data:`REASONS` for which the row can't be loaded
    into table ``name``, or NULL. ``loaded`` has the tables that it refers to. Keys that a
    large share of the rows hold are split off the lookups."""
    required = REQUIRED[name] or [c for c in df.columns if c not in NULLABLE.get(name, ())]
    missing = _any(F.col(c).isNull() for c in required)
    too_long = _any(F.coalesce(F.length(c) > most, F.lit(False)) for c, most in TEXT_LENGTH_LIMITS.get(name, {}).items())
    too_large = _any(F.coalesce(~F.col(c).between(INT32_MIN, INT32_MAX), F.lit(False)) for c in INT_RANGE_COLUMNS.get(name, ()))
    columns, references = df.columns, REFERENCES[name]
    hot = hot_keys_by_column(df, references) if name.startswith("fact_") else dict.fromkeys(references, [])
    for column, target in references.items():
        known = loaded[target].select(column, F.lit(True).alias(f"_{column}"))
        df = skew_safe_join(df, known, column, "left", [int(key) for key in hot[column]])
    unknown = _any(F.col(f"_{column}").isNull() for column in references)
    reason = F.when(missing, "null").when(too_long | too_large, "limit").when(unknown, "reference")
    return df.select(*columns, reason.alias("reason"))


def load_enforced_warehouse(spark: SparkSession, tables: dict[str, DataFrame], target_dir: str) -> DataFrame:
    """Writes the rows of each table that keep its constraints to ``<target_dir>/loaded/<name>``
    and the others, with their reason, to ``<target_dir>/rejected/<name>``, replacing what an
    earlier run wrote. Returns per table the rows loaded and those rejected for each reason.
    Raises an error if a loaded surrogate key stands for two natural keys."""
    loaded, counts = {}, []
    for name in REFERENCES:
        rows = with_reason(tables[name], name, loaded).persist(StorageLevel.MEMORY_AND_DISK)
        paths = [f"{target_dir.rstrip('/')}/{kind}/{name}" for kind in ("loaded", "rejected")]
        try:
            rows.where("reason IS NULL").drop("reason").write.mode("overwrite").parquet(paths[0])
            rows.where("reason IS NOT NULL").write.mode("overwrite").parquet(paths[1])
        finally:
            rows.unpersist()
        loaded[name] = spark.read.parquet(paths[0])
        reasons = loaded[name].select(F.lit(None).cast("string").alias("reason")).unionByName(spark.read.parquet(paths[1]).select("reason"))
        counts.append(reasons.agg(
            F.count_if(F.col("reason").isNull()).alias("loaded_count"),
            *[F.count_if(F.col("reason") == reason).alias(f"{reason}_count") for reason in REASONS],
        ).select(F.lit(name).alias("table_name"), "*"))
    require_distinct_keys(loaded)
    return reduce(DataFrame.unionByName, counts)
