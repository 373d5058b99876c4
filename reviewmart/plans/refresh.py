"""Bringing a stored warehouse up to date with a whole new delivery of the sources.

The store has two slots, each with a full set of tables, and a list of versions. A refresh
writes the new tables into the slot that readers don't use and adds its version to the list
last, so all tables change at once. A refresh that stopped part way isn't in the list: readers
keep the earlier tables, and the next refresh writes over what it left.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewmart.plans.writes import write_parquet_tables

#: The columns that identify a row of each warehouse table.
ROW_KEYS = {
    "dim_location": ["business_id"],
    "dim_business": ["business_id"],
    "dim_user": ["user_id"],
    "dim_date": ["date_key"],
    "fact_checkin": ["business_id", "date_key"],
    "fact_review": ["review_id"],
}


def stored_version(spark: SparkSession, store_dir: str) -> int:
    """The number of refreshes that the store has taken in full, 0 for a new store."""
    try:
        versions = spark.read.schema("version long").parquet(f"{store_dir.rstrip('/')}/versions")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0
    return versions.agg(F.coalesce(F.max("version"), F.lit(0))).first()[0]


def _paths(store_dir: str, version: int) -> dict[str, str]:
    return {name: f"{store_dir.rstrip('/')}/slot={version % 2}/{name}" for name in ROW_KEYS}


def read_stored(spark: SparkSession, store_dir: str) -> dict[str, DataFrame]:
    """The stored tables as of the last complete refresh; none for a new store."""
    return _read_version(spark, store_dir, stored_version(spark, store_dir))


def _read_version(spark: SparkSession, store_dir: str, version: int) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(path) for name, path in _paths(store_dir, version).items()} if version else {}


def count_changes(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``after`` that ``before`` lacks, the reverse, and those in both whose other
    columns differ or agree. Keys are unique, and NULL matches NULL. Other columns are compared
    by a digest, so both tables meet in one narrow shuffle."""
    def rows(df: DataFrame, side: str) -> DataFrame:
        digest = F.md5(F.to_json(F.struct(*[c for c in sorted(df.columns) if c not in keys])))
        return df.select(*keys, digest.alias(side))

    both = rows(before, "_before").unionByName(rows(after, "_after"), allowMissingColumns=True)
    old, new = F.col("_before"), F.col("_after")
    return both.groupBy(*keys).agg(F.max("_before").alias("_before"), F.max("_after").alias("_after")).agg(
        F.count_if(old.isNull()).alias("added_count"),
        F.count_if(new.isNull()).alias("removed_count"),
        F.count_if(F.coalesce(old != new, F.lit(False))).alias("changed_count"),
        F.count_if(F.coalesce(old == new, F.lit(False))).alias("unchanged_count"),
    )


def refresh_warehouse(spark: SparkSession, tables: dict[str, DataFrame], store_dir: str) -> DataFrame:
    """Replaces the tables stored under ``store_dir`` by ``tables``, the warehouse built from
    the new delivery, and returns per table how many rows were added, removed, changed and
    left as they were. The same delivery again changes nothing."""
    last = stored_version(spark, store_dir)
    stored, version = _read_version(spark, store_dir, last), last + 1
    paths = _paths(store_dir, version)
    write_parquet_tables({name: tables[name] for name in ROW_KEYS}, paths)
    spark.range(version, version + 1, numPartitions=1).toDF("version").write.mode("append").parquet(
        f"{store_dir.rstrip('/')}/versions")
    counts = []
    for name, keys in ROW_KEYS.items():
        after = spark.read.parquet(paths[name])
        counts.append(count_changes(stored.get(name, after.limit(0)), after, keys).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, counts)
