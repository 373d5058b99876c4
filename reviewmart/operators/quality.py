"""Integrity checks that return their violations as DataFrames.

The target database would enforce these constraints on load; checking them in
Spark first finds every violation at once, with counts, instead of failing on
the first rejected row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewmart.operators.joins import skew_safe_join
from reviewmart.schemas import INT32_MAX, INT32_MIN


def check_primary_key(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values that are NULL or held by two or more lines, with their line count."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("line_count"))
    bad = counts.where(F.col(key).isNull() | (F.col("line_count") > 1))
    return bad.select(F.lit(table_name).alias("table_name"), F.col(key).cast("string").alias("key_value"),
                      "line_count")


def key_collisions(df: DataFrame, key: str, natural_cols, table_name: str) -> DataFrame:
    """Surrogate keys that stand for two or more natural keys; repeated rows are no collision.
    Natural keys are told apart by a second hash, so the shuffle carries numbers only."""
    natural = F.xxhash64(*natural_cols)
    ends = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(natural).alias("low"), F.max(natural).alias("high"))
    return ends.where("low <> high").select(F.lit(table_name).alias("table_name"), F.col(key).alias("key_value"))


def check_foreign_key(child: DataFrame, col: str, parent: DataFrame, parent_col: str, relation: str,
                      hot=None) -> DataFrame:
    """Referenced values missing from the parent, with the child rows referring to
    each. NULL references pass, as in SQL. Hot referenced values (given, or found in
    ``child``) are split off the anti join."""
    refs = child.where(F.col(col).isNotNull()).select(F.col(col).alias("missing_id"))
    keys = parent.select(F.col(parent_col).alias("missing_id")).distinct()
    missing = skew_safe_join(refs, keys, "missing_id", "left_anti", hot)
    return missing.groupBy("missing_id").agg(F.count(F.lit(1)).alias("ref_count")).select(
        F.lit(relation).alias("relation"), "missing_id", "ref_count"
    )


def check_not_null(df: DataFrame, table_name: str, cols=None) -> DataFrame:
    """NULL count of every listed column (all by default), 0 included, from one
    aggregation over the table."""
    cols = list(cols or df.columns)
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return counts.unpivot([], cols, "column_name", "null_count").select(
        F.lit(table_name).alias("table_name"), "column_name", "null_count"
    )


def check_column_limits(df: DataFrame, table_name: str, lengths: dict | None = None,
                        int_columns=()) -> DataFrame:
    """Non-NULL values longer than a declared text length (in code points), or outside
    the 32-bit integer range, per column, 0 included."""
    lengths = lengths or {}
    aggs, kinds = [], {}
    for col, limit in lengths.items():
        aggs.append(F.count_if(F.length(col) > limit).alias(col))
        kinds[col] = "length"
    for col in int_columns:
        aggs.append(F.count_if((F.col(col) < INT32_MIN) | (F.col(col) > INT32_MAX)).alias(col))
        kinds[col] = "int_range"
    counts = df.agg(*aggs).unpivot([], list(kinds), "column_name", "violation_count")
    kind = F.create_map(*[x for c, k in kinds.items() for x in (F.lit(c), F.lit(k))])
    return counts.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        kind[F.col("column_name")].alias("limit_kind"),
        F.col("violation_count").cast("bigint").alias("violation_count"),
    )
