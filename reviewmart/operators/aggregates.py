"""Counting, de-duplication, unions, value domains, profiles and previews."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def count_by(df: DataFrame, keys, out: str = "count") -> DataFrame:
    """Rows per key combination, duplicates included; NULL forms its own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def daily_counts(df: DataFrame, key: str, day, out: str = "count") -> DataFrame:
    """Rows per entity and day; ``day`` is a date column or expression."""
    day_col = F.col(day) if isinstance(day, str) else day
    return df.groupBy(F.col(key), day_col.alias("date")).agg(F.count(F.lit(1)).alias(out))


def distinct_rows(df: DataFrame, cols=None) -> DataFrame:
    """Distinct rows over the given columns (all by default). The aggregation removes
    copies inside each task before the shuffle, so a value repeated on a huge number
    of lines moves once per task."""
    return (df.select(*cols) if cols else df).distinct()


def union_distinct(dfs) -> DataFrame:
    """Union by column name, then distinct rows."""
    return reduce(lambda a, b: a.unionByName(b), dfs).distinct()


def union_all(dfs, schema: StructType | None = None) -> DataFrame:
    """Union by column name keeping duplicates, optionally conformed to ``schema``."""
    frames = [df.to(schema) if schema is not None else df for df in dfs]
    return reduce(lambda a, b: a.unionByName(b), frames)


def value_domains(df: DataFrame, exclude=(), name_col: str = "column", value_col: str = "value",
                  count_col: str = "n") -> DataFrame:
    """Every distinct value of every non-excluded column, NULL included, with how many
    rows hold it, in one pass (unpivot, then one aggregation)."""
    cols = [c for c in df.columns if c not in set(exclude)]
    long = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
        [], cols, name_col, value_col
    )
    return long.groupBy(name_col, value_col).agg(F.count(F.lit(1)).alias(count_col))


def profile_table(df: DataFrame, table_name: str | None = None) -> DataFrame:
    """One row per top-level column: its type, the table's row count and the column's
    NULL count, all from a single aggregation over the table."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"_n{i}") for i, f in enumerate(fields)
    ]
    totals = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"_n{i}").alias("null_count"),
                F.lit(i).alias("position"),
            )
            for i, f in enumerate(fields)
        ]
    )
    out = totals.select(F.col("_rows").alias("row_count"), F.inline(rows))
    cols = ["column_name", "data_type", "row_count", "null_count"]
    if table_name is not None:
        out = out.withColumn("table_name", F.lit(table_name))
        cols = ["table_name"] + cols
    return out.select(*cols, "position")


def preview_rows(df: DataFrame, n: int = 20, order_by=None) -> DataFrame:
    """The first ``n`` rows in a total order (all columns by default), so the preview
    is the same on every run. Spark keeps only ``n`` rows per task before merging."""
    order = list(order_by) if order_by else df.columns
    return df.orderBy(*order).limit(n)
