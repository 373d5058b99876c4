"""Surrogate keys: hashed (stable under appends) or dense 1..N (collision free)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reviewmart.functions.keys import hash_key
from reviewmart.session import checkpointed


def surrogate_key(df: DataFrame, natural_cols, out: str, method: str = "hash", num_ranges: int | None = None):
    """Adds a bigint key computed from the natural key columns.

    ``hash`` keys are a function of the natural key alone and need no shuffle.
    ``dense`` keys number the distinct natural keys 1..N in byte order (single
    column only) and are joined back to every row.
    """
    natural_cols = list(natural_cols)
    if method == "hash":
        return df.withColumn(out, hash_key(*natural_cols))
    if method == "dense":
        if len(natural_cols) != 1:
            raise ValueError("dense keys take one natural key column")
        (col,) = natural_cols
        keys = dense_keys(df.select(col), col, out, num_ranges)
        return df.join(keys, col, "left")
    raise ValueError(f"unknown key method {method!r}")


def dense_keys(df: DataFrame, col: str, out: str, num_ranges: int | None = None) -> DataFrame:
    """Numbers the distinct non-NULL values of ``col`` 1..N in ascending byte order.

    The values are range-partitioned (Spark samples the bounds), sorted within each
    range, and numbered by position inside the range. The rows per range form a table
    with one row per partition, whose running total gives each range's offset, so no
    step ever sorts all values in one task. The numbered ranges are checkpointed: they are
    read twice, and bounds sampled anew the second time would repeat or skip numbers.
    """
    spark = df.sparkSession
    n = num_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = checkpointed(
        df.select(col)
        .where(F.col(col).isNotNull())
        .distinct()
        .repartitionByRange(n, col)
        .sortWithinPartitions(col)
        .select(
            col,
            F.spark_partition_id().alias("_range"),
            F.monotonically_increasing_id().alias("_mono"),
        )
        # monotonically_increasing_id puts the partition index in the upper 31 bits
        # and the row's position within the partition in the lower 33 bits.
        .withColumn("_pos", F.col("_mono") - F.shiftleft(F.col("_range").cast("bigint"), 33))
    )
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_range",
        (F.sum("_size").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    # One row per range partition: bounded by the partition count, so broadcasting is safe.
    return ranged.join(F.broadcast(offsets), "_range").select(
        col, (F.col("_offset") + F.col("_pos") + 1).cast("bigint").alias(out)
    )


def key_map(dim: DataFrame, natural: str, key: str) -> DataFrame:
    """The natural-key to surrogate-key table of a dimension."""
    return dim.select(natural, key)
