"""Idempotent sinks for streaming aggregates.

An aggregate in ``update`` mode emits, in each micro-batch, the current value of
every key the batch changed. ``write_changelog`` stores each batch's rows in a
folder named after the batch id, replacing that folder if the batch is re-run
after a restart; ``latest_values`` folds the log into each key's last value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def changelog_writer(path: str):
    """A ``foreachBatch`` function writing each batch to ``<path>/batch_id=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")

    return write


def latest_values(spark: SparkSession, path: str, keys, values) -> DataFrame:
    """Each key's values from the latest batch that emitted it."""
    log = spark.read.parquet(path)
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])
