"""Reading the corpus tables, and keeping or dropping rows by id."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Id lists of up to this many rows (8 bytes each) are sent to every executor.
MAX_BROADCAST_IDS = 2_000_000


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The table stored as ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _by_id(rows: DataFrame, ids: DataFrame, key: str, how: str) -> DataFrame:
    ids = ids.select(F.col(key)).distinct()
    return rows.join(F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids, key, how).select(*rows.columns)


def keep_ids(rows: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """Rows whose ``key`` occurs in ``ids``. The ids are counted first: a short list goes
    to every executor, so that no text is shuffled; a longer one is joined by key."""
    return _by_id(rows, ids, key, "left_semi")


def drop_ids(rows: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """Rows whose ``key`` does not occur in ``ids``; see :func:`keep_ids`."""
    return _by_id(rows, ids, key, "left_anti")


def in_slices(batches, rows: int):
    """Up to ``rows`` rows of an Arrow stream at a time. After each batch, memory that Arrow
    keeps for later use is given back: a Python worker outlives its task, and what it holds
    would be missing in the next stage."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
        del batch
        pa.default_memory_pool().release_unused()
