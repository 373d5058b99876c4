"""Relational database source and sinks over JDBC.

Reads are split into parallel ranges of a numeric column so that no single task
pulls a whole table; writes are batched inserts from every partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10000,
    predicates: list[str] | None = None,
) -> DataFrame:
    """Reads a whole table. With ``partition_column`` and bounds, ``num_partitions``
    tasks each read one range of that numeric column in parallel; values outside the
    bounds are still read, by the first and last ranges. With ``predicates`` (disjoint
    WHERE conditions covering every row, such as :func:`id_range_predicates`), each
    condition is read by its own task."""
    if predicates:
        props = {"fetchsize": str(fetch_size), **(properties or {})}
        return spark.read.jdbc(url, table, predicates=predicates, properties=props)
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("fetchsize", fetch_size)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or num_partitions is None:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    return reader.load()


# Characters of the natural ids, in byte order.
ID_ALPHABET = "-0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ_abcdefghijklmnopqrstuvwxyz"


def id_range_predicates(column: str, parts: int) -> list[str]:
    """Disjoint WHERE conditions that split a text id column into ``parts`` ranges by
    first character (byte order), plus one for ids outside the id alphabet or NULL,
    so that together they cover every row exactly once. The database must compare the
    column in byte order (a binary or ``C`` collation), as Spark does."""
    parts = max(1, min(parts, len(ID_ALPHABET)))
    step = len(ID_ALPHABET) / parts
    bounds = [ID_ALPHABET[round(i * step)] for i in range(1, parts)]
    conditions, low = [], None
    for high in bounds + [None]:
        terms = [f"{column} >= '{low}'"] if low else [f"{column} >= '{ID_ALPHABET[0]}'"]
        terms.append(f"{column} < '{high}'" if high else f"{column} <= '{ID_ALPHABET[-1]}~'")
        conditions.append(" AND ".join(terms))
        low = high
    conditions.append(f"{column} IS NULL OR {column} < '{ID_ALPHABET[0]}' OR {column} > '{ID_ALPHABET[-1]}~'")
    return conditions


def _write(df: DataFrame, url: str, table: str, mode: str, properties, batch_size: int) -> None:
    writer = df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
    writer = writer.option("batchsize", batch_size)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def append_jdbc(df: DataFrame, url: str, table: str, properties=None, batch_size: int = 10000) -> None:
    """Appends rows to a database table."""
    _write(df, url, table, "append", properties, batch_size)


def overwrite_jdbc(df: DataFrame, url: str, table: str, properties=None, batch_size: int = 10000) -> None:
    """Replaces a database table's rows, keeping its definition (``truncate``)."""
    props = {"truncate": "true", **(properties or {})}
    _write(df, url, table, "overwrite", props, batch_size)
