"""File sources and sinks with explicit schemas (no inference pass over the data)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from reviewmart.schemas import REVIEW_FEED_SCHEMA, SOURCE_SCHEMAS


def read_source(spark: SparkSession, source_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Reads one raw source table (``businesses``, ``checkins``, ``users``, ``reviews``
    or ``tips``) or the ``review_feed``, stored as ``<source_dir>/<name>.<fmt>`` with its explicit schema."""
    schema = REVIEW_FEED_SCHEMA if name == "review_feed" else SOURCE_SCHEMAS[name]
    path = f"{source_dir.rstrip('/')}/{name}.{fmt}"
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "json":
        return scan_json(spark, path, schema)
    if fmt == "csv":
        return scan_csv(spark, path, schema)
    raise ValueError(f"unsupported source format {fmt!r}")


def read_sources(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """All five raw source tables of a folder, by name."""
    return {name: read_source(spark, source_dir, name, fmt) for name in SOURCE_SCHEMAS}


def scan_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """JSON lines with a fixed schema, nested structs included. Fields absent from a
    line are NULL; a line that does not parse keeps its columns NULL."""
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)


def write_json(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Writes JSON lines, keeping NULL fields so every line names every column."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)


# CSV dialect of the tips file: every field in double quotes, quotes inside doubled,
# NULL as an empty unquoted field, records free to span lines. Spark's CSV reader
# turns an empty quoted field into its ``emptyValue``; a marker that cannot occur in
# text keeps it apart from NULL until it is mapped back to the empty string.
_EMPTY_MARKER = "\u0000"
_CSV_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",  # else the first line break found, perhaps inside a text, would set it
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": _EMPTY_MARKER,
    "mode": "PERMISSIVE",
}


def scan_csv(spark: SparkSession, path: str, schema: StructType, header: bool = False) -> DataFrame:
    """Headerless CSV whose fields are named and typed by position from ``schema``.
    Quoted commas, doubled quotes, white space and line breaks inside a field are
    kept; an unquoted empty field is NULL and an empty quoted field an empty string."""
    reader = spark.read.schema(schema)
    for key, value in _CSV_OPTIONS.items():
        reader = reader.option(key, value)
    df = reader.option("header", str(header).lower()).csv(path)
    restored = {
        f.name: F.when(F.col(f.name) == _EMPTY_MARKER, F.lit("")).otherwise(F.col(f.name))
        for f in schema.fields
        if isinstance(f.dataType, StringType)
    }
    return df.withColumns(restored)


def csv_line(cols) -> Column:
    """One CSV record of the dialect above: each value quoted with inner quotes doubled,
    NULL as an empty unquoted field, values joined with commas."""
    quoted = [
        F.coalesce(F.concat(F.lit('"'), F.replace(F.col(c).cast("string"), F.lit('"'), F.lit('""')), F.lit('"')),
                   F.lit(""))
        for c in cols
    ]
    return F.concat_ws(",", *quoted)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Writes headerless CSV in the dialect :func:`scan_csv` reads. Records are built
    with column expressions and written as text, because Spark's CSV writer cannot
    quote every field while leaving NULL unquoted."""
    df.select(csv_line(df.columns).alias("value")).write.mode(mode).text(path)
