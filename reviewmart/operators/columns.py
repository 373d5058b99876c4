"""Projections, renames, sentinel filters and list explosion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewmart.functions.text import split_tokens


def project_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Selects ``source -> target`` columns under their new names, in mapping order."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Renames columns in place; other columns are kept."""
    return df.withColumnsRenamed(mapping)


def drop_columns(df: DataFrame, cols) -> DataFrame:
    """Drops columns; names that do not exist are ignored."""
    return df.drop(*cols)


def derive_columns(df: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    """Adds or replaces computed columns."""
    return df.withColumns(exprs)


def filter_sentinel(df: DataFrame, col: str, sentinels) -> DataFrame:
    """Removes rows whose value is one of the sentinels; NULL rows are removed too."""
    return df.filter(~F.col(col).isin(*sentinels))


def fill_nulls(df: DataFrame, cols, value=0) -> DataFrame:
    """Replaces NULL with ``value`` in the named columns only."""
    return df.fillna(value, subset=list(cols))


def explode_delimited(df: DataFrame, col: str, out: str, sep: str = ",", trim: bool = True) -> DataFrame:
    """One row per token of a delimited text; NULL gives no row and an empty string
    one empty token. The source column is replaced by ``out``."""
    token = F.explode(split_tokens(col, sep))
    rest = [c for c in df.columns if c != col]
    exploded = df.select(*rest, token.alias(out))
    return exploded.withColumn(out, F.trim(out)) if trim else exploded


def flatten_struct(df: DataFrame, col: str, keep) -> DataFrame:
    """Expands a struct's fields into top-level columns next to the kept columns."""
    return df.select(*keep, f"{col}.*")
