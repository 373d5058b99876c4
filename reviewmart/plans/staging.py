"""Staging: typed users, friend edges, elite years and reviews from raw lines.

Raw lines can be redelivered; every staged table is built from distinct lines.
Lines sharing a natural key are exact copies, so de-duplicating on the key is the
same as on the whole line and hashes far less data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewmart.functions import clean_tokens, parse_int, parse_staged_date

STAGED_TABLES = ("staged_users", "staged_friends", "staged_elite", "staged_reviews")


def distinct_lines(df: DataFrame, cols=None) -> DataFrame:
    """Distinct lines over ``cols`` (all columns by default).

    Lines that share a natural key are exact copies, so projecting the columns a
    job needs, key included, and then taking distinct rows keeps exactly one row
    per key. The hash aggregation behind ``distinct`` removes copies inside each
    task before the shuffle and hashes only the projected bytes."""
    return (df.select(*cols) if cols else df).distinct()


def distinct_users(users: DataFrame, cols=None) -> DataFrame:
    return distinct_lines(users, cols)


def distinct_reviews(reviews: DataFrame, cols=None) -> DataFrame:
    return distinct_lines(reviews, cols)


def stage_users(users: DataFrame) -> DataFrame:
    """One row per user without the packed lists; ``member_since`` typed as a date
    (a bare year gives 1 January, anything unparseable NULL)."""
    cols = [c for c in users.columns if c not in ("friends", "elite")]
    staged = distinct_users(users, cols)
    return staged.withColumn("member_since", parse_staged_date("member_since", bare_year=True))


def stage_friends(users: DataFrame) -> DataFrame:
    """One directed ``(user_id, friend_id)`` edge per listed friend; tokens are trimmed,
    empty tokens and the word ``None`` dropped, repeats, self edges and unknown ids kept."""
    tokens = clean_tokens("friends", drop=("None",))
    return distinct_users(users, ["user_id", "friends"]).select("user_id", F.explode(tokens).alias("friend_id"))


def stage_elite(users: DataFrame) -> DataFrame:
    """One ``(user_id, year)`` row per listed elite year; a token that is not an integer
    gives a NULL year. Split years such as ``20,20`` stay two tokens."""
    lines = distinct_users(users, ["user_id", "elite"])
    tokens = lines.select("user_id", F.explode(clean_tokens("elite")).alias("token"))
    return tokens.select("user_id", parse_int("token", "int").alias("year"))


def stage_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review with its date typed; every other column unchanged."""
    return distinct_reviews(reviews).withColumn("date", parse_staged_date("date"))


def staged_tables(users: DataFrame, reviews: DataFrame) -> dict[str, DataFrame]:
    return {
        "staged_users": stage_users(users),
        "staged_friends": stage_friends(users),
        "staged_elite": stage_elite(users),
        "staged_reviews": stage_reviews(reviews),
    }


def write_staged(users: DataFrame, reviews: DataFrame, target_dir: str) -> dict[str, str]:
    """Writes the four staged tables as Parquet folders under ``target_dir``, each
    replacing what an earlier run left, and returns their paths. The four writes are
    independent jobs submitted together; each job's tasks can be retried."""
    from reviewmart.plans.writes import write_parquet_tables

    tables = staged_tables(users, reviews)
    paths = {name: f"{target_dir.rstrip('/')}/{name}" for name in tables}
    write_parquet_tables(tables, paths, "overwrite")
    return paths


def read_staged(spark, paths: dict[str, str]) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(path) for name, path in paths.items()}


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name`` and ``row_count``, as one lazy union of
    single-row aggregations."""
    frames = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def scan_jdbc_staging(spark, url: str, properties: dict[str, str] | None = None, parts: int = 16,
                      table_names: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """Reads the four staged tables from a database, each split into ``parts`` parallel
    reads by ranges of its user or review id, as the warehouse build's input."""
    from reviewmart.sources.jdbc import id_range_predicates, scan_jdbc

    names = table_names or {}
    keys = {"staged_users": "user_id", "staged_friends": "user_id", "staged_elite": "user_id",
            "staged_reviews": "review_id"}
    return {
        table: scan_jdbc(spark, url, names.get(table, table), properties,
                         predicates=id_range_predicates(key, parts))
        for table, key in keys.items()
    }
