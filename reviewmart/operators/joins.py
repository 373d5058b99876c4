"""Key lookups and child counts.

All joins are single-column equi-joins that Spark plans itself. Adaptive query
execution turns a join into a broadcast only after measuring the built side at
run time, and splits a partition that a hot key has made much larger than the
rest. Counts are aggregated before they are joined, so a parent with a huge
number of children contributes one row to the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hot rows are dealt over this many join keys.
DEALT_OVER = 9973


def attach_counts(parent: DataFrame, child: DataFrame, key: str, out: str, child_key: str | None = None) -> DataFrame:
    """Adds the number of child rows per parent key, 0 when there are none."""
    counts = child.groupBy(F.col(child_key or key).alias(key)).agg(F.count(F.lit(1)).alias(out))
    return parent.join(counts, key, "left").fillna(0, subset=[out])


def lookup_key_left(fact: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Adds the keys of a key map, keeping unmatched fact rows with NULL keys."""
    return fact.join(keys, on, "left")


def lookup_key_inner(fact: DataFrame, keys: DataFrame, on: str, hot=None) -> DataFrame:
    """Adds the keys of a key map, dropping fact rows that have no match. Hot keys (given,
    or found in ``fact``) are split off as in :func:`skew_safe_join`."""
    return skew_safe_join(fact, keys, on, "inner", hot)


def hot_keys(df: DataFrame, col: str, share: float = 0.01, fraction: float = 0.05, seed: int = 17,
             min_sample: int = 1000) -> list:
    """Values of ``col`` that hold at least ``share`` of a sample of ``df``'s rows.

    At most ``1/share`` values can qualify, so the list is small whatever the data
    size. A sample with fewer than ``min_sample`` rows says nothing reliable and
    yields no hot key (the join then simply runs unsplit)."""
    return hot_keys_by_column(df, [col], share, fraction, seed, min_sample)[col]


def hot_keys_by_column(df: DataFrame, cols, share: float = 0.01, fraction: float = 0.05, seed: int = 17,
                       min_sample: int = 1000) -> dict[str, list]:
    """:func:`hot_keys` of several columns from one sample: the sampled columns are
    unpivoted into (column, value) pairs and counted in a single aggregation."""
    cols = list(cols)
    sample = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).sample(fraction=fraction, seed=seed)
    total = sample.count()
    out = {c: [] for c in cols}
    if total < min_sample:
        return out
    pairs = sample.unpivot([], cols, "column", "value").where(F.col("value").isNotNull())
    counts = pairs.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= share * total)
    for row in counts.select("column", "value").collect():
        out[row[0]].append(row[1])
    return out


def _deal(df: DataFrame, keys) -> Column:
    """A number from 1 to ``DEALT_OVER`` for each row, from its columns besides ``keys``. It
    depends on nothing else, such as the order of rows, so a task that is repeated after a
    lost executor deals its rows as before. Rows that are equal in all columns stay together."""
    others = [F.col(f"`{f.name}`") for f in df.schema if f.name not in keys and "map<" not in f.dataType.simpleString()]
    return (F.pmod(F.xxhash64(*others or [F.lit(0)]), F.lit(DEALT_OVER)) + 1).cast("int")


def skew_safe_join(big: DataFrame, keyed: DataFrame, on, how: str = "inner", hot=None,
                   split_on: str | None = None) -> DataFrame:
    """Joins ``keyed`` (at most one row per key, such as a dimension or a key set) into
    ``big``, reading ``big`` once and keeping hot keys out of any single task.

    The hot keys' rows of ``keyed`` (at most one row per hot key, so as few as the hot
    list) are broadcast. The shuffled join that serves all other keys then deals the hot
    rows of ``big``, which need nothing more from it, evenly over its tasks: its second
    join column is 0 in ``keyed`` and a number made from their other columns in hot rows. ``how`` is inner,
    left, left_semi or left_anti. For a join on several columns, ``split_on`` names the
    column whose hot values are meant (its first column by default); ``keyed`` must then
    hold a bounded number of rows per value of that column."""
    keys = [on] if isinstance(on, str) else list(on)
    column = split_on or keys[0]
    hot = hot_keys(big, column) if hot is None else list(hot)
    if not hot:
        return big.join(keyed, on, how)
    semi = how in ("left_semi", "left_anti")
    carried = [] if semi else [c for c in keyed.columns if c not in keys]
    keyed = keyed.select(*keys).distinct() if semi else keyed
    is_hot = F.coalesce(F.col(column).isin(hot), F.lit(False))
    row = F.struct(F.lit(True).alias("_found"), *carried)
    hot_side = keyed.where(is_hot).select(*keys, row.alias("_hot"))
    cold_side = keyed.where(~is_hot).select(*keys, row.alias("_cold"), F.pmod(F.hash(column), F.lit(1)).alias("_deal"))
    deal = F.when(is_hot, _deal(big, keys)).otherwise(0)
    joined = big.join(F.broadcast(hot_side), keys, "left").withColumn("_deal", deal).join(
        cold_side, [*keys, "_deal"], "left")
    match = F.coalesce("_hot", "_cold")
    if how == "left_anti":
        joined = joined.where(match.isNull())
    elif how != "left":
        joined = joined.where(match.isNotNull())
    others = [c for c in big.columns if c not in keys]
    return joined.select(*keys, *others, *[match[c].alias(c) for c in carried])


def keep_known(df: DataFrame, col: str, known: DataFrame, known_col: str | None = None, hot=None) -> DataFrame:
    """Keeps rows whose ``col`` occurs in ``known`` (a semi join; duplicates in
    ``known`` never multiply rows). Hot keys (given, or found in ``df``) are split
    off as in :func:`skew_safe_join`."""
    ref = known.select(F.col(known_col or col).alias(col))
    return skew_safe_join(df, ref, col, "left_semi", hot)


def null_unknown(df: DataFrame, col: str, known: DataFrame, known_col: str | None = None, hot=None) -> DataFrame:
    """Replaces ``col`` with NULL where its value does not occur in ``known``."""
    flag = "_known"
    ref = known.select(F.col(known_col or col).alias(col)).distinct().withColumn(flag, F.lit(True))
    joined = skew_safe_join(df, ref, col, "left", hot)
    return joined.withColumn(col, F.when(F.col(flag), F.col(col))).drop(flag)
