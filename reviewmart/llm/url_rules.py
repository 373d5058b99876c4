"""URL filtering by host and path rules, as a sort-merge range join.

A rule holds for its host and every subdomain, when the URL's path starts with the rule's
path; of several, the longest decides. Hosts are written with their labels reversed
(``www.example.com`` becomes ``com.example.www.``), so that the keys a rule covers form one
interval of the sorted keys. A URL is looked up once for each number of host labels that
the rules use, with its host cut to so many labels.

Rules and lookups are sorted together over range partitions. A sweep in key order keeps
the stack of open rules: for each key length among the rules, the one opened last, which
is still open if the lookup's key starts with it. What is open at the start of a partition
comes from the partitions before it. Lookups of one busy host are spread over partitions
like any others, because ties are ordered by id.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewmart.llm.tables import read_table
from reviewmart.session import checkpointed

#: Rules as (host and path, verdict).
DEFAULT_RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, A to Z lower-cased;
    empty for NULL or a URL without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty where the host is unknown."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\.", -1))


def _key(labels: Column, path: Column) -> Column:
    return F.concat(F.array_join(labels, "."), F.lit("."), path)


def match_url_rules(urls: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
                    default: str = "allow") -> DataFrame:
    """One row per URL: ``(id_col, host, path, rule, verdict)``.

    ``rules`` has ``rule`` (host and path, such as ``example.com/en/``) and ``verdict``; of
    repeated rules one is used. Without a matching rule, ``rule`` is NULL and the verdict is
    ``default``. Ids must be unique; an empty table gives an empty result."""
    host = F.substring_index("rule", "/", 1)
    labels = _labels(F.translate(host, string.ascii_uppercase, string.ascii_lowercase))
    opened = rules.where(F.col("rule").isNotNull()).select(
        _key(labels, F.expr("substring(rule, length(substring_index(rule, '/', 1)) + 1)")).alias("key"),
        "rule", F.col("verdict").alias("rule_verdict"), F.size(labels).alias("depth"))
    # Two short lists: host names have at most 127 labels and URLs a few thousand characters.
    depths = sorted(r[0] for r in opened.select("depth").distinct().collect())
    lengths = sorted(r[0] for r in opened.select(F.length("key")).distinct().collect())

    parts = urls.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    labels = _labels(F.col("host"))
    cuts = F.filter(F.array(*map(F.lit, depths)).cast("array<int>"), lambda depth: depth <= F.size(labels))
    lookups = parts.select("*", F.explode_outer(cuts).alias("depth")).select(
        _key(F.slice(labels, 1, F.coalesce("depth", F.lit(1))), F.col("path")).alias("key"), "id", "host", "path")

    events = opened.drop("depth").unionByName(lookups, allowMissingColumns=True)
    ranged = checkpointed(events.repartitionByRange("key", "id").withColumn("part", F.spark_partition_id()))
    rule = F.struct("key", "rule", "rule_verdict")
    newest = {f"open{n}": F.max(F.when(F.col("rule").isNotNull() & (F.length("key") == n), rule)) for n in lengths}

    if not lengths:
        decided = ranged.select("id", "host", "path", F.lit(None).cast("struct<n:int,rule:string,verdict:string>").alias("best"))
    else:
        before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        ends = ranged.groupBy("part").agg(*[c.alias(name) for name, c in newest.items()])  # a row per partition
        carried = ends.select("part", *[F.max(name).over(before).alias(f"carried_{name}") for name in newest])
        sweep = Window.partitionBy("part").orderBy("key", "id").rowsBetween(Window.unboundedPreceding, 0)
        swept = ranged.select("*", *[c.over(sweep).alias(name) for name, c in newest.items()]).where("rule IS NULL")
        stack = [F.coalesce(name, f"carried_{name}") for name in newest]
        fitting = [F.when(F.startswith(F.col("key"), top["key"]), F.struct(
            F.length(top["rule"]).alias("n"), top["rule"].alias("rule"), top["rule_verdict"].alias("verdict")))
            for top in stack]
        best = F.array_max(F.array(*fitting))
        decided = swept.join(F.broadcast(carried), "part").select("id", "host", "path", best.alias("best"))
    return decided.groupBy("id").agg(F.first("host").alias("host"), F.first("path").alias("path"), F.max("best").alias("best")).select(
        F.col("id").alias(id_col), "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def page_url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL under the default rules."""
    rules = spark.createDataFrame(DEFAULT_RULES, "rule string, verdict string")
    return match_url_rules(read_table(spark, source_dir, "pages"), rules)
