"""The friend graph: degrees, reciprocity, audits, communities and elite years.

Edges are the directed ``(user_id, friend_id)`` rows of the staged friend lists.
Pair questions are answered by grouping each edge under its unordered pair
(``least``, ``greatest``), never by joining the edge list with itself, so a member
with a huge friend list adds rows, not pairs of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewmart.operators.blocks import edge_key, vertex_keys
from reviewmart.operators.graph import grouped_vertices
from reviewmart.operators.influence import influence
from reviewmart.operators.joins import attach_counts, hot_keys, skew_safe_join
from reviewmart.session import checkpointed


def _pairs(edges: DataFrame) -> DataFrame:
    """Unordered pairs of two different users with the number of directions present."""
    distinct = edges.select("user_id", "friend_id").distinct().where(F.col("user_id") != F.col("friend_id"))
    return distinct.groupBy(
        F.least("user_id", "friend_id").alias("user_a"), F.greatest("user_id", "friend_id").alias("user_b")
    ).agg(F.count(F.lit(1)).alias("directions"))


def friend_degree_distribution(user_ids: DataFrame, edges: DataFrame) -> DataFrame:
    """Users per out-degree (friend-list entries, repeats included; 0 when none)."""
    degrees = attach_counts(user_ids.select("user_id").distinct(), edges, "user_id", "degree")
    return degrees.groupBy("degree").agg(F.count(F.lit(1)).alias("user_count"))


def degree_distribution_from_counts(dim_user: DataFrame) -> DataFrame:
    """Users per friend-list length, from the user dimension's ``friend_count`` (which
    counts the same edges, repeats included): one aggregation over one row per user."""
    return dim_user.groupBy(F.col("friend_count").alias("degree")).agg(F.count(F.lit(1)).alias("user_count"))


def reciprocal_friend_pairs(edges: DataFrame) -> DataFrame:
    """Pairs of users who list each other, ``user_a`` before ``user_b`` by bytes."""
    return _pairs(edges).where(F.col("directions") == 2).select("user_a", "user_b")


def audit_friend_edges(edges: DataFrame, user_ids: DataFrame) -> DataFrame:
    """One row of edge counts: all rows, distinct directed pairs, repeats, self edges,
    reciprocal and one-way unordered pairs, and distinct edges to unknown users."""
    directed = edges.groupBy("user_id", "friend_id").agg(F.count(F.lit(1)).alias("mult"))
    known = user_ids.select(F.col("user_id").alias("friend_id")).distinct().withColumn("_known", F.lit(True))
    # A popular member is the friend of very many users: split it off the lookup.
    directed = skew_safe_join(directed, known, "friend_id", "left", hot_keys(edges, "friend_id"))
    edge_stats = directed.agg(
        F.sum("mult").cast("bigint").alias("edge_rows"),
        F.count(F.lit(1)).alias("distinct_edges"),
        F.count_if(F.col("user_id") == F.col("friend_id")).alias("self_edges"),
        F.count_if(F.col("_known").isNull()).alias("dangling_edges"),
    )
    pair_stats = _pairs(edges).agg(
        F.count_if(F.col("directions") == 2).alias("reciprocal_pairs"),
        F.count_if(F.col("directions") == 1).alias("one_way_pairs"),
    )
    # Two single-row aggregates side by side: union them and take each column's value.
    both = edge_stats.unionByName(pair_stats, allowMissingColumns=True)
    cols = ["edge_rows", "distinct_edges", "self_edges", "reciprocal_pairs", "one_way_pairs", "dangling_edges"]
    row = both.agg(*[F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c) for c in cols])
    return row.select(
        "edge_rows",
        "distinct_edges",
        (F.col("edge_rows") - F.col("distinct_edges")).alias("duplicate_rows"),
        "self_edges",
        "reciprocal_pairs",
        "one_way_pairs",
        "dangling_edges",
    )


def friend_components(user_ids: DataFrame, edges: DataFrame) -> DataFrame:
    """Each user's community in the undirected friend graph: the smallest user id of
    its connected component and the component's size. Edges to unknown users are
    ignored; a user without edges is alone."""
    comp = checkpointed(grouped_vertices(user_ids, edges.select(F.col("user_id").alias("src"), F.col("friend_id").alias("dst")), "user_id"))
    sizes = comp.groupBy("group").agg(F.min("id").alias("component_id"), F.count(F.lit(1)).alias("component_size"))
    return skew_safe_join(comp, sizes, "group", "inner", hot_keys(comp, "group")).select(
        F.col("id").alias("user_id"), "component_id", "component_size"
    )


def elite_users_per_year(elite: DataFrame) -> DataFrame:
    """Distinct users listing each elite year (years as written)."""
    return (
        elite.where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(F.count_distinct("user_id").alias("user_count"))
    )


def user_signup_cohorts(dim_user: DataFrame) -> DataFrame:
    """Per sign-up year (NULL for an unknown date): members, their mean review count,
    mean friend-list length and the share with at least one elite year."""
    return dim_user.groupBy(F.year("created_date").cast("int").alias("signup_year")).agg(
        F.count(F.lit(1)).alias("user_count"),
        F.avg("review_count").alias("avg_review_count"),
        F.avg("friend_count").alias("avg_friend_count"),
        (F.count_if(F.col("elite_year_count") > 0) / F.count(F.lit(1))).alias("elite_share"),
    )


def member_influence(user_ids: DataFrame, edges: DataFrame) -> DataFrame:
    """``user_id, influence`` of every member, with a mean of 1; see
    :mod:`reviewmart.operators.influence`. Members whom nobody lists are included."""
    links = edges.select(F.col("user_id").alias("src"), F.col("friend_id").alias("dst"))
    return influence(user_ids, links, "user_id")


def friend_triangles(user_ids: DataFrame, edges: DataFrame) -> DataFrame:
    """``user_id, friend_count, triangle_count, closed_share`` of every member: their friends
    (either lists the other), the pairs of these who are friends with each other, and the
    share of all pairs that they are (NULL with fewer than two friends).

    Each friendship points from the member with fewer friends to the one with more. A triangle
    is then found once, at the member from whom two of its sides leave, and even the most
    popular member has few sides leaving: at most the root of twice the number of friendships.
    Members are 64-bit keys until the end, and what a member asks of a friend is one list."""
    keyed = vertex_keys(user_ids, "user_id")
    users = keyed.select(F.col("key").alias("user_id"))
    pairs = checkpointed(_pairs(edges.select(edge_key("user_id").alias("user_id"), edge_key("friend_id").alias("friend_id"))).select("user_a", "user_b"))
    pairs = skew_safe_join(pairs, users.withColumnRenamed("user_id", "user_a"), "user_a", "left_semi")
    pairs = checkpointed(skew_safe_join(pairs, users.withColumnRenamed("user_id", "user_b"), "user_b", "left_semi"))
    friends = checkpointed(pairs.select(F.explode(F.array("user_a", "user_b")).alias("user_id")).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("friend_count")))
    ranked = pairs
    for side in ("user_a", "user_b"):
        rank = friends.select(F.col("user_id").alias(side), F.struct("friend_count", "user_id").alias(f"rank_{side}"))
        ranked = checkpointed(skew_safe_join(ranked, rank, side))
    low, high = F.least("rank_user_a", "rank_user_b"), F.greatest("rank_user_a", "rank_user_b")
    ranks = ranked.select(low["user_id"].alias("low"), high.alias("high")).groupBy("low").agg(F.sort_array(F.collect_list("high")).alias("highs"))
    sides = checkpointed(ranks.select("low", F.col("highs.user_id").alias("highs")))
    asked = sides.select("low", "highs", F.posexplode("highs").alias("at", "middle")).where(F.col("at") + 1 < F.size("highs")).select(
        "low", "middle", F.slice("highs", F.col("at") + 2, F.size("highs")).alias("highs"))
    closed = asked.join(sides.select(F.col("low").alias("middle"), F.col("highs").alias("own")), "middle").select(
        "low", "middle", F.array_intersect("highs", "own").alias("highs")).where(F.size("highs") > 0)
    corners = F.concat(F.array(*[F.struct(F.col(c).alias("user_id"), F.size("highs").alias("n")) for c in ("low", "middle")]),
                       F.transform("highs", lambda high: F.struct(high.alias("user_id"), F.lit(1).alias("n"))))
    triangles = closed.select(F.inline(corners)).groupBy("user_id").agg(F.sum("n").alias("triangle_count"))
    all_pairs = F.col("friend_count") * (F.col("friend_count") - 1) / 2
    counted = users.join(friends, "user_id", "left").join(triangles, "user_id", "left").fillna(0, ["friend_count", "triangle_count"]).withColumn(
        "closed_share", F.when(F.col("friend_count") > 1, F.col("triangle_count") / all_pairs))
    return counted.withColumnRenamed("user_id", "key").join(keyed, "key").select(F.col("id").alias("user_id"), "friend_count", "triangle_count", "closed_share")
