"""Queries whose result SQL cannot state exactly: approximations are checked against
exact answers within their error bounds, communities against a union-find, the
models against their quality bars, and dense keys and attribute maps against
direct computations."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from reviewmart import jobs
from reviewmart.plans.learning import held_out
from tests.compare import spark_rows
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request):
    return data_dir(request.param)


def test_approx_distinct_reviewers_within_bound(spark, folder):
    approx = jobs.approx_distinct_reviewers_per_city(spark, folder).toPandas()
    mart = jobs.review_datamart(spark, folder)
    exact = mart.groupBy("state", "city").agg(F.count_distinct("user_id").alias("exact")).toPandas()
    both = approx.merge(exact, on=["state", "city"], how="outer")
    assert both["approx_reviewers"].notna().all() and both["exact"].notna().all()
    err = (both["approx_reviewers"] - both["exact"]).abs()
    ok = (err <= 0.05 * both["exact"]) | ((both["exact"] < 40) & (err <= 2))
    assert ok.all()


def _same(series, value):
    return series.isna() if pd.isna(value) else series == value


def test_approx_median_stars_rank_bound(spark, folder):
    approx = jobs.approx_median_stars_per_city(spark, folder).toPandas()
    mart = jobs.review_datamart(spark, folder).where(F.col("stars").isNotNull()).toPandas()
    for _, row in approx.iterrows():
        group = mart[_same(mart.state, row.state) & _same(mart.city, row.city)]
        n = len(group)
        assert n == row.n
        assert (group.stars < row.median_stars).sum() <= 0.51 * n
        assert (group.stars <= row.median_stars).sum() >= 0.49 * n


def test_approx_length_quantiles_rank_bound(spark, folder):
    approx = jobs.approx_review_length_quantiles(spark, folder).toPandas()
    reviews = pd.read_parquet(f"{folder}/reviews.parquet").drop_duplicates("review_id")
    reviews = reviews[reviews.text.notna()]
    reviews["length"] = reviews.text.map(len)
    for _, row in approx.iterrows():
        group = reviews[reviews.stars.isna()] if pd.isna(row.stars) else reviews[reviews.stars == row.stars]
        n = len(group)
        assert n == row.n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert (group.length < row[col]).sum() <= (q + 0.01) * n
            assert (group.length <= row[col]).sum() >= (q - 0.01) * n


def _union_find_components(users, edges):
    parent = {u: u for u in users}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a in parent and b in parent:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for u in users:
        members.setdefault(find(u), []).append(u)
    out = {}
    for group in members.values():
        smallest = min(group, key=lambda s: s.encode())
        for u in group:
            out[u] = (smallest, len(group))
    return out


def test_friend_components_match_union_find(spark, folder):
    got = {r.user_id: (r.component_id, r.component_size) for r in jobs.friend_components(spark, folder).collect()}
    users = [r.user_id for r in jobs.stage_users(spark, folder).select("user_id").collect()]
    edges = [(r.user_id, r.friend_id) for r in jobs.stage_friends(spark, folder).collect()]
    assert got == _union_find_components(users, edges)


def test_friend_components_with_split_hot_members(spark):
    folder = data_dir("sf0.1")
    got = {r.user_id: (r.component_id, r.component_size) for r in jobs.friend_components(spark, folder).collect()}
    users = [r.user_id for r in jobs.stage_users(spark, folder).select("user_id").collect()]
    edges = [(r.user_id, r.friend_id) for r in jobs.stage_friends(spark, folder).collect()]
    assert got == _union_find_components(users, edges)


def test_friend_components_on_a_long_chain(spark):
    # A path of 300 users (made up for the test) needs many propagation rounds
    # without pointer jumping.
    from reviewmart.plans.social import friend_components

    ids = [f"u{i:04d}" for i in range(300)]
    users = spark.createDataFrame([(u,) for u in ids] + [("lonely",)], "user_id string")
    edges = spark.createDataFrame([(ids[i + 1], ids[i]) for i in range(299)], "user_id string, friend_id string")
    rows = friend_components(users, edges).collect()
    comp = {r.user_id: (r.component_id, r.component_size) for r in rows}
    assert all(comp[u] == ("u0000", 300) for u in ids)
    assert comp["lonely"] == ("lonely", 1)


def test_dense_keys_are_byte_order_positions(spark, folder):
    keys = jobs.dense_business_keys(spark, folder).toPandas()
    ids = sorted(set(pd.read_parquet(f"{folder}/businesses.parquet").business_id), key=lambda s: s.encode())
    assert dict(zip(keys.business_id, keys.business_key)) == {b: i + 1 for i, b in enumerate(ids)}


def test_dense_keys_with_many_ranges(spark):
    from reviewmart.operators.keys import dense_keys

    # Made-up ids with mixed case, repeats and a NULL.
    ids = [f"{c}{i}" for i in range(50) for c in "aBz"] + ["aB1", None]
    df = spark.createDataFrame([(x,) for x in ids], "id string")
    out = {r.id: r.key for r in dense_keys(df, "id", "key", num_ranges=7).collect()}
    expected = sorted({x for x in ids if x is not None}, key=lambda s: s.encode())
    assert out == {x: i + 1 for i, x in enumerate(expected)}


def test_star_predictor_beats_mean_by_a_fifth(spark, folder):
    predicted = jobs.review_star_predictor(spark, folder)
    facts = jobs.fact_review_with_text(spark, folder).where(F.col("stars").isNotNull() & F.col("text").isNotNull())
    mean = facts.where(~held_out("review_id")).agg(F.avg("stars")).first()[0]
    test = facts.where(held_out("review_id")).select("review_id", "stars")
    joined = test.join(predicted, "review_id", "left")
    row = joined.agg(
        F.count(F.lit(1)).alias("n"),
        F.count("predicted_stars").alias("predicted"),
        F.avg(F.abs(F.col("predicted_stars") - F.col("stars"))).alias("mae"),
        F.avg(F.abs(F.lit(mean) - F.col("stars"))).alias("base"),
        F.min("predicted_stars").alias("lo"),
        F.max("predicted_stars").alias("hi"),
    ).first()
    assert row.n == row.predicted == predicted.count()
    assert 1 <= row.lo and row.hi <= 5
    assert row.mae <= 0.8 * row.base


def test_recommendations_are_unreviewed_and_complete(spark, folder):
    k = 10
    recs = jobs.business_recommendations(spark, folder).toPandas()
    facts = jobs.fact_review(spark, folder).where(F.col("stars").isNotNull()).toPandas()
    reviewed = set(zip(facts.user_id, facts.business_id))
    assert not any((u, b) in reviewed for u, b in zip(recs.user_id, recs.business_id))
    n_items = facts.business_id.nunique()
    per_user = facts.groupby("user_id").business_id.nunique()
    counts = recs.groupby("user_id").size()
    for user, m in per_user.items():
        assert counts.get(user, 0) == min(k, n_items - m)
    for _, group in recs.groupby("user_id"):
        assert sorted(group["rank"]) == list(range(1, len(group) + 1))
        assert group.sort_values("rank").predicted_stars.is_monotonic_decreasing


def test_degree_distribution_from_edges_equals_from_counts(spark, folder):
    from reviewmart.plans.social import friend_degree_distribution

    by_edges = friend_degree_distribution(jobs.stage_users(spark, folder), jobs.stage_friends(spark, folder))
    assert spark_rows(by_edges) == spark_rows(jobs.friend_degree_distribution(spark, folder))


def test_star_model_shuffled_lexicon_gives_the_same_predictions(spark, monkeypatch):
    from reviewmart.plans import learning

    facts = jobs.fact_review_with_text(spark, data_dir("odd"))
    broadcast = {r.review_id: r.predicted_stars for r in learning.review_star_predictor(facts).collect()}
    monkeypatch.setattr(learning, "MAX_BROADCAST_WORDS", 0)
    shuffled = {r.review_id: r.predicted_stars for r in learning.review_star_predictor(facts).collect()}
    assert broadcast == shuffled
