"""Influence, word of mouth, competitors, word search and the enforced load against direct
versions and hand-worked results. All ids and texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pytest

from reviewmart.operators import graph
from reviewmart.operators.blocks import edge_blocks, edge_key, vertex_blocks, vertex_keys
from reviewmart.operators.influence import influence
from reviewmart.plans import competitors, enforced, words
from reviewmart.plans.competitors import nearest_competitor
from reviewmart.plans.social import friend_triangles
from reviewmart.plans.word_of_mouth import word_of_mouth_per_business
from tests.test_plans import physical_plan


def test_influence_equals_a_direct_solution(spark):
    rng, n = random.Random(1), 60
    edges = {(a, 0) for a in range(1, 50)} | {(rng.randrange(50), rng.randrange(n)) for _ in range(150)}
    listed = [*edges, *list(edges)[:20], (3, 3), (4, 999), (999, 4)]  # repeats, oneself, unknown members
    valid = {(a, b) for a, b in edges if a != b}
    names = [sum(a == v for a, _ in valid) for v in range(n)]
    matrix = np.zeros((n, n))
    for a, b in valid:
        matrix[b, a] = 1 / names[a]
    for a in range(n):
        if not names[a]:
            matrix[:, a] = 1 / n
    exact = np.linalg.solve(np.eye(n) - 0.85 * matrix, np.full(n, 0.15))
    users = spark.createDataFrame([(f"u{v}",) for v in [*range(n), 5]], "user_id string")
    links = spark.createDataFrame([(f"u{a}", f"u{b}") for a, b in listed], "src string, dst string")
    found = {r.user_id: r.influence for r in influence(users, links, "user_id").collect()}
    assert len(found) == n and all(abs(found[f"u{v}"] / exact[v] - 1) < 1e-3 for v in range(n))
    assert abs(sum(found.values()) / n - 1) < 1e-6
    assert influence(users.limit(0), links, "user_id").count() == 0


def test_word_of_mouth(spark):
    reviews = [("b1", "ann", 20200101), ("b1", "bob", 20200102), ("b1", "cat", 20200102), ("b1", "bob", 20190101),
               ("b1", "dan", None), ("b2", "ann", 20200105), ("b2", "bob", 20200105), ("b3", "cat", 20200101), ("b3", "cat", 20200109)]
    # Bob lists Ann, so only his later review of b1 follows her; Cat lists herself and Dan, who has no dated review.
    friends = [("bob", "ann"), ("bob", "ann"), ("cat", "cat"), ("cat", "dan"), ("ann", "bob")]
    fact = spark.createDataFrame(reviews, "business_id string, user_id string, date_key int")
    edges = spark.createDataFrame(friends, "user_id string, friend_id string")
    for hot in ([], ["bob"]):
        found = {tuple(r) for r in word_of_mouth_per_business(fact, edges, hot).collect()}
        assert found == {("b1", 4, 2), ("b2", 2, 0), ("b3", 2, 0)}


def kilometres(a, b):
    lat, lon, other_lat, other_lon = map(math.radians, (*a, *b))
    x, y = ([math.cos(p) * math.cos(q), math.cos(p) * math.sin(q), math.sin(p)] for p, q in ((lat, lon), (other_lat, other_lon)))
    return 2 * 6371 * math.asin(min(1, math.dist(x, y) / 2))


def test_competitors_equal_all_pairs(spark):
    rng, rows = random.Random(2), []
    centres = [(0, 180), (-17, -179.99), (90, 0), (-90, 50), (48, 11), (48.01, 11), (-33, 151)]
    for n in range(160):
        lat, lon = rng.choice(centres)
        spread = rng.choice([0, 0.0001, 0.01, 1, 20])
        lat = max(-90.0, min(90.0, lat + rng.uniform(-spread, spread)))
        lon = (lon + rng.uniform(-spread, spread) + 180) % 360 - 180
        rows.append((f"b{n:03}", rng.choice([1, 1, 1, 0]), lat, lon, rng.choice(["A, B", "B,C ", "C", "D, A,A", None, "", f"only {n}"])))
    rows += [("west", 1, 5.0, -180.0, "E"), ("east", 1, 5.0, 180.0, "E"), ("far", 1, 91.0, 0.0, "A"), ("none", 1, None, None, "A"), rows[0]]
    shops = {r[0]: (r[2:4], {t.strip() for t in (r[4] or "").split(",")} - {""}) for r in rows if r[1] == 1 and r[2] is not None and r[2] <= 90}
    found = {r.business_id: r for r in nearest_competitor(spark.createDataFrame(
        rows, "business_id string, is_open long, latitude double, longitude double, categories string")).collect()}
    assert set(found) == set(shops)
    for name, (place, categories) in shops.items():
        others = {other: kilometres(place, there) for other, (there, listed) in shops.items() if other != name and listed & categories}
        if not others:
            assert found[name].competitor_id is None and found[name].distance_km is None
            continue
        assert found[name].distance_km == pytest.approx(min(others.values()), rel=1e-6, abs=1e-6)
        assert others[found[name].competitor_id] == pytest.approx(min(others.values()), rel=1e-6, abs=1e-6)
    assert (found["west"].competitor_id, found["west"].distance_km) == ("east", 0.0)


def test_only_few_searches_are_sent_to_every_executor(spark, monkeypatch):
    joins, within_reach = [], competitors._within_reach

    def planned(*args):
        found = within_reach(*args)
        joins.append("BroadcastHashJoin" in physical_plan(found))
        return found

    monkeypatch.setattr(competitors, "_within_reach", planned)
    monkeypatch.setattr(competitors, "MAX_BROADCAST_SEARCHES", 3)
    shops = spark.createDataFrame([("a", 1, 5.0, 5.0, "A"), ("b", 1, 5.0, 5.0001, "A"), ("c", 1, 5.0, 9.0, "A"), ("d", 1, 80.0, 9.0, "A"), ("e", 1, 1.0, 1.0, None)],
                                  "business_id string, is_open long, latitude double, longitude double, categories string")
    found = {r.business_id: r.competitor_id for r in nearest_competitor(shops).collect()}
    assert found == {"a": "b", "b": "a", "c": "b", "d": "c", "e": None}
    assert joins[0] is False and all(joins[1:]) and len(joins) > 2


def test_words_of_texts(spark):
    (row,) = spark.createDataFrame([("Don't say ÉTÉ2été, ラーメン!", None)], "text string, none string").select(
        words.text_words("text").alias("found"), words.text_words("none").alias("none")).collect()
    assert row.found == ["don", "t", "say", "été", "été", "ラーメン"] and row.none is None


def test_search_index(spark, tmp_path):
    texts = [("r1", "good soup soup"), ("r2", "soup and bread and more bread"), ("r3", "bread"), ("r4", None), ("r5", "soup"), ("r1", "good soup soup")]
    reviews = spark.createDataFrame(texts, "review_id string, text string")
    fact = spark.createDataFrame([("r1",), ("r2",), ("r3",), ("r4",)], "review_id string")  # r5's author is unknown
    for _ in range(2):  # the second run replaces the index
        words.write_word_index(reviews, fact, str(tmp_path))
    found = words.search_index(spark, str(tmp_path), ["Soup", "soup bread", "tea"], k=2).collect()
    mean = (3 + 6 + 1) / 3

    def score(holders, times, length):
        return math.log(1 + (3 - holders + 0.5) / (holders + 0.5)) * times * 2.2 / (times + 1.2 * (0.25 + 0.75 * length / mean))

    assert [(r.search, r["rank"], r.review_id) for r in sorted(found)] == [
        ("Soup", 1, "r1"), ("Soup", 2, "r2"), ("soup bread", 1, "r2"), ("soup bread", 2, "r1")]
    scores = {(r.search, r.review_id): r.score for r in found}
    assert scores["Soup", "r1"] == pytest.approx(score(2, 2, 3))
    assert scores["soup bread", "r2"] == pytest.approx(score(2, 1, 6) + score(2, 2, 6))


def test_rejections_cascade(spark, tmp_path):
    """A location without an address takes its business with it, and that its reviews."""
    def table(rows, schema):
        return spark.createDataFrame(rows, schema)

    tables = {
        "dim_location": table([(1, "a", "p", "c", "s"), (2, None, "p", "c", "s"), (3, "a" * 201, "p", "c", "s")],
                              "location_key long, address string, postal_code string, city string, state string"),
        "dim_date": table([(20200101,)], "date_key int"),
        "dim_user": table([(7, "Ann", None, 1, 1, 1, 1, 1), (8, None, 5, 1, 1, 1, 1, 1), (9, "Bob", 5, 2**31, 1, 1, 1, 1)],
                          "user_key long, first_name string, review_count long, friend_count long, compliment_count long, "
                          "follower_count long, reaction_count long, elite_year_count long"),
        "dim_business": table([(1, 1, 4.0, "x"), (2, 2, 4.0, "x"), (3, 1, None, "x" * 200), (4, 1, 4.0, "x" * 129)],
                              "business_key long, location_key long, stars double, categories string"),
        "fact_checkin": table([(1, 20200101, 3), (2, 20200101, 3), (None, 20200101, 3), (1, 20200102, 1)], "business_key long, date_key int, visit_count long"),
        "fact_review": table([(1, 7, 20200101, 5.0), (2, 7, 20200101, 5.0), (1, 9, 20200101, 5.0), (1, 7, None, 5.0)],
                             "business_key long, user_key long, date_key int, stars double"),
    }
    for _ in range(2):
        counts = {r[0]: tuple(r)[1:] for r in enforced.load_enforced_warehouse(spark, tables, str(tmp_path)).collect()}
    assert counts == {"dim_location": (1, 1, 1, 0), "dim_date": (1, 0, 0, 0), "dim_user": (1, 1, 1, 0), "dim_business": (1, 1, 1, 1),
                      "fact_checkin": (1, 1, 0, 2), "fact_review": (1, 1, 0, 2)}
    rejected = spark.read.parquet(f"{tmp_path}/rejected/fact_review").collect()
    assert {(r.business_key, r.user_key, r.reason) for r in rejected} == {(2, 7, "reference"), (1, 9, "reference"), (1, 7, "null")}


def test_edges_of_a_graph_are_a_few_rows(spark):
    rng = random.Random(5)
    people = vertex_keys(spark.createDataFrame([(f"u{v}",) for v in range(300)], "id string"))
    edges = {(rng.randrange(300), rng.randrange(310)) for _ in range(6000)}  # some end at unknown ones
    links = spark.createDataFrame([(f"u{a}", f"u{b}") for a, b in [*edges, *list(edges)[:50]]], "src string, dst string")
    packed = edge_blocks(vertex_blocks(people), links.select(edge_key("src").alias("src"), edge_key("dst").alias("dst"))).collect()
    assert len(packed) <= 64 and sum(len(r.src) for r in packed) == sum(a != b and b < 300 for a, b in edges)


def test_groups_of_friends_need_no_search_by_edge(spark, monkeypatch):
    def fail(*_):
        raise AssertionError("edges were joined one by one")
    monkeypatch.setattr(graph, "connected_components", fail)
    people = spark.createDataFrame([(f"u{v}",) for v in range(90)], "id string")
    links = spark.createDataFrame([(f"u{a}", f"u{(a * k) % 40 if a < 40 else 40 + (a * k) % 50}") for a in range(90) for k in range(12)], "src string, dst string")
    groups = {}
    for row in graph.grouped_vertices(people, links).collect():
        groups.setdefault(row.group, set()).add(int(row.id[1:]))
    assert sorted(map(len, groups.values())) == [40, 50] and set(range(40)) in groups.values()


def test_triangles_ask_for_a_list_of_friends_at_once(spark):
    names = ["ann", "bob", "cat", "dan", "eve"]
    users = spark.createDataFrame([(u,) for u in names], "user_id string")
    edges = spark.createDataFrame([(a, b) for a in names[:4] for b in names[:4]] + [("eve", "ann")], "user_id string, friend_id string")
    found = friend_triangles(users, edges)
    assert {tuple(r) for r in found.collect()} == {("ann", 4, 3, 0.5), ("bob", 3, 3, 1.0), ("cat", 3, 3, 1.0), ("dan", 3, 3, 1.0), ("eve", 1, 0, None)}
    assert not re.search(r"hashpartitioning\(middle#\w+, high", physical_plan(found))


def test_word_index_names_reviews_by_number(spark, tmp_path):
    reviews = spark.createDataFrame([("r1", "good good tea"), ("r2", "tea"), ("r2", "tea"), ("r3", "..."), ("r4", "no author")], "review_id string, text string")
    words.write_word_index(reviews, reviews.where("review_id != 'r4'").select("review_id").distinct(), str(tmp_path))
    postings = spark.read.parquet(f"{tmp_path}/postings")
    assert "review_id" not in postings.columns and tuple(spark.read.parquet(f"{tmp_path}/totals").first()) == (3, 4)
    found = postings.join(spark.read.parquet(f"{tmp_path}/reviews").drop("length"), "review_key").select("review_id", "word", "times", "length")
    assert {tuple(r) for r in found.collect()} == {("r1", "good", 2, 3), ("r1", "tea", 1, 3), ("r2", "tea", 1, 1)}


def test_friends_reviews_are_looked_up_by_number(spark):
    fact = spark.createDataFrame([("b1", "ann", 20200101)], "business_id string, user_id string, date_key int")
    plan = physical_plan(word_of_mouth_per_business(fact, spark.createDataFrame([("bob", "ann")], "user_id string, friend_id string"), []))
    friends = re.findall(r"hashpartitioning\([^)]*friend_id#\d+(L?)", plan)
    assert friends and all(friends)  # L marks 64-bit numbers
