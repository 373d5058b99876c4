"""Triangles of friends, categories listed together, level shifts and mergeable summaries,
against direct versions. All ids are made up for the tests."""

from __future__ import annotations

import datetime
import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from reviewmart.plans import sketches, social
from reviewmart.plans.businesses import category_associations
from reviewmart.plans.levels import checkin_level_shifts, level_shifts


def test_friend_triangles(spark):
    rng = random.Random(5)
    # u0 is friends with nearly everyone; u58 and u59 have no friends.
    edges = [("u0", f"u{n}") for n in range(1, 58)] + [(f"u{rng.randrange(1, 58)}", f"u{rng.randrange(1, 58)}") for _ in range(150)]
    edges += [("u1", "u1"), ("u1", "unknown"), ("u2", "u0"), edges[3]]
    friends = defaultdict(set)
    for a, b in edges:
        if a != b and b != "unknown":
            friends[a].add(b)
            friends[b].add(a)
    users = spark.createDataFrame([(f"u{n}",) for n in [*range(60), 3]], "user_id string")
    found = {r.user_id: r for r in social.friend_triangles(users, spark.createDataFrame(edges, "user_id string, friend_id string")).collect()}
    assert len(found) == 60
    for user, row in found.items():
        closed = sum(b in friends[a] for a, b in combinations(friends[user], 2))
        n = len(friends[user])
        assert (row.friend_count, row.triangle_count) == (n, closed)
        assert row.closed_share == (pytest.approx(closed / math.comb(n, 2)) if n > 1 else None)


def test_category_associations(spark):
    rng, rows = random.Random(6), []
    for n in range(300):
        listed = [c for c, share in (("Pizza", 0.5), ("Italian", 0.3), ("Bars", 0.2), ("Wine", 0.1), ("Rare", 0.01)) if rng.random() < share]
        rng.shuffle(listed)
        rows.append((f"b{n}", ", ".join(listed + listed[:1]) if listed else rng.choice([None, "", " , "])))
    lists = [frozenset(t.strip() for t in (r[1] or "").split(",") if t.strip()) for r in rows]
    lists = [s for s in lists if s]
    counts = Counter(frozenset(c) for s in lists for k in range(1, len(s) + 1) for c in combinations(s, k))
    n, expected = len(lists), {}
    for items, count in counts.items():
        if len(items) > 1 and count >= 5 and count >= 0.01 * n:
            for category in items:
                confidence = count / counts[items - {category}]
                expected[", ".join(sorted(items - {category})), category] = (count, confidence, confidence / (counts[frozenset([category])] / n))
    businesses = spark.createDataFrame([*rows, rows[0]], "business_id string, categories string")
    found = {(r[0], r[1]): tuple(r)[2:] for r in category_associations(businesses).collect()}
    assert set(found) == set(expected) and len(found) > 10
    assert all(found[key] == pytest.approx(expected[key]) for key in found)
    assert category_associations(businesses.limit(3)).count() == 0


def brute_cost(visits, cuts):
    noise = np.mean(np.diff(visits) ** 2) / 2
    return sum(((s - s.mean()) ** 2).sum() for s in np.split(visits, cuts)) + 3 * noise * math.log(len(visits)) * len(cuts)


def test_level_shifts_are_the_best_cuts():
    rng = np.random.default_rng(7)
    for _ in range(60):
        n = int(rng.integers(2, 11))
        visits = rng.integers(0, 4, n).astype(float) + np.where(np.arange(n) >= rng.integers(0, n), rng.integers(0, 15), 0)
        if (visits == visits[0]).all():
            assert level_shifts(visits) == ()
            continue
        every = [list(c) for k in range(n) for c in combinations(range(1, n), k)]
        least = min(brute_cost(visits, c) for c in every)
        best = min((c for c in every if brute_cost(visits, c) <= least * (1 + 1e-9)), key=lambda c: (len(c), c))
        assert list(level_shifts(visits)) == best


def test_checkin_level_shifts(spark):
    """One business's visits rise for good in May 2021; another's stay as they are."""
    rows = [("rises", (2020 + m // 12) * 10000 + (m % 12 + 1) * 100 + day, 2 + m % 2 if m < 16 else 20 + m % 2) for m in range(30) for day in (3, 9)]
    rows += [("steady", (2020 + m // 12) * 10000 + (m % 12 + 1) * 100 + 5, 6 + m % 2) for m in range(30)]
    rows += [(None, 20200101, 5), ("steady", None, 900)]
    (row,) = checkin_level_shifts(spark.createDataFrame(rows, "business_id string, date_key int, visit_count long")).collect()
    assert tuple(row) == ("rises", datetime.date(2021, 5, 1), 5.0, 41.0)


def test_reviewers_of_trailing_months(spark):
    rng, rows, months = random.Random(8), [], defaultdict(set)
    places = {"b1": ("S", "Town"), "b2": ("S", "Town"), "b3": (None, None)}
    for _ in range(9000):
        business, month, user = rng.choice(["b1", "b1", "b2", "b3"]), rng.choice([0, 1, 5, 11, 12, 13, 30]), int(rng.expovariate(1 / 700))
        rows.append((business, f"u{user}", (2020 + month // 12) * 10000 + (month % 12 + 1) * 100 + rng.randrange(1, 28)))
        months[places[business], month].add(user)
    rows += [("b3", "u1", 20240501), ("b3", "u2", None)]
    months[places["b3"], 52].add(1)
    fact = spark.createDataFrame(rows, "business_id string, user_id string, date_key int")
    businesses = spark.createDataFrame([(b, *p) for b, p in places.items()], "business_id string, state string, city string")
    found = sketches.trailing_reviewers(sketches.reviewer_sketches(fact, businesses)).collect()
    assert len(found) == len(months)
    for r in found:
        month = (r.month.year - 2020) * 12 + r.month.month - 1
        exact = len(set().union(*(users for (place, m), users in months.items() if place == (r.state, r.city) and month - 12 < m <= month)))
        assert abs(r.approx_reviewers - exact) <= max(2, 0.05 * exact)
