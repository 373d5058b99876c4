"""The refresh of a stored warehouse and the ratings shown to authors, on small rows made up
for the tests."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from reviewmart.plans import refresh
from reviewmart.plans.shown_ratings import rating_shown_to_author


def warehouse(spark, visits, stars):
    """Six small tables; the two facts hold ``visits`` and ``stars``."""
    keyed = {name: spark.createDataFrame([("a", 1)], f"{keys[0]} string, n int") for name, keys in refresh.ROW_KEYS.items()}
    keyed["fact_checkin"] = spark.createDataFrame(visits, "business_id string, date_key int, visit_count long")
    keyed["fact_review"] = spark.createDataFrame(stars, "review_id string, stars double, cool long")
    return keyed


def counts(df):
    return {row[0]: tuple(row)[1:] for row in df.collect()}


def test_refresh_counts_changes_and_survives_a_stop(spark, tmp_path, monkeypatch):
    store = str(tmp_path / "store")
    first = warehouse(spark, [(None, None, 1), (None, 5, 2), ("b", 5, 3)], [("r1", None, 1), ("r2", 2.0, None), ("r3", 1.0, 1)])
    second = warehouse(spark, [(None, None, 1), (None, 5, 4), ("c", 5, 3)], [("r1", 1.0, None), ("r2", 2.0, None), ("r4", 1.0, 1)])
    assert counts(refresh.refresh_warehouse(spark, first, store))["fact_review"] == (3, 0, 0, 0)

    def stop_after_two(tables, paths):
        for name in list(tables)[:2]:
            second[name].limit(0).write.mode("overwrite").parquet(paths[name])
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(refresh, "write_parquet_tables", stop_after_two)
        with pytest.raises(RuntimeError):
            refresh.refresh_warehouse(spark, second, store)
    assert refresh.read_stored(spark, store)["dim_location"].count() == 1

    changes = counts(refresh.refresh_warehouse(spark, second, store))
    assert changes["fact_checkin"] == (1, 1, 1, 1)
    assert changes["fact_review"] == (1, 1, 1, 1)
    assert changes["dim_user"] == (0, 0, 0, 1)
    again = counts(refresh.refresh_warehouse(spark, second, store))
    assert all(row[:3] == (0, 0, 0) for row in again.values()) and again["fact_review"][3] == 3
    for name, stored in refresh.read_stored(spark, store).items():
        assert sorted(map(str, stored.collect())) == sorted(map(str, second[name].collect()))


def test_shown_ratings_equal_a_direct_count(spark):
    rng, start = random.Random(5), datetime(2020, 1, 1)
    reviews, feed = [], []
    for n in range(300):
        # Few distinct seconds, so reviews are often written just when others appear.
        written = start + timedelta(minutes=30 * rng.randrange(60))
        date = rng.choice(["{}", " {} "]).format(written) if n % 20 else rng.choice([None, "", "2020-02-30 10:00:00", "2020-01-01"])
        reviews.append((f"r{n}", rng.choice(["hot", "hot", "b1", "b2"]), rng.choice([None, 1.0, 2.0, 5.0]), date))
        feed += [(f"r{n}", date, written + timedelta(minutes=30 * rng.randrange(-2, 9))) for _ in range(rng.randrange(3))]
    appeared = {}
    for name, _, at in feed:
        appeared[name] = min(at, appeared.get(name, at))
    expected = {}
    for name, business, stars, date in reviews:
        try:
            at = datetime.strptime((date or "").strip(), "%Y-%m-%d %H:%M:%S")
        except ValueError:
            continue
        seen = [s for other, b, s, _ in reviews if other != name and b == business and s and other in appeared and appeared[other] < at]
        expected[name] = (business, stars, len(seen), sum(seen) / len(seen) if seen else None)
    table = spark.createDataFrame(reviews, "review_id string, business_id string, stars double, date string")
    arrivals = spark.createDataFrame(feed, "review_id string, date string, arrived_at timestamp_ntz")
    found = {r[0]: tuple(r)[1:] for r in rating_shown_to_author(table, arrivals).collect()}
    assert found == {name: pytest.approx(row) for name, row in expected.items()}
    assert rating_shown_to_author(table.limit(0), arrivals).count() == 0
    assert all(r.shown_count == 0 for r in rating_shown_to_author(table, arrivals.limit(0)).collect())
