"""Hot keys: a key holding a third of the rows is found, split off, and the split
join returns exactly the rows of the plain join. Ids are made up for the test."""

from __future__ import annotations

import pytest

from reviewmart.operators.joins import hot_keys, skew_safe_join
from tests.compare import spark_rows


@pytest.fixture(scope="module")
def skewed(spark):
    rows = [(f"r{i}", "hot" if i % 3 == 0 else (None if i % 50 == 1 else f"k{i % 97}")) for i in range(6000)]
    big = spark.createDataFrame(rows, "review_id string, business_id string")
    keyed = spark.createDataFrame([("hot", "H")] + [(f"k{i}", f"n{i}") for i in range(0, 97, 2)],
                                  "business_id string, name string")
    return big, keyed


def test_hot_key_is_found(skewed):
    big, _ = skewed
    assert hot_keys(big, "business_id", share=0.2, fraction=0.5) == ["hot"]
    assert hot_keys(big.limit(100), "business_id") == []


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_split_join_equals_plain_join(skewed, how):
    big, keyed = skewed
    split = skew_safe_join(big, keyed, "business_id", how, hot=["hot", "k2"])
    plain = big.join(keyed, "business_id", how)
    assert split.columns == plain.columns
    assert spark_rows(split) == spark_rows(plain)


def test_split_join_detects_by_itself(skewed):
    big, keyed = skewed
    assert spark_rows(skew_safe_join(big, keyed, "business_id", "left")) == spark_rows(
        big.join(keyed, "business_id", "left")
    )


def test_split_on_one_column_of_a_two_column_key(spark):
    # Made-up reviews of users by year; u0 is hot, and its years are looked up.
    rows = [("u0" if i % 3 == 0 else f"u{i % 40}", 2010 + i % 5) for i in range(3000)]
    big = spark.createDataFrame(rows, "user_id string, year int")
    years = spark.createDataFrame([("u0", 2011, True), ("u0", 2013, True), ("u5", 2012, True)],
                                  "user_id string, year int, is_elite boolean")
    split = skew_safe_join(big, years, ["user_id", "year"], "left", ["u0"], split_on="user_id")
    assert spark_rows(split) == spark_rows(big.join(years, ["user_id", "year"], "left"))
