"""Warehouse invariants: keys do not depend on partitioning or runs, visits equal
check-in tokens, dimensions have one row per natural key, and every fact key
resolves to its dimension."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reviewmart import jobs
from reviewmart.plans.warehouse import Warehouse
from reviewmart.sources.files import read_sources
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def wh(spark, request):
    return Warehouse(read_sources(spark, data_dir(request.param)))


def _keys(df, natural, key):
    return {r[0]: r[1] for r in df.select(natural, key).collect()}


def test_keys_ignore_partitioning_and_runs(spark, wh):
    shuffled = {name: df.repartition(7).sortWithinPartitions(F.rand(3)) for name, df in wh.sources.items()}
    again = Warehouse(shuffled)
    assert _keys(wh.dim_business, "business_id", "business_key") == _keys(again.dim_business, "business_id",
                                                                          "business_key")
    assert _keys(wh.dim_user, "user_id", "user_key") == _keys(again.dim_user, "user_id", "user_key")
    assert _keys(wh.fact_review, "review_id", "review_key") == _keys(again.fact_review, "review_id", "review_key")


def test_visits_equal_checkin_tokens(wh):
    lines = wh.sources["checkins"].distinct().where(F.col("date").isNotNull())
    tokens = lines.agg(F.sum(F.size(F.split("date", ",")))).first()[0]
    assert wh.fact_checkin.agg(F.sum("visit_count")).first()[0] == tokens


def test_one_row_per_natural_key(wh):
    for df, key in ((wh.dim_user, "user_id"), (wh.dim_business, "business_id"), (wh.dim_location, "business_id"),
                    (wh.fact_review, "review_id"), (wh.dim_date, "date_key")):
        assert df.count() == df.select(key).distinct().count()
    for df, key in ((wh.dim_business, "business_key"), (wh.dim_user, "user_key"), (wh.fact_checkin, "checkin_key"),
                    (wh.fact_tip, "tip_key")):
        assert df.count() == df.select(key).distinct().count(), key


def test_every_fact_key_resolves(wh):
    def dangling(fact, col, dim, dim_col):
        refs = fact.where(F.col(col).isNotNull()).select(F.col(col).alias("k"))
        return refs.join(dim.select(F.col(dim_col).alias("k")), "k", "left_anti").count()

    assert dangling(wh.fact_review, "business_key", wh.dim_business, "business_key") == 0
    assert dangling(wh.fact_review, "user_key", wh.dim_user, "user_key") == 0
    assert dangling(wh.fact_review, "date_key", wh.dim_date, "date_key") == 0
    assert dangling(wh.fact_checkin, "business_key", wh.dim_business, "business_key") == 0
    assert dangling(wh.fact_checkin, "date_key", wh.dim_date, "date_key") == 0
    assert dangling(wh.fact_tip, "date_key", wh.dim_date_all_facts, "date_key") == 0
    assert dangling(wh.dim_business, "location_key", wh.dim_location, "location_key") == 0


def test_orphans_reconcile(spark):
    totals = jobs.warehouse_control_totals(spark, data_dir("odd")).first()
    assert totals.total_visits == totals.checkin_tokens
    assert totals.fact_reviews + totals.orphan_reviews == totals.distinct_reviews
