"""Jobs that write: reruns replace, appends keep, restarts add nothing twice."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from reviewmart.plans import loads
from reviewmart.plans.staging import STAGED_TABLES
from reviewmart.plans.warehouse import WAREHOUSE_TABLES, Warehouse
from reviewmart.sources.files import read_sources
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def src(spark):
    return read_sources(spark, data_dir("odd"))


def _counts(df):
    return {r.table_name: r.row_count for r in df.collect()}


def test_stage_sources_rerun_replaces(spark, src):
    target = tempfile.mkdtemp(prefix="staged-")
    first = _counts(loads.stage_sources(spark, src["users"], src["reviews"], target))
    second = _counts(loads.stage_sources(spark, src["users"], src["reviews"], target))
    assert set(first) == set(STAGED_TABLES) and first == second
    assert first["staged_users"] == src["users"].select("user_id").distinct().count()


def test_load_warehouse_overwrite_append_and_subset(spark, src):
    wh = Warehouse(src)
    tables = wh.tables(WAREHOUSE_TABLES)
    target = tempfile.mkdtemp(prefix="warehouse-")
    first = _counts(loads.load_warehouse(spark, tables, target))
    assert first == {name: df.count() for name, df in tables.items()}
    assert _counts(loads.load_warehouse(spark, tables, target)) == first
    appended = _counts(loads.load_warehouse(spark, tables, target, only=["dim_user", "fact_review"], mode="append"))
    assert appended == {"dim_user": 2 * first["dim_user"], "fact_review": 2 * first["fact_review"]}
    assert spark.read.parquet(os.path.join(target, "dim_date")).count() == first["dim_date"]
    with pytest.raises(ValueError):
        loads.load_warehouse(spark, tables, target, only=["no_such_table"])


def test_load_order_puts_dimensions_first():
    dims = [i for i, t in enumerate(loads.LOAD_ORDER) if t.startswith("dim_")]
    facts = [i for i, t in enumerate(loads.LOAD_ORDER) if t.startswith("fact_")]
    assert max(dims) < min(facts)


def test_incremental_load_adds_nothing_twice(spark, src):
    target = tempfile.mkdtemp(prefix="review-load-") + "/reviews"
    batches = loads.review_batches(src["reviews"], "first")
    loads.load_review_batch(spark, batches["first-early"], src["businesses"], src["users"], target, "first-early")
    after_first = loads.read_review_table(spark, target).count()
    loads.load_review_batch(spark, batches["first-early"], src["businesses"], src["users"], target, "first-early")
    assert loads.read_review_table(spark, target).count() == after_first
    out = loads.incremental_review_load(spark, src["reviews"], src["businesses"], src["users"], target, "first")
    expected = Warehouse(src).fact_review.count()
    assert out.count() == expected == out.select("review_id").distinct().count()
    assert out.columns == ["review_id", "business_id", "user_id", "stars", "review_date"]


def test_a_second_delivery_adds_to_the_first(spark, src):
    target = tempfile.mkdtemp(prefix="review-load-") + "/reviews"
    half = F.crc32("review_id") % 2 == 0
    args = (src["businesses"], src["users"], target)
    first = loads.incremental_review_load(spark, src["reviews"].where(half), *args, "monday").count()
    both = loads.incremental_review_load(spark, src["reviews"].where(~half), *args, "tuesday").count()
    assert 0 < first < both == Warehouse(src).fact_review.count()


def test_restart_after_a_stop_part_way(spark, src):
    # A stop part way leaves the late batch's folder with some rows and with
    # uncommitted task files; loading the batch again gives the full result.
    target = tempfile.mkdtemp(prefix="review-load-") + "/reviews"
    batches = loads.review_batches(src["reviews"], "first")
    loads.load_review_batch(spark, batches["first-early"], src["businesses"], src["users"], target, "first-early")
    partial = batches["first-late"].limit(5)
    loads.load_review_batch(spark, partial, src["businesses"], src["users"], target, "first-late")
    stale = os.path.join(target, "batch=first-late", "_temporary", "0", "task_0")
    os.makedirs(stale, exist_ok=True)
    with open(os.path.join(stale, "part-unfinished.parquet"), "wb") as f:
        f.write(b"unfinished")
    out = loads.incremental_review_load(spark, src["reviews"], src["businesses"], src["users"], target, "first")
    assert out.count() == out.select("review_id").distinct().count() == Warehouse(src).fact_review.count()


def test_quarantine_splits_every_review_once(spark, src):
    base = tempfile.mkdtemp(prefix="validated-")
    bad = loads.quarantine_bad_reviews(
        spark, src["reviews"], src["businesses"], src["users"], f"{base}/valid", f"{base}/quarantine"
    )
    valid = spark.read.parquet(f"{base}/valid")
    assert valid.columns == src["reviews"].columns
    ids = valid.select("review_id").unionByName(bad.select("review_id"))
    distinct = src["reviews"].select("review_id").distinct().count()
    assert ids.count() == ids.distinct().count() == distinct
    reasons = {r.reason for r in bad.select("reason").distinct().collect()}
    assert reasons <= {"bad_date", "bad_stars", "unknown_business", "unknown_user"}
    assert valid.where(F.col("stars").isNull()).count() == 0


def test_tip_csv_round_trip_keeps_every_value(spark, src):
    path = tempfile.mkdtemp(prefix="tips-csv-") + "/tips"
    back = loads.tip_csv_round_trip(spark, src["tips"], path)
    assert back.exceptAll(src["tips"]).count() == 0 and src["tips"].exceptAll(back).count() == 0
