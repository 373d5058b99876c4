"""Physical plans of the lazy jobs stay on Spark's scalable operators: no cartesian or
nested-loop joins, no Python evaluation, no window over a whole table in one
partition, and column pruning into the review scan."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from reviewmart import jobs
from reviewmart.sources.files import read_sources
from tests.conftest import data_dir

# Jobs that write or train run actions while they are built; the rest are lazy plans.
WRITING_OR_TRAINING = {
    "scan_tip_csv", "stage_sources", "build_warehouse", "load_warehouse", "incremental_review_load",
    "quarantine_bad_reviews", "friend_components", "review_star_predictor", "business_recommendations",
}
LAZY_JOBS = sorted(
    name for name in dir(jobs)
    if not name.startswith("_") and callable(getattr(jobs, name)) and getattr(jobs, name).__module__ == jobs.__name__
    and name not in WRITING_OR_TRAINING and not name.startswith("stream_")
)
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas")
# dense keys number ranges with a window over a table of one row per range partition.
BOUNDED_GLOBAL_WINDOWS = {"dense_business_keys"}


# Operators that may read a single-partition exchange: they only ever receive one
# partial row (or a fixed number of rows) from each task.
SINGLE_PARTITION_OK = {"HashAggregate", "ObjectHashAggregate", "SortAggregate", "TakeOrderedAndProject",
                       "GlobalLimit"}


def single_partition_consumers(plan: str) -> list[str]:
    """The operator directly above every ``Exchange SinglePartition`` in a plan."""
    lines = plan.splitlines()
    found = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" not in line:
            continue
        depth = len(line) - len(line.lstrip(" :+-"))
        for above in reversed(lines[:i]):
            if len(above) - len(above.lstrip(" :+-")) < depth:
                found.append(re.match(r"[ :+\-]*\(?\d*\)?\s*(\w+)", above).group(1))
                break
    return found


def test_single_partition_check_finds_a_global_window(spark):
    plan = physical_plan(jobs.dense_business_keys(spark, data_dir("sf0.001")))
    assert set(single_partition_consumers(plan)) - SINGLE_PARTITION_OK


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("simple")
    return out.getvalue()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_plan_uses_scalable_operators(spark, name, tmp_path):
    folder = data_dir("sf0.001")
    # This job takes the tables of a delivery and the folder of the stored warehouse.
    given = (read_sources(spark, folder), str(tmp_path)) if name == "refresh_stored_warehouse" else (folder,)
    plan = physical_plan(getattr(jobs, name)(spark, *given))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"
    if name not in BOUNDED_GLOBAL_WINDOWS:
        for parent in single_partition_consumers(plan):
            assert parent in SINGLE_PARTITION_OK, f"{name} gathers rows into one task for {parent}"


def test_review_fact_does_not_read_review_text(spark):
    plan = physical_plan(jobs.fact_review(spark, data_dir("sf0.001")))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "review_id" in line]
    assert scans and all("text" not in line.split("ReadSchema:")[-1] for line in scans)


def test_top_k_limits_rows_before_its_shuffle(spark):
    plan = physical_plan(jobs.top_businesses_per_location(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan
