"""Datamarts are registered as named views that SQL users can query."""

from __future__ import annotations

import pytest

from reviewmart import jobs
from tests.conftest import data_dir


@pytest.mark.parametrize("job, view", [("review_datamart", "review_mart"), ("checkin_datamart", "checkin_mart"),
                                       ("tip_datamart", "tip_mart")])
def test_mart_is_queryable_by_name(spark, job, view):
    df = getattr(jobs, job)(spark, data_dir("odd"))
    assert spark.sql(f"SELECT count(*) FROM {view}").first()[0] == df.count()
    assert spark.table(view).columns == df.columns


def test_sql_over_the_review_mart(spark):
    jobs.review_datamart(spark, data_dir("odd"))
    rows = spark.sql(
        "SELECT state, city, count(*) AS n FROM review_mart WHERE year IS NOT NULL GROUP BY state, city"
    ).collect()
    assert sum(r.n for r in rows) == spark.sql("SELECT count(*) FROM review_mart WHERE year IS NOT NULL").first()[0]
