"""Every query that has expected-result SQL returns exactly the SQL's rows, at two scales
and on the deliberately dirty copy of the tables."""

from __future__ import annotations

import pytest

from reviewmart import jobs
from reviewmart.oracle import oracle_queries
from tests.compare import assert_same, duckdb_connection
from tests.conftest import data_dir

QUERIES = oracle_queries()


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def dataset(request):
    folder = data_dir(request.param)
    return folder, duckdb_connection(folder)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_expected_sql(spark, dataset, name):
    folder, con = dataset
    df = getattr(jobs, name)(spark, folder)
    assert_same(df, con, QUERIES[name], name)


# At the largest scale the hot-key split of the fact-to-dimension joins takes effect.
SPLIT_JOIN_QUERIES = ["fact_review", "fact_tip", "fact_checkin", "review_datamart", "checkin_datamart",
                      "tip_datamart", "top_businesses_per_location", "visitors_per_location", "check_foreign_keys",
                      "audit_friend_edges", "quarantine_bad_reviews", "incremental_review_load"]


@pytest.fixture(scope="module")
def largest():
    folder = data_dir("sf0.1")
    return folder, duckdb_connection(folder)
