"""Reports about texts and lists shuffle the numbers they need, not the texts and lists."""

from __future__ import annotations

import re

import pytest

from reviewmart import jobs
from tests.conftest import data_dir
from tests.test_plans import physical_plan


@pytest.mark.parametrize("name", ["review_length_by_stars", "approx_review_length_quantiles", "source_duplicate_lines",
                                  "dim_user", "friend_degree_distribution", "user_signup_cohorts", "key_map"])
def test_no_text_or_list_is_grouped_by(spark, name):
    plan = physical_plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    keys = re.findall(r"hashpartitioning\((.*?), \d+\)", plan)
    assert keys and not [k for k in keys if re.search(r"\b(text|friends|elite)#", k)]
