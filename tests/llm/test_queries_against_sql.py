"""Test that corpus jobs with a reference SQL query match its result exactly."""

from __future__ import annotations

import pytest

from deedmart.llm.queries import near_duplicate_groups, url_verdicts
from tests.comparing import assert_matches_sql


@pytest.mark.parametrize("job", [near_duplicate_groups, url_verdicts])
def test_job_matches_reference_sql(spark, medium_dir, job):
    assert_matches_sql(job, job(spark, medium_dir), medium_dir)
