"""Tests that every job with a reference SQL query returns exactly that query's result."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack

import pytest

from deedmart.cli import main
from deedmart.jobs import all_jobs, get_job_sql
from tests.comparing import assert_matches_sql
from tests.scaling import as_if_large, with_settings

JOBS = {name: job for name, job in all_jobs().items() if get_job_sql(job)}


@pytest.fixture(scope="module", params=["small", "awkward", "empty"])
def comparisons(request, spark) -> dict[str, Future]:
    """Run the selected jobs concurrently on one extract, since a single job leaves most cores idle.

    The edge-case ("awkward") extract also exercises the large-data code paths, in a time zone with daylight saving.
    """
    data_dir = request.getfixturevalue(f"{request.param}_dir")
    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    job_names = [case["name"] for case in cases if case["comparisons"] == request.param]

    def compare_with_sql(name: str) -> None:
        assert_matches_sql(JOBS[name], JOBS[name](spark, data_dir), data_dir)

    with ExitStack() as stack:
        if request.param == "awkward":
            stack.enter_context(as_if_large(spark))
            stack.enter_context(
                with_settings(spark, {"spark.sql.session.timeZone": "America/New_York"})
            )
        pool = stack.enter_context(ThreadPoolExecutor(max_workers=6))
        return {name: pool.submit(compare_with_sql, name) for name in job_names}


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()


def test_reports_on_cleaned_copy_match_sql_on_raw_extract(
    spark, awkward_dir, tmp_path, large
):
    cleaned_dir = str(tmp_path / "cleaned")
    assert main(["clean", awkward_dir, cleaned_dir]) == 0
    for name in ("sales_wide_mart", "star_sales_by_year_class", "repeat_sale_pairs"):
        assert_matches_sql(JOBS[name], JOBS[name](spark, cleaned_dir), awkward_dir)
    with pytest.raises(FileExistsError):
        main(["clean", awkward_dir, cleaned_dir])
