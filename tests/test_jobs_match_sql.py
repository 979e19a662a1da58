"""Every deterministic job matches its reference SQL run in DuckDB."""

import pytest

from airtally.plans.catalog import get_reference_sql, jobs
from tests.support.compare import assert_matches_sql
from tests.support.concurrency import side_by_side

JOBS_WITH_SQL = [name for name in jobs() if get_reference_sql(name)]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@side_by_side
def test_job_matches_reference_sql_on_edge_cases(request, spark, awkward_dir, name):
    assert_matches_sql(jobs()[name](spark, awkward_dir), name, awkward_dir)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@side_by_side
def test_job_matches_reference_sql_on_sample_data(request, spark, sample_dir, name):
    assert_matches_sql(jobs()[name](spark, sample_dir), name, sample_dir)


@pytest.mark.parametrize("name", jobs())
@side_by_side
def test_job_handles_empty_tables(request, spark, empty_dir, name):
    result_df = jobs()[name](spark, empty_dir)
    if name in JOBS_WITH_SQL:
        assert_matches_sql(result_df, name, empty_dir)
    else:
        assert result_df.isEmpty()
