"""Compare each job with its DuckDB query on typical, edge-case and empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from fareweather.catalog import jobs
from fareweather.crosscheck import has_sql
from tests.compare import assert_matches_sql, get_physical_plan

JOBS_WITH_SQL = [name for name in jobs() if has_sql(name)]
JOBS_WITHOUT_SQL = [name for name in jobs() if not has_sql(name)]
SLOW_OPERATORS = re.compile(
    "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow"
)


@pytest.fixture(scope="module", params=["small_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def runs(spark, request, data_dir):
    """Run the selected jobs concurrently, as query planning dominates runtime on small tables."""

    def run_job(name):
        result_df = jobs()[name](spark, data_dir)
        return result_df, result_df.toArrow()

    selected = (
        item
        for item in request.session.items
        if item.function is test_job_matches_its_sql
    )
    job_names = dict.fromkeys(item.callspec.params["name"] for item in selected)
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_job, name) for name in job_names}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_its_sql(runs, data_dir, name):
    result_df, arrow_table = runs[name].result()
    assert not SLOW_OPERATORS.search(get_physical_plan(result_df))
    assert_matches_sql(arrow_table, data_dir, name)


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_job_without_sql_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert jobs()[name](spark, empty_dir).collect() == []
