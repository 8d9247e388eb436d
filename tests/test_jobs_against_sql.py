"""Compare every job that has an exact expected result with its reference SQL on three datasets."""

import re
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar
from typing import NamedTuple

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from playmart.analytics import sql as analytics_sql
from playmart.jobs import JOBS
from playmart.plans import sql as plan_sql
from playmart.quality import sql as quality_sql
from playmart.star import sql as star_sql
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_same_rows,
    get_physical_plan,
    run_sql,
    settings,
)

_ALL_SQL = vars(star_sql) | vars(plan_sql) | vars(quality_sql) | vars(analytics_sql)
SQL = {name: _ALL_SQL[name.upper()] for name in JOBS if name.upper() in _ALL_SQL}

_written_plans: ContextVar[list[str]] = ContextVar("written_plans")


class JobRun(NamedTuple):
    """A job's result on a dataset, with the physical plans for the result and each of the job's writes."""

    data: str
    result: pa.Table
    plans: list[str]


@pytest.fixture(scope="module", autouse=True)
def recording_written_plans():
    original_parquet = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        _written_plans.get([]).append(get_physical_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_and_write)
        yield


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def runs(request, spark):
    """Run the selected jobs concurrently on one dataset, since a single job leaves cores idle."""
    data_dir = request.getfixturevalue(f"{request.param}_data")

    def run_job(name):
        _written_plans.set([])
        result_df = JOBS[name](spark, data_dir)
        plans = [get_physical_plan(result_df), *_written_plans.get()]
        return JobRun(data_dir, result_df.toArrow(), plans)

    test_items = [
        item for item in request.session.items if item.module is request.module
    ]
    job_names = dict.fromkeys(item.callspec.params["name"] for item in test_items)
    with settings(spark, CLUSTER_LIKE_CONF if request.param == "awkward" else {}):
        pool = ThreadPoolExecutor(max_workers=4)
        yield {name: pool.submit(run_job, name) for name in job_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL)
def test_result_matches_reference_sql(runs, name):
    run = runs[name].result()
    assert_same_rows(run.result, run_sql(run.data, SQL[name]))


@pytest.mark.parametrize("name", SQL)
def test_plans_avoid_cross_joins_and_row_wise_python_udfs(runs, name):
    for plan in runs[name].result().plans:
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython", plan
        ), plan
