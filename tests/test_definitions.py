"""Smoke-test jobs that have no SQL definition on sample, fuzzed and empty tables."""

from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple

import pyarrow as pa
import pytest

from funnelbook.definitions import has_sql_definition
from funnelbook.jobs import JOBS
from tests.rough_tables import write_fuzzed_tables
from tests.support import LARGE_DATA_SETTINGS, physical_plan, write_tables

JOBS_WITH_SQL = [name for name in JOBS if has_sql_definition(name)]
JOBS_WITHOUT_SQL = [name for name in JOBS if name not in JOBS_WITH_SQL]


class Run(NamedTuple):
    """An input dataset with each job's result rows and physical plan."""

    tables: str
    folder: str
    outcomes: dict[str, Future[tuple[pa.Table, str]]]


@pytest.fixture(scope="module", params=["sample", "rough", "empty"])
def run(request, spark, data_dir, tmp_path_factory) -> Run:
    """Run the selected jobs concurrently in separate sessions, since they are mostly idle on tables this small."""
    source_dir, spark_conf = str(data_dir / "sf0.01"), {}
    if request.param == "rough":
        source_dir = write_fuzzed_tables(
            data_dir / "sf0.001", tmp_path_factory.mktemp("rough")
        )
        spark_conf = LARGE_DATA_SETTINGS | {
            "spark.sql.session.timeZone": "America/Havana"
        }
    elif request.param == "empty":
        source_dir = write_tables(tmp_path_factory.mktemp("empty"))

    def run_job(name: str) -> tuple[pa.Table, str]:
        session = spark.newSession()
        for key, value in spark_conf.items():
            session.conf.set(key, value)
        result_df = JOBS[name](session, source_dir)
        return result_df.toArrow(), physical_plan(result_df)

    selected_params = [
        test.callspec.params
        for test in request.session.items
        if test.module is request.module
    ]
    job_names = [
        params["name"] for params in selected_params if params["run"] == request.param
    ]
    with ThreadPoolExecutor(4) as pool:
        return Run(
            request.param,
            source_dir,
            {name: pool.submit(run_job, name) for name in job_names},
        )


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_job_without_sql_definition_returns_rows_unless_input_is_empty(run, name):
    rows, _ = run.outcomes[name].result()
    assert (len(rows) == 0) == (run.tables == "empty")
