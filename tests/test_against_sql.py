"""Check every job that has an exact expected result against its reference SQL."""

import pytest

from tailback.streaming.run import Schedule
from tests.catalogue import JOBS, REFERENCE_SQL, STREAMING_JOBS
from tests.rough_traffic import run_with_restarts, write_shuffled_tables
from tests.support import assert_matches_sql

CASES = [
    (name, dataset)
    for name in REFERENCE_SQL
    for dataset in [
        "sample",
        "rough",
        "empty",
        *["scattered"] * (name in STREAMING_JOBS),
    ]
]


@pytest.fixture(scope="module")
def comparisons(started_together, spark, sample, rough, empty, tmp_path_factory):
    source_dirs = {
        "sample": sample,
        "rough": rough,
        "empty": empty,
        "scattered": write_shuffled_tables(tmp_path_factory.mktemp("files")),
    }

    def run_and_compare(name, tables):
        if tables == "scattered":
            result_df = JOBS[name](
                spark, source_dirs[tables], schedule=Schedule(trigger_bytes=1)
            )
        elif tables == "rough" and name in STREAMING_JOBS:
            result_df = run_with_restarts(
                spark, JOBS[name], tmp_path_factory.mktemp(name)
            )
        else:
            result_df = JOBS[name](spark, source_dirs[tables])
        return assert_matches_sql(result_df, REFERENCE_SQL[name], source_dirs[tables])

    return started_together(test_job_matches_its_sql, run_and_compare)


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_job_matches_its_sql(request, comparisons, name, tables):
    """Streaming jobs process the "rough" dataset across three runs and the "scattered" dataset one file per trigger."""
    row_count = comparisons[request.node.name].result()
    assert row_count > 0 or tables == "empty"
