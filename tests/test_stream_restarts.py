"""Check that streaming results are independent of micro-batch boundaries, restarts and failures."""

from itertools import count
from unittest.mock import patch

import pytest

from tailback.sources.store import Folder
from tailback.streaming.archive import stream_dedup_pings
from tailback.streaming.archive_sql import DISTINCT_TIMELY_PINGS
from tailback.streaming.run import Schedule
from tests.catalogue import JOBS, REFERENCE_SQL
from tests.rough_traffic import run_with_restarts, write_shuffled_tables
from tests.support import (
    assert_matches_sql,
    at,
    message,
    ping,
    report,
    collect_row_counts,
    run_sql,
    write_tables,
)

SINGLE_FILE_SCHEDULE = Schedule(trigger_bytes=1)


def test_deduplicates_across_restarts(spark, rough, tmp_path):
    deduplicated_df = run_with_restarts(spark, stream_dedup_pings, tmp_path)
    assert (
        assert_matches_sql(deduplicated_df.drop("seq"), DISTINCT_TIMELY_PINGS, rough)
        > 0
    )
    assert set(collect_row_counts(deduplicated_df)) <= set(
        collect_row_counts(
            run_sql("SELECT user_id, ts, route, loc, seq FROM pings", rough)
        )
    )


def test_deduplicates_regardless_of_file_order(spark, rough, tmp_path):
    deduplicated_df = stream_dedup_pings(
        spark, write_shuffled_tables(tmp_path), schedule=SINGLE_FILE_SCHEDULE
    )
    assert_matches_sql(deduplicated_df.drop("seq"), DISTINCT_TIMELY_PINGS, rough)


@pytest.fixture(scope="module")
def recoveries(started_together, spark, tmp_path_factory):
    original_write = Folder.write
    failure_countdowns = {}

    def write_then_fail(folder, *args):
        original_write(folder, *args)
        if (
            folder.path in failure_countdowns
            and next(failure_countdowns[folder.path]) == 1
        ):
            raise OSError("lost the cluster")

    def fail_and_resume(name, table, writes):
        base_dir = tmp_path_factory.mktemp(name)
        source = write_shuffled_tables(base_dir / "source")
        target = str(base_dir / "target")
        failure_countdowns[f"{target}/{table}"] = count(writes, -1)
        with pytest.raises(Exception, match="lost the cluster"):
            JOBS[name](spark, source, target, schedule=SINGLE_FILE_SCHEDULE)
        event_time = at("22:00", "2025-03-16")
        new_report = report(9000, 55, 5, 1, event_time)
        new_ping = ping(9000, 55, 4, "newcomer", event_time)
        topics = {
            "user_pos": [message(new_ping)],
            "user_accident": [message(new_report)],
        }
        write_tables(source, pings=[new_ping], incident_reports=[new_report], **topics)
        assert_matches_sql(
            JOBS[name](spark, source, target), REFERENCE_SQL[name], source
        )

    with patch.object(Folder, "write", write_then_fail):
        yield started_together(
            test_a_run_that_fails_after_a_write_resumes_with_more_input, fail_and_resume
        )


@pytest.mark.parametrize(
    ("name", "table", "writes"),
    [
        ("stream_user_alerts", "alerted", 2),
        ("stream_incident_history", "history/_withdrawn", 1),
        ("stream_route_counters", "route_state/_transitions", 3),
        ("stream_position_batches", "batches", 3),
        ("stream_topics_to_event_log", "event_log", 2),
        ("stream_batch_join", "events", 2),
        ("stream_last_position", "last_positions", 2),
    ],
)
def test_a_run_that_fails_after_a_write_resumes_with_more_input(
    request, recoveries, name, table, writes
):
    """The third write comes from the step that flushes the final batches, after Spark has committed all triggers."""
    recoveries[request.node.name].result()


def test_rerunning_completed_replay_is_idempotent(spark, rough, tmp_path):
    name = "stream_topics_to_event_log"
    JOBS[name](spark, rough, str(tmp_path))
    assert_matches_sql(
        JOBS[name](spark, rough, str(tmp_path)), REFERENCE_SQL[name], rough
    )


def test_processes_new_files_after_multi_trigger_run(spark, tmp_path):
    name = "stream_last_position"
    source = write_shuffled_tables(tmp_path / "source")
    target = tmp_path / "target"
    JOBS[name](
        spark, source, str(target), schedule=SINGLE_FILE_SCHEDULE, state_partitions=3
    )
    assert (
        len(list(target.glob("checkpoint/commits/[0-9]")))
        == len(list(target.glob("checkpoint/state/0/[0-9]")))
        == 3
    )
    write_tables(source, pings=[ping(9000, 7, 4, "newcomer", at("13:00"))])
    assert_matches_sql(
        JOBS[name](spark, source, str(target), schedule=Schedule("catch_up")),
        REFERENCE_SQL[name],
        source,
    )
