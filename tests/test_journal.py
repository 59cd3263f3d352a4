"""Test which events the journal passes to each processing step."""

import pytest
from pyspark.sql.types import StructType

from tailback.streaming.journal import Journal, BatchTiming
from tests.support import assert_rows_equal

EVENTS_SCHEMA = "kind STRING, route BIGINT, batch BIGINT"


def pings(*route_batch_pairs):
    return [("positions", route, batch) for route, batch in route_batch_pairs]


@pytest.mark.parametrize(
    ("by_route", "again"), [(True, [(7, 20)]), (False, [(7, 20), (8, 20)])]
)
def test_late_event_replays_only_subsequent_dependent_events(
    spark, tmp_path, by_route, again
):
    steps = []
    journal = Journal(
        spark,
        str(tmp_path),
        StructType.fromDDL(EVENTS_SCHEMA),
        BatchTiming(by_route=by_route),
        steps.append,
    )
    for trigger, rows in enumerate(
        [pings((7, 10), (7, 20), (8, 10), (8, 20)), pings((7, 15), (8, 30))]
    ):
        journal.store(spark.createDataFrame(rows, EVENTS_SCHEMA), trigger)
        journal.advance()
    assert_rows_equal(steps[1].fresh, pings((7, 15), (8, 30)))
    assert_rows_equal(steps[1].earlier, pings(*again))


def test_slower_source_holds_back_watermark_only_while_it_may_have_a_backlog(
    spark, tmp_path
):
    steps = []
    journal = Journal(
        spark,
        str(tmp_path),
        StructType.fromDDL(EVENTS_SCHEMA),
        BatchTiming(wait=5),
        steps.append,
    )
    journal.store(
        spark.createDataFrame(
            [("incident", 7, 20), *pings((7, 15), (7, 16), (7, 96), (7, 100))],
            EVENTS_SCHEMA,
        ),
        0,
    )
    journal.advance()
    journal.drain(to_the_end=False)
    journal.drain(to_the_end=True)
    assert [sorted(row.batch for row in step.fresh.collect()) for step in steps] == [
        [15],
        [16, 20],
        [96, 100],
    ]
