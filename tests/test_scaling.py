"""Query plan properties that only matter at scale, and code paths that small datasets never exercise."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tailback.operators import joins
from tailback.session import CLUSTER_STATE_STORE_CONFIG, get_shared_dir
from tests.catalogue import JOBS, REFERENCE_SQL
from tests.rough_traffic import run_with_restarts
from tests.support import assert_matches_sql


@pytest.fixture
def configure(spark):
    """Override Spark session config for the duration of one test."""
    overridden_keys = []

    def set_config(settings):
        for key, value in settings.items():
            overridden_keys.append(key)
            spark.conf.set(key, value)

    yield set_config
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def plans_of(spark, rough, monkeypatch, capsys):
    """Return a function that captures the physical plans of a job's checkpoints and final result."""
    original_checkpoint = DataFrame.checkpoint
    monkeypatch.setattr(
        DataFrame,
        "checkpoint",
        lambda df: df.explain("formatted") or original_checkpoint(df),
    )

    def explain_job(name):
        JOBS[name](spark, rough).explain("formatted")
        return capsys.readouterr().out

    return explain_job


@pytest.mark.parametrize(
    "name",
    [
        "alerts_from_last_position",
        "commuter_trips",
        "incident_report_clusters",
        "off_road_events",
        "road_conditions_asof",
        "route_counter_lookup",
    ],
)
def test_plans_use_equi_joins_and_partition_windows_by_slice(plans_of, name):
    plans = plans_of(name)
    assert not re.search("CartesianProduct|NestedLoopJoin|Python|Pandas", plans)
    assert all(
        "slice" in window
        for window in re.findall(
            r"windowspecdefinition\((.*?)specifiedwindowframe", plans
        )
    )


def test_each_message_is_parsed_once(plans_of):
    assert plans_of("current_counter_series").count("from_json") == 2


def test_scans_use_predicate_pushdown_and_column_pruning(plans_of):
    assert "EqualTo(endpoint,conditions)" in plans_of("road_conditions")
    assert "ReadSchema: struct<user_id:string>" in plans_of("approx_heavy_senders")


@pytest.mark.parametrize(
    "name", ["incident_history", "commuter_exposure", "alerts_from_last_position"]
)
def test_results_match_with_auto_broadcast_disabled_in_another_time_zone(
    spark, rough, configure, name
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        }
    )
    assert_matches_sql(JOBS[name](spark, rough), REFERENCE_SQL[name], rough)


def test_broadcast_requires_known_size_within_threshold(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 160)
    assert joins.can_broadcast(spark.range(10))
    assert not joins.can_broadcast(spark.range(11))
    assert not joins.can_broadcast(spark.range(1).selectExpr("string(id)"))


def test_streams_resume_from_cluster_state_store(spark, rough, configure, tmp_path):
    configure(CLUSTER_STATE_STORE_CONFIG)
    name = "stream_last_position"
    assert_matches_sql(
        run_with_restarts(spark, JOBS[name], tmp_path), REFERENCE_SQL[name], rough
    )
    assert list(tmp_path.rglob("*.changelog"))


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///work"}
    )
    assert get_shared_dir(configured_session) == "hdfs:///work"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
