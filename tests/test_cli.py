"""Test the command-line interface."""

from datetime import date

import pytest

from tailback import cli
from tests.support import assert_rows_equal, at, ping, write_tables


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


def test_option_types_and_required_flags_follow_job_signature():
    arguments = [
        "advance_route_state",
        "--source",
        "in",
        "--target",
        "out",
        "--distance",
        "3",
    ]
    options = cli.build_parser().parse_args([*arguments, "--until", "2025-03-17"])
    assert (options.until, options.distance, options.interval) == (
        date(2025, 3, 17),
        3,
        4,
    )
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(arguments)


def test_batch_job_prints_result(rough, capsys):
    cli.main(["road_conditions", "--source", rough])
    assert "Incident(s) on Route 42 at location 0" in capsys.readouterr().out


def test_streaming_job_writes_result(spark, tmp_path):
    pings = [
        ping(seq, 7, 4, "a", at(time_str))
        for seq, time_str in enumerate(["13:00:05", "13:00:55", "14:00"])
    ]
    path_args = [
        "--source",
        write_tables(tmp_path, pings=pings),
        "--output",
        f"{tmp_path}/result",
    ]
    cli.main(
        [
            "stream_position_batches",
            *path_args,
            "--mode",
            "catch_up",
            "--interval",
            "60",
        ]
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/result").drop("pings"), [(7, at("13:00"), 2)]
    )
