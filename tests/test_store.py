"""Table storage: versioned writes, upserts, compaction and write failures."""

import random

import pytest

from tailback.sources.store import (
    LogTable,
    MetadataFile,
    RevisionLogTable,
    StateTable,
    load_table,
    save_table,
)
from tests.support import assert_rows_equal


def test_append_is_idempotent_per_part(spark, tmp_path):
    assert_rows_equal(LogTable(spark, tmp_path, "id BIGINT").read(), [])
    for part in (0, 0, 5):
        LogTable(spark, tmp_path, "id BIGINT").append(spark.range(part, part + 1), part)
    table = LogTable(spark, tmp_path, "id BIGINT")
    assert table.append(spark.range(9, 10)) == 6
    assert_rows_equal(table.read(), [(0,), (5,), (9,)])
    assert_rows_equal(table.read(since=5, before=6), [(5,)])


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    path = str(tmp_path)
    save_table(spark.range(1), path)
    with pytest.raises(Exception, match="half way"):
        save_table(
            spark.range(4).selectExpr("IF(id < 3, id, raise_error('half way')) AS id"),
            path,
        )
    assert_rows_equal(load_table(spark, path), [(0,)])
    assert_rows_equal(save_table(spark.range(7, 8), path), [(7,)])


def test_concurrent_writer_cannot_reuse_part_number(spark, tmp_path):
    first_writer, second_writer = (
        LogTable(spark, tmp_path, "id BIGINT") for _ in range(2)
    )
    first_writer.append(spark.range(1))
    with pytest.raises(OSError, match="another job"):
        second_writer.append(spark.range(2))
    assert_rows_equal(first_writer.read(), [(0,)])


def test_upserts_and_deletes_match_reference_dict_across_compactions(spark, tmp_path):
    rng, snapshots = random.Random(0), [{}]
    table = StateTable(spark, tmp_path, "key INT, value INT", ["key"], max_deltas=2)
    for version in range(8):
        changes = {
            key: rng.choice([None, version, version]) for key in rng.sample(range(6), 3)
        }
        values_sql = ", ".join(
            f"({key}, int({'NULL' if value is None else value}))"
            for key, value in changes.items()
        )
        for _ in range(2):
            table.upsert(
                spark.sql(f"VALUES {values_sql} AS changes(key, value)"),
                version,
                deleted="value IS NULL",
            )
        snapshots.append(
            {
                key: value
                for key, value in (snapshots[-1] | changes).items()
                if value is not None
            }
        )

    for version, expected in enumerate(snapshots):
        assert_rows_equal(table.read(before=version), expected.items())
    assert_rows_equal(load_table(spark, str(tmp_path), ["key"]), snapshots[-1].items())
    superseded_dirs = ["base=0", "base=3", "delta=1", "delta=2", "delta=4", "delta=5"]
    assert table.superseded() == [str(tmp_path / name) for name in superseded_dirs]
    with pytest.raises(ValueError, match="keys"):
        load_table(spark, str(tmp_path))


def test_tidy_compacts_and_deletes_only_data_written_by_current_run(spark, tmp_path):
    LogTable(spark, tmp_path / "log", "id BIGINT").append(spark.range(1))
    StateTable(spark, tmp_path / "state", "id BIGINT").replace(spark.range(1))
    log = LogTable(spark, tmp_path / "log", "id BIGINT")
    state = StateTable(spark, tmp_path / "state", "id BIGINT")
    for i in range(1, 8):
        log.append(spark.range(i, i + 1))
        state.replace(spark.range(i))
        log.tidy(2)
        state.tidy(2)
    assert {path.name for path in tmp_path.glob("log/part=*")} == {
        "part=0",
        "part=1-4v2",
        "part=5",
        "part=6",
        "part=7",
    }
    assert {path.name for path in tmp_path.glob("state/base=*")} == {
        "base=0",
        "base=5",
        "base=6",
        "base=7",
    }
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/log").drop("part"), [(i,) for i in range(8)]
    )

    reopened_log = LogTable(spark, tmp_path / "log", "id BIGINT")
    reopened_log.rewrite(reopened_log.parts()[:2], spark.range(1))
    assert reopened_log.superseded() == [
        f"{tmp_path}/log/part=0",
        f"{tmp_path}/log/part=1-4v2",
    ]
    assert_rows_equal(
        LogTable(spark, tmp_path / "log", "id BIGINT").read(), [(0,), (5,), (6,), (7,)]
    )


def test_retracted_row_can_be_reinserted(spark, tmp_path):
    table = RevisionLogTable(spark, str(tmp_path), "id BIGINT, note STRING")
    for step, row_count in enumerate([3, 1, 2]):
        df = spark.range(row_count).selectExpr(
            "id", "string(NULL) AS note", "id AS position"
        )
        table.revise(df, step, table.standing())
        assert_rows_equal(table.read(), [(i, None) for i in range(row_count)])
    assert_rows_equal(table.standing().select("id", "step"), [(0, 0), (1, 2)])


def test_metadata_file_keeps_only_latest_values(spark, tmp_path):
    metadata = MetadataFile(spark, tmp_path)
    assert metadata.read() == {}
    for offset in range(12):
        metadata.write({"reached": offset})
    assert MetadataFile(spark, tmp_path).read() == {"reached": 11}
    assert len(list(tmp_path.glob("*.json"))) == 1
