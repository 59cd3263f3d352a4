"""Spark calls made by the JDBC history table. The reader and writer are mocked, so no database is needed."""

from datetime import date
from unittest.mock import MagicMock, PropertyMock, patch

from pyspark.sql import SparkSession
from pyspark.sql.classic.dataframe import DataFrame

from tailback.sources.history import JdbcHistoryTable
from tailback.sources.tables import read_table
from tests.support import assert_matches_sql


def test_column_mapping_round_trips_and_reads_are_partitioned_by_time(spark, rough):
    table = JdbcHistoryTable(
        spark, "jdbc:example", "history", names={"tod": "cleared", "route": "road"}
    )
    written_dfs, mock_reader = [], MagicMock()
    with patch.object(
        DataFrame, "write", property(lambda df: written_dfs.append(df) or MagicMock())
    ):
        table.append(read_table(spark, rough, "hist_traffic"))
    assert written_dfs[0].columns == [
        "cleared",
        "road",
        "loc",
        "users_total",
        "users_affected",
        "duration",
    ]

    mock_options = mock_reader.format.return_value.options
    mock_options.return_value.load.return_value = written_dfs[0]
    with patch.object(SparkSession, "read", PropertyMock(return_value=mock_reader)):
        march_df = table.read(date(2025, 3, 1), date(2025, 3, 17))
    assert (
        mock_options.call_args.kwargs.items()
        >= {"partitionColumn": "cleared", "numPartitions": "8"}.items()
    )
    assert (
        assert_matches_sql(
            march_df,
            "FROM hist_traffic WHERE tod >= '2025-03-01' AND tod < '2025-03-17'",
            rough,
        )
        > 0
    )
