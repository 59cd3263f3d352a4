"""The history table (one row per cleared incident), stored in Parquet or a SQL warehouse, and its daily report."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailback.operators.history import aggregate_daily, split_day_time
from tailback.session import checkpoint, set_utc_timezone
from tailback.sources.store import MetadataFile, RevisionLogTable, StateTable
from tailback.sources.tables import SCHEMAS, read_table

HISTORY_COLUMNS = ("tod", "route", "loc", "users_total", "users_affected", "duration")


class HistoryTable(RevisionLogTable):
    """Parquet history table partitioned by month, with optional ``extra_count_cols`` added to the standard schema.

    ``clear_seq`` is the sequence number of the clear event that produced a row, and ``origin`` is its source queue.
    """

    def __init__(
        self, spark: SparkSession, path: str, extra_count_cols: Sequence[str] = ()
    ):
        set_utc_timezone(spark)
        columns = [
            "clear_seq BIGINT",
            SCHEMAS["hist_traffic"],
            *[f"{name} BIGINT" for name in extra_count_cols],
        ]
        super().__init__(
            spark,
            path,
            ", ".join([*columns, "origin STRING", "month DATE"]),
            partition_by=["month"],
        )

    def exists(self) -> bool:
        """Return whether anything has been written to the table."""
        return self.next_number() > 0

    def revise(
        self, df: DataFrame, step: int, replaced_df: DataFrame | None = None
    ) -> None:
        """Write ``df`` as the revision for ``step``, filling any missing lineage columns with null."""
        lineage_types = {
            "clear_seq": "bigint",
            "position": "bigint",
            "origin": "string",
        }
        missing_cols = {
            name: F.lit(None).cast(dtype)
            for name, dtype in lineage_types.items()
            if name not in df.columns
        }
        super().revise(
            df.withColumns({**missing_cols, "month": F.trunc("tod", "month")}),
            step,
            replaced_df,
        )

    def append_new(self, df: DataFrame, origin: str) -> None:
        """Append rows whose clear event is not yet stored for ``origin``, scanning only the months in ``df``."""
        df = checkpoint(df).withColumn("origin", F.lit(origin))
        existing_df = self.standing().where(
            _month_partition_filter(df, "tod") & (F.col("origin") == origin)
        )
        self.revise(
            df.join(existing_df, ["clear_seq", "route", "tod"], "left_anti"),
            self.next_number(),
        )

    def read(self, since: date | None = None, until: date | None = None) -> DataFrame:
        """Read incidents cleared in the date range ``[since, until)``, pruning month partitions outside it."""
        month_filter = _between("month", since and since.replace(day=1), until)
        return (
            super()
            .read()
            .where(month_filter & _between("tod", since, until))
            .drop("origin", "month")
        )


class DailyReport:
    """Daily aggregates of a history table, stored at ``path``. ``appended`` counts the rows added by an analyser."""

    def __init__(self, spark: SparkSession, path: str, history: HistoryTable):
        self._history = history
        self._progress = MetadataFile(spark, f"{path}/_progress")
        self.table = StateTable(
            spark, path, self._sums(history.standing(before=0)).schema, ["idate"]
        )

    def refresh(
        self, since: date | None = None, until: date | None = None
    ) -> DataFrame:
        """Recompute days with changed rows, plus any days in the optional date range, and return the full report."""
        next_step = self._history.next_number()
        days_df = split_day_time(
            self._history.changes(self._progress.read().get("steps", 0))
        ).select("idate")
        if since or until:
            existing_df = self.table.read().where(_between("idate", since, until))
            days_df = days_df.union(existing_df.select("idate"))
            days_df = days_df.union(
                split_day_time(self._history.read(since, until)).select("idate")
            )
        days_df = checkpoint(days_df.distinct().withColumnRenamed("idate", "day"))
        totals_df = self._sums(
            self._history.standing().where(_month_partition_filter(days_df, "day"))
        )
        updates_df = days_df.join(
            totals_df, F.expr("day <=> idate"), "left"
        ).withColumn("idate", F.col("day"))
        self.table.upsert(updates_df, deleted="incidents IS NULL")
        self._progress.write({"steps": next_step})
        return self.table.read()

    @staticmethod
    def _sums(history: DataFrame) -> DataFrame:
        return aggregate_daily(
            split_day_time(history), F.count("clear_seq").alias("appended")
        )


class JdbcHistoryTable:
    """History table in a SQL warehouse. ``names`` maps history columns to warehouse columns where they differ."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        table: str,
        properties: Mapping[str, str] | None = None,
        names: Mapping[str, str] | None = None,
        connections: int = 8,
    ):
        set_utc_timezone(spark)
        self._spark = spark
        self._names = {name: (names or {}).get(name, name) for name in HISTORY_COLUMNS}
        self._options = {
            **(properties or {}),
            "url": url,
            "dbtable": table,
            "numPartitions": str(connections),
        }

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> JdbcHistoryTable:
        """Create an instance from a ``jdbc:...#table`` location. The table name defaults to ``hist_traffic``."""
        url, _, table = location.partition("#")
        return cls(spark, url, table or "hist_traffic")

    def append(self, df: DataFrame) -> None:
        """Insert ``df`` in batches, creating the table if needed. Task retries can insert duplicate rows."""
        renamed_df = df.select(
            *[F.col(name).alias(jdbc_name) for name, jdbc_name in self._names.items()]
        )
        renamed_df.write.format("jdbc").options(**self._options).mode("append").save()

    def read(self, since: date, until: date) -> DataFrame:
        """Read incidents cleared in the date range ``[since, until)`` using a parallel, partitioned JDBC read."""
        partition_options = {
            "partitionColumn": self._names["tod"],
            "lowerBound": str(since),
            "upperBound": str(until),
        }
        jdbc_df = (
            self._spark.read.format("jdbc")
            .options(**self._options, **partition_options)
            .load()
        )
        renamed_df = jdbc_df.select(
            *[F.col(jdbc_name).alias(name) for name, jdbc_name in self._names.items()]
        )
        return renamed_df.where(_between("tod", since, until))


def read_history(
    spark: SparkSession,
    source: str,
    location: str | None,
    since: date | None,
    until: date | None,
) -> DataFrame:
    """Read a date range of history from ``location``, defaulting to ``hist_traffic`` in ``source``.

    ``location`` can be an analyser's history table, plain Parquet, or a warehouse table given as ``jdbc:...#table``.
    """
    if str(location).startswith("jdbc:"):
        if not (since and until):
            raise ValueError(
                "Reading from a warehouse needs both ends of the date range, by which it is split."
            )
        return JdbcHistoryTable.at(spark, location).read(since, until)
    if location and (table := HistoryTable(spark, location)).exists():
        return table.read(since, until).select(*HISTORY_COLUMNS)
    return read_table(spark, source, "hist_traffic", location).where(
        _between("tod", since, until)
    )


def _between(column: str, since: date | None, until: date | None) -> Column:
    since_filter = F.col(column) >= since if since else F.lit(True)
    return since_filter & (F.col(column) < until) if until else since_filter


def _month_partition_filter(df: DataFrame, column: str) -> Column:
    """Build a partition filter for the months of ``column`` in ``df``. Collects only one row per distinct month."""
    months = [
        row[0]
        for row in df.select(F.unix_date(F.trunc(column, "month"))).distinct().collect()
    ]
    return F.coalesce(
        F.unix_date("month").isin(months), F.isnull("month") & F.lit(None in months)
    )
