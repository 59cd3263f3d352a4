"""Track a stream's unprocessed files and the earliest position among their rows.

Spark reads files in modification-time order, which may not match row order, for example after a directory copy
or a parallel write. A batch that is finalized before a file with earlier rows is read has to be recomputed.
"""

from __future__ import annotations

import json
from functools import cached_property
from itertools import accumulate
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailback.sources.store import Folder
from tailback.sources.tables import SCHEMAS
from tailback.streaming.journal import END

# Ordering column for each table that is not ordered by ``arrived_at``.
_ORDER_COLUMNS = {
    "route_lookups": "asked_at",
    "raw_input": "seq",
    "event_log": "batch_start",
}

# Input below this size is cheap to reprocess, so its results are published immediately and corrected if needed.
_SMALL_INPUT_BYTES = 1024 * 1024


class Backlog:
    """Tracks which files present at a query's first trigger are still unprocessed, based on its checkpoint.

    This is only an optimization. Rows in files added later are treated as late events and correct the results as usual.
    """

    def __init__(self, spark: SparkSession, checkpoint_path: str):
        self._spark = spark
        self._sources = Folder(spark, f"{checkpoint_path}/sources")
        self._tables: dict[str, Folder] = {}
        self._seen_lists: set[str] = set()
        self._taken: set[str] = set()

    def watch(self, name: str, path: str) -> None:
        """Include the files of input table ``name`` at ``path`` in the backlog."""
        self._tables[name] = Folder(self._spark, path)

    def earliest(self) -> int:
        """Return the earliest position in the unprocessed files, or ``END`` if there are none."""
        if self._beginnings:
            self._note_taken_files()
        return min(
            (
                position
                for file, position in self._beginnings.items()
                if file not in self._taken
            ),
            default=END,
        )

    @cached_property
    def _beginnings(self) -> dict[str, int]:
        dfs = {
            name: self._open(name, folder.path)
            for name, folder in self._tables.items()
            if folder.exists()
        }
        # Only measure the listed input files, since a concurrent writer may be renaming hidden staging directories.
        file_sizes = (
            Folder(self._spark, unquote(file)).size()
            for df in dfs.values()
            for file in df.inputFiles()
        )
        if all(
            total_bytes < _SMALL_INPUT_BYTES for total_bytes in accumulate(file_sizes)
        ):
            return {}
        self._note_taken_files()
        return {
            file: position
            for name, df in dfs.items()
            for file, position in self._scan_unread(name, df).items()
        }

    def _open(self, name: str, path: str) -> DataFrame:
        reader = self._spark.read.schema(SCHEMAS[name]).options(
            recursiveFileLookup=True, ignoreMissingFiles=True
        )
        return reader.parquet(path)

    def _scan_unread(self, name: str, df: DataFrame) -> dict[str, int]:
        """Return the minimum position in each unprocessed file of a table, scanning only its ordering column."""
        unread_files = [
            file.rpartition("/")[2]
            for file in df.inputFiles()
            if _uri_to_path(file) not in self._taken
        ]
        if not unread_files:
            return {}
        rows_by_file = df.where(
            F.col("_metadata.file_name").isin(unread_files)
        ).groupBy("_metadata.file_path")
        min_positions = rows_by_file.agg(
            F.min(_ORDER_COLUMNS.get(name, "arrived_at")).cast("bigint")
        ).collect()
        return {
            _uri_to_path(file): position
            for file, position in min_positions
            if position is not None
        }

    def _note_taken_files(self) -> None:
        """Record the files in the checkpoint's source logs. Each log has a version line, then a JSON line per file."""
        for source_match in self._sources.matching(r"\d+"):
            source_dir = Folder(self._spark, f"{self._sources.path}/{source_match[0]}")
            for log_match in source_dir.matching(r"\d+(\.compact)?"):
                if (
                    log_key := f"{source_match[0]}/{log_match[0]}"
                ) not in self._seen_lists:
                    entries = map(
                        json.loads, source_dir.read_text(log_match[0]).splitlines()[1:]
                    )
                    self._taken.update(
                        _uri_to_path(entry["path"])
                        for entry in entries
                        if "path" in entry
                    )
                    self._seen_lists.add(log_key)


def _uri_to_path(uri: str) -> str:
    return unquote(urlsplit(uri).path)
