"""Parquet tables with atomic, idempotent writes that are safe under failures, retries and replays.

Each write is staged in a hidden directory and committed by renaming it to a numbered one. A write whose
number already exists is skipped, so passing the micro-batch ID makes a streaming sink exactly-once. Like a
streaming checkpoint, a table requires a file system with atomic renames and a single writer at a time.

Data is never overwritten, and a run only deletes directories that it wrote itself. Directories left by
earlier runs are ignored once they are replaced, and are listed by the table's ``superseded`` method.
"""

from __future__ import annotations

import json
import math
import re
import uuid
from collections.abc import Sequence
from contextlib import closing
from itertools import groupby
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

_SMALL_PART_BYTES = 128 * 1024 * 1024


class Folder:
    """A directory on any Hadoop-compatible file system available to the session."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())
        self._written: dict[str, int] = {}

    def uri(self) -> str:
        """Return the fully qualified URI, which is the same however the path was specified."""
        return self._fs.makeQualified(self._root).toString()

    def exists(self) -> bool:
        """Return whether a directory or file exists at this path."""
        return self._fs.exists(self._root)

    def size(self) -> int:
        """Return the total size in bytes, or 0 if the path does not exist."""
        return (
            self._fs.getContentSummary(self._root).getLength() if self.exists() else 0
        )

    def matching(self, pattern: str) -> list[re.Match[str]]:
        """Return a match object for each entry whose name fully matches the regular expression."""
        entries = self._fs.listStatus(self._root) if self.exists() else ()
        return [
            match
            for entry in entries
            if (match := re.fullmatch(pattern, entry.getPath().getName()))
        ]

    def write(self, df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> None:
        """Atomically write ``df`` as Parquet to the new subdirectory ``name``."""
        staging_name = f"_writing-{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_by).parquet(f"{self.path}/{staging_name}")
        self._commit(staging_name, name)

    def write_text(self, text: str, name: str) -> None:
        """Atomically write ``text`` to the new file ``name``."""
        staging_name = f"_writing-{uuid.uuid4().hex}"
        with closing(self._fs.create(self._entry(staging_name))) as file:
            file.write(text.encode())
        self._commit(staging_name, name)

    def read_text(self, name: str) -> str:
        """Return the contents of the file ``name``. Intended for small files."""
        with closing(self._fs.open(self._entry(name))) as file:
            return file.readAllBytes().decode()

    def written_size(self, name: str) -> float:
        """Return the size of ``name`` in bytes if this instance wrote it, otherwise infinity."""
        return self._written.get(name, math.inf)

    def discard(self, name: str) -> bool:
        """Delete ``name`` if this instance wrote it, and return whether it was deleted."""
        if self._written.pop(name, None) is None:
            return False
        return self._fs.delete(self._entry(name), True)

    def _entry(self, name: str) -> Any:
        return self._hadoop_path(f"{self.path}/{name}")

    def _commit(self, staging_name: str, name: str) -> None:
        destination = self._entry(name)
        if self._fs.exists(destination) or not self._fs.rename(
            self._entry(staging_name), destination
        ):
            raise OSError(
                f"Could not commit {self.path}/{name}. Is another job writing there?"
            )
        self._written[name] = self._fs.getContentSummary(destination).getLength()


class MetadataFile:
    """A small set of key-value metadata, such as job progress, that is stored as JSON and replaced atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._number = max(
            (int(match[1]) for match in self._folder.matching(r"(\d+)\.json")),
            default=-1,
        )

    def read(self) -> dict[str, Any]:
        """Return the most recently written values, or an empty dict if there are none."""
        return (
            json.loads(self._folder.read_text(f"{self._number}.json"))
            if self._number >= 0
            else {}
        )

    def write(self, values: dict[str, Any]) -> None:
        """Atomically replace the stored values."""
        self._folder.write_text(json.dumps(values), f"{self._number + 1}.json")
        self._folder.discard(f"{self._number}.json")
        self._number += 1


class LogPart(NamedTuple):
    """A log directory holding commits ``first`` to ``last``. ``edition`` counts how often they were rewritten."""

    first: int
    last: int
    edition: int = 0

    @property
    def name(self) -> str:
        """The directory name."""
        return (
            f"part={self.first}-{self.last}v{self.edition}"
            if self.edition
            else f"part={self.first}"
        )


class LogTable:
    """An append-only table with one ``part=N`` directory per commit. Adjacent parts can be compacted."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ):
        self.schema = _to_struct_type(schema)
        self._spark = spark
        self._folder = Folder(spark, path)
        self._partition_by = partition_by
        self._sort_by = sort_by
        matches = self._folder.matching(r"part=(\d+)(?:-(\d+)v(\d+))?")
        self._stored = {
            LogPart(int(match[1]), int(match[2] or match[1]), int(match[3] or 0))
            for match in matches
        }

    def parts(self) -> list[LogPart]:
        """Return the active parts of the table, oldest first."""
        active_parts: list[LogPart] = []
        for part in sorted(
            self._stored, key=lambda part: (part.first, -part.last, -part.edition)
        ):
            if not active_parts or active_parts[-1].last < part.first:
                active_parts.append(part)
        return active_parts

    def has(self, commit_id: int) -> bool:
        """Return whether a commit with this ID exists."""
        return any(part.first <= commit_id <= part.last for part in self._stored)

    def next_number(self) -> int:
        """Return the next commit ID."""
        return 1 + max((part.last for part in self._stored), default=-1)

    def append(self, df: DataFrame, commit_id: int | None = None) -> int:
        """Append ``df`` as ``commit_id`` (default: the next ID) unless that commit exists, and return the ID."""
        commit_id = self.next_number() if commit_id is None else commit_id
        if not self.has(commit_id):
            self._write(df, LogPart(commit_id, commit_id))
        return commit_id

    def read(self, since: int = 0, before: float = math.inf) -> DataFrame:
        """Read the parts whose last commit ID is in ``[since, before)``. Reads the whole table by default."""
        paths = [
            f"{self._folder.path}/{part.name}"
            for part in self.parts()
            if since <= part.last < before
        ]
        if not paths:
            return create_empty_df(self._spark, self.schema)
        reader = self._spark.read.schema(self.schema).option(
            "basePath", self._folder.path
        )
        return reader.parquet(*paths).select(*self.schema.names)

    def rewrite(self, parts: Sequence[LogPart], df: DataFrame) -> None:
        """Replace the adjacent ``parts`` with ``df`` in a single atomic rename."""
        merged_part = LogPart(
            parts[0].first, parts[-1].last, 1 + max(part.edition for part in parts)
        )
        self._write(df, merged_part)
        self.expire(parts)

    def expire(self, parts: Sequence[LogPart]) -> None:
        """Delete the given ``parts``, skipping any that this instance did not write."""
        self._stored -= {part for part in parts if self._folder.discard(part.name)}

    def tidy(self, num_recent: int) -> None:
        """Compact this run's small parts in groups of at least ``num_recent``, skipping the latest ``num_recent``.

        Only parts of the same edition are merged, so the directory count grows logarithmically with the commits.
        """

        def get_edition_if_small(part: LogPart) -> int | None:
            return (
                part.edition
                if self._folder.written_size(part.name) < _SMALL_PART_BYTES
                else None
            )

        for edition, group in groupby(self.parts()[:-num_recent], get_edition_if_small):
            if edition is not None and len(parts := list(group)) >= max(num_recent, 2):
                df = self.read(parts[0].first, parts[-1].last + 1)
                self.rewrite(parts, df.hint("rebalance", *self._partition_by))

    def superseded(self) -> list[str]:
        """Return the paths of the parts that have been replaced by a rewrite."""
        return [
            f"{self._folder.path}/{part.name}"
            for part in sorted(self._stored - set(self.parts()))
        ]

    def _write(self, df: DataFrame, part: LogPart) -> None:
        df = df.select(*self.schema.names)
        sorted_df = df.sortWithinPartitions(*self._sort_by) if self._sort_by else df
        self._folder.write(sorted_df, part.name, self._partition_by)
        self._stored.add(part)


class RevisionLogTable:
    """An append-only log of results that supports corrections for late data.

    Each row is stored with the time ``position`` it was derived from and the ``step`` that emitted it.
    A retracted row is left in place, and a copy is appended to the ``_withdrawn`` retraction log.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
    ):
        self.schema = _to_struct_type(schema)
        log_schema = StructType(
            [
                *self.schema,
                StructField("position", LongType()),
                StructField("step", LongType()),
            ]
        )
        self._issued = LogTable(spark, path, log_schema, partition_by)
        self._withdrawn = LogTable(spark, f"{path}/_withdrawn", log_schema)

    def next_number(self) -> int:
        """Return the ID that follows the latest committed step."""
        return self._issued.next_number()

    def revise(
        self, df: DataFrame, step_id: int, previous_df: DataFrame | None = None
    ) -> None:
        """Emit ``df`` at ``step_id``. If it replaces ``previous_df`` (from :meth:`standing`), write only the diff."""
        if self._issued.has(step_id):
            return
        df = df.select(*self.schema.names, "position")
        if previous_df is not None:
            self._withdrawn.append(_anti_join(previous_df, df), step_id)
            df = df.exceptAll(previous_df.drop("step"))
        self._issued.append(df.selectExpr("*", f"{step_id:d}L AS step"), step_id)

    def read(self) -> DataFrame:
        """Return the rows that have been emitted and not retracted."""
        return self.standing().select(*self.schema.names)

    def standing(self, since: int = 0, before: float = math.inf) -> DataFrame:
        """Return the rows emitted and not retracted within a range of steps (bounds as in :meth:`LogTable.read`)."""
        before = min(before, self.next_number())
        emitted_df = self._issued.read(since, before)
        if self._withdrawn.next_number() <= since:
            return emitted_df
        return _anti_join(emitted_df, self._withdrawn.read(since, before))

    def changes(self, since: int) -> DataFrame:
        """Return the rows emitted or retracted at or after step ``since``."""
        return self._issued.read(since).union(self._withdrawn.read(since))

    def tidy(self, num_recent: int) -> None:
        """Compact the small parts of both logs. See :meth:`LogTable.tidy`."""
        self._issued.tidy(num_recent)
        self._withdrawn.tidy(num_recent)


class StateTable:
    """A merge-on-read table stored as full snapshots (``base=N``) and subsequent keyed changes (``delta=N``).

    An upsert writes only the changed rows. After ``max_deltas`` deltas, the next upsert
    writes a full snapshot to keep reads cheap.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str] = (),
        max_deltas: int = 16,
    ):
        self.schema = _to_struct_type(schema)
        self._spark = spark
        self._folder = Folder(spark, path)
        self._keys = list(keys)
        self._max_deltas = max_deltas
        self._versions = _versions(self._folder)

    def has(self, version: int) -> bool:
        """Return whether this version has been committed."""
        return version in self._versions

    def next_number(self) -> int:
        """Return the next version number."""
        return 1 + max(self._versions, default=-1)

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Write ``df`` as a full snapshot at ``version`` (default: the next version)."""
        version = self.next_number() if version is None else version
        if not self.has(version):
            self._commit(df.select(*self.schema.names), "base", version)

    def upsert(
        self, changes_df: DataFrame, version: int | None = None, deleted: str = "false"
    ) -> None:
        """Insert or update one row per key. Changes matching the SQL predicate ``deleted`` delete their key."""
        if not self._keys:
            raise ValueError("Only a table with keys can be upserted.")
        version = self.next_number() if version is None else version
        if self.has(version):
            return
        delta_df = changes_df.selectExpr(
            *self.schema.names, f"{version}L AS _version", f"{deleted} AS _deleted"
        )
        active_versions = self._live(version)
        if not active_versions:
            self.replace(delta_df.where("NOT _deleted"), version)
        elif len(active_versions) > self._max_deltas:
            self.replace(
                self._latest_by_key(
                    self._read_versions(active_versions).unionByName(delta_df)
                ),
                version,
            )
        else:
            self._commit(delta_df, "delta", version)

    def read(self, before: float = math.inf) -> DataFrame:
        """Read the current rows, or the table as it was before version ``before`` was written."""
        active_versions = self._live(before)
        if not active_versions:
            return create_empty_df(self._spark, self.schema)
        df = self._read_versions(active_versions)
        return (
            self._latest_by_key(df)
            if len(active_versions) > 1
            else df.select(*self.schema.names)
        )

    def superseded(self) -> list[str]:
        """Return the directories no longer needed to read the current rows or replay the latest write."""
        return sorted(
            f"{self._folder.path}/{self._versions[version]}"
            for version in self._outdated(1)
        )

    def tidy(self, num_recent: int) -> None:
        """Delete versions written by this run that no reader of the latest ``num_recent`` versions needs."""
        for version in self._outdated(num_recent):
            if self._folder.discard(self._versions[version]):
                del self._versions[version]

    def _outdated(self, num_recent: int) -> list[int]:
        oldest_needed = min(self._live(self.next_number() - num_recent), default=0)
        return [version for version in self._versions if version < oldest_needed]

    def _live(self, before: float) -> list[int]:
        versions = sorted(version for version in self._versions if version < before)
        base_indices = [
            index
            for index, version in enumerate(versions)
            if self._versions[version].startswith("base")
        ]
        return versions[base_indices[-1] :] if base_indices else []

    def _commit(self, df: DataFrame, prefix: str, version: int) -> None:
        self._folder.write(df, f"{prefix}={version}")
        self._versions[version] = f"{prefix}={version}"

    def _read_versions(self, versions: Sequence[int]) -> DataFrame:
        fields = [
            *self.schema.fields,
            StructField("_version", LongType()),
            StructField("_deleted", BooleanType()),
        ]
        paths = [
            f"{self._folder.path}/{self._versions[version]}" for version in versions
        ]
        return self._spark.read.schema(StructType(fields)).parquet(*paths)

    def _latest_by_key(self, versioned_df: DataFrame) -> DataFrame:
        # Snapshots store neither _version nor _deleted: their rows count as older than any delta and not deleted.
        latest_row = F.max_by(
            F.struct(*self.schema.names, "_deleted"), F.expr("coalesce(_version, -1)")
        )
        latest_df = (
            versioned_df.groupBy(*self._keys)
            .agg(latest_row.alias("latest"))
            .select("latest.*")
        )
        return latest_df.where("_deleted IS NOT TRUE").drop("_deleted")


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    ]
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the data read back from storage."""
    table = StateTable(df.sparkSession, path, df.schema)
    table.replace(df)
    return table.read()


def read_stored_schema(spark: SparkSession, path: str) -> StructType | None:
    """Return the schema of the :class:`StateTable` at ``path``, or ``None`` if there is no such table."""
    base_dirs = [
        name
        for _, name in sorted(_versions(Folder(spark, path)).items())
        if name.startswith("base")
    ]
    return spark.read.parquet(f"{path}/{base_dirs[-1]}").schema if base_dirs else None


def load_table(spark: SparkSession, path: str, keys: Sequence[str] = ()) -> DataFrame:
    """Read the current rows of the :class:`StateTable` at ``path``. ``keys`` is required if it has deltas."""
    if (schema := read_stored_schema(spark, path)) is None:
        raise FileNotFoundError(f"No table has been saved at {path}.")
    if not keys and Folder(spark, path).matching(r"delta=\d+"):
        raise ValueError(
            f"The table at {path} has been upserted, so reading it needs its keys."
        )
    return StateTable(spark, path, schema, keys).read()


def _versions(folder: Folder) -> dict[int, str]:
    return {
        int(match[1]): match[0] for match in folder.matching(r"(?:base|delta)=(\d+)")
    }


def _to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _anti_join(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Left anti join on all columns of ``right_df``. Using a struct as the join key makes the join null-safe."""
    join_key = F.struct(*right_df.columns).alias("_whole")
    return (
        left_df.select("*", join_key)
        .join(right_df.select(join_key), "_whole", "left_anti")
        .drop("_whole")
    )
