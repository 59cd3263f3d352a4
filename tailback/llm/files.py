"""Helpers for tasks that write directly to shared storage, in formats that Spark has no writer for.

Each task attempt writes to unique file names, and only files listed in the folder's ``manifest``
table are committed. Spark commits that table, so a failed, retried or speculative task may leave
orphan files but never adds a partial or duplicate file to the results.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession


def resolve_absolute_uri(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI of ``folder``, so that tasks resolve it the same way as Spark."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(folder))
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(path)
        .toUri()
        .toASCIIString()
    )


def generate_file_name(suffix: str) -> str:
    """Generate a file name that is unique across tasks and attempts."""
    return f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}{suffix}"


def create_file(folder_uri: str, name: str) -> pa.NativeFile:
    """Open an uncompressed output stream to a new file."""
    filesystem, folder = fs.FileSystem.from_uri(folder_uri)
    filesystem.create_dir(folder)
    return filesystem.open_output_stream(
        f"{folder}/{name}", compression=None, buffer_size=1 << 20
    )


def open_file(folder_uri: str, name: str) -> pa.NativeFile:
    """Open a file for random access, memory-mapping it if it is on the local file system."""
    filesystem, folder = fs.FileSystem.from_uri(folder_uri)
    opener = (
        pa.memory_map
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file
    )
    return opener(f"{folder}/{name}")


def commit_manifest(files: DataFrame, folder: str) -> DataFrame:
    """Run the tasks that write ``files`` and commit the manifest listing them. Fails if a manifest already exists."""
    files.write.parquet(f"{folder}/manifest")
    return read_manifest(files.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of ``folder``, which has one row per committed file."""
    return spark.read.parquet(f"{folder}/manifest")


def repartition_by_file(manifest: DataFrame) -> DataFrame:
    """Repartition to one task per file, since each small manifest row refers to a large file."""
    return manifest.repartitionByRange(max(manifest.count(), 1), "file")
