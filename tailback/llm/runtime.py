"""Helpers for running the corpus operators' Python code on executors and checkpointing intermediate results."""

from __future__ import annotations

import io
import os
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

import tailback
from tailback.llm.arrays import batches
from tailback.session import checkpoint, resolve_target_dir, temporarily

Columns = Mapping[str, Any]

CHUNK_BYTES = 1 << 20
MAX_VOCABULARY_BYTES = 64 << 20

_SOURCE_ARCHIVE_NAME = "tailback-sources.zip"
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 6 << 20
_ROW_OVERHEAD_BYTES = 64


def prepare_executors(spark: SparkSession) -> None:
    """Ship this package to the executors once, and set a small Arrow batch size unless one is already configured."""
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, str(_ARROW_BATCH_BYTES))
    if any(
        name.endswith(_SOURCE_ARCHIVE_NAME) for name in spark.sparkContext.listFiles
    ):
        return
    package_dir = Path(tailback.__file__).parent
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w", strict_timestamps=False) as zip_file:
        for source_file in package_dir.rglob("*.py"):
            zip_file.write(source_file, source_file.relative_to(package_dir.parent))
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
        resolve_target_dir(spark, None), _SOURCE_ARCHIVE_NAME
    )
    stream = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
    stream.write(archive.getvalue())
    stream.close()
    spark.sparkContext.addPyFile(path.toString())


def materialise(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and clean up its upstream shuffle files."""
    with temporarily(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return checkpoint(df.select("*"))


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast[bytes]:
    """Broadcast a tokenizer file so that it only needs to exist on the driver."""
    if os.path.getsize(path) > MAX_VOCABULARY_BYTES:
        raise ValueError(
            f"{path} is larger than the {MAX_VOCABULARY_BYTES} bytes that a vocabulary may take."
        )
    return spark.sparkContext.broadcast(Path(path).read_bytes())


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., Any], return_type: str
) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF that returns ``return_type``.

    ``func`` receives Arrow arrays, chunked so that the first argument is about a megabyte. It returns one
    value per row or, for a struct type, a mapping from field name to values.
    """
    prepare_executors(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def convert_result(values: Any) -> pa.Array:
        if isinstance(values, Mapping):
            return _to_record_batch(values, pa.schema(arrow_type)).to_struct_array()
        return pa.array(values, arrow_type)

    def evaluate(*columns: pa.Array) -> pa.Array:
        results = [
            func(*(column[row_slice] for column in columns))
            for row_slice in _chunk_slices(columns[0], CHUNK_BYTES)
        ]
        return pa.chunked_array(
            map(convert_result, results), arrow_type
        ).combine_chunks()

    # Mark as nondeterministic so the optimizer does not duplicate the call in each expression that uses its result.
    return F.arrow_udf(evaluate, return_type).asNondeterministic()


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    sized_by: str | None = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each chunk of rows and return the results as a DataFrame.

    Each chunk holds about ``chunk_bytes`` of the ``sized_by`` column, or one Arrow batch if ``sized_by`` is None.
    """

    def process_partition(partition: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in partition:
            for row_slice in (
                _chunk_slices(batch[sized_by], chunk_bytes)
                if sized_by
                else [slice(None)]
            ):
                yield func(batch[row_slice])

    return map_partitions(df, process_partition, schema)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings from column name to Arrow-convertible values."""
    prepare_executors(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    return df.mapInArrow(
        lambda partition: (
            _to_record_batch(columns, arrow_schema) for columns in func(partition)
        ),
        schema,
    )


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Run ``applyInArrow`` with a function that returns columns by name. The caller must bound the group size."""
    prepare_executors(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_group(group: pa.Table) -> pa.Table:
        return pa.table(_to_record_batch(func(group), arrow_schema))

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, replacing any existing columns with the same names."""
    return flatten_structs(df, F.struct("*"), struct)


def flatten_structs(df: DataFrame, old_struct: Column, new_struct: Column) -> DataFrame:
    """Flatten two structs into columns, with fields of ``new_struct`` replacing same-named fields of ``old_struct``.

    Operators pack the caller's row into a single struct to avoid name collisions with their internal columns.
    """
    structs_df = df.select(old_struct.alias("old"), new_struct.alias("new"))
    new_names = {name.lower() for name in structs_df.schema["new"].dataType.names}
    retained_names = [
        name
        for name in structs_df.schema["old"].dataType.names
        if name.lower() not in new_names
    ]
    return structs_df.select(
        *(structs_df["old"][name].alias(name) for name in retained_names), "new.*"
    )


def _chunk_slices(column: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    return batches(
        pc.binary_length(column).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES,
        chunk_bytes,
    )


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [_to_arrow_array(columns[field.name], field.type) for field in schema],
        schema=schema,
    )


def _to_arrow_array(values: Any, arrow_type: pa.DataType) -> pa.Array:
    values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type)
    )
