"""Build a global index over WARC archives, ordered by URL key and timestamp, using an external merge sort.

1. Each archive is read once, and its captures are sorted locally into runs of CDXJ lines.
2. Splitters sampled from the runs range-partition the key space. Splitters are CDXJ lines rather than URL
   keys, so the captures of a hot URL can span multiple partitions, which avoids skew.
3. Each partition merges its slice of every run with a loser tree, so captures are never re-sorted.
4. A prefix sum over one summary row per partition assigns global positions to the captures.
"""

from __future__ import annotations

import json
import math
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tailback.llm import files
from tailback.llm.runtime import Columns, map_groups, map_partitions, materialise
from tailback.llm.warc import CAPTURE_SCHEMA, WarcRecord, iter_manifest_records

CAPTURES_PER_RUN = 50_000
CAPTURES_PER_PARTITION = 100_000

# These limits bound the size of the broadcast splitters, and therefore the number of partition summary rows.
_MAX_PARTITIONS = 1 << 17
_SPLITTER_CHARS = 512
_SAMPLES_PER_PARTITION = 100

_URL_PATTERN = re.compile(
    r"(?:[a-z][a-z0-9+.-]*://)(?:[^/?#]*@)?([^/?#]*?)(?::(\d*))?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?"
)
_WWW_PREFIX_PATTERN = re.compile(r"^www\d*\.")


def build_index(
    spark: SparkSession,
    folder: str,
    run_captures: int = CAPTURES_PER_RUN,
    part_captures: int = CAPTURES_PER_PARTITION,
) -> DataFrame:
    """Read the archives in ``folder`` and return one index row per capture.

    In addition to the ``warc.CAPTURE_SCHEMA`` columns, each row has ``url_key``, ``fetched_at``, ``position``
    (its 0-based global rank by those two columns) and ``capture_number`` (its 1-based rank within the URL key).
    Ties on key and second are broken by the rest of the CDXJ line, starting with the page id compared as text.
    Duplicate pages each get a row, and a folder with no archives produces an empty result.
    """
    manifest = files.read_manifest(spark, folder)
    n_captures = manifest.agg(F.sum("n_records")).first()[0] or 0
    runs = materialise(
        _build_sorted_runs(
            manifest, files.resolve_absolute_uri(spark, folder), run_captures
        )
    )
    n_partitions = min(
        max(
            math.ceil(n_captures / part_captures), spark.sparkContext.defaultParallelism
        ),
        _MAX_PARTITIONS,
    )
    slices = _range_partition_runs(
        runs, _sample_splitters(runs, n_partitions, n_captures)
    )
    schema = "part INT, rank BIGINT, number BIGINT, url_key STRING, time STRING, capture STRING"
    return _assign_global_ranks(
        materialise(map_groups(slices, ["part"], _merge_partition, schema))
    )


def url_key(url: str) -> str:
    """The sort-friendly form of a URL: ``https://www.Example.org/a/?b=2&a=1#c`` is ``org,example)/a?a=1&b=2``.

    Anything that is no URL with a host is only lower-cased.
    """
    if not (match := _URL_PATTERN.fullmatch(url.lower())):
        return url.lower() or "-"
    host, port, path, query = match.groups("")
    key = ",".join(reversed(_WWW_PREFIX_PATTERN.sub("", host).strip(".").split(".")))
    key += f":{port}" if port not in ("", "80", "443") else ""
    key += f"){path.rstrip('/') or '/'}"
    return f"{key}?{'&'.join(sorted(query.split('&')))}" if query else key


def loser_tree_merge(runs: Sequence[Iterable[str]]) -> Iterator[str]:
    """Merge sorted runs with one comparison per level of a tournament tree. Ties go to the earlier run.

    Each internal node stores the loser of its comparison, so replacing the winner only replays one leaf-to-root path.
    """
    n_runs = len(runs)
    iterators = [iter(run) for run in runs]

    def next_entry(run_idx: int) -> tuple[bool, str, int]:
        line = next(iterators[run_idx], None)
        return line is None, line or "", run_idx

    winners = [None] * n_runs + [next_entry(run_idx) for run_idx in range(n_runs)]
    losers = [None] * n_runs
    for node in range(n_runs - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    exhausted, line, run_idx = winners[1] if n_runs else (True, "", 0)
    while not exhausted:
        yield line
        entry = next_entry(run_idx)
        node = (n_runs + run_idx) // 2
        while node:
            if losers[node] < entry:
                losers[node], entry = entry, losers[node]
            node //= 2
        exhausted, line, run_idx = entry


def _format_cdxj_line(record: WarcRecord) -> str:
    """Format a record as a CDXJ line. Keys contain no characters below ``!``, so lines sort by key, then timestamp."""
    capture = record.capture()
    timestamp = re.sub(r"\D", "", record.fields["WARC-Date"])
    return f"{url_key(capture['url'])} {timestamp} {json.dumps(capture, separators=(',', ':'))}"


def _build_sorted_runs(
    manifest: DataFrame, folder_uri: str, run_captures: int
) -> DataFrame:
    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for lines in batched(
            map(_format_cdxj_line, iter_manifest_records(folder_uri, batches)),
            run_captures,
        ):
            yield {"lines": [sorted(lines)]}

    return map_partitions(
        files.repartition_by_file(manifest), read_partition, "lines ARRAY<STRING>"
    )


def _sample_splitters(runs: DataFrame, n_partitions: int, n_captures: int) -> list[str]:
    sample_interval = max(n_captures // (n_partitions * _SAMPLES_PER_PARTITION), 1)
    sample_df = runs.selectExpr(
        f"explode(filter(lines, line -> pmod(xxhash64(line), {sample_interval}) = 0)) AS line"
    )
    partitioned_df = sample_df.select(
        F.left("line", F.lit(_SPLITTER_CHARS)).alias("line")
    ).repartitionByRange(n_partitions, "line")
    lower_bounds = partitioned_df.groupBy(F.spark_partition_id()).agg(
        F.min("line").alias("line")
    )
    return sorted(row.line for row in lower_bounds.collect())[1:]


def _range_partition_runs(runs: DataFrame, splitters: list[str]) -> DataFrame:
    broadcast_splitters = runs.sparkSession.sparkContext.broadcast(splitters)

    def split_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for run in (run.as_py() for batch in batches for run in batch["lines"]):
            slices = {
                partition_id: list(lines)
                for partition_id, lines in groupby(
                    run, lambda line: bisect_right(broadcast_splitters.value, line)
                )
            }
            yield {"part": list(slices), "lines": list(slices.values())}

    return map_partitions(runs, split_runs, "part INT, lines ARRAY<STRING>")


def _merge_partition(slices: pa.Table) -> Columns:
    keys, timestamps, captures = zip(
        *(line.split(" ", 2) for line in loser_tree_merge(slices["lines"].to_pylist()))
    )
    return {
        "part": pa.repeat(slices["part"][0], len(keys)),
        "rank": range(len(keys)),
        "number": [
            capture_number
            for _, group in groupby(keys)
            for capture_number, _ in enumerate(group, 1)
        ],
        "url_key": keys,
        "time": timestamps,
        "capture": captures,
    }


def _assign_global_ranks(merged_df: DataFrame) -> DataFrame:
    """Convert partition-local ranks and capture numbers to global ones."""
    partition_stats = merged_df.groupBy("part").agg(
        F.count("*").alias("size"),
        F.expr("min_by(xxhash64(url_key), rank) AS first_key"),
        F.expr("max_by(xxhash64(url_key), rank) AS last_key"),
        F.expr("max_by(number, rank) AS last_number"),
    )
    window = Window.orderBy("part")
    partition_stats = partition_stats.withColumns(
        {
            "end": F.sum("size").over(window),
            "previous_key": F.lag("last_key").over(window),
        }
    ).withColumn(
        "last_history_start",
        F.expr("IF(last_key <=> previous_key, NULL, end - last_number)"),
    )
    previous_key_start = F.max("last_history_start").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    partition_offsets = partition_stats.withColumn(
        "open_since", previous_key_start
    ).selectExpr(
        "part",
        "end - size AS start",
        "IF(first_key <=> previous_key, end - size - open_since, 0) AS carried",
    )
    ranked_df = merged_df.join(F.broadcast(partition_offsets), "part").selectExpr(
        "start + rank AS position",
        "url_key",
        "to_timestamp(concat(time, ' Z'), 'yyyyMMddHHmmss X') AS fetched_at",
        "number + IF(number = rank + 1, carried, 0) AS capture_number",
        f"from_json(capture, '{CAPTURE_SCHEMA}') AS capture",
    )
    return ranked_df.select(*ranked_df.columns[:-1], "capture.*")
