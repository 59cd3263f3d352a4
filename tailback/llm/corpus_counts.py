"""Compute corpus-wide counts for the keys in each block of a corpus.

A single shuffle handles both aggregation and lookup: each block sends its distinct keys and local counts, and
receives the totals in the same order, so responses omit the keys. Keys are 64-bit hashes, and a *shard* is a hash
range. Each block sends a given key at most once. If there are too many blocks for one task, their counts are first
pre-aggregated in pools (tree aggregation), so task size stays bounded regardless of corpus size or key skew.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailback.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    decode_varints,
    rank,
    is_run_start,
    encode_varints,
)
from tailback.llm.runtime import Columns, map_groups

BLOCKS_PER_POOL = 1 << 20
REQUEST_SCHEMA = "shard INT, block BIGINT, keys BINARY, counts BINARY"

_RESPONSE_SCHEMA = "shard INT, block BIGINT, totals BINARY, n_seen BIGINT"


def build_count_requests(
    block_id: int, keys: np.ndarray, counts: np.ndarray, n_shards: int
) -> Columns:
    """Build one ``REQUEST_SCHEMA`` row per shard from a block's distinct, ascending ``keys`` and their ``counts``."""
    shard_ids = (keys >> 33).view(np.int64) * n_shards >> 31
    shard_starts = np.flatnonzero(is_run_start(shard_ids))
    return {
        "shard": shard_ids[shard_starts],
        "block": np.full(len(shard_starts), block_id),
        **_pack_key_counts(keys, counts, shard_starts),
    }


def aggregate_count_requests(
    requests: DataFrame, n_blocks: int, pool_blocks: int = BLOCKS_PER_POOL
) -> DataFrame:
    """Return the corpus-wide ``totals`` for each request, keyed by ``shard`` and ``block``.

    Summing ``n_seen`` gives the number of distinct keys with a non-zero count.
    """
    if n_blocks <= pool_blocks:
        return map_groups(requests, ["shard"], _aggregate_shard, _RESPONSE_SCHEMA)
    n_pools = math.ceil(n_blocks / max(pool_blocks, 2))
    pooled_requests = requests.withColumn("pool", F.pmod(F.xxhash64("block"), n_pools))
    pool_totals = aggregate_count_requests(
        map_groups(
            pooled_requests, ["shard", "pool"], _build_pool_request, REQUEST_SCHEMA
        ),
        n_pools,
        pool_blocks,
    )
    requests_and_totals = pooled_requests.unionByName(
        pool_totals.withColumnRenamed("block", "pool"), allowMissingColumns=True
    )
    return map_groups(
        requests_and_totals, ["shard", "pool"], _build_pool_responses, _RESPONSE_SCHEMA
    )


def decode_totals(responses: pa.Table) -> np.ndarray:
    """Decode one block's responses into an array of totals aligned with its keys."""
    return decode_varints(flatten_bytes(responses.sort_by("shard")["totals"])[0])


class _KeyCounts:
    """The distinct ``keys`` in a table of requests, with their summed ``counts``."""

    def __init__(self, requests: pa.Table):
        data, byte_offsets = flatten_bytes(requests["keys"])
        keys = data.view(np.uint64).copy()
        self._bounds = byte_offsets // 8
        self._numbers, unique_indices = rank(keys)
        self._requests = requests
        self.keys = keys[unique_indices]
        self.counts = np.zeros(len(unique_indices), np.int64)
        np.add.at(
            self.counts,
            self._numbers,
            decode_varints(flatten_bytes(requests["counts"])[0]),
        )

    def answers(self, totals: np.ndarray, n_seen: int) -> Columns:
        """Build one response per request from ``totals``, which must be aligned with the distinct keys."""
        encoded, offsets = encode_varints(totals[self._numbers])
        return {
            "shard": self._requests["shard"],
            "block": self._requests["block"],
            "totals": to_binary_array(encoded, offsets[self._bounds]),
            "n_seen": np.pad([n_seen], (0, len(self._requests) - 1)),
        }


def _aggregate_shard(requests: pa.Table) -> Columns:
    key_counts = _KeyCounts(requests)
    return key_counts.answers(key_counts.counts, np.count_nonzero(key_counts.counts))


def _build_pool_request(requests: pa.Table) -> Columns:
    key_counts = _KeyCounts(requests)
    return {
        "shard": requests["shard"][:1],
        "block": requests["pool"][:1],
        **_pack_key_counts(key_counts.keys, key_counts.counts, [0]),
    }


def _build_pool_responses(rows: pa.Table) -> Columns:
    is_response = pc.field("totals").is_valid()
    pool_response = rows.filter(is_response)
    return _KeyCounts(rows.filter(~is_response)).answers(
        decode_totals(pool_response), pool_response["n_seen"][0].as_py()
    )


def _pack_key_counts(
    keys: np.ndarray, counts: np.ndarray, shard_starts: np.ndarray | list[int]
) -> Columns:
    bounds = np.append(shard_starts, len(keys))
    encoded, offsets = encode_varints(counts)
    return {
        "keys": to_binary_array(keys, bounds),
        "counts": to_binary_array(encoded, offsets[bounds]),
    }
