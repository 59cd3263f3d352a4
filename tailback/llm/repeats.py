"""Exact substring deduplication: remove every long substring that occurs more than once in a corpus.

A single suffix array over the whole corpus cannot be distributed, so the suffixes are partitioned first.
The *anchor* (minimizer) of a window of ``length`` bytes is the minimum hash of its shorter fixed-width substrings.
Identical windows have the same anchor, and consecutive windows that share an anchor form a *segment*. Then:

1. Segments whose anchor occurs only once cannot contain a repeat. They are dropped before any text is shuffled.
2. Segments are deduplicated by anchor and 64-bit content hash into *variants*, each with a copy count.
3. Variants are partitioned by anchor, and each task finds repeats by merging per-shard BWTs (:mod:`.bwt`).
4. A skewed anchor with too many variants for one task, as at the edge of boilerplate, is repartitioned using
   wider anchors. The widest is the window itself, which has only one variant, so task memory stays bounded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tailback.llm import bwt
from tailback.llm.arrays import (
    GOLDEN_RATIO_64,
    batches,
    to_binary_array,
    flatten_bytes,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    is_run_start,
)
from tailback.llm.runtime import (
    Columns,
    make_arrow_udf,
    map_chunks,
    map_partitions,
    materialise,
    flatten_structs,
)
from tailback.llm.words import LOW_BYTE_MASKS, sliding_uint64_view
from tailback.operators.joins import skew_join_aggregate

MIN_REPEAT_BYTES = 200
MAX_REPEAT_BYTES = 10_000
ANCHOR_BYTES = 1 << 19

_BLOCK_BYTES = 1 << 16
_SLAB_WINDOWS = 1 << 15
_SLAB_POSITION_MASK = np.uint64(0xFFFF)
_SOURCE_KEY = ["source", "source_hash"]
_VARIANT_KEY = ["anchor", "content"]
_SEGMENTS_SCHEMA = "source BIGINT, source_hash BIGINT, copies INT, anchor BIGINT, content BIGINT, start INT, size INT, recurs BOOLEAN"
_RESULT_SCHEMA = "n_bytes BIGINT, n_removed BIGINT, spans ARRAY<STRUCT<start: INT, end: INT>>, kept BINARY"


def remove_repeats(
    docs_df: DataFrame,
    length: int = MIN_REPEAT_BYTES,
    whole_characters: bool = False,
    anchor_bytes: int = ANCHOR_BYTES,
) -> DataFrame:
    """Remove every byte of ``text`` covered by a ``length``-byte substring that also occurs elsewhere in the corpus.

    All occurrences are removed, including the first. They may overlap or be in the same document, but never
    cross a document boundary. Adds ``n_bytes``, ``n_removed``, ``spans`` (the maximal removed byte ranges) and
    ``kept`` (the remaining bytes), replacing any existing columns with those names. With ``whole_characters``,
    partially removed characters are also dropped from ``kept``, so it is valid UTF-8. ``anchor_bytes`` caps
    the bytes that one anchor may send to a task; it does not affect the result.

    Null text is treated as empty, and texts shorter than ``length`` are unchanged. Duplicate rows count as
    repeats of each other, and ``doc_id`` may be null or non-unique. The result has exactly the rows of ``docs_df``.
    """
    if not 1 <= length <= MAX_REPEAT_BYTES:
        raise ValueError(
            f"The length must be between 1 and {MAX_REPEAT_BYTES}, not {length}."
        )
    # Include the id in the join key so that duplicates of one text are spread across tasks.
    key_exprs = ["nvl(bigint(doc_id), 0L) AS source", "xxhash64(text) AS source_hash"]
    anchor_widths = sorted({max(length // 3, 1), length - length // 12, length})
    ranges_df = _find_repeated_ranges(
        docs_df.selectExpr(*key_exprs, "binary(text) AS text", "1 AS copies"),
        length,
        anchor_widths,
        anchor_bytes,
    )
    spans_df = materialise(
        ranges_df.groupBy(*_SOURCE_KEY).agg(
            F.collect_set(F.array("start", "end")).alias("spans")
        )
    )

    remove_spans_udf = make_arrow_udf(
        docs_df.sparkSession,
        lambda texts, ranges: _cut(texts, ranges, whole_characters),
        _RESULT_SCHEMA,
    )
    joined_df = docs_df.selectExpr("struct(*) AS row", *key_exprs).join(
        spans_df, _SOURCE_KEY, "left"
    )
    return flatten_structs(
        joined_df,
        F.col("row"),
        remove_spans_udf(F.col("row.text").cast("binary"), F.flatten("spans")),
    )


def _find_repeated_ranges(
    texts_df: DataFrame, length: int, anchor_widths: Sequence[int], anchor_bytes: int
) -> DataFrame:
    """Return the byte ranges ``start, end`` covered by repeated windows in each source. Ranges may overlap."""
    segments_df = map_chunks(
        texts_df,
        lambda chunk: _segments(chunk, length, anchor_widths[0]),
        _SEGMENTS_SCHEMA,
    )
    anchor_counts_df = segments_df.groupBy("anchor").agg(
        F.expr("sum(IF(recurs, 2, 1)) AS occurrences")
    )
    candidates_df = materialise(
        skew_join_aggregate(
            segments_df,
            anchor_counts_df.where("occurrences > 1"),
            "anchor",
            "left_semi",
        )
    )
    variants_df = materialise(
        _build_variants(
            texts_df, candidates_df, anchor_bytes if anchor_widths[1:] else None
        )
    )

    partitioned_df = (
        variants_df.where("NOT crowded")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    schema = "anchor BIGINT, content BIGINT, first INT, after INT"
    repeats_df = map_partitions(
        partitioned_df,
        lambda partition: (
            _find_block_repeats(block, length)
            for block in _rebatch_by_anchor(partition)
        ),
        schema,
    )
    skewed_df = variants_df.where("crowded").selectExpr(
        "anchor AS source", "content AS source_hash", "text", "copies"
    )
    if not skewed_df.isEmpty():
        repeats_df = repeats_df.union(
            _find_repeated_ranges(skewed_df, length, anchor_widths[1:], anchor_bytes)
        )
    joined_df = candidates_df.join(repeats_df.hint("merge"), _VARIANT_KEY)
    return joined_df.selectExpr(
        *_SOURCE_KEY, "start + first AS start", "start + after AS end"
    )


def _build_variants(
    texts_df: DataFrame, candidates_df: DataFrame, anchor_bytes: int | None
) -> DataFrame:
    """Deduplicate the candidates, extract each one's bytes from any of its sources, and flag skewed anchors."""
    first_aggs = [F.first(name).alias(name) for name in (*_SOURCE_KEY, "start", "size")]
    variants_df = candidates_df.groupBy(*_VARIANT_KEY).agg(
        F.expr("int(least(sum(copies), 2)) AS copies"), *first_aggs
    )
    variants_df = materialise(variants_df)
    is_skewed = F.sum("size") > anchor_bytes if anchor_bytes else F.lit(False)
    flagged_df = skew_join_aggregate(
        variants_df,
        variants_df.groupBy("anchor").agg(is_skewed.alias("crowded")),
        "anchor",
    )
    request_struct = F.struct(*_VARIANT_KEY, "copies", "crowded", "start", "size")
    requests_df = texts_df.join(
        flagged_df.groupBy(*_SOURCE_KEY).agg(
            F.collect_list(request_struct).alias("requests")
        ),
        _SOURCE_KEY,
    )

    def extract_substrings(chunk: pa.RecordBatch) -> Columns:
        data, offsets = flatten_bytes(chunk["text"])
        requests = pa.RecordBatch.from_struct_array(chunk["requests"].flatten())
        starts = (
            np.repeat(offsets[:-1], chunk["requests"].value_lengths())
            + requests["start"].to_numpy()
        )
        sizes = requests["size"].to_numpy()
        substrings = to_binary_array(
            data[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
        )
        return {
            **dict(zip(requests.column_names, requests.columns)),
            "text": substrings,
        }

    schema = "anchor BIGINT, content BIGINT, copies INT, crowded BOOLEAN, text BINARY"
    return map_chunks(
        requests_df.select("text", "requests"),
        extract_substrings,
        schema,
        chunk_bytes=1 << 18,
    )


def _segments(chunk: pa.RecordBatch, length: int, anchor_width: int) -> Columns:
    data, offsets = flatten_bytes(chunk["text"])
    change_positions, anchors = _find_anchor_changes(data, length, anchor_width)
    starts = np.union1d(change_positions, offsets[:-1])
    anchors = anchors[np.searchsorted(change_positions, starts, "right") - 1]
    text_indices = np.searchsorted(offsets[:-1], starts, "right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(data)) + length - 1, offsets[text_indices + 1]
    )
    has_full_window = starts + length <= ends
    starts, ends, anchors, text_indices = (
        starts[has_full_window],
        ends[has_full_window],
        anchors[has_full_window],
        text_indices[has_full_window],
    )

    # In periodic text, the anchor advances to its own next occurrence every few bytes. Merge those segments.
    run_start = np.maximum.accumulate(starts * is_run_start(text_indices, anchors))
    first = np.flatnonzero(is_run_start(run_start, (starts - run_start) // length))
    last = first + np.diff(first, append=len(starts)) - 1
    starts, ends, text_indices, view = (
        starts[first],
        ends[last],
        text_indices[first],
        memoryview(data),
    )
    content_hashes = [
        xxh3_64_intdigest(view[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    columns = {
        name: chunk[name].to_numpy()[text_indices] for name in (*_SOURCE_KEY, "copies")
    }
    return columns | {
        "anchor": anchors[first].view(np.int64),
        "content": np.array(content_hashes, np.uint64).view(np.int64),
        "start": starts - offsets[text_indices],
        "size": ends - starts,
        "recurs": (last > first) | (columns["copies"] > 1),
    }


def _find_anchor_changes(
    data: np.ndarray, length: int, anchor_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and anchors of the windows whose anchor position differs from the previous window's."""
    words = sliding_uint64_view(data, length + 1)
    word_bytes = min(anchor_width, 8)
    change_positions, anchors = [], []
    for start in range(0, len(data) + 1, _SLAB_WINDOWS):
        word_hashes = mix64(
            words[start : start + _SLAB_WINDOWS + length - word_bytes + 1]
            & LOW_BYTE_MASKS[word_bytes]
        )
        hashes = _widen_windows(
            word_hashes,
            word_bytes,
            anchor_width,
            lambda left, right: (left ^ left >> 32) * GOLDEN_RATIO_64 + right,
        )
        hashes_with_position = hashes & ~_SLAB_POSITION_MASK | np.arange(
            len(hashes), dtype=np.uint64
        )
        minimizers = _widen_windows(
            hashes_with_position, 1, length - anchor_width + 1, np.minimum
        )
        # Slabs overlap by one window so that a slab boundary never splits a segment.
        slab_changes = np.flatnonzero(is_run_start(minimizers))[1 if start else 0 :]
        change_positions.append(start + slab_changes)
        anchors.append(hashes[minimizers[slab_changes] & _SLAB_POSITION_MASK])
    return np.concatenate(change_positions), np.concatenate(anchors)


def _widen_windows(
    values: np.ndarray,
    width: int,
    target_width: int,
    combine: Callable[..., np.ndarray],
) -> np.ndarray:
    """Extend sliding-window aggregates from ``width`` to ``target_width`` by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _rebatch_by_anchor(partition: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch variants sorted by anchor into small blocks, never splitting an anchor across blocks."""
    pending = []
    for batch in partition:
        rows = pa.concat_batches([*pending, batch])
        starts = np.flatnonzero(is_run_start(rows["anchor"].to_numpy()))
        *full_blocks, last_block = batches(
            np.add.reduceat(pc.binary_length(rows["text"]).to_numpy(), starts),
            _BLOCK_BYTES,
        )
        yield from (
            rows[starts[block.start] : starts[block.stop]] for block in full_blocks
        )
        pending = [rows[starts[last_block.start] :]]
    yield from pending


def _find_block_repeats(block: pa.RecordBatch, length: int) -> Columns:
    variant_indices, starts, ends = bwt.find_repeated_spans(
        *flatten_bytes(block["text"]), block["copies"].to_numpy(), length
    )
    return {name: block[name].take(variant_indices) for name in _VARIANT_KEY} | {
        "first": starts,
        "after": ends,
    }


def _cut(
    texts: pa.Array, repeated_ranges: pa.Array, whole_characters: bool
) -> list[tuple]:
    """Merge each text's ranges, given as alternating start and end offsets, and remove them from the text."""
    results = []
    for text, ranges in zip(texts.fill_null(b"").to_pylist(), repeated_ranges):
        spans = []
        if ranges.is_valid:
            starts, ends = np.sort(ranges.values.to_numpy().reshape(-1, 2), axis=0).T
            has_gap = starts[1:] > ends[:-1]
            spans = list(
                zip(
                    starts[np.append(True, has_gap)].tolist(),
                    ends[np.append(has_gap, True)].tolist(),
                )
            )
        boundaries = [0, *(offset for span in spans for offset in span), len(text)]
        kept_parts = [
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        ]
        if whole_characters:
            kept_parts = [part.decode(errors="ignore").encode() for part in kept_parts]
        results.append(
            (
                len(text),
                sum(end - start for start, end in spans),
                spans,
                b"".join(kept_parts),
            )
        )
    return results
