"""Byte-level BPE encoding and decoding with tiktoken and a local rank file.

Token ids are packed into one binary value per document, four little-endian bytes per id, so Spark avoids
per-element serialisation. :func:`unpack_ids` converts them to an array. None of these functions shuffle.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession

from tailback.llm.arrays import flatten_bytes
from tailback.llm.runtime import (
    Columns,
    broadcast_vocabulary,
    make_arrow_udf,
    with_struct_fields,
)

# The pre-tokenisation pattern used with the byte-level rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PIECE_CHARS = 1 << 15
ID_TYPE = np.dtype("<u4")

# No SPLIT_PATTERN match or lookahead crosses the start of a whitespace run or the end of a word.
_SAFE_BOUNDARY = regex.compile(
    r"(?<=\P{White_Space})(?=\p{White_Space})|(?<=\p{L})(?=\p{P})"
)
_SPACE_RUN = regex.compile(r"\p{White_Space}*")


def encode(
    docs: DataFrame, rank_file: str, piece_chars: int = PIECE_CHARS
) -> DataFrame:
    """Add an ``ids`` column with the packed token ids of ``text``, identical to tiktoken's output for the full text.

    Texts longer than ``piece_chars`` are encoded in pieces, split only where tokenisation is unaffected.
    Special tokens are treated as ordinary text. Null or empty text yields no ids, and invalid UTF-8 is
    replaced with U+FFFD. All rows, including duplicates, and all other columns are preserved. An existing
    ``ids`` column is overwritten.
    """
    ranks = broadcast_vocabulary(docs.sparkSession, rank_file)
    encode_udf = make_arrow_udf(
        docs.sparkSession,
        lambda texts: _encode_batch(ranks.value, texts, piece_chars),
        "BINARY",
    )
    return docs.withColumn("ids", encode_udf("text"))


def decode(encoded_df: DataFrame, rank_file: str) -> DataFrame:
    """Add a ``decoded`` column with the raw bytes decoded from the packed ``ids``.

    The result is binary because a slice of ids can end in the middle of a character. Null ids decode to empty
    bytes, an out-of-vocabulary id fails the job, and an existing ``decoded`` column is overwritten.
    """
    ranks = broadcast_vocabulary(encoded_df.sparkSession, rank_file)
    decode_udf = make_arrow_udf(
        encoded_df.sparkSession,
        lambda ids: _decode_batch(ranks.value, ids.to_pylist()),
        "BINARY",
    )
    return encoded_df.withColumn("decoded", decode_udf("ids"))


def encode_and_decode(
    docs: DataFrame, rank_file: str, piece_chars: int = PIECE_CHARS
) -> DataFrame:
    """Apply :func:`encode` and then :func:`decode`, using one Python worker per task instead of two."""
    ranks = broadcast_vocabulary(docs.sparkSession, rank_file)

    def round_trip(texts: pa.Array) -> Columns:
        ids = _encode_batch(ranks.value, texts, piece_chars)
        return {"ids": ids, "decoded": _decode_batch(ranks.value, ids)}

    return with_struct_fields(
        docs,
        make_arrow_udf(docs.sparkSession, round_trip, "ids BINARY, decoded BINARY")(
            "text"
        ),
    )


def unpack_ids(spark: SparkSession, ids: Column | str) -> Column:
    """Convert packed token ids to an integer array column."""

    def unpack(packed_ids: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(packed_ids)
        return pa.ListArray.from_arrays(offsets // ID_TYPE.itemsize, data.view("<i4"))

    return make_arrow_udf(spark, unpack, "ARRAY<INT>")(ids)


def split_at_safe_boundaries(text: str, piece_chars: int) -> Iterator[str]:
    """Split ``text`` at the first safe boundary after every ``piece_chars`` characters."""
    start = 0
    while boundary := _SAFE_BOUNDARY.search(text, start + piece_chars):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def _encode_batch(rank_lines: bytes, texts: pa.Array, piece_chars: int) -> list[bytes]:
    encoding = _load_encoding(rank_lines)
    raw_texts = texts.cast(pa.binary()).fill_null(b"").to_pylist()
    return [
        _encode_text(encoding, text.decode(errors="replace"), piece_chars)
        for text in raw_texts
    ]


def _decode_batch(rank_lines: bytes, packed_ids: list[bytes | None]) -> list[bytes]:
    encoding = _load_encoding(rank_lines)
    return [
        encoding.decode_bytes(np.frombuffer(ids or b"", ID_TYPE).tolist())
        for ids in packed_ids
    ]


def _encode_text(encoding: tiktoken.Encoding, text: str, piece_chars: int) -> bytes:
    piece_ids = (
        _encode_piece(encoding, piece, piece_chars)
        for piece in split_at_safe_boundaries(text, piece_chars)
    )
    return b"".join(np.array(ids, ID_TYPE).tobytes() for ids in piece_ids)


def _encode_piece(
    encoding: tiktoken.Encoding, piece: str, piece_chars: int
) -> list[int]:
    """Encode a piece, bypassing the regex engine for very long whitespace runs to avoid a stack overflow.

    A run cannot start after ``piece_chars``, since the piece would have been split there, so any very long
    run must span that position.
    """
    end = _SPACE_RUN.match(piece, piece_chars).end()
    if end <= 2 * piece_chars:
        return encoding.encode_ordinary(piece)
    start = piece_chars - _SPACE_RUN.match(piece[piece_chars - 1 :: -1]).end()
    # The run is a single regex match, excluding its last character if more text follows.
    end -= end < len(piece)
    whitespace_ids = encoding._encode_single_piece(piece[start:end])
    return (
        encoding.encode_ordinary(piece[:start])
        + whitespace_ids
        + encoding.encode_ordinary(piece[end:])
    )


@lru_cache(maxsize=1)
def _load_encoding(rank_lines: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in rank_lines.splitlines() if line.strip())
    ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding(
        "local", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
