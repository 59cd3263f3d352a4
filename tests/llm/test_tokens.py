"""Tests for byte-level BPE and token files, checked against the reference tokenizer libraries on unchunked text."""

import base64
import hashlib
import zlib
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tailback.llm import byte_bpe, queries, token_files
from tailback.llm.inputs import (
    BYTE_BPE_RANKS_FILE,
    WORD_TOKENIZER_FILE,
    resolve_tokenizer_path,
)
from tailback.llm.vocabulary import Vocabulary
from tests.llm.texts import make_documents_df, make_random_text, with_edge_case_rows
from tests.support import assert_rows_equal


@cache
def byte_encoding():
    lines = Path(resolve_tokenizer_path(BYTE_BPE_RANKS_FILE)).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "plain",
        pat_str=byte_bpe.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


@cache
def word_tokenizer():
    return Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER_FILE))


def encode_byte_ids(text):
    return byte_encoding().encode_ordinary(text or "")


def word_ids(text):
    return [*word_tokenizer().encode(text or "", add_special_tokens=False).ids, 1]


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


@given(st.text("as'tl1.,é中 \n \x1c\x85", max_size=60), st.integers(1, 8))
@settings(deadline=None, max_examples=500)
def test_splitting_at_safe_boundaries_preserves_tokens(text, piece_chars):
    assert [
        token
        for chunk in byte_bpe.split_at_safe_boundaries(text, piece_chars)
        for token in encode_byte_ids(chunk)
    ] == encode_byte_ids(text)


@pytest.mark.parametrize("piece_chars", [16, byte_bpe.PIECE_CHARS])
def test_edge_case_texts_match_tiktoken_and_round_trip(spark, piece_chars):
    rows = with_edge_case_rows(
        [make_random_text("long", 60_000), "a" * 5000, f"a{' ' * 900}b{chr(10) * 900}"]
    )
    ranks_path = resolve_tokenizer_path(BYTE_BPE_RANKS_FILE)
    docs_df = make_documents_df(spark, rows, "ids", "decoded")
    two_step_df = byte_bpe.decode(
        byte_bpe.encode(docs_df, ranks_path, piece_chars), ranks_path
    )
    for decoded_df in (
        two_step_df,
        byte_bpe.encode_and_decode(docs_df, ranks_path, piece_chars),
    ):
        actual_df = decoded_df.select(
            "doc_id", byte_bpe.unpack_ids(spark, "ids"), "decoded"
        )
        assert_rows_equal(
            actual_df,
            [
                (doc_id, encode_byte_ids(text), (text or "").encode())
                for doc_id, text in rows
            ],
        )


def test_ids_truncated_mid_character_decode_to_raw_bytes(spark):
    ids = encode_byte_ids("\U0001f697")[:-1]
    encoded_df = spark.createDataFrame([(pack_token_ids(ids),), (None,)], "ids BINARY")
    decoded_df = byte_bpe.decode(
        encoded_df, resolve_tokenizer_path(BYTE_BPE_RANKS_FILE)
    )
    assert_rows_equal(
        decoded_df.select("decoded"), [(byte_encoding().decode_bytes(ids),), (b"",)]
    )


def test_round_trip_query_matches_tiktoken(spark, sample, documents):
    def compute_digests(text):
        return [
            hashlib.sha256(data).hexdigest()
            for data in (pack_token_ids(encode_byte_ids(text)), (text or "").encode())
        ]

    expected = [
        (
            doc["doc_id"],
            len(encode_byte_ids(doc["text"])),
            *compute_digests(doc["text"]),
        )
        for doc in documents
    ]
    assert_rows_equal(queries.byte_bpe_round_trip(spark, sample), expected)


@pytest.mark.parametrize("by_word", [False, True])
def test_token_files_store_all_documents_in_order_with_random_access(
    spark, tmp_path, by_word
):
    rows = with_edge_case_rows(
        [make_random_text(1, 50), make_random_text("long", 5000), '"" ends early']
    )
    vocabulary = Vocabulary(
        spark, resolve_tokenizer_path(WORD_TOKENIZER_FILE), 1, by_word
    )
    token_files.write_token_files(
        make_documents_df(spark, rows, "tie", "file"),
        str(tmp_path),
        vocabulary,
        32,
        batch_sequences=4,
    )
    stored_df = token_files.read_documents(spark, str(tmp_path))
    assert_rows_equal(
        stored_df.select("doc_id", "ids"),
        [(doc_id, pack_token_ids(word_ids(text))) for doc_id, text in rows],
    )
    ordered_rows = stored_df.orderBy("start").collect()
    assert [row.doc_id for row in ordered_rows] == [
        *sorted(doc_id for doc_id, _ in rows[:-1]),
        None,
    ]
    assert [row.start for row in ordered_rows] == [
        0,
        *accumulate(row.n_tokens for row in ordered_rows[:-1]),
    ]

    sequences = token_files.SequenceReader(str(tmp_path))
    assert all(ids.shape == mask.shape == (32,) for ids, mask in sequences)
    assert pack_token_ids(
        np.concatenate([ids[mask] for ids, mask in sequences])
    ) == b"".join(row.ids for row in ordered_rows)
    allocated_before = pa.total_allocated_bytes()
    row = sequences.row(len(sequences) // 2)
    assert (
        pa.total_allocated_bytes() == allocated_before
        and pa.types.is_fixed_size_list(row["input_ids"].type)
    )


def test_by_word_mode_rejects_tokenizer_that_encodes_whitespace(spark):
    with pytest.raises(ValueError, match="white space"):
        Vocabulary(spark, resolve_tokenizer_path("byte_bpe_50k.json"), 1, by_word=True)


def test_packed_token_ids_query_matches_reference_tokenizer(spark, sample, documents):
    ids_per_doc = [word_ids(doc["text"]) for doc in documents]
    starts = accumulate(map(len, ids_per_doc), initial=0)
    expected = [
        (doc["doc_id"], start, len(token_ids), zlib.crc32(pack_token_ids(token_ids)))
        for doc, start, token_ids in zip(documents, starts, ids_per_doc)
    ]
    assert_rows_equal(queries.packed_token_ids(spark, sample), expected)
