"""Encodes texts on the executors using a ``tokenizers`` tokenizer file."""

from __future__ import annotations

from functools import lru_cache
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tailback.llm.arrays import flatten_bytes
from tailback.llm.runtime import broadcast_vocabulary

WORD_CACHE_SIZE = 1_000_000

_WORDS_PER_CALL = 256
_WHITESPACE_PROBE_TEXT = " It's  a\ttest,\r\n of 12 spaces \x0b\x0c!\n\n"


class Vocabulary:
    """Wraps the tokenizer at ``path`` and the end-of-document token id.

    A tokenizer that drops whitespace encodes a word identically in any context. With ``by_word``, each
    worker caches the token ids of up to a million words, which is several times faster.
    """

    def __init__(
        self, spark: SparkSession, path: str, end_id: int, by_word: bool = False
    ):
        self._definition = broadcast_vocabulary(spark, path)
        self._end_id = end_id
        self._by_word = by_word
        if (
            by_word
            and not _get_encoder(self._definition.value, end_id).ignores_spacing()
        ):
            raise ValueError(
                f"The tokenizer {path} encodes white space, so it cannot work word by word."
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with the end id after each text, and the token count per text.

        Ids are 16-bit if the vocabulary fits. Nulls are treated as empty, and invalid UTF-8 decodes to U+FFFD.
        """
        encoder = _get_encoder(self._definition.value, self._end_id)
        encode = encoder.word_by_word if self._by_word else encoder.whole
        data, offsets = flatten_bytes(encode(texts.fill_null("")))
        ids = data.view(encoder.id_type)
        offsets = offsets // ids.itemsize
        return np.insert(ids, offsets[1:], self._end_id), np.diff(offsets) + 1


class _Encoder:
    """Encodes texts as token ids packed into bytes."""

    def __init__(self, definition: bytes, end_id: int):
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = {b"": b""}
        self.id_type = (
            np.uint16
            if max(self._tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16
            else np.uint32
        )

    def whole(self, texts: pa.Array) -> pa.Array:
        decoded = (text.decode(errors="replace") for text in _to_bytes_list(texts))
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False) for text in decoded
        )
        return pa.array(
            [np.array(encoding.ids, self.id_type).tobytes() for encoding in encodings],
            pa.binary(),
        )

    def word_by_word(self, texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.values.dictionary_encode()
        ids = pa.array(
            self._ids_of(_to_bytes_list(dict_encoded.dictionary)), pa.binary()
        ).take(dict_encoded.indices)
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), b"")

    def ignores_spacing(self) -> bool:
        probe = pa.array([_WHITESPACE_PROBE_TEXT])
        return self.whole(probe).equals(self.word_by_word(probe))

    def _ids_of(self, words: list[bytes]) -> list[bytes]:
        ids_per_word = list(map(self._known.get, words))
        for miss_indices in batched(
            [index for index, ids in enumerate(ids_per_word) if ids is None],
            _WORDS_PER_CALL,
        ):
            for index, ids in zip(
                miss_indices,
                self._encode_words([words[index] for index in miss_indices]),
            ):
                ids_per_word[index] = ids
                # Frequent words appear early, so little is lost by not caching new words once the cache is full.
                if len(self._known) < WORD_CACHE_SIZE:
                    self._known[words[index]] = ids
        return ids_per_word

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        decoded = [word.decode(errors="replace") for word in words]
        encoding = self._tokenizer.encode(
            decoded, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, self.id_type)
        data = ids.tobytes()
        byte_offsets = (
            np.searchsorted(encoding.word_ids, np.arange(len(words) + 1)) * ids.itemsize
        )
        return [data[start:end] for start, end in pairwise(byte_offsets.tolist())]


def _to_bytes_list(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()


_get_encoder = lru_cache(maxsize=1)(_Encoder)
