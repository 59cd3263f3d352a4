"""Input helpers for corpus jobs: table reads, tokenizer paths and holdout fold assignment."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailback.sources.tables import get_table_path

BYTE_BPE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"


def read_corpus_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from the ``source`` folder."""
    return spark.read.parquet(get_table_path(source, name))


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def is_in_fold(n_folds: int, fold: int) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
