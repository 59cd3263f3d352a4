"""Helpers for building small test corpora. All words and edge-case texts are synthetic."""

import random
import zlib

import pyarrow as pa
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "x",
    "12 345 !!!",
    "nul \x00 inside",
    "Ünï̈cöde 中文 \U0001f697 It's  <|endoftext|> İß",
]


def make_random_text(seed, n_words, alphabet="abcdefghijklmnopqrstuvwxyz"):
    """Generate ``n_words`` random words. Texts from different seeds share no long substring."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(n_words)
    )


def apply_random_edits(text, n_edits, seed):
    """Apply ``n_edits`` random word insertions, deletions or substitutions to ``text``."""
    rng, words = random.Random(seed), text.split()
    for edit_index in range(n_edits):
        n_removed, n_added = rng.choice([(1, 0), (0, 1), (1, 1)])
        position = rng.randrange(len(words))
        words[position : position + n_removed] = [f"edit{seed}x{edit_index}"] * n_added
    return " ".join(words)


def with_edge_case_rows(texts):
    """Return (id, text) rows for ``texts`` and ``EDGE_CASE_TEXTS``, plus a duplicate row, a duplicate ID and a null ID."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, make_random_text("shared id", 40)),
        (None, make_random_text("no id", 40)),
    ]


def make_documents_df(spark, rows, *extra_columns):
    """Build a three-partition DataFrame from (id, text) rows, with dummy ``extra_columns`` to test name collisions."""
    ids, texts = zip(*rows) if rows else ((), ())
    docs_df = spark.createDataFrame(
        pa.table(
            {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
        )
    )
    return docs_df.repartition(3).withColumns(
        {name: F.lit("junk") for name in extra_columns}
    )


def is_in_fold(doc_id, n_folds, fold):
    return zlib.crc32(str(doc_id).encode()) % n_folds == fold
