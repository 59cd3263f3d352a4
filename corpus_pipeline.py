"""Corpus pipeline from raw documents to token IDs: toxicity filtering, deduplication, decontamination, tokenization.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last return only the ``documents`` columns. Texts are never truncated.
Null and empty texts pass through every stage and produce no tokens; nulls in other columns are preserved.
Rows with the same ID and text are deduplicated in the second stage. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailback.llm import byte_bpe, decontamination, jaccard_join, repeats, toxicity
from tailback.llm.inputs import (
    BYTE_BPE_RANKS_FILE,
    read_corpus_table,
    resolve_tokenizer_path,
)
from tailback.session import resolve_target_dir

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the ``labels`` table and drop documents predicted to be toxic."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    model = toxicity.train(docs, read_corpus_table(spark, sf_dir, "labels"))
    return toxicity.score(docs, model).where("predicted = 0").select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents that share 80% of their five-word shingles and keep the smallest ID in each cluster."""
    return jaccard_join.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 200-byte passage that occurs more than once, and drop documents that become empty as a result."""
    deduplicated_df = repeats.remove_repeats(
        docs.select(*DOCUMENT_COLUMNS), whole_characters=True
    )
    is_unchanged = F.col("n_removed") == 0
    remaining_text = F.col("kept").cast("string")
    updates = {
        "text": remaining_text,
        "n_chars": F.length(remaining_text).cast(docs.schema["n_chars"].dataType),
    }
    columns = {
        name: F.when(is_unchanged, F.col(name)).otherwise(value)
        for name, value in updates.items()
    }
    return (
        deduplicated_df.where(is_unchanged | (remaining_text != ""))
        .withColumns(columns)
        .select(*DOCUMENT_COLUMNS)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of an item in the ``benchmark`` table."""
    benchmark_df = read_corpus_table(spark, sf_dir, "benchmark")
    flagged_df = decontamination.find_contamination(
        docs.select(*DOCUMENT_COLUMNS), benchmark_df
    )
    return flagged_df.where("NOT contaminated").select(*DOCUMENT_COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each text into packed byte-level BPE ``ids`` and flag whether the round trip is lossless."""
    decoded_df = byte_bpe.encode_and_decode(
        docs.select(*DOCUMENT_COLUMNS), resolve_tokenizer_path(BYTE_BPE_RANKS_FILE)
    )
    lossless_expr = "decoded = binary(nvl(text, '')) AS lossless"
    return decoded_df.selectExpr(
        "doc_id",
        "lang",
        "source",
        "length(ids) DIV 4 AS n_tokens",
        "ids",
        lossless_expr,
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each output by stage name to the new directory ``target``."""
    target_dir = resolve_target_dir(spark, target)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{target_dir}/{name}")
        docs = spark.read.parquet(f"{target_dir}/{name}")
    return docs
