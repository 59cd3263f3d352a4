"""Queries that apply the corpus operators to a directory of tables, each returning one row per input row.

The tables are ``documents(doc_id, text, lang, ...)``, ``labels(doc_id, toxic)``, ``benchmark(item_id, text)``,
``pages(page_id, url, html)`` and ``embeddings(vec_id, embedding, label)``. Large operator outputs are
replaced by a digest, which is enough to compare runs. Models exclude one fold of the documents from
training and flag it as ``held_out``, so the results also show how well they generalise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tailback.llm import (
    backoff_lm,
    byte_bpe,
    cap_filters,
    capture_index,
    decontamination,
    jaccard_join,
    language_id,
    repeats,
    token_files,
    toxicity,
    warc,
)
from tailback.llm.inputs import (
    BYTE_BPE_RANKS_FILE,
    WORD_TOKENIZER_FILE,
    is_in_fold,
    read_corpus_table,
    resolve_tokenizer_path,
)
from tailback.llm.shingle_sets import SimilarityConfig
from tailback.llm.vocabulary import Vocabulary
from tailback.session import resolve_target_dir

END_OF_DOCUMENT = 1


def repeated_substrings(spark: SparkSession, source: str) -> DataFrame:
    """Remove every 200-byte substring that occurs more than once and report the bytes removed per document."""
    deduplicated_df = repeats.remove_repeats(
        read_corpus_table(spark, source, "documents").select("doc_id", "text")
    )
    return deduplicated_df.selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Train on three quarters of the labels and return each document's toxicity probability and predicted label."""
    docs_df = read_corpus_table(spark, source, "documents").select("doc_id", "text")
    train_labels_df = read_corpus_table(spark, source, "labels").where(
        ~is_in_fold(4, 2)
    )
    scored_df = toxicity.score(docs_df, toxicity.train(docs_df, train_labels_df))
    return scored_df.select(
        "doc_id", is_in_fold(4, 2).alias("held_out"), "score", "predicted"
    )


def byte_bpe_round_trip(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode each document to byte-level BPE token ids, decode them, and return the digests of both."""
    docs_df = read_corpus_table(spark, source, "documents").select("doc_id", "text")
    return byte_bpe.encode_and_decode(
        docs_df, resolve_tokenizer_path(BYTE_BPE_RANKS_FILE, tokenizers)
    ).selectExpr(
        "doc_id",
        "length(ids) DIV 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def archived_pages(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives in ``target``, index the archives, and return each page's index entry."""
    output_dir = resolve_target_dir(spark, target)
    warc.write_archives(read_corpus_table(spark, source, "pages"), output_dir)
    record_cols = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    return capture_index.build_index(spark, output_dir).select(
        *record_cols, "url_key", "capture_number", "position"
    )


def packed_token_ids(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write token ids to Arrow files in ``target``, read them back, and return a summary of each document."""
    output_dir = resolve_target_dir(spark, target)
    vocabulary = Vocabulary(
        spark,
        resolve_tokenizer_path(WORD_TOKENIZER_FILE, tokenizers),
        END_OF_DOCUMENT,
        by_word=True,
    )
    token_files.write_token_files(
        read_corpus_table(spark, source, "documents"), output_dir, vocabulary
    )
    stored_df = token_files.read_documents(spark, output_dir)
    return stored_df.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def embedding_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Cluster each label's vectors at a cosine similarity threshold of 0.93 and keep the first of each cluster."""
    return cap_filters.find_embedding_components(
        read_corpus_table(spark, source, "embeddings")
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the documents."""
    docs_df = read_corpus_table(spark, source, "documents")
    predictions_df = language_id.predict(
        docs_df.select("doc_id", "text"),
        language_id.train(docs_df.where(~is_in_fold(4, 2))),
    )
    return predictions_df.select(
        "doc_id", is_in_fold(4, 2).alias("held_out"), "lang_pred", "score", "rejected"
    )


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's log10 probability under unigram and trigram models trained on 80% of the corpus."""
    docs_df = read_corpus_table(spark, source, "documents")
    return backoff_lm.score_documents(
        docs_df.select("doc_id", "text", is_in_fold(5, 1).alias("held_out"))
    )


def shingle_components(spark: SparkSession, source: str) -> DataFrame:
    """Find connected components of documents whose three-word shingles have a Jaccard similarity of at least 90%."""
    docs_df = read_corpus_table(spark, source, "documents")
    return jaccard_join.find_jaccard_components(
        docs_df, SimilarityConfig(shingle_words=3, percent=90)
    )


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Flag documents that contain exact or fuzzy matches of benchmark items, and list the matched items."""
    docs_df = read_corpus_table(spark, source, "documents").select("doc_id", "text")
    contamination_df = decontamination.find_contamination(
        docs_df, read_corpus_table(spark, source, "benchmark")
    )
    return contamination_df.selectExpr(
        "doc_id",
        "contaminated",
        "bigint(size(matches)) AS n_items",
        "array_join(matches.item_id, ',') AS item_ids",
        "array_min(matches.distance) AS min_distance",
    )
