"""End-to-end pipeline test and empty-input tests for every report. The toxic term is synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tailback.llm import queries
from tests.llm.texts import EDGE_CASE_TEXTS, apply_random_edits, make_random_text
from tests.support import assert_rows_equal

REPORT_QUERIES = [
    queries.repeated_substrings,
    queries.toxicity_scores,
    queries.byte_bpe_round_trip,
    queries.archived_pages,
    queries.packed_token_ids,
    queries.embedding_duplicates,
    queries.document_languages,
    queries.language_model_scores,
    queries.shingle_components,
    queries.benchmark_contamination,
    corpus_pipeline.run,
]


def write_corpus(output_dir, sample, **tables):
    for name in ("documents", "labels", "benchmark", "pages", "embeddings"):
        schema = pq.ParquetDataset(f"{sample}/{name}.parquet").schema.append(
            pa.field("kept", pa.string())
        )
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def empty_reports(started_together, spark, sample, tmp_path_factory):
    source = write_corpus(tmp_path_factory.mktemp("no_documents"), sample)
    return started_together(
        test_empty_tables_give_no_rows, lambda report: report(spark, source).collect()
    )


@pytest.mark.parametrize("report", REPORT_QUERIES)
def test_empty_tables_give_no_rows(request, empty_reports, report):
    assert empty_reports[request.node.name].result() == []


def test_each_stage_applies_its_filter_and_preserves_clean_documents(
    spark, sample, tmp_path
):
    passage = make_random_text("passage", 60)
    benchmark_text = make_random_text("item", 25)
    original = make_random_text("original", 300)
    clean = (
        {doc_id: make_random_text(doc_id, 50) for doc_id in range(200)}
        | dict(enumerate(EDGE_CASE_TEXTS, 200))
        | {300: original}
    )
    toxic = {
        doc_id: f"{make_random_text(doc_id, 50)} you gronkhead"
        for doc_id in range(400, 460)
    }
    duplicates = {301: original, 302: apply_random_edits(original, 2, 1)}
    first = f"{make_random_text(310, 40)} first"
    second = f"{make_random_text(311, 40)} second"
    overlapping = {310: f"{first}{passage}é!", 311: f"{second}{passage}è?"}
    contaminated = {
        320: f"{make_random_text('before', 40)} {apply_random_edits(benchmark_text, 2, 1)} after"
    }
    texts = clean | toxic | duplicates | overlapping | contaminated
    documents = [
        {"doc_id": doc_id, "text": text, "n_chars": len(text or "")}
        for doc_id, text in texts.items()
    ]
    labels = [{"doc_id": doc_id, "toxic": int(doc_id in toxic)} for doc_id in texts]
    tables = {
        "documents": [*documents, documents[0]],
        "labels": labels,
        "benchmark": [{"item_id": 1, "text": benchmark_text}],
    }
    tokens_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, sample, **tables), f"{tmp_path}/stages"
    )

    trimmed = {310: f"{first}!", 311: f"{second}?"}
    expected_by_stage = [
        [*(clean | duplicates | overlapping | contaminated).items(), (0, clean[0])],
        (clean | overlapping | contaminated).items(),
        (clean | trimmed | contaminated).items(),
        (clean | trimmed).items(),
    ]
    for (name, _), retained_docs in zip(corpus_pipeline.STAGES, expected_by_stage):
        expected = [
            (doc_id, text, None, None, len(text or ""))
            for doc_id, text in retained_docs
        ]
        assert_rows_equal(spark.read.parquet(f"{tmp_path}/stages/{name}"), expected)
    assert_rows_equal(
        tokens_df.select("doc_id", "lossless"),
        [(doc_id, True) for doc_id in clean | trimmed],
    )
