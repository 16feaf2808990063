"""Tests for the jobs and the end-to-end pipeline on the sample corpus."""

import hashlib
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from fleetmart.llm import jobs, sql
from fleetmart.sources.scratch import materialize
from tests.compare import assert_rows_equal
from tests.llm.test_bpe import build_reference_encoder
from tests.llm.test_pii import find_reference_spans

TABLES = ("documents", "labels", "benchmark", "embeddings")


def column(data_dir, name, table="documents"):
    columns = pq.read_table(f"{data_dir}/{table}.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns[name], strict=True))


def run_sql(data_dir, statement, **table_overrides):
    with duckdb.connect() as connection:
        for name in TABLES:
            source_table = pq.read_table(f"{data_dir}/{name}.parquet")
            connection.register(name, table_overrides.get(name, source_table))
        return pa.table(connection.sql(statement))


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


@pytest.mark.usefixtures("scalable_plans")
@pytest.mark.parametrize(
    "name",
    [
        "near_duplicate_groups",
        "nearest_vectors",
        "benchmark_overlap",
        "repeated_passages",
    ],
)
def test_job_matches_reference_sql(spark, sample_dir, name):
    result_df = getattr(jobs, name)(spark, sample_dir)
    expected = run_sql(sample_dir, getattr(sql, name.upper()))
    assert result_df.dtypes == spark.createDataFrame(expected).dtypes
    assert_rows_equal(result_df, expected)


def test_pii_detection_matches_regex_reference(spark, sample_dir):
    expected = []
    for doc_id, text in column(sample_dir, "text").items():
        serialized_spans = ",".join(
            ":".join(map(str, span)) for span in find_reference_spans(text)
        )
        counts = [
            serialized_spans.count(pii_type)
            for pii_type in ("email", "ip", "card", "phone")
        ]
        expected.append((doc_id, *counts, sha256(serialized_spans.encode())))
    assert_rows_equal(
        jobs.detect_pii(spark, sample_dir).drop("spans", "top_score"), expected
    )


def test_token_ids_match_tiktoken(spark, sample_dir):
    encode = build_reference_encoder(jobs.load_vocabulary())
    expected = []
    for doc_id, text in column(sample_dir, "text").items():
        token_ids = np.array(encode(text), "<u4")
        expected.append(
            (doc_id, len(token_ids), sha256(token_ids), sha256(text.encode()))
        )
    assert_rows_equal(jobs.run_token_round_trip(spark, sample_dir), expected)


def test_language_accuracy_on_held_out_documents(spark, sample_dir):
    true_labels = column(sample_dir, "lang")
    rows = jobs.detect_languages(spark, sample_dir).collect()
    assert [row.held_out for row in rows] == [is_held_out(row.doc_id) for row in rows]
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )


def test_toxicity_model_ignores_flipped_held_out_labels(
    spark, large_sample_dir, tmp_path
):
    true_labels = column(large_sample_dir, "toxic", "labels")
    flipped_labels = [
        toxic ^ is_held_out(doc_id) for doc_id, toxic in true_labels.items()
    ]
    labels = pa.table({"doc_id": list(true_labels), "toxic": flipped_labels})
    pq.write_table(labels, tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(
        Path(large_sample_dir, "documents.parquet")
    )

    rows = (
        jobs.compute_toxicity_scores(spark, str(tmp_path)).filter("held_out").collect()
    )
    for label, min_recall in ((1, 0.9), (0, 0.99)):
        is_correct = [
            row.predicted == label
            for row in rows
            if true_labels.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) > min_recall


def test_every_pipeline_stage_takes_effect(spark, sample_dir):
    source_df = docs_df = jobs.read_table(spark, sample_dir)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_count = docs_df.count()
        docs_df = materialize(stage(spark, docs_df, sample_dir))
        assert docs_df.dtypes == source_df.dtypes
        assert 0.8 * input_count < docs_df.count() < input_count

    cleaned_docs = docs_df.toArrow()
    encode = build_reference_encoder(jobs.load_vocabulary())
    assert docs_df.filter("n_chars != length(text)").isEmpty()
    assert not any(
        run_sql(sample_dir, sql.BENCHMARK_OVERLAP, documents=cleaned_docs)[
            "n_hit"
        ].to_pylist()
    )
    token_ids_by_doc = {
        row["doc_id"]: encode(row["text"]) for row in cleaned_docs.to_pylist()
    }
    expected = [
        (doc_id, token_ids, len(token_ids), True)
        for doc_id, token_ids in token_ids_by_doc.items()
    ]
    assert_rows_equal(corpus_pipeline.run(spark, sample_dir), expected)


@pytest.mark.parametrize("texts", [[], [None, "", None]], ids=["no_rows", "no_words"])
def test_pipeline_handles_empty_tables_and_texts(spark, sample_dir, tmp_path, texts):
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    for name in TABLES:
        schema = pq.read_schema(f"{sample_dir}/{name}.parquet")
        table = pa.Table.from_pylist(rows if name == "documents" else [], schema)
        pq.write_table(table, tmp_path / f"{name}.parquet")
    expected = [(row["doc_id"], [], 0, True) for row in rows]
    assert_rows_equal(corpus_pipeline.run(spark, str(tmp_path)), expected)
