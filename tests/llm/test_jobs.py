"""Test the named jobs and the corpus pipeline on sample and empty tables."""

import zlib
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from rollbook.llm import queries
from rollbook.llm.pieces import decode_pieces
from rollbook.sql_definitions import render_definition
from rollbook.storage.scratch import materialize
from tests.llm.corpus import (
    to_multiset,
    make_document,
    replace_words,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_matches_sql

TABLES = ("documents", "labels", "benchmark", "embeddings")


@pytest.mark.parametrize(
    "job, statement, own_columns",
    [
        (queries.benchmark_contamination, "benchmark_contamination", []),
        (queries.near_duplicates, "near_duplicates", []),
        (queries.repeated_passages, "repeated_passages", []),
        (queries.license_scan, "license_mentions", ["labels", "score"]),
        (queries.language_model_scores, "word_frequency_scores", ["score"]),
    ],
)
def test_job_matches_sql_definition(spark, sample_data, job, statement, own_columns):
    result_df = job(spark, sample_data).drop(*own_columns)
    assert_matches_sql(result_df, render_definition(statement), sample_data, TABLES)


def test_language_id_accuracy_on_held_out_documents(spark, sample_data):
    docs_df = queries.read_table(spark, sample_data, "documents")
    held_out_df = (
        queries.language_id(spark, sample_data)
        .filter("held_out")
        .join(docs_df, "doc_id")
    )
    assert held_out_df.selectExpr("avg(int(lang = lang_pred))").first()[0] >= 0.98


def test_token_record_checksums_match_reference_tokenizer(
    spark, small_data, byte_tokenizer
):
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    expected = []
    offset = 0
    for row in (
        pq.read_table(f"{small_data}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        token_ids = [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 2]
        token_bytes = b"".join(token_id.to_bytes(4, "little") for token_id in token_ids)
        expected.append(
            (row["doc_id"], offset, len(token_ids), zlib.crc32(token_bytes))
        )
        offset += len(token_ids)
    assert to_multiset(
        queries.token_records(spark, small_data).collect()
    ) == to_multiset(expected)


def test_empty_tables_give_empty_results(spark, small_data, tmp_path):
    for name in TABLES:
        schema = pq.read_schema(f"{small_data}/{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    jobs = [
        corpus_pipeline.run,
        queries.language_id,
        queries.quality_scores,
        queries.benchmark_contamination,
        queries.near_duplicates,
        queries.license_scan,
        queries.token_records,
        queries.sentencepiece_dropout,
        queries.language_model_scores,
        queries.repeated_passages,
        queries.near_duplicate_embeddings,
    ]
    with ThreadPoolExecutor(3) as pool:
        assert not any(
            list(pool.map(lambda job: job(spark, str(tmp_path)).collect(), jobs))
        )


def test_each_stage_removes_expected_documents(spark, tmp_path):
    # Synthetic documents: clean, low-quality, duplicates, a shared passage and a leaked benchmark question.
    clean_texts = {i: generate_text(60 + i, i) for i in range(60)}
    passage = generate_text(55, "passage")
    question = generate_text(20, "question")
    texts = {
        **clean_texts,
        **{
            i: generate_text(60, i).upper().replace(" ", "!! ") for i in range(100, 130)
        },
        200: clean_texts[1],
        201: replace_words(clean_texts[59], 30),
        300: f"{generate_text(70, 300)} a\n{passage}",
        301: f"{passage}\nb {generate_text(70, 301)}",
        302: passage,
        400: f"{generate_text(70, 400)} {question}",
    }
    ids = [*range(40), *range(100, 120)]
    labels = {
        "doc_id": ids,
        "quality": [int(i < 100) for i in ids],
        "toxic": [0] * len(ids),
    }
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [question]}), tmp_path / "benchmark.parquet"
    )
    rows = [
        make_document(*entry)
        for entry in [
            *texts.items(),
            (5, clean_texts[5]),
            (None, generate_text(80, "no id")),
        ]
    ]
    docs_df = create_documents_df(
        spark, rows + make_edge_case_documents()[:3], clashing=True
    )

    removed_ids = []
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        filtered_df = materialize(stage(spark, docs_df, str(tmp_path)))
        assert filtered_df.dtypes == docs_df.dtypes
        removed_ids.append(
            sorted(
                doc_id
                for (doc_id,) in to_multiset(docs_df, "doc_id")
                - to_multiset(filtered_df, "doc_id")
            )
        )
        docs_df = filtered_df
    assert removed_ids == [
        [*range(100, 130), 9001, 9002, 9003],
        [5, 200, 201],
        [302],
        [400],
    ]
    assert docs_df.filter("n_chars <> length(text)").isEmpty()

    model_path = queries.get_tokenizer_path(queries.PIECE_MODEL)
    remaining_texts = {
        300: f"{generate_text(70, 300)} a\n",
        301: f"b {generate_text(70, 301)}",
        None: generate_text(80, "no id"),
    }
    decoded_df = decode_pieces(encode(spark, docs_df, str(tmp_path)), model_path)
    assert to_multiset(decoded_df, "doc_id", "text") == to_multiset(
        (clean_texts | remaining_texts).items()
    )
