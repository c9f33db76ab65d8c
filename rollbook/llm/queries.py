"""Named jobs that run the corpus operators on a data directory with production settings.

The directory contains the Parquet tables `documents`, `labels`, `benchmark` and `embeddings`. Each
job returns one row per document or vector, with digests instead of full texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
)

from rollbook.llm.contamination import find_contamination
from rollbook.llm.languages import fit_language_model, identify_languages
from rollbook.llm.licenses import scan_licenses
from rollbook.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from rollbook.llm.near_vectors import find_near_vector_groups
from rollbook.llm.pieces import encode_pieces
from rollbook.llm.quality import fit_quality_model, score_quality
from rollbook.llm.records import read_records, write_records
from rollbook.llm.repeats import remove_repeats
from rollbook.llm.text_scores import fit_text_model, score_texts
from rollbook.llm.token_ids import get_tokenizer_path
from rollbook.storage.scratch import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labels as two boolean pass criteria, `quality` and `civility`."""
    labels = read_table(spark, data_dir, "labels")
    return labels.selectExpr(
        "doc_id", "quality = 1 AS quality", "toxic = 0 AS civility"
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three of four folds."""
    docs = read_table(spark, data_dir, "documents")
    docs = docs.select("doc_id", "text", "lang", _held_out(folds=4))
    model = fit_language_model(docs.filter(~col("held_out")))
    predictions = identify_languages(docs.drop("lang"), model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality and civility probabilities from two co-trained views."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_quality(
        docs, fit_quality_model(docs, load_quality_labels(spark, data_dir))
    )
    return scored.select("doc_id", "quality_score", "civility_score", "score", "kept")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    contamination = find_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share at least 80 percent of their four-word shingles."""
    return find_near_duplicate_groups(
        _read_texts(spark, data_dir), SimilarityConfig(shingle_words=4)
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licenses and locate explicit MIT, Apache or GPL license mentions."""
    mentions = col("mentions")
    detections = col("detections")
    return scan_licenses(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(mentions).cast("long").alias("n_base"),
        array_min(mentions.first_word).alias("first_word"),
        array_max(mentions.first_word).alias("last_word"),
        _join_distinct_labels(mentions.label).alias("base_labels"),
        _join_distinct_labels(concat(mentions.label, detections.label)).alias("labels"),
        "score",
    )


def token_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the tokenized documents to record files, then read back a summary of each record."""
    records_dir = output_dir or new_scratch_path(spark, "records")
    tokenizer_path = get_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    write_records(_read_texts(spark, data_dir), records_dir, tokenizer_path, end_id=2)
    records = read_records(spark, records_dir, packed=True)
    return records.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def sentencepiece_dropout(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document with 10% BPE dropout and report whether it round-trips."""
    encoded = encode_pieces(
        _read_texts(spark, data_dir), get_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    )
    return encoded.select("doc_id", "n_tokens", "lossless", "token_ids")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a suffix tree trained on six of seven folds."""
    docs = _read_texts(spark, data_dir)
    model = fit_text_model(docs.filter(~_held_out(folds=7)))
    return score_texts(docs, model).select(
        "doc_id",
        _held_out(folds=7),
        "n_tokens",
        "n_known",
        lit(model.head.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 35-word passages and return word counts and a digest of the rest."""
    normalized_text = regexp_replace(
        coalesce("kept_text", lit("")), r"\s{2,}|[\x09-\x0D]", " "
    )
    return remove_repeats(_read_texts(spark, data_dir), min_words=35).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(trim(normalized_text), 256).alias("kept_sha256"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings connected by a cosine similarity of at least 0.9."""
    return find_near_vector_groups(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _held_out(folds: int) -> Column:
    """Flag one fold of ids as held out. A null id yields null, excluding the row from training."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % folds
    return (fold == 2).alias("held_out")


def _join_distinct_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")
