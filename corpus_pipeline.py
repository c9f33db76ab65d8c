"""Five-stage pipeline that converts raw documents into training sequences.

Each stage consumes the output of the previous one, and all but the last preserve the input schema.
Results are materialized as Parquet between stages, so losing an executor requires recomputing at
most part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from rollbook.llm.contamination import drop_contaminated
from rollbook.llm.near_duplicates import drop_near_duplicates
from rollbook.llm.pieces import encode_pieces
from rollbook.llm.quality import drop_low_quality, fit_quality_model
from rollbook.llm.queries import PIECE_MODEL, load_quality_labels, read_table
from rollbook.llm.repeats import remove_repeats
from rollbook.llm.token_ids import get_tokenizer_path
from rollbook.storage.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the co-trained classifier labels as empty, junk or abusive."""
    return drop_low_quality(
        docs, fit_quality_model(docs, load_quality_labels(spark, sf_dir))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents sharing 80% of their five-word shingles, keeping the smallest ID."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 35-word passages that occur more than once and drop documents emptied as a result."""
    deduped = remove_repeats(docs.select("text", struct("*").alias("document")))
    is_unchanged = col("n_removed") == 0
    document = col("document").withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        n_chars = when(is_unchanged, col("document.n_chars")).otherwise(
            length("kept_text")
        )
        document = document.withField("n_chars", n_chars)
    retained_docs = deduped.filter(is_unchanged | (col("n_removed") < col("n_words")))
    return retained_docs.select(document.alias("document")).select("document.*")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or all of a shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token IDs with merge dropout and check the decoding round trip."""
    encoded = encode_pieces(
        docs.select("doc_id", "text"), get_tokenizer_path(PIECE_MODEL)
    )
    return encoded.select("doc_id", "n_tokens", "lossless", "token_ids")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sentencepiece_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
