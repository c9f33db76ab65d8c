"""Data quality checks on staged records, before bronze deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from rollbook.layers.bronze import deduplicate_per_load
from rollbook.operators.frames import union_all
from rollbook.operators.skew import lookup_join
from rollbook.quality import rules
from rollbook.schemas import Feed


def count_roster_violations(
    roster: DataFrame, id_pattern: str = rules.STUDENT_ID_PATTERN
) -> DataFrame:
    """Count student ID, class ID and grade violations, and clean roster rows, per load."""
    violations = {
        "null_ids": col("student_id").isNull(),
        "bad_ids": rules.bad_student_id(id_pattern),
        "bad_classes": rules.bad_class_id(),
        "bad_grades": rules.bad_grade(),
    }
    return (
        roster.withColumns(violations)
        .groupBy("ingested_at")
        .agg(
            expr("count(*) AS records"),
            *[expr(f"count_if({name}) AS {name}") for name in violations],
            expr(f"count_if(NOT ({' OR '.join(violations)})) AS clean_records"),
        )
    )


def find_invalid_statuses(attendance: DataFrame) -> DataFrame:
    """Return record and file counts and the load range per invalid status, including null."""
    return (
        attendance.filter(rules.is_invalid_status())
        .groupBy("status")
        .agg(
            expr("count(*) AS records"),
            expr("count(DISTINCT source_file) AS files"),
            expr("min(ingested_at) AS first_load"),
            expr("max(ingested_at) AS last_load"),
        )
    )


def find_out_of_range_scores(assessments: DataFrame) -> DataFrame:
    """Return records whose `score` or `max_score` is out of range, with a flag for each rule."""
    violations = rules.score_range_violations()
    scores = assessments.select(
        "assessment_id", "student_id", "score", "max_score", "source_file"
    )
    return scores.withColumns(violations).filter(" OR ".join(violations))


def find_duplicate_keys(loads: DataFrame, feed: Feed) -> DataFrame:
    """Return duplicate keys with their counts of `copies`, `loads` and distinct `versions`.

    Full loads repeat every key by design, so for those feeds only duplicates within a load count.
    Duplicate keys are identified first to limit the full-row comparison to those keys.
    """
    unique_key = [feed.key, "ingested_at"] if feed.is_full_load else [feed.key]
    duplicates = loads.groupBy(*unique_key).count().filter("count > 1")
    return (
        lookup_join(loads, duplicates, unique_key, "left_semi")
        .groupBy(col(feed.key).alias("record_key"))
        .agg(
            expr("count(*) AS copies"),
            expr("count(DISTINCT ingested_at) AS loads"),
            expr(f"count(DISTINCT struct({', '.join(feed.columns)})) AS versions"),
        )
    )


def summarize_load_growth(loads: DataFrame, feed: Feed) -> DataFrame:
    """Return file, record and new key counts per load, with the cumulative table row count."""
    load_counts = loads.groupBy("ingested_at").agg(
        expr("count(DISTINCT source_file) AS files"),
        expr("count(*) AS records_processed"),
        expr(f"count_if({feed.key} IS NULL) AS null_keys"),
    )
    first_load_per_key = (
        loads.filter(f"{feed.key} IS NOT NULL")
        .groupBy(feed.key)
        .agg(expr("min(ingested_at) AS ingested_at"))
    )
    per_load = (
        union_all([load_counts, first_load_per_key])
        .groupBy("ingested_at")
        .agg(
            *[expr(f"sum({name}) AS {name}") for name in load_counts.columns[1:]],
            expr(f"count({feed.key}) AS rows_added"),
        )
    )
    # The unpartitioned window is safe: it has one row per load, regardless of record count.
    running_total = F.sum("rows_added").over(Window.orderBy("ingested_at"))
    return per_load.withColumn("table_rows", running_total)


def get_latest_versions(loads: DataFrame, feed: Feed) -> DataFrame:
    """Return the latest record for each key.

    `corrected` flags records that differ from the earliest version, which is the one bronze keeps.
    """
    fields = ", ".join(name for name in loads.columns if name != feed.key)
    compare_columns = [
        name for name in feed.columns if name not in (feed.key, feed.recency)
    ]
    is_unchanged = " AND ".join(
        f"latest.{name} <=> earliest.{name}" for name in compare_columns
    )
    return (
        deduplicate_per_load(loads, feed)
        .groupBy(feed.key)
        .agg(
            expr(f"max_by(struct({fields}), ingested_at) AS latest"),
            expr(
                f"min_by(struct({', '.join(compare_columns)}), ingested_at) AS earliest"
            ),
            expr("count(*) AS deliveries"),
        )
        .selectExpr(
            feed.key, "latest.*", "deliveries", f"NOT ({is_unchanged}) AS corrected"
        )
    )
