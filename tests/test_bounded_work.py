"""Tests that task size, shuffle volume and driver-side data stay bounded as tables grow."""

import json
import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from rollbook import sql_definitions
from rollbook.catalog import QUERIES
from rollbook.layers.silver import find_orphan_student_ids
from rollbook.operators.keyed import first_per_key_bounded
from rollbook.plans.backfill import backfill
from rollbook.plans.erasure import erase_students
from rollbook.plans.ingest import ingest_landing
from rollbook.plans.merging import merge_student_ids
from rollbook.plans.refresh import refresh
from rollbook.plans.transform import SILVER_OUTPUTS, transform
from rollbook.schemas import ASSESSMENTS, CLASS_DAYS, FACT_ATTENDANCE, STUDENT_SUMMARY
from rollbook.sources.landing import read_landed_files, parse_files
from tests.support import (
    assert_matches_sql,
    write_landing_files,
    mark,
    result,
    student,
    write_source_tables,
)

PARTITIONS = 2


@pytest.fixture
def tiny_tasks(monkeypatch):
    monkeypatch.setattr("rollbook.operators.sizing._FILE_BYTES_PER_TASK", 2048)


@pytest.fixture(autouse=True)
def as_on_large_data(set_conf):
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": str(PARTITIONS),
        }
    )


@pytest.fixture(scope="module")
def history(tmp_path_factory):
    """Write three synthetic loads with duplicate IDs, orphan student IDs and one hot key."""

    def get_student_id(n):
        return f"S-{n % 43 if n % 3 else 0}"

    def get_date_fields(n):
        day = f"2025-0{1 + n % 2}-{10 + n % 17}"
        return {"day": day, "ingested_at": f"2025-03-0{1 + n // 300}"}

    statuses = ["PRESENT", "ABSENT", "ABSENT", None, "ABSENT"]
    return write_source_tables(
        tmp_path_factory.mktemp("history"),
        student_feed=[student(f"S-{n}", f"CLASS-0{n % 4}") for n in range(40)],
        attendance_feed=[
            mark(
                f"ATT-{n % 800}",
                get_student_id(n),
                status=statuses[n % 5],
                **get_date_fields(n),
            )
            for n in range(900)
        ],
        assessment_feed=[
            result(
                f"ASM-{n % 800}", get_student_id(n // 2), n % 101, **get_date_fields(n)
            )
            for n in range(900)
        ],
    )


@pytest.fixture
def after_a_move(school, tmp_path):
    """Return the school warehouse with a new attendance record and class change in bronze only."""
    files = {
        "students": [student("S-0002", "CLASS-02")],
        "attendance": [mark("ATT-4", "S-0003")],
    }
    ingest_landing(school, write_landing_files(tmp_path / "in", **files))
    return school


@pytest.fixture
def writes(monkeypatch):
    """Capture the physical plans of Parquet writes and return a lookup by path substring."""
    captured_writes = []
    original_write = DataFrameWriter.parquet

    def capture_write(writer, path, **options):
        captured_writes.append((path, get_physical_plan(writer._df)))
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    return lambda substring: [
        plan for path, plan in captured_writes if substring in path
    ]


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_max_shuffle_partitions(key, plan):
    """Return the largest partition count among shuffles whose first key column is `key`."""
    return max(map(int, re.findall(rf"hashpartitioning\({key}#.*?, (\d+)\)", plan)))


def assert_attendance_sort_is_bounded(plan):
    assert get_max_shuffle_partitions("attendance_id", plan) > PARTITIONS
    assert (
        len(re.findall(r"Sort \[attendance_id#\d+ ASC NULLS FIRST, _ingested_at", plan))
        == 1
    )


def get_validated_plan(spark, query_name, data_dir):
    df = QUERIES[query_name](spark, data_dir)
    plan = get_physical_plan(df)
    assert_matches_sql(df, sql_definitions.render_definition(query_name), data_dir)
    return plan


def get_max_partition_rows(df):
    return max(count for _, count in df.groupBy(spark_partition_id()).count().collect())


def generate_parsed_document(spark, output_dir, record_count):
    """Write a synthetic JSON document and parse it in chunks of about ten records."""
    path = output_dir / f"assessments_{record_count}.json"
    records = [result(f"ASM-{n:04d}", "S-1", 50) for n in range(record_count)]
    path.write_text(json.dumps(records, default=str))
    return parse_files(
        read_landed_files(spark, str(path), ASSESSMENTS), ASSESSMENTS, piece_bytes=2048
    )


def test_audit_sample_scales_partitions_with_attendance_volume(
    spark, history, tiny_tasks
):
    plan = get_validated_plan(spark, "attendance_audit_sample", history)
    assert get_max_shuffle_partitions("student_id", plan) > PARTITIONS
    assert "S-0" in plan


def test_findings_update_without_shuffling_every_student_day(spark, history, writes):
    get_validated_plan(spark, "stream_assessed_but_absent", history)
    assert not any("hashpartitioning(student_id" in plan for plan in writes("/staged-"))
    update_plans = writes("monitoring/unattended_results")
    assert len(update_plans) == 3 and all(
        "partial_bit_or" in plan for plan in update_plans
    )


def test_table_sized_batches_do_not_broadcast_keys(spark, history, writes):
    get_validated_plan(spark, "stream_class_daily_performance", history)
    append_plans = writes("bronze/attendance/") + writes("bronze/assessments/")
    assert len(append_plans) == 6 and not any(
        "Broadcast" in plan for plan in append_plans
    )
    assert not any("Join" in plan for plan in writes("/staged-"))


def test_affected_class_days_use_monthly_bitmasks(after_a_move, writes):
    refresh(after_a_move, [CLASS_DAYS])
    assert "partial_bit_or" in writes("/staged-")[-1]
    attendance_counts_df = after_a_move.read(CLASS_DAYS).select(
        "class_id", "students_with_attendance"
    )
    assert dict(attendance_counts_df.collect()) == {"CLASS-01": 1, "CLASS-02": 2}


def test_summary_refresh_does_not_join_unaggregated_facts(after_a_move, writes):
    refresh(after_a_move, [STUDENT_SUMMARY])
    assert (
        "_salt"
        not in writes("/staged-")[-1] + writes(f"gold/{STUDENT_SUMMARY.name}")[-1]
    )
    summary_df = after_a_move.read(STUDENT_SUMMARY).select(
        "student_id", "class_id", "present_days"
    )
    assert sorted(summary_df.collect()) == [
        ("S-0001", "CLASS-01", 1),
        ("S-0002", "CLASS-02", 1),
        ("S-0003", "CLASS-02", 1),
    ]


def test_attendance_for_each_student_month_is_colocated_in_one_file(
    warehouse, history, set_conf
):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    backfill(warehouse, history)
    refresh(warehouse, gold_tables=[])
    file_locations_df = warehouse.read(FACT_ATTENDANCE).selectExpr(
        "student_id", "month(attendance_date)", "_metadata.file_path AS file"
    )
    assert file_locations_df.select("file").distinct().count() > 2
    assert (
        file_locations_df.distinct().count()
        == file_locations_df.drop("file").distinct().count()
    )


def test_bronze_deduplication_uses_bounded_tasks(spark, history, writes, tiny_tasks):
    get_validated_plan(spark, "bronze_attendance", history)
    assert_attendance_sort_is_bounded(*writes("bronze/attendance/"))


def test_hot_key_is_partially_deduplicated_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr("rollbook.operators.sizing._FILE_BYTES_PER_TASK", 2**20)
    df = spark.range(1_000_000).selectExpr("least(id, 5) AS key", "id")
    deduplicated_df = first_per_key_bounded(df, ["key"], ["id"])
    assert (
        get_max_shuffle_partitions("key", get_physical_plan(deduplicated_df))
        > PARTITIONS
    )
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial", get_physical_plan(deduplicated_df)
    )
    assert sorted(deduplicated_df.collect()) == [(n, n) for n in range(6)]


def test_null_counts_use_bounded_tasks(spark, history, tiny_tasks):
    assert_attendance_sort_is_bounded(
        get_validated_plan(spark, "not_null_violations", history)
    )


def test_late_arrival_profile_uses_bounded_tasks(spark, history, tiny_tasks):
    assert_attendance_sort_is_bounded(
        get_validated_plan(spark, "late_arrival_profile", history)
    )


def test_id_merges_avoid_rebalancing_facts_and_match_full_rebuild(
    spark, school, writes
):
    def collect_silver_rows():
        dfs = (school.read(table).select(*table.columns) for table in SILVER_OUTPUTS)
        return [sorted(df.collect()) for df in dfs]

    for retired_id, surviving_id in [
        ("S-0002", "S-9999"),
        ("S-0001", "S-0002"),
        ("S-0002", "S-0003"),
    ]:
        mapping_sql = (
            f"SELECT '{retired_id}' AS student_id, '{surviving_id}' AS surviving_id"
        )
        merge_student_ids(school, spark.sql(mapping_sql))
    assert "REBALANCE" not in writes("silver/fact_attendance")[0]
    merged_rows = collect_silver_rows()
    transform(school, allow_empty=True)
    assert merged_rows == collect_silver_rows()


def test_class_change_does_not_shuffle_existing_facts(after_a_move, writes, set_conf):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "1m"})
    refresh(after_a_move, gold_tables=[])
    (plan,) = (
        plan for plan in writes("silver/fact_attendance") if "new_class_id" in plan
    )
    assert "hashpartitioning" not in plan


def test_silver_build_uses_bounded_tasks(spark, history, writes, tiny_tasks):
    original_conf = spark.conf.getAll
    get_validated_plan(spark, "fact_attendance", history)
    assert (
        get_max_shuffle_partitions("student_id", *writes("silver/fact_attendance"))
        > PARTITIONS
    )
    assert spark.conf.getAll == original_conf


def test_orphan_check_deduplicates_ids_before_roster_join(spark):
    facts_df = spark.range(100).selectExpr("string(nullif(id % 4, 0)) AS student_id")
    orphans_df = find_orphan_student_ids(
        facts_df, spark.range(3).selectExpr("string(id) AS student_id")
    )
    assert get_physical_plan(orphans_df).index("Join") < get_physical_plan(
        orphans_df
    ).index("Aggregate")
    assert {row.student_id for row in orphans_df.collect()} == {None, "3"}


def test_layer_reconciliation_uses_bounded_tasks(spark, history, tiny_tasks):
    assert_attendance_sort_is_bounded(
        get_validated_plan(spark, "layer_reconciliation", history)
    )


def test_silver_quarantine_uses_bounded_tasks(spark, history, writes, tiny_tasks):
    get_validated_plan(spark, "silver_quarantine", history)
    assert_attendance_sort_is_bounded(*writes("quarantine/fact_attendance"))


def test_class_day_sources_scales_partitions_with_fact_volume(
    spark, history, tiny_tasks
):
    plan = get_validated_plan(spark, "class_day_sources", history)
    assert get_max_shuffle_partitions("student_id", plan) > PARTITIONS
    assert "S-0" in plan


def test_erasure_does_not_shuffle_existing_facts(spark, school, writes, set_conf):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "1m"})
    erase_students(school, spark.sql("SELECT 'S-0001' AS student_id"))
    (plan,) = writes("silver/fact_attendance")
    assert "hashpartitioning" not in plan
    assert school.read(FACT_ATTENDANCE).count() == 2


def test_rollback_report_reads_only_refilled_rows_from_new_table(spark, history):
    report_df = QUERIES["attendance_load_rollback"](spark, history)
    assert_matches_sql(
        report_df,
        sql_definitions.render_definition("attendance_load_rollback"),
        history,
    )
    assert report_df.filter("action = 'refilled'").count() == 100
    assert spark.read.parquet(*report_df.inputFiles()).count() == 800 + 100


def test_alerts_do_not_broadcast_keys_roster_or_state(spark, history, writes, set_conf):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "1m"})
    get_validated_plan(spark, "stream_absence_alerts", history)
    plans = writes("bronze/attendance/") + writes("/staged-")
    assert len(plans) == 6 and not any("Broadcast" in plan for plan in plans)


def test_score_trends_aggregate_days_in_bounded_tasks(spark, history, tiny_tasks):
    plan = get_validated_plan(spark, "student_score_trends", history)
    assert get_max_shuffle_partitions("student_id", plan) > PARTITIONS
    assert "count(distinct" not in plan


def test_chunked_document_content_is_not_shuffled(spark, tmp_path, capsys):
    parsed_df = generate_parsed_document(spark, tmp_path, 100)
    parsed_df.explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert shuffle_inputs and not any(
        "content#" in columns for columns in shuffle_inputs
    )
    numbered_df = parsed_df.filter("record_no > 0").select("record_no", "assessment_id")
    assert sorted(numbered_df.collect()) == [
        (n + 1, f"ASM-{n:04d}") for n in range(100)
    ]


def test_partition_size_stays_bounded_as_document_grows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("rollbook.sources.pieces._TEXT_BYTES_PER_TASK", 16 * 1024)
    small_max_rows, large_max_rows = (
        get_max_partition_rows(generate_parsed_document(spark, tmp_path, n))
        for n in (200, 800)
    )
    assert large_max_rows < 2 * small_max_rows


def test_newly_ingested_keys_are_not_broadcast(warehouse, tmp_path, writes, set_conf):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "1m"})
    ingest_landing(
        warehouse,
        write_landing_files(tmp_path / "in", assessments=[result("ASM-1", "S-1", 50)]),
    )
    (plan,) = writes(f"{ASSESSMENTS.repeats.layer}/{ASSESSMENTS.repeats.name}/")
    assert "Join" in plan and "Broadcast" not in plan


def test_large_roster_is_sorted_only_in_bounded_tasks(spark, tmp_path, tiny_tasks):
    roster_records = [
        student(
            f"S-{n}",
            None if (n + day) % 7 else "CLASS-01",
            ingested_at=f"2025-03-0{day}",
        )
        for day in (1, 2, 3)
        for n in range(1000)
    ]
    plan = get_validated_plan(
        spark,
        "not_null_violations",
        write_source_tables(tmp_path, student_feed=roster_records),
    )
    assert get_max_shuffle_partitions("student_id", plan) > PARTITIONS
    assert (
        len(re.findall(r"Sort \[student_id#\d+ ASC NULLS FIRST, _ingested_at", plan))
        == 1
    )


def test_highly_compressed_input_uses_bounded_tasks(spark, history, monkeypatch):
    file_size = Path(history, "attendance_feed.parquet").stat().st_size
    monkeypatch.setattr("rollbook.operators.sizing._FILE_BYTES_PER_TASK", file_size - 1)
    monkeypatch.setattr("rollbook.operators.sizing._RECORDS_PER_TASK", 100)
    monkeypatch.setattr("rollbook.operators.keyed._CROWDED_ROWS", 100)
    assert_attendance_sort_is_bounded(
        get_validated_plan(spark, "late_arrival_profile", history)
    )


def test_fact_join_with_many_orphan_ids_uses_bounded_tasks(
    spark, history, writes, tiny_tasks
):
    original_conf = spark.conf.getAll
    get_validated_plan(spark, "silver_quarantine", history)
    (plan,) = writes("quarantine/fact_attendance")
    assert get_max_shuffle_partitions("student_id", plan) > PARTITIONS
    assert "S-0" in plan
    assert spark.conf.getAll == original_conf


def test_fact_join_with_few_orphan_ids_avoids_shuffle(spark, history, writes, set_conf):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "4k"})
    get_validated_plan(spark, "silver_quarantine", history)
    (plan,) = writes("quarantine/fact_attendance")
    assert "hashpartitioning(student_id" not in plan
