"""Tests for Spark query plans with automatic broadcast joins disabled and a heavily skewed key."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from rollbook.catalog import QUERIES
from rollbook.layers.bronze import get_new_records, with_lineage
from rollbook.layers.silver import ATTENDANCE_SPEC
from rollbook.layers.student_days import pack_student_months
from rollbook.operators.keyed import _apply_bloom_filter
from rollbook.operators.skew import lookup_join
from rollbook.plans.ingest import _find_pending_files, ingest_landing
from rollbook.schemas import ATTENDANCE, DIM_STUDENTS
from rollbook.sources.history import read_history
from rollbook.sources.landing import read_landed_files
from tests.support import to_csv_text, write_landing_files, mark, write_source_tables

LAZY_QUERIES = [
    "class_statistics",
    "student_summary_preview",
    "read_attendance_csv",
    "read_assessment_json",
    "duplicate_keys",
    "layer_reconciliation",
    "attendance_audit_sample",
    "roster_changes",
    "class_attendance_as_of",
    "absence_streaks",
    "class_subject_results",
    "scores_by_recent_absence",
]


@pytest.fixture(autouse=True)
def as_on_large_data(set_conf):
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def marks(spark):
    """Generate synthetic attendance records, a third of which belong to one student.

    The IDs are hashed so that compression does not hide the skew.
    """
    return spark.range(60_000, numPartitions=8).selectExpr(
        "md5(string(id)) AS attendance_id",
        "string(IF(id % 3 = 0, 0, id % 2000)) AS student_id",
        "date_add(DATE '2025-01-01', int(id % 50)) AS attendance_date",
        "'PRESENT' AS status",
    )


def get_max_partition_fraction(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_facts_with_skewed_student_id_are_spread_across_partitions(spark, marks):
    students_df = spark.range(2000).selectExpr(
        "string(id) AS student_id", "'CLASS-01' AS class_id"
    )
    assert get_max_partition_fraction(marks.join(students_df, "student_id")) > 1 / 3
    assert (
        get_max_partition_fraction(ATTENDANCE_SPEC.accepted(marks, students_df)) < 1 / 8
    )
    null_skewed_df = marks.replace("0", None, "student_id").selectExpr(
        "*", "NULL AS created_at"
    )
    assert (
        get_max_partition_fraction(ATTENDANCE_SPEC.judged(null_skewed_df, students_df))
        < 1 / 8
    )


def test_lookup_join_splits_skewed_partition_without_explicit_hot_keys(marks, set_conf):
    set_conf(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )
    first_ids_df = marks.groupBy("student_id").agg(
        F.min("attendance_id").alias("first_id")
    )
    unsalted_df = marks.join(first_ids_df, "student_id")
    salted_df = lookup_join(marks, first_ids_df, ["student_id"])
    assert (
        get_max_partition_fraction(unsalted_df.filter("attendance_id >= first_id"))
        > 1 / 3
    )
    assert (
        get_max_partition_fraction(salted_df.filter("attendance_id >= first_id"))
        < 1 / 8
    )


def test_skewed_student_id_aggregates_to_one_row_per_month(marks, plan_of):
    months_df = pack_student_months(ATTENDANCE_SPEC.cleaned(marks))
    assert "partial_bit_or" in plan_of(months_df)
    assert months_df.filter("student_id = '0'").count() == 2


def test_large_file_is_read_into_multiple_partitions(spark, tmp_path):
    text = to_csv_text([mark(f"ATT-{i}", "S-1") for i in range(30_000)])
    records_df = QUERIES["read_attendance_csv"](
        spark, write_source_tables(tmp_path, attendance_files=[text])
    )
    assert get_max_partition_fraction(records_df) < 1 / 4


def test_small_load_writes_one_file_regardless_of_shuffle_partitions(
    warehouse, tmp_path, set_conf
):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "true"})
    records = [mark(f"ATT-{i}", "S-1") for i in range(500)]
    ingest_landing(warehouse, write_landing_files(tmp_path / "in", attendance=records))
    assert len(warehouse.read(ATTENDANCE.bronze).inputFiles()) == 1


def test_duplicate_keys_are_dropped_before_shuffle(spark, school, small_data, plan_of):
    records_df = with_lineage(read_history(spark, small_data, ATTENDANCE))
    plan = plan_of(
        get_new_records(school.read(ATTENDANCE.bronze), records_df, ATTENDANCE)
    )
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*\n.*Sort.*\n.*Project.*\n.*Filter", plan
    )
    assert "ReadSchema: struct<attendance_id:string>\n" in plan


def test_bloom_filter_keeps_batch_keys_with_few_false_positives(spark, marks):
    batch_df = spark.range(59_000, 62_000).selectExpr(
        "md5(string(id)) AS attendance_id"
    )
    candidates_df = _apply_bloom_filter(marks.select("attendance_id"), batch_df)
    assert (
        candidates_df.join(batch_df, "attendance_id").count()
        == 1000
        <= candidates_df.count()
        < 1050
    )


def test_pending_files_filter_is_pushed_down_to_landing_table_scan(
    spark, warehouse, tmp_path, plan_of
):
    files = [{"file_text": "", "received_at": f"2025-02-0{day}"} for day in (1, 2)]
    ingest_landing(
        warehouse, write_source_tables(tmp_path / "first", attendance_files=files[:1])
    )
    all_files_df = read_landed_files(
        spark,
        write_source_tables(tmp_path / "both", attendance_files=files),
        ATTENDANCE,
    )
    plan = plan_of(_find_pending_files(warehouse.snapshot(), ATTENDANCE, all_files_df))
    assert "GreaterThanOrEqual(received_at,2025-02-02" in plan


def test_silver_and_quarantine_share_one_join(school, plan_of):
    plan = plan_of(
        ATTENDANCE_SPEC.judged(
            school.read(ATTENDANCE.bronze), school.read(DIM_STUDENTS)
        )
    )
    assert len(re.findall(r"\) \w+Join", plan)) == 1
    assert len(re.findall(r"\) Scan parquet", plan)) == 2


def test_best_classes_does_not_scan_attendance(spark, small_data, plan_of):
    assert "attendance_id" not in plan_of(QUERIES["best_classes"](spark, small_data))


def test_class_daily_report_shuffles_raw_attendance_once(spark, small_data, plan_of):
    plan = plan_of(QUERIES["class_daily_report"](spark, small_data))
    assert len(re.findall(r"\) Exchange\nInput .*attendance_date", plan)) == 1


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_plan_has_no_broadcast_cartesian_product_or_python_udf(
    spark, small_data, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, small_data))
    assert not re.search("Broadcast|CartesianProduct|EvalPython", plan)


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("class_daily_report", "EqualTo(class_id,CLASS-01)"),
        ("low_attendance_days", "LessThan(attendance_rate,0.80)"),
        ("best_classes", "GreaterThan(assessment_count,0)"),
    ],
)
def test_report_filters_are_pushed_down_to_scan(
    spark, built_school, plan_of, name, pushed
):
    assert pushed in plan_of(QUERIES[name](spark, str(built_school)))


def test_top_n_query_avoids_global_sort(spark, built_school, plan_of):
    plan = plan_of(QUERIES["class_daily_dashboard"](spark, str(built_school)))
    assert "TakeOrderedAndProject" in plan
    assert "Exchange" not in plan
