"""Common read interface for the eight tables, whether stored or derived from the load history."""

from __future__ import annotations

from abc import ABC, abstractmethod
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rollbook.layers import gold
from rollbook.layers.bronze import deduplicate_records, with_lineage
from rollbook.layers.silver import (
    ATTENDANCE_SPEC,
    ASSESSMENT_SPEC,
    FactSpec,
    dim_students,
    filter_known_students,
)
from rollbook.operators.sizing import estimate_task_count
from rollbook.operators.skew import find_hot_keys
from rollbook.schemas import (
    CLASS_DAYS,
    DIM_STUDENTS,
    STUDENT_SUMMARY,
    STUDENTS,
    Feed,
    Table,
)
from rollbook.sources.history import read_history
from rollbook.storage.warehouse import Snapshot, Warehouse


class Layers(ABC):
    """Read access to the bronze, silver and gold tables, excluding processing timestamps."""

    @abstractmethod
    def table(self, table: Table) -> DataFrame:
        """Return one of the eight tables as a DataFrame."""

    @abstractmethod
    def facts(self, spec: FactSpec) -> DataFrame:
        """Return fact rows without `class_id`, possibly including students not on the roster.

        Intended for jobs that aggregate before joining to `students`.
        """

    @abstractmethod
    def _records(self, feed: Feed) -> DataFrame:
        """Return the stored rows backing a bronze table, which support cheap column scans."""

    def busy_students(self, feed: Feed) -> list:
        """Return hot keys: student IDs with too many rows for one task. Small feeds are skipped."""
        records_df = self._records(feed)
        num_tasks = estimate_task_count(records_df)
        return find_hot_keys(records_df, "student_id", num_tasks) if num_tasks else []

    @cached_property
    def students(self) -> DataFrame:
        return self.table(DIM_STUDENTS)

    @cached_property
    def marks(self) -> DataFrame:
        return self.facts(ATTENDANCE_SPEC)

    @cached_property
    def results(self) -> DataFrame:
        return self.facts(ASSESSMENT_SPEC)

    @cached_property
    def class_days(self) -> DataFrame:
        return self.table(CLASS_DAYS)

    @cached_property
    def student_summary(self) -> DataFrame:
        return self.table(STUDENT_SUMMARY)

    def register_days(self) -> DataFrame:
        """Return attendance metrics for class-days with attendance records."""
        return gold.register_days(self.class_days)

    def assessed_days(self) -> DataFrame:
        """Return assessment metrics for class-days with assessments."""
        return gold.assessed_days(self.class_days)

    def days_of_class(self, class_id: str) -> DataFrame:
        """Return the daily metrics for one class."""
        return self.class_days.filter(col("class_id") == class_id)

    def first_summaries(self, limit: int) -> DataFrame:
        """Return the first `limit` student summaries, ordered by student ID."""
        return self.student_summary.orderBy("student_id").limit(limit)


class StoredLayers(Layers):
    """Tables read from a warehouse snapshot."""

    def __init__(self, snapshot: Snapshot):
        self._snapshot = snapshot

    def table(self, table: Table) -> DataFrame:
        return self._snapshot.read(table).selectExpr(*table.columns)

    def facts(self, spec: FactSpec) -> DataFrame:
        return self.table(spec.table).drop("class_id")

    def _records(self, feed: Feed) -> DataFrame:
        return self.table(feed.bronze)


class DerivedLayers(Layers):
    """Tables derived lazily from the load history. Spark computes only what a query needs.

    Spark cannot push student filters below an aggregation, so the filtered views do it explicitly.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir

    def table(self, table: Table) -> DataFrame:
        if table is STUDENTS.bronze:
            return deduplicate_records(self._records(STUDENTS), STUDENTS)
        if table is DIM_STUDENTS:
            return dim_students(self._kept_values(STUDENTS))
        for spec in (ATTENDANCE_SPEC, ASSESSMENT_SPEC):
            if table is spec.feed.bronze:
                return deduplicate_records(self._records(spec.feed), spec.feed)
            if table is spec.table:
                return spec.accepted(
                    self._kept_values(spec.feed), self.students, is_stored=False
                )
        if table is CLASS_DAYS:
            return gold.class_daily_performance(self.students, self.marks, self.results)
        if table is STUDENT_SUMMARY:
            return gold.student_performance_summary(
                self.students, self.marks, self.results
            )
        raise ValueError(f"{table.full_name} cannot be derived from the load history")

    def facts(self, spec: FactSpec) -> DataFrame:
        return spec.cleaned(self._kept_values(spec.feed))

    def register_days(self) -> DataFrame:
        empty_assessments_df = self.results.limit(0)
        class_days_df = gold.class_daily_performance(
            self.students, self.marks, empty_assessments_df
        )
        return gold.register_days(class_days_df)

    def assessed_days(self) -> DataFrame:
        empty_attendance_df = self.marks.limit(0)
        class_days_df = gold.class_daily_performance(
            self.students, empty_attendance_df, self.results
        )
        return gold.assessed_days(class_days_df)

    def days_of_class(self, class_id: str) -> DataFrame:
        students_df = self.students.filter(col("class_id") == class_id)
        return gold.class_daily_performance(students_df, self.marks, self.results)

    def first_summaries(self, limit: int) -> DataFrame:
        students_df = self.students.orderBy("student_id").limit(limit)
        summary_df = gold.student_performance_summary(
            students_df, *self._facts_of(students_df)
        )
        return summary_df.orderBy("student_id")

    def _facts_of(self, students_df: DataFrame) -> list[DataFrame]:
        return [
            filter_known_students(df, students_df) for df in (self.marks, self.results)
        ]

    def _records(self, feed: Feed) -> DataFrame:
        return with_lineage(read_history(self._spark, self._data_dir, feed))

    def _kept_values(self, feed: Feed) -> DataFrame:
        """Return bronze without `_source_file`, which only breaks ties between identical rows."""
        return deduplicate_records(self._records(feed).drop("_source_file"), feed)


def open_layers(spark: SparkSession, location: str) -> Layers:
    """Open the tables at `location`, treating it as load history if it is not a warehouse."""
    warehouse = Warehouse(spark, location)
    if warehouse.exists():
        return StoredLayers(warehouse.snapshot())
    return DerivedLayers(spark, location)
