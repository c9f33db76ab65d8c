"""Daily attendance packed into bitmasks, with one row per student and month.

The `marked` bitmask flags dates with at least one attendance record, and `present` flags dates
where any record shows the student as present. The masks are partially aggregated before the
shuffle, so a hot key (such as a shared gate card with a third of all records) reduces to a few rows
per input partition, and roster joins shuffle 20x fewer rows. Days are unpacked only afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def pack_student_months(attendance_df: DataFrame) -> DataFrame:
    """Build `marked` and `present` bitmasks per `student_id` and `month_start`. Bit 0 is day 1."""
    day_bit = "shiftleft(1, day(attendance_date) - 1)"
    month_start = expr("trunc(attendance_date, 'month') AS month_start")
    return attendance_df.groupBy("student_id", month_start).agg(
        expr(f"bit_or({day_bit}) AS marked"),
        expr(f"bit_or(IF(is_present, {day_bit}, 0)) AS present"),
    )


def explode_mask_dates(months_df: DataFrame, mask: str) -> DataFrame:
    """Explode `mask` into one row per set bit, adding its `date` and bit index (`day_offset`)."""
    return (
        months_df.selectExpr("*", "explode(sequence(0, 30)) AS day_offset")
        .filter(f"getbit({mask}, day_offset) = 1")
        .selectExpr("*", "date_add(month_start, day_offset) AS date")
    )


def unpack_days(months_df: DataFrame) -> DataFrame:
    """Return one row per recorded day with `date` and `is_present`, preserving other columns."""
    return explode_mask_dates(months_df, "marked").selectExpr(
        "* EXCEPT (month_start, marked, present, day_offset)",
        "getbit(present, day_offset) = 1 AS is_present",
    )


def unpack_days_by_class(months_df: DataFrame) -> DataFrame:
    """Rebalance by `class_id`, then apply `unpack_days`, for aggregation by class and date.

    Co-locating each class's rows while they are still packed lets counts be partially aggregated
    before the next shuffle. Rebalancing splits any class that is too large for one task.
    """
    return unpack_days(months_df.hint("rebalance", "class_id"))


def last_date_in_mask(mask: str) -> str:
    """Return SQL for the latest date in a monthly bitmask, which is null if no bits are set."""
    return f"IF(({mask}) = 0, NULL, date_add(month_start, length(bin({mask})) - 1))"


def first_date_in_mask(mask: str) -> str:
    """Return SQL for the earliest date in a monthly bitmask. `x & -x` keeps the lowest set bit."""
    return last_date_in_mask(f"{mask} & -{mask}")


def compute_attendance_totals(attendance_df: DataFrame) -> DataFrame:
    """Compute `total_attendance_days`, `present_days` and the `last_present` date per student."""
    return (
        pack_student_months(attendance_df)
        .groupBy("student_id")
        .agg(
            expr("sum(bit_count(marked)) AS total_attendance_days"),
            expr("sum(bit_count(present)) AS present_days"),
            expr(f"max({last_date_in_mask('present')}) AS last_present"),
        )
    )
