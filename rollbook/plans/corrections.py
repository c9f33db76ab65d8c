"""Manual corrections: roll back a bad load and insert class-days missing from the feeds."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from rollbook.functions.text import timestamp_literal
from rollbook.layers.bronze import deduplicate_records
from rollbook.operators.frames import create_literal_df, union_all
from rollbook.operators.skew import salted_join
from rollbook.plans.backfill import get_retained_records, get_rolled_back_loads
from rollbook.quality.gates import require_sound
from rollbook.schemas import CLASS_DAYS, LINEAGE_COLUMNS, ROLLED_BACK_LOADS, Feed
from rollbook.storage.warehouse import Warehouse, collect_distinct_months

log = logging.getLogger(__name__)

# Maximum number of rejected keys to log. The returned DataFrame includes all of them.
_MAX_EXAMPLES = 20


def find_largest_load(bronze_df: DataFrame) -> datetime | None:
    """Return the timestamp of the load with the most rows (earliest on ties), or None if empty."""
    load_counts = bronze_df.groupBy("_ingested_at").count()
    largest = load_counts.orderBy(desc("count"), "_ingested_at").first()
    return largest and largest["_ingested_at"]


def roll_back_load(
    warehouse: Warehouse, feed: Feed, history: DataFrame, load_time: datetime | str
) -> DataFrame:
    """Atomically remove a load from bronze and restore its keys from the remaining loads.

    Only parts containing rows from the load are rewritten. The rollback is idempotent, and is
    recorded so that later rollbacks and backfills cannot reintroduce the load.

    Args:
        history: The feed's staged records. Replacements come from these and from ingested files.
        load_time: The load's `_ingested_at`.

    Returns:
        One row per key that was stored from the load. `action` is either 'refilled', with the
        replacement row, or 'deleted'.
    """
    is_from_load = col("_ingested_at") == timestamp_literal(load_time)
    with warehouse.transaction() as transaction:
        if datetime.fromisoformat(str(load_time)) not in get_rolled_back_loads(
            transaction, feed
        ):
            rollback_entry = create_literal_df(
                warehouse.spark, [(feed.name, load_time)], ROLLED_BACK_LOADS.columns
            )
            transaction.append(ROLLED_BACK_LOADS, rollback_entry)

        parts = transaction.parts_holding(feed.bronze, is_from_load)
        existing_df = transaction.read(feed.bronze, parts)
        removed_keys = existing_df.filter(is_from_load).select(feed.key)
        duplicates = transaction.read(feed.repeats).withColumnsRenamed(
            {name: name.lstrip("_") for name in LINEAGE_COLUMNS}
        )
        other_loads = get_retained_records(
            transaction, feed, union_all([history, duplicates])
        )
        candidates = transaction.stage(
            salted_join(other_loads, removed_keys, [feed.key], "left_semi")
        )
        replacements = deduplicate_records(
            candidates, feed, ("_ingested_at", "file_id")
        ).drop("file_id")
        transaction.replace(feed.bronze, existing_df.filter(~is_from_load), parts)
        # Write replacements to a separate part so the report avoids sorting the rest of the table.
        write_result = transaction.append(feed.bronze, replacements)

    report_df = removed_keys.join(
        transaction.read(feed.bronze, write_result.parts), feed.key, "left"
    )
    action_expr = "IF(_ingested_at IS NULL, 'deleted', 'refilled') AS action"
    return report_df.selectExpr(feed.key, action_expr, f"* EXCEPT ({feed.key})")


def insert_class_days(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Insert manually entered rows into the gold class-day table, rejecting existing keys.

    The rows remain until the table is rebuilt or a refresh recomputes their class-day.

    Returns:
        The currently stored values for each input key, and whether the row was `inserted`.

    Raises:
        QualityError: if the input contains duplicate keys or null values.
    """
    require_sound(df, CLASS_DAYS)
    key = list(CLASS_DAYS.key)
    with warehouse.transaction() as transaction:
        existing_df = transaction.read_months(
            CLASS_DAYS, collect_distinct_months(df, "date")
        )
        conflicts = existing_df.join(df, key, "left_semi")
        write_result = transaction.append(
            CLASS_DAYS, df.join(conflicts, key, "left_anti")
        )

    rejected_keys = conflicts.select(key).orderBy(key).take(_MAX_EXAMPLES + 1)
    for class_id, date in rejected_keys[:_MAX_EXAMPLES]:
        log.warning(
            "%s on %s is stored already; the offered row was refused", class_id, date
        )
    if len(rejected_keys) > _MAX_EXAMPLES:
        log.warning(
            "those are the first %d of %d refused rows",
            _MAX_EXAMPLES,
            conflicts.count(),
        )
    inserted_df = transaction.read(CLASS_DAYS, write_result.parts)
    report_dfs = [
        conflicts.withColumn("inserted", lit(False)),
        inserted_df.withColumn("inserted", lit(True)),
    ]
    return union_all(report_dfs).drop(CLASS_DAYS.stamp)
