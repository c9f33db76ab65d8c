"""Skew-tolerant joins between a large DataFrame and a lookup table.

A lookup table has one or a few rows per key. It grows with the data, so it has no broadcast hint
and Spark only broadcasts it while it is small enough. These joins handle skew beyond that size.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnull, lit, sequence, when

from rollbook.operators.sizing import get_shuffle_partitions

_MIN_HOT_KEY_FRACTION = 0.001
# Large enough to sample a key at the minimum hot key fraction about 100 times.
_SAMPLE_ROWS = 100_000


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    hot: Collection = (),
    tasks: int | None = None,
) -> DataFrame:
    """Join on a salted key. Evaluation is lazy and the result matches an unsalted join.

    - Rows with a `hot` value in the first key column are distributed across all salts, and the
      matching lookup rows are replicated for each salt. Null can also be a hot key.
    - Every other key gets a single salt. AQE only splits a skewed partition if no adjacent
      aggregation or window reuses the join's shuffle, and salting prevents that reuse.
    - `tasks` overrides the session's shuffle partition count. Spark does not split those
      partitions, so hot keys must be passed explicitly.
    """
    max_salt = 2 ** (tasks or get_shuffle_partitions(rows)).bit_length() - 1
    row_salt = lookup_salt = F.hash(*key).bitwiseAND(max_salt)
    if hot:
        is_hot = col(key[0]).isin(*hot) | isnull(key[0])
        all_salts = sequence(lit(0), lit(max_salt))
        row_salt = when(is_hot, F.hash(*rows.columns).bitwiseAND(max_salt)).otherwise(
            row_salt
        )
        lookup_salt = explode(when(is_hot, all_salts).otherwise(array(lookup_salt)))
    salted_key = [*key, "_salt"]
    rows, lookup = rows.withColumn("_salt", row_salt), lookup.withColumn(
        "_salt", lookup_salt
    )
    if tasks and not will_be_broadcast(lookup):
        rows, lookup = (df.repartition(tasks, *salted_key) for df in (rows, lookup))
    return rows.join(lookup, salted_key, how).drop("_salt")


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run `lookup_join`, detecting hot keys first unless the lookup will be broadcast.

    Detection rescans `rows`, so use this for stored tables, where column scans are cheap.
    """
    hot_keys = [] if will_be_broadcast(lookup) else find_hot_keys(rows, key[0])
    return lookup_join(rows, lookup, key, how, hot_keys)


def find_hot_keys(rows: DataFrame, key_col: str, tasks: int | None = None) -> list:
    """Return the keys that would each fill at least half a shuffle partition (up to about 1,000).

    Sampling is sufficient because hot keys only affect partitioning, never the result.
    """
    hot_fraction = max(
        0.5 / (tasks or get_shuffle_partitions(rows)), _MIN_HOT_KEY_FRACTION
    )
    row_count = rows.count()
    sample_size = min(row_count, _SAMPLE_ROWS)
    if not sample_size:
        return []
    counts = (
        rows.select(key_col)
        .sample(sample_size / row_count, seed=0)
        .groupBy(key_col)
        .count()
    )
    return [
        value
        for value, _ in counts.filter(
            col("count") >= sample_size * hot_fraction
        ).collect()
    ]


def will_be_broadcast(lookup: DataFrame) -> bool:
    """Apply the planner's auto-broadcast size check, for which PySpark has no public API."""
    threshold = lookup.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        lookup._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )
