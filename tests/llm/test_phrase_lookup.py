import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from rollbook.llm.phrase_lookup import sum_phrase_gains


@pytest.mark.parametrize("n_phrases", [0, 3, 4000])
def test_gain_sums_match_join_without_shuffling_by_row(spark, capsys, n_phrases):
    phrases_expr = (
        "transform(array_repeat(id, int(id % 700)), (n, i) -> xxhash64(n * i % 5000))"
    )
    occurrences_df = spark.range(3000).selectExpr(
        "monotonically_increasing_id() row", f"{phrases_expr} phrases"
    )
    # Multiples of 0.25 sum exactly in floating point, regardless of order.
    gain_exprs = ("id % 3 / 4 AS base_gain", "id % 7 / 4 - 1 AS gain")
    lookup_df = spark.range(n_phrases).selectExpr("xxhash64(id) AS phrase", *gain_exprs)
    joined_df = occurrences_df.selectExpr("row", "explode(phrases) AS phrase").join(
        lookup_df, "phrase"
    )
    aggregations = (expr("count_if(base_gain > 0)"), F.sum("base_gain"), F.sum("gain"))

    sums_df = sum_phrase_gains(occurrences_df, lookup_df)
    assert sorted(sums_df.collect()) == sorted(
        joined_df.groupBy("row").agg(*aggregations).collect()
    )
    sums_df.explain()
    assert "hashpartitioning(row" not in capsys.readouterr().out
