"""Tests for rounding and regression sums, checked against exact Python fractions."""

import itertools
import math
from decimal import Decimal
from fractions import Fraction

import pytest

from rollbook.functions.exact import rounded_mean, rounded_ratio, scaled_covariance
from rollbook.operators.frames import create_literal_df

INTEGERS = [
    0,
    1,
    -1,
    2,
    3,
    8,
    -8,
    25,
    28,
    200,
    -200,
    999,
    1000,
    199_999,
    2**31 - 1,
    -(2**31),
]


def divide_round_half_up(numerator, denominator, places):
    if denominator == 0:
        return None
    scaled_ratio = Fraction(numerator * 10**places, denominator)
    magnitude = math.floor(abs(scaled_ratio) + Fraction(1, 2))
    return (
        Decimal(magnitude if scaled_ratio > 0 else -magnitude).scaleb(-places)
        if magnitude < 10**5
        else None
    )


@pytest.mark.parametrize("places", [2, 4])
def test_ratio_rounds_half_away_from_zero(spark, places):
    pairs_df = create_literal_df(
        spark, itertools.product(INTEGERS, repeat=2), {"a": "int", "b": "int"}
    )
    for a, b, ratio in pairs_df.select("*", rounded_ratio("a", "b", places)).collect():
        assert ratio == divide_round_half_up(a, b, places), (a, b)


@pytest.mark.parametrize(
    ("values", "mean"),
    [
        (["38.67", "38.68"], Decimal("38.68")),
        (["-38.67", "-38.68", None], Decimal("-38.68")),
        (["999.99"] * 3, Decimal("999.99")),
        ([None], None),
    ],
)
def test_mean_handles_rounding_ties_and_boundary_values(spark, values, mean):
    df = create_literal_df(
        spark, [[value] for value in values], {"score": "decimal(5,2)"}
    )
    assert df.agg(rounded_mean("score")).first()[0] == mean


def test_scaled_covariance_avoids_catastrophic_cancellation(spark):
    df = spark.range(1000).selectExpr(
        "1000000000 + id % 2 AS x", "1000000007 AS constant"
    )
    covariances_df = df.agg(
        scaled_covariance("x", "x"),
        scaled_covariance("constant", "constant"),
        scaled_covariance("x", "constant"),
    )
    assert tuple(covariances_df.first()) == (250_000, 0, 0)
