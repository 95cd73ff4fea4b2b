from datetime import date, datetime, timezone
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from clinmart import functions as fn
from clinmart.operators.frames import create_local_df

X = "x"


def evaluate(spark, data_type, values, expression):
    return [
        row[0]
        for row in create_local_df(spark, zip(values), f"{X} {data_type}")
        .select(expression)
        .collect()
    ]


@pytest.mark.parametrize(
    "half_even, rounding", [(False, ROUND_HALF_UP), (True, ROUND_HALF_EVEN)]
)
def test_percentage_matches_decimal_rounding(spark, half_even, rounding):
    pairs = [
        (part, whole)
        for whole in (3, 32, 160, 20_000)
        for part in range(min(whole, 300) + 1)
    ]
    pairs += [(2**57, 2**62), (2**57 + 1, 2**62)]
    df = create_local_df(spark, [*pairs, (0, 0)], "part bigint, whole bigint")
    actual = [
        row[0]
        for row in df.select(
            fn.percentage(F.col("part"), F.col("whole"), half_even=half_even)
        ).collect()
    ]
    assert actual == [
        float((Decimal(100 * a) / b).quantize(Decimal("0.01"), rounding))
        for a, b in pairs
    ] + [None]


def test_percent_text_has_one_decimal_place(spark):
    assert evaluate(
        spark, "double", [0.0, 0.73456, 1.0], fn.percent_text(F.col(X))
    ) == ["0.0%", "73.5%", "100.0%"]


def test_middle_age_band_bounds_are_inclusive(spark):
    bands = evaluate(
        spark,
        "int",
        [39, 40, 55, 56, None],
        fn.age_band(F.col(X), ("young", "middle", "old")),
    )
    assert bands == ["young", "middle", "middle", "old", "old"]


def test_cut_excludes_last_bin_edge(spark):
    actual = evaluate(
        spark,
        "double",
        [-1, 0, 40, 60, None, float("nan")],
        fn.cut(F.col(X), (0, 40, 60), "ab"),
    )
    assert actual == [None, "a", "b", None, None, None]


@pytest.mark.parametrize("edges, labels", [((1,), ()), ((1, 2), "ab"), ((2, 1), "a")])
def test_cut_rejects_invalid_bin_edges(spark, edges, labels):
    with pytest.raises(ValueError):
        fn.cut(F.col(X), edges, labels)


def test_disease_label_maps_null_grade_to_zero(spark):
    assert evaluate(spark, "int", [None, 0, 1, 4], fn.disease_label(F.col(X))) == [
        0,
        0,
        1,
        1,
    ]


def test_recode_requires_exact_match(spark):
    recoded = fn.recode(F.col(X), {"Male": 1, "Female": 0})
    assert evaluate(spark, "string", ["Male", "Female", "male", None], recoded) == [
        1,
        0,
        None,
        None,
    ]


def test_sentinel_becomes_null(spark):
    assert evaluate(
        spark, "double", [0.0, 200.0, None], fn.sentinel_to_null(F.col(X))
    ) == [None, 200.0, None]


def test_category_text_capitalises_booleans(spark):
    text = fn.category_text(F.col(X), BooleanType())
    assert evaluate(spark, "boolean", [True, False, None], text) == [
        "True",
        "False",
        None,
    ]


def test_utc_date_ignores_session_timezone(spark):
    timestamps = [
        datetime(2023, 1, 1, tzinfo=timezone.utc),
        datetime(1969, 12, 31, 23, 59, 59, 999_999, timezone.utc),
    ]
    assert evaluate(spark, "timestamp", timestamps, fn.utc_date(F.col(X))) == [
        date(2023, 1, 1),
        date(1969, 12, 31),
    ]


def test_sunday_is_weekday_zero(spark):
    assert evaluate(
        spark,
        "date",
        [date(2023, 1, 1), date(2023, 1, 7)],
        fn.date_parts(F.col(X))["weekday"],
    ) == [0, 6]


def test_load_stamp_treats_naive_datetime_as_utc(spark):
    assert (
        spark.range(1)
        .select(F.unix_seconds(fn.load_stamp(datetime(1970, 1, 2))))
        .first()[0]
        == 86_400
    )


def test_random_event_times_are_uniform_and_uncorrelated_with_ids(spark):
    count = 50_000
    seconds = (
        spark.range(count)
        .select(F.unix_seconds(fn.random_event_time(F.col("id"))))
        .toArrow()[0]
        .to_numpy()
    )
    days, remainder = np.divmod(
        seconds - int(datetime(2023, 1, 1, 8, tzinfo=timezone.utc).timestamp()), 86_400
    )
    assert not remainder.any() and (days.min(), days.max()) == (0, 364)
    assert np.abs(np.bincount(days) - count / 365).max() < 5 * (count / 365) ** 0.5
    assert abs(np.corrcoef(days, np.arange(count))[0, 1]) < 4 / count**0.5
    assert abs(np.corrcoef(days[1:], days[:-1])[0, 1]) < 4 / count**0.5
