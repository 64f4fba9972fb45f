from datetime import date, datetime

import pytest
from pyspark.sql.functions import array, col, lit

from martwright.functions.money import round_amount, safe_ratio
from martwright.functions.parsing import parse_date, parse_price, parse_quantity
from martwright.functions.periods import (
    hour_start,
    quarter_index,
    quarter_label,
    quarter_year,
)
from martwright.functions.text import WHITE_SPACE, clean_name, name_parts, strip
from tests.datasets import LINE_SEPARATOR, NO_BREAK_SPACE, IDEOGRAPHIC_SPACE
from tests.support import create_df, collect_rows


def evaluate_column_function(spark, function, values, data_type="string"):
    df = create_df(spark, [(value,) for value in values], f"value {data_type}")
    return [value for (value,) in collect_rows(df.select(function(col("value"))))]


def test_whitespace_constant_matches_unicode_property(spark):
    characters = [chr(code_point) for code_point in range(0x3100)]
    is_space = evaluate_column_function(
        spark, lambda text: text.rlike(r"\p{IsWhite_Space}"), characters
    )
    assert WHITE_SPACE == "".join(
        char for char, is_match in zip(characters, is_space) if is_match
    )


def test_strip_removes_only_leading_and_trailing_whitespace(spark):
    texts = [f"\t{NO_BREAK_SPACE}a \t b\r", WHITE_SPACE, "\x1fa", None]
    assert evaluate_column_function(spark, strip, texts) == [
        "a \t b",
        "",
        "\x1fa",
        None,
    ]


def test_names_split_on_first_whitespace_run(spark):
    names = [
        "Ana  de Sa ",
        f"李{IDEOGRAPHIC_SPACE}明",
        "Kit",
        f"Dee{NO_BREAK_SPACE}O'Hara-Lund",
    ]
    cleaned = ["Ana de Sa", "李 明", "Kit", "Dee O'Hara-Lund"]
    assert evaluate_column_function(spark, clean_name, names) == cleaned
    parts = evaluate_column_function(
        spark, lambda name: array(*name_parts(name).values()), names
    )
    assert parts == [
        ["Ana", "de Sa"],
        ["李", "明"],
        ["Kit", ""],
        ["Dee", "O'Hara-Lund"],
    ]


@pytest.mark.parametrize(
    ("parse", "valid", "invalid"),
    [
        (
            parse_price,
            {"2.50": 2.5, "-0.0001": -0.0001, "007": 7, "9" * 14: 1e14 - 1},
            [
                "",
                "1.23456",
                "1e3",
                " 2",
                "2.",
                ".5",
                "+1",
                "٣",
                "9" * 15,
                f"2{LINE_SEPARATOR}",
            ],
        ),
        (
            parse_quantity,
            {"0": 0, "-12": -12, "9" * 9: 999_999_999},
            ["", "1.5", "1_000", "1" * 10, "-", "2\r"],
        ),
        (
            parse_date,
            {
                "20240229": date(2024, 2, 29),
                "00010101": date.min,
                "15821010": date(1582, 10, 10),
            },
            [
                "",
                "20230229",
                "19000229",
                "20241301",
                "00000101",
                "2024-12-01",
                "2024121",
            ],
        ),
    ],
)
def test_parsers_accept_valid_input_and_return_null_otherwise(
    spark, parse, valid, invalid
):
    assert evaluate_column_function(spark, parse, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_round_amount_rounds_half_away_from_zero(spark):
    midpoints = ["0.5", "2.5", "-2.5", "1.005"]
    assert evaluate_column_function(
        spark, lambda x: round_amount(x, 0), midpoints, "decimal(18,4)"
    ) == [1, 3, -3, 1]
    assert (
        evaluate_column_function(
            spark, lambda x: round_amount(x, 2), midpoints, "decimal(18,4)"
        )[-1]
        == 1.01
    )


def test_safe_ratio_keeps_precision_and_requires_positive_denominator(spark):
    one = lit(1).cast("decimal(38,4)")
    ratios = evaluate_column_function(
        spark, lambda x: safe_ratio(one, x), ["3", "0", "-3"], "decimal(38,4)"
    )
    assert ratios == [1 / 3, None, None]


def test_quarter_index_is_consecutive_across_year_boundary(spark):
    dates_df = create_df(spark, [("2023-12-31",), ("2024-01-01",)], "order_date date")
    quarters_df = dates_df.select(quarter_index()).select(
        "*", quarter_year(), quarter_label()
    )
    assert collect_rows(quarters_df) == [(8095, 2023, "Q4"), (8096, 2024, "Q1")]


def test_hour_start_ignores_session_time_zone(spark, as_if_large):
    dst_gap_timestamp = datetime(2025, 3, 9, 2, 30)
    assert evaluate_column_function(
        spark, hour_start, [dst_gap_timestamp], "timestamp_ntz"
    ) == [datetime(2025, 3, 9, 2)]
