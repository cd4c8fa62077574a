"""Tests for parsing manually entered values. The malformed inputs are synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from panelcast.functions import parsing

VALID_NUMBERS = {
    "84": 84.0,
    " 84  ": 84.0,
    "+7": 7.0,
    "-3": -3.0,
    "5.": 5.0,
    ".5": 0.5,
    "007": 7.0,
    "1E-2": 0.01,
}
INVALID_NUMBERS = [
    None,
    "",
    " ",
    ".",
    "12d",
    "0x1F",
    "1,204",
    "NaN",
    "inf",
    "1e999",
    "9" * 400,
    "\t84",
    "84\n",
    "٨٤",
]
VALID_DATES = {
    "2024-02-29": date(2024, 2, 29),
    "0001-01-01": date(1, 1, 1),
    "2024-06-12": date(2024, 6, 12),
}
INVALID_DATES = [
    None,
    "",
    "2023-02-29",
    "0000-01-01",
    "2024-3-4",
    "2024-03",
    " 2024-03-04",
    "2024-03-04 ?",
    "20240304",
]


@pytest.mark.parametrize(
    "parse, readable, unreadable",
    [
        (parsing.parse_number, VALID_NUMBERS, [*INVALID_NUMBERS, "1O0"]),
        (
            parsing.parse_orders,
            {**VALID_NUMBERS, "1O0": 100.0},
            [*INVALID_NUMBERS, " 1O0", "11O0", "1o0"],
        ),
        (parsing.parse_date, VALID_DATES, INVALID_DATES),
        (
            parsing.parse_flag,
            {"true": True, "TRUE": True, "1": True, "False": False, "0": False},
            [None, " 1", "yes"],
        ),
    ],
)
def test_values_are_parsed_strictly(spark, parse, readable, unreadable):
    expected = {**readable, **dict.fromkeys(unreadable)}
    raw_df = spark.createDataFrame([(value,) for value in expected], "cell string")
    assert dict(raw_df.select("cell", parse(col("cell"))).collect()) == expected


def test_parse_orders_accepts_custom_typo_corrections(spark):
    parsed_col = parsing.parse_orders(lit("l2"), {"l2": "12"})
    assert spark.range(1).select(parsed_col).first()[0] == 12.0
