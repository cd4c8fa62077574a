"""Strict parsers for manually entered text. Unparseable values become null instead of failing the job.

Spark's casts alone are too lenient: they parse '12d' as 12 and '2024-03' as March 1.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nanvl, nullif, when

# Known order count typos and their corrections, matched against the whole cell.
ORDER_TYPOS = {"1O0": "100"}

_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Possessive quantifiers keep matching linear-time on pasted notes that are thousands of characters long.
_NUMBER_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
# Fast path: nearly all values match this pattern and need no extra cast to check for overflow.
_SHORT_NUMBER_PATTERN = r"\A[0-9]{1,18}+(?:\.[0-9])?+\z"
_TRUE_PATTERN = r"(?i)\A(?:true|1)\z"
_FALSE_PATTERN = r"(?i)\A(?:false|0)\z"


def nan_to_null(number: Column) -> Column:
    """Convert NaN to null. NaN marks missing source data, but Spark would count it and propagate it through sums."""
    return nanvl(number, lit(None).cast("double"))


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null. All other strings, including whitespace-only ones, are unchanged."""
    return nullif(text, lit(""))


def parse_date(text: Column) -> Column:
    """Parse a date, requiring the entire string to match yyyy-MM-dd."""
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number, allowing surrounding spaces, a sign and an exponent."""
    number = text.try_cast("double")
    return when(
        text.rlike(_SHORT_NUMBER_PATTERN)
        | (text.rlike(_NUMBER_PATTERN) & (F.abs(number) < float("inf"))),
        number,
    )


def parse_orders(text: Column, typos: Mapping[str, str] = ORDER_TYPOS) -> Column:
    """Parse an order count, correcting exact matches in `typos`. Substring matches are not corrected."""
    number = parse_number(text)
    for typo, correction in typos.items():
        number = when(text == typo, float(correction)).otherwise(number)
    return number


def parse_flag(text: Column) -> Column:
    """Parse 'true' or '1' as true and 'false' or '0' as false, ignoring case."""
    return when(text.rlike(_FALSE_PATTERN), False).when(text.rlike(_TRUE_PATTERN), True)
