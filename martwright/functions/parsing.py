"""Strict parsers that convert raw strings to typed values, returning null for invalid input.

Spark's casts are lenient: they accept `2023-05` and `2023-06-08 approx` as dates. Each parser
therefore validates the format first and uses the cast only for range checks and conversion. None
raises an error or depends on the session time zone, ANSI mode or parser policy.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    find_in_set,
    lit,
    lower,
    regexp_replace,
    substring,
    trim,
    when,
)

from martwright.functions.money import MONEY_TYPE

# Accepted formats: 2024-01-31, 01/31/2024, 31-Jan-2024, 2024-01-31T09:30:00.5Z and -1.5e+3.
YEAR = r"(?!0000)\d{4}"
ISO_DATE = rf"{YEAR}-\d\d-\d\d"
US_DATE = rf"(\d\d)/(\d\d)/({YEAR})"
NAMED_MONTH_DATE = rf"\d\d-[A-Za-z]{{3}}-{YEAR}"
TIME_OF_DAY = r"[ T]\d\d:\d\d(?::\d\d(?:\.\d+)?)?"
ZONE_OFFSET = r"(?:Z|[+-]\d\d:\d\d)"
PLAIN_NUMBER = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
EXPONENT = r"[eE][+-]?\d+"
MONTHS = [
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
]

# Magnitudes below the first bound round to zero; those above the second overflow every target type.
NEGLIGIBLE, OVERSIZED = 1e-3, 1e20


def parse_date(raw: Column | str) -> Column:
    """Parse a valid calendar date in `yyyy-MM-dd`, `MM/dd/yyyy` or `dd-MMM-yyyy` format."""
    text = trim(raw)
    month = find_in_set(lower(substring(text, 4, 3)), lit(",".join(MONTHS)))
    named_month_as_iso = concat_ws(
        "-", substring(text, 8, 4), month, substring(text, 1, 2)
    )
    return (
        when(_matches_pattern(text, ISO_DATE), text)
        .when(
            _matches_pattern(text, US_DATE), regexp_replace(text, US_DATE, "$3-$1-$2")
        )
        .when(_matches_pattern(text, NAMED_MONTH_DATE), named_month_as_iso)
        .try_cast("date")
    )


def parse_time(raw: Column | str) -> Column:
    """Parse an ISO date with an optional time, truncated to microseconds. Ignore any UTC offset."""
    text = trim(raw)
    return (
        when(_matches_pattern(text, f"{ISO_DATE}(?:{TIME_OF_DAY})?"), text)
        .when(
            _matches_pattern(text, ISO_DATE + TIME_OF_DAY + ZONE_OFFSET),
            regexp_replace(text, rf"{ZONE_OFFSET}\z", ""),
        )
        .try_cast("timestamp_ntz")
    )


def parse_money(raw: Column | str) -> Column:
    """Parse an amount, rounding half away from zero to cents; null if the result overflows."""
    return _normalize_numeric_text(trim(raw)).try_cast(MONEY_TYPE)


def parse_whole_number(raw: Column | str) -> Column:
    """Parse a number as a bigint, rounding half away from zero; null if the result overflows."""
    return (
        _normalize_numeric_text(trim(raw)).try_cast("decimal(20,0)").try_cast("bigint")
    )


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"^{pattern}\z")


def _normalize_numeric_text(text: Column) -> Column:
    """Return numeric text, or null. Handle extreme exponents here, as a cast would expand them."""
    magnitude = F.abs(text.try_cast("double"))
    scientific = when(magnitude < NEGLIGIBLE, "0").when(magnitude < OVERSIZED, text)
    plain = when(_matches_pattern(text, PLAIN_NUMBER), text)
    return plain.when(_matches_pattern(text, PLAIN_NUMBER + EXPONENT), scientific)
