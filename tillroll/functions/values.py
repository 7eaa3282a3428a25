"""Parse string fields into their declared types.

Invalid values become null regardless of the session's ANSI setting. Each cast is guarded by a
regex because Spark's casts accept more than the declared formats (``1e3``, ``2024``, tab padding).
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.schema import PURCHASE_SCHEMA

INTEGER_PATTERN = "[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
FLOAT_PATTERN = DECIMAL_PATTERN + "(?:[eE][+-]?[0-9]++)?"
_YEAR_PATTERN = "(?!0000)[0-9]{4}"
YEAR_FIRST_DATE_PATTERN = _YEAR_PATTERN + "-[0-9]{2}-[0-9]{2}"
YEAR_FIRST_SECONDS_PATTERN = YEAR_FIRST_DATE_PATTERN + " [0-9]{2}:[0-9]{2}:[0-9]{2}"
YEAR_FIRST_TIMESTAMP_PATTERN = YEAR_FIRST_SECONDS_PATTERN + r"(?:\.[0-9]{1,6})?"
MONTH_FIRST_TIMESTAMP_PATTERN = (
    "[0-9]{1,2}/[0-9]{1,2}/" + _YEAR_PATTERN + " [0-9]{1,2}:[0-9]{2}"
)


def matches_pattern(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the pattern, ignoring surrounding spaces."""
    return text.rlike(rf"^ *+(?:{pattern}) *+\z")


def whole_number(text: Column, *, loose: bool = False) -> Column:
    """Parse a 32-bit integer. If ``loose``, accept the ``.0`` suffix that spreadsheets add."""
    if not loose:
        return F.when(matches_pattern(text, INTEGER_PATTERN), text.try_cast("int"))
    int_part = F.substring_index(text, ".", 1)
    return F.when(
        matches_pattern(text, INTEGER_PATTERN + r"(?:\.0)?"), int_part.try_cast("int")
    )


def price(text: Column) -> Column:
    """Parse a price to three decimals, rounding half away from zero; null for 100000 or more."""
    return F.when(
        matches_pattern(text, DECIMAL_PATTERN),
        text.try_cast(PURCHASE_SCHEMA["unit_price"]),
    )


def parse_double(text: Column) -> Column:
    """Parse a finite double in decimal or scientific notation."""
    number = F.when(matches_pattern(text, FLOAT_PATTERN), text.try_cast("double"))
    return F.when(F.abs(number) < math.inf, number)


def local_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss[.ffffff]`` or ``M/d/yyyy H:mm`` as a ``timestamp_ntz``."""
    year_first = F.regexp_replace(text, "([0-9]+)/([0-9]+)/([0-9]+)", "$3-$1-$2")
    return (
        F.when(matches_pattern(text, YEAR_FIRST_TIMESTAMP_PATTERN), text)
        .when(matches_pattern(text, MONTH_FIRST_TIMESTAMP_PATTERN), year_first)
        .try_cast("timestamp_ntz")
    )


def cast_to_declared_type(
    column_name: str, text: Column, *, loose: bool = False
) -> Column:
    """Cast a string to the named purchase column's type, returning null if it is invalid."""
    match column_name:
        case "quantity" | "customer_id":
            return whole_number(text, loose=loose).cast(PURCHASE_SCHEMA[column_name])
        case "unit_price":
            return price(text)
        case "invoice_date":
            return local_time(text)
        case _:
            return text
