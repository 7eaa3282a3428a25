"""Helpers for parsing and formatting CSV fields.

A quoted field ends at its closing quote, or at the end of a truncated line, and a doubled quote
inside it is a literal quote. Backslashes are ordinary characters, except in files with Spark's
default quoting, where they escape a quote or a backslash inside a quoted field.

Lines are split into arrays rather than parsed with ``from_csv`` because one job reads files with
different headers, and because validation needs each record's exact field count.
"""

import csv
import io
from collections.abc import Iterable
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

Escape = Literal['"', "\\"]

# Maps each escape character to its (quoted content, escape sequence) regexes.
_QUOTING_PATTERNS = {
    '"': ('(?:[^"]++|"")*+', '"(")'),
    "\\": (r'(?:[^"\\]++|\\["\\]?)*+', r'\\(["\\])'),
}


def is_blank(text: Column | str) -> Column:
    """Check whether the text is empty or all spaces. Blank lines do not count as records."""
    return F.ltrim(text) == ""


def split_fields(line: Column, escape: Escape = '"') -> Column:
    """Split a CSV line into an array of unquoted fields."""
    # Lines never contain CR or LF, so these can safely mark the end of quoted text and of fields.
    # Unquoting each field separately would need a lambda, which disables Spark's code generation.
    quoted_pattern, escape_pattern = _QUOTING_PATTERNS[escape]
    field_pattern = f',(?:"({quoted_pattern})"?)?+([^,]*+)'
    delimited = F.regexp_replace(F.concat(F.lit(","), line), field_pattern, "$1\r$2\n")
    unquoted = F.regexp_replace(
        delimited, rf"{escape_pattern}|\r([^\n]*+)(?:\n\z)?", "$1$2"
    )
    return F.when(line.contains('"'), F.split(unquoted, "\n")).otherwise(
        F.split(line, ",")
    )


def field_at(fields: Column | str, index: Column | int) -> Column:
    """Return the field at a zero-based index, or null if it is empty or missing."""
    field = F.get(fields, index)
    return F.when(field != "", field)


def clear_field(line: Column, index: int) -> Column:
    """Clear the field at a zero-based index, including its quotes and padding."""
    field_pattern = f"""(?:"{_QUOTING_PATTERNS['"'][0]}"?)?+[^,]*+"""
    return F.regexp_replace(
        line, f"^((?:{field_pattern},){{{index}}}){field_pattern}", "$1"
    )


def join_fields(values: Iterable[Column]) -> Column:
    """Format values as a CSV record, writing nulls as empty fields and empty strings as ``""``."""
    return F.concat_ws(",", *(_quote(value.cast("string")) for value in values))


def _quote(text: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    is_plain = text.rlike(r'^[^",\r\n]++\z')
    return F.when(text.isNull(), "").when(is_plain, text).otherwise(quoted)


def parse_header(header_line: str) -> list[str]:
    """Parse a CSV header into column names. An empty header returns an empty list."""
    return next(csv.reader([header_line]), [])


def header_line(column_names: Iterable[str]) -> str:
    """Format column names as a CSV header line."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(column_names)
    return buffer.getvalue()
