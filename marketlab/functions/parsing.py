"""Column expressions for parsing raw text fields.

All of them stay inside Spark's code generation (no Python UDFs) and never
raise under ANSI mode: a value that does not parse becomes null, and callers
turn such nulls into rejects.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-field patterns: an optionally signed run of digits, and a plain decimal
# number with optional fraction and exponent ("4", "4.0", ".5", "1e3").
INTEGER_TEXT = r"^[+-]?[0-9]+$"
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_int(text: Column) -> Column:
    """Trimmed integer text as int; null if not an integer or out of range."""
    t = F.trim(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("int"))


def parse_long(text: Column) -> Column:
    t = F.trim(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))


def parse_number(text: Column) -> Column:
    """Trimmed decimal text as double ("4" and "4.0" both give 4.0)."""
    t = F.trim(text)
    return F.when(t.rlike(NUMBER_TEXT), t.try_cast("double"))


def strip_line_end(text: Column) -> Column:
    """Remove trailing carriage returns and newlines."""
    return F.regexp_replace(text, r"[\r\n]+$", "")


def strip_trailing_space(text: Column) -> Column:
    """Remove trailing white space: spaces, tabs, carriage returns, newlines."""
    return F.regexp_replace(text, r"[ \t\r\n]+$", "")
