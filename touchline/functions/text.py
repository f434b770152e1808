"""Column expressions for the text cells of staging rows.

Every cell arrives as text.  Numbers are recognised by one strict rule, a decimal
number: an optional sign, digits, and optionally a '.' followed by digits, nothing
else (so '1*', '?', '1,084', ' 3' and 'NaN' are not numbers).  All helpers are
built-in expressions and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def is_decimal_number(c: Column) -> Column:
    """True when the text is a decimal number; null text gives false."""
    return F.coalesce(c.rlike(DECIMAL_NUMBER), F.lit(False))


def truncated_int(c: Column) -> Column:
    """The value of a decimal number truncated toward zero, as INT; null otherwise.

    Truncation toward zero is the integer part of the text ('-2.7' gives -2), which
    avoids any floating-point step.  Values outside the INT range give null.
    """
    return F.when(is_decimal_number(c), F.substring_index(c, ".", 1).try_cast("int"))


def lenient_int(c: Column) -> Column:
    """Counter cell as INT: the truncated decimal number, or 0 when null or not a number."""
    return F.coalesce(truncated_int(c), F.lit(0))


def contains_ignore_case(c: Column, needle: str) -> Column:
    """Null-safe case-insensitive substring test (null text gives false)."""
    return F.coalesce(F.lower(c).contains(needle.lower()), F.lit(False))


def contains_text(c: Column, needle: Column) -> Column:
    """Case-sensitive substring test where a null haystack or needle gives false."""
    return F.coalesce(c.contains(needle), F.lit(False))
