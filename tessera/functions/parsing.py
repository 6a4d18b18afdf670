"""Column expressions that turn hand-typed text into typed values.

All are built from Spark SQL functions, so they run inside whole-stage code generation and
never leave the JVM. Unreadable input becomes null instead of failing the job (ANSI-safe
``try_*`` forms).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first invoice timestamps; single letters accept both padded and unpadded fields,
# so '3.2.2024 7:5' and '03.02.2024 07:05' read the same.
DAY_FIRST_PATTERN = "d.M.yyyy H:m"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_comma(c: str | Column, precision: int = 18, scale: int = 2, mark: str = ",") -> Column:
    """Read text such as ``'2,55'`` as a decimal; null when null or unreadable.

    The decimal mark is swapped for a point and the text cast with ``try_cast``; rounding to
    ``scale`` places is half-up.
    """
    text = F.trim(_col(c))
    if mark != ".":
        text = F.replace(text, F.lit(mark), F.lit("."))
    return text.try_cast(f"decimal({precision},{scale})")


def day_first_timestamp(c: str | Column, pattern: str = DAY_FIRST_PATTERN) -> Column:
    """Parse trimmed day-first text into a timestamp in the session time zone; null if unreadable."""
    return F.try_to_timestamp(F.trim(_col(c)), F.lit(pattern))


def money(c: str | Column, precision: int = 18, scale: int = 2) -> Column:
    """Round a float or double amount half-up to ``scale`` places as an exact decimal."""
    return _col(c).cast(f"decimal({precision},{scale})")


def int_div(numerator: str, denominator: str) -> Column:
    """Integer division of two named columns, truncated toward zero; null when dividing by zero."""
    return F.expr(f"CASE WHEN {denominator} = 0 THEN NULL ELSE {numerator} div {denominator} END")


def text_to_int(c: str | Column) -> Column:
    """Whole part of numeric text as a bigint, truncated toward zero ('17.95' gives 17);
    null when unreadable. The text goes through a decimal first, since a direct cast of
    fractional text to an integer fails under ANSI rules. Digits that the decimal can't hold are
    cut off beforehand, as they could round it up."""
    return F.regexp_replace(_col(c), r"(\.[0-9]{10})[0-9]+", "$1").try_cast("decimal(38,10)").try_cast("bigint")
