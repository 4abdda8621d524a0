"""Parsing helpers for loosely typed string columns. Malformed values become null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, regexp_replace

# Spark's casts also accept tabs, 'NaN', '1d' and hexadecimal floats, so validate with a regex first.
INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"
DECIMAL_PATTERN = r"^ *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"


def quote_identifier(name: str) -> str:
    """Backtick-quote a column name so it is safe in SQL and any dots are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def to_int(column: str) -> Column:
    """Parse optionally signed ASCII digits as a 32-bit integer, allowing surrounding spaces."""
    return expr(
        f"CASE WHEN {column} RLIKE r'{INTEGER_PATTERN}' THEN try_cast({column} AS INT) END"
    )


def to_double(column: str) -> Column:
    """Parse a decimal number with optional sign and exponent. Adding zero normalizes -0.0 to 0.0."""
    return expr(
        f"CASE WHEN {column} RLIKE r'{DECIMAL_PATTERN}' THEN try_cast({column} AS DOUBLE) + 0D END"
    )


def truncate_to_long(column: str) -> Column:
    """Truncate a double toward zero, returning null if it overflows a 64-bit integer."""
    return expr(
        f"CASE WHEN {column} < power(2, 63) THEN try_cast({column} AS BIGINT) END"
    )


def is_finite(column: str) -> Column:
    """Return true for finite values, and false for null, NaN and positive or negative infinity."""
    return expr(f"{column} IS NOT NULL AND abs({column}) < double('Infinity')")


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace, unlike ``trim``, which only removes spaces."""
    return regexp_replace(text, r"(?U)^\s+|\s+\z", "")
