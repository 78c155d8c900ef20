"""Strict number parsing: malformed fields become null instead of raising an error.

Spark's built-in casts also accept exponents, plus signs, tabs and literals such as ``NaN``, which
indicate corrupt data in an input file.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

INTEGER_PATTERN = r"\A *+-?[0-9]++ *+\z"
DECIMAL_PATTERN = r"\A *+-?[0-9]++(\.[0-9]++)? *+\z"


def parse_integer(field: Column) -> Column:
    """Parse ASCII digits with an optional minus sign as a bigint, ignoring surrounding spaces."""
    return when(field.rlike(INTEGER_PATTERN), field.try_cast("bigint"))


def parse_decimal(field: Column) -> Column:
    """Parse ASCII digits with an optional minus sign and fractional part as a finite double."""
    value = field.try_cast("double")
    return when(field.rlike(DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value)
