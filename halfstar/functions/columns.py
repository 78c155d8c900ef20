"""Small helpers for building column expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Return a ``Column`` for a column or column name, as Spark's built-in functions do."""
    return col(value) if isinstance(value, str) else value


def sql_array(expressions: Iterable[str]) -> Column:
    """Build an array column from any number of SQL expressions in a single JVM call."""
    return expr(f"array({', '.join(expressions)})")


def sql_double(value: float | None) -> str:
    """Format a float as a SQL DOUBLE literal without losing precision."""
    return "CAST(NULL AS DOUBLE)" if value is None else f"({float(value)!r}D)"
