"""Aggregates and rounding shared by the models and reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, sqrt, when

from halfstar.functions.columns import ColumnOrName, as_column

# Shrinkage used by the final model, equivalent to adding 4.5 zero-valued rows per key.
DEFAULT_REG_PARAM = 4.5

STABLE_DECIMALS = 9


def rmse(
    actual: ColumnOrName = "rating", predicted: ColumnOrName = "prediction"
) -> Column:
    """Compute a group's RMSE, or null if any error is null, so that missing data is not masked."""
    error = as_column(actual) - as_column(predicted)
    return when(count(error) == count("*"), sqrt(avg(error * error)))


def shrunk_mean(value: ColumnOrName, reg_param: float = DEFAULT_REG_PARAM) -> Column:
    """Compute ``sum / (count + reg_param)``, a mean that shrinks towards zero for small groups."""
    return F.sum(value) / (count("*") + reg_param)


def stable(value: ColumnOrName) -> Column:
    """Round off floating-point noise caused by summation order, before ranking or publishing."""
    return F.round(value, STABLE_DECIMALS)
