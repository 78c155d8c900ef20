"""Helpers for operators implemented purely as Spark column expressions."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, from_json, lit, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` once for ``body`` so that Spark does not re-evaluate it per array element."""
    return transform(array(value), lambda bound: body(bound))[0]


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a single literal column from nested Python lists and dictionaries."""
    return from_json(lit(json.dumps(value)), data_type)
