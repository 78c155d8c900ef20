"""Helpers for building small test tables and comparing results regardless of row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from halfstar.plans.common_sql import VALID
from halfstar.sources.tables import (
    MOVIE_SCHEMA,
    RATING_SCHEMA,
    TABLE_SCHEMAS,
    create_literal_df,
)

ARROW_TYPES = {"BIGINT": pa.int64(), "DOUBLE": pa.float64(), "STRING": pa.string()}

# Engines sum in different orders, so results rounded to nine decimals can differ by 1e-9.
TOLERANCE = 1.5e-9

# Disable auto-broadcast and partition coalescing so small tables are joined like very large ones.
NO_BROADCAST_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def make_ratings_df(spark, rows):
    return create_literal_df(spark, rows, RATING_SCHEMA)


def make_movies_df(spark, rows):
    return create_literal_df(spark, rows, MOVIE_SCHEMA)


def write_parquet(path, rows, schema):
    """Write Python rows to a single Parquet file without Spark."""
    fields = [field.split() for field in schema.split(",")]
    columns = {
        name: pa.array([row[index] for row in rows], ARROW_TYPES[data_type])
        for index, (name, data_type) in enumerate(fields)
    }
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def write_site(data_dir, **tables):
    """Write a dataset's tables to ``data_dir``. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(f"{data_dir}/{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def run_sql(data_dir, sql):
    """Run a DuckDB query on the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE TABLE {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def read_valid_rows(data_dir, table="ratings"):
    """Read a table's valid ratings as Python tuples without Spark."""
    return run_sql(
        data_dir, f"SELECT user_id, movie_id, rating, ts FROM {table} WHERE {VALID}"
    )[1]


def collect_rows(data):
    return [
        tuple(row) for row in (data.collect() if isinstance(data, DataFrame) else data)
    ]


def assert_same_rows(actual, expected, tolerance=TOLERANCE):
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual, expected = collect_rows(actual), collect_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    float_cols = {
        i
        for row in actual + expected
        for i, value in enumerate(row)
        if type(value) is float
    }

    def sort_key(row):
        exact_key = [
            (value is None, value) for i, value in enumerate(row) if i not in float_cols
        ]
        return exact_key + [_float_sort_key(row[i]) for i in sorted(float_cols)]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        matches = all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert matches, f"{actual_row} instead of {expected_row}"


def assert_matches_sql(result, data_dir, sql):
    columns, rows = run_sql(data_dir, sql)
    assert result.columns == list(columns)
    assert_same_rows(result, rows)


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _float_sort_key(value):
    if value is None or math.isnan(value):
        return (1, value is None)
    return (0, round(value, 7))


def _values_match(a, b, tolerance):
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=1e-12, abs_tol=tolerance)
    return a == b
