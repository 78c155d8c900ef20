"""Parquet table definitions for a rating site, and helpers for reading and writing tables."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from halfstar.functions.ratings import is_valid_rating
from halfstar.session import run_concurrently

RATING_SCHEMA = "user_id BIGINT, movie_id BIGINT, rating DOUBLE, ts BIGINT"
MOVIE_SCHEMA = "movie_id BIGINT, title STRING, genres STRING"
FEED_SCHEMA = f"event_id BIGINT, {RATING_SCHEMA}, received_ts BIGINT"
NUMBERED_LINE_SCHEMA = "line_no BIGINT, line STRING"

TABLE_SCHEMAS = {
    "ratings": RATING_SCHEMA,
    "probe_ratings": RATING_SCHEMA,
    "final_ratings": RATING_SCHEMA,
    "movies": MOVIE_SCHEMA,
    "rating_feed": FEED_SCHEMA,
    "rating_lines": NUMBERED_LINE_SCHEMA,
    "movie_lines": NUMBERED_LINE_SCHEMA,
}


@dataclass(frozen=True)
class SiteTables:
    """Reader for a directory of ``NAME.parquet`` tables. Only the tables a job reads must exist."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a table by name, without filtering."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    @property
    def log(self) -> DataFrame:
        """All raw ratings, including incomplete and off-scale ones."""
        return self.table("ratings")

    @property
    def movies(self) -> DataFrame:
        """The movie catalog, with one row per ``movie_id``."""
        return self.table("movies")

    @property
    def feed(self) -> DataFrame:
        """Incoming rating events, delivered at least once and not validated."""
        return self.table("rating_feed")

    @property
    def ratings(self) -> DataFrame:
        """Valid ratings from the log, used for model training."""
        return self.log.where(is_valid_rating())

    @property
    def probe(self) -> DataFrame:
        """Valid ratings from the holdout set used for model tuning."""
        return self.table("probe_ratings").where(is_valid_rating())

    @property
    def final(self) -> DataFrame:
        """Valid ratings from the holdout set used for final evaluation."""
        return self.table("final_ratings").where(is_valid_rating())


def read_parquet_dirs(
    spark: SparkSession, paths: Sequence[str], schema: str
) -> DataFrame:
    """Read Parquet directories into one DataFrame, which is empty if no paths are given."""
    if not paths:
        return create_literal_df(spark, [], schema)
    return spark.read.schema(schema).parquet(*paths)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet and read the table back. Fail if the path already exists."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_tables(tables: Mapping[str, DataFrame], out_dir: str) -> dict[str, DataFrame]:
    """Write tables concurrently, each under its name in ``out_dir``, and read them back."""
    spark = next(iter(tables.values())).sparkSession
    writes = [
        partial(write_table, df, f"{out_dir}/{name}") for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, writes)))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame that is embedded in the query plan and needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
