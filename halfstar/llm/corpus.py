"""Read corpus tables from a directory and the pseudonymization key from the Spark config."""

import warnings

from pyspark.sql import DataFrame, SparkSession

PSEUDONYM_KEY_CONF = "spark.halfstar.pseudonym.secret"
TRIAL_KEY = "public key for trial runs"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of a corpus table such as ``documents``, ``pages`` or ``conversations``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def get_pseudonym_key(spark: SparkSession, trial_key: str | None = None) -> str:
    """Return the session's pseudonymization key, falling back to ``trial_key`` with a warning."""
    if key := spark.conf.get(PSEUDONYM_KEY_CONF, None):
        return key
    if not trial_key:
        raise ValueError(
            f"Set {PSEUDONYM_KEY_CONF} to the secret key of the pseudonyms"
        )
    warnings.warn(
        f"{PSEUDONYM_KEY_CONF} is not set, so anyone can undo these pseudonyms",
        stacklevel=2,
    )
    return trial_key
