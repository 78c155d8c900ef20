"""Five-stage pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the directory of corpus tables. All but the last preserve their input columns. Every
stage handles empty input, nulls in any column, duplicate rows and extra columns of any name, and
stages can be chained in any order without materializing intermediate results.

``run`` returns the plan. ``build_training_set`` also writes the sequences and is resumable. It
requires a pseudonymization key, whereas ``run`` and individual stages fall back to a public one.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from halfstar.cli import main
from halfstar.llm.corpus import TRIAL_KEY, get_pseudonym_key, read_table
from halfstar.llm.decontamination import drop_contaminated
from halfstar.llm.language import fit_language_model, filter_by_language_score
from halfstar.llm.packing import (
    assemble_sequences,
    count_tokens,
    plan_sequences,
    compute_training_costs,
)
from halfstar.llm.pseudonyms import replace_personal_data
from halfstar.llm.simhash import drop_near_duplicates
from halfstar.llm.vocabularies import read_byte_pair_tokenizer
from halfstar.sources.tables import create_literal_df
from halfstar.sources.versions import VersionStore
from halfstar.sources.workspace import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the labelled documents and drop texts in unknown languages.

    Null texts and texts with no letters are dropped, and very long texts are classified by their
    dominant language. A row's own ``lang`` does not determine whether it is kept and is unchanged.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id per SimHash group.

    Null and empty texts form one group. Very long texts are fingerprinted without truncation.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Null and empty texts are kept.

    Very long texts are searched in full, and duplicate rows are evaluated independently.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII in each text with pseudonyms and recompute ``n_chars``, keeping every row.

    Null and empty texts are unchanged, and very long texts are processed in full.
    """
    pseudonymized_df = replace_personal_data(docs, get_pseudonym_key(spark, TRIAL_KEY))
    return pseudonymized_df.withColumn("n_chars", length("text").cast("bigint"))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row's tokens to training sequences.

    A null or empty text yields only the end token, and a very long text spans multiple sequences.
    """
    return plan_sequences(
        count_tokens(docs, read_byte_pair_tokenizer()), compute_training_costs()
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii_pseudonyms", hide_personal_data),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def build_training_set(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write each stage's output and the token sequences; return each table's row count and path.

    A table is published only once it is fully written. A rerun with the same ``out_dir`` resumes
    after the last published table, so use a new ``out_dir`` for a different corpus or key. Fails
    fast if the session has no pseudonymization key.
    """
    get_pseudonym_key(spark)
    report = []

    def load_or_build(name: str, build: Callable[..., DataFrame], *args) -> DataFrame:
        store = VersionStore(spark, f"{out_dir}/{name}")
        if not store.published():
            store.publish(0, build(*args).write.parquet)
        path = store.published()[0]
        df = spark.read.parquet(path)
        report.append((name, df.count(), path))
        return df

    tables = [read_table(spark, data_dir, "documents")]
    for name, stage in STAGES:
        tables.append(load_or_build(name, stage, spark, tables[-1], data_dir))
    *_, docs, plan = tables
    load_or_build(
        "sequences", assemble_sequences, docs, plan, read_byte_pair_tokenizer()
    )
    return create_literal_df(spark, report, "name STRING, n_rows BIGINT, folder STRING")


if __name__ == "__main__":
    main(jobs={"build_training_set": build_training_set}, program="corpus_pipeline.py")
