import pytest
from pyspark.sql.functions import lit, raise_error

import corpus_pipeline
from halfstar.llm.corpus import PSEUDONYM_KEY_CONF
from halfstar.llm.secret_scan import find_secrets
from halfstar.llm.vocabularies import read_byte_pair_tokenizer
from halfstar.session import scoped_settings
from halfstar.sources.workspace import materialize
from tests.helpers import write_parquet
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    generate_text,
    with_clashing_columns,
)

BENCHMARK_ITEM = generate_text(25, seed="item")
CLEAN_ROWS = [
    (100 + n, generate_text(400, n, lang), lang)
    for n, lang in enumerate(list(SYLLABLES) * 8)
]
# The card number is synthetic.
PII_ROW = (200, f"{generate_text(50, 200)} 4111 1111 1111 1111", "aa")
FOREIGN_LANGUAGE_ROW = (201, "это совсем другой язык", None)
DUPLICATE_ROW = (202, CLEAN_ROWS[0][1].upper(), "aa")
CONTAMINATED_ROW = (
    203,
    f"{generate_text(300, 203)} {BENCHMARK_ITEM} {generate_text(300, 204)}",
    "aa",
)
ROWS = [*CLEAN_ROWS, PII_ROW, FOREIGN_LANGUAGE_ROW, DUPLICATE_ROW, CONTAMINATED_ROW]


@pytest.fixture
def corpus_dir(spark, tmp_path):
    write_parquet(
        tmp_path / "benchmark.parquet",
        [(1, BENCHMARK_ITEM)],
        "item_id BIGINT, text STRING",
    )
    document_rows = [(*row, "web", len(row[1])) for row in ROWS]
    write_parquet(tmp_path / "documents.parquet", document_rows, DOCUMENT_SCHEMA)
    with scoped_settings(spark, {PSEUDONYM_KEY_CONF: "a key for tests"}):
        yield str(tmp_path)


def collect_stage_results(spark, docs_df, corpus_dir):
    stage_dfs = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        assert stage_dfs[-1].dtypes == docs_df.dtypes
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], corpus_dir)))
    return [df.collect() for df in stage_dfs]


def test_each_stage_affects_only_targeted_rows(spark, corpus_dir):
    results = collect_stage_results(spark, documents(spark, ROWS), corpus_dir)
    texts = [{(row["doc_id"], row["text"]) for row in rows} for rows in results[:-1]]
    affected_rows = [before - after for before, after in zip(texts, texts[1:])]
    assert affected_rows == [
        {FOREIGN_LANGUAGE_ROW[:2]},
        {DUPLICATE_ROW[:2]},
        {CONTAMINATED_ROW[:2]},
        {PII_ROW[:2]},
    ]
    assert all(row["n_chars"] == len(row["text"]) for row in results[-2])
    assert len(results[-2]) == len(results[-1]) == len(CLEAN_ROWS) + 1


def test_all_stages_handle_edge_case_rows(spark, corpus_dir):
    docs_df = with_clashing_columns(documents(spark, CLEAN_ROWS + EDGE_CASE_ROWS))
    packed_ids = [
        row["doc_id"] for row in collect_stage_results(spark, docs_df, corpus_dir)[-1]
    ]
    assert [packed_ids.count(id_) for id_ in (1, 2, 3, 4, 8, 9, None, 100)] == [
        0,
        0,
        0,
        0,
        1,
        2,
        1,
        1,
    ]


def test_all_stages_handle_empty_input(spark, corpus_dir):
    assert not any(collect_stage_results(spark, documents(spark, []), corpus_dir))


def test_stages_run_after_pseudonymization_without_materializing(spark, corpus_dir):
    pseudonymized_df = corpus_pipeline.hide_personal_data(
        spark, documents(spark, ROWS), corpus_dir
    )
    decontaminated_df = corpus_pipeline.drop_benchmark_leaks(
        spark, pseudonymized_df, corpus_dir
    )
    packed_rows = corpus_pipeline.pack_into_sequences(
        spark, decontaminated_df, corpus_dir
    ).collect()
    assert sorted(row["doc_id"] for row in packed_rows) == [
        row[0] for row in ROWS if row != CONTAMINATED_ROW
    ]
    assert len(find_secrets(pseudonymized_df).collect()) == len(ROWS)


def test_build_requires_pseudonym_key(spark, corpus_dir, tmp_path):
    with scoped_settings(spark, {PSEUDONYM_KEY_CONF: ""}), pytest.raises(
        ValueError, match=PSEUDONYM_KEY_CONF
    ):
        corpus_pipeline.build_training_set(spark, corpus_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_run_packs_documents_that_pass_all_filters(spark, corpus_dir):
    packed_rows = corpus_pipeline.run(spark, corpus_dir).collect()
    assert sorted(row["doc_id"] for row in packed_rows) == [
        row[0] for row in [*CLEAN_ROWS, PII_ROW]
    ]


def test_failed_build_resumes_after_last_completed_stage(
    spark, corpus_dir, tmp_path, monkeypatch
):
    def inject_failure(spark, docs, sf_dir):
        return docs.withColumn(
            "text", raise_error(lit("made-up failure")).cast("string")
        )

    stages = corpus_pipeline.STAGES
    out_dir = str(tmp_path / "out")
    failing_stages = [(name, inject_failure) for name, _ in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(Exception, match="made-up failure"):
        corpus_pipeline.build_training_set(spark, corpus_dir, out_dir)

    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    report = corpus_pipeline.build_training_set(spark, corpus_dir, out_dir).collect()
    assert [len(ROWS) - row["n_rows"] for row in report[:-1]] == [1, 2, 3, 3, 3]
    docs, _, sequences = (
        spark.read.parquet(row["folder"]).collect() for row in report[-3:]
    )
    tokens_by_doc_id = {
        id_: row["tokens"][start:end]
        for row in sequences
        for id_, start, end in zip(
            row["doc_ids"], row["offsets"], [*row["offsets"][1:], None]
        )
    }
    tokenizer = read_byte_pair_tokenizer()
    assert tokens_by_doc_id == {
        row["doc_id"]: tokenizer.encode(row["text"]) for row in docs
    }
