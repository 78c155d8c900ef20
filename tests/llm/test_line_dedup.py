import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit, raise_error

from halfstar.llm.line_dedup import deduplicate_lines, hash_lines, remove_common_lines
from halfstar.llm.sorted_runs import SORTED_BUCKET_SCAN_CONF, LineIndex
from halfstar.session import scoped_settings
from tests.helpers import NO_BROADCAST_SETTINGS, assert_same_rows, get_executed_plan
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_clashing_columns,
)

FOOTER = "A footer that stands on very many pages"


def normalize_line(line):
    return line.encode().strip().lower().decode()


def brute_force_deduplicate(rows, min_length=20, min_documents=3):
    doc_lines = [(id_, (text or "").split("\n")) for id_, text in rows]
    doc_ids_by_line = defaultdict(set)
    for id_, lines in doc_lines:
        for line in lines:
            doc_ids_by_line[normalize_line(line)].add(id_)
    retained_id_by_line = {
        key: max(ids - {None}, default=None)
        for key, ids in doc_ids_by_line.items()
        if len(key) >= min_length and len(ids) >= min_documents
    }
    for id_, lines in doc_lines:
        retained_lines = [
            line
            for line in lines
            if retained_id_by_line.get(normalize_line(line), id_) == id_
        ]
        yield id_, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def generate_corpus(n_documents=120):
    """Yield documents with a mix of unique and shared lines; about a third share a footer."""
    rng = random.Random(0)
    formatters = [str, str.upper, " \t{}\r".format]
    for id_ in rng.sample(range(-50, 1000), n_documents):
        seeds = rng.choices(range(2 * n_documents), k=rng.randint(1, 8))
        lines = [generate_text(1 + seed % 9, seed) for seed in seeds] + [
            FOOTER
        ] * rng.choice([0, 0, 2])
        yield id_, "\n".join(rng.choice(formatters)(line) for line in lines)


@pytest.mark.parametrize(
    ("n_batches", "rule"), [(1, (20, 3)), (4, (20, 3)), (2, (0, 2))]
)
def test_matches_brute_force_for_any_batch_count(spark, n_batches, rule):
    rows = list(generate_corpus())
    with scoped_settings(spark, NO_BROADCAST_SETTINGS):
        result_df = deduplicate_lines(documents(spark, rows), *rule, n_batches)
        assert_same_rows(result_df, brute_force_deduplicate(rows, *rule))


def test_handles_row_and_line_key_edge_cases(spark):
    edge_case_lines = [
        "😀" * 19,
        "😀" * 20,
        " " * 30,
        f" {FOOTER}",
        f"\x0b{FOOTER}\x0c",
        LONG_TEXT,
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *((id_, "\n".join(edge_case_lines) + "\n") for id_ in (20, 21, None)),
    ]
    rows += [
        (22, "É" * 30),
        (23, "é" * 30),
        (24, "é" * 30),
        (24, "é" * 30),
        (24, "é" * 30 + "\n"),
    ]
    rows += [(0, "\n".join([FOOTER, "short"] * 50_000))]
    expected = list(brute_force_deduplicate(rows))
    assert {row[0]: row[3] for row in expected if row[3]} == {
        0: 50_000,
        6: 1,
        20: 4,
        None: 4,
    }
    assert_same_rows(
        deduplicate_lines(with_clashing_columns(documents(spark, rows))), expected
    )


def test_handles_empty_input(spark):
    assert deduplicate_lines(documents(spark, [])).collect() == []


def test_reopened_index_compacts_levels_and_joins_without_shuffling_them(
    spark, tmp_path
):
    rows = list(generate_corpus())
    index_dir = f"{tmp_path}/it's an index"
    levels = []
    LineIndex(spark, index_dir, fan_in=2).add(hash_lines(documents(spark, rows[:20])))
    # Overlap the batches to simulate a partial redelivery.
    for start in range(10, 110, 20):
        index = LineIndex(spark, index_dir, n_buckets=3)
        index.add(hash_lines(documents(spark, rows[start : start + 30])))
        levels.append(index.levels())
    assert levels == [[1], [0, 1], [2], [0, 2], [1, 2]]
    assert_same_rows(
        remove_common_lines(documents(spark, rows), index),
        brute_force_deduplicate(rows),
    )
    assert not spark.catalog.listTables()

    with scoped_settings(spark, SORTED_BUCKET_SCAN_CONF):
        unseen_df = index.unseen(
            hash_lines(documents(spark, [*rows, (2000, generate_text(20, "new"))]))
        )
        plan = get_executed_plan(unseen_df)
    assert [
        plan.count(operator) for operator in ("SortMergeJoin", "Exchange", "Sort [")
    ] == [2, 1, 1]
    assert [row["doc_id"] for row in unseen_df.collect()] == [2000]


def test_failed_batch_leaves_index_unchanged(spark, tmp_path):
    rows = list(generate_corpus(40))
    index = LineIndex(spark, str(tmp_path))
    first_df, second_df = (
        hash_lines(documents(spark, batch)) for batch in (rows[:20], rows[20:])
    )
    index.add(first_df)
    with pytest.raises(Exception, match="made-up failure"):
        index.add(second_df.filter(raise_error(lit("made-up failure")).cast("boolean")))
    assert index.levels() == [0]
    index.add(second_df)
    assert_same_rows(
        remove_common_lines(documents(spark, rows), index),
        brute_force_deduplicate(rows),
    )
