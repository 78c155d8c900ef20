from collections import Counter

import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st
from halfstar.llm.packing import (
    SEQUENCE_LENGTHS,
    SEQUENCES_PER_SHARD_BITS,
    assemble_sequences,
    pack_best_fit,
    count_tokens,
    plan_sequences,
    compute_training_costs,
)
from halfstar.llm.vocabularies import (
    LONG_WHITESPACE_THRESHOLD,
    SPLIT_PATTERN,
    read_byte_pair_tokenizer,
)
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_stored_rows,
    with_clashing_columns,
)

# The middle sequence length has the lowest cost per token.
COSTS = {4: 6.0, 10: 11.0, 20: 25.0}


@pytest.fixture(scope="module")
def vocabulary():
    return read_byte_pair_tokenizer()


def assert_valid_packing(plan, lengths):
    """Assert chunks are contiguous and use the shortest sequence that fits; return the fill ratio."""
    token_counts, capacities = Counter(), {}
    for chunk in sorted(plan, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == token_counts[chunk["sequence_id"]]
        assert (
            capacities.setdefault(chunk["sequence_id"], chunk["capacity"])
            == chunk["capacity"]
        )
        token_counts[chunk["sequence_id"]] += chunk["n_tokens"]
    assert capacities == {
        id_: min(n for n in lengths if n >= n_tokens)
        for id_, n_tokens in token_counts.items()
    }
    return token_counts.total() / sum(capacities.values())


def test_best_fit_returns_expected_bins_offsets_and_capacities():
    bins, offsets, capacities = pack_best_fit([13, 8, 7, 3, 2], COSTS)
    assert (bins, offsets, capacities) == (
        [0, 1, 0, 2, 1],
        [0, 0, 13, 0, 8],
        [20, 10, 4],
    )


@given(st.lists(st.integers(1, 20)))
def test_best_fit_matches_brute_force(sizes):
    free_space, expected = [], []
    for size in sizes:
        if all(space < size for space in free_space):
            free_space.append(10 if size <= 10 else 20)
        expected.append(
            free_space.index(min(space for space in free_space if space >= size))
        )
        free_space[expected[-1]] -= size
    assert pack_best_fit(sizes, COSTS)[0] == expected


def test_sequences_preserve_all_tokens_of_edge_case_rows(spark, vocabulary):
    rows = [*EDGE_CASE_ROWS, (20, "<|endoftext|>  a  b \n\n c's  ")]
    docs_df = with_clashing_columns(documents(spark, rows))
    plan_df = plan_sequences(
        count_tokens(docs_df, vocabulary), compute_training_costs(), shard_size=20
    )
    chunks = plan_df.collect()
    assert_valid_packing(chunks, SEQUENCE_LENGTHS)

    sequences = {
        row[0]: row
        for row in assemble_sequences(docs_df, plan_df, vocabulary).collect()
    }
    packed_tokens = Counter()
    for chunk in chunks:
        sequence = sequences[chunk["sequence_id"]]
        assert (chunk["offset"], chunk["doc_id"]) in zip(
            sequence["offsets"], sequence["doc_ids"]
        )
        tokens = sequence["tokens"][chunk["offset"] :][: chunk["n_tokens"]]
        packed_tokens.update(
            (chunk["doc_id"], *entry)
            for entry in enumerate(tokens, chunk["token_start"])
        )
    assert packed_tokens == Counter(
        (id_, *entry)
        for id_, text in rows
        for entry in enumerate(vocabulary.encode(text or ""))
    )


def test_plan_is_independent_of_partitioning_with_ties(spark, vocabulary):
    docs_df = documents(
        spark, [(id_, generate_text(id_ % 3, seed=0)) for id_ in range(300)]
    )
    plan_dfs = [
        plan_sequences(
            count_tokens(docs_df.repartition(n), vocabulary), COSTS, shard_size=50
        )
        for n in (1, 7)
    ]
    assert_same_rows(*plan_dfs)
    assert_valid_packing(plan_dfs[0].collect(), COSTS)


def test_duplicate_rows_do_not_skew_shards(spark, vocabulary):
    token_counts_df = count_tokens(
        documents(spark, [(None, "same")] * 1000), vocabulary
    )
    plan = plan_sequences(token_counts_df, COSTS, shard_size=100).collect()
    shard_sizes = Counter(
        chunk["sequence_id"] >> SEQUENCES_PER_SHARD_BITS for chunk in plan
    )
    assert shard_sizes.total() == 1000 and max(shard_sizes.values()) < 150


def test_counts_all_tokens_in_very_long_whitespace_run(spark, vocabulary):
    docs_df = documents(spark, [(1, "a" + " " * 1_250_000 + "a")])
    assert count_tokens(docs_df, vocabulary).first()["n_tokens"] == 1_250_002


@pytest.mark.parametrize("blanks", ["\n", " ", " \n\n\xa0"])
@pytest.mark.parametrize("frame", ["a {}b", "{}", "a\x1c{0}\x1d{0} b", "it{} 's"])
def test_long_whitespace_encoding_matches_tiktoken(vocabulary, blanks, frame):
    ranks = vocabulary.ranks
    reference = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    for run_length in (
        *range(LONG_WHITESPACE_THRESHOLD - 1, LONG_WHITESPACE_THRESHOLD + 3),
        2 * LONG_WHITESPACE_THRESHOLD + 1,
    ):
        text = frame.format((blanks * run_length)[:run_length])
        assert vocabulary.encode(text) == [
            *reference.encode_ordinary(text),
            vocabulary.end_token,
        ]


def test_handles_empty_input(spark, vocabulary):
    docs_df = documents(spark, [])
    plan_df = plan_sequences(count_tokens(docs_df, vocabulary), COSTS)
    assert (
        plan_df.collect()
        == assemble_sequences(docs_df, plan_df, vocabulary).collect()
        == []
    )
