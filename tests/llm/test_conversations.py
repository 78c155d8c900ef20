"""Tests for conversation repair. All chat turns are synthetic."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from halfstar.llm.conversations import repair_conversations, summarize_repairs
from halfstar.llm.derivations import (
    END,
    SOUND,
    START,
    EditCosts,
    iter_derivations,
    find_min_cost_derivation,
    messages,
    get_row_transitions,
    get_end_transitions,
)
from halfstar.session import scoped_settings
from halfstar.sources.tables import create_literal_df
from tests.helpers import NO_BROADCAST_SETTINGS, assert_same_rows
from tests.llm.corpora import LONG_TEXT, read_stored_rows, with_clashing_columns
from tests.llm.plain_repair import (
    TURN_SCHEMA,
    find_min_cost_repair,
    detect_faults,
    summarize_conversations,
)

ROLES = ["user", "assistant", "system", "tool"]
TEXTS = ["Hello.", "Why?", "No! \n", "and then", " ", "Fine."]

EDGE_CASE_TURNS = [
    (None, None, None, None),
    (None, 3, "user", "Anyone?"),
    (1, None, "user", "First."),
    (1, None, "assistant", "Also first."),
    (2, 0, "", "No role."),
    (2, 0, "User", "Capital.\x0b"),
    (2, 5, "agent", "Ends in a wide space.　"),
    (2, 9, "🙂", "Other script 日本語!"),
    (2, 9, "$$", "Signs."),
    *[(3, 1, "user", f"{LONG_TEXT}.")] * 3,
    (3, 2, "agent", f"{LONG_TEXT}?"),
    (4, -(2**62), "system", "Alone."),
    (5, 0, "user", ""),
]


def make_turns_df(spark, rows):
    return create_literal_df(spark, rows, TURN_SCHEMA)


def generate_turns(conv_id, n_rows):
    rng = random.Random(conv_id)
    for n in range(n_rows):
        text = rng.choice(TEXTS) if rng.random() < 0.3 else f"Message {n}."
        role = rng.choice(ROLES) if rng.random() < 0.3 else ROLES[n % 2]
        yield conv_id, rng.choice([n] * 8 + [n + 1, None]), role, text


def build_repair_steps(turns, costs):
    faults = (fault[:1] or SOUND for fault in detect_faults(turns))
    steps = (
        list(get_row_transitions(role[0], fault, costs))
        for (role, _), fault in zip(turns, faults)
    )
    return [*steps, get_end_transitions(costs)]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from(ROLES), st.sampled_from(TEXTS)), max_size=4),
    st.just(EditCosts())
    | st.builds(EditCosts, *(st.integers(low, 6) for low in (0, 0, 1, 0))),
)
def test_agenda_search_finds_min_cost_edit_script(turns, costs):
    path = find_min_cost_derivation(build_repair_steps(turns, costs), START, END)
    rows = {None: ("", ""), **dict(enumerate(turns))}
    repaired = tuple(
        (role or rows[index][0], rows[index][1]) for index, role in messages(path)
    )
    actual = (
        sum(edge.cost for edge in path),
        "".join(edge.audit for edge in path),
        repaired,
    )
    assert (
        actual
        == find_min_cost_repair(turns, costs, exhaustive=True)
        == find_min_cost_repair(turns, costs)
    )


def test_derivations_are_yielded_in_ascending_weight_order():
    turns = [row[2:] for row in generate_turns(0, 30)]
    derivations = iter_derivations(build_repair_steps(turns, EditCosts())[:-1])
    weights = [
        (sum(e.cost for e in path), "".join(e.audit for e in path))
        for path in derivations
    ]
    assert len(weights) > 4 and weights == sorted(weights)


def test_applies_each_edit_type(spark):
    turns = [
        ("system", "Be brief."),
        ("assistant", "Hi?"),
        ("assistant", "Hi?"),
        ("user", "Bye."),
    ]
    df = make_turns_df(spark, [(1, 2 * n, *row) for n, row in enumerate(turns)])
    [default_repair] = repair_conversations(df).collect()
    assert default_repair[:-1] == (1, 0, 1, 3, 0, 1, 0, 2, 4, "KRDR")
    assert default_repair["messages"] == [
        turns[0],
        ("user", "Hi?"),
        ("assistant", "Bye."),
    ]
    [padded] = repair_conversations(
        df, EditCosts(rerole=9, delete=9, insert=1)
    ).collect()
    assert padded["audit"] == "KIKDKI"
    assert padded["messages"] == [
        turns[0],
        ("user", ""),
        turns[1],
        turns[3],
        ("assistant", ""),
    ]


@pytest.mark.parametrize("part_rows", [1000, 7])
def test_chunked_repair_respects_row_limit_and_matches_reference(spark, part_rows):
    sizes = [*range(1, 40), 400]
    rows = [
        row
        for conv_id, n_rows in enumerate(sizes)
        for row in generate_turns(conv_id, n_rows)
    ]
    rows += [(100, 0, "user", "Again.")] * 300
    with scoped_settings(spark, NO_BROADCAST_SETTINGS):
        repaired = repair_conversations(make_turns_df(spark, rows), part_rows=part_rows)
        assert (
            max(len(row["audit"].replace("I", "")) for row in repaired.collect())
            <= part_rows
        )
        assert_same_rows(summarize_repairs(repaired), summarize_conversations(rows))


@pytest.mark.parametrize("part_rows", [1000, 2])
def test_handles_edge_case_rows(spark, part_rows):
    df = with_clashing_columns(make_turns_df(spark, EDGE_CASE_TURNS))
    repaired = repair_conversations(df, part_rows=part_rows)
    assert_same_rows(
        summarize_repairs(repaired), summarize_conversations(EDGE_CASE_TURNS)
    )


def test_handles_empty_input_and_gap_overflow_and_rejects_negative_costs(spark):
    assert (
        summarize_repairs(repair_conversations(make_turns_df(spark, []))).collect()
        == []
    )
    overflow_df = make_turns_df(
        spark, [(1, -(2**63), "user", "So?"), (1, 2**63 - 1, "assistant", "So.")]
    )
    assert repair_conversations(overflow_df).select("gaps", "audit").collect() == [
        (None, "KK")
    ]
    with pytest.raises(ValueError):
        repair_conversations(overflow_df, EditCosts(delete=-1))
