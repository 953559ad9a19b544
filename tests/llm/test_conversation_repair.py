"""Tests for conversation repair, using synthetic and deliberately corrupted chat turns."""

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from housemill.llm.conversation_repair import repair_conversations
from housemill.llm.corpus import CONVERSATIONS
from housemill.llm.edit_search import EditCosts, best_moves, closing_moves, row_moves
from tests.llm.dialogues import brute_force_repair, find_violations, reference_repairs
from tests.llm.support import collect_multiset
from tests.support import make_df

ROLES = ["user", "assistant", "user", "assistant", "system", "tool"]
TEXTS = ["Yes.", "Why? \n", "No!", "", " \t", "and then"]
TURNS_STRATEGY = st.lists(
    st.tuples(st.sampled_from(ROLES), st.sampled_from(TEXTS)), max_size=6
)
COSTS_STRATEGY = st.builds(EditCosts, *map(st.integers, (0, 0, 2, 0), (6, 6, 6, 3)))
CONFLICTING_COLUMNS = (
    "content",
    "number",
    "place",
    "fault",
    "copy",
    "count",
    "audit",
    "edit",
    "_salt",
)


def table(spark, rows):
    turns_df = make_df(
        spark, CONVERSATIONS, [dict(zip(CONVERSATIONS.columns, row)) for row in rows]
    )
    return turns_df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def assert_repair_matches_reference(spark, rows, costs=EditCosts(), **options):
    repair = repair_conversations(table(spark, rows), costs, **options)
    expected = list(reference_repairs(rows, costs))
    assert collect_multiset(repair.report, "*") == Counter(
        report for report, _ in expected
    )
    assert collect_multiset(repair.turns, "*") == Counter(
        (conv_id, turn, *message, audit.replace("D", "")[turn])
        for (conv_id, *_, audit), repaired_turns in expected
        for turn, message in enumerate(repaired_turns)
    )


def generate_turns(rng, conv_id, count):
    for turn in range(count):
        text = rng.choice([*TEXTS, None, *[f"Line {rng.random()}."] * 12])
        turn_number = rng.choice([None, turn - 1, *[2 * turn] * 12])
        yield conv_id, turn_number, rng.choice(
            [*ROLES * 3, None, "", "admin", ",x"]
        ), text


@settings(deadline=None, max_examples=300)
@given(TURNS_STRATEGY, st.just(EditCosts()) | COSTS_STRATEGY, st.integers(0, 6))
def test_edit_search_matches_brute_force_with_and_without_chunking(
    rows, costs, split_index
):
    steps = [
        row_moves(role[0], violation, costs)
        for (role, _), violation in zip(rows, find_violations(rows))
    ]
    steps.append(closing_moves(costs))
    (best,) = best_moves(steps, opens=True)
    assert (best.cost, best.audit) == brute_force_repair(rows, costs)[:2]
    chunk_moves = [
        best_moves(chunk, opens=False)
        for chunk in (steps[:split_index], steps[split_index:])
        if chunk
    ]
    assert best_moves(chunk_moves, opens=True) == [best]


def test_repair_matches_hand_computed_example(spark):
    messages = [
        ("system", "Be brief."),
        ("user", "Hi!"),
        ("user", "Hi!"),
        ("user", "Hello."),
    ]
    messages += [("assistant", " "), ("user", "And")]
    repair = repair_conversations(
        table(spark, [(1, 2 * i, *row) for i, row in enumerate(messages)])
    )
    assert repair.report.collect() == [(1, 5, 1, 1, 1, 2, 7, "KKDRDD")]
    assert sorted(repair.turns.collect()) == [
        (1, 0, "system", "Be brief.", "K"),
        (1, 1, "user", "Hi!", "K"),
        (1, 2, "assistant", "Hello.", "R"),
    ]


@pytest.mark.parametrize(
    ("costs", "stretch"), [(EditCosts(), 256), (EditCosts(4, 3, 2, 1), 5)]
)
def test_edge_cases_and_long_conversation_match_reference(
    spark, like_a_cluster, costs, stretch
):
    rng = random.Random(3)
    turn_counts = {conv_id: rng.randint(1, 6) for conv_id in [None, *range(150)]}
    rows = [
        row
        for conv_id, count in turn_counts.items()
        for row in generate_turns(rng, conv_id, count)
    ]
    rows += [
        *generate_turns(rng, -1, 700),
        *rows[:30],
        *[(-2, None, "user", "Again.")] * 300,
    ]
    rows += [(-3, 0, "user", "long " * 200_000 + "?"), (-3, 1, "user", "Yes ")]
    rng.shuffle(rows)
    assert_repair_matches_reference(spark, rows, costs, stretch=stretch)


def test_empty_input_returns_no_rows(spark):
    assert_repair_matches_reference(spark, [])
