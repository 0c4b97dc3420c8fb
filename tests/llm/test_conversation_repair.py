"""Test conversation repair against a brute-force search over edits. All turns are synthetic."""

from functools import partial
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barhouse.llm import queries
from barhouse.llm.conversation_repair import (
    repair_conversations,
    repair_report,
    repaired_turns,
)
from barhouse.llm.edit_plans import EditCosts, EditPlanner
from barhouse.llm.tables import materialize
from barhouse.llm.turns import ChunkSize
from tests.llm import chats
from tests.llm.corpus import EDGE_CASE_TURNS, table

ROLES = {"s": "system", "u": "user", "a": "assistant", "o": "tool", "-": "user"}
TEXTS = [
    "",
    " ",
    *(f"Line {n}{end}" for n in range(25) for end in (".", "?\n", "!", ",")),
]
TURNS = chats.make_random_turns(
    [*range(1, 14), *range(1, 14), 150], list(ROLES.values()), TEXTS
)

BROKEN = [
    (1, 0, "system", "Be brief."),
    (1, 1, "user", "Hello!"),
    (1, 2, "user", "Hello!"),
    (1, 4, "user", "Hi, how can I"),
    (1, 5, "assistant", " "),
    (1, 6, "user", "Are you there?"),
]


def assert_plan_matches_brute_force(planner, symbols, costs=EditCosts()):
    turns = [
        (ROLES[symbol.lower()], "" if symbol == "-" else f"{n}{'.' * symbol.islower()}")
        for n, symbol in enumerate(symbols)
    ]
    cost, audit, source_indices, roles = planner.plan(symbols)
    repaired = [
        (role or turns[index][0], turns[index][1] if index >= 0 else "")
        for index, role in zip(source_indices, roles)
    ]
    assert (cost, audit, repaired) == chats.find_min_cost_repair(turns, costs)


def test_short_conversations_get_min_cost_plan_with_ties_broken_by_audit():
    planner = EditPlanner(EditCosts())
    for length in range(5):
        for symbols in product("suaoUA-", repeat=length):
            assert_plan_matches_brute_force(planner, "".join(symbols))


@settings(deadline=None, max_examples=60, database=None)
@given(
    st.lists(st.tuples(st.sampled_from("suaoSUAO-"), st.integers(1, 21)), max_size=6),
    st.builds(EditCosts, *[st.integers(1, 7)] * 3, st.integers(0, 7)),
)
def test_plans_for_symbol_runs_match_brute_force_for_any_costs(runs, costs):
    symbols = "".join(symbol * length for symbol, length in runs)
    assert_plan_matches_brute_force(EditPlanner(costs), symbols, costs)


def test_planning_scales_logarithmically_with_run_length(monkeypatch):
    planner, calls = EditPlanner(EditCosts()), []
    unroll = planner._unroll
    monkeypatch.setattr(
        planner, "_unroll", lambda *args: calls.append(args) or unroll(*args)
    )
    assert planner.plan("u" * 200_000)[:2] == (300_000, "KR" * 100_000)
    assert len(calls) < 200


@pytest.mark.parametrize(
    "size", [ChunkSize(), ChunkSize(turns=1), ChunkSize(7, text_bytes=40)]
)
def test_repairs_match_brute_force_with_and_without_chunking(monkeypatch, size):
    monkeypatch.setattr(
        queries, "repair_conversations", partial(repair_conversations, size=size)
    )
    actual_df = queries.repair_digests(table("conversations", TURNS + EDGE_CASE_TURNS))
    expected = chats.expected_repairs(
        chats.group_by_conversation(TURNS + EDGE_CASE_TURNS)
    )
    chats.assert_rows_start_with(actual_df, expected)


def test_repair_matches_hand_computed_example(large_inputs):
    chunks = materialize(
        repair_conversations(table("conversations", BROKEN), size=ChunkSize(turns=4))
    )
    assert repair_report(chunks).first() == (1, 1, 1, 1, 1, 2, 4 + 4 + 4 + 3, "KKDDDR")
    assert sorted(repaired_turns(chunks).collect()) == [
        (1, 0, "system", "Be brief.", 0),
        (1, 1, "user", "Hello!", 1),
        (1, 2, "assistant", "Are you there?", 6),
    ]


def test_higher_delete_cost_keeps_truncated_turn():
    chunks = repair_conversations(table("conversations", BROKEN), EditCosts(delete=9))
    assert chunks.select("cost", "audit").first() == (9 + 3 + 3 + 9 + 3, "KKDIKDR")


def test_rejects_zero_edit_cost():
    with pytest.raises(ValueError):
        EditCosts(insert=0)
