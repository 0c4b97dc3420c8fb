"""Test conversation ordering and chunking, using synthetic turns."""

import pytest
from pyspark.sql import functions as F

from barhouse.llm.queries import chat_digests, node_digests, repair_digests
from barhouse.llm.turns import (
    ChunkSize,
    collect_chunks,
    normalize_turns,
    renumber_turns,
    split_long_conversations,
)
from tests.llm import chats
from tests.llm.corpus import EDGE_CASE_TURNS, table

TURNS = (
    chats.make_random_turns([2, 5, 6, 60], ["user"], ["a", "b" * 30]) + EDGE_CASE_TURNS
)

# Names that collide with the operators' intermediate and output columns, or that need quoting.
EXTRA_COLUMNS = (
    "row start is_whole turns position serial block tokens high node cost audit a.b `c`"
)


def test_renumbers_turns_consistently_in_short_and_long_conversations(either_size):
    renumbered_df = renumber_turns(table("conversations", TURNS), ChunkSize(turns=5))
    expected = [
        (conv_id, turn_index, role, text)
        for conv_id, turns in chats.group_by_conversation(TURNS).items()
        for turn_index, (_, role, text) in enumerate(turns)
    ]
    chats.assert_rows_start_with(renumbered_df, expected)


def test_chunks_respect_size_limits_with_duplicate_rows():
    chunk_size = ChunkSize(turns=5, text_bytes=50)
    turns_df = normalize_turns(
        table("conversations", TURNS + [(77, None, "user", "Same.")] * 200)
    )
    unsplit_df, split_df = split_long_conversations(
        turns_df, chunk_size, F.octet_length("text")
    )
    chunks = collect_chunks(
        unsplit_df.unionByName(split_df.drop("position")), "turn", "role", "text"
    ).collect()
    assert sum(len(chunk.turns) for chunk in chunks) == turns_df.count()
    assert sorted(chunk.start for chunk in chunks if chunk.conv_id == 77) == [
        *range(0, 200, 5)
    ]
    for chunk in chunks:
        assert len(chunk.turns) <= chunk_size.turns
        assert (
            sum(len(turn.text.encode()) for turn in chunk.turns[:-1])
            <= chunk_size.text_bytes
        )


@pytest.mark.parametrize(
    ("operator", "expected"),
    [
        (repair_digests, chats.expected_repairs),
        (node_digests, chats.expected_nodes),
        (chat_digests, chats.expected_readings),
    ],
)
def test_operators_handle_extra_columns_and_invalid_utf8(operator, expected):
    invalid_text = F.when(
        F.col("role") == "tool", F.unhex(F.lit("ff2e")).cast("string")
    )
    turns_df = table("conversations", EDGE_CASE_TURNS).withColumn(
        "text", invalid_text.otherwise(F.col("text"))
    )
    extra_cols = (
        F.create_map(F.lit(name), F.lit(1)).alias(name)
        for name in EXTRA_COLUMNS.split()
    )
    decoded_rows = [
        (*row[:3], "\ufffd.") if row[2] == "tool" else row for row in EDGE_CASE_TURNS
    ]
    actual_df = operator(turns_df.select("*", *extra_cols))
    chats.assert_rows_start_with(
        actual_df, expected(chats.group_by_conversation(decoded_rows))
    )


def test_chunk_size_rejects_zero_turns():
    with pytest.raises(ValueError):
        ChunkSize(turns=0)
