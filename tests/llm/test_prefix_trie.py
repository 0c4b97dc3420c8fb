"""Test the prefix trie against a dictionary of all prefixes, using synthetic turns."""

import os
from functools import partial

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barhouse.llm import prefix_trie, queries
from barhouse.llm.prefix_trie import build_prefix_trie
from barhouse.llm.zfast_trie import ZFastTrie, two_fattest_number
from tests.llm import chats
from tests.llm.corpus import EDGE_CASE_TURNS, table
from tests.support import make_df


def make_turns_from_letters(conv_id, letters):
    return [(conv_id, turn, "user", letter * 3) for turn, letter in enumerate(letters)]


SHARED_PREFIX = "abcab" * 8
TURNS = [
    *chats.make_random_turns(
        [1, 2, 3, 4, 6, 9] * 25, ["user", "assistant"], ["é", "two"]
    ),
    *(row for n in range(60) for row in make_turns_from_letters(1000 + n, "aab")),
    *(
        row
        for n in range(1, 41)
        for row in make_turns_from_letters(
            2000 - n, SHARED_PREFIX[:n] + "xyzxyz"[: n % 7]
        )
    ),
    *EDGE_CASE_TURNS,
]


def make_trie(words):
    hashes = [
        hash(word[:length]) for word in words for length in range(1, len(word) + 1)
    ]
    return ZFastTrie(np.array(hashes, np.int64), np.array(list(map(len, words))))


def test_two_fattest_number_has_most_trailing_zeros():
    lower_bounds, upper_bounds = np.triu_indices(70, 1)
    expected = [
        max(range(a + 1, b + 1), key=lambda n: n & -n)
        for a, b in zip(lower_bounds, upper_bounds)
    ]
    assert two_fattest_number(lower_bounds, upper_bounds).tolist() == expected


WORDS = st.lists(st.text("ab", min_size=1, max_size=40), min_size=1, max_size=30)


@settings(deadline=None, database=None)
@given(WORDS, WORDS)
def test_trie_is_compact_and_finds_longest_common_prefix(inserted_words, query_words):
    words = inserted_words + query_words
    trie = make_trie(words)
    trie.insert(np.arange(len(inserted_words)))
    node_prefixes = {
        os.path.commonprefix([a, b]) for a in inserted_words for b in inserted_words
    }
    assert len(trie) == len(node_prefixes - {""})

    for word, match_index, prefix_length in zip(
        words, *trie.locate(np.arange(len(words)))
    ):
        assert prefix_length == max(
            len(os.path.commonprefix([word, other])) for other in inserted_words
        )
        assert words[match_index][:prefix_length] == word[:prefix_length]


def test_inserts_nested_paths_in_few_batches():
    words = ["a" * length + "b" for length in range(500)]
    assert len(make_trie(words).insert(np.random.default_rng(0).permutation(500))) < 20


@pytest.mark.parametrize("piece_turns", [4096, 3])
def test_single_range_and_multilevel_chunked_builds_match_brute_force(
    monkeypatch, piece_turns
):
    monkeypatch.setattr(prefix_trie, "_PIECES_PER_RANGE", 8)
    build_trie = partial(build_prefix_trie, piece_turns=piece_turns)
    monkeypatch.setattr(queries, "build_prefix_trie", build_trie)
    conv_ids_df = make_df([(-1,), (5000,), (5000,), (3,), (None,)], "conv_id int")
    actual_df = queries.node_digests(table("conversations", TURNS), conv_ids_df)
    expected = chats.expected_nodes(
        chats.group_by_conversation(TURNS) | {-1: [], 5000: []}
    )
    chats.assert_rows_start_with(actual_df, expected)


def test_trie_matches_hand_computed_example(large_inputs):
    turns_df = table(
        "conversations",
        make_turns_from_letters(7, "ab")
        + make_turns_from_letters(8, "abc")
        + make_turns_from_letters(9, "ad"),
    )
    trie = build_prefix_trie(
        turns_df.withColumn("count", F.lit(10)), tokens=F.col("count")
    )
    assert sorted(trie.nodes.drop("node").collect()) == [
        (7, 0, None, 3, 1, 2, 30),
        (7, 1, 7, 3, 2, 2, 30),
        (7, 2, 7, 2, 1, 1, 10),
        (8, 3, 7, 1, 0, 1, 0),
        (9, 2, 7, 1, 0, 1, 0),
    ]
    end_depths_df = trie.ends.join(trie.nodes.select("node", "depth"), "node").select(
        "conv_id", "depth"
    )
    assert sorted(end_depths_df.collect()) == [(7, 2), (8, 3), (9, 2)]
