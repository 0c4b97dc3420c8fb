"""Synthetic conversations and pure-Python reference implementations of conversation operators."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import pairwise

from pyspark.sql import DataFrame

from barhouse.llm.edit_plans import EditCosts

Conversations = dict[int, list[tuple[int | None, str, str]]]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def make_random_turns(
    lengths: Iterable[int], roles: list[str], texts: list[str]
) -> list[tuple]:
    """Generate shuffled turns with random roles and texts, and a few gaps in the turn numbers."""
    rng = random.Random(0)
    rows = [
        (conv_id, turn, rng.choice(roles), rng.choice(texts))
        for conv_id, length in enumerate(lengths)
        for turn in rng.sample(range(length + length // 4), length)
    ]
    return rng.sample(rows, len(rows))


def group_by_conversation(rows: Iterable[tuple]) -> Conversations:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            conversations[conv_id].append((turn, role or "", text or ""))
    for turns in conversations.values():
        turns.sort(key=lambda turn: (turn[0] is not None, turn[0] or 0, *turn[1:]))
    return dict(conversations)


def assert_rows_start_with(df: DataFrame, expected_rows: list[tuple]) -> None:
    n_cols = len(expected_rows[0]) if expected_rows else 0
    actual = Counter(row[:n_cols] for row in df.collect())
    expected = Counter(expected_rows)
    assert (
        actual == expected
    ), f"unexpected: {actual - expected}, missing: {expected - actual}"


def find_turn_violations(turns: list[tuple[str, str]]) -> list[str | None]:
    violations, seen = [], set()
    for role, text in turns:
        non_space_chars = re.findall(r"[^\x20\x09-\x0D]", text)
        if not non_space_chars or (role, text) in seen:
            violations.append("duplicate" if non_space_chars else "blank")
        else:
            violations.append(None if non_space_chars[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return violations


def find_min_cost_repair(
    turns: list[tuple[str, str]], costs: EditCosts = EditCosts()
) -> tuple:
    """Return (cost, audit, repaired turns) using uniform-cost search, breaking ties by audit."""
    violations = find_turn_violations(turns)
    visited = set()
    queue = [(0, "", 0, ())]
    while True:
        cost, audit, pos, repaired = heapq.heappop(queue)
        initials = "".join(role[:1] or "?" for role, _ in repaired)
        if (pos, initials[-1:]) in visited or not re.fullmatch("s?(ua)*u?", initials):
            continue
        visited.add((pos, initials[-1:]))
        if pos == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, list(repaired)

        edits = [(costs.insert, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if pos < len(turns):
            edits.append((costs.delete, "D", 1, []))
        if pos < len(turns) and violations[pos] in (None, "truncated"):
            penalty = costs.truncated if violations[pos] else 0
            edits.append((penalty, "K", 1, [turns[pos]]))
            for role in ("user", "assistant"):
                edits.append((costs.rerole + penalty, "R", 1, [(role, turns[pos][1])]))
        for op_cost, op, consumed, added in edits:
            heapq.heappush(
                queue, (cost + op_cost, audit + op, pos + consumed, (*repaired, *added))
            )


def expected_repairs(conversations: Conversations) -> list[tuple]:
    rows = []
    for conv_id, numbered_turns in conversations.items():
        turn_numbers = {turn for turn, _, _ in numbered_turns if turn is not None}
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        turns = [turn[1:] for turn in numbered_turns]
        counts = map(
            find_turn_violations(turns).count, ("blank", "duplicate", "truncated")
        )
        n_illegal = sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)
        )
        cost, audit, repaired = find_min_cost_repair(turns)
        digest = sha256("\n".join(map(":".join, repaired)))
        gaps = gaps if gaps < 2**63 else None
        rows.append((conv_id, gaps, *counts, n_illegal, cost, audit, digest))
    return rows


def expected_nodes(conversations: Conversations) -> list[tuple]:
    ids_by_prefix = defaultdict(list)
    terminal_ids = defaultdict(list)
    children = defaultdict(set)
    for conv_id in sorted(conversations):
        path = tuple(turn[1:] for turn in conversations[conv_id])
        terminal_ids[path].append(conv_id)
        for depth in range(len(path) + 1):
            ids_by_prefix[path[:depth]].append(conv_id)
            children[path[:depth]].update(path[depth : depth + 1])

    leaf_counts, bytes_saved = Counter(), Counter()
    for node, ids in ids_by_prefix.items():
        for depth in range(len(node) + 1):
            leaf_counts[node[:depth]] += not children[node]
            bytes_saved[node[:depth]] += (
                (len(ids) - 1) * len(node[-1][1].encode()) if node else 0
            )
    return [
        (
            *(ids[0], len(node), ids_by_prefix[node[:-1]][0] if node else None),
            *(len(ids), len(children[node]), leaf_counts[node], bytes_saved[node]),
            sha256(",".join(map(str, terminal_ids[node]))),
        )
        for node, ids in ids_by_prefix.items()
    ]


def expected_readings(conversations: Conversations) -> list[tuple]:
    rows = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for _, role, text in turns)
        loss_text = "".join(text for _, role, text in turns if role == "assistant")
        rows.append(
            (conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text))
        )
    return rows
