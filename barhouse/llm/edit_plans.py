"""Executor-side conversation repair: minimum-cost edits by run-length min-plus dynamic programming.

Each turn is encoded as one symbol: ``s``, ``u``, ``a`` or ``o`` (other) for its role, in upper
case if it is truncated, or ``-`` if it must be deleted. Each symbol has a matrix of minimum
transition costs between the states of the grammar ``(s?(ua)+)?``. Matrices are multiplied in the
min-plus semiring, so a run of n equal symbols takes about log2(n) cached powers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import reduce
from itertools import groupby
from operator import add
from typing import NamedTuple

FORCED_DELETE = "-"

STATES = EMPTY, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)

# For each state: the role assigned to an inserted or relabelled turn, and the resulting state.
_EXPECTED_ROLE = ("user", "user", "assistant", "user")
_NEXT_STATE = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
_ACCEPTING_STATES = (EMPTY, AFTER_ASSISTANT)

# The minimum remaining cost from each state.
CostToGo = Sequence[float]
Matrix = Sequence[Sequence[float]]

# (one-letter edit opcodes, resulting state, total cost)
Move = tuple[str, int, int]


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, and the penalty for a ``truncated`` turn that is not deleted."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(astuple(self)[:-1]) < 1 or self.truncated < 0:
            raise ValueError(
                "Every edit must cost something, and truncation cannot earn anything."
            )


class EditPlan(NamedTuple):
    """Each repaired turn's original index (-1 if inserted) and new role (None if unchanged)."""

    cost: int
    audit: str
    sources: list[int]
    roles: list[str | None]


def propagate_cost_to_go(matrix: Matrix, cost_to_go: CostToGo) -> CostToGo:
    """Return the cost-to-go before some turns, given their matrix and the cost-to-go after them.

    Only differences between states affect the choice of edit, so the minimum is normalised to 0.
    That leaves few distinct vectors, which makes them effective cache keys.
    """
    costs = [min(map(add, row, cost_to_go)) for row in matrix]
    min_cost = min(costs)
    return tuple(cost - min_cost for cost in costs)


def _min_plus_product(first: Matrix, second: Matrix) -> Matrix:
    return [[min(map(add, row, column)) for column in zip(*second)] for row in first]


class EditPlanner:
    """Plans edits for whole conversations, or for chunks with known boundary conditions.

    A chunk has an entry ``state`` and a ``cost_to_go`` after it, which is None for the last chunk.
    """

    def __init__(self, costs: EditCosts) -> None:
        self._costs = costs
        self._powers: dict[tuple[str, int], Matrix] = {}
        self._choices: dict[tuple, tuple[str, int, int]] = {}
        self._closings = [
            next(
                ops for ops, end in self._insertions(state) if end in _ACCEPTING_STATES
            )
            for state in STATES
        ]
        self.last_outlook = tuple(len(ops) * costs.insert for ops in self._closings)

    def matrix(self, symbols: str) -> Matrix:
        """Return the minimum state-to-state transition costs for a non-empty sequence of turns."""
        return reduce(
            _min_plus_product,
            (self._power(*block) for block in _split_runs_into_blocks(symbols)),
        )

    def exits(self, symbols: str, cost_to_go: CostToGo | None) -> list[int]:
        """Return the exit state of the optimal plan for each entry state."""
        blocks = self._look_ahead(symbols, cost_to_go)
        return [self._walk(blocks, state)[1] for state in STATES]

    def plan(
        self, symbols: str, state: int = EMPTY, cost_to_go: CostToGo | None = None
    ) -> EditPlan:
        """Return the minimum-cost plan, breaking ties by lexicographically smallest ``audit``."""
        audit, end, cost = self._walk(self._look_ahead(symbols, cost_to_go), state)
        if cost_to_go is None:
            audit = audit + self._closings[end]
            cost = cost + self.last_outlook[end]

        sources, roles, index = [], [], 0
        for op in audit:
            if op != "D":
                sources.append(-1 if op == "I" else index)
                roles.append(None if op == "K" else _EXPECTED_ROLE[state])
                keeps_system = op == "K" and symbols[index].lower() == "s"
                state = AFTER_SYSTEM if keeps_system else _NEXT_STATE[state]
            index += op != "I"
        return EditPlan(cost, audit, sources, roles)

    def _insertions(self, state: int) -> Iterator[tuple[str, int]]:
        """Yield the opcodes and state for zero to two insertions; more reach no new state."""
        for count in range(3):
            yield "I" * count, state
            state = _NEXT_STATE[state]

    def _moves(self, symbol: str, entry_state: int) -> Iterator[Move]:
        """Yield every transition that consumes one turn, including any insertions before it."""
        costs, role = self._costs, symbol.lower()
        for ops, state in self._insertions(entry_state):
            base_cost = len(ops) * costs.insert
            yield ops + "D", state, base_cost + costs.delete
            if symbol == FORCED_DELETE:
                continue
            base_cost += costs.truncated * symbol.isupper()
            yield ops + "R", _NEXT_STATE[state], base_cost + costs.rerole
            if role == _EXPECTED_ROLE[state][0]:
                yield ops + "K", _NEXT_STATE[state], base_cost
            elif role == "s" and state == EMPTY:
                yield ops + "K", AFTER_SYSTEM, base_cost

    def _power(self, symbol: str, level: int) -> Matrix:
        """Return the cost matrix for 2**level turns of one symbol, by repeated squaring."""
        if (symbol, level) not in self._powers:
            if level:
                half = self._power(symbol, level - 1)
                matrix = _min_plus_product(half, half)
            else:
                matrix = [[math.inf] * len(STATES) for _ in STATES]
                for entry_state in STATES:
                    for _, state, cost in self._moves(symbol, entry_state):
                        matrix[entry_state][state] = min(
                            matrix[entry_state][state], cost
                        )
            self._powers[symbol, level] = matrix
        return self._powers[symbol, level]

    def _look_ahead(
        self, symbols: str, cost_to_go: CostToGo | None
    ) -> list[tuple[str, int, CostToGo]]:
        """Pair each block with the cost-to-go after it, computed in a backward pass."""
        blocks = []
        cost_to_go = tuple(cost_to_go or self.last_outlook)
        for symbol, level in reversed(_split_runs_into_blocks(symbols)):
            blocks.append((symbol, level, cost_to_go))
            cost_to_go = propagate_cost_to_go(self._power(symbol, level), cost_to_go)
        return blocks[::-1]

    def _walk(self, blocks: Sequence[tuple[str, int, CostToGo]], state: int) -> Move:
        audit, total_cost = [], 0
        for block in blocks:
            ops, state, cost = self._unroll(*block, state)
            audit.append(ops)
            total_cost += cost
        return "".join(audit), state, total_cost

    def _unroll(
        self, symbol: str, level: int, cost_to_go: CostToGo, state: int
    ) -> Move:
        """Return the optimal edits for a block by recursively solving each half."""
        key = symbol, level, cost_to_go, state
        if key not in self._choices:
            if level:
                mid_cost_to_go = propagate_cost_to_go(
                    self._power(symbol, level - 1), cost_to_go
                )
                best = self._walk(
                    [
                        (symbol, level - 1, costs)
                        for costs in (mid_cost_to_go, cost_to_go)
                    ],
                    state,
                )
            else:
                moves = self._moves(symbol, state)
                best = min(
                    moves, key=lambda move: (move[2] + cost_to_go[move[1]], move[0])
                )
            self._choices[key] = best
        return self._choices[key]


def _split_runs_into_blocks(symbols: str) -> list[tuple[str, int]]:
    """Split each run of equal symbols into blocks of 2**level turns."""
    run_lengths = ((symbol, len(list(run))) for symbol, run in groupby(symbols))
    return [
        (symbol, level)
        for symbol, length in run_lengths
        for level in range(length.bit_length())
        if length >> level & 1
    ]
