"""Executor-side construction of the prefix trie for a range of sorted paths.

Paths through a node are contiguous in sorted order. A node on neither the first nor the last path
of a range therefore has its whole subtree in that range, and is finalised there. The two border
paths are passed to the next level, with ``loads`` holding the subtree aggregates for each step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from barhouse.llm.batches import (
    Batches,
    to_list_array,
    counts_to_offsets,
    ragged_index,
    run_bounds,
)
from barhouse.llm.zfast_trie import Insertion, ZFastTrie

# The measures a subtree contributes to its parent, and the aggregate function for each.
MEASURE_AGGREGATORS = {
    "conv_id": np.minimum,
    "n_convs": np.add,
    "n_children": np.add,
    "n_leaves": np.add,
    "saved_tokens": np.add,
}


def _long_fields(*names: str) -> dict[str, pa.DataType]:
    return dict.fromkeys(names, pa.int64())


_HASH_TYPE = pa.struct(_long_fields("high", "low"))
_STEPS_TYPE = pa.list_(pa.struct(_long_fields("high", "low", "tokens")))
_STEP_MEASURES_TYPE = pa.struct(_long_fields("step", *MEASURE_AGGREGATORS))
_PATH_TYPE = pa.struct(
    {
        **_long_fields("conv_id", "start"),
        "steps": _STEPS_TYPE,
        "loads": pa.list_(_STEP_MEASURES_TYPE),
    }
)
_NODE_TYPE = pa.struct(
    {
        "node": _HASH_TYPE,
        "parent": _HASH_TYPE,
        **_long_fields("start", "depth", "parent_conv_id", *MEASURE_AGGREGATORS),
    }
)
BUILD_OUTPUT_SCHEMA = pa.schema({"finished": _NODE_TYPE, "border": _PATH_TYPE})


def build_ranges(batches: Batches, range_steps: int) -> Batches:
    """Split sorted paths into ranges and yield their ``finished`` nodes and ``border`` paths."""
    for paths in _split_into_ranges(batches, range_steps):
        yield from _RangeTrie(paths, borders=sorted({0, len(paths) - 1})).rows()


def build_top(batches: Batches) -> Batches:
    """Build the top level of the trie, finalising the nodes of all remaining paths."""
    if paths := list(batches):
        yield from _RangeTrie(pa.concat_batches(paths), borders=[]).rows()


def _split_into_ranges(batches: Batches, range_steps: int) -> Batches:
    buffer, current_range, total_steps = [], 0, 0
    for batch in batches:
        step_offsets = total_steps + counts_to_offsets(
            batch["steps"].value_lengths().to_numpy()
        )
        range_ids = step_offsets[:-1] // range_steps
        total_steps = step_offsets[-1]
        for start, end in zip(*run_bounds(range_ids)):
            if range_ids[start] != current_range:
                yield pa.concat_batches(buffer)
                buffer, current_range = [], range_ids[start]
            buffer.append(batch.slice(start, end - start))
    if buffer:
        yield pa.concat_batches(buffer)


def _struct_to_arrays(structs: pa.StructArray) -> dict[str, np.ndarray]:
    return {
        name: values.to_numpy()
        for name, values in zip(structs.type.names, structs.flatten())
    }


def _aggregate_descendants(
    agg_func: np.ufunc, values: np.ndarray, num_descendants: np.ndarray
) -> np.ndarray:
    """Aggregate each value with the next ``num_descendants`` values, in O(log n) passes."""
    values, stride = values.copy(), 1
    while len(idx := np.flatnonzero(num_descendants >= stride)):
        values[idx] = agg_func(values[idx], values[idx + stride])
        stride *= 2
    return values


class _RangeTrie:
    """A trie over the flattened steps of all paths. A node is the index of the step that added it."""

    def __init__(self, paths: pa.RecordBatch, borders: list[int]) -> None:
        self._paths = paths
        self._borders = np.array(borders, np.int64)
        self._steps = _struct_to_arrays(paths["steps"].flatten())
        self._lengths = paths["steps"].value_lengths().to_numpy().astype(np.int64)
        self._offsets = counts_to_offsets(self._lengths)
        self._path_of, self._step_of = ragged_index(self._lengths)

        # Insert the border paths first, so that no other path owns any of their nodes.
        inner_paths = np.setdiff1d(np.arange(len(paths)), self._borders)
        insert_order = np.concatenate(
            [self._borders, np.random.default_rng(0).permutation(inner_paths)]
        )
        # The end of one chunk and the root of the next share a hash, but differ in step index.
        hashes = self._steps["high"] ^ self._step_of
        self._batches = ZFastTrie(hashes, self._lengths).insert(insert_order)

        self._node_of = np.arange(self._offsets[-1])
        for inserted_paths, matched_paths, prefix_lengths in self._batches:
            row_idx, step = ragged_index(prefix_lengths)
            prefix_nodes = self._node_of[self._offsets[matched_paths[row_idx]] + step]
            self._node_of[self._offsets[inserted_paths[row_idx]] + step] = prefix_nodes

        self._totals = {
            name: np.zeros(len(self._node_of), np.int64) for name in MEASURE_AGGREGATORS
        }
        self._totals["conv_id"][:] = np.iinfo(np.int64).max
        measures = _struct_to_arrays(paths["loads"].flatten())
        path_idx, _ = ragged_index(paths["loads"].value_lengths().to_numpy())
        self._hang(self._node_of[self._offsets[path_idx] + measures["step"]], measures)

    def rows(self) -> Iterator[pa.RecordBatch]:
        """Yield a batch of finished nodes, then a batch of border paths."""
        nodes = np.concatenate(
            [self._expand(batch) for batch in reversed(self._batches)]
        )
        finished = self._finished(nodes)
        borders = self._loaded_borders()
        yield pa.record_batch(
            [finished, pa.nulls(len(finished), _PATH_TYPE)], BUILD_OUTPUT_SCHEMA
        )
        yield pa.record_batch(
            [pa.nulls(len(borders), _NODE_TYPE), borders], BUILD_OUTPUT_SCHEMA
        )

    def _hang(self, nodes: np.ndarray, measures: dict[str, np.ndarray | int]) -> None:
        for name, agg_func in MEASURE_AGGREGATORS.items():
            agg_func.at(self._totals[name], nodes, measures[name])

    def _expand(self, batch: Insertion) -> np.ndarray:
        """Expand a batch's new edges into one node per step, and roll each edge up to its parent.

        Subtrees below these edges were inserted later, so they have already been expanded.
        """
        is_inner = ~np.isin(batch.paths, self._borders)
        paths = batch.paths[is_inner]
        prefix_lengths = batch.shared[is_inner]
        edge_lengths = self._lengths[paths] - prefix_lengths
        edge_idx, step = ragged_index(edge_lengths)
        nodes = (self._offsets[paths] + prefix_lengths)[edge_idx] + step
        num_descendants = edge_lengths[edge_idx] - step - 1

        def roll_up(name: str, node_values: np.ndarray | int = 0) -> np.ndarray:
            values = _aggregate_descendants(
                MEASURE_AGGREGATORS[name],
                self._totals[name][nodes] + node_values,
                num_descendants,
            )
            self._totals[name][nodes] = values
            return values

        roll_up("conv_id")
        roll_up("saved_tokens", (roll_up("n_convs") - 1) * self._steps["tokens"][nodes])
        self._totals["n_children"][nodes] += num_descendants > 0
        roll_up("n_leaves", self._totals["n_children"][nodes] == 0)

        subtree_roots = nodes[(step == 0) & (prefix_lengths[edge_idx] > 0)]
        subtree_totals = {
            name: totals[subtree_roots] for name, totals in self._totals.items()
        }
        self._hang(self._node_of[subtree_roots - 1], subtree_totals | {"n_children": 1})
        return nodes

    def _finished(self, nodes: np.ndarray) -> pa.StructArray:
        """Build node records. A parent on a border is unfinished, so its ``conv_id`` is null."""

        def get_hashes(
            idx: np.ndarray, null_mask: pa.Array | None = None
        ) -> pa.StructArray:
            hash_parts = [self._steps[name][idx] for name in _HASH_TYPE.names]
            return pa.StructArray.from_arrays(
                hash_parts, fields=_HASH_TYPE, mask=null_mask
            )

        start = self._paths["start"].to_numpy()[self._path_of[nodes]]
        step = self._step_of[nodes]
        parents = self._node_of[nodes - 1]
        is_root = step == 0
        is_parent_unresolved = is_root | np.isin(self._path_of[parents], self._borders)
        columns = [
            get_hashes(nodes),
            get_hashes(parents, pa.array(is_root)),
            start,
            start + step,
            pa.array(self._totals["conv_id"][parents], mask=is_parent_unresolved),
            *(totals[nodes] for totals in self._totals.values()),
        ]
        return pa.StructArray.from_arrays(columns, fields=_NODE_TYPE)

    def _loaded_borders(self) -> pa.StructArray:
        border_idx, step = ragged_index(self._lengths[self._borders])
        nodes = self._offsets[self._borders][border_idx] + step
        has_convs = self._totals["n_convs"][nodes] > 0
        values = [
            step[has_convs],
            *(totals[nodes[has_convs]] for totals in self._totals.values()),
        ]
        counts = np.bincount(border_idx[has_convs], minlength=len(self._borders))
        measures = to_list_array(
            pa.StructArray.from_arrays(values, fields=_STEP_MEASURES_TYPE), counts
        )
        paths = self._paths.take(self._borders)
        columns = [
            paths["conv_id"],
            paths["start"],
            paths["steps"].cast(_STEPS_TYPE),
            measures,
        ]
        return pa.StructArray.from_arrays(columns, fields=_PATH_TYPE)
