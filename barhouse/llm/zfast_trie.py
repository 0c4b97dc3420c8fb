"""A NumPy z-fast trie, based on Belazzougui, Boldi and Vigna, "Dynamic Z-Fast Tries" (2010).

A path is represented by the hashes of all its prefixes. A compacted node covers the prefixes of one
path (its owner) with lengths in ``(top, bottom]``, and is keyed by its handle: the prefix whose
length is 2-fattest in that interval. Finding a path's exit node takes about log2(length) lookups.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from barhouse.llm.batches import counts_to_offsets, run_start_mask

_NONE = -1


class Insertion(NamedTuple):
    """A batch of inserted ``paths``.

    ``hosts`` holds the owner of each path's exit node, and ``shared`` the length of their longest
    common prefix (LCP).
    """

    paths: np.ndarray
    hosts: np.ndarray
    shared: np.ndarray


def two_fattest_number(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return the number with the most trailing zero bits in each interval ``(low, high]``."""
    highest_diff_bit = np.frexp(low ^ high)[1] - 1
    return high >> highest_diff_bit << highest_diff_bit


class _HashIndex:
    """Looks up positions in an array of distinct hashes using binary search."""

    def __init__(self, hashes: np.ndarray) -> None:
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._indexes = np.append(order, _NONE)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        start, end = (
            np.searchsorted(self._hashes, hashes, side) for side in ("left", "right")
        )
        return np.where(start < end, self._indexes[start], _NONE)


class ZFastTrie:
    """An initially empty trie over paths whose prefix ``hashes`` are concatenated in one array."""

    def __init__(self, hashes: np.ndarray, lengths: np.ndarray) -> None:
        self._hashes = hashes
        self._lengths = lengths
        self._offsets = counts_to_offsets(lengths)
        self._shared = np.zeros(len(lengths), np.int64)
        self._index_nodes(np.zeros(0, np.int64), np.zeros(0, np.int64))

    def __len__(self) -> int:
        """Return the number of compacted nodes."""
        return len(self._owner)

    def insert(self, paths: np.ndarray) -> list[Insertion]:
        """Insert paths in batches and return the batches.

        If several paths diverge from the trie at the same point with the same next symbol, only the
        first is inserted and the rest are retried in the next batch. Randomly ordered input takes
        about log(n) batches.
        """
        batches = []
        while len(paths):
            hosts, lcp_lengths = self.locate(paths)
            insert_mask = lcp_lengths == self._lengths[paths]
            diverging = np.flatnonzero(~insert_mask)
            branch_hashes = self._prefix(paths[diverging], lcp_lengths[diverging] + 1)
            insert_mask[diverging[np.unique(branch_hashes, return_index=True)[1]]] = (
                True
            )
            batches.append(
                Insertion(
                    paths[insert_mask], hosts[insert_mask], lcp_lengths[insert_mask]
                )
            )
            self._graft(batches[-1])
            paths = paths[~insert_mask]
        return batches

    def locate(self, paths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each path's exit node owner and its longest common prefix length with the trie."""
        exit_nodes = self._exit_nodes(paths)
        hosts = np.full(len(paths), _NONE)
        lcp_lengths = np.zeros(len(paths), np.int64)
        found = np.flatnonzero(exit_nodes != _NONE)
        paths = paths[found]
        owners = self._owner[exit_nodes[found]]
        low = self._top[exit_nodes[found]] + 1
        high = np.minimum(self._bottom[exit_nodes[found]], self._lengths[paths])
        while (low < high).any():
            mid = (low + high + 1) // 2
            is_match = self._prefix(paths, mid) == self._prefix(owners, mid)
            low = np.where(is_match, mid, low)
            high = np.where(is_match, high, mid - 1)
        hosts[found], lcp_lengths[found] = owners, low
        return hosts, lcp_lengths

    def _prefix(self, paths: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self._hashes[self._offsets[paths] + lengths - 1]

    def _exit_nodes(self, paths: np.ndarray) -> np.ndarray:
        """Find each path's exit node using fat binary search.

        The search stops at the parent if the path does not match the exit node's handle, so a final
        child lookup covers that case.
        """
        exit_nodes = np.full(len(paths), _NONE)
        lengths = self._lengths[paths]
        low = np.zeros(len(paths), np.int64)
        high = lengths.copy()
        while len(active := np.flatnonzero(low < high)):
            probe = two_fattest_number(low[active], high[active])
            nodes = self._by_handle.find(self._prefix(paths[active], probe))
            hit = nodes != _NONE
            exit_nodes[active[hit]], low[active[hit]] = (
                nodes[hit],
                self._bottom[nodes[hit]],
            )
            high[active[~hit]] = probe[~hit] - 1

        remaining = np.flatnonzero(low < lengths)
        children = self._by_first_step.find(
            self._prefix(paths[remaining], low[remaining] + 1)
        )
        exit_nodes[remaining[children != _NONE]] = children[children != _NONE]
        return exit_nodes

    def _graft(self, batch: Insertion) -> None:
        """Split each exit node at the branch point and add the remaining suffix as a leaf."""
        paths, hosts, lcp_lengths = batch
        self._shared[paths] = lcp_lengths
        split_mask = hosts != _NONE
        leaves = paths[lcp_lengths < self._lengths[paths]]
        self._index_nodes(
            np.concatenate([self._owner, hosts[split_mask], leaves]),
            np.concatenate(
                [self._bottom, lcp_lengths[split_mask], self._lengths[leaves]]
            ),
        )

    def _index_nodes(self, owners: np.ndarray, bottoms: np.ndarray) -> None:
        """Rebuild the node arrays and hash indexes.

        A node's top is the bottom of the previous node with the same owner, or the owner's branch
        point if there is none.
        """
        _, nodes = np.unique(self._offsets[owners] + bottoms, return_index=True)
        owners, bottoms = owners[nodes], bottoms[nodes]
        tops = np.where(
            run_start_mask(owners), self._shared[owners], np.roll(bottoms, 1)
        )
        self._owner, self._top, self._bottom = owners, tops, bottoms
        self._by_handle = _HashIndex(
            self._prefix(owners, two_fattest_number(tops, bottoms))
        )
        self._by_first_step = _HashIndex(self._prefix(owners, tops + 1))
