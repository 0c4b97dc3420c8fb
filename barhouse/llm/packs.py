"""Shuffle large numbers of narrow integer rows as compressed blocks, called packs.

Rows are stored as uint64 columns. The first is a hash key, which is range-partitioned into shards.
A task sends one pack to each shard, so Spark shuffles thousands of rows as one. When there are too
many shards for a task to fill a pack for each, packs go to shard groups and are split again there.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.llm.batches import Batches, run_bounds

Columns = list[np.ndarray]

PACK_SCHEMA = "shard long, pack binary"
ROWS_PER_BATCH = 2**19

# Per-column header: row count, minimum value, bytes per value, and whether the column is sorted.
_HEADER_FORMAT = "<QQB?"


def pack(columns: Columns) -> bytes:
    """Compress columns as byte planes of deltas if sorted, or else of offsets from the minimum."""
    parts = []
    for values in columns:
        is_sorted = bool((values[1:] >= values[:-1]).all())
        min_value = values.min() if len(values) else 0
        encoded = values - min_value
        if is_sorted:
            np.subtract(values[1:], values[:-1], out=encoded[1:])
        width = (int(encoded.max(initial=0)).bit_length() + 7) // 8
        parts.append(
            struct.pack(_HEADER_FORMAT, len(values), min_value, width, is_sorted)
        )
        parts.append(encoded.view(np.uint8).reshape(-1, 8).T[:width].copy())
    return zstandard.compress(b"".join(parts), level=1)


def unpack(packed: bytes) -> Columns:
    """Decode the columns serialized by :func:`pack`."""
    data = zstandard.decompress(packed)
    offset = 0
    columns = []
    while offset < len(data):
        n_rows, min_value, width, is_sorted = struct.unpack_from(
            _HEADER_FORMAT, data, offset
        )
        offset += struct.calcsize(_HEADER_FORMAT)
        values = np.zeros(n_rows, np.uint64)
        for plane in range(width):
            values.view(np.uint8)[plane::8] = np.frombuffer(
                data, np.uint8, n_rows, offset
            )
            offset += n_rows
        if is_sorted and width:
            np.cumsum(values, out=values)
        columns.append(np.add(values, min_value, out=values))
    return columns


def concat_parts(parts: Iterable[Columns]) -> Columns:
    """Concatenate the rows of all parts."""
    return [np.concatenate(column) for column in zip(*parts)]


def iter_unpacked(packs: pa.Table | pa.RecordBatch) -> Iterator[Columns]:
    """Yield the decoded columns of each ``pack`` in a table."""
    return (unpack(packed.as_py()) for packed in packs["pack"])


def unpack_all(packs: pa.Table) -> Columns:
    """Decode and concatenate every ``pack`` in a table. An empty table gives no columns."""
    return concat_parts(iter_unpacked(packs))


def sort_by_key(columns: Columns, kind: str = "stable") -> Columns:
    """Sort rows by the first column. A stable sort is fastest when the parts are presorted."""
    order = np.argsort(columns[0], kind=kind)
    return [column[order] for column in columns]


def sum_by_key(columns: Columns, measures: int) -> Columns:
    """Group and sort by key, summing the next ``measures`` columns. The key determines the rest."""
    order = np.argsort(columns[0])
    starts, ends = run_bounds(columns[0][order])
    totals = (
        np.cumsum(column[order])[ends - 1] for column in columns[1 : 1 + measures]
    )
    keys, *attributes = (
        column[order[starts]] for column in (columns[0], *columns[1 + measures :])
    )
    return [
        keys,
        *(np.diff(total, prepend=np.uint64(0)) for total in totals),
        *attributes,
    ]


def coalesce_parts(parts: Iterable[Columns]) -> Iterator[Columns]:
    """Combine consecutive parts into batches large enough to partition efficiently."""
    buffered, n_rows = [], 0
    for part in parts:
        buffered.append(part)
        n_rows += len(part[0])
        if n_rows >= ROWS_PER_BATCH:
            yield concat_parts(buffered)
            buffered, n_rows = [], 0
    if n_rows:
        yield concat_parts(buffered)


@dataclass(frozen=True)
class ShardRouter:
    """Routes rows to ``shards`` equal key ranges, splitting at most ``fan_out`` ways per stage."""

    shards: int
    fan_out: int

    def shard_of(self, key: str) -> Column:
        """Return the shard ID expression for an unpacked key column."""
        return F.shiftright(F.shiftrightunsigned(key, 33) * self.shards, 31)

    def cut(self, columns: Columns, span: int = 1) -> pa.RecordBatch:
        """Split sorted rows into one pack per group of ``span`` shards."""
        groups = ((columns[0] >> 33) * self.shards >> 31) // span
        starts, ends = run_bounds(groups)
        packs = [
            pack([column[start:end] for column in columns])
            for start, end in zip(starts, ends)
        ]
        shards = groups[starts].astype(np.int64)
        return pa.record_batch({"shard": shards, "pack": pa.array(packs, pa.binary())})

    def deal(self, columns: Columns) -> pa.RecordBatch:
        """Partition sorted rows into the first-stage packs that :meth:`deliver` expects."""
        return self.cut(columns, self._spans()[0])

    def deliver(self, initial_packs: DataFrame) -> DataFrame:
        """Repartition and split packs until each holds the rows of a single ``shard``."""
        packs = initial_packs.select("shard", "pack")
        spans = self._spans()
        for prev_span, span in zip(spans, spans[1:]):
            shuffled = packs.repartition(
                "shard", F.pmod(F.hash("pack"), F.lit(prev_span))
            )
            repack = partial(self._deal_again, span=span)
            packs = shuffled.sortWithinPartitions("shard").mapInArrow(
                repack, PACK_SCHEMA
            )
        return packs

    def _spans(self) -> list[int]:
        spans = [1]
        while spans[0] * self.fan_out < self.shards:
            spans.insert(0, spans[0] * self.fan_out)
        return spans

    def _deal_again(self, batches: Batches, span: int) -> Batches:
        for columns in coalesce_parts(
            part for batch in batches for part in iter_unpacked(batch)
        ):
            yield self.cut(sort_by_key(columns), span)
