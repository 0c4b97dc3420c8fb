"""A sharded table of counts by hash key, with a lookup join for blocks that request many keys.

Each block requests each distinct key once, which avoids hot keys. The lowest three bits of a key
encode the kind of count, and a lookup returns all kinds. A response identifies its key by position
in the block's request, which takes far less space than the key itself.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barhouse.llm.batches import Batches, counts_to_offsets, run_bounds
from barhouse.llm.packs import (
    PACK_SCHEMA,
    Columns,
    ShardRouter,
    sort_by_key,
    concat_parts,
    iter_unpacked,
    unpack_all,
)
from barhouse.sources.buckets import append_buckets, read_buckets

NUM_KINDS = 8
KEY_MASK = ~np.uint64(NUM_KINDS - 1)

ENTRIES_PER_SHARD = 2**20
REQUESTS_PER_TASK = 2**20
FAN_OUT = 512

_SHARDS_PER_BUCKET = 6
_EMPTY_ARRAY = np.zeros(0, np.uint64)

# For each block in the batches, yields its id (a hash) and the sorted distinct keys to look up.
KeyExtractor = Callable[[Batches], Iterator[tuple[np.uint64, np.ndarray]]]


def route_for_shards(num_shards: float) -> ShardRouter:
    """Return a router for ``num_shards`` shards, rounded up and with a minimum of one."""
    return ShardRouter(max(math.ceil(num_shards), 1), FAN_OUT)


def route_for_entries(entries: float) -> ShardRouter:
    """Return a router with enough shards for the estimated number of entries."""
    return route_for_shards(entries / ENTRIES_PER_SHARD)


@dataclass(frozen=True)
class ShardedTable:
    """Packs of sorted keys and their counts, bucketed so that joins need not shuffle them."""

    spark: SparkSession
    folder: str
    route: ShardRouter
    buckets: int

    @classmethod
    def sized_for(
        cls, spark: SparkSession, folder: str, entries: float
    ) -> ShardedTable:
        """Return an empty table for a new folder, sized for the estimated number of entries."""
        route = route_for_entries(entries)
        max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        target_buckets = max(
            route.shards // _SHARDS_PER_BUCKET, spark.sparkContext.defaultParallelism
        )
        return cls(spark, folder, route, min(target_buckets, route.shards, max_buckets))

    def add(self, packs: DataFrame) -> None:
        """Append packs partitioned by this table's router. Their keys must not already exist."""
        repartitioned = packs.select("shard", "pack").repartition(self.buckets, "shard")
        append_buckets(repartitioned, self.folder, self.buckets, ["shard"])

    def fetch(
        self,
        blocks: DataFrame,
        wishes: KeyExtractor,
        max_keys: int,
        response_router: ShardRouter,
    ) -> DataFrame:
        """Look up each block's counts, as packs that ``response_router`` shards by block id.

        ``max_keys`` is an upper bound on the total number of keys requested. Shards are replicated
        so that each replica's requests fit in one task. Decode the packs with
        :func:`decode_lookup_responses`.
        """
        num_replicas = max(
            math.ceil(max_keys / self.route.shards / REQUESTS_PER_TASK), 1
        )
        build_requests = partial(
            _build_lookup_requests, wishes=wishes, route=self.route
        )
        requests = self.route.deliver(blocks.mapInArrow(build_requests, PACK_SCHEMA))
        join_keys = ["shard"]
        shards = read_buckets(
            self.spark,
            self.folder,
            StructType.fromDDL(PACK_SCHEMA),
            self.buckets,
            join_keys,
        )
        if num_replicas > 1:
            requests = requests.withColumn(
                "copy", F.pmod(F.xxhash64("pack"), F.lit(num_replicas))
            )
            shards = shards.withColumn(
                "copy", F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
            )
            join_keys.append("copy")
        cogrouped = requests.groupBy(join_keys).cogroup(shards.groupBy(join_keys))
        responses = cogrouped.applyInArrow(
            lambda lookups, shard: _serve_lookup_requests(
                lookups, shard, response_router
            ),
            PACK_SCHEMA,
        )
        return response_router.deliver(responses)


def decode_lookup_responses(
    block: np.uint64, num_keys: int, packs: pa.Table
) -> np.ndarray:
    """Return a block's counts, with a row per requested key, a column per kind and 0 if missing."""
    responses = list(iter_unpacked(packs))
    max_count = max((values.max() for _, _, values in responses), default=0)
    counts = np.zeros(num_keys * NUM_KINDS, np.min_scalar_type(max_count))
    for block_ids, flat_idx, values in responses:
        block_slice = slice(
            np.searchsorted(block_ids, block),
            np.searchsorted(block_ids, block, "right"),
        )
        counts[flat_idx[block_slice].view(np.int64)] = values[block_slice]
    return counts.reshape(num_keys, NUM_KINDS)


def _build_lookup_requests(
    batches: Batches, wishes: KeyExtractor, route: ShardRouter
) -> Batches:
    for block_id, keys in wishes(batches):
        yield route.deal(
            [keys, np.full(len(keys), block_id), np.arange(len(keys), dtype=np.uint64)]
        )


class _SortedHashIndex:
    """An index of sorted hashes by leading bits. Hashes are uniform, so it avoids binary search."""

    def __init__(self, hashes: np.ndarray) -> None:
        self._hashes = hashes
        self._shift = max(
            int(hashes[-1] - hashes[0]).bit_length() - len(hashes).bit_length(), 0
        )
        self._starts = counts_to_offsets(np.bincount(self._slots(hashes))).astype(
            np.int32
        )

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the matching hashes in ``wanted`` and in the index."""
        clipped = wanted.clip(self._hashes[0], self._hashes[-1])
        positions = self._starts[self._slots(clipped)].astype(np.int64)
        pending = np.flatnonzero(self._hashes[positions] < clipped)
        while len(pending):
            positions[pending] += 1
            pending = pending[self._hashes[positions[pending]] < clipped[pending]]
        hits = np.flatnonzero(self._hashes[positions] == wanted)
        return hits, positions[hits]

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes - self._hashes[0]) >> self._shift).view(np.int64)


def _serve_lookup_requests(
    requests: pa.Table, shard: pa.Table, response_router: ShardRouter
) -> pa.Table:
    if not (len(requests) and len(shard)):
        return pa.table(response_router.deal([_EMPTY_ARRAY]))
    keys, values = sort_by_key(unpack_all(shard))
    starts, ends = run_bounds(keys & KEY_MASK)
    index = _SortedHashIndex(keys[starts] & KEY_MASK)
    sizes = (ends - starts).astype(np.uint8)
    kinds = keys.astype(np.uint8) & (NUM_KINDS - 1)

    def build_response(
        wanted: np.ndarray, block_ids: np.ndarray, positions: np.ndarray
    ) -> Columns:
        hits, key_idx = index.find(wanted)
        offsets = counts_to_offsets(sizes[key_idx])
        hit_idx = np.repeat(np.arange(len(hits)), sizes[key_idx])
        entry_idx = (starts[key_idx] - offsets[:-1])[hit_idx] + np.arange(len(hit_idx))
        request_idx = hits[hit_idx]
        return [
            block_ids[request_idx],
            positions[request_idx] * NUM_KINDS + kinds[entry_idx],
            values[entry_idx],
        ]

    return pa.table(
        response_router.deal(
            sort_by_key(concat_parts(starmap(build_response, iter_unpacked(requests))))
        )
    )
