"""Executor-side n-gram model training: aggregating n-gram counts per shard.

Each n-gram row holds the key, the count, the raw frequency, and all tokens but the first, in
reverse order. Lower orders use the continuation count: the number of distinct preceding tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from barhouse.llm import ngrams
from barhouse.llm.batches import Batches, chunk_batches, run_start_mask
from barhouse.llm.ngrams import OFTEN, OFTEN_TOTAL, ONCE, PRUNED, START, Tokens
from barhouse.llm.packs import (
    PACK_SCHEMA,
    Columns,
    ShardRouter,
    coalesce_parts,
    unpack_all,
    sum_by_key,
)
from barhouse.llm.shards import KEY_MASK

ENTRIES = "entries"
CONTEXTS = "contexts"
SUFFIXES = "suffixes"
TALLY = "tally"

SHAPE_COUNTS_SCHEMA = "shape long, count long"
COUNTS_SCHEMA = f"role string, {PACK_SCHEMA}, counts_of_counts array<long>"


@dataclass(frozen=True)
class NgramCounter:
    """Counts n-grams in ``route`` shards and partitions the entries into ``model`` shards."""

    order: int
    min_count: int
    route: ShardRouter
    model: ShardRouter

    def longest_ngrams(self, batches: Batches, wave: int, waves: int) -> Batches:
        """Yield packs of highest-order n-grams whose second-to-last token hashes to ``wave``."""

        def iter_columns() -> Iterator[Columns]:
            for chunk in chunk_batches(batches):
                words = Tokens(chunk["text"])
                tokens = ngrams.histories(words.hashes, words.lengths, self.order)
                in_wave = (tokens[min(self.order - 1, 1)] >> 32) * waves >> 32 == wave
                positions = np.flatnonzero(in_wave & (tokens[0] != START))
                tokens, ones = [row[positions] for row in tokens], np.ones(
                    len(positions), np.uint64
                )
                yield [ngrams.ngram_keys(tokens)[-1], ones, ones, *tokens[:-1]]

        return (
            self.route.deal(sum_by_key(columns, 2))
            for columns in coalesce_parts(iter_columns())
        )

    def add_ngrams(self, packs: pa.Table) -> pa.Table:
        """Aggregate a shard of n-grams of one order, tagging each output row with its ``role``.

        The outputs are the shard's model entries, its partial context and suffix counts, and the
        counts of counts for 1 to 4.
        """
        keys, counts, raw_counts, *tokens = sum_by_key(unpack_all(packs), 2)
        is_retained = raw_counts >= self.min_count
        ones = np.ones_like(keys)
        contexts = ngrams.context_keys(keys, tokens[0] if tokens else keys) & KEY_MASK
        buckets = np.where(is_retained, np.minimum(counts, OFTEN), PRUNED)
        is_frequent = is_retained & (counts >= OFTEN)
        context_counts = [
            np.concatenate([contexts + buckets, contexts[is_frequent] + OFTEN_TOTAL]),
            np.concatenate([np.where(is_retained, ones, counts), counts[is_frequent]]),
        ]
        counts_of_counts = [np.count_nonzero(counts == count) for count in (1, 2, 3, 4)]
        outputs = {
            ENTRIES: self.model.cut(
                [keys[is_retained] & KEY_MASK, counts[is_retained]]
            ),
            CONTEXTS: self.route.deal(sum_by_key(context_counts, 1)),
            TALLY: pa.record_batch({"counts_of_counts": [counts_of_counts]}),
        }
        if tokens:
            suffixes = [ngrams.ngram_keys(tokens)[-1], ones, raw_counts, *tokens[:-1]]
            outputs[SUFFIXES] = self.route.deal(sum_by_key(suffixes, 2))
        tables = (
            pa.table(batch).add_column(0, "role", pa.repeat(role, len(batch)))
            for role, batch in outputs.items()
        )
        return pa.concat_tables(tables, promote_options="default")

    def add_contexts(self, packs: pa.Table) -> pa.Table:
        """Aggregate a shard of context counts into model entries.

        Most contexts are followed only once. They are omitted because their own n-gram count
        implies them. The empty and start-of-text contexts are kept, as they are not n-grams.
        """
        keys, values = sum_by_key(unpack_all(packs), 1)
        is_first = run_start_mask(keys & KEY_MASK)
        is_implied = (
            is_first
            & np.roll(is_first, -1)
            & (keys & ~KEY_MASK == ONCE)
            & (values == 1)
        )
        for key in (np.uint64(0), *ngrams.ngram_keys([np.uint64(START)] * self.order)):
            is_implied &= keys != (key & KEY_MASK) + ONCE
        return pa.table(self.model.cut([keys[~is_implied], values[~is_implied]]))

    def shaped_words(self, batches: Batches) -> Batches:
        """Yield packs with the token hash and shape of each distinct word."""

        def iter_columns() -> Iterator[Columns]:
            for chunk in chunk_batches(batches):
                words = Tokens(chunk["text"])
                positions, _ = ngrams.factorize(words.hashes)
                yield [words.hashes[positions], words.shapes(positions)]

        return (
            self.model.deal(sum_by_key(columns, 0))
            for columns in coalesce_parts(iter_columns())
        )

    def shape_entries(self, batches: Batches) -> Batches:
        """Yield packs of shape counts, which are added to the model like context counts."""
        for batch in batches:
            shapes, counts = (
                column.to_numpy().view(np.uint64) for column in batch.columns
            )
            yield self.route.deal(sum_by_key([shapes & KEY_MASK, counts], 1))


def count_shapes(packs: pa.Table) -> pa.Table:
    """Count the distinct words per shape in a shard."""
    shapes, counts = np.unique(sum_by_key(unpack_all(packs), 0)[1], return_counts=True)
    return pa.table({"shape": shapes.view(np.int64), "count": counts})
