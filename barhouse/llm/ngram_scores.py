"""Executor-side n-gram model scoring: text blocks, lookup keys and probability interpolation."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from barhouse.llm import ngrams
from barhouse.llm.batches import (
    Batches,
    chunk_batches,
    counts_to_offsets,
    run_start_mask,
)
from barhouse.llm.ngrams import (
    COUNT,
    END,
    OFTEN,
    OFTEN_TOTAL,
    ONCE,
    PRUNED,
    START,
    TWICE,
    Tokens,
)
from barhouse.llm.packs import pack, unpack
from barhouse.llm.shards import KEY_MASK, decode_lookup_responses

BLOCK_SCHEMA = "places long, tokens binary"
SCORE_SCHEMA = "n_tokens long, log_perplexity double, repetition double"

# Sum log probabilities in fixed point, so identical texts score the same anywhere in a block.
_UNITS_PER_NAT = 10**6

_POSITIONS_IN_CACHE = 2**13


class Smoothing(NamedTuple):
    """Three ``discounts`` per n-gram order, and the probability of a word of ``unknown`` shape."""

    discounts: Sequence[Sequence[float]]
    unknown: float

    @property
    def order(self) -> int:
        """The length of the longest n-grams."""
        return len(self.discounts)


def as_blocks(batches: Batches) -> Batches:
    """Yield one row per chunk, packing distinct words, shapes and encoded texts into ``tokens``."""
    for chunk in chunk_batches(batches):
        words = Tokens(chunk["text"])
        positions, codes = ngrams.factorize(words.hashes)
        shapes, shape_codes = np.unique(words.shapes(positions), return_inverse=True)
        columns = words.lengths, words.hashes[positions], codes, shapes, shape_codes
        yield pa.record_batch(
            {
                "places": [len(codes) + 2 * len(chunk)],
                "tokens": [pack([column.view(np.uint64) for column in columns])],
                "rows": pa.ListArray.from_arrays([0, len(chunk)], chunk["row"]),
            }
        )


class _NgramBlock:
    """The n-grams ending at each position in a block: a start marker, a word or an end marker.

    ``keys`` holds the empty context, both markers, the shapes, the words and then the higher-order
    n-grams.
    """

    def __init__(self, tokens: bytes, order: int) -> None:
        lengths, words, codes, shapes, shape_codes = unpack(tokens)
        self._lengths = lengths.view(np.int64)
        self._codes = codes.view(np.int64)
        self._shape_codes = shape_codes.view(np.int64)
        self._grams = ngrams.ngram_keys(
            ngrams.histories(words[self._codes], self._lengths, order)
        )
        sections = [
            np.array([0, START, END], np.uint64),
            shapes,
            words,
            *self._grams[1:],
        ]
        self._sections = counts_to_offsets([len(section) for section in sections])[1:-1]
        self.keys = np.concatenate(sections) & KEY_MASK

    def scores(
        self, block_id: np.uint64, responses: pa.Table, smoothing: Smoothing
    ) -> pa.Table:
        """Compute the :data:`SCORE_SCHEMA` columns for each text."""
        distinct_positions, key_codes = ngrams.factorize(self.keys)
        counts = decode_lookup_responses(block_id, len(distinct_positions), responses)
        (empty_code, start_code, end_code), shapes, words, *higher_orders = np.split(
            key_codes, self._sections
        )

        n_tokens = self._lengths + 1
        starts = counts_to_offsets(n_tokens + 1)[:-1]
        is_word = np.ones(len(self._grams[0]), bool)
        is_word[starts] = is_word[starts + n_tokens] = False
        unigrams = np.full(len(is_word), end_code)
        probs = np.full(len(is_word), smoothing.unknown)
        unigrams[starts], unigrams[is_word] = start_code, words[self._codes]
        probs[is_word] *= (counts[shapes, COUNT] + 1)[self._shape_codes][self._codes]

        # The first position is a start marker, which is only used as context.
        for offset in range(0, len(probs) - 1, _POSITIONS_IN_CACHE):
            window = slice(offset, offset + _POSITIONS_IN_CACHE + 1)
            window_probs = probs[window][1:]
            context_counts = counts[empty_code].astype(float)
            for ngram_codes, discounts in zip(
                [unigrams, *higher_orders], smoothing.discounts
            ):
                ngram_counts = (
                    counts.take(ngram_codes[window], axis=0)
                    .T[: PRUNED + 1]
                    .astype(float, "C")
                )
                window_probs[:] = _interpolate_probabilities(
                    ngram_counts[COUNT, 1:], context_counts, discounts, window_probs
                )
                context_counts = ngram_counts[:, :-1]

        probs[starts] = 1
        scaled_log_probs = np.add.reduceat(
            np.rint(np.log(probs) * _UNITS_PER_NAT), starts
        )
        keys_by_text = map(np.sort, np.split(self._grams[-1], starts[1:]))
        n_repeats = np.array(
            [np.count_nonzero(keys[1:] == keys[:-1]) for keys in keys_by_text]
        )
        return pa.table(
            {
                "n_tokens": n_tokens,
                "log_perplexity": -scaled_log_probs / _UNITS_PER_NAT / n_tokens,
                "repetition": n_repeats / n_tokens,
            }
        )


def _interpolate_probabilities(
    counts: np.ndarray,
    context_counts: np.ndarray,
    discounts: Sequence[float],
    lower_order_probs: np.ndarray,
) -> np.ndarray:
    """Interpolate each n-gram's discounted probability with the probability of its suffix."""
    n1, n2, n3_plus, pruned = (
        context_counts[bucket] for bucket in (ONCE, TWICE, OFTEN, PRUNED)
    )
    total = n1 + 2 * n2 + context_counts[OFTEN_TOTAL] + pruned
    backoff_mass = (
        discounts[0] * n1 + discounts[1] * n2 + discounts[2] * n3_plus + pruned
    )
    # A known context with no stored total was followed once; an unknown one was never followed.
    backoff_mass = np.where(
        total > 0, backoff_mass, np.where(context_counts[COUNT] > 0, discounts[0], 1)
    )
    discounted_counts = counts - np.array([0, *discounts]).take(
        counts.astype(np.int64), mode="clip"
    )
    return (discounted_counts + backoff_mass * lower_order_probs) / np.maximum(total, 1)


def _iter_blocks(
    rows: pa.RecordBatch | pa.Table, order: int
) -> Iterator[tuple[np.uint64, _NgramBlock]]:
    for block_id, tokens in zip(
        rows["block"].to_numpy().view(np.uint64), rows["tokens"]
    ):
        yield block_id, _NgramBlock(tokens.as_py(), order)


def wanted_keys(batches: Batches, order: int) -> Iterator[tuple[np.uint64, np.ndarray]]:
    """Yield each block's id and its sorted, distinct lookup keys."""
    for batch in batches:
        for block_id, block in _iter_blocks(batch, order):
            keys = np.sort(block.keys)
            yield block_id, keys[run_start_mask(keys)]


def score(blocks: pa.Table, responses: pa.Table, smoothing: Smoothing) -> pa.Table:
    """Compute perplexity scores for each text in ``blocks`` from the model's lookup responses."""
    scores = pa.concat_tables(
        block.scores(block_id, responses, smoothing)
        for block_id, block in _iter_blocks(blocks, smoothing.order)
    )
    return scores.append_column(
        "row", blocks["rows"].combine_chunks().flatten()
    ).combine_chunks()
