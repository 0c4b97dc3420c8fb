"""An interpolated modified Kneser-Ney language model, with sharded counts and join-based scoring.

The estimator follows Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language
Modeling" (1998). Training only aggregates: the model is a sharded table of the counts of each
n-gram and of the tokens that follow it. For scoring, texts are split into blocks, each block is
joined with the counts of its own n-grams, and the probabilities are interpolated locally.

Both run in sequential passes (waves), which reduces peak shuffle disk usage without changing the
result. Fewer waves are used if the input is too small to give each one ``MIN_WAVE_BYTES``.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from barhouse.llm import ngram_counts, ngram_scores
from barhouse.llm.ngram_counts import (
    CONTEXTS,
    COUNTS_SCHEMA,
    ENTRIES,
    SUFFIXES,
    TALLY,
    NgramCounter,
)
from barhouse.llm.ngram_scores import BLOCK_SCHEMA, SCORE_SCHEMA, Smoothing
from barhouse.llm.packs import PACK_SCHEMA
from barhouse.llm.shards import ShardedTable, route_for_entries, route_for_shards
from barhouse.llm.tables import (
    pack_rows,
    union_all,
    materialize,
    unpack_rows,
    workspace,
)
from barhouse.llm.text import null_to_empty
from barhouse.operators.sizing import input_bytes
from barhouse.sources.scratch import new_scratch_path

COUNTING_WAVES = 8
SCORING_WAVES = 10
MIN_WAVE_BYTES = 2**25

# These only affect shard and task sizing.
_BYTES_PER_WORD = 6
_SHARDS_PER_BLOCK = 4
_WAVE_BYTES_PER_TASK = 2**25
_MAX_TASKS = 2**24

_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


@dataclass(frozen=True)
class LanguageModel:
    """The stored n-gram ``counts``, and the smoothing parameters used to derive probabilities."""

    counts: ShardedTable
    smoothing: Smoothing


def train_language_model(
    texts: DataFrame, order: int = 3, min_count: int = 1, waves: int = COUNTING_WAVES
) -> LanguageModel:
    """Train a model by counting the n-grams of every ``text``, split on ASCII whitespace.

    The model holds every word and n-gram, and is never collected to the driver. Raising
    ``min_count`` reassigns the probability mass of rarer n-grams to lower orders, and that of
    rarer words to words of the same shape. A null text is treated as an empty sentence. Empty
    input gives a uniform distribution over tokens.
    """
    if not 1 <= order <= 64 or waves < 1:
        raise ValueError(
            "The order must be from 1 to 64, and there must be at least one wave."
        )
    spark = texts.sparkSession
    path = new_scratch_path(texts.sparkSession, "language-model")
    with workspace(spark):
        texts = materialize(
            texts.select(
                null_to_empty().alias("text"), F.octet_length("text").alias("size")
            )
        )
        n_texts, n_bytes = texts.agg(F.count("*"), F.zeroifnull(F.sum("size"))).first()
        n_tokens, waves = n_texts + n_bytes / _BYTES_PER_WORD, _num_waves(
            n_bytes, waves
        )
        table = ShardedTable.sized_for(spark, path, n_tokens * max(order - 1, 1))
        # During counting, an n-gram takes about as much space as two table entries.
        counter = NgramCounter(
            order, min_count, route_for_entries(2 * n_tokens / waves), table.route
        )
        unknown_prob = _add_word_prior(texts.select("text"), counter, table)
        counts_of_counts = _add_ngrams(texts.select("text"), counter, table, waves)
    return LanguageModel(
        table,
        Smoothing([discounts(*counts) for counts in counts_of_counts], unknown_prob),
    )


def _num_waves(size: int, max_waves: int) -> int:
    return min(size // MIN_WAVE_BYTES + 1, max_waves)


def _add_word_prior(
    texts: DataFrame, counter: NgramCounter, table: ShardedTable
) -> float:
    """Build the prior that unigrams back off to: P(shape) * P(word | shape).

    Shapes are weighted by their distinct word count plus one. Each spreads its mass over the
    vocabulary size plus one. Stores each shape's word count, and returns the probability of a word
    of unknown shape, which is also that of the end-of-text token.
    """
    words = table.route.deliver(
        texts.mapInArrow(counter.shaped_words, PACK_SCHEMA)
    ).groupBy("shard")
    shard_counts = words.applyInArrow(
        ngram_counts.count_shapes, ngram_counts.SHAPE_COUNTS_SCHEMA
    )
    shapes = materialize(
        shard_counts.groupBy("shape").agg(F.sum("count").alias("count"))
    )
    n_shapes, n_words = shapes.agg(F.count("*"), F.zeroifnull(F.sum("count"))).first()
    table.add(
        _build_context_entries(
            shapes.mapInArrow(counter.shape_entries, PACK_SCHEMA), counter
        )
    )
    return 1 / (n_words + n_shapes + 1) / (n_words + 1)


def _add_ngrams(
    texts: DataFrame, counter: NgramCounter, table: ShardedTable, waves: int
) -> list[list[int]]:
    """Store the n-gram counts, and return the counts of counts 1 to 4 per order, lowest first.

    An n-gram's wave is determined by its second-to-last token, which is also in its context and in
    any suffix longer than one word. Only the unigrams therefore need aggregating across waves.
    """
    counts_of_counts = np.zeros((counter.order, 4), np.int64)
    unigrams = []

    def add_counts(ngrams: DataFrame, lengths: Iterable[int]) -> DataFrame:
        """Count and store n-grams of each length, longest first, and return the final suffixes."""
        levels = []
        for length in lengths:
            shards = counter.route.deliver(ngrams).groupBy("shard")
            level = materialize(
                shards.applyInArrow(
                    lambda packs: counter.add_ngrams(packs), COUNTS_SCHEMA
                )
            )
            sums = (F.zeroifnull(F.sum(F.col("counts_of_counts")[n])) for n in range(4))
            counts_of_counts[length - 1] += list(_part(level, TALLY).agg(*sums).first())
            ngrams = _part(level, SUFFIXES).select("shard", "pack")
            levels.append(level)
        if levels:
            contexts = _build_context_entries(
                _part(union_all(levels), CONTEXTS), counter
            )
            table.add(
                _part(union_all(levels), ENTRIES)
                .select("shard", "pack")
                .union(contexts)
            )
        return ngrams

    for wave in range(waves):
        with workspace(texts.sparkSession) as keep:
            extract_ngrams = partial(counter.longest_ngrams, wave=wave, waves=waves)
            unigrams.append(
                keep(
                    add_counts(
                        texts.mapInArrow(extract_ngrams, PACK_SCHEMA),
                        range(counter.order, 1, -1),
                    )
                )
            )
    add_counts(union_all(unigrams), [1])
    return counts_of_counts.tolist()


def _part(level: DataFrame, role: str) -> DataFrame:
    return level.filter(F.col("role") == role)


def _build_context_entries(shares: DataFrame, counter: NgramCounter) -> DataFrame:
    shards = counter.route.deliver(shares).groupBy("shard")
    return shards.applyInArrow(lambda packs: counter.add_contexts(packs), PACK_SCHEMA)


def discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, ...]:
    """Estimate discounts for counts of 1, 2, and 3 or more, from the counts of counts 1 to 4."""
    if not (n1 and n2 and n3 and n4):
        return _FALLBACK_DISCOUNTS
    y = n1 / (n1 + 2 * n2)
    estimates = 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3
    return estimates if min(estimates) > 0 else _FALLBACK_DISCOUNTS


def with_perplexity(
    texts: DataFrame, model: LanguageModel, waves: int = SCORING_WAVES
) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, ``log_perplexity`` in nats, and ``repetition``.

    The tokens are the words plus an end-of-text token, so a null or blank text has one.
    ``repetition`` is the fraction of tokens whose n-gram occurred earlier in the text.
    """
    n_bytes = input_bytes(texts)
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    waves = _num_waves(n_bytes, waves)
    # Each wave filters out most of an input split, so coalesce several splits into one task.
    n_tasks = min(
        max(math.ceil(n_bytes / waves / _WAVE_BYTES_PER_TASK), parallelism), _MAX_TASKS
    )
    # Leave a placeholder: the struct needs a field even if text is the only column.
    rows = pack_rows(texts, text=null_to_empty())
    rows = rows.withColumn("row", F.col("row").withField("text", F.lit(False)))
    wave = F.pmod(F.xxhash64("text"), F.lit(waves))
    scored = union_all(
        _score_perplexity(rows.filter(wave == n).coalesce(n_tasks), model)
        for n in range(waves)
    )
    return unpack_rows(scored, *StructType.fromDDL(SCORE_SCHEMA).names).drop("text")


def _score_perplexity(rows: DataFrame, model: LanguageModel) -> DataFrame:
    smoothing = model.smoothing
    schema = StructType.fromDDL(BLOCK_SCHEMA).add(
        "rows", ArrayType(rows.schema["row"].dataType)
    )
    with workspace(rows.sparkSession) as keep:
        blocks = rows.mapInArrow(ngram_scores.as_blocks, schema)
        # xxhash64 is bijective on 64-bit integers, so the ids stay unique.
        blocks = materialize(
            blocks.withColumn("block", F.xxhash64(F.monotonically_increasing_id()))
        )
        n_blocks, n_positions = blocks.agg(
            F.count("*"), F.zeroifnull(F.sum("places"))
        ).first()
        get_lookup_keys = partial(ngram_scores.wanted_keys, order=smoothing.order)
        block_route = route_for_shards(n_blocks * _SHARDS_PER_BLOCK)
        counts = model.counts.fetch(
            blocks.drop("rows"),
            get_lookup_keys,
            n_positions * smoothing.order,
            block_route,
        )
        sharded_blocks = blocks.withColumn("shard", block_route.shard_of("block"))
        cogrouped = sharded_blocks.groupBy("shard").cogroup(counts.groupBy("shard"))
        schema = StructType.fromDDL(SCORE_SCHEMA).add(
            "row", blocks.schema["rows"].dataType.elementType
        )
        return keep(
            cogrouped.applyInArrow(
                lambda b, c: ngram_scores.score(b, c, smoothing), schema
            )
        )
