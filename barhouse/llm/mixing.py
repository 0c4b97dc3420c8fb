"""Mixing sources to target weights with word-level precision.

Each document gets a pseudorandom hash key. Each source is range-partitioned and sorted by key, and
prefix sums of its word counts locate the cutoff at which its budget is exhausted. That cutoff
determines each document's contribution, so only keys and counts are shuffled, never texts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barhouse.llm.tables import (
    literal_table,
    pack_rows,
    shuffle_partitions,
    materialize,
    unpack_rows,
    workspace,
)
from barhouse.llm.text import WHITESPACE, null_to_empty, word_count
from barhouse.operators.ranking import with_position

_RANGES_PER_TASK = 4


@dataclass(frozen=True)
class Mix:
    """Source weights and size limits for a mix.

    ``weights`` is either a mapping from source to weight, where unlisted sources get 0, or a list
    of weights assigned round-robin to the sources in code point order, nulls last. The total budget
    is ``share`` times the corpus word count, allocated by weight. Each source is capped at
    ``max_epochs`` times its own word count; any shortfall is redistributed to the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.share, self.max_epochs) < 0:
            raise ValueError(
                "A mix needs at least one weight, and no negative settings."
            )


def plan_mix(docs: DataFrame, config: Mix) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``taken`` (words sampled, including repeats).

    A source's sampled word count equals its target rounded to a whole word. Each full epoch
    includes all its documents, and the remainder is filled in key order, truncating the last
    document. Results are deterministic regardless of input partitioning.

    A null source is treated as a separate source. Null and blank texts have size 0 and are never
    sampled. Rows with the same id, source and text are treated identically: at the cutoff they
    split the remaining words equally, rounded down, for a shortfall of less than one word per row.
    """
    return unpack_rows(
        _build_mix_plan(docs, config), "size", "source_size", "target", "taken"
    )


def mix_sources(docs: DataFrame, config: Mix) -> DataFrame:
    """Build the mix described by :func:`plan_mix`: one row per document and zero-based ``epoch``.

    ``n_words`` is the number of words in the row's text. The document at a source's cutoff is
    ``truncated`` after the last word that fits in the budget.
    """
    size = F.col("size")
    sampled_words = F.col("taken")
    epochs = F.when(
        sampled_words > 0,
        F.sequence(F.lit(0), F.ceil(sampled_words / size).cast("int") - 1),
    )
    rows = _build_mix_plan(docs, config).withColumn("epoch", F.explode(epochs))
    n_words = F.least(size, sampled_words - F.col("epoch") * size)
    text = F.col("row.text")
    return unpack_rows(
        rows,
        text=F.when(n_words < size, _first_words(text, n_words)).otherwise(text),
        epoch=F.col("epoch"),
        n_words=n_words,
        truncated=n_words < size,
    )


def _first_words(text: Column, count: Column) -> Column:
    words = F.split(text, f"(?<=[^{WHITESPACE}])(?=[{WHITESPACE}])")
    return F.array_join(F.slice(words, 1, count.cast("int")), "")


def _build_mix_plan(docs: DataFrame, config: Mix) -> DataFrame:
    rows = pack_rows(
        docs,
        # Wrap the source in a struct to make the join key null-safe.
        source=F.struct(F.col("source").alias("name")),
        key=F.xxhash64(F.lit(config.seed), "doc_id", null_to_empty()),
        size=word_count(null_to_empty()),
    )
    with workspace(docs.sparkSession) as persist_result:
        key_counts = materialize(
            rows.groupBy("source", "key").agg(
                F.sum("size").alias("words"), F.count("*").alias("rows")
            )
        )
        source_sizes = materialize(
            key_counts.groupBy("source").agg(F.sum("words").alias("source_size"))
        )
        budgets = materialize(
            _compute_budgets(
                materialize(_assign_weights(source_sizes, config.weights)), config
            )
        )
        cutoffs = persist_result(
            budgets.join(_find_epoch_cutoffs(key_counts, budgets), "source", "left")
        )

    size, key = F.col("size"), F.col("key")
    partial_epoch_words = (
        F.when(key < F.col("cut_key"), size)
        .when(key == F.col("cut_key"), F.least(size, "cut_words"))
        .otherwise(0)
    )
    sampled_words = F.col("epochs") * size + partial_epoch_words
    return rows.join(cutoffs, "source", "left").withColumn("taken", sampled_words)


def _assign_weights(
    source_sizes: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weights_df = literal_table(
            source_sizes.sparkSession, weights.items(), "name string, weight double"
        )
        source_weights = weights_df.select(F.struct("name").alias("source"), "weight")
        return source_sizes.join(source_weights, "source", "left").fillna(
            {"weight": 0.0}
        )
    weight_index = (F.col("position") - 1) % len(weights)
    weight = F.lit([float(weight) for weight in weights])[weight_index]
    ranked_sources = with_position(source_sizes, [], [F.asc_nulls_last("source.name")])
    return ranked_sources.select(*source_sizes.columns, weight.alias("weight"))


def _compute_budgets(sources: DataFrame, config: Mix) -> DataFrame:
    """Compute each source's target, split into full ``epochs`` and a ``remainder`` of words."""
    max_words = F.col("source_size") * config.max_epochs
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = F.col("weight") * words_per_weight > max_words
        total_words, capped_words, uncapped_weight, n_capped = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, max_words).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
            F.count_if(is_capped),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            break
        words_per_weight = (config.share * total_words - capped_words) / uncapped_weight
        prev_n_capped = n_capped

    target = F.least(max_words.cast("double"), F.col("weight") * words_per_weight)
    return sources.withColumns(
        {"target": target, "budget": F.floor(target + 0.5)}
    ).selectExpr(
        "source",
        "source_size",
        "target",
        "budget div greatest(source_size, 1) AS epochs",
        "budget % greatest(source_size, 1) AS remainder",
    )


def _with_word_prefix_sums(key_counts: DataFrame) -> DataFrame:
    """Add exclusive prefix sums of ``words`` in key order within each source.

    Keys are uniformly distributed, so equal-width ranges give balanced partitions without sampling.
    """
    n_ranges = _RANGES_PER_TASK * shuffle_partitions(key_counts.sparkSession)
    bucketed = key_counts.withColumn(
        "range", F.shiftright("key", 64 - n_ranges.bit_length())
    )
    range_window = Window.partitionBy("source").orderBy("range")
    offsets = (
        bucketed.groupBy("source", "range")
        .agg(F.sum("words").alias("words"))
        .select(
            "source",
            "range",
            (F.sum("words").over(range_window) - F.col("words")).alias("offset"),
        )
    )
    key_window = Window.partitionBy("source", "range").orderBy("key")
    words_before = F.col("offset") + F.sum("words").over(key_window) - F.col("words")
    return bucketed.join(offsets, ["source", "range"]).withColumn(
        "words_before", words_before
    )


def _find_epoch_cutoffs(key_counts: DataFrame, budgets: DataFrame) -> DataFrame:
    """Find the cutoff key of each source's last epoch, and the words to sample per row at it."""
    return (
        _with_word_prefix_sums(key_counts)
        .join(budgets, "source")
        .filter("words_before <= remainder AND remainder < words_before + words")
        .selectExpr(
            "source",
            "key AS cut_key",
            "(remainder - words_before) div rows AS cut_words",
        )
    )
