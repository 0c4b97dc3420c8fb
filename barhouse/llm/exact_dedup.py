"""Exact deduplication with a two-pass Bloom prefilter.

The first pass adds every text's hash to a blocked counting Bloom filter, and keeps one bit for
each counter that reached two. The second pass probes those bits. A row that misses is guaranteed
unique and goes straight to the output; only duplicate candidates are shuffled and grouped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from barhouse.llm.bloom import MAX_FILTER_WORDS, shift_left_long
from barhouse.llm.tables import pack_rows, materialize, unpack_rows
from barhouse.llm.text import ascii_lower, null_to_empty

# A block is one integer of three sections with five four-bit counters each. A hash increments one
# counter per section, so blocks merge by addition and Spark combines them before the shuffle.
_SECTIONS = 3
_COUNTERS_PER_SECTION = 5
_COUNTER_BITS = 4
_LOWEST_BITS = 0x111_1111_1111_1111
_BLOCKS_PER_ROW = 2


def mark_copies(
    docs: DataFrame,
    content: Column | None = None,
    id_column: str = "doc_id",
    max_filter_words: int = MAX_FILTER_WORDS,
) -> DataFrame:
    """Add ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` to every row.

    Rows are duplicates if their ``content`` is equal, by default the ASCII-lowercased text. Null
    content equals empty content. Exactly one row of each group is ``kept``: the one with the
    largest id, with null ids sorting lowest. Ties are broken arbitrarily.

    At most ``max_filter_words`` 64-bit words are broadcast. Each has capacity for about eight
    duplicated texts; beyond that more false positives are shuffled, but the result is the same.
    """
    flagged = _flag_duplicates(docs, content, id_column, max_filter_words)
    return unpack_rows(flagged, "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(
    docs: DataFrame,
    content: Column | None = None,
    id_column: str = "doc_id",
    max_filter_words: int = MAX_FILTER_WORDS,
) -> DataFrame:
    """Return the rows that :func:`mark_copies` flags as ``kept``, with only the input columns."""
    return unpack_rows(
        _flag_duplicates(docs, content, id_column, max_filter_words).filter("kept")
    )


def _flag_duplicates(
    docs: DataFrame, content: Column | None, id_column: str, max_filter_words: int
) -> DataFrame:
    content = (
        ascii_lower(null_to_empty())
        if content is None
        else F.coalesce(content, F.lit(""))
    )
    rows = pack_rows(docs, id=F.col(id_column), text_sha256=F.sha2(content, 256))
    unique, candidates = split_duplicate_candidates(
        rows, "text_sha256", max_filter_words
    )
    unique_cols = {
        "keep_id": F.col("id"),
        "group_size": F.lit(1).cast("long"),
        "kept": F.lit(True),
    }
    return unique.withColumns(unique_cols).unionByName(
        _resolve_duplicate_groups(candidates)
    )


def _resolve_duplicate_groups(candidates: DataFrame) -> DataFrame:
    numbered = materialize(
        candidates.withColumn("serial", F.monotonically_increasing_id())
    )
    groups = materialize(
        numbered.groupBy("text_sha256").agg(
            F.max(F.struct("id", "serial")).alias("winner"),
            F.count("*").alias("group_size"),
        )
    )
    return numbered.join(groups, "text_sha256").select(
        *candidates.columns,
        F.col("winner.id").alias("keep_id"),
        "group_size",
        (F.col("serial") == F.col("winner.serial")).alias("kept"),
    )


def split_duplicate_candidates(
    df: DataFrame, key: str, max_filter_words: int = MAX_FILTER_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split into rows guaranteed unique by ``key`` and duplicate candidates, shuffling neither."""
    block = F.pmod(F.xxhash64(key), F.lit(_BLOCKS_PER_ROW * max(df.count(), 1)))
    counters = _counter_mask(key)
    bloom_filter = materialize(
        _build_duplicate_filter(
            df.groupBy(block.alias("block")), counters, max_filter_words
        )
    )
    word_index, mask = _filter_position(block, counters, max_filter_words)
    probed = df.join(
        F.broadcast(bloom_filter), word_index == F.col("filter_word"), "left"
    )
    is_hit = F.coalesce("filter_bits", F.lit(0)).bitwiseAND(mask) == mask
    return probed.filter(~is_hit).select(*df.columns), probed.filter(is_hit).select(
        *df.columns
    )


def _counter_mask(key: str) -> Column:
    """Return a block with the key's counters set to one and all others to zero."""
    counter_indices = (
        section * _COUNTERS_PER_SECTION
        + F.pmod(F.xxhash64(key, F.lit(section)), F.lit(_COUNTERS_PER_SECTION))
        for section in range(_SECTIONS)
    )
    return sum(
        shift_left_long(F.lit(1), index * _COUNTER_BITS) for index in counter_indices
    )


def _filter_position(
    block: Column, bits: Column, max_words: int
) -> tuple[Column, Column]:
    """Return a block's word index, modulo ``max_words``, and its bit mask within that word.

    With one bit per counter, four blocks are interleaved in each word.
    """
    return F.shiftright(block, 2) % max_words, shift_left_long(bits, block % 4)


def _build_duplicate_filter(
    blocks: GroupedData, counters: Column, max_words: int
) -> DataFrame:
    """Build the Bloom filter of duplicated keys, returning only its non-zero words."""
    summed = blocks.agg(F.try_sum(counters).alias("sums"), F.count("*").alias("keys"))
    bit1, bit2, bit3 = (F.shiftright("sums", shift) for shift in (1, 2, 3))
    at_least_two = bit1.bitwiseOR(bit2).bitwiseOR(bit3).bitwiseAND(_LOWEST_BITS)
    may_overflow = F.col("keys") >= 2**_COUNTER_BITS
    duplicate_bits = F.when(may_overflow, _LOWEST_BITS).otherwise(at_least_two)
    word_index, mask = _filter_position(F.col("block"), duplicate_bits, max_words)
    return (
        summed.filter(F.bit_count(duplicate_bits) >= _SECTIONS)
        .groupBy(word_index.alias("filter_word"))
        .agg(F.bit_or(mask).alias("filter_bits"))
    )
