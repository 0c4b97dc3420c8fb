"""Detect and remove benchmark contamination in training documents.

Benchmark items are split into sliding windows of normalised words, whose hashes are broadcast as
a set. Every document window is probed map-side. Only the hits are shuffled, and they are verified
word for word, so a hash collision never flags a document.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.llm.tables import (
    pack_rows,
    union_all,
    materialize,
    unpack_rows,
    workspace,
)
from barhouse.llm.text import (
    NON_ALPHANUMERIC_ASCII,
    null_to_empty,
    normalized_words,
    text_digest,
    word_count,
)
from barhouse.operators.skew import salted_join


@dataclass(frozen=True)
class ContaminationRule:
    """Settings for contamination detection.

    A window is ``window_words`` consecutive words of an item, or all the words of a shorter item.
    A document is contaminated if matching windows cover at least one word and at least
    ``min_percent`` of its words. A benchmark with more than ``hashes_per_scan`` distinct windows
    is broadcast in batches of about that size, with one scan of the documents per batch.
    """

    window_words: int = 13
    min_percent: int = 5
    hashes_per_scan: int = 4_000_000


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_spans``, ``item_ids`` and ``contaminated``.

    ``benchmark`` has ``item_id`` and ``text``. Words are split on non-alphanumeric ASCII
    characters and compared ignoring ASCII case. ``hit_spans`` are the runs of matched words, as
    zero-based ``[start, end)`` ranges. ``item_ids`` are the sorted, distinct items with a matching
    window; an item with a null id still matches but is not listed.

    Null texts and texts without words, in either table, never match. Duplicate rows get the same
    result.
    """
    annotated = _annotate_contamination(docs, benchmark, rule)
    return unpack_rows(
        annotated, "n_words", "n_hit", "hit_spans", "item_ids", "contaminated"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return the documents that :func:`find_contamination` does not flag, unchanged."""
    return unpack_rows(
        _annotate_contamination(docs, benchmark, rule).filter(~F.col("contaminated"))
    )


def remove_benchmark_spans(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Remove matched words and their trailing separators from every document. Null stays null."""
    text = F.col("row.text")
    spans = F.col("hit_spans")
    cleaned = F.when(F.col("n_hit") > 0, _remove_spans(text, spans)).otherwise(text)
    annotated = _annotate_contamination(docs, benchmark, rule)
    return unpack_rows(
        annotated.withColumn("row", F.col("row").withField("text", cleaned))
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    # Prepending a space keeps words out of the first segment, so word n starts segment n + 2.
    word_start = f"(?<=[{NON_ALPHANUMERIC_ASCII}])(?=[^{NON_ALPHANUMERIC_ASCII}])"
    segments = F.split(F.concat(F.lit(" "), text), word_start)
    gap_starts = F.array_prepend(spans["end"], -1)
    gap_ends = F.array_append(spans["start"], F.col("n_words").cast("int"))
    # Binding the segments to a lambda argument splits the text once, not once per gap.
    gaps = F.transform(
        F.array(segments),
        lambda parts: F.zip_with(
            gap_starts, gap_ends, lambda a, b: F.slice(parts, a + 2, b - a)
        ),
    )[0]
    return F.substr(F.array_join(F.flatten(gaps), ""), F.lit(2))


def _annotate_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    with workspace(docs.sparkSession) as keep:
        windows = materialize(_benchmark_windows(benchmark, rule.window_words))
        hits = keep(
            _aggregate_hits_by_text(
                _find_verified_hits(docs, windows, rule.hashes_per_scan)
            )
        )
    rows = pack_rows(
        docs,
        digest=text_digest(null_to_empty()),
        n_words=word_count(null_to_empty(), NON_ALPHANUMERIC_ASCII),
    )
    n_hit = F.coalesce("n_hit", F.lit(0))
    return rows.join(hits, "digest", "left").withColumns(
        {
            "n_hit": n_hit,
            "hit_spans": F.coalesce("hit_spans", F.array()),
            "item_ids": F.coalesce("item_ids", F.array()),
            "contaminated": (n_hit > 0)
            & (100 * n_hit >= rule.min_percent * F.col("n_words")),
        }
    )


def _word_hashes(words: Column | str) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def _explode_window_starts(rows: DataFrame) -> DataFrame:
    """Explode to one row per 1-based ``start`` of a ``length``-word window over ``words``."""
    max_start = F.size("words") - F.col("length") + 1
    starts = F.when(
        (F.col("length") > 0) & (max_start > 0), F.sequence(F.lit(1), max_start)
    )
    return rows.withColumn("start", F.explode(starts))


def _benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    items = benchmark.select(
        "item_id", normalized_words(null_to_empty()).alias("words")
    )
    return (
        _explode_window_starts(
            items.withColumn("length", F.least(F.size("words"), F.lit(window_words)))
        )
        .groupBy(F.slice("words", "start", "length").alias("window"))
        .agg(F.collect_set("item_id").alias("item_ids"))
        .withColumn("hash", F.xxhash64(_word_hashes("window")))
    )


def _find_verified_hits(
    docs: DataFrame, windows: DataFrame, hashes_per_scan: int
) -> DataFrame:
    n_windows, lengths = windows.agg(
        F.count("*"), F.collect_set(F.size("window"))
    ).first()
    n_scans = max(math.ceil(n_windows / hashes_per_scan), 1)
    hashes = windows.select("hash")
    candidates = union_all(
        materialize(
            _find_candidate_windows(
                docs, hashes.filter(F.pmod("hash", F.lit(n_scans)) == scan), lengths
            )
        )
        for scan in range(n_scans)
    )
    return salted_join(candidates, windows, ["window"])


def _find_candidate_windows(
    docs: DataFrame, hashes: DataFrame, lengths: Sequence[int]
) -> DataFrame:
    """Return the windows whose hash is in ``hashes``, once per distinct text and position."""
    texts = (
        docs.select(
            text_digest(null_to_empty()).alias("digest"),
            normalized_words(null_to_empty()).alias("words"),
        )
        .withColumn("word_hashes", _word_hashes("words"))
        .withColumn("length", F.explode(F.lit(sorted(lengths)).cast("array<int>")))
    )
    hash_matches = F.xxhash64(F.slice("word_hashes", "start", "length")) == F.col(
        "hash"
    )
    return (
        _explode_window_starts(texts)
        .join(F.broadcast(hashes), hash_matches, "left_semi")
        .select("digest", "start", F.slice("words", "start", "length").alias("window"))
        .distinct()
    )


def _aggregate_hits_by_text(hits: DataFrame) -> DataFrame:
    offset = F.col("start") - 1
    merged = hits.groupBy("digest").agg(
        _union_arrays(
            F.collect_list(F.sequence(offset, offset + F.size("window") - 1))
        ).alias("hit"),
        _union_arrays(F.collect_set("item_ids")).alias("item_ids"),
    )
    positions = F.col("hit")
    starts = F.filter(
        positions, lambda pos, i: ~F.get(positions, i - 1).eqNullSafe(pos - 1)
    )
    ends = F.filter(
        positions, lambda pos, i: ~F.get(positions, i + 1).eqNullSafe(pos + 1)
    )
    spans = F.zip_with(
        starts, ends, lambda a, b: F.struct(a.alias("start"), (b + 1).alias("end"))
    )
    return merged.select(
        "digest",
        F.size(positions).cast("long").alias("n_hit"),
        spans.alias("hit_spans"),
        "item_ids",
    )


def _union_arrays(arrays: Column) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(arrays)))
