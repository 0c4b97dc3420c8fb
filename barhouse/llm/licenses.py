"""License detection using an exact set-similarity join of text blocks with notice templates.

Tokens are word bigrams, and a block matches a template if it contains a given fraction of the
template's distinct tokens. This detects long notices despite edits and rewrapping, without matching
prose that merely uses the same words. Tokens are ordered by corpus frequency, rarest first. The
prefix, length and positional filters of Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection" (2008), prune only pairs that cannot match.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from barhouse.llm.bloom import shift_left_long
from barhouse.llm.license_notices import LICENSE_NAMES, LICENSE_NOTICES
from barhouse.llm.tables import (
    literal_table,
    pack_rows,
    materialize,
    unpack_rows,
    workspace,
)
from barhouse.llm.text import null_to_empty, normalized_words, text_digest

_MENTIONS_TYPE = "array<struct<start: long, label: string>>"


def scan_licenses(
    docs: DataFrame,
    notices: Mapping[str, str] = LICENSE_NOTICES,
    names: Mapping[str, str] = LICENSE_NAMES,
    min_percent: int = 90,
) -> DataFrame:
    """Add ``n_words``, ``mentions``, ``notices``, ``licenses`` and ``license_score``.

    Both mappings map a text to its label. Words are split on non-alphanumeric ASCII characters,
    compared ignoring ASCII case and indexed from 0.

    - ``notices``: every block and label with a ``containment`` of at least ``min_percent``, sorted
      by the block's ``start``. A template's blocks start every n words and are 2n long, where n is
      the template length rounded up to a power of two, so any span of the template's length fits
      within one block.
    - A match is marked ``outdone`` if an overlapping match with a different label supersedes it.
      The other match must share at least half the tokens of the smaller of the two, and have either
      higher containment, or equal containment and a strict superset of the tokens. This gives a
      variant precedence over its base license.
    - ``mentions``: the ``start`` and ``label`` of every exact phrase match of a license name.
    - ``licenses``: the sorted, distinct labels of mentions and of notices not marked ``outdone``.
    - ``license_score``: the highest containment among the notices, or 0 if there are none.

    Null texts and texts without words get empty lists, duplicate rows get identical results, and
    tied matches are both kept. Templates of fewer than two words and names with no words are
    ignored.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be above 0 and at most 100.")
    spark = docs.sparkSession
    templates = _build_templates(_tokenize_labelled_texts(spark, notices), min_percent)
    template_rows = templates.collect()
    vocabulary = sorted({token for row in template_rows for token in row.template})
    max_stride = max((row.stride for row in template_rows), default=1)

    digest = text_digest(null_to_empty())
    with workspace(spark) as persist_result:
        texts = materialize(
            docs.select(
                digest.alias("digest"), normalized_words(null_to_empty()).alias("words")
            ).select(
                "digest",
                F.size("words").cast("long").alias("n_words"),
                _find_mentions(
                    F.col("words"), _tokenize_labelled_texts(spark, names).collect()
                ).alias("mentions"),
                _candidate_segments(F.col("words"), vocabulary, max_stride).alias(
                    "stretches"
                ),
            )
        )
        order = _order_tokens_by_frequency(texts, vocabulary, max_stride)
        matches = _match_templates(
            _build_token_blocks(texts, template_rows, order, max_stride),
            templates,
            order,
        )
        resolved_notices = materialize(_resolve_notices(matches, max_stride))
        scan_results = persist_result(
            texts.drop("stretches").distinct().join(resolved_notices, "digest", "left")
        )

    matched_notices = F.coalesce("notices", F.array())
    effective_notices = F.filter(matched_notices, lambda notice: ~notice["outdone"])
    return unpack_rows(
        pack_rows(docs, digest=digest).join(scan_results, "digest", "left"),
        "n_words",
        "mentions",
        notices=matched_notices,
        licenses=F.sort_array(
            F.array_union(F.col("mentions.label"), effective_notices["label"])
        ),
        license_score=F.coalesce(
            F.array_max(matched_notices["containment"]), F.lit(0.0)
        ),
    )


def _tokenize_labelled_texts(
    spark: SparkSession, text_to_label: Mapping[str, str]
) -> DataFrame:
    texts = literal_table(spark, text_to_label.items(), "text string, label string")
    tokenized = texts.select("label", normalized_words(null_to_empty()).alias("words"))
    return tokenized.filter(F.size("words") > 0)


def _bigram_at(words: Column, position: Column) -> Column:
    """Return the bigram starting at ``position``, or null at the last word."""
    return F.concat(F.get(words, position), F.lit(" "), F.get(words, position + 1))


def _build_templates(notices: DataFrame, min_percent: int) -> DataFrame:
    words = F.col("words")
    tokens = F.array_compact(
        F.transform(words, lambda _, position: _bigram_at(words, position))
    )
    stride = shift_left_long(F.lit(1), F.length(F.bin(F.size(words) - 1))).cast("int")
    return (
        notices.filter(F.size(words) > 1)
        .select(
            "label", F.array_distinct(tokens).alias("template"), stride.alias("stride")
        )
        .withColumn(
            "needed", F.ceil(F.size("template") * min_percent / 100).cast("int")
        )
    )


def _find_mentions(words: Column, names: Sequence[Row]) -> Column:
    def find_occurrences(name: Row) -> Column:
        starts = F.filter(
            F.sequence(F.lit(0), F.size(words) - 1),
            lambda start: F.slice(words, start + 1, len(name.words))
            == F.lit(name.words),
        )
        mentions = F.transform(starts, lambda start: F.struct(start, F.lit(name.label)))
        return F.when(
            F.array_contains(words, name.words[0]), mentions.cast(_MENTIONS_TYPE)
        )

    mention_arrays = F.array(
        F.array().cast(_MENTIONS_TYPE), *map(find_occurrences, names)
    )
    return F.sort_array(F.flatten(F.array_compact(mention_arrays)))


def _candidate_segments(
    words: Column, vocabulary: Sequence[str], max_stride: int
) -> Column:
    """Split words into blocks at ``max_stride``, keeping only template tokens, as no others match.

    Strides are powers of two, so each shorter block fits within the segment that it starts in.
    """
    first_words = sorted({token.split(" ")[0] for token in vocabulary})

    def is_hit(position: Column) -> Column:
        return F.get(words, position).isin(first_words) & _bigram_at(
            words, position
        ).isin(vocabulary)

    def build_hit(position: Column) -> Column:
        return F.struct(
            position.alias("place"), _bigram_at(words, position).alias("token")
        )

    def build_segment(start: Column) -> Column:
        positions = F.sequence(
            start, F.least(start + 2 * max_stride - 1, F.size(words))
        )
        hits = F.transform(F.filter(positions, is_hit), build_hit)
        return F.struct(start.alias("first"), hits.alias("hits"))

    segments = F.transform(
        F.sequence(F.lit(0), F.size(words), F.lit(max_stride)), build_segment
    )
    return F.filter(segments, lambda segment: F.size(segment["hits"]) > 0)


def _order_tokens_by_frequency(
    texts: DataFrame, vocabulary: Sequence[str], max_stride: int
) -> Column:
    """Return the template tokens in ascending order of corpus frequency."""
    hits = texts.select(F.inline("stretches")).select("first", F.inline("hits"))
    counts = dict(
        hits.filter(f"place < first + {max_stride}").groupBy("token").count().collect()
    )
    return F.lit(sorted(vocabulary, key=lambda token: counts.get(token, 0))).cast(
        "array<string>"
    )


def _build_token_blocks(
    texts: DataFrame, templates: Sequence[Row], order: Column, max_stride: int
) -> DataFrame:
    """Build blocks per ``stride``, with ``tokens`` rarest first and minimum overlap ``fewest``."""
    min_overlaps = {
        row.stride: row.needed for row in sorted(templates, key=lambda row: -row.needed)
    }
    block_specs = F.arrays_zip(F.lit([*min_overlaps]), F.lit([*min_overlaps.values()]))
    block_specs = block_specs.cast("array<struct<stride: int, fewest: int>>")
    segment_start = F.col("first")
    start = F.col("start")
    stride = F.col("stride")

    def get_block_starts(position: Column) -> Column:
        return F.array(
            position - position % stride - stride, position - position % stride
        )

    starts = F.array_distinct(F.flatten(F.transform("hits.place", get_block_starts)))
    starts_in_segment = F.filter(
        starts,
        lambda start: start.between(segment_start, segment_start + max_stride - 1),
    )
    block_hits = F.filter(
        "hits", lambda hit: hit["place"].between(start, start + 2 * stride - 1)
    )
    # array_intersect preserves the order of its first argument, so tokens are sorted rarest first.
    return (
        texts.select("digest", F.inline("stretches"))
        .filter(
            F.size(F.array_distinct("hits.token"))
            >= min(min_overlaps.values(), default=1)
        )
        .withColumn("order", F.array_intersect(order, "hits.token"))
        .select(
            "*",
            F.inline(
                F.filter(block_specs, lambda spec: spec["fewest"] <= F.size("order"))
            ),
        )
        .withColumn("start", F.explode(starts_in_segment))
        .withColumn("tokens", F.array_intersect("order", block_hits["token"]))
    )


def _prefix(tokens_col: str, min_overlap_col: str) -> Column:
    """Explode the prefix tokens with their positions. Any matching set must share at least one."""
    return F.posexplode(
        F.slice(
            tokens_col,
            1,
            F.expr(f"greatest(size({tokens_col}) - {min_overlap_col} + 1, 0)"),
        )
    )


def _match_templates(
    blocks: DataFrame, templates: DataFrame, order: Column
) -> DataFrame:
    """Return the matches per distinct text, with ``shared`` tokens. Templates are broadcast."""
    index = templates.withColumn("template", F.array_intersect(order, "template"))
    index = index.select(
        "*", _prefix("template", "needed").alias("template_place", "token")
    )
    probes = blocks.select("*", _prefix("tokens", "fewest").alias("place", "token"))

    min_overlap = F.col("needed")
    shared_tokens = F.array_intersect("template", "tokens")
    length_filter = F.size("tokens") >= min_overlap
    positional_filter = F.size("tokens") - F.col("place") >= min_overlap
    return (
        probes.join(F.broadcast(index), ["stride", "token"])
        .filter(
            length_filter & positional_filter & (F.size(shared_tokens) >= min_overlap)
        )
        .select(
            "digest",
            F.col("start").cast("long").alias("start"),
            (F.col("start") + 2 * F.col("stride")).alias("end"),
            "label",
            shared_tokens.alias("shared"),
            (F.size(shared_tokens) / F.size("template")).alias("containment"),
        )
        .distinct()
    )


def _resolve_notices(matches: DataFrame, max_stride: int) -> DataFrame:
    """Flag superseded matches and collect the ``notices`` of each text that has a match."""
    n_shared = F.size("shared")
    containment = F.col("containment")

    def is_superseded_by(other: Column) -> Column:
        overlap = F.size(F.array_intersect("shared", other["shared"]))
        is_strict_superset = (overlap == n_shared) & (
            F.size(other["shared"]) > n_shared
        )
        has_equal_containment = other["containment"] == containment
        return (
            (other["label"] != F.col("label"))
            & (F.greatest(other["start"], "start") < F.least(other["end"], "end"))
            & (2 * overlap >= F.least(n_shared, F.size(other["shared"])))
            & (
                (other["containment"] > containment)
                | (has_equal_containment & is_strict_superset)
            )
        )

    window = (
        Window.partitionBy("digest")
        .orderBy("start")
        .rangeBetween(-2 * max_stride, 2 * max_stride)
    )
    nearby_matches = F.collect_list(
        F.struct("start", "end", "label", "shared", containment)
    ).over(window)
    notice = F.struct("start", "label", containment, "outdone")
    return (
        matches.withColumn("rivals", nearby_matches)
        .withColumn("outdone", F.exists("rivals", is_superseded_by))
        .groupBy("digest")
        .agg(F.sort_array(F.collect_set(notice)).alias("notices"))
    )
