"""Substring deduplication with sharded Aho-Corasick automata of repeated phrases.

1. Bucket the fingerprints of all windows to find those that also occur in an earlier document.
2. Cover each repeated passage with windows, and extract those phrases from the earlier text.
3. Stream the documents in shards. Each shard compiles an automaton of the phrases relevant to its
   documents and uses it to locate every occurrence.

Routing phrases only to the documents that need them keeps each automaton small and the work linear;
no document is scanned by another shard's automaton. Words are removed only where the automaton
matches the earlier document's actual text, so fingerprint collisions cannot cause false removals.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barhouse.llm import phrase_search, recurrences
from barhouse.llm.tables import (
    pack_rows,
    shuffle_partitions,
    materialize,
    unpack_rows,
    workspace,
)
from barhouse.llm.text import null_to_empty

_TEXT_BYTES_PER_BUCKET = 2**23


def remove_repeated_passages(docs: DataFrame, window_words: int = 13) -> DataFrame:
    """Deduplicate passages, adding ``n_words``, ``n_removed``, ``removed_spans`` and ``kept_text``.

    Words are split on ASCII whitespace and compared exactly. A word is removed if it is in a
    window of ``window_words`` words that also occurs in a document with a smaller ``doc_id``.
    Windows are matched against the original input, so the first document with a passage keeps it.
    ``removed_spans`` are zero-based word ranges from ``start`` (inclusive) to ``end`` (exclusive).
    ``kept_text`` omits those words and their trailing whitespace, and is otherwise unchanged.

    Null text is treated as empty, and text shorter than a window is unchanged. Repeats within a
    document, or between rows with the same id, are not removed. Rows with a null id are excluded
    from matching, so they keep all their words and cause no removals in other rows.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word.")
    rows = pack_rows(docs, doc_id=F.col("doc_id").cast("long"), text=null_to_empty())
    texts = rows.select("doc_id", "text").filter(F.isnotnull("doc_id"))
    with workspace(docs.sparkSession) as persist_result:
        candidates = materialize(_find_candidate_windows(texts, window_words))
        phrases = persist_result(_extract_phrases(texts, candidates, window_words))

    removal_schema = StructType.fromDDL(phrase_search.REMOVAL_SCHEMA)
    deduplicated = rows.join(phrases, "doc_id", "left").mapInArrow(
        partial(phrase_search.locate, width=window_words),
        StructType([rows.schema["row"], *removal_schema]),
    )
    return unpack_rows(deduplicated, *removal_schema.names)


def _find_candidate_windows(texts: DataFrame, width: int) -> DataFrame:
    """For each document, find the positions of the windows that later documents request from it."""
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_tasks = shuffle_partitions(texts.sparkSession)
    buckets = num_tasks * max(
        math.ceil(text_bytes / _TEXT_BYTES_PER_BUCKET / num_tasks), 1
    )
    partition_windows = partial(recurrences.scatter, width=width, buckets=buckets)
    links = (
        _route_to_buckets(
            texts.mapInArrow(partition_windows, recurrences.PACK_SCHEMA),
            recurrences.WINDOW_DTYPE,
            buckets,
        )
        # These buckets are evenly sized, so round-robin balances tasks better than hashing.
        .withColumn("task", (F.col("bucket") % num_tasks).cast("int"))
        .repartitionById(num_tasks, "task")
        .groupBy("task", "bucket")
        .applyInArrow(
            lambda windows: recurrences.link(windows, buckets), recurrences.PACK_SCHEMA
        )
    )
    by_witness = _route_to_buckets(links, recurrences.LINK_DTYPE, buckets).groupBy(
        "bucket"
    )
    return by_witness.applyInArrow(
        lambda links: recurrences.select_covering_windows(links, width),
        recurrences.REQUEST_SCHEMA,
    )


def _route_to_buckets(packs: DataFrame, kind: np.dtype, buckets: int) -> DataFrame:
    """Repartition packs until each targets one bucket. One pass handles over 100 TB of text.

    Each range is salted into as many groups as it has buckets, so a group is the size of a bucket.
    """
    if (range_size := recurrences.get_max_bucket_range(buckets)) == 1:
        return packs
    salted = packs.withColumn("share", F.pmod(F.xxhash64("pack"), F.lit(range_size)))
    repartitioned = salted.groupBy("bucket", "share").applyInArrow(
        lambda group: recurrences.relay(group, kind, range_size),
        recurrences.PACK_SCHEMA,
    )
    return _route_to_buckets(repartitioned, kind, range_size)


def _extract_phrases(texts: DataFrame, candidates: DataFrame, width: int) -> DataFrame:
    """For each document, collect the phrases to search for and the earlier document with each."""
    return (
        texts.join(candidates, "doc_id")
        .mapInArrow(
            partial(phrase_search.cut, width=width), phrase_search.PHRASE_SCHEMA
        )
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("witness", "phrases")).alias("sought"))
    )
