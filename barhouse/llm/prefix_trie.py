"""Build a trie of conversation prefixes and compute the tokens that prefix sharing would save.

1. Each conversation becomes a path with a 128-bit hash per prefix. The text is then dropped.
2. Paths are range-partitioned and sorted, which avoids skew even when all conversations share a
   prompt or one conversation has many duplicates.
3. Each bounded-size range is inserted into a z-fast trie, whose edges are expanded into one node
   per turn. Only a range's first and last paths can share nodes with other ranges.
4. Steps 2 and 3 repeat on those boundary paths until the remainder fits in a single range.

Long conversations are split into chunks of ``piece_turns`` turns. Each chunk is a separate path,
rooted at the prefix that precedes it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from barhouse.llm import trie_ranges
from barhouse.llm.tables import union_all, materialize
from barhouse.llm.text import text_digest
from barhouse.llm.turns import (
    CHUNK_KEY,
    ChunkSize,
    collect_chunks,
    normalize_turns,
    split_long_conversations,
)
from barhouse.operators.skew import salted_join

_HASH_COLUMNS = ("high", "low")
_SUBTREE_COLUMNS = ("n_children", "n_leaves", "saved_tokens")

# A range fits this many maximum-length paths and emits two boundary paths, so levels shrink fast.
_PIECES_PER_RANGE = 64


@dataclass(frozen=True)
class PrefixTrie:
    """``nodes`` has one row per distinct prefix of turns, starting with the root at ``depth`` 0.

    A node's members are the conversations with that prefix. ``conv_id`` is the smallest member, so
    its first ``depth`` turns give the prefix, and ``parent_conv_id`` is the parent's. ``n_convs``
    counts members and ``n_children`` counts children. Over the subtree, including the node itself,
    ``n_leaves`` counts leaf nodes, and ``saved_tokens`` sums the tokens of each node's last turn
    multiplied by that node's ``n_convs - 1``.

    ``ends`` maps each ``conv_id`` to its terminal ``node``.
    """

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    tokens: Column | None = None,
    piece_turns: int = ChunkSize.turns,
) -> PrefixTrie:
    """Build the prefix trie, treating turns with the same role and text as equal.

    ``conversations`` may supply additional IDs in ``conv_id``; those without turns end at the root.
    ``tokens`` is the size of a turn and defaults to its text length in UTF-8 bytes. It must depend
    only on role and text, and null counts as 0. ``piece_turns`` does not affect the result.

    Ties on turn number are broken by role and then by the SHA-256 of the text. With no
    conversations the trie has no root. For the handling of nulls, duplicates and other columns, see
    :mod:`barhouse.llm.turns`.
    """
    tokens = F.zeroifnull(F.octet_length("text") if tokens is None else tokens).cast(
        "long"
    )
    rows = normalize_turns(turns, tokens.alias("tokens")).withColumn(
        "text", text_digest(F.col("text"))
    )
    range_steps = _PIECES_PER_RANGE * (piece_turns + 1)

    unsplit, split = split_long_conversations(rows, ChunkSize(piece_turns), F.lit(0))
    chunks = _hashed(unsplit)
    if conversations is not None:
        chunks = chunks.unionByName(_empty_conversations(conversations, rows))
    paths = _pieces_to_paths(
        chunks.withColumns(dict.fromkeys(_HASH_COLUMNS, F.lit(0).cast("long")))
    )
    paths = paths.withColumns(
        {"is_last": F.lit(True), **dict.fromkeys(_SUBTREE_COLUMNS, F.lit(0))}
    )
    if split is not None:
        paths = paths.unionByName(
            _build_long_paths(materialize(_hashed(split)), range_steps)
        )
    paths = materialize(_attach_conversations(paths))

    # A single task cannot finalize a parent that is on a range boundary or ends an earlier chunk.
    levels = [
        level.where("depth > start OR depth = 0")
        for level in _build_levels(paths, range_steps)
    ]
    chunk_ends = (
        [] if split is None else [levels[0].where(f"depth - start = {piece_turns}")]
    )
    parents = union_all(levels[1:] + chunk_ends).selectExpr(
        "node AS parent", "conv_id AS smallest"
    )
    nodes = salted_join(union_all(levels), parents, ["parent"], "left")
    parent_conv_id = F.coalesce("smallest", "parent_conv_id").alias("parent_conv_id")
    end_node = F.element_at("steps", -1).dropFields("tokens").alias("node")
    return PrefixTrie(
        nodes.select(
            "conv_id", "depth", parent_conv_id, "n_convs", *_SUBTREE_COLUMNS, "node"
        ),
        paths.where("is_last").select("conv_id", end_node),
    )


def _hashed(rows: DataFrame) -> DataFrame:
    """Collect rows into chunks whose ``turns`` hold the cumulative XOR of the chunk's turn hashes.

    Each turn is hashed with its depth, so order matters but chunks can still be hashed in parallel.
    """
    turn_window = Window.partitionBy(*CHUNK_KEY).orderBy("turn", "role", "text")
    running_window = turn_window.orderBy("depth").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    numbered = rows.withColumn(
        "depth", F.col("start") + F.row_number().over(turn_window)
    )
    hashes = {
        name: F.bit_xor(F.xxhash64(F.lit(name), "depth", "role", "text")).over(
            running_window
        )
        for name in _HASH_COLUMNS
    }
    chunks = collect_chunks(
        numbered.withColumns(hashes), "depth", *_HASH_COLUMNS, "tokens"
    )
    turns = F.transform("turns", lambda turn: turn.dropFields("depth"))
    return chunks.select("conv_id", "start", turns.alias("turns"))


def _empty_conversations(conversations: DataFrame, rows: DataFrame) -> DataFrame:
    ids = (
        conversations.select(F.col("conv_id").cast("long").alias("conv_id"))
        .dropna()
        .distinct()
    )
    empty_convs = ids.join(rows.select("conv_id").distinct(), "conv_id", "left_anti")
    return empty_convs.withColumns({"start": F.lit(0), "turns": F.array()})


def _pieces_to_paths(chunks: DataFrame) -> DataFrame:
    """Build each chunk's ``steps``: the root hash from ``high`` and ``low``, then its turns."""

    def to_step(turn: Column) -> Column:
        hash_cols = (
            F.col(name).bitwiseXOR(turn[name]).alias(name) for name in _HASH_COLUMNS
        )
        return F.struct(*hash_cols, turn["tokens"].alias("tokens"))

    root = F.struct(*_HASH_COLUMNS, F.lit(0).cast("long").alias("tokens"))
    steps = F.concat(F.array(root), F.transform("turns", to_step))
    return chunks.select("conv_id", "start", steps.alias("steps"))


def _attach_conversations(paths: DataFrame) -> DataFrame:
    """Attach each path's conversation and subtree statistics to its last step."""
    payload = F.struct(
        (F.size("steps") - 1).cast("long").alias("step"),
        "conv_id",
        F.lit(1).cast("long").alias("n_convs"),
        *(F.col(name).cast("long").alias(name) for name in _SUBTREE_COLUMNS),
    )
    return paths.withColumn("loads", F.array(payload)).drop(*_SUBTREE_COLUMNS)


def _build_long_paths(chunks: DataFrame, range_steps: int) -> DataFrame:
    """Build chunk paths for long conversations, each with its share of the subtrie statistics.

    The subtries below the chunks are built separately first. Each is attributed to its smallest
    member, so it is counted by every earlier chunk of that conversation and by no other chunk.
    """
    chunk_window = Window.partitionBy("conv_id").orderBy("start")
    preceding = chunk_window.rowsBetween(Window.unboundedPreceding, -1)
    roots = chunks.select(
        "conv_id",
        "start",
        *(
            F.zeroifnull(
                F.bit_xor(F.element_at("turns", -1)[name]).over(preceding)
            ).alias(name)
            for name in _HASH_COLUMNS
        ),
    )
    join_keys = ["conv_id", "start"]
    paths = materialize(_pieces_to_paths(chunks.join(materialize(roots), join_keys)))

    subtrie_paths = _attach_conversations(
        paths.where("start > 0").withColumns(dict.fromkeys(_SUBTREE_COLUMNS, F.lit(0)))
    )
    subtries = (
        union_all(_build_levels(subtrie_paths, range_steps))
        .where("depth = start")
        .select(*join_keys, *_SUBTREE_COLUMNS)
    )
    following = preceding.orderBy(F.desc("start"))
    n_children = F.zeroifnull(F.lead("n_children").over(chunk_window))
    # Each subtrie replaces one leaf, unless it is attached directly to this chunk, which has none.
    n_leaves = F.zeroifnull(F.sum(F.col("n_leaves") - 1).over(following)) + (
        n_children > 0
    ).cast("int")
    subtree_stats = (
        paths.select(*join_keys)
        .join(subtries, join_keys, "left")
        .select(
            *join_keys,
            F.lead("start").over(chunk_window).isNull().alias("is_last"),
            n_children.alias("n_children"),
            n_leaves.alias("n_leaves"),
            F.zeroifnull(F.sum("saved_tokens").over(following)).alias("saved_tokens"),
        )
    )
    return paths.join(materialize(subtree_stats), join_keys)


def _build_levels(paths: DataFrame, range_steps: int) -> list[DataFrame]:
    """Return the nodes finalized at each level. Levels after the first hold only boundary nodes."""
    schema = from_arrow_schema(trie_ranges.BUILD_OUTPUT_SCHEMA)
    sort_keys = ("steps", "conv_id")
    build = partial(trie_ranges.build_ranges, range_steps=range_steps)
    partitioned = paths.select("conv_id", "start", "steps", "loads").repartitionByRange(
        *sort_keys
    )
    levels = []
    while True:
        levels.append(
            materialize(
                partitioned.sortWithinPartitions(*sort_keys).mapInArrow(build, schema)
            )
        )
        boundary_paths = levels[-1].where(F.isnotnull("border")).select("border.*")
        n_steps = boundary_paths.agg(F.zeroifnull(F.sum(F.size("steps")))).first()[0]
        if n_steps <= range_steps:
            break
        partitioned = boundary_paths.repartitionByRange(
            math.ceil(n_steps / range_steps), *sort_keys
        )
    levels.append(
        materialize(
            boundary_paths.repartition(1).mapInArrow(trie_ranges.build_top, schema)
        )
    )
    return [
        level.where(F.isnotnull("finished")).select("finished.*") for level in levels
    ]
