"""Sort conversation turns and split them into chunks of bounded size.

A turns table has ``conv_id, turn, role, text``. All conversation operators follow the same rules:

- A null role or text is treated as empty, and invalid UTF-8 bytes become replacement characters.
- Rows are ordered by ``turn``, nulls first. Duplicate rows count as separate turns.
- Rows with a null ``conv_id`` belong to no conversation and are dropped.
- Other columns are ignored regardless of name, and empty input produces an empty result.

Nearly every conversation fits in one chunk. Longer ones are sorted across many tasks and split.
Each chunk is identified by its ``start``, the number of turns before it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barhouse.llm.tables import materialize
from barhouse.llm.text import null_to_empty
from barhouse.operators.ranking import position_by_range_partitions
from barhouse.operators.skew import salted_join, skew_anti_join

CHUNK_KEY = ("conv_id", "start", "is_whole")


@dataclass(frozen=True)
class ChunkSize:
    """Chunk limits: at most ``turns`` turns, and only the last may run past ``text_bytes``."""

    turns: int = 4096
    text_bytes: int = 2**22

    def __post_init__(self) -> None:
        if min(self.turns, self.text_bytes) < 1:
            raise ValueError("A piece must have room for a turn.")


def normalize_turns(turns: DataFrame, *extra_columns: Column) -> DataFrame:
    """Normalise the four turn columns, leaving only ``turn`` nullable, and add ``extra_columns``."""
    return turns.filter(F.isnotnull("conv_id")).select(
        *(F.col(name).cast("long").alias(name) for name in ("conv_id", "turn")),
        *(
            F.make_valid_utf8(null_to_empty(name)).alias(name)
            for name in ("role", "text")
        ),
        *extra_columns,
    )


def split_long_conversations(
    turns: DataFrame, size: ChunkSize, text_bytes: Column
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of single-chunk conversations, and those of longer ones (or ``None``).

    ``turns`` has ``conv_id`` followed by its sort columns. Both results gain the :data:`CHUNK_KEY`
    columns. The second is materialized and also has each row's zero-based ``position``.
    """
    is_long = (F.count("*") > size.turns) | (F.sum(text_bytes) > size.text_bytes)
    flagged = turns.groupBy("conv_id").agg(is_long.alias("is_long"))
    long_ids = materialize(flagged.filter("is_long").select("conv_id"))
    single_chunk_columns = {"start": F.lit(0).cast("long"), "is_whole": F.lit(True)}
    if long_ids.isEmpty():
        return turns.withColumns(single_chunk_columns), None

    long_convs = _with_turn_position(
        salted_join(turns, long_ids, ["conv_id"], "left_semi")
    )
    block_id = F.floor(F.col("position") / size.turns)
    block_window = Window.partitionBy("conv_id", "block").orderBy("position")
    byte_offset = F.sum(text_bytes).over(block_window) - text_bytes
    chunk_start = F.min("position").over(Window.partitionBy("conv_id", "block", "part"))
    chunks = (
        long_convs.withColumn("block", block_id)
        .withColumn("part", F.floor(byte_offset / size.text_bytes))
        .select(
            *long_convs.columns,
            chunk_start.alias("start"),
            F.lit(False).alias("is_whole"),
        )
    )
    return skew_anti_join(turns, long_ids, ["conv_id"]).withColumns(
        single_chunk_columns
    ), materialize(chunks)


def _with_turn_position(turns: DataFrame) -> DataFrame:
    """Add ``position`` using a range sort that spreads even duplicate rows across partitions."""
    rows = materialize(turns.withColumn("serial", F.monotonically_increasing_id()))
    ranked = position_by_range_partitions(rows, [], rows.columns)
    first_positions = materialize(
        ranked.groupBy("conv_id").agg(F.min("position").alias("first"))
    )
    position = (F.col("position") - F.col("first")).alias("position")
    return salted_join(ranked, first_positions, ["conv_id"]).select(
        *turns.columns, position
    )


def collect_chunks(rows: DataFrame, *fields: str | Column) -> DataFrame:
    """Aggregate to one row per chunk, with ``turns`` as a sorted array of structs of ``fields``."""
    return rows.groupBy(*CHUNK_KEY).agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias("turns")
    )


def renumber_turns(turns: DataFrame, size: ChunkSize = ChunkSize()) -> DataFrame:
    """Renumber each conversation's turns consecutively from 0, breaking ties by role, then text."""
    turns = normalize_turns(turns)
    short_convs, long_convs = split_long_conversations(turns, size, F.lit(0))
    turn_window = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = short_convs.withColumn(
        "position", F.row_number().over(turn_window).cast("long") - 1
    )
    if long_convs is not None:
        numbered = numbered.unionByName(long_convs)
    return numbered.withColumn("turn", F.col("position")).select(*turns.columns)
