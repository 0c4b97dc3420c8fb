"""Repair conversations into an optional system turn followed by user/assistant turn pairs.

Spark classifies each turn's fault and encodes the turn as one symbol. Only the symbols are sent to
Python, where :mod:`barhouse.llm.edit_plans` chooses the edits that Spark then applies to the texts.

Chunks of a long conversation are planned in parallel, with the same result as planning it unsplit.
Each chunk is summarised as a cost matrix, and only these matrices are combined sequentially.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from barhouse.llm.edit_plans import (
    EMPTY,
    FORCED_DELETE,
    EditCosts,
    EditPlanner,
    propagate_cost_to_go,
)
from barhouse.llm.tables import materialize
from barhouse.llm.text import text_digest
from barhouse.llm.turns import (
    CHUNK_KEY,
    ChunkSize,
    collect_chunks,
    normalize_turns,
    split_long_conversations,
)
from barhouse.operators.skew import salted_join

FAULTS = BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

_WHITESPACE = " \t\n\x0b\x0c\r"
_SENTENCE_ENDS = (".", "!", "?")
_VALID_TRANSITION_PATTERN = "s(?=u)|u(?=a)|a(?=u)"

_COST_TO_GO_TYPE = pa.list_(pa.float64())
_PLAN_TYPE = pa.struct(
    {
        "cost": pa.int64(),
        "audit": pa.string(),
        "sources": pa.list_(pa.int32()),
        "roles": pa.list_(pa.string()),
    }
)


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), size: ChunkSize = ChunkSize()
) -> DataFrame:
    """Return one row per conversation chunk, with its fault counts and repaired ``turns``.

    Only a turn's first fault is counted: ``blank`` if it is all ASCII whitespace, ``duplicate`` if
    its role and text appeared earlier, ``truncated`` if it does not end in ``.``, ``!`` or ``?``.
    ``gaps`` counts missing turn numbers, and ``illegal`` counts invalid role transitions between
    adjacent turns. Roles are identified by their first letter.

    Blank and duplicate turns are deleted. Other turns are kept, assigned the expected role or
    deleted, and empty turns are inserted, to minimise total ``cost``. ``audit`` has one letter per
    edit (Keep, Rerole, Delete, Insert); on a cost tie, the alphabetically first audit is chosen.
    ``source_turn`` holds a repaired turn's original number, or null if it was inserted.

    Ties on turn number are broken by role and then text. For nulls, duplicates and extra columns,
    see :mod:`barhouse.llm.turns`. ``size`` affects only the chunk boundaries.
    """
    planner = EditPlanner(costs)
    unsplit_df, split_df = split_long_conversations(
        normalize_turns(turns), size, F.octet_length("text")
    )
    chunks_df = _group_into_encoded_pieces(
        _flag_duplicates_by_window(unsplit_df)
    ).withColumns(
        {
            "previous": F.array().cast("array<struct<turn: long, kind: string>>"),
            "outlook": F.lit(None).cast("array<double>"),
            "entry": F.lit(EMPTY),
        }
    )
    if split_df is not None:
        split_chunks_df = materialize(
            _group_into_encoded_pieces(_flag_duplicates_by_join(split_df))
        )
        chunks_df = chunks_df.unionByName(
            split_chunks_df.join(
                _compute_piece_context(split_chunks_df, planner), ["conv_id", "start"]
            )
        )

    faults = F.col("turns.fault")
    turn_metadata = F.concat("previous", "turns.outline")
    role_codes = F.array_join(turn_metadata["kind"], "")
    invalid_transitions = (
        F.length(role_codes)
        - 1
        - F.regexp_count(role_codes, F.lit(_VALID_TRANSITION_PATTERN))
    )
    plan = _make_cached_udf(planner.plan, _PLAN_TYPE)("symbols", "entry", "outlook")
    return chunks_df.withColumn("plan", plan).select(
        *CHUNK_KEY,
        _count_gaps(turn_metadata["turn"]).alias("gaps"),
        *(_count_occurrences(faults, fault).alias(fault) for fault in FAULTS),
        invalid_transitions.cast("long").alias("illegal"),
        "plan.cost",
        "plan.audit",
        F.zip_with("plan.sources", "plan.roles", _build_repaired_turn).alias("turns"),
    )


def repair_report(chunks_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate chunks into per-conversation counts, cost and audit, plus any ``extra_aggs``.

    ``gaps`` is null if it overflows a 64-bit integer.
    """
    audits = F.sort_array(F.collect_list(F.struct("start", "audit")))["audit"]
    return chunks_df.groupBy("conv_id").agg(
        F.sum("gaps").try_cast("long").alias("gaps"),
        *(F.sum(name).alias(name) for name in (*FAULTS, "illegal", "cost")),
        F.array_join(audits, "").alias("audit"),
        *extra_aggs,
    )


def repaired_turns(chunks_df: DataFrame) -> DataFrame:
    """Explode materialized chunks into turns numbered from 0, each with its ``source_turn``."""
    turn_count = F.size("turns")
    running_total = F.sum(turn_count).over(
        Window.partitionBy("conv_id").orderBy("start")
    )
    offsets_df = materialize(
        chunks_df.where("NOT is_whole").select(
            *CHUNK_KEY, (running_total - turn_count).alias("offset")
        )
    )
    turn_number = (F.zeroifnull("offset") + F.col("place")).alias("turn")
    return (
        salted_join(chunks_df, offsets_df, CHUNK_KEY, "left")
        .select("conv_id", "offset", F.posexplode("turns").alias("place", "repaired"))
        .select("conv_id", turn_number, "repaired.*")
    )


def _flag_duplicates_by_window(df: DataFrame) -> DataFrame:
    message = F.struct("role", "text")
    previous_message = F.lag(message).over(
        Window.partitionBy("conv_id").orderBy("role", "text", "turn")
    )
    return df.withColumn("is_repeat", message.eqNullSafe(previous_message))


def _flag_duplicates_by_join(df: DataFrame) -> DataFrame:
    join_keys = ["conv_id", "role", "digest"]
    df = df.withColumn("digest", text_digest(F.col("text")))
    first_positions_df = materialize(
        df.groupBy(join_keys).agg(F.min("position").alias("first"))
    )
    return salted_join(df, first_positions_df, join_keys).withColumn(
        "is_repeat", F.expr("position > first")
    )


def _group_into_encoded_pieces(df: DataFrame) -> DataFrame:
    """Group turns into chunks, encoding each turn as one character of ``symbols``."""
    role_initial = F.left("role", F.lit(1))
    last_char = F.right(F.rtrim("text", F.lit(_WHITESPACE)), F.lit(1))
    role_code = F.when(role_initial.isin("s", "u", "a"), role_initial).otherwise("o")
    fault = (
        F.when(F.col("ending") == "", BLANK)
        .when(F.col("is_repeat"), DUPLICATE)
        .when(~F.col("ending").isin(*_SENTENCE_ENDS), TRUNCATED)
    )
    symbol = (
        F.when(F.isnull("fault"), F.col("kind"))
        .when(F.col("fault") == TRUNCATED, F.upper("kind"))
        .otherwise(FORCED_DELETE)
    )
    classified_df = df.withColumn("ending", last_char).withColumns(
        {"kind": role_code, "fault": fault}
    )
    turn_metadata = F.struct("turn", "kind").alias("outline")
    sort_columns = ("turn", "role", "text", "is_repeat")
    chunks_df = collect_chunks(
        classified_df, *sort_columns, "fault", turn_metadata, symbol.alias("symbol")
    )
    return chunks_df.withColumn("symbols", F.array_join("turns.symbol", ""))


def _count_occurrences(values: Column, target: str) -> Column:
    return F.size(F.filter(values, lambda value: value == target)).cast("long")


def _count_gaps(turn_numbers: Column) -> Column:
    expected_count = (
        F.array_max(turn_numbers).cast("decimal(20)") - F.array_min(turn_numbers) + 1
    )
    return F.zeroifnull(
        expected_count - F.size(F.array_distinct(F.array_compact(turn_numbers)))
    )


def _build_repaired_turn(source: Column, new_role: Column) -> Column:
    original_turn = F.get("turns", source)
    return F.struct(
        F.coalesce(new_role, original_turn["role"]).alias("role"),
        F.coalesce(original_turn["text"], F.lit("")).alias("text"),
        original_turn["turn"].alias("source_turn"),
    )


def _make_cached_udf(func: Callable, return_type: pa.DataType) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF, cached per batch because most chunks have the same symbols."""

    def evaluate_batch(*columns: pa.Array) -> pa.Array:
        cached_func = cache(func)
        values = (
            [
                tuple(value) if isinstance(value, list) else value
                for value in column.to_pylist()
            ]
            for column in columns
        )
        return pa.array(list(map(cached_func, *values)), return_type)

    # Mark the UDF nondeterministic so the optimizer does not reorder or duplicate the call.
    return F.arrow_udf(
        evaluate_batch, from_arrow_type(return_type)
    ).asNondeterministic()


def _compute_piece_context(chunks_df: DataFrame, planner: EditPlanner) -> DataFrame:
    """Compute each chunk's cost-to-go (``outlook``), ``entry`` state and ``previous`` turn."""
    join_keys = ["conv_id", "start"]
    terminal_costs = planner.last_outlook
    cost_matrix = _make_cached_udf(planner.matrix, pa.list_(_COST_TO_GO_TYPE))(
        "symbols"
    )
    cost_to_go_df = _scan_across_pieces(
        chunks_df.select(*join_keys, cost_matrix.alias("link")),
        pa.field("outlook", _COST_TO_GO_TYPE),
        lambda cost_to_go, costs: propagate_cost_to_go(
            costs, cost_to_go or terminal_costs
        ),
        initial=None,
        order="descending",
    )
    chunk_costs_df = materialize(
        chunks_df.select(*join_keys, "symbols").join(cost_to_go_df, join_keys)
    )
    exit_states = _make_cached_udf(planner.exits, pa.list_(pa.int32()))(
        "symbols", "outlook"
    )
    entry_states_df = _scan_across_pieces(
        chunk_costs_df.select(*join_keys, exit_states.alias("link")),
        pa.field("entry", pa.int32()),
        lambda state, transitions: transitions[state],
        initial=EMPTY,
        order="ascending",
    )
    last_turn = F.slice("turns.outline", -1, 1)
    previous_turn = F.lag(last_turn).over(
        Window.partitionBy("conv_id").orderBy("start")
    )
    previous_turns_df = chunks_df.select(
        *join_keys, F.coalesce(previous_turn, F.array()).alias("previous")
    )
    return materialize(
        chunk_costs_df.drop("symbols")
        .join(entry_states_df, join_keys)
        .join(previous_turns_df, join_keys)
    )


def _scan_across_pieces(
    transitions_df: DataFrame,
    output_field: pa.Field,
    func: Callable,
    initial: object,
    order: str,
) -> DataFrame:
    """Run an exclusive prefix scan with ``func`` over each conversation's chunk ``link`` values."""
    schema = pa.schema([("conv_id", pa.int64()), ("start", pa.int64()), output_field])

    def scan_conversation(conversation: pa.Table) -> pa.Table:
        chunks = conversation.sort_by([("start", order)])
        prefix_values = list(
            accumulate([initial, *chunks["link"].to_pylist()[:-1]], func)
        )
        return pa.table([chunks["conv_id"], chunks["start"], prefix_values], schema)

    return transitions_df.groupBy("conv_id").applyInArrow(
        scan_conversation, from_arrow_schema(schema)
    )
