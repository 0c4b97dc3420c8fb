"""Format conversations as training texts with a loss mask, and parse them back into turns.

Each task validates its rendered texts with a round trip through the template's parser, so
message content cannot be mistaken for a turn delimiter.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from barhouse.llm.batches import Batches, chunk_batches
from barhouse.llm.chat_grammar import ChatGrammar, ChatTemplate, MalformedChat
from barhouse.llm.tables import pack_rows, unpack_rows
from barhouse.llm.text import null_to_empty
from barhouse.llm.turns import (
    CHUNK_KEY,
    ChunkSize,
    collect_chunks,
    normalize_turns,
    split_long_conversations,
)

_FORMATTED_SCHEMA = pa.schema(
    {
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "escape_passes": pa.int32(),
    }
)
_PARSED_SCHEMA = pa.schema(
    {
        "turns": pa.list_(pa.struct({"role": pa.string(), "text": pa.string()})),
        "loss_text": pa.string(),
        "problem": pa.string(),
    }
)


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Collection[str] = ("assistant",),
    size: ChunkSize = ChunkSize(),
) -> DataFrame:
    """Return one row per conversation chunk, with its formatted ``text`` and ``loss_spans``.

    Spans cover the content of ``loss_roles`` turns, including escapes, as zero-based code point
    offsets from ``start`` to ``end`` (exclusive). ``escape_passes`` is 0 if nothing was escaped.
    A conversation that exceeds ``size`` is split at turn boundaries; concatenating its chunks in
    ``start`` order gives the same text as formatting it unsplit.

    Ties on turn number are broken by role and then text, and empty turns are rendered normally.
    See :mod:`barhouse.llm.turns` for the handling of nulls, duplicates and extra columns.
    """
    unsplit_df, split_df = split_long_conversations(
        normalize_turns(turns), size, F.octet_length("text")
    )
    combined_df = (
        unsplit_df
        if split_df is None
        else unsplit_df.unionByName(split_df.drop("position"))
    )
    chunks_df = collect_chunks(combined_df, "turn", "role", "text")
    schema = StructType(
        [*chunks_df.select(*CHUNK_KEY).schema, *from_arrow_schema(_FORMATTED_SCHEMA)]
    )
    return chunks_df.mapInArrow(
        partial(_render, template=template, loss_roles=loss_roles), schema
    )


def parse_chats(
    chats_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Replace each formatted ``text`` with its parsed ``turns`` and ``loss_text``.

    ``loss_text`` concatenates the unescaped content of ``loss_spans``. For malformed text, both are
    null and ``problem`` gives the error location. Null texts and spans are treated as empty.
    """
    packed_df = pack_rows(
        chats_df,
        text=F.make_valid_utf8(null_to_empty()),
        spans=F.array_compact("loss_spans"),
    )
    packed_df = packed_df.withColumn("row", F.col("row").dropFields("text"))
    schema = StructType([packed_df.schema["row"], *from_arrow_schema(_PARSED_SCHEMA)])
    return unpack_rows(
        packed_df.mapInArrow(partial(_read, template=template), schema),
        *_PARSED_SCHEMA.names,
    )


def _append_columns(
    batch: pa.RecordBatch, rows: list[tuple], schema: pa.Schema
) -> pa.RecordBatch:
    new_columns = pa.array(rows, pa.struct(schema)).flatten()
    return pa.record_batch(
        [*batch.columns, *new_columns], [*batch.schema.names, *schema.names]
    )


def _render(
    batches: Batches, template: ChatTemplate, loss_roles: Collection[str]
) -> Batches:
    grammar = ChatGrammar(template)
    for batch in batches:
        flat_turns, rows = batch["turns"].flatten(), []
        all_turns = zip(
            flat_turns.field("role").to_pylist(), flat_turns.field("text").to_pylist()
        )
        for turn_count in batch["turns"].value_lengths().to_pylist():
            turns = list(islice(all_turns, turn_count))
            text, spans, escape_passes = grammar.render(turns)
            loss_spans = [
                span for span, (role, _) in zip(spans, turns) if role in loss_roles
            ]
            rows.append((text, loss_spans, escape_passes))
        yield _append_columns(batch.drop_columns("turns"), rows, _FORMATTED_SCHEMA)


def _read(batches: Batches, template: ChatTemplate) -> Batches:
    grammar = ChatGrammar(template)
    for chunk in chunk_batches(batches):
        rows = []
        for text, spans in zip(chunk["text"].to_pylist(), chunk["spans"].to_pylist()):
            span_texts = (text[span["start"] : span["end"]] for span in spans or ())
            try:
                rows.append(
                    (
                        grammar.parse(text),
                        "".join(map(grammar.unescape, span_texts)),
                        None,
                    )
                )
            except MalformedChat as error:
                rows.append((None, None, str(error)))
        yield _append_columns(chunk.select(["row"]), rows, _PARSED_SCHEMA)
