"""Executor-side helpers that extract phrases and search for them with an Aho-Corasick automaton.

A phrase is its words with one space before, between and after them. Texts are processed as bytes
and passed to the automaton as Latin-1, so decoding never fails.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa

from barhouse.llm.batches import Batches, chunk_batches
from barhouse.llm.recurrences import first_word_position

PHRASE_SCHEMA = "doc_id long, witness long, phrases binary"
REMOVAL_SCHEMA = """
    n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>,
    kept_text string
"""

# An automaton has roughly one state per byte of repeated text in its shard.
_SHARD_BYTES = 2**18

_PHRASE_ARROW_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "witness": pa.int64(), "phrases": pa.binary()}
)
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_WORD_AND_SPACE = re.compile(rb"\S+\s*")

Span = tuple[int, int]


def _texts(chunk: pa.RecordBatch) -> list[bytes]:
    return chunk["text"].cast(pa.large_binary()).to_pylist()


def _join_and_pad_words(words: list[bytes]) -> bytes:
    return b" %b " % b" ".join(words)


def cut(batches: Batches, width: int) -> Batches:
    """Extract each source document's ``wanted`` word windows for later documents, one per line."""
    for chunk in chunk_batches(batches):
        rows = []
        source_ids = chunk["doc_id"].to_pylist()
        request_lists = chunk["wanted"].to_pylist()
        for source_id, text, requests in zip(source_ids, _texts(chunk), request_lists):
            words, first_position = text.split(), first_word_position(text)
            for request in requests:
                starts = (position - first_position for position in request["places"])
                phrases = b"\n".join(
                    _join_and_pad_words(words[start : start + width])
                    for start in starts
                    if 0 <= start <= len(words) - width
                )
                rows.append(
                    {
                        "doc_id": request["doc_id"],
                        "witness": source_id,
                        "phrases": phrases,
                    }
                )
        yield pa.RecordBatch.from_pylist(rows, _PHRASE_ARROW_SCHEMA)


def _build_automaton(phrase_lists: pa.ListArray) -> ahocorasick.Automaton:
    """Build an automaton mapping each phrase to the smallest document ID known to contain it."""
    automaton = ahocorasick.Automaton()
    for entry in sorted(
        phrase_lists.flatten().to_pylist(), key=lambda entry: -entry["witness"]
    ):
        for phrase in entry["phrases"].decode("latin-1").split("\n"):
            automaton.add_word(phrase, entry["witness"])
    automaton.make_automaton()
    return automaton


def _occurrence_ends(
    automaton: ahocorasick.Automaton, words: list[bytes], doc_id: int | None
) -> Iterator[int]:
    """Yield the exclusive end word offset of each match of an earlier document's phrase."""
    if doc_id is None or not len(automaton):
        return
    line = _join_and_pad_words(words).decode("latin-1")
    char_offset, word_offset = 1, 0
    for match_end, source_id in automaton.iter(line):
        if source_id < doc_id:
            char_offset, word_offset = match_end + 1, word_offset + line.count(
                " ", char_offset, match_end + 1
            )
            yield word_offset


def _merge_spans(ends: Iterator[int], width: int) -> list[Span]:
    spans: list[Span] = []
    for end in ends:
        start = spans.pop()[0] if spans and spans[-1][1] >= end - width else end - width
        spans.append((start, end))
    return spans


def _remove_spans(text: bytes, spans: list[Span]) -> bytes:
    if not spans:
        return text
    tokens = _WORD_AND_SPACE.findall(text)
    retained = [text[: len(text) - len(text.lstrip())]]
    cursor = 0
    for start, end in spans:
        retained += tokens[cursor:start]
        cursor = end
    return b"".join(retained + tokens[cursor:])


def locate(batches: Batches, width: int) -> Batches:
    """Find and remove ``sought`` phrases seen in earlier documents, with an automaton per shard."""
    for shard in chunk_batches(batches, _SHARD_BYTES):
        automaton = _build_automaton(shard["sought"])
        word_counts, removed_spans, cleaned_texts = [], [], []
        for doc_id, text in zip(shard["doc_id"].to_pylist(), _texts(shard)):
            words = text.split()
            spans = _merge_spans(_occurrence_ends(automaton, words, doc_id), width)
            word_counts.append(len(words))
            removed_spans.append(spans)
            cleaned_texts.append(_remove_spans(text, spans))
        yield pa.record_batch(
            {
                "row": shard["row"],
                "n_words": word_counts,
                "n_removed": [
                    sum(end - start for start, end in spans) for spans in removed_spans
                ],
                "removed_spans": pa.array(removed_spans, _SPANS_TYPE),
                "kept_text": pa.array(cleaned_texts, pa.binary()).view(pa.string()),
            }
        )
