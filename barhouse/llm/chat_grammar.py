"""Executor-side chat formatting: a template parser and a renderer with round-trip validation."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count, permutations
from typing import NamedTuple

Turn = tuple[str, str]


class MalformedChat(ValueError):
    """Raised when a text does not match its chat template."""


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``open_turn``, role, ``open_text``, text, ``close_turn``, ``after_turn``.

    Within a role or text, ``escape`` makes the next character literal. ``reserved`` strings are not
    delimiters, but must also be escaped because a tokenizer would treat them as special tokens.
    """

    open_turn: str = "### "
    open_text: str = ": "
    close_turn: str = "</turn>"
    after_turn: str = "\n"
    escape: str = "\\"
    reserved: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        control_strings = (
            self.open_turn,
            self.open_text,
            self.close_turn,
            *self.reserved,
        )
        if len(self.escape) != 1 or any(
            self.escape in control for control in control_strings
        ):
            raise ValueError(
                "The escape must be one character that no control string holds."
            )
        if any(
            control.startswith(prefix)
            for control, prefix in permutations(control_strings, 2)
        ):
            raise ValueError("No control string may be empty or the start of another.")


CHATML = ChatTemplate("<|im_start|>", "\n", "<|im_end|>", reserved=("<|endoftext|>",))


class RenderedChat(NamedTuple):
    """A formatted text, the span of each turn's content, and the number of escape passes."""

    text: str
    spans: list[tuple[int, int]]
    escape_passes: int


class _FieldSyntax:
    """Role or text field syntax: content up to ``terminator``, with no other control strings."""

    def __init__(self, template: ChatTemplate, terminator: str) -> None:
        self._escape = template.escape
        self._terminator = terminator
        control_strings = {
            terminator,
            template.open_turn,
            template.close_turn,
            *template.reserved,
        }
        patterns = [
            f"{re.escape(self._escape)}(.)",
            *map(re.escape, sorted(control_strings)),
        ]
        self._tokens = re.compile("|".join(patterns), re.DOTALL)

    def read(self, text: str, pos: int) -> tuple[str, int]:
        """Return the unescaped content starting at ``pos`` and the offset after its terminator."""
        parts = []
        for token in self._tokens.finditer(text, pos):
            parts.append(text[pos : token.start()])
            if token[0] == self._terminator:
                return "".join(parts), token.end()
            if token[1] is None:
                raise MalformedChat(f"stray {token[0]!r} at {token.start()}")
            parts.append(token[1])
            pos = token.end()
        raise MalformedChat(f"{self._terminator!r} is missing at the end")

    def write(self, content: str, escape_positions: Sequence[int]) -> str:
        """Return ``content`` with an escape character inserted at each of ``escape_positions``."""
        bounds = zip([0, *escape_positions], [*escape_positions, None])
        return (
            self._escape.join(content[start:end] for start, end in bounds)
            if escape_positions
            else content
        )

    def widen(self, content: str, escape_positions: Sequence[int]) -> list[int]:
        """Add an escape position for each token the parser would wrongly match in the content.

        A control string is escaped before its last character so tokenizers cannot match it either.
        """
        rendered = self.write(content, escape_positions)
        positions = set(escape_positions)
        rendered_positions = [
            position + shift for shift, position in enumerate(escape_positions)
        ]
        for token in self._tokens.finditer(rendered + self._terminator):
            if token.start() < len(rendered):
                pos = (
                    min(token.end(), len(rendered)) - 1
                    if token[1] is None
                    else token.start()
                )
                positions.add(pos - bisect_left(rendered_positions, pos))
        return sorted(positions)


class ChatGrammar:
    """Parses and renders conversations using one template."""

    def __init__(self, template: ChatTemplate) -> None:
        self._template = template
        self._role = _FieldSyntax(template, template.open_text)
        self._text = _FieldSyntax(template, template.close_turn)

    def parse(self, text: str) -> list[Turn]:
        """Parse each turn's role and text in one pass. Raises :class:`MalformedChat` if invalid."""

        def consume(marker: str, pos: int) -> int:
            if not text.startswith(marker, pos):
                raise MalformedChat(f"{marker!r} is missing at {pos}")
            return pos + len(marker)

        turns, pos = [], 0
        while pos < len(text):
            role, pos = self._role.read(text, consume(self._template.open_turn, pos))
            content, pos = self._text.read(text, pos)
            pos = consume(self._template.after_turn, pos)
            turns.append((role, content))
        return turns

    def unescape(self, rendered: str) -> str:
        """Recover a turn's original text from its rendered content."""
        return self._text.read(rendered + self._template.close_turn, 0)[0]

    def render(self, turns: list[Turn]) -> RenderedChat:
        """Render the turns, escaping conflicts until the result round-trips through the parser.

        Escaping one conflict can expose another. The loop terminates because each pass escapes at
        least the first conflict, and fully escaped content has none.
        """
        escape_positions: list[tuple[Sequence[int], Sequence[int]]] = [((), ())] * len(
            turns
        )
        for escape_passes in count():
            text, spans = self._write(turns, escape_positions)
            if self._reads_as(text, turns):
                return RenderedChat(text, spans, escape_passes)
            escape_positions = [
                (
                    self._role.widen(role, role_escapes),
                    self._text.widen(content, text_escapes),
                )
                for (role, content), (role_escapes, text_escapes) in zip(
                    turns, escape_positions
                )
            ]

    def _reads_as(self, text: str, turns: list[Turn]) -> bool:
        try:
            return self.parse(text) == turns
        except MalformedChat:
            return False

    def _write(
        self,
        turns: list[Turn],
        escape_positions: list[tuple[Sequence[int], Sequence[int]]],
    ) -> tuple[str, list[tuple[int, int]]]:
        template = self._template
        parts = []
        spans = []
        pos = 0
        suffix = template.close_turn + template.after_turn
        for (role, content), (role_escapes, text_escapes) in zip(
            turns, escape_positions
        ):
            prefix = (
                template.open_turn
                + self._role.write(role, role_escapes)
                + template.open_text
            )
            body = self._text.write(content, text_escapes)
            parts += prefix, body, suffix
            spans.append((pos + len(prefix), pos + len(prefix) + len(body)))
            pos = spans[-1][1] + len(suffix)
        return "".join(parts), spans
