"""Column expressions that normalise, tokenise and hash text."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def _escape_for_char_class(characters: str) -> str:
    """Escape characters for a regex class. Java tests a list by lookup, 10x faster than ranges."""
    return "".join(f"\\x{ord(character):02x}" for character in characters)


WHITESPACE = _escape_for_char_class(string.whitespace)
NON_ALPHANUMERIC_ASCII = _escape_for_char_class(
    "".join(c for c in map(chr, range(128)) if not c.isalnum())
)


def null_to_empty(column_name: str = "text") -> Column:
    """Replace nulls in a string column with the empty string."""
    return F.coalesce(F.col(column_name), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z, so that results do not depend on the Unicode version."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def word_count(text: Column, separators: str = WHITESPACE) -> Column:
    """Count the words delimited by ``separators``."""
    return F.regexp_count(text, F.lit(f"[^{separators}]+")).cast("long")


def normalized_words(text: Column) -> Column:
    """Lowercase A-Z and split the text into words on non-alphanumeric ASCII characters."""
    return F.array_remove(
        F.split(ascii_lower(text), f"[{NON_ALPHANUMERIC_ASCII}]+"), ""
    )


def text_digest(text: Column) -> Column:
    """Return a 128-bit digest of the text, for use as a shuffle or join key."""
    return F.substring(F.unhex(F.sha2(text, 256)), 1, 16)
