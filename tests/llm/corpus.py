"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tests.support import make_arrow_table, make_df

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
    "conversations": "conv_id long, turn long, role string, text string",
}

SYLLABLES = {
    "en": "th er an in ed st ing wh",
    "de": "sch ein ung ä ge er keit in",
    "fr": "é ou eau en que ment ai è",
    "es": "ción os ñ as que ado ll en",
}

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(seed: object, count: int, lang: str = "en") -> list[str]:
    rng = random.Random(str(seed))
    syllables = SYLLABLES[lang].split()
    return ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(count)]


def generate_text(seed: object, count: int, lang: str = "en") -> str:
    return " ".join(words(seed, count, lang))


def mutate_text(text: str, n_edits: int, seed: object) -> str:
    rng = random.Random(str(seed))
    tokens = text.split()
    for _ in range(n_edits):
        tokens[rng.randrange(len(tokens))] = f"x{rng.randrange(10**6)}"
    return " ".join(tokens)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_normalized(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def make_ngrams(tokens: list[str], width: int) -> list[tuple[str, ...]]:
    return [
        tuple(tokens[start : start + width]) for start in range(len(tokens) - width + 1)
    ]


def table(name: str, rows: Iterable) -> DataFrame:
    return make_df(rows, SCHEMAS[name])


def make_documents_df(rows: Iterable) -> DataFrame:
    return table("documents", rows)


def count_rows_by(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))


def write_tables(folder: Path, **tables: Iterable) -> str:
    """Write each input table to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        arrow_table = make_arrow_table(tables.get(name, ()), StructType.fromDDL(schema))
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


PASSAGE = generate_text("passage", 60)
LONG_TEXT = (
    f"{generate_text('long', 30_000)}\n{PASSAGE}\nReleased under the MIT License."
)

# Nulls in every column, blank and very long texts, duplicate rows and ids, and unusual characters.
EDGE_CASE_DOCUMENTS = [
    (-9001, PASSAGE, "en", "web", None),
    (9002, None, "en", "web", 0),
    (9003, "", None, None, 0),
    (9004, " \t\r\n\x0b\x0c", "en", "blank", 6),
    (9005, LONG_TEXT, "en", "books", len(LONG_TEXT)),
    *[(9006, generate_text("thrice", 40), "en", "web", 1)] * 3,
    (9007, f"{generate_text('one', 20)} {PASSAGE}", "en", None, 1),
    (9007, f"{PASSAGE[:150]} {generate_text('other', 20)}", None, "web", 1),
    (None, PASSAGE, "en", "web", 1),
    (None, generate_text("nameless", 30), "en", "web", 1),
    (None, None, None, None, None),
    (9008, PASSAGE.upper(), "en", "Web", 1),
    (9009, "  " + PASSAGE.replace(" ", "\n\t") + "\n", "en", "", 1),
    (9010, "É\u00a0é \x00 😀 \u0085İ\x1c K\u212a " * 9, "fr", "émoji", 1),
    (9011, "é\u00a0é \x00 😀 \u0085İ\x1c k\u212a " * 9, "fr", "émoji", 1),
    (9012, "la " * 300, "fr", "web", 1),
    (2**62, "la " * 20 + "123 !", "fr", "web", 1),
]

EDGE_CASE_PAGES = [
    (1, "https://www.example.org/es/1", "<p>same</p>"),
    (2, "http://EXAMPLE.com/de/?a b\r\nX: y", "<p>same</p>"),
    *[(3, "no scheme", "<p>Same</p>")] * 2,
    (4, None, None),
    (5, "", ""),
    (None, "https://example.net/é", "é\r\n\r\nWARC/1.1\r\n\r\n"),
    (None, None, None),
    (6, "https://example.org/" + "long/" * 5000, LONG_TEXT),
]

EDGE_CASE_BENCHMARK = [
    *[(10, PASSAGE[:200])] * 2,
    (9, PASSAGE[100:].upper()),
    (None, generate_text("thrice", 15)),
    (11, None),
    (12, "?!"),
    (13, "La, la: 123"),
]

EDGE_CASE_LABELS = [
    (-9001, 1, 0),
    (9002, 1, 0),
    *[(9005, 1, None)] * 2,
    (9006, None, 0),
    (None, 1, 0),
]

# Synthetic turns with nulls in every column, ties, duplicates, a very long text and int64 limits.
EDGE_CASE_TURNS = [
    (-9001, None, "user", "Who is first?"),
    (-9001, None, None, None),
    (-9001, -3, "assistant", LONG_TEXT),
    *[(9002, 1, "user", "Again!")] * 7,
    (9002, 1, "assistant", "A tie."),
    (9002, 1, "assistant", "A tie"),
    (9002, 5, "", " \t\r\n\x0b\x0c"),
    (9003, None, "tool", ""),
    (9004, -(2**63), "system", "É\u00a0\x00 😀.\u0085"),
    (9004, 2**63 - 1, "User", "Fine? \n"),
    (2**63 - 1, 0, "user", "Again!"),
    (None, 0, "user", "Whose am I?"),
]

EDGE_CASE_TABLES = {
    "documents": EDGE_CASE_DOCUMENTS,
    "pages": EDGE_CASE_PAGES,
    "benchmark": EDGE_CASE_BENCHMARK,
    "labels": EDGE_CASE_LABELS,
    "conversations": EDGE_CASE_TURNS,
}
