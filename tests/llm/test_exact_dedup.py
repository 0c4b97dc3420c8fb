import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from barhouse.llm.exact_dedup import (
    drop_exact_duplicates,
    mark_copies,
    split_duplicate_candidates,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    count_rows_by,
    make_documents_df,
    ascii_lower,
)

# Duplicate groups of increasing size; the largest exceed the capacity of the filter's counters.
DUPLICATE_ROWS = [
    (100 * size + n, f"Copy {size}") for size in range(1, 36) for n in range(size)
]


def brute_force_dedup(rows):
    ids_by_digest = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_digest[hashlib.sha256(ascii_lower(text).encode()).hexdigest()].append(
            doc_id
        )
    for digest, ids in ids_by_digest.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        yield from (
            (doc_id, ids[0], len(ids), n == 0, digest) for n, doc_id in enumerate(ids)
        )


@pytest.mark.parametrize("max_filter_words", [1, 2**22])
def test_groups_match_brute_force_regardless_of_filter_saturation(max_filter_words):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *DUPLICATE_ROWS,
        *((n, f"alone {n}") for n in range(-200, 0)),
    ]
    marked_df = mark_copies(make_documents_df(rows), max_filter_words=max_filter_words)
    columns = "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    assert count_rows_by(marked_df, *columns) == Counter(brute_force_dedup(rows))


def test_keeps_one_row_when_duplicates_tie():
    rows = [(7, "a"), (7, "a"), (3, "A"), (None, "b"), (None, "b"), (1, None), (2, "")]
    assert count_rows_by(
        drop_exact_duplicates(make_documents_df(rows)), "doc_id", "text"
    ) == Counter([(7, "a"), (None, "b"), (2, "")])


def test_nearly_all_unique_rows_skip_shuffle(spark, capsys):
    keys_df = spark.range(30_000).select(F.greatest("id", F.lit(9_999)).alias("key"))
    unique_df, candidates_df = split_duplicate_candidates(keys_df, "key")
    assert candidates_df.filter("key = 9999").count() == 10_000
    assert unique_df.count() > 0.98 * 20_000
    unique_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
