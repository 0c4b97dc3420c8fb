import random
import time
from collections import Counter

import pyarrow as pa
import pytest

from barhouse.llm import recurrences
from barhouse.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    PASSAGE,
    make_documents_df,
    mutate_text,
    generate_text,
    split_on_whitespace,
    make_ngrams,
)
from tests.support import settings


def brute_force_dedup(rows, width):
    first_doc_by_ngram = {}
    for doc_id, text, *_ in sorted(
        (row for row in rows if row[0] is not None), key=lambda r: r[0]
    ):
        for ngram in make_ngrams(split_on_whitespace(text), width):
            first_doc_by_ngram.setdefault(ngram, doc_id)
    for doc_id, text, *_ in rows:
        words, removed_positions = split_on_whitespace(text), set()
        for i, ngram in enumerate(make_ngrams(words, width)):
            if doc_id is not None and first_doc_by_ngram[ngram] < doc_id:
                removed_positions.update(range(i, i + width))
        kept_words = tuple(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), kept_words


def collect_dedup_results(rows, width):
    for row in remove_repeated_passages(make_documents_df(rows), width).collect():
        yield row.doc_id, row.n_words, row.n_removed, tuple(
            split_on_whitespace(row.kept_text)
        )


@pytest.mark.parametrize(
    "fan_out", [recurrences.FAN_OUT, 3, 2], ids=["direct", "relay", "relays"]
)
def test_edge_cases_and_near_duplicates_match_brute_force(monkeypatch, fan_out):
    monkeypatch.setattr(recurrences, "FAN_OUT", fan_out)
    near_duplicates = [
        (n, f"{generate_text(n, n % 7)} {mutate_text(PASSAGE, n % 4, n)}")
        for n in range(80)
    ]
    rows = random.Random(0).sample(
        [*near_duplicates, *EDGE_CASE_DOCUMENTS], 80 + len(EDGE_CASE_DOCUMENTS)
    )
    assert Counter(collect_dedup_results(rows, 13)) == Counter(
        brute_force_dedup(rows, 13)
    )


@pytest.mark.parametrize(
    ("width", "alphabet"), [(1, "abcdefghijklm"), (5, "abcd"), (13, "ab")]
)
def test_overlapping_repeats_match_brute_force_across_many_shards(width, alphabet):
    rng = random.Random(width)
    rows = [
        (rng.randrange(90), " ".join(rng.choices(alphabet, k=rng.randrange(90))))
        for _ in range(120)
    ]
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert Counter(collect_dedup_results(rows, width)) == Counter(
            brute_force_dedup(rows, width)
        )


def test_removes_all_duplicate_spans_and_preserves_remaining_whitespace():
    rows = [(1, "a b c"), (2, " x\n\na b\tc y,  z\na  b c")]
    later_doc = (
        remove_repeated_passages(make_documents_df(rows), 3)
        .filter("doc_id = 2")
        .first()
    )
    assert later_doc.kept_text == " x\n\ny,  z\n"
    assert later_doc.removed_spans == [(1, 4), (6, 9)]


def test_passage_in_every_document_does_not_skew_buckets():
    batches = [
        pa.record_batch({"doc_id": range(start, start + 50), "text": ["a b c"] * 50})
        for start in range(0, 5000, 50)
    ]
    bucket_sizes = Counter()
    for batch in recurrences.scatter(iter(batches), width=3, buckets=100):
        bucket_sizes.update(
            dict(zip(batch["bucket"].to_pylist(), batch["count"].to_pylist()))
        )
    assert max(bucket_sizes.values()) < 500


def test_batch_cost_is_roughly_independent_of_corpus_size():
    batch = pa.record_batch(
        {"doc_id": range(1200), "text": [generate_text(n, 600) for n in range(1200)]}
    )

    def measure_time_and_bytes(corpus_bytes):
        start_time = time.process_time()
        (packs,) = recurrences.scatter(
            iter([batch]), width=13, buckets=corpus_bytes // 2**23
        )
        assert len(packs) <= recurrences.FAN_OUT
        return time.process_time() - start_time, packs.nbytes

    small_cost, large_cost = (
        min(measure_time_and_bytes(size) for _ in range(3)) for size in (2**29, 10**14)
    )
    assert large_cost[0] < 2 * small_cost[0] and large_cost[1] < 2 * small_cost[1]
