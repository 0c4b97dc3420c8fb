from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from barhouse.llm import decontamination
from barhouse.llm.decontamination import ContaminationRule, find_contamination
from tests.llm.corpus import (
    EDGE_CASE_BENCHMARK,
    EDGE_CASE_DOCUMENTS,
    PASSAGE,
    count_rows_by,
    make_documents_df,
    mutate_text,
    tokenize_normalized,
    generate_text,
    table,
    make_ngrams,
)

ROWS = [
    *EDGE_CASE_DOCUMENTS,
    *(
        (n, f"{generate_text(n, 40 * n)}, {mutate_text(PASSAGE, 3, n)}")
        for n in range(30)
    ),
]


def brute_force_contamination(rows, benchmark):
    ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark:
        if words := tokenize_normalized(text):
            for ngram in make_ngrams(words, min(13, len(words))):
                ids_by_ngram[ngram].add(item_id)
    for doc_id, text, *_ in rows:
        words = tokenize_normalized(text)
        hits = set()
        ids = set()
        for width in {len(ngram) for ngram in ids_by_ngram}:
            for start, ngram in enumerate(make_ngrams(words, width)):
                if ngram in ids_by_ngram:
                    hits.update(range(start, start + width))
                    ids |= ids_by_ngram[ngram] - {None}
        contaminated = bool(hits) and 20 * len(hits) >= len(words)
        yield doc_id, len(words), len(hits), tuple(sorted(hits)), tuple(
            sorted(ids)
        ), contaminated


def collect_contamination(rows, benchmark, rule=ContaminationRule()):
    for row in find_contamination(
        make_documents_df(rows), table("benchmark", benchmark), rule
    ).collect():
        hits = tuple(pos for start, end in row.hit_spans for pos in range(start, end))
        yield row.doc_id, row.n_words, row.n_hit, hits, tuple(
            row.item_ids
        ), row.contaminated


@pytest.mark.parametrize("benchmark", [EDGE_CASE_BENCHMARK, []], ids=["odd", "empty"])
def test_hits_match_brute_force(benchmark):
    assert Counter(collect_contamination(ROWS, benchmark)) == Counter(
        brute_force_contamination(ROWS, benchmark)
    )


def test_hits_match_brute_force_when_benchmark_is_too_large_to_broadcast(large_inputs):
    actual = collect_contamination(
        ROWS, EDGE_CASE_BENCHMARK, ContaminationRule(hashes_per_scan=20)
    )
    assert Counter(actual) == Counter(
        brute_force_contamination(ROWS, EDGE_CASE_BENCHMARK)
    )


def test_hash_collisions_cause_no_false_positives(monkeypatch):
    monkeypatch.setattr(
        decontamination,
        "_word_hashes",
        lambda words: F.transform(words, lambda _: F.lit(0)),
    )
    assert Counter(collect_contamination(ROWS, EDGE_CASE_BENCHMARK)) == Counter(
        brute_force_contamination(ROWS, EDGE_CASE_BENCHMARK)
    )


def test_drops_document_at_exactly_five_percent_overlap():
    docs = make_documents_df(
        [(1, "hit" + " w" * 19), (2, "hit" + " w" * 20), (3, None)]
    )
    cleaned_df = decontamination.drop_contaminated(
        docs, table("benchmark", [(1, "HIT!")])
    )
    assert set(count_rows_by(cleaned_df, "doc_id")) == {(2,), (3,)}


def test_removes_benchmark_spans_from_original_text():
    texts = {"(A b) É; a-B, c: a b": "(É; c: ", "a b": "", "b, a": "b, a", None: None}
    docs = make_documents_df(enumerate(texts))
    benchmark = table("benchmark", [(1, "a b")])
    cleaned_df = decontamination.remove_benchmark_spans(docs, benchmark)
    assert count_rows_by(cleaned_df, "doc_id", "text") == Counter(
        enumerate(texts.values())
    )
