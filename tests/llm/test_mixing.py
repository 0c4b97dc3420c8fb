from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from barhouse.llm.mixing import Mix, mix_sources, plan_mix
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    count_rows_by,
    make_documents_df,
    generate_text,
    split_on_whitespace,
)

SOURCES = ["hot"] * 9 + ["b", "b", "b", "Z", "é", None]
ROWS = [
    *(
        (n, generate_text(n, n % 37), "en", SOURCES[n % len(SOURCES)])
        for n in range(600)
    ),
    (1000, "tiny source", "en", "a"),
]


def compute_reference_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sources)}
    targets = {}
    while True:
        remaining = sum(sizes.values()) - sum(targets.values())
        allocations = {
            source: remaining * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source
            for source, allocation in allocations.items()
            if allocation > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def test_each_source_fills_exact_budget_in_hash_order():
    rows = ROWS + list(dict.fromkeys(EDGE_CASE_DOCUMENTS))
    sort_key = F.xxhash64(F.lit(0), "doc_id", F.coalesce("text", F.lit("")))
    rows_by_source = defaultdict(list)
    for row in (
        plan_mix(make_documents_df(rows), Mix((5, 2, 1))).orderBy(sort_key).collect()
    ):
        assert row.size == len(split_on_whitespace(row.text))
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }

    assert sum(map(len, rows_by_source.values())) == len(rows)
    for source, target in compute_reference_targets(sizes).items():
        epochs, remaining = divmod(int(target + 0.5), sizes[source] or 1)
        for row in rows_by_source[source]:
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(target),
            )
            assert (
                row.taken
                == epochs * row.size + min(remaining, row.size)
                <= 3 * row.size
            )
            remaining -= min(remaining, row.size)


def test_mix_depends_on_seed_but_not_partitioning():
    def collect_allocations(docs_df, seed):
        return count_rows_by(
            plan_mix(docs_df, Mix({"hot": 1}, share=0.2, seed=seed)), "doc_id", "taken"
        )

    baseline = collect_allocations(make_documents_df(ROWS), 0)
    assert baseline == collect_allocations(make_documents_df(ROWS[::-1]).coalesce(3), 0)
    assert baseline != collect_allocations(make_documents_df(ROWS), 1)


def test_mix_repeats_documents_and_truncates_last_copy():
    rows = [(1, " a\nb  c d ", "en", None), (2, "w " * 6, "en", "unweighted")]
    mixed_df = mix_sources(make_documents_df(rows), Mix({None: 1}))
    assert sorted(
        count_rows_by(mixed_df, "epoch", "text", "n_words", "truncated").elements()
    ) == [
        (0, " a\nb  c d ", 4, False),
        (1, " a\nb  c d ", 4, False),
        (2, " a\nb", 2, True),
    ]


def test_duplicate_rows_at_cutoff_split_remaining_budget():
    plan_df = plan_mix(
        make_documents_df([(1, "w " * 10, "en", "a")] * 4), Mix([1], share=0.55)
    )
    assert count_rows_by(plan_df, "target", "taken") == {(22, 5): 4}


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        Mix({"a": -1})
