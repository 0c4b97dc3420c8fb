import itertools
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barhouse.llm import jaccard_join, parity_sketch
from barhouse.llm.jaccard_join import (
    Similarity,
    drop_near_duplicates,
    near_duplicate_groups,
    find_similar_pairs,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    count_rows_by,
    make_documents_df,
    mutate_text,
    ascii_lower,
    generate_text,
    split_on_whitespace,
    make_ngrams,
    words,
)

CHAIN = words("chain", 400)
TEXTS = [
    *(
        mutate_text(generate_text(k, k), n % 5, (k, n))
        for k in (30, 66, 130, 270)
        for n in range(20)
    ),
    *(" ".join(CHAIN[7 * n : 7 * n + 100]) for n in range(30)),
    *(" ".join(CHAIN[-size:]) for size in range(1, 45)),
]
ROWS = [*((n * 37 % 211, text) for n, text in enumerate(TEXTS)), *EDGE_CASE_DOCUMENTS]


def make_shingles(text, width):
    tokens = split_on_whitespace(ascii_lower(text))
    return set(make_ngrams(tokens, min(width, len(tokens)))) if tokens else set()


def brute_force_similar_pairs(rows, similarity):
    shingles = {
        row[1] or "": make_shingles(row[1], similarity.shingle_words) for row in rows
    }
    for (text_a, a), (text_b, b) in itertools.combinations(shingles.items(), 2):
        overlap = len(a & b)
        if overlap and 100 * overlap >= similarity.min_percent * (
            len(a) + len(b) - overlap
        ):
            yield text_a, text_b, overlap / (len(a) + len(b) - overlap)


def get_min_doc_id(rows, texts):
    return min(
        (row[0] for row in rows if row[1] in texts and row[0] is not None), default=None
    )


def brute_force_clusters(rows, similarity):
    clusters = {row[1]: {row[1]} for row in rows}
    for text_a, text_b, _ in brute_force_similar_pairs(rows, similarity):
        merged = clusters[text_a] | clusters[text_b]
        clusters |= dict.fromkeys(merged, merged)
    for doc_id, text, *_ in rows:
        n_shingles = len(make_shingles(text, similarity.shingle_words))
        yield doc_id, n_shingles, (
            get_min_doc_id(rows, clusters[text]) if n_shingles else doc_id
        )


@pytest.mark.parametrize(
    ("similarity", "part_size"),
    [(Similarity(4, 85), 500_000), (Similarity(4, 85), 700), (Similarity(5, 80), 1500)],
)
def test_clusters_match_brute_force_regardless_of_tile_size(similarity, part_size):
    clusters_df = near_duplicate_groups(make_documents_df(ROWS), similarity, part_size)
    expected = Counter(brute_force_clusters(ROWS, similarity))
    assert (
        count_rows_by(clusters_df, "doc_id", "n_shingles", "component_id") == expected
    )


def test_each_similar_pair_of_distinct_texts_is_returned_once():
    similarity = Similarity(2, 40)
    pairs_df, members_df = find_similar_pairs(
        make_documents_df(ROWS), similarity, part_size=3000
    )
    expected = Counter(
        (*sorted(get_min_doc_id(ROWS, {text}) for text in texts), jaccard)
        for *texts, jaccard in brute_force_similar_pairs(ROWS, similarity)
    )
    assert count_rows_by(pairs_df, "text_id", "other_text_id", "jaccard") == expected
    assert count_rows_by(members_df, "doc_id", "text_id")[None, -9001] == 1


def test_keeps_one_row_per_cluster_and_all_blank_rows():
    text = generate_text(0, 200)
    rows = [
        (None, text),
        *[(2, text)] * 2,
        (2, text + " x"),
        (3, text.upper()),
        (4, "other"),
    ]
    deduped_df = drop_near_duplicates(
        make_documents_df([*rows, *[(5, " ")] * 2, (6, None)])
    )
    assert count_rows_by(deduped_df, "doc_id") == {(2,): 1, (4,): 1, (5,): 2, (6,): 1}


def test_verification_scales_linearly_with_cluster_size(monkeypatch):
    tile_row_counts = []
    original_verify = jaccard_join._SimilarityJoin._verify

    def verify_spy(join, tiles, *args):
        tile_row_counts.append(tiles.count())
        return original_verify(join, tiles, *args)

    monkeypatch.setattr(jaccard_join._SimilarityJoin, "_verify", verify_spy)
    near_duplicates = [
        mutate_text(generate_text("hot", 150), 1, n) for n in range(1500)
    ]
    boilerplate = [
        f"{generate_text('header', 60)} {generate_text(n, 90)}" for n in range(1500)
    ]
    docs = make_documents_df(enumerate(near_duplicates + boilerplate))
    clusters_df = near_duplicate_groups(docs, part_size=20_000)
    assert Counter(count_rows_by(clusters_df, "component_id").values()) == {
        1500: 1,
        1: 1500,
    }
    assert sum(tile_row_counts) < 10 * len(near_duplicates)


def test_texts_just_below_threshold_are_not_shuffled_across_tiles(monkeypatch):
    sketch_counts = []
    text_counts = []
    original_candidates = jaccard_join._SimilarityJoin._candidates

    def candidates_spy(join, tiles):
        candidates_df = original_candidates(join, tiles)
        sketch_counts.append(tiles.count())
        text_counts.append(candidates_df.count())
        return candidates_df

    monkeypatch.setattr(jaccard_join._SimilarityJoin, "_candidates", candidates_spy)
    # Any two of these templated texts have a Jaccard similarity of about 78%.
    texts = [f"{generate_text('form', 181)} {generate_text(n, 25)}" for n in range(800)]
    docs = make_documents_df(enumerate([*texts, f"{texts[7]} postscript"]))
    clusters_df = near_duplicate_groups(docs, part_size=30_000)
    assert count_rows_by(
        clusters_df.filter("doc_id != component_id"), "component_id"
    ) == {(7,): 1}
    assert sum(sketch_counts) > 10 * len(texts) and sum(text_counts) < len(texts) / 4


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.integers(1, 600), st.integers(30, 100), st.floats(0, 1), st.integers(0, 2**32)
)
def test_sets_at_threshold_pass_sketch_and_band_filters(
    overlap, min_percent, split_ratio, seed
):
    similarity = Similarity(1, min_percent)
    diff_size = 100 * overlap // min_percent - overlap
    tokens = np.random.default_rng(seed).integers(
        2**64, size=overlap + diff_size, dtype=np.uint64
    )
    n_left_only = round(split_ratio * diff_size)
    sets = [np.sort(tokens[: overlap + n_left_only]), np.sort(tokens[n_left_only:])]

    left_sketch, right_sketch = parity_sketch.folded_sketches(sets)
    assert np.bitwise_count(left_sketch ^ right_sketch).sum() <= diff_size
    assert len(np.setxor1d(*map(parity_sketch.set_bits, sets))) <= diff_size

    # In the worst-case ordering, the shared keys come last and are the first to be pruned.
    bands = itertools.product(
        *(parity_sketch.band_keys(members, similarity) for members in sets)
    )
    assert any(
        len({*a["keys"]} & {*b["keys"]}) > max(a["spare"], b["spare"]) for a, b in bands
    )
