"""Executor-side helpers for the Jaccard join: shingling, parity sketches and verification.

Each shingle flips one bit of its set's sketch. Shared shingles cancel when two sketches are
XORed, so their Hamming distance is at most the size of the sets' symmetric difference.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barhouse.llm.batches import (
    Batches,
    TokenizedTexts,
    chunk_batches,
    mix_hashes,
    counts_to_offsets,
    run_start_mask,
    run_bounds,
    rolling_hashes,
)

SKETCH_SCHEMA = """
    digest binary, first_id long, n_shingles long,
    bands array<struct<spare: int, keys: array<long>>>
"""
COMPACT_SKETCH_SCHEMA = "digest binary, n_shingles long, sketch binary"
STAR_EDGE_SCHEMA = "node long, root long"
PAIR_SCHEMA = "node long, other long, jaccard double"

_BANDS_TYPE = pa.list_(pa.struct({"spare": pa.int32(), "keys": pa.list_(pa.int64())}))
_MIN_BLOCKS = 64
_BITS_PER_SHINGLE = 16


@dataclass(frozen=True)
class Similarity:
    """Texts match if the Jaccard similarity of their shingle sets is at least ``min_percent``."""

    shingle_words: int = 5
    min_percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "Shingles need a word, and min_percent must be from 1 to 100."
            )

    def max_difference(self, total_size):
        """Return the largest symmetric difference of two matching sets with this combined size."""
        return total_size * (100 - self.min_percent) // (100 + self.min_percent)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes."""
    words = TokenizedTexts(pc.ascii_lower(texts))
    # Padding gives a text of fewer than `width` words one shingle that longer texts cannot have.
    padded = np.insert(words.hashes(), np.repeat(np.cumsum(words.counts), width - 1), 0)
    hashes = mix_hashes(rolling_hashes(padded, width))
    sets = []
    for start, count in zip(counts_to_offsets(words.counts + width - 1), words.counts):
        shingles = np.sort(
            hashes[start : start + max(count - width + 1, min(count, 1))]
        )
        sets.append(shingles[run_start_mask(shingles)])
    return sets


def sketch(batches: Batches, similarity: Similarity) -> Batches:
    """Replace each ``text`` with its distinct shingle count and its join keys per size band."""
    for chunk in chunk_batches(batches):
        sets = shingle_sets(chunk["text"], similarity.shingle_words)
        yield pa.record_batch(
            {
                "digest": chunk["digest"],
                "first_id": chunk["first_id"],
                "n_shingles": [len(shingles) for shingles in sets],
                "bands": pa.array(
                    [list(band_keys(shingles, similarity)) for shingles in sets],
                    _BANDS_TYPE,
                ),
            }
        )


def band_keys(shingles: np.ndarray, similarity: Similarity) -> Iterator[dict]:
    """Yield a set's pigeonhole join ``keys`` per size band and how many can be dropped (``spare``).

    Band b covers pairs whose larger set has up to 2**b shingles. In each band the full-width sketch
    (one bit per hash value) is split into more blocks than matching sets can have differences, and
    a block's key is the XOR of its set bits. Two sets with at most k differences share a key among
    their first k + 1, provided both use the same key order (prefix filtering).
    """
    size = len(shingles)
    if not size:
        return
    max_match_size = 100 * size // similarity.min_percent
    for band in range((size - 1).bit_length(), (max_match_size - 1).bit_length() + 1):
        n_blocks = max(similarity.max_difference(2 * 2**band) * 5 // 4 + 1, _MIN_BLOCKS)
        starts, _ = run_bounds((shingles >> 32) * np.uint64(n_blocks) >> 32)
        keys = np.bitwise_xor.reduceat(
            mix_hashes(shingles + np.uint64(band)), starts
        ).view(np.int64)
        prefix_length = (
            similarity.max_difference(size + min(max_match_size, 2**band)) + 1
        )
        if len(keys) < prefix_length:
            # Empty blocks always sort last. One sentinel key represents those within the prefix.
            keys = np.append(keys, band)
        yield {"spare": max(len(keys) - prefix_length, 0), "keys": keys}


def folded_sketches(sets: list[np.ndarray]) -> np.ndarray:
    """Return each set's sketch as a row of 64-bit words, with the width sized for the largest."""
    sizes = [len(shingles) for shingles in sets]
    n_words = max(sizes) * _BITS_PER_SHINGLE // 64 + 1
    bits = np.concatenate(sets) % np.uint64(64 * n_words)
    sketches = np.zeros((len(sets), n_words), np.uint64)
    indices = np.repeat(np.arange(len(sets)), sizes), (bits >> 6).astype(np.int64)
    np.bitwise_xor.at(sketches, indices, np.uint64(1) << (bits & 63))
    return sketches


def compact_sketches(batches: Batches, similarity: Similarity) -> Batches:
    """Replace each ``text`` with a 65,536-bit sketch, stored as uint16 indices of its set bits."""
    for chunk in chunk_batches(batches):
        sets = shingle_sets(chunk["text"], similarity.shingle_words)
        sketches = pa.array(
            [set_bits(shingles).tobytes() for shingles in sets], pa.binary()
        )
        sizes = [len(shingles) for shingles in sets]
        yield pa.record_batch(
            {"digest": chunk["digest"], "n_shingles": sizes, "sketch": sketches}
        )


def set_bits(shingles: np.ndarray) -> np.ndarray:
    """Return the bits of a 65,536-bit sketch that the shingles flip an odd number of times."""
    flipped = np.sort(shingles.astype(np.uint16))
    starts, ends = run_bounds(flipped)
    return flipped[starts[(ends - starts) % 2 == 1]]


def _iter_similar_pairs(
    tile: pa.Table, sets: list[np.ndarray], similarity: Similarity, labels: np.ndarray
) -> Iterator[tuple[int, int, float]]:
    """Yield the row indices and Jaccard similarity of pairs whose ``sets`` meet the threshold.

    Only rows in different components are compared. The caller may merge ``labels`` between yields.
    """
    sizes = tile["n_shingles"].to_numpy()
    part = tile["part"].to_numpy()
    sketches = folded_sketches(sets)
    is_diagonal = tile["low_part"][0] == tile["high_part"][0]
    for i in range(1, len(sets)):
        is_eligible = (labels[:i] != labels[i]) & (is_diagonal | (part[:i] != part[i]))
        eligible = np.flatnonzero(is_eligible)
        distance = np.bitwise_count(sketches[eligible] ^ sketches[i]).sum(
            axis=1, dtype=np.int64
        )
        is_candidate = distance <= similarity.max_difference(sizes[i] + sizes[eligible])
        candidates = eligible[is_candidate][np.argsort(distance[is_candidate])]
        while len(candidates):
            j, candidates = candidates[0], candidates[1:]
            n_different = len(np.setxor1d(sets[i], sets[j], assume_unique=True))
            total_size = sizes[i] + sizes[j]
            if n_different <= similarity.max_difference(total_size):
                yield i, j, (total_size - n_different) / (total_size + n_different)
                candidates = candidates[labels[candidates] != labels[i]]


def _merge_components(
    tile: pa.Table, sets: list[np.ndarray], similarity: Similarity
) -> np.ndarray:
    """Return the smallest component ID reachable from each row through matching pairs."""
    labels = tile["component"].to_numpy().copy()
    for i, j, _ in _iter_similar_pairs(tile, sets, similarity, labels):
        low, high = sorted(labels[[i, j]])
        labels[labels == high] = low
    return labels


def _shingles(tile: pa.Table, similarity: Similarity) -> list[np.ndarray]:
    return shingle_sets(tile["text"].combine_chunks(), similarity.shingle_words)


def keep_candidates(tile: pa.Table, similarity: Similarity) -> pa.Table:
    """Filter a tile to rows whose component may merge with another, based on ``sketch``."""
    sketches = [np.frombuffer(bits, np.uint16) for bits in tile["sketch"].to_pylist()]
    labels = _merge_components(tile, sketches, similarity)
    merged_labels = labels[labels != tile["component"].to_numpy()]
    return tile.filter(np.isin(labels, merged_labels)).drop_columns("sketch")


def merge_components(tile: pa.Table, similarity: Similarity) -> pa.Table:
    """Map each merged ``component`` in a tile to the smallest component it is connected to."""
    before = tile["component"].to_numpy()
    after = _merge_components(tile, _shingles(tile, similarity), similarity)
    return pa.table({"node": before[before != after], "root": after[before != after]})


def list_pairs(tile: pa.Table, similarity: Similarity) -> pa.Table:
    """Return all matching pairs in a tile where each text is its own ``component``."""
    nodes = tile["component"].to_numpy()
    sets = _shingles(tile, similarity)
    rows = [
        {"node": min(nodes[[i, j]]), "other": max(nodes[[i, j]]), "jaccard": jaccard}
        for i, j, jaccard in _iter_similar_pairs(tile, sets, similarity, nodes)
    ]
    schema = pa.schema(
        {"node": pa.int64(), "other": pa.int64(), "jaccard": pa.float64()}
    )
    return pa.Table.from_pylist(rows, schema)
