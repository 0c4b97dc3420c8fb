"""Executor-side helpers for the n-gram model: tokenization, word shapes and n-gram keys.

A token is the 64-bit hash of a word, so tasks need no vocabulary and a model can hold any number
of words. An n-gram's key is the XOR of its tokens, each rotated by its distance from the last.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from barhouse.llm.batches import (
    mix_hashes,
    counts_to_offsets,
    run_start_mask,
    hash_strings,
)

# Words never contain spaces, so these sentinel tokens are distinct from real words.
START, END = (xxhash.xxh3_64_intdigest(name) >> 1 for name in (b" start", b" end"))

# Count types the model can store under an n-gram key. All but COUNT describe the n-gram as a
# context: the number of continuations with a count of one, two, or three and above, the sum of
# the counts of three and above, and the sum of the pruned counts.
COUNT, ONCE, TWICE, OFTEN, OFTEN_TOTAL, PRUNED = range(6)

# The shape of "McCoy's" is "AaAa'a", and that of "$120" is "$0".
_SHAPE_RULES = ((r"[\p{Ll}\p{Lo}\p{M}]+", "a"), (r"\p{Lu}+", "A"), (r"\p{N}+", "0"))
_ASCII_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_letters + string.digits).encode(), b"a" * 26 + b"A" * 26 + b"0" * 10
)

_SHORT_WORD_BYTES = 32
_LOW_BYTES = np.array([256**size - 1 for size in range(9)], np.uint64)


class Tokens:
    """Texts split on ASCII whitespace, with word ``hashes`` and per-text word counts."""

    def __init__(self, texts: pa.Array) -> None:
        split_texts = pc.ascii_split_whitespace(texts)
        self._pieces = split_texts.flatten()
        sizes = pc.binary_length(self._pieces).to_numpy()
        self._words = np.flatnonzero(sizes)
        self.lengths = np.diff(
            np.searchsorted(self._words, split_texts.offsets.to_numpy())
        )
        self.hashes = self._hashed(
            counts_to_offsets(sizes)[self._words], sizes[self._words]
        )

    def shapes(self, indices: np.ndarray) -> np.ndarray:
        """Return the shape keys of the words at the given indices.

        ASCII letters and digits are normalized first, so the regexes run on few distinct strings.
        """
        words = self._pieces.take(self._words[indices])
        validity, offsets, data = words.buffers()
        buffers = (
            validity,
            offsets,
            pa.py_buffer(data.to_pybytes().translate(_ASCII_SHAPE_TABLE)),
        )
        encoded = pa.Array.from_buffers(
            words.type, len(words), buffers
        ).dictionary_encode()
        shapes = encoded.dictionary
        for pattern, symbol in _SHAPE_RULES:
            shapes = pc.replace_substring_regex(shapes, pattern, symbol)
        return mix_hashes(hash_strings(shapes))[encoded.indices.to_numpy()]

    def _hashed(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Hash short words in vectorized 8-byte blocks, and longer words individually."""
        data = self._pieces.buffers()[2].to_pybytes() + bytes(8)
        blocks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
        seeds = mix_hashes(np.arange(_SHORT_WORD_BYTES + 1, dtype=np.uint64))
        first_block = blocks[starts] & _LOW_BYTES.take(sizes, mode="clip")
        hashes = mix_hashes(seeds.take(sizes, mode="clip") ^ first_block)
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining = sizes[pending] - offset
            next_block = blocks[starts[pending] + offset] & _LOW_BYTES.take(
                remaining, mode="clip"
            )
            hashes[pending] = mix_hashes(hashes[pending] ^ next_block)
            pending = pending[remaining > 8]
        hashes[pending] = hash_strings(self._pieces.take(self._words[pending]))
        return hashes


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct value, sorted by value, and each value's 0-based dense rank."""
    order = np.argsort(values)
    is_new = run_start_mask(values[order])
    codes = np.empty_like(order)
    codes[order] = np.cumsum(is_new) - 1
    return order[is_new], codes


def histories(words: np.ndarray, lengths: np.ndarray, order: int) -> list[np.ndarray]:
    """Pad each text with START and END, and return arrays where array n lags by n tokens."""
    boundaries = np.repeat(counts_to_offsets(lengths), 2)[1:-1]
    sentinels = np.tile(np.array([START, END], np.uint64), len(lengths))
    tokens = [np.insert(words, boundaries, sentinels)]
    starts = counts_to_offsets(lengths + 2)[:-1]
    while len(tokens) < order:
        tokens.append(np.roll(tokens[-1], 1))
        tokens[-1][starts] = START
    return tokens


def ngram_keys(tokens: list[np.ndarray]) -> list[np.ndarray]:
    """Return arrays where array n holds the (n + 1)-gram keys, given the last token first."""
    keys = tokens[:1]
    for lag, lagged in enumerate(tokens[1:], 1):
        keys.append(keys[-1] ^ (lagged << lag | lagged >> (64 - lag)))
    return keys


def context_keys(keys: np.ndarray, last_tokens: np.ndarray) -> np.ndarray:
    """Return the keys of the n-grams without their last token. The empty context has key 0."""
    rotated = keys ^ last_tokens
    return rotated >> 1 | rotated << 63
