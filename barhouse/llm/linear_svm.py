"""Executor-side language identification: feature extraction, linear SVM training and inference."""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

from barhouse.llm.batches import Batches, chunk_batches, counts_to_offsets, run_bounds

WEIGHTS_SCHEMA = "contest int, weights array<float>"
PREDICTION_SCHEMA = "lang_pred string, family_pred string, score double"
UNDETERMINED = "und"

FEATURE_BITS = 16
_MAX_NGRAM_LENGTH = 4
_FIBONACCI_MULTIPLIER = np.uint32(2654435769)
_LETTERS_ONLY = bytes(
    b if b > 127 or chr(b) in string.ascii_letters else 32 for b in range(256)
)

# Bytes of text per prediction chunk, sized so that its n-grams fit in the CPU cache.
_MATRIX_BYTES = 2**16

_PENALTY, _MAX_EPOCHS, _TOLERANCE = 1.0, 20, 0.05
_EXCERPT_WORDS = (1, 3, 8)

# Scales margins to log odds, so that a text on an SVM's margin scores 0.95.
_ODDS_PER_MARGIN = 3.0

Vector = tuple[np.ndarray, np.ndarray]


def _words(texts: pa.Array | pa.ChunkedArray) -> Iterator[list[bytes]]:
    for text in texts.cast(pa.large_binary()).to_pylist():
        yield text.decode(errors="replace").lower().encode().translate(
            _LETTERS_ONLY
        ).split()


def _hashed(ngrams: np.ndarray) -> np.ndarray:
    return ngrams * _FIBONACCI_MULTIPLIER >> (32 - FEATURE_BITS)


def features(words: Sequence[bytes]) -> Vector:
    """Return a sparse unit vector of hashed byte n-grams, weighted by sqrt(relative frequency)."""
    byte_values = np.frombuffer(b" %b " % b" ".join(words), np.uint8).astype(np.uint32)
    ngrams = [byte_values]
    for length in range(1, _MAX_NGRAM_LENGTH):
        ngrams.append(ngrams[-1][:-1] << 8 | byte_values[length:])
    hashes = np.sort(_hashed(np.concatenate(ngrams)))
    starts, ends = run_bounds(hashes)
    return hashes[starts], np.sqrt((ends - starts) / len(hashes), dtype=np.float32)


def fit_svm(vectors: Sequence[Vector], labels: Sequence[int]) -> np.ndarray:
    """Fit weights that minimise the squared hinge loss, with balanced class weights.

    Uses the solver from Hsieh et al., "A Dual Coordinate Descent Method for Large-scale Linear
    SVM" (2008).
    """
    ridge = {label: labels.count(label) / (len(labels) * _PENALTY) for label in (1, -1)}
    weights = np.zeros(2**FEATURE_BITS)
    duals = np.zeros(len(vectors))
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for i in rng.permutation(len(vectors)):
            (indices, values), label = vectors[i], labels[i]
            gradient = (
                label * (weights[indices] * values).sum() - 1 + ridge[label] * duals[i]
            )
            step = max(-duals[i], -gradient / (1 + ridge[label]))
            if step:
                duals[i] += step
                weights[indices] += step * label * values
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return weights.astype(np.float32)


def fit_contest(examples: pa.Table) -> pa.Table:
    """Fit one SVM on full texts, augmented with excerpts so that it generalises to short texts."""
    examples = examples.sort_by([("key", "ascending"), ("sign", "ascending")])
    rng = np.random.default_rng(0)
    vectors, labels = [], []
    for words, label in zip(_words(examples["text"]), examples["sign"].to_pylist()):
        starts = rng.integers(max(len(words), 1), size=len(_EXCERPT_WORDS))
        excerpts = [
            words[start : start + size] for start, size in zip(starts, _EXCERPT_WORDS)
        ]
        vectors += map(features, [words, *excerpts])
        labels += [label] * (1 + len(excerpts))
    return pa.table(
        {"contest": examples["contest"][:1], "weights": [fit_svm(vectors, labels)]}
    )


class _SparseMatrix(NamedTuple):
    """Concatenated sparse feature vectors, one per text, with the number of features in each."""

    index: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    def margins(self, svms: np.ndarray) -> np.ndarray:
        """Compute the margins, with one row per text and one column per SVM."""
        starts = counts_to_offsets(self.lengths)[:-1]
        margins = np.empty((len(self.lengths), len(svms)))
        for column, weights in enumerate(svms):
            terms = weights.take(self.index) * self.values
            margins[:, column] = np.add.reduceat(terms, starts, dtype=np.float64)
        return margins

    def of(self, wanted: np.ndarray) -> _SparseMatrix:
        """Return the rows selected by the boolean mask ``wanted``."""
        entry_mask = np.repeat(wanted, self.lengths)
        return _SparseMatrix(
            self.index[entry_mask], self.values[entry_mask], self.lengths[wanted]
        )


def _feature_matrix(texts: Sequence[Sequence[bytes]]) -> _SparseMatrix:
    """Compute :func:`features` for all texts with a single sort on a (text id, hash) key."""
    lines = [b" %b " % b" ".join(words) for words in texts]
    byte_values = np.frombuffer(b"".join(lines), np.uint8).astype(np.uint32)
    text_ids = np.arange(
        len(lines), dtype=np.min_scalar_type(len(lines) << FEATURE_BITS)
    )
    key_prefixes = np.repeat(text_ids << FEATURE_BITS, [len(line) for line in lines])
    keys, ngrams = [], byte_values
    for shift in range(_MAX_NGRAM_LENGTH):
        start_prefixes = key_prefixes[: len(ngrams)]
        end_prefixes = key_prefixes[shift:]
        keys.append((start_prefixes | _hashed(ngrams))[start_prefixes == end_prefixes])
        ngrams = ngrams[:-1] << 8 | byte_values[shift + 1 :]

    sorted_keys = np.sort(np.concatenate(keys))
    starts, ends = run_bounds(sorted_keys)
    text_offsets = np.append(
        np.searchsorted(sorted_keys, text_ids << FEATURE_BITS), len(sorted_keys)
    )
    lengths = np.diff(np.searchsorted(starts, text_offsets))
    frequencies = (ends - starts) / np.repeat(np.diff(text_offsets), lengths)
    return _SparseMatrix(
        sorted_keys[starts] % 2**FEATURE_BITS,
        np.sqrt(frequencies, dtype=np.float32),
        lengths,
    )


def _predict_one_vs_rest(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's largest-margin family index (the first on ties) and its probability."""
    if not margins.shape[1]:
        return np.zeros(len(margins), np.int64), np.ones(len(margins))
    shifted_margins = margins - margins.max(axis=1, keepdims=True)
    return margins.argmax(axis=1), 1 / np.exp(
        shifted_margins * _ODDS_PER_MARGIN / 2
    ).sum(axis=1)


def _predict_one_vs_one(
    margins: np.ndarray, n_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's class with the most votes, and its lowest pairwise probability.

    Ties are broken by the largest minimum margin, then by the lowest class index.
    """
    pairwise_margins = np.full((len(margins), n_classes, n_classes), np.inf)
    i, j = np.triu_indices(n_classes, 1)
    pairwise_margins[:, i, j], pairwise_margins[:, j, i] = margins, -margins
    votes = (pairwise_margins > 0).sum(axis=2)
    min_margins = np.where(
        votes == votes.max(axis=1, keepdims=True), pairwise_margins.min(axis=2), -np.inf
    )
    return min_margins.argmax(axis=1), 1 / (
        1 + np.exp(-_ODDS_PER_MARGIN * min_margins.max(axis=1))
    )


def predict(batches: Batches, model: Broadcast) -> Batches:
    """Predict a family for each ``text``, then a language using that family's one-vs-one SVMs."""
    families, family_svms, pairwise_svms = model.value
    for chunk in chunk_batches(batches, _MATRIX_BYTES):
        texts = list(_words(chunk["text"]))
        matrix = _feature_matrix(texts)
        has_words = np.array(list(map(bool, texts)))
        family_ids, family_probs = _predict_one_vs_rest(matrix.margins(family_svms))
        lang, family = np.full((2, len(texts)), UNDETERMINED, object)
        score = np.zeros(len(texts))
        for family_id, (name, languages) in enumerate(families.items()):
            if (in_family := has_words & (family_ids == family_id)).any():
                margins = matrix.of(in_family).margins(pairwise_svms[name])
                language_ids, language_probs = _predict_one_vs_one(
                    margins, len(languages)
                )
                lang[in_family], family[in_family] = (
                    np.array(languages, object)[language_ids],
                    name,
                )
                score[in_family] = family_probs[in_family] * language_probs
        yield pa.record_batch(
            {
                "row": chunk["row"],
                "lang_pred": lang,
                "family_pred": family,
                "score": score,
            }
        )
