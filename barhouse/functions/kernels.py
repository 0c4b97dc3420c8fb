"""NumPy and pandas kernels for operations that Spark's built-in functions cannot express.

Spark handles partitioning and shuffling; each function processes batches of bounded size. The
module imports nothing from the library and is pickled by value with each task, so executors need
only NumPy, pandas and PyArrow.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pd.DataFrame]


def _rebatch_by_ticker(batches: Batches) -> Batches:
    """Rebatch input that is sorted by ticker, so that no ticker spans multiple batches."""
    buffered = None
    for batch in batches:
        pdf = (
            batch
            if buffered is None
            else pd.concat([buffered, batch], ignore_index=True)
        )
        is_last_ticker = pdf["ticker"] == pdf["ticker"].iloc[-1]
        buffered = pdf[is_last_ticker]
        if not is_last_ticker.all():
            yield pdf[~is_last_ticker]
    if buffered is not None:
        yield buffered


def exponential_averages(
    batches: Batches, fast: int, slow: int, signal: int
) -> Batches:
    """Add the fast and slow EMAs of ``close``, the MACD and its signal line."""

    def compute_ema(
        values: np.ndarray, ticker_ids: np.ndarray, span: int
    ) -> np.ndarray:
        return (
            pd.Series(values)
            .groupby(ticker_ids)
            .ewm(span=span, adjust=False)
            .mean()
            .to_numpy()
        )

    for pdf in _rebatch_by_ticker(batches):
        ticker_ids = pdf["ticker"].ne(pdf["ticker"].shift()).cumsum().to_numpy()
        closes = pdf["close"].to_numpy()
        emas = {
            f"ema_{span}": compute_ema(closes, ticker_ids, span)
            for span in (fast, slow)
        }
        macd = emas[f"ema_{fast}"] - emas[f"ema_{slow}"]
        yield pdf.assign(
            **emas, macd=macd, macd_signal=compute_ema(macd, ticker_ids, signal)
        )


def trailing_stop_trades(batches: Batches, stop_share: float) -> Batches:
    """Simulate trailing-stop trades, entering on ``is_signal`` when no position is open.

    Each position is held until its stop is hit or the ticker's history ends.
    """
    for pdf in _rebatch_by_ticker(batches):
        closes = pdf["close"].to_numpy()
        remaining_bars = (
            pdf.groupby("ticker", sort=False).cumcount(ascending=False).to_numpy()
        )
        trades, next_allowed_entry = [], 0
        for entry in np.flatnonzero(pdf["is_signal"]):
            if entry >= next_allowed_entry:
                prices = closes[entry : entry + remaining_bars[entry] + 1]
                stop_hits = np.flatnonzero(
                    prices <= stop_share * np.maximum.accumulate(prices)
                )
                bars_held = stop_hits[0] if len(stop_hits) else remaining_bars[entry]
                trades.append((entry, bars_held, len(stop_hits) > 0))
                next_allowed_entry = entry + bars_held + 1
        if trades:
            entries, bars_held, closed = map(np.array, zip(*trades))
            yield pdf.iloc[entries][["ticker", "trade_date", "close"]].assign(
                last_date=pdf["trade_date"].to_numpy()[entries + bars_held],
                last_close=closes[entries + bars_held],
                bars_held=bars_held,
                closed=closed,
            )


def correlate_pairs(pairs: pd.DataFrame, histories: pd.DataFrame) -> pd.DataFrame:
    """Add each pair's count of overlapping days and its Pearson correlation over those days.

    The correlation is NaN if either series is constant.
    """
    days, col_indices = np.unique(
        np.concatenate(histories["days"].to_list()), return_inverse=True
    )
    row_indices = np.repeat(np.arange(len(histories)), histories["days"].map(len))
    returns = np.full((len(histories), len(days)), np.nan)
    returns[row_indices, col_indices] = np.concatenate(histories["returns"].to_list())

    tickers = pd.Index(histories["ticker"])
    left, right = (
        returns[tickers.get_indexer(pairs[side])] for side in ("ticker_a", "ticker_b")
    )
    overlap = ~np.isnan(left) & ~np.isnan(right)
    common_days = overlap.sum(axis=1)

    def demean(values: np.ndarray) -> np.ndarray:
        # Subtract the first overlapping value so that a constant series becomes exactly zero.
        first = np.take_along_axis(
            values, overlap.argmax(axis=1, keepdims=True), axis=1
        )
        shifted = np.where(overlap, values - first, 0)
        return (
            shifted - shifted.sum(axis=1, keepdims=True) / common_days[:, None]
        ) * overlap

    def dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.einsum("ij,ij->i", a, b)

    with np.errstate(invalid="ignore", divide="ignore"):
        left, right = demean(left), demean(right)
        correlation = dot(left, right) / np.sqrt(dot(left, left) * dot(right, right))
    return pairs.assign(
        common_days=common_days, correlation=np.clip(correlation, -1, 1)
    )


def find_correlated_tile_pairs(
    tiles: pd.DataFrame, histories: pd.DataFrame, min_correlation: float, min_days: int
) -> pd.DataFrame:
    """Self-join each tile and return the pairs that meet ``min_correlation`` and ``min_days``."""
    joined = tiles.merge(
        tiles, on=["list_id", "low_block", "high_block"], suffixes=("_a", "_b")
    )
    candidates = joined.query(
        "ticker_a < ticker_b and (block_a != block_b or low_block == high_block)"
    )
    pairs = candidates[["ticker_a", "ticker_b"]].drop_duplicates()
    scored = correlate_pairs(pairs, histories)
    return pairs[
        (scored["common_days"] >= min_days) & (scored["correlation"] >= min_correlation)
    ]


def sign_buckets(batches: Batches, planes: np.ndarray) -> Batches:
    """Standardise each ``vector`` and hash it to one LSH bucket per band by projection signs."""
    bands, bits, width = planes.shape
    for pdf in batches:
        vectors = np.stack(pdf["vector"].to_list())
        vectors = vectors - vectors.mean(axis=1, keepdims=True)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        sign_bits = vectors @ planes.reshape(bands * bits, width).T > 0
        buckets = sign_bits.reshape(len(pdf), bands, bits) @ (1 << np.arange(bits))
        yield pdf.assign(vector=list(vectors), buckets=list(buckets))


def find_similar_pairs(tile: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Return pairs across a tile's two blocks with a correlation of at least ``threshold``.

    Vectors must already be standardised.
    """
    left, right = (
        tile[tile["block"] == tile[side]] for side in ("low_block", "high_block")
    )
    width = len(tile["vector"].iloc[0])
    a, b = (
        np.array(side["vector"].to_list()).reshape(-1, width) for side in (left, right)
    )
    correlations = a @ b.T
    i, j = np.nonzero(correlations >= threshold)
    if tile["low_block"].iloc[0] == tile["high_block"].iloc[0]:
        i, j = i[i < j], j[i < j]
    return pd.DataFrame(
        {
            "one": left["ticker"].to_numpy()[i],
            "other": right["ticker"].to_numpy()[j],
            "correlation": np.minimum(correlations[i, j], 1),
        }
    )


def gram_cells(batches: Batches, width: int) -> Batches:
    """Compute the Gram matrix of a partition's vectors and emit one row per cell."""
    gram = np.zeros((width, width))
    for pdf in batches:
        vectors = np.stack(pdf["vector"].to_list())
        gram += vectors.T @ vectors
    yield pd.DataFrame({"cell": np.arange(gram.size), "value": gram.ravel()})
