"""Cross-ticker queries: market-wide statistics, watchlist portfolios and co-movement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barhouse.analytics import breadth, comovement, portfolios, returns, similarity
from barhouse.operators.models import unranked_mart
from barhouse.queries.common import read_bars, read_histories
from barhouse.sources.inputs import Inputs


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advances, declines, new highs, volume spikes and breakouts per day."""
    return breadth.market_breadth(unranked_mart(read_histories(spark, data_dir)))


def ticker_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's beta against the whole market."""
    return returns.ticker_beta(read_histories(spark, data_dir))


def similar_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticker pairs across the whole market with nearly identical recent returns."""
    return similarity.similar_tickers(read_bars(spark, data_dir))


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three factors that explain the most variance in recent daily market returns."""
    return similarity.return_factors(read_bars(spark, data_dir))


def watchlist_monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each watchlist's monthly return as an equal-weight portfolio."""
    watchlist = Inputs(spark, data_dir).watchlist
    return portfolios.watchlist_monthly_returns(
        read_histories(spark, data_dir), watchlist
    )


def watchlist_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each watchlist's daily 95% value at risk, expected shortfall and their breaches."""
    watchlist = Inputs(spark, data_dir).watchlist
    return portfolios.watchlist_value_at_risk(
        read_histories(spark, data_dir), watchlist
    )


def watchlist_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between tickers that share a watchlist."""
    watchlist = Inputs(spark, data_dir).watchlist
    return comovement.watchlist_correlations(read_histories(spark, data_dir), watchlist)


def comovement_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster watchlist tickers into connected components of highly correlated pairs."""
    inputs = Inputs(spark, data_dir)
    edges = comovement.find_correlated_watchlist_pairs(
        read_histories(spark, data_dir), inputs.watchlist
    )
    return comovement.comovement_clusters(inputs.prices, edges)
