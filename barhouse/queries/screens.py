"""Stock screens and their backtests."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barhouse.analytics import backtests, portfolios, screens, sequential
from barhouse.operators.dedupe import current_bars_by_ticker
from barhouse.operators.models import latest_mart_day
from barhouse.operators.splits import split_adjusted_prices
from barhouse.queries.common import read_bars, read_histories
from barhouse.sources.inputs import Inputs


def daily_screener(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 volume-confirmed breakouts on the latest day."""
    return screens.select_top_breakouts(
        latest_mart_day(read_histories(spark, data_dir))
    )


def screener_as_of(
    spark: SparkSession,
    data_dir: str,
    instant: datetime = datetime(2026, 6, 1, tzinfo=UTC),
) -> DataFrame:
    """Return the screener as of a past timestamp, excluding later backfills and corrections."""
    prices_as_of = Inputs(spark, data_dir).prices.filter(F.col("run_ts") <= instant)
    return screens.select_top_breakouts(
        latest_mart_day(current_bars_by_ticker(prices_as_of))
    )


def watchlist_screener(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the screener separately for each watchlist."""
    mart_day = latest_mart_day(read_histories(spark, data_dir))
    return portfolios.watchlist_screener(mart_day, Inputs(spark, data_dir).watchlist)


def trading_signals_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickers above their average, near their peak and with high volume on the latest day."""
    day = screens.latest_date(Inputs(spark, data_dir).prices)
    return screens.trading_signals(read_histories(spark, data_dir), day)


def trading_signals_on_date(
    spark: SparkSession, data_dir: str, day: date = date(2026, 2, 19)
) -> DataFrame:
    """Run the trend, drawdown and volume screen for a past date."""
    return screens.trading_signals_on_date(Inputs(spark, data_dir).prices, day)


def screener_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the screener's picks for every past date with their forward returns."""
    return backtests.screener_backtest(read_histories(spark, data_dir))


def screener_portfolio(
    spark: SparkSession, data_dir: str, today: date = date(2026, 6, 30)
) -> DataFrame:
    """Compute return, turnover, growth and drawdown for screener picks held for five days."""
    notices = Inputs(spark, data_dir).split_notices
    adjusted = split_adjusted_prices(read_bars(spark, data_dir), notices, today)
    return backtests.screener_portfolio(screener_backtest(spark, data_dir), adjusted)


def screener_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest 48 combinations of the screener's thresholds."""
    return backtests.screener_threshold_sweep(read_histories(spark, data_dir))


def momentum_decile_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forward returns by month and momentum decile."""
    return backtests.momentum_decile_returns(read_histories(spark, data_dir))


def trailing_stop_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate breakout trades with a 10% trailing stop, one position per ticker at a time."""
    return sequential.trailing_stop_trades(read_histories(spark, data_dir))
