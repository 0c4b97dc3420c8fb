"""Test physical plan properties that affect performance at scale."""

import re

import pytest

from barhouse.operators import models, ranking
from barhouse.queries.catalog import QUERIES
from barhouse.sources.inputs import Inputs
from tests.support import get_sample_data_dir


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_shuffle_keys(plan):
    return re.findall(r"Arguments: (?:hash|range)partitioning\((\w+)", plan)


@pytest.mark.parametrize(
    "name",
    [
        "drawdown",
        "drawdown_episodes",
        "monthly_returns_pivot",
        "moving_average_crossovers",
        "period_candles",
        "rolling_volatility_strict",
        "top_trailing_returns",
        "volume_spikes_strict",
    ],
)
def test_per_ticker_queries_shuffle_and_sort_once_without_python_udfs(
    spark, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, get_sample_data_dir("sf0.001")))
    assert get_shuffle_keys(plan) == ["ticker"]
    assert len(re.findall(r"^\(\d+\) Sort$", plan, re.MULTILINE)) == 1
    assert not re.search("Python|Pandas|SinglePartition", plan)


def test_mart_shuffles_by_ticker_then_date_and_prunes_columns(spark, plan_of):
    plan = plan_of(
        models.mart_stock_features(Inputs(spark, get_sample_data_dir("sf0.001")).prices)
    )
    assert get_shuffle_keys(plan) == ["ticker", "trade_date"]
    assert (
        "ReadSchema: struct<ticker:string,trade_date:date,close:double,volume:bigint>"
        in plan
    )


def test_large_mart_exchanges_only_partition_counts_per_date(
    spark, plan_of, large_inputs
):
    plan = plan_of(
        models.mart_stock_features(Inputs(spark, get_sample_data_dir("sf0.001")).prices)
    )
    window_and_exchange_nodes = re.findall(
        r"^\(\d+\) (?:Window|\w*Exchange)\nInput .*", plan, re.MULTILINE
    )
    assert window_and_exchange_nodes and not any(
        "ticker" in node for node in window_and_exchange_nodes
    )
    assert "row_number" not in plan


@pytest.mark.parametrize("name", ["scan_bars", "moving_average_recent"])
def test_date_filters_are_pushed_down_to_scan(spark, plan_of, name):
    plan = plan_of(QUERIES[name](spark, get_sample_data_dir("sf0.001")))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(trade_date", plan)


@pytest.mark.parametrize(
    ("name", "staging_module", "bounded"),
    [
        ("trading_signals_on_date", ranking, "trade_date"),
        ("screener_as_of", models, "run_ts"),
    ],
)
def test_historical_screens_push_down_upper_bound_filter(
    spark, plan_of, monkeypatch, name, staging_module, bounded
):
    monkeypatch.setattr(staging_module, "stage", lambda df: df)
    pushed_filters = re.findall(
        "PushedFilters: .*",
        plan_of(QUERIES[name](spark, get_sample_data_dir("sf0.001"))),
    )
    assert pushed_filters and all(
        f"LessThanOrEqual({bounded}" in filters for filters in pushed_filters
    )


@pytest.mark.parametrize(
    "name", ["top_daily_gainers", "screener_backtest", "watchlist_screener"]
)
def test_top_n_queries_apply_partial_limit_before_shuffle(spark, plan_of, name):
    plan = plan_of(QUERIES[name](spark, get_sample_data_dir("sf0.001")))
    assert re.search(r"row_number\(\), \d+, Partial", plan)
