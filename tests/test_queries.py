"""Test each query against its reference SQL on sample, messy and empty datasets."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from barhouse.queries import sql
from barhouse.queries.catalog import QUERIES
from barhouse.sources.scratch import scratch_scope
from tests.support import get_sample_data_dir, write_inputs

STATEMENTS = sql.load_all_sql()

# Maps each ML query to the reference SQL for its model-independent columns.
QUERIES_WITH_PARTIAL_SQL = {
    "breakout_outcome_model": "breakout_outcomes",
    "volatility_forecast": "volatility_outcomes",
    "ticker_style_clusters": "ticker_traits",
}

# Sort keys for queries with ordered output. A leading minus means descending.
SORT_ORDERS = {
    "top_daily_gainers": "trade_date rank",
    "numbered_history": "ticker trade_date",
    "highest_volume_days": "ticker rank",
    "lowest_volume_days": "ticker rank",
    "most_volatile_monthly": "yr mo",
    "most_volatile_monthly_robust": "yr mo",
    "top_trailing_returns": "-cum_return ticker",
    "down_streaks": "ticker start_date",
    "big_move_streaks": "ticker start_date",
    "rising_volume_streaks": "ticker start_date",
    "longest_win_streak": "-max_streak",
    "monthly_returns": "ticker year_month",
    "daily_screener": "-return_20d ticker",
    "close_to_screener": "-return_20d ticker",
    "trading_signals_latest": "-vol_ratio",
    "trading_signals_on_date": "-vol_ratio",
}


@pytest.fixture(scope="module")
def folders(messy_data, tmp_path_factory):
    empty_dir = write_inputs(tmp_path_factory.mktemp("empty"))
    return {
        "sample": get_sample_data_dir("sf0.001"),
        "messy": messy_data,
        "empty": empty_dir,
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected cases concurrently, since a single query on small data leaves cores idle."""

    def run_query(name, data):
        with scratch_scope(spark):
            return QUERIES[name](spark, folders[data]).toArrow()

    test_items = request.session.items
    selected_cases = [
        item.callspec.params for item in test_items if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["data"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


def test_every_sql_statement_has_registered_query():
    assert STATEMENTS.keys() <= QUERIES.keys()


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert re.findall(r"^\| `(\w+)` \|", query_docs, re.MULTILINE) == list(QUERIES)
