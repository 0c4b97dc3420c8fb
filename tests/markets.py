"""Synthetic market data with daily, gapped, sparse, newly listed and short-lived tickers."""

import random

from barhouse.operators import models
from tests.support import assert_same_rows, list_data_files, make_price_row, session


def make_random_walk(ticker, sessions):
    rng = random.Random(ticker)
    return [
        make_price_row(
            ticker, session(n), rng.uniform(90, 110), volume=rng.randrange(1000)
        )
        for n in sessions
    ]


MARKET = [
    *make_random_walk("DAILY", range(260)),
    *make_random_walk("GAPPED", [n for n in range(260) if n != 100]),
    *make_random_walk("THIN", range(0, 260, 4)),
    *make_random_walk("YOUNG", range(225, 260)),
    *make_random_walk("BRIEF", range(90, 125)),
]


def assert_matches_full_rebuild(warehouse):
    fact_df = warehouse.fact.read()
    assert_same_rows(warehouse.metrics.read(), models.stock_daily_metrics(fact_df))
    assert_same_rows(
        warehouse.mart.read(),
        models.mart_stock_features(fact_df, warehouse.strict_mart),
    )


def list_model_files(warehouse):
    tables = (warehouse.fact, warehouse.metrics, warehouse.mart)
    return set().union(*(list_data_files(table.path) for table in tables))
