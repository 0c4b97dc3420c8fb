"""Tests that incremental refreshes resume from stored tail state without reading old partitions."""

import random
import shutil

import pytest
from pyspark.sql import functions as F

from barhouse import schemas
from barhouse.operators import tails
from barhouse.plans import builds, refresh, stale
from barhouse.plans.stale import TickerSpans
from barhouse.sources.backlog import ChangeLog
from barhouse.sources.snapshot import Snapshot
from barhouse.sources.table import Table
from tests.markets import MARKET, assert_matches_full_rebuild, make_random_walk
from tests.support import (
    Stopped,
    make_df,
    make_price_history,
    make_price_row,
    session,
    stop,
    collect_sorted_tuples,
    unreadable_before,
)

NEW_DAY_PRICES = [
    make_price_row(name, session(260), 120.0)
    for name in ("DAILY", "THIN", "YOUNG", "BRIEF", "NEW")
]


def get_all_tables(warehouse):
    return [table for table in vars(warehouse).values() if isinstance(table, Table)]


@pytest.fixture
def no_rebuilds(built, monkeypatch):
    for build in ("build_metrics", "build_mart", "build_tails"):
        monkeypatch.setattr(builds, build, lambda *_: pytest.fail("rebuilt"))


def test_tail_matches_hand_computed_values():
    closes = [None, *map(float, range(100)), None, *map(float, range(100, 110))]
    (tail,) = tails.tails_of(make_df(make_price_history(closes))).collect()
    assert (tail.earlier_closes, tail.milestones) == (
        49,
        [session(1), session(52), session(104)],
    )
    assert [bar.close for bar in tail.bars] == closes[50:]


@pytest.mark.parametrize(
    "stopped_in", [None, (refresh, "merge_mart"), (ChangeLog, "clear")]
)
def test_new_day_refresh_skips_old_partitions(
    built, no_rebuilds, monkeypatch, stopped_in
):
    with unreadable_before(session(260), *get_all_tables(built)):
        built.prices.upsert(make_df(NEW_DAY_PRICES))
        refresh.refresh_fact(built)
        if stopped_in:
            with monkeypatch.context() as patch, pytest.raises(Stopped):
                patch.setattr(*stopped_in, stop)
                refresh.refresh_metrics_and_mart(built)
        refresh.refresh_metrics(built)
        refresh.refresh_mart(built)
    assert built.fact.read().count() == len(MARKET) + len(NEW_DAY_PRICES)
    assert_matches_full_rebuild(built)


@pytest.mark.parametrize(
    ("ticker", "changed", "first_needed"),
    [("DAILY", 250, 250), ("THIN", 240, 240), ("DAILY", 210, 153)],
    ids=["within the tail", "within a thin tail", "from a milestone"],
)
def test_correction_reads_only_required_lookback(built, ticker, changed, first_needed):
    with unreadable_before(session(first_needed), *get_all_tables(built)):
        refresh.refresh_models(
            built, make_df([make_price_row(ticker, session(changed), None)]), True
        )
    assert_matches_full_rebuild(built)


def test_refresh_recovers_from_failure_between_mart_and_unlisted_writes(
    built, monkeypatch
):
    original_replace_dates = Table.replace_dates

    def fail_unless_mart(table, *args, **kwargs):
        (original_replace_dates if table is built.mart else stop)(
            table, *args, **kwargs
        )

    # The backfill qualifies YOUNG for the mart; the change to short-lived BRIEF only affects ranks.
    changes = [
        *make_random_walk("YOUNG", range(200, 225)),
        make_price_row("BRIEF", session(120), 900.0),
    ]
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Table, "replace_dates", fail_unless_mart)
        refresh.refresh_models(built, make_df(changes), corrections=True)
    refresh.refresh_mart(built)
    refresh.refresh_models(
        built,
        make_df(make_price_row("DAILY", session(n), 1.0) for n in (119, 255)),
        True,
    )
    assert_matches_full_rebuild(built)


def test_random_changes_with_lagging_mart_match_full_rebuild(warehouse, monkeypatch):
    monkeypatch.setattr(stale, "MAX_NAMED_TICKERS", 3)
    rng = random.Random(0)
    tickers = [f"T{n}" for n in range(30)]

    def make_bar(ticker, n):
        return make_price_row(
            ticker, session(n), rng.choice([None, 0.0, *range(90, 110)]), volume=n
        )

    rows = [
        make_bar(ticker, n)
        for ticker in tickers
        for n in range(rng.randrange(150), 200, len(ticker) - 1)
    ]
    refresh.refresh_models(warehouse, make_df(rows))
    for end in (210, 280, 281):
        upsert_keys = {
            (rng.choice(tickers), end - int(rng.expovariate(1 / 30)))
            for _ in range(150)
        }
        warehouse.fact.upsert(make_df(make_bar(*key) for key in sorted(upsert_keys)))
        rows_to_delete = [
            *rng.sample(rows, 8),
            *(row for row in rows if row["ticker"] == "T0"),
        ]
        warehouse.fact.apply(
            make_df(rows_to_delete).withColumn("action", F.lit("delete"))
        )
        (refresh.refresh_metrics if end == 280 else refresh.refresh_metrics_and_mart)(
            warehouse
        )
    assert_matches_full_rebuild(warehouse)

    def summarize_tails(df):
        close_count = F.col("earlier_closes") + F.size(F.array_compact("bars.close"))
        return sorted(
            df.filter(close_count > 0)
            .select("ticker", "milestones", close_count)
            .collect()
        )

    assert summarize_tails(warehouse.tails.read()) == summarize_tails(
        tails.tails_of(warehouse.fact.read())
    )


@pytest.mark.parametrize("lost", ["state", "state/tails"])
def test_missing_state_is_rebuilt(built, lost):
    shutil.rmtree(f"{built.root}/{lost}")
    refresh.refresh_models(built, make_df(NEW_DAY_PRICES))
    assert_matches_full_rebuild(built)


@pytest.mark.parametrize("most_named", [0, 1, 10])
def test_ticker_spans_return_all_required_rows_for_any_read_strategy(
    built_once, monkeypatch, most_named
):
    monkeypatch.setattr(stale, "MAX_NAMED_TICKERS", most_named)
    start_sessions = {
        "THIN": 3,
        "BRIEF": 100,
        "it's ${odd}\\": 200,
        "DAILY": 250,
        "YOUNG": 250,
    }
    spans_df = make_df(
        ((ticker, session(n)) for ticker, n in start_sessions.items()),
        "ticker string, since date",
    )
    actual_keys = collect_sorted_tuples(
        TickerSpans(spans_df).read(built_once.fact), *schemas.BAR_KEY
    )
    all_keys = [(row["ticker"], row["trade_date"]) for row in MARKET]
    assert {
        key for key in all_keys if key[1] >= session(start_sessions.get(key[0], 999))
    } <= set(actual_keys)
    assert (
        len(actual_keys) == len(set(actual_keys))
        and ("GAPPED", session(150)) not in actual_keys
    )


def test_failed_write_leaves_snapshot_unchanged(spark, tmp_path):
    snapshot = Snapshot(spark, str(tmp_path), spark.range(0).schema)
    assert not snapshot.exists() and snapshot.read().isEmpty()
    for _ in range(3):
        snapshot.replace(snapshot.read().union(spark.range(1)))
    with pytest.raises(Exception, match="disk full"):
        snapshot.replace(snapshot.read().filter(F.raise_error("disk full").isNull()))
    assert snapshot.read().count() == 3
