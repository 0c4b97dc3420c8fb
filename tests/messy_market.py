"""A small market dataset with a wide range of data quality issues. All values are synthetic."""

from __future__ import annotations

import json
import math
import random
from datetime import date, timedelta

from barhouse.schemas import BAR_FIELDS
from tests.support import evening_of, make_price_row, session, utc, make_vendor_bar

TICKERS = [
    "AAA",
    "aaa",
    "AAA ",
    "",
    "B.B",
    "ＡＡＡ",
    "\U0001f4c8",
    "tickers",
    "TWIN",
    "FLAT",
    "THIN",
]
HOLIDAYS = [date(2025, 12, 25), date(2026, 1, 19), date(2026, 6, 19), date(2026, 7, 3)]
DAYS = [session(index, date(2025, 10, 1)) for index in range(195)]


def _make_prices(rng: random.Random) -> list[dict]:
    market_returns = [rng.gauss(0.004, 0.02) for _ in DAYS]
    rows = []
    for ticker_index, ticker in enumerate(name for name in TICKERS if name != "TWIN"):
        price = 50.0
        for day, market_return in zip(DAYS, market_returns):
            is_rally = day > DAYS[-25]
            if ticker != "FLAT":
                price *= (
                    1
                    + (abs(market_return) if is_rally else market_return)
                    + rng.gauss(0, 0.003 * ticker_index)
                )
            if ticker == "B.B" and day == date(2026, 3, 2):
                price /= 4
            if rng.random() < (0.6 if ticker == "THIN" or day in HOLIDAYS else 0.03):
                continue
            row = make_price_row(
                ticker,
                day,
                round(price, 2),
                open=round(price * rng.uniform(0.93, 1.03), 2),
                high=round(price * 1.02, 2),
                low=round(price * 0.94, 2),
                volume=(
                    9000
                    if day == DAYS[-1]
                    else rng.choice([-5, 0, 100, 100, 300, 900, 4000])
                ),
            )
            if rng.random() < 0.06:
                row[rng.choice(BAR_FIELDS)] = rng.choice([None, None, 0])
            if rng.random() < 0.04:
                row["run_ts"] = evening_of(
                    rng.choice([d for d in DAYS[-30:] if d >= day])
                )
            rows += [row] * rng.choice([1] * 15 + [3])
            if rng.random() < 0.04:
                corrected_at = evening_of(rng.choice([day, DAYS[-5]])) + timedelta(
                    minutes=1
                )
                close = rng.choice([None, row["close"], round(price * 1.01, 2)])
                rows.append(row | {"close": close, "run_ts": corrected_at})
    rows += [row | {"ticker": "TWIN"} for row in rows if row["ticker"] == "AAA"]
    rows += [
        make_price_row("YOUNG", day, 10 * 1.05**day_index)
        for day_index, day in enumerate(DAYS[-30:])
    ]
    rows += [
        make_price_row("SILENT", day, 10.0 + day_index % 7, volume=None)
        for day_index, day in enumerate(DAYS)
    ]
    rows += [
        make_price_row("WEEKEND", day, 5.0)
        for day in (date(2026, 6, 13), date(2026, 6, 28))
    ]
    return [*rows, make_price_row("ONCE", DAYS[9], 1.0)]


def _make_runs() -> list[tuple]:
    return [
        (1, utc("2026-06-23T22:00"), "schedule", None),
        (2, utc("2026-07-01T12:00"), "backfill", date(2026, 6, 22)),
        (4, utc("2026-07-01T20:00"), "schedule", None),
        (3, utc("2026-07-01T20:00"), "manual", None),
        (5, utc("2026-07-02T19:59:59"), "manual", None),
        (6, utc("2026-07-04T01:00"), "schedule", None),
    ]


def _make_vendor_bars(rng: random.Random) -> list[dict]:
    days = [
        None,
        date(2026, 6, 22),
        date(2026, 6, 30),
        date(2026, 7, 1),
        date(2026, 7, 2),
    ]
    rows = []
    for bar_id in range(1200):
        run_id, started_at, _, _ = rng.choice(_make_runs())
        row = make_vendor_bar(
            bar_id,
            rng.choice([*TICKERS, None, "UNLISTED", "WEEKEND"]),
            rng.choice(days),
            rng.choice([None, math.nan, *[round(rng.uniform(-5, 9000), 2)] * 6]),
            run_id=rng.choice([run_id] * 20 + [99]),
            fetched_at=started_at + timedelta(minutes=rng.randrange(3)),
        )
        if rng.random() < 0.2:
            row[rng.choice(BAR_FIELDS)] = rng.choice(
                [None, math.nan, math.inf, -math.inf, 0.0]
            )
        rows += [row] * rng.choice([1, 1, 1, 2])
    return rows


def _make_vendor_frames(rng: random.Random) -> list[tuple]:
    def make_ticker_entry() -> dict | None:
        values = {name.title(): rng.choice([1, 2.5, 70.25, 1e3]) for name in BAR_FIELDS}
        return rng.choice(
            [values, values, values | {"Low": "1.5"}, {"Close": 2}, {}, None]
        )

    rows = []
    for frame_id in range(40):
        valid_json = json.dumps(
            {ticker: make_ticker_entry() for ticker in rng.sample(TICKERS, 4)}
        )
        payload = rng.choice(
            [valid_json] * 8 + [valid_json[:-1], None, "", "[]", "{}", "try later"]
        )
        fetched_at = utc("2026-07-10T10:00") + timedelta(days=rng.randrange(2))
        rows += [(frame_id, rng.choice(DAYS[:3]), fetched_at, payload)] * rng.choice(
            [1, 2]
        )
    return rows


def _make_ticks(rng: random.Random) -> list[tuple]:
    boundary_times = [
        "06-29T13:30",
        "06-29T20:00",
        "06-30T04:00",
        "06-30T15:00",
        "07-01T19:55",
    ]
    rows = []
    for trade_id in range(500):
        traded_at = utc(f"2026-{rng.choice(boundary_times)}") + timedelta(
            seconds=30 * rng.randint(-3, 3)
        )
        row = (
            trade_id,
            rng.choice([*TICKERS[:4], "AAA", "AAA", "ONCE", None]),
            traded_at,
            rng.choice([None, 0.0, *[round(rng.uniform(50, 400), 2)] * 10]),
            rng.choice([None, -1, 0, *range(1, 20)]),
            traded_at
            + timedelta(seconds=rng.choice([-1, 0, 0, 60, 60.000001, 100_000])),
        )
        rows += [row] * rng.choice([1, 1, 2])
    return rows


def tables(seed: int = 0) -> dict[str, list]:
    """Generate all input tables, keyed by name, with their rows in random order."""
    rng = random.Random(seed)
    announced_at = utc("2026-01-01T00:00")
    watchlist_entries = [
        *TICKERS,
        None,
        "  ",
        "YOUNG",
        "UNKNOWN",
        'see "later", maybe\nnot',
    ]
    rows_by_table = {
        "stock_prices": _make_prices(rng),
        "vendor_bars": _make_vendor_bars(rng),
        "vendor_frames": _make_vendor_frames(rng),
        "watchlist": [
            (rng.randrange(5), rng.choice(watchlist_entries)) for _ in range(45)
        ],
        "load_runs": _make_runs(),
        "market_holidays": [
            (day, None) for day in [*HOLIDAYS, HOLIDAYS[0], date(2026, 7, 4)]
        ],
        "split_notices": [
            (1, "B.B", date(2026, 3, 2), 3.0, announced_at),
            (2, "B.B", date(2026, 3, 2), 2.0, announced_at),
            (2, "B.B", date(2026, 3, 2), 2.0, announced_at),
            (3, "B.B", date(2026, 3, 1), 2.0, announced_at),
            (4, "AAA", date(2026, 2, 2), None, announced_at + timedelta(days=1)),
            (5, "AAA", date(2026, 2, 2), 5.0, announced_at),
            (6, "aaa", date(2026, 6, 30), 0.1, announced_at),
            (7, "aaa", date(2026, 7, 1), 2.0, announced_at),
        ],
        "trade_ticks": _make_ticks(rng),
    }
    for rows in rows_by_table.values():
        rng.shuffle(rows)
    return rows_by_table
