"""Test helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime, time
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barhouse import schemas
from barhouse.sources.table import Table

INPUT_SCHEMAS = {
    "stock_prices": schemas.STOCK_PRICES,
    "vendor_bars": schemas.VENDOR_BARS,
    "vendor_frames": schemas.VENDOR_FRAMES,
    "watchlist": schemas.WATCHLIST,
    "load_runs": schemas.LOAD_RUNS,
    "market_holidays": schemas.MARKET_HOLIDAYS,
    "split_notices": schemas.SPLIT_NOTICES,
    "trade_ticks": schemas.TRADE_TICKS,
}

MONDAY = date(2026, 1, 5)


def get_sample_data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@contextmanager
def settings(values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set Spark configs. Use only for keys the test session does not already set."""
    conf = SparkSession.active().conf
    for key, value in values.items():
        conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            conf.unset(key)


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def stop(*_args, **_kwargs):
    raise Stopped


def utc(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def session(index: int, start_date: date = MONDAY) -> date:
    """Return the date ``index`` weekdays after ``start_date``."""
    return np.busday_offset(start_date, index).item()


def evening_of(day: date) -> datetime:
    return datetime.combine(day, time(22), UTC)


def make_price_row(ticker: str, day: date, close: float | None, **fields) -> dict:
    """Build a price row with all OHLC prices set to ``close``, loaded on the evening of ``day``."""
    prices = dict.fromkeys(schemas.PRICE_FIELDS, close)
    row = {
        "ticker": ticker,
        "trade_date": day,
        **prices,
        "volume": 1000,
        "run_ts": evening_of(day),
    }
    return row | fields


def make_price_history(
    closes: Sequence[float | None],
    ticker: str = "AAA",
    volumes: Sequence[int | None] | None = None,
    start: int = 0,
) -> list[dict]:
    """Build price rows for consecutive weekdays."""
    volumes = [1000] * len(closes) if volumes is None else volumes
    return [
        make_price_row(ticker, session(start + index), close, volume=volume)
        for index, (close, volume) in enumerate(zip(closes, volumes, strict=True))
    ]


def make_vendor_bar(
    bar_id: int, ticker: str | None, day: date | None, value: float | None, **fields
):
    """Build a vendor bar for run 1 with OHLCV set to ``value``, fetched after market close."""
    key = {"bar_id": bar_id, "run_id": 1, "ticker": ticker, "trade_date": day}
    values = dict.fromkeys(schemas.BAR_FIELDS, value)
    return key | values | {"fetched_at": evening_of(day or MONDAY)} | fields


def make_tick(trade_id: int, traded_at: str, price: float | None, **fields) -> dict:
    """Build a trade tick for ten AAA shares with no reporting delay."""
    timestamps = dict.fromkeys(("traded_at", "reported_at"), utc(traded_at))
    return (
        {"trade_id": trade_id, "ticker": "AAA", "price": price, "shares": 10}
        | timestamps
        | fields
    )


def make_arrow_table(
    rows: Iterable[Mapping | Sequence], schema: StructType
) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    rows: Iterable, schema: StructType | str = schemas.STOCK_PRICES
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return SparkSession.active().createDataFrame(make_arrow_table(rows, schema), schema)


def write_inputs(folder: Path, **tables: Iterable) -> str:
    """Write the input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, ()), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def list_data_files(folder: str | Path) -> set[Path]:
    return set(Path(folder).rglob("*.parquet"))


@contextmanager
def unreadable_before(day: date, *tables: Table) -> Iterator[None]:
    """Temporarily corrupt all partitions before the one for ``day``, so reading them fails."""
    original_contents = {
        path: path.read_bytes()
        for table in tables
        for path in list_data_files(table.path)
        if path.parent.name < f"{table.grain}={table.partitions.label_of(day)}"
    }
    assert original_contents
    for path in original_contents:
        path.write_bytes(b"spoiled on purpose, for a test")
    yield
    for path, content in original_contents.items():
        path.write_bytes(content)


def sum_scan_metric(build_query: Callable[[], DataFrame], metric_name: str) -> int:
    """Run a query and sum the given metric across its Parquet scans."""
    with settings({"spark.sql.adaptive.enabled": "false"}):
        df = build_query()
        df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    nodes = map(leaves.apply, range(leaves.size()))
    scans = [node for node in nodes if "parquet" in node.nodeName()]
    return sum(scan.metrics().apply(metric_name).value() for scan in scans)


def collect_column(df: DataFrame, column: str, order: str = "trade_date") -> list:
    return [
        row[column]
        for row in sorted(df.toArrow().to_pylist(), key=lambda row: row[order])
    ]


def collect_sorted_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorting by float columns last so rounding cannot change the order."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    table = table.select(list(columns or table.column_names))
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*(values.to_pylist() for values in sorted_table.columns)))


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order, with a float tolerance of 1e-9."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(
        collect_sorted_tuples(actual), collect_sorted_tuples(expected)
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a statement in DuckDB, with bounded memory and no spilling to disk."""
    with duckdb.connect(config={"memory_limit": "4GB", "temp_directory": ""}) as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in INPUT_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(statement).to_arrow_table()
