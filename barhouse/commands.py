"""CLI command implementations. Each function's parameters define the command's options."""

from __future__ import annotations

import inspect
import typing
from collections.abc import Sequence
from datetime import UTC, date, datetime
from types import ModuleType
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

from barhouse.analytics.screens import BreakoutScreen
from barhouse.functions.clock import NEW_YORK
from barhouse.learning import breakouts, volatility
from barhouse.operators.dedupe import current_bars_by_ticker
from barhouse.plans import (
    builds,
    evening,
    loads,
    lookback,
    refresh,
    reports,
    retractions,
    signals,
    upkeep,
)
from barhouse.plans.warehouse import Warehouse
from barhouse.queries.catalog import QUERIES
from barhouse.schemas import BAR_KEY
from barhouse.sources.inputs import Inputs
from barhouse.sources.partitions import Grain
from barhouse.streaming import alerts, candles, feed_health, prices
from barhouse.streaming.arrivals import Arrivals
from barhouse.streaming.tables import LiveWarehouse


def parse_instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def exchange_today() -> date:
    """Return the current date in the exchange's time zone."""
    return datetime.now(ZoneInfo(NEW_YORK.zone)).date()


class QuerySource(typing.NamedTuple):
    """A query's data source: either an input directory or a warehouse root."""

    data: str | None
    warehouse: str | None


_PARSERS = {
    date: date.fromisoformat,
    datetime: parse_instant,
    int: int,
    str | None: str,
    Grain: str,
}


def init(warehouse: Warehouse, grain: Grain) -> None:
    """Choose, before its first load, whether a batch or live warehouse is partitioned by day."""
    Warehouse(warehouse.spark, warehouse.root, grain=grain)


def import_prices(warehouse: Warehouse, inputs: Inputs) -> None:
    """Bootstrap a warehouse from an existing price table."""
    if not warehouse.prices.is_new():
        raise ValueError(f"{warehouse.root} already has a price table.")
    warehouse.prices.replace(inputs.prices)


def daily_load(warehouse: Warehouse, inputs: Inputs, run_id: int) -> None:
    """Load one run's bars for the watchlist."""
    loads.daily_load(warehouse, inputs, run_id)


def backfill(
    warehouse: Warehouse, inputs: Inputs, day: date, loaded_at: datetime
) -> None:
    """Backfill one trade date for the watchlist."""
    loads.backfill_date(warehouse, inputs, day, loaded_at)


def catch_up(warehouse: Warehouse, inputs: Inputs) -> None:
    """Load every run that started after the latest stored row."""
    loads.catch_up(warehouse, inputs)


def merge_feed(warehouse: Warehouse, inputs: Inputs) -> DataFrame:
    """Upsert the full feed into the price table and return row counts by action."""
    return upkeep.upsert_prices(warehouse, inputs.vendor_bars).groupBy("action").count()


def validate_feed(warehouse: Warehouse, inputs: Inputs) -> None:
    """Validate vendor bars and store each as accepted or quarantined."""
    upkeep.validate_feed(warehouse, inputs.vendor_bars)


def fill_gaps(warehouse: Warehouse, inputs: Inputs) -> DataFrame:
    """Backfill missing sessions from the feed and report the outcome for each."""
    return upkeep.fill_gaps(warehouse, inputs.vendor_bars, inputs.holidays)


def restate(warehouse: Warehouse, inputs: Inputs) -> None:
    """Overwrite stored history with the vendor's adjusted downloads."""
    upkeep.restate_history(warehouse, inputs.vendor_frames)


def purge(warehouse: Warehouse) -> None:
    """Deduplicate the price table, keeping the latest row per ticker and date."""
    upkeep.purge_duplicates(warehouse)


def retract_day(warehouse: Warehouse, day: date) -> None:
    """Delete one date from the price table and all three models, and recompute dependent rows."""
    retractions.retract_dates(warehouse, [day])


def retract_closed_days(warehouse: Warehouse, inputs: Inputs) -> None:
    """Delete weekend and holiday bars from all tables, and recompute dependent rows."""
    retractions.retract_closed_days(warehouse, inputs.holidays)


def recover(warehouse: Warehouse) -> None:
    """Restore batch or streaming tables to a readable state after an interrupted write."""
    LiveWarehouse(warehouse.spark, warehouse.root).recover()


def build_models(warehouse: Warehouse) -> None:
    """Rebuild the fact, metrics and mart tables from the price table."""
    builds.build_models(warehouse)


def build_revisions(warehouse: Warehouse) -> None:
    """Build the revision history of each bar in the price table."""
    builds.build_revisions(warehouse, warehouse.prices.read())


def adjust_for_splits(warehouse: Warehouse, inputs: Inputs, today: date) -> None:
    """Build the split-adjusted price history."""
    builds.build_adjusted_prices(
        warehouse, warehouse.prices.read(), inputs.split_notices, today
    )


def refresh_models(warehouse: Warehouse, corrections: bool) -> None:
    """Run an exact refresh of the fact, metrics and mart tables from the price table."""
    refresh.refresh_models(warehouse, corrections=corrections)


def refresh_summaries(warehouse: Warehouse) -> None:
    """Create or refresh the monthly summaries that let the latest signals skip a history scan."""
    signals.refresh_summaries(warehouse)


def lay_out_histories(warehouse: Warehouse) -> None:
    """Bucket the current bars by ticker, so that reports avoid a shuffle until the next load."""
    reports.ensure_bucketed_histories(warehouse)


def refresh_by_lookback(warehouse: Warehouse) -> None:
    """Run an approximate refresh of the models using fixed 50- and 120-day lookbacks."""
    lookback.refresh_models(warehouse)


def audit_metrics(warehouse: Warehouse) -> DataFrame:
    """Compare the stored metrics with a rebuild."""
    return lookback.audit_metrics(warehouse)


def audit_mart(warehouse: Warehouse) -> DataFrame:
    """Compare the stored mart with a rebuild."""
    return lookback.audit_mart(warehouse)


def check_prices(warehouse: Warehouse, inputs: Inputs, today: date) -> DataFrame:
    """Run data quality checks on the price table and copy failing rows to quarantine."""
    return upkeep.check_prices(
        warehouse, warehouse.prices.read(), inputs.holidays, today
    )


def reconcile_loads(warehouse: Warehouse, inputs: Inputs) -> DataFrame:
    """Reconcile each run's downloads against the price table and record any that are missing."""
    return loads.reconcile_loads(warehouse, inputs, warehouse.prices.read())


def check_mart(warehouse: Warehouse, today: date) -> DataFrame:
    """Run data quality checks on the mart and save the report."""
    return evening.check_mart(warehouse, today)


def screen(
    warehouse: Warehouse, min_return: float, max_volatility: float, picks: int
) -> DataFrame:
    """List the top breakouts on the stored mart's latest date."""
    return evening.screen_mart(
        warehouse, BreakoutScreen(min_return, max_volatility, picks)
    )


def run_evening(
    warehouse: Warehouse, inputs: Inputs, run_id: int, today: date
) -> DataFrame:
    """Load a run, refresh the models, then validate and screen the mart."""
    return evening.run_evening(warehouse, inputs, run_id, today)


def publish_reports(warehouse: Warehouse, today: date) -> DataFrame:
    """Write each price report to its own table and return the control totals."""
    reports.publish_reports(warehouse, reports.ReportDates(today))
    return reports.control_totals(warehouse)


def publish_tables(warehouse: Warehouse, database: str) -> None:
    """Register the price and model tables in the catalog and keep them in sync on later writes."""
    warehouse.publish(database)


def sql(warehouse: Warehouse, database: str, statement: str) -> DataFrame:
    """Query the price table and the three models in Spark SQL, by qualified or unqualified name."""
    catalog = warehouse.spark.catalog
    warehouse.attach(database)
    previous_database = catalog.currentDatabase()
    catalog.setCurrentDatabase(database)
    try:
        return warehouse.spark.sql(statement)
    finally:
        catalog.setCurrentDatabase(previous_database)


def score_breakouts(warehouse: Warehouse, model_dir: str) -> DataFrame:
    """Score the latest date's breakout candidates with a saved outcome model."""
    return _score_latest_day(warehouse, breakouts, model_dir).select(
        *BAR_KEY, "probability"
    )


def forecast_volatility(warehouse: Warehouse, model_dir: str) -> DataFrame:
    """Apply a saved volatility model to the latest date."""
    scored = _score_latest_day(warehouse, volatility, model_dir)
    return scored.select(*BAR_KEY, "vol_20d", "forecast")


def _score_latest_day(
    warehouse: Warehouse, model: ModuleType, model_dir: str
) -> DataFrame:
    latest_date = warehouse.fact.latest()
    if latest_date is None:
        raise ValueError(f"{warehouse.root} has no fact table yet.")
    examples = model.examples(warehouse.fact.read(), test_from=latest_date)
    return model.score(
        examples.filter(examples["trade_date"] == latest_date), model_dir
    )


def stream_load(live: LiveWarehouse, arrivals: Arrivals, inputs: Inputs) -> None:
    """Stream incoming vendor files into the live price table."""
    prices.stream_load(live, arrivals, lambda: inputs.watchlist).awaitTermination()


def stream_features(live: LiveWarehouse, arrivals: Arrivals) -> None:
    """Update the live mart from a stream of price files."""
    prices.stream_features(live, arrivals).awaitTermination()


def stream_feed_health(live: LiveWarehouse, arrivals: Arrivals) -> None:
    """Count invalid bars per hour from a stream of vendor files."""
    feed_health.stream_feed_health(live, arrivals).awaitTermination()


def stream_candles(live: LiveWarehouse, arrivals: Arrivals) -> None:
    """Aggregate a stream of trade files into one-minute candles."""
    candles.stream_minute_candles(live, arrivals).awaitTermination()


def publish_levels(live: LiveWarehouse, warehouse: Warehouse) -> None:
    """Publish a warehouse's 20-day highs as breakout levels for the alert stream."""
    alerts.publish_breakout_levels(
        live, current_bars_by_ticker(warehouse.prices.read())
    )


def stream_alerts(live: LiveWarehouse, arrivals: Arrivals) -> None:
    """Emit breakout alerts from a stream of trade files."""
    alerts.stream_breakout_alerts(live, arrivals).awaitTermination()


def query(
    spark: SparkSession, name: str, source: QuerySource, parameters: Sequence[str]
) -> DataFrame:
    """Run a named query on an input directory, or a price report or mart check on a warehouse."""
    query_fn = QUERIES[name]
    types = typing.get_type_hints(query_fn)
    valid_keys = [
        key for key in inspect.signature(query_fn).parameters if types[key] in _PARSERS
    ]
    kwargs = {}
    for parameter in parameters:
        key, _, raw_value = parameter.partition("=")
        if key not in valid_keys:
            raise ValueError(
                f"{name} has no parameter {key!r}; it takes {valid_keys or 'none'}."
            )
        kwargs[key] = _PARSERS[types[key]](raw_value)
    if source.warehouse is None:
        return query_fn(spark, source.data, **kwargs)

    if name in reports.REPORTS or "today" in valid_keys:
        kwargs.setdefault("today", exchange_today())
    if name in reports.REPORTS:
        warehouse = Warehouse(spark, source.warehouse)
        return reports.run_report(warehouse, name, reports.ReportDates(**kwargs))
    if "warehouse" not in valid_keys:
        raise ValueError(f"{name} runs on a folder of inputs; give it --data.")
    return query_fn(spark, source.data, **kwargs, warehouse=source.warehouse)


COMMANDS = (
    init,
    import_prices,
    daily_load,
    backfill,
    catch_up,
    merge_feed,
    validate_feed,
    fill_gaps,
    restate,
    purge,
    retract_day,
    retract_closed_days,
    recover,
    build_models,
    build_revisions,
    adjust_for_splits,
    refresh_models,
    refresh_summaries,
    lay_out_histories,
    refresh_by_lookback,
    audit_metrics,
    audit_mart,
    check_prices,
    reconcile_loads,
    check_mart,
    screen,
    run_evening,
    publish_reports,
    publish_tables,
    sql,
    score_breakouts,
    forecast_volatility,
    stream_load,
    stream_features,
    stream_feed_health,
    stream_candles,
    publish_levels,
    stream_alerts,
    query,
)
