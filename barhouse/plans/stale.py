"""Identify the tickers that a refresh must recompute and read the stored rows they need."""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.functions.literals import isin_literals
from barhouse.operators import tails
from barhouse.operators.unions import union_by_ticker
from barhouse.plans.warehouse import Warehouse
from barhouse.sources.scratch import stage, stage_and_observe
from barhouse.sources.table import Table

MAX_NAMED_TICKERS = 1_000


class TickerSpans:
    """Date ranges to read, as one row per ticker with its start date in ``since``.

    Most tickers usually need the same few recent days, while a few need much more history. The
    oldest dates are read with an IN filter on those few, which lets Parquet skip other row groups.
    If there are too many for the filter, a semi join covers the dates up to the median start date.
    Later dates are read unfiltered. These choices only affect how many extra rows are returned.
    """

    def __init__(
        self, spans: DataFrame, stage_fn: Callable[[DataFrame], DataFrame] = stage
    ) -> None:
        median_since = F.percentile_approx("since", 0.5)
        self.rows, observed = stage_and_observe(spans, stage_fn, typical=median_since)
        self._typical = observed["typical"]
        sorted_spans = self.rows.select("since", "ticker").orderBy("since")
        self._earliest = sorted_spans.limit(MAX_NAMED_TICKERS + 1).collect()

    @classmethod
    def of_changes(
        cls, changes: DataFrame, dated_by: str = "trade_date"
    ) -> TickerSpans:
        """Create a span for each changed ticker, starting at its earliest change."""
        return cls(changes.groupBy("ticker").agg(F.min(dated_by).alias("since")))

    def read(self, table: Table, days: Collection[date] | None = None) -> DataFrame:
        """Read the rows within the spans, optionally restricted to ``days``.

        The result may include extra rows that are cheap to keep.
        """

        def read_range(since: date, before: date | None) -> DataFrame:
            if days is None:
                return table.read(since, before)
            return table.read_dates(
                [d for d in days if since <= d and (not before or d < before)]
            )

        if not self._earliest:
            return table.read_dates([])
        spans, cutoff_date = self._earliest, None
        if len(spans) > MAX_NAMED_TICKERS:
            cutoff_date = spans[-1].since
            spans = [span for span in spans if span.since < cutoff_date]
        ticker_filter = isin_literals(
            "ticker", [span.ticker for span in spans if span.ticker is not None]
        )
        rows = read_range(self._earliest[0].since, cutoff_date).filter(ticker_filter)
        if cutoff_date is None:
            return rows
        if cutoff_date < self._typical:
            older_rows = read_range(cutoff_date, self._typical)
            rows = union_by_ticker(
                rows, older_rows.join(self._early, "ticker", "left_semi")
            )
        return union_by_ticker(rows, read_range(max(cutoff_date, self._typical), None))

    @cached_property
    def _early(self) -> DataFrame:
        """Tickers whose span starts before the median start date.

        Staged separately so that Spark knows their size and can broadcast them to avoid a shuffle.
        """
        return stage(self.rows.filter(F.col("since") < self._typical).select("ticker"))


class ChangedHistories:
    """Bars for the changed tickers, read once with just enough lookback to fill every window.

    Bars before a ticker's first change come from its lookback state, so loading a new day reads
    no older fact table partitions. ``days`` holds the dates affected by any change.
    """

    def __init__(self, warehouse: Warehouse, changes: DataFrame) -> None:
        self._snapshot = warehouse.tails
        self._tails = warehouse.tails.read()
        stage_fn = warehouse.fact.partitions.stage
        self._spans = TickerSpans(
            tails.get_resume_points(changes, self._tails), stage_fn
        )
        self._rows, observed = stage_and_observe(
            tails.resume_histories(self._spans.rows, self._spans.read(warehouse.fact)),
            stage_fn,
            days=F.collect_set(F.when(F.col("is_reached"), F.col("trade_date"))),
            deletions=F.count_if(~F.col("is_bar")),
        )
        self.days: list[date] = observed["days"]
        self.bars = self._rows.filter("is_bar")
        self.deleted = self._rows.filter(
            ~F.col("is_bar") & F.lit(observed["deletions"] > 0)
        )
        if observed["deletions"] and warehouse.buckets.count():
            # Stage separately so that the union with the recomputed rows preserves bucketing.
            self.deleted = stage_fn(self.deleted)

    def stored_in(self, model: Table) -> DataFrame:
        """Read a model's rows for all affected bars and deleted keys. May include extra rows."""
        return self._spans.read(model, self.days)

    def carry_forward(self) -> None:
        """Save the updated lookback state for the next refresh."""
        self._snapshot.replace(
            tails.advance_tails(self._tails, self._spans.rows, self._rows)
        )
