"""Tests that streaming output is unaffected by arrival order, duplicates and restarts."""

import os
import re
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from barhouse.queries import sql
from barhouse.queries.common import read_bars
from barhouse.sources.inputs import Inputs
from barhouse.streaming import alerts, candles, feed_health, prices
from barhouse.streaming.arrivals import Arrivals
from barhouse.streaming.tables import LiveWarehouse
from tests.support import assert_same_rows, run_sql, stop


def start_load(live, arrivals, data):
    return prices.stream_load(
        live, arrivals, lambda: Inputs(live.spark, data).watchlist
    )


def start_features(live, arrivals, _data):
    return prices.stream_features(live, arrivals)


def start_health(live, arrivals, _data):
    return feed_health.stream_feed_health(live, arrivals)


def start_candles(live, arrivals, _data):
    return candles.stream_minute_candles(live, arrivals)


def start_alerts(live, arrivals, data):
    if live.breakout_levels.is_new():
        alerts.publish_breakout_levels(live, read_bars(live.spark, data))
    return alerts.stream_breakout_alerts(live, arrivals)


class FailingStreamSource(Arrivals):
    """Source that fails after a micro-batch is written but before Spark commits it."""

    def start(self, spark, schema, process_batch):
        return super().start(
            spark, schema, lambda batch_df: stop(process_batch(batch_df))
        )


@pytest.mark.parametrize(
    ("query", "source", "start", "table"),
    [
        ("stream_load", "vendor_bars", start_load, "prices"),
        ("stream_features", "stock_prices", start_features, "mart"),
        ("stream_feed_health", "vendor_bars", start_health, "feed_health"),
        ("stream_minute_candles", "trade_ticks", start_candles, "minute_candles"),
        ("stream_breakout_alerts", "trade_ticks", start_alerts, "breakout_alerts"),
    ],
)
def test_stream_handles_out_of_order_duplicate_and_replayed_input(
    spark, tmp_path, messy_data, query, source, start, table
):
    live = LiveWarehouse(spark, str(tmp_path / "live"))
    input_dir = tmp_path / "arrivals"
    checkpoint_dir = str(tmp_path / "progress")
    input_dir.mkdir()
    rows = pq.read_table(Path(messy_data, f"{source}.parquet"))
    midpoint = len(rows) // 2

    pq.write_table(rows[: midpoint + 50], input_dir / "first.parquet")
    with pytest.raises(StreamingQueryException, match="Stopped"):
        start(
            live, FailingStreamSource(str(input_dir), checkpoint_dir), messy_data
        ).awaitTermination()
    after_first_batch = getattr(live, table).read().toArrow()
    assert len(after_first_batch) > 0

    arrivals = Arrivals(str(input_dir), checkpoint_dir)
    start(live, arrivals, messy_data).awaitTermination()
    assert_same_rows(getattr(live, table).read(), after_first_batch)

    # This late-arriving file overlaps the first and has a modification time from years ago.
    pq.write_table(rows[midpoint:], input_dir / "late.parquet")
    os.utime(input_dir / "late.parquet", (1e9, 1e9))
    resumed_query = start(live, arrivals, messy_data)
    resumed_query.awaitTermination()
    assert [progress.batchId for progress in resumed_query.recentProgress] == [1]
    assert_same_rows(
        getattr(live, table).read(), run_sql(sql.load_sql(query), messy_data)
    )

    if query == "stream_load":
        expected = run_sql(sql.load_sql("rejected_bars"), messy_data)
        assert_same_rows(
            live.rejected_bars.read().select(*expected.column_names), expected
        )


def test_uneven_files_are_batched_by_size_limit_across_restart(
    spark, tmp_path, messy_data
):
    live = LiveWarehouse(spark, str(tmp_path / "live"))
    input_dir = tmp_path / "arrivals"
    input_dir.mkdir()
    rows = pq.read_table(Path(messy_data, "vendor_bars.parquet"))
    split_points = [0, 1, 2, len(rows) - 3, len(rows) - 2, len(rows) - 1, len(rows)]
    for n, (start, end) in enumerate(pairwise(split_points)):
        pq.write_table(rows[start:end], input_dir / f"{n}.parquet")
        os.utime(input_dir / f"{n}.parquet", (1e9 + n, 1e9 + n))
    source_args = (
        str(input_dir),
        str(tmp_path / "progress"),
        (input_dir / "0.parquet").stat().st_size * 5 // 2,
    )

    with pytest.raises(StreamingQueryException, match="Stopped"):
        start_load(
            live, FailingStreamSource(*source_args), messy_data
        ).awaitTermination()
    start_load(live, Arrivals(*source_args), messy_data).awaitTermination()
    source_logs = sorted((tmp_path / "progress" / "sources" / "0").glob("[0-9]"))
    batches = [
        "".join(re.findall(r"(\d)\.parquet", log.read_text())) for log in source_logs
    ]
    assert batches == ["01", "2", "34", "5"]
    assert_same_rows(
        live.prices.read(), run_sql(sql.load_sql("stream_load"), messy_data)
    )
