import tempfile
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from barhouse.functions.literals import isin_literals
from barhouse.operators import merge
from barhouse.operators.sizing import BROADCAST_BYTES_SETTING, TASK_BYTES_SETTING
from barhouse.plans.warehouse import Warehouse
from barhouse.sources import partitions, scratch
from barhouse.sources.partitions import InterruptedWriteError
from tests.support import (
    list_data_files,
    make_df,
    make_price_row,
    sum_scan_metric,
    settings,
    collect_sorted_tuples,
    utc,
)

JANUARY = date(2026, 1, 5)
FEBRUARY = date(2026, 2, 2)
LATE_FEBRUARY = date(2026, 2, 27)


@pytest.fixture
def table(warehouse):
    rows = [
        make_price_row("AAA", JANUARY, 1.0),
        *[make_price_row("AAA", FEBRUARY, 2.0)] * 2,
    ]
    warehouse.prices.replace(
        make_df([*rows, make_price_row("BBB", LATE_FEBRUARY, 3.0)])
    )
    return warehouse.prices


def closes(df):
    return [
        close
        for _, _, close in collect_sorted_tuples(df, "ticker", "trade_date", "close")
    ]


def test_unwritten_table_is_empty(warehouse):
    assert warehouse.mart.read().isEmpty()
    assert warehouse.mart.latest() is None


def test_date_range_read_prunes_partitions(table):
    df = table.read(since=FEBRUARY, before=LATE_FEBRUARY)
    assert closes(df) == [2, 2]
    assert all("month=202602" in path for path in df.inputFiles())


@pytest.mark.parametrize(
    "too_large",
    [[], [TASK_BYTES_SETTING], [TASK_BYTES_SETTING, BROADCAST_BYTES_SETTING]],
    ids=["small table", "large table", "large table and batch"],
)
def test_upsert_replaces_all_rows_for_key_and_preserves_other_partitions(
    table, too_large
):
    january_files = list_data_files(f"{table.path}/month=202601")
    with settings(dict.fromkeys(too_large, "-1")):
        changes_df = table.upsert(
            make_df(
                [
                    make_price_row("AAA", FEBRUARY, None),
                    make_price_row("CCC", FEBRUARY, 4.0),
                ]
            )
        )
    assert collect_sorted_tuples(changes_df, "ticker", "action") == [
        ("AAA", "update"),
        ("CCC", "insert"),
    ]
    assert closes(table.read()) == [1, None, 3, 4]
    assert list_data_files(f"{table.path}/month=202601") == january_files


def test_inserts_are_append_only_and_idempotent(table):
    files_before = list_data_files(table.path)
    batch_df = make_df([make_price_row("CCC", FEBRUARY, None)])
    table.upsert(batch_df)
    files_after = list_data_files(table.path)
    assert files_before < files_after
    table.upsert(batch_df)
    table.insert_missing(make_df([make_price_row("CCC", FEBRUARY, 9.0)]))
    assert list_data_files(table.path) == files_after


def test_upsert_condition_filters_updates_but_not_inserts(table):
    old_ts = utc("2020-01-01T00:00")
    new_ts = utc("2030-01-01T00:00")
    batch = [
        make_price_row("AAA", JANUARY, 7.0, run_ts=old_ts),
        make_price_row("BBB", LATE_FEBRUARY, 8.0, run_ts=new_ts),
        make_price_row("CCC", JANUARY, 9.0, run_ts=old_ts),
    ]
    table.upsert(make_df(batch), update_if=merge.is_later("run_ts"))
    assert closes(table.read()) == [1, 2, 2, 8, 9]


def test_deletes_can_empty_a_partition(table):
    table.apply(
        merge.compute_changes(
            table.read(), make_df([make_price_row("AAA", JANUARY, 5.0)]), table.key
        )
    )
    assert closes(table.read()) == [5]
    assert table.latest() == JANUARY


def test_table_can_be_overwritten_with_subset_of_itself(table):
    table.replace(table.read().filter(F.col("ticker") == "BBB"))
    assert closes(table.read()) == [3]


def test_replace_dates_preserves_other_dates_in_same_partition(table):
    january_files = list_data_files(f"{table.path}/month=202601")
    new_dates = [date(2026, 1, 6), date(2026, 3, 2)]
    table.replace_dates(
        [LATE_FEBRUARY, *new_dates],
        make_df(make_price_row("CCC", d, 6.0) for d in new_dates),
    )
    assert closes(table.read()) == [1, 2, 2, 6, 6]
    assert january_files < list_data_files(f"{table.path}/month=202601")


def test_upsert_evaluates_batch_once(spark, table):
    rows_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(len(batch))
            yield batch

    batch_df = make_df(
        [make_price_row("AAA", FEBRUARY, 5.0), make_price_row("CCC", JANUARY, 4.0)]
    )
    table.upsert(batch_df.mapInArrow(count_rows, batch_df.schema))
    assert rows_computed.value == 2


def test_partition_grain_is_persisted_and_cannot_change(
    spark, tmp_path, warehouse, table
):
    root = str(tmp_path / "daily")
    Warehouse(spark, root, grain="day")
    assert Warehouse(spark, root).prices.grain == "day"
    with pytest.raises(ValueError, match="is partitioned by day"):
        Warehouse(spark, root, grain="month")
    with pytest.raises(ValueError, match="is partitioned by month"):
        Warehouse(spark, warehouse.root, grain="day")


def test_failed_write_raises_and_leaves_table_unchanged(table):
    failing_expr = F.when(
        F.col("ticker") == "BBB", F.raise_error("disk full")
    ).otherwise(0.0)
    with pytest.raises(Exception, match="disk full"):
        table.replace(table.read().withColumn("close", failing_expr))
    assert closes(table.read()) == [1, 2, 2, 3]


def test_append_ignores_uncommitted_files_from_killed_job(table):
    batch_df = make_df([make_price_row("CCC", FEBRUARY, 4.0)])
    batch_df.write.parquet(f"{table.path}/_temporary/0/task_0001_m_000000/month=202602")
    table.insert_missing(batch_df)
    assert closes(table.read()) == [1, 2, 2, 3, 4]


def test_interrupted_partition_swap_is_detected_and_recoverable(table):
    staging_dir = Path(table.path, ".spark-staging-1")
    staging_dir.mkdir()
    (staging_dir / "_SUCCESS").touch()
    Path(table.path, "month=202601").rename(staging_dir / "month=202601")
    with pytest.raises(InterruptedWriteError):
        table.read()
    table.partitions.recover()
    assert closes(table.read()) == [1, 2, 2, 3]


def test_large_partition_is_written_by_multiple_tasks(spark, warehouse):
    bar = make_df([make_price_row("AAA", JANUARY, 1.0)]).first().asDict()
    df = spark.range(20_000, numPartitions=8).withColumns(
        {k: F.lit(v) for k, v in bar.items()}
    )
    with settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}):
        warehouse.prices.replace(df.withColumn("ticker", F.col("id").cast("string")))
    assert len(list_data_files(f"{warehouse.prices.path}/month=202601")) == 8


def test_ticker_filter_skips_most_row_groups(spark, warehouse, monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_GROUP", 500)
    bar = make_df([make_price_row("AAA", JANUARY, 1.0)]).first().asDict()
    df = spark.range(200_000).withColumns({k: F.lit(v) for k, v in bar.items()})
    trade_date = F.date_add("trade_date", (F.col("id") / 4000).cast("int"))
    ticker = (F.col("id") % 4000).cast("string")
    warehouse.fact.replace(df.withColumns({"ticker": ticker, "trade_date": trade_date}))

    def read_histories():
        return warehouse.fact.read().filter(
            isin_literals("ticker", [str(n * 333) for n in range(12)])
        )

    assert read_histories().count() == 12 * 50
    assert sum_scan_metric(read_histories, "numOutputRows") < 200_000 / 10


def test_isin_literals_handles_special_characters():
    texts = [
        "it's",
        "back\\slash\\",
        "${spark.app.name}",
        "a\nb\x00",
        "%_\\%",
        "😀",
        "",
        '"',
    ]
    df = make_df([(text,) for text in [*texts, "other"]], "text string")
    assert {
        row.text for row in df.filter(isin_literals("text", texts)).collect()
    } == set(texts)


def test_scratch_scope_deletes_only_its_own_files(spark):
    outer_df = scratch.stage(spark.range(3))
    with scratch.scratch_scope(spark):
        staged_file, *_ = scratch.stage(spark.range(3)).inputFiles()
        assert scratch.get_shared_dir(spark).removeprefix("file:") in staged_file
    assert not Path(staged_file.removeprefix("file://")).exists()
    assert outer_df.count() == 3


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_CONF):
        scratch.get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_local_session_falls_back_to_temp_dir_without_setting_checkpoint_dir():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    shared_dir = scratch.get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
    assert shared_dir == f"file:{tempfile.gettempdir()}"
