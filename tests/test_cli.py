import re

import pytest

from barhouse.cli import build_parser, main
from barhouse.commands import COMMANDS
from barhouse.queries import sql
from barhouse.queries.common import read_bars
from barhouse.sources.inputs import Inputs
from tests.support import (
    assert_same_rows,
    evening_of,
    make_price_row,
    run_sql,
    get_sample_data_dir,
    session,
    make_vendor_bar,
    write_inputs,
)


@pytest.mark.parametrize("command", COMMANDS)
def test_command_help_includes_docstring(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([command.__name__.replace("_", "-"), "--help"])
    assert command.__doc__ in capsys.readouterr().out


def test_import_to_evening_screener_end_to_end(spark, tmp_path, messy_data):
    common_args = ["--warehouse", str(tmp_path / "warehouse"), "--data", messy_data]
    output_dir = str(tmp_path / "picks")
    main(["import-prices", *common_args])
    main(
        [
            "run-evening",
            *common_args,
            "--run-id",
            "3",
            "--today",
            "2026-07-01",
            "--output",
            output_dir,
        ]
    )
    expected = run_sql(sql.load_sql("close_to_screener"), messy_data)
    assert len(expected) > 0
    assert_same_rows(spark.read.parquet(output_dir), expected)
    with pytest.raises(ValueError, match="already has a price table"):
        main(["import-prices", *common_args])


def test_warehouse_query_includes_newly_loaded_day(tmp_path, capsys):
    data_dir = write_inputs(
        tmp_path / "in",
        stock_prices=[make_price_row("OLD", session(0), 11.0, open=10.0)],
        vendor_bars=[make_vendor_bar(1, "NEW", session(1), 12.0, open=10.0)],
        load_runs=[(1, evening_of(session(1)), "schedule")],
        watchlist=[(1, "NEW")],
    )
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    main(["init", *warehouse_args, "--grain", "day"])
    main(["import-prices", *warehouse_args, "--data", data_dir])
    main(["daily-load", *warehouse_args, "--data", data_dir, "--run-id", "1"])
    main(["query", "top_daily_gainers", *warehouse_args])
    stdout = capsys.readouterr().out
    assert re.search(r"OLD *\|2026-01-05\|10.0.*\n.NEW *\|2026-01-06\|20.0", stdout)
    assert (tmp_path / "warehouse/stock_prices/day=20260106").exists()

    main(["query", "data_is_up_to_date", *warehouse_args])
    assert re.search(r"data_is_up_to_date *\|1", capsys.readouterr().out)
    with pytest.raises(ValueError, match="give it --data"):
        main(["query", "scan_bars", *warehouse_args])


def test_query_applies_parameters_and_rejects_unknown_ones(messy_data, capsys):
    base_args = [
        "query",
        "scan_bars",
        "--data",
        messy_data,
        "--set",
        "end=2026-07-03",
        "--set",
    ]
    main([*base_args, "start=2026-07-02"])
    stdout = capsys.readouterr().out
    assert "|2026-07-02|" in stdout and "|2026-06-22|" not in stdout
    with pytest.raises(ValueError, match="no parameter 'begin'"):
        main([*base_args, "begin=2026-07-02"])


def test_models_pass_audits_after_maintenance_commands(
    spark, tmp_path, messy_data, capsys
):
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    common_args = [*warehouse_args, "--data", messy_data]
    watchlist_path = tmp_path / "watchlist.csv"
    watchlist_path.write_text("tickers\nUNLISTED\n")

    main(["import-prices", *common_args])
    main(["catch-up", *common_args])
    main(
        [
            "backfill",
            *common_args,
            "--day",
            "2026-06-22",
            "--watchlist",
            str(watchlist_path),
        ]
    )
    for command in ("fill-gaps", "restate", "merge-feed", "adjust-for-splits"):
        main([command, *common_args])
    for command in ("build-revisions", "purge", "recover", "refresh-models"):
        main([command, *warehouse_args])

    for audit in ("audit-metrics", "audit-mart"):
        main([audit, *warehouse_args, "--output", str(tmp_path / audit)])
        expected_rows, *error_counts = (
            spark.read.parquet(str(tmp_path / audit)).groupBy().sum().first()
        )
        assert expected_rows > 0 and not any(error_counts)

    capsys.readouterr()
    main(["check-prices", *common_args])
    assert re.search(r"duplicate_check *\|0 *\|PASS", capsys.readouterr().out)
    main(["sql", *warehouse_args, "SELECT DISTINCT ticker FROM fact_stock_daily"])
    assert "UNLISTED" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("training", "command"),
    [
        ("breakout_outcome_model", "score-breakouts"),
        ("volatility_forecast", "forecast-volatility"),
    ],
)
def test_saved_model_scores_latest_day(spark, tmp_path, warehouse, training, command):
    data_dir = get_sample_data_dir("sf0.001")
    model_dir, training_output, scoring_output = (
        str(tmp_path / name) for name in ("model", "trained", "scored")
    )
    warehouse.fact.replace(read_bars(spark, data_dir))
    main(
        [
            "query",
            training,
            "--data",
            data_dir,
            "--set",
            f"model_dir={model_dir}",
            "--output",
            training_output,
        ]
    )
    main(
        [
            command,
            "--warehouse",
            warehouse.root,
            "--model-dir",
            model_dir,
            "--output",
            scoring_output,
        ]
    )

    actual_df = spark.read.parquet(scoring_output)
    expected_df = spark.read.parquet(training_output).filter(
        f"trade_date = '{warehouse.fact.latest()}'"
    )
    assert not actual_df.isEmpty()
    assert_same_rows(actual_df, expected_df.select(*actual_df.columns))


def test_stream_command_stops_after_processing_available_data(
    spark, tmp_path, messy_data
):
    landing_dir, live_dir, checkpoint_dir = (
        str(tmp_path / name) for name in ("landing", "live", "progress")
    )
    Inputs(spark, messy_data).trade_ticks.write.parquet(landing_dir)
    main(
        [
            "stream-candles",
            "--live",
            live_dir,
            "--arrivals",
            landing_dir,
            "--checkpoint",
            checkpoint_dir,
        ]
    )
    expected = run_sql(sql.load_sql("stream_minute_candles"), messy_data)
    assert_same_rows(
        spark.read.parquet(f"{live_dir}/minute_candles").drop("hour"), expected
    )
