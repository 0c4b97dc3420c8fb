from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from barhouse.learning import breakouts, styles, suspects, volatility
from barhouse.queries.common import read_bars
from barhouse.schemas import PRICE_FIELDS
from tests.support import (
    assert_same_rows,
    make_df,
    make_price_history,
    get_sample_data_dir,
    session,
    collect_sorted_tuples,
)

TEST_START_DATE = session(220)


def make_market_data(tickers=40, num_days=300):
    """Generate random-walk price rows with a fixed drift and volatility per ticker."""
    rng = np.random.default_rng(0)
    rows = []
    for n in range(tickers):
        sigma = rng.uniform(0.005, 0.03)
        closes = 50 * np.cumprod(
            1 + rng.normal(sigma * rng.choice([-0.1, 0.5]), sigma, num_days)
        )
        bars = make_price_history(
            closes.tolist(), f"T{n:02}", rng.integers(500, 1500, num_days).tolist()
        )
        for bar, open_price in zip(bars, [closes[0], *closes]):
            wick_factors = 1 + sigma * rng.random(2)
            bar["open"] = open_price
            bar["high"] = max(open_price, bar["close"]) * wick_factors[0]
            bar["low"] = min(open_price, bar["close"]) / wick_factors[1]
        rows += bars
    return rows


def read_evaluation(spark, model_dir):
    return spark.read.json(f"{model_dir}/evaluation").first()


def test_breakout_model_beats_chance_and_reports_test_auc(spark, tmp_path):
    predictions = breakouts.breakout_outcome_model(
        make_df(make_market_data()), TEST_START_DATE, str(tmp_path)
    ).toPandas()
    train = predictions[predictions.split == "train"]
    assert train.trade_date.max() < session(220 - breakouts.HORIZON)
    assert ((train.probability - train.outcome) ** 2).mean() < train.outcome.var(ddof=0)

    test = predictions[predictions.split == "test"].dropna()
    positive_scores, negative_scores = (
        test.probability[test.outcome == outcome].to_numpy() for outcome in (1, 0)
    )
    auc = (positive_scores[:, None] > negative_scores).mean()
    assert auc > 0.6
    assert read_evaluation(spark, tmp_path).model == pytest.approx(auc, abs=0.01)


def test_breakout_model_handles_empty_or_single_class_training_set(tmp_path):
    bars = make_df(
        make_price_history([100.0 + n for n in range(70)], volumes=list(range(70)))
    )
    untrained_df = breakouts.breakout_outcome_model(
        bars, session(0), str(tmp_path / "untrained")
    )
    assert set(collect_sorted_tuples(untrained_df, "probability")) == {(0.5,)}
    single_class_df = breakouts.breakout_outcome_model(
        bars, session(65), str(tmp_path / "one_sided")
    )
    assert set(collect_sorted_tuples(single_class_df, "probability")) == {(1.0,)}


def test_volatility_forecast_beats_trailing_baseline_on_test_set(spark, tmp_path):
    bars = read_bars(spark, get_sample_data_dir("sf0.01"))
    predictions = volatility.volatility_forecast(
        bars, date(2026, 4, 1), str(tmp_path)
    ).toPandas()
    assert np.isfinite(predictions.forecast).all() and (predictions.forecast >= 0).all()

    abs_errors = (
        predictions[["forecast", "vol_20d"]].sub(predictions.actual, axis=0).abs()
    )
    mae = abs_errors.groupby(predictions.split).mean()
    assert mae.forecast["train"] < mae.vol_20d["train"]
    assert mae.forecast["test"] < 0.95 * mae.vol_20d["test"]
    report = read_evaluation(spark, tmp_path)
    assert [report.model, report.baseline] == pytest.approx(mae.loc["test"].tolist())


@pytest.mark.parametrize("learner", [breakouts, volatility])
def test_features_and_training_rows_have_no_test_period_leakage(learner):
    bars = make_df(make_market_data(tickers=3))
    before_test_start = F.col("trade_date") < TEST_START_DATE

    def get_examples_before_test_start(source_df):
        examples_df = learner.examples(source_df, TEST_START_DATE).where(
            before_test_start
        )
        return examples_df.select(
            "ticker", "trade_date", "split", F.col("features").cast("string")
        )

    assert_same_rows(
        get_examples_before_test_start(bars),
        get_examples_before_test_start(bars.where(before_test_start)),
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_style_clusters_are_compact_and_numbered_by_first_ticker(spark, scale):
    assignments = styles.ticker_style_clusters(
        read_bars(spark, get_sample_data_dir(scale))
    ).toPandas()
    features = assignments[list(styles.FEATURE_COLUMNS)]
    scaled_features = (features - features.mean()) / features.std()
    centroids = scaled_features.groupby(assignments.cluster).mean().to_numpy()
    squared_distances = ((scaled_features.to_numpy()[:, None] - centroids) ** 2).sum(
        axis=2
    )

    assert assignments.sort_values("ticker").cluster.unique().tolist() == [
        1,
        2,
        3,
        4,
        5,
    ]
    assert (squared_distances.argmin(axis=1) + 1 == assignments.cluster).mean() >= 0.95
    assert (
        squared_distances.min(axis=1).sum()
        <= 0.55 * (scaled_features**2).to_numpy().sum()
    )


@pytest.mark.parametrize("kinds", [1, 2, 5])
def test_tickers_with_identical_features_share_cluster(kinds):
    closes = [10.0 + n % 3 for n in range(60)]
    volumes = [1] * 30 + [7**exponent for exponent in range(kinds)]
    rows = [
        bar
        for n, volume in enumerate(volumes)
        for bar in make_price_history(closes, f"T{n:02}", [volume] * 60)
    ]
    assignments = collect_sorted_tuples(
        styles.ticker_style_clusters(make_df(rows)), "ticker", "cluster"
    )
    assert [cluster for _, cluster in assignments] == [1] * 30 + list(
        range(1, kinds + 1)
    )


def test_anomaly_scores_flag_injected_errors_but_not_stock_split():
    rows = make_market_data(tickers=20)
    # Inject synthetic errors that all pass the fixed range and volume checks.
    for index in (100, 5999):
        rows[index] |= {field: rows[index][field] * 10 for field in PRICE_FIELDS}
    rows[400]["high"] *= 2
    rows[700]["volume"] *= 1000
    rows[1000] |= {field: rows[999][field] for field in PRICE_FIELDS}
    rows[1300] |= {field: rows[1300][field] / 2 for field in ("open", "low")}
    for bar in rows[1600:1800]:
        bar |= {field: bar[field] / 4 for field in PRICE_FIELDS}
    rows[1900] |= {"close": None, "open": 0.0, "volume": -1}

    scores = collect_sorted_tuples(suspects.suspect_bar_scores(make_df(rows)))
    assert len(scores) == len(rows)
    ranked_indices = sorted(range(len(rows)), key=lambda index: -scores[index][2])
    top_one_percent = set(ranked_indices[: len(rows) // 100])
    expected_anomalies = {
        100: "close_spike",
        400: "long_wick",
        700: "odd_volume",
        1000: "stale_copy",
        1300: "odd_open",
        5999: "close_spike",
    }
    assert {
        index: scores[index][3] for index in expected_anomalies
    } == expected_anomalies
    assert expected_anomalies.keys() <= top_one_percent
    assert expected_anomalies.keys() - {1000} <= set(ranked_indices[:6])
    assert 1600 not in top_one_percent
