"""Test forecasts against hand-calculated values, model invariants and holdout accuracy."""

import math
import random
from collections import defaultdict
from itertools import pairwise
from statistics import fmean, stdev

import pytest

from tests.support import (
    assert_same_rows,
    bar,
    make_daily_series,
    day,
    create_df,
    hour,
    make_hourly_bar,
    collect_records,
    values,
)
from wickline.forecasting import exponential
from wickline.forecasting.evaluation import (
    MIN_HISTORY_ROWS,
    compute_accuracy_metrics,
    compare_methods,
    cross_validate,
    predict_holdout,
)
from wickline.forecasting.methods import Drift, Momentum, Trend, WeeklyLevel
from wickline.forecasting.model import forecast
from wickline.forecasting.training import UnfittableSeriesError, validate_series
from wickline.functions.utc import DAY, HOUR
from wickline.jobs.forecasts import ForecastSettings, build_forecasts, train_model
from wickline.plans import forecasts, jobs
from wickline.sources.datasets import read_dataset
from wickline.sources.views import register_views

OPENS = [10.0, 12.0, 11.0, 11.0, 15.0, 14.0, 18.0, 16.0]
INTERVAL_COLUMNS = ("lower_bound", "forecast", "upper_bound")
PRICE_METHODS = [Drift(), Trend(), Momentum()]


def get_fittable_series(bars, column="price_open", min_rows=3):
    """Return time-ordered values for each pair with enough rows and no duplicate timestamps."""
    points_by_pair = defaultdict(list)
    for pair, timestamp, value in values(
        bars, "asset_pair", "time_period_start", column
    ):
        if None not in (pair, timestamp, value):
            points_by_pair[pair].append((timestamp, value))
    return {
        pair: [value for _, value in series]
        for pair, series in points_by_pair.items()
        if len(series) == len(dict(series)) >= min_rows
    }


def compute_relative_error(rows, predict):
    predicted_and_actual = [(predict(row), row["actual"]) for row in rows]
    return fmean(
        abs(a - b) / (abs(a) + abs(b)) if a or b else 0 for a, b in predicted_and_actual
    )


def coverage(rows):
    return fmean(
        row["lower_bound"] <= row["actual"] <= row["upper_bound"] for row in rows
    )


@pytest.mark.parametrize(
    "method, first, last",
    [
        (Drift(), (11.664012, 16.857143, 22.050274), (3.824042, 22, 40.175958)),
        (Trend(), (14.289648, 17.928571, 21.567495), (18.441453, 24, 29.558547)),
    ],
)
def test_closed_form_methods_match_reference_values(spark, method, first, last):
    steps = values(
        forecast(create_df(spark, make_daily_series("A", OPENS)), method),
        "ts",
        *INTERVAL_COLUMNS,
    )
    assert [step[0] for step in steps] == [day(i) for i in range(8, 15)]
    assert steps[0][1:] == pytest.approx(first)
    assert steps[-1][1:] == pytest.approx(last)


@pytest.mark.parametrize("method", PRICE_METHODS)
def test_constant_series_produces_constant_forecast(spark, method):
    constants = [-3.0, 0.0, 1e-8, 0.1, 1e7]
    bars = [bar(str(value), day(i * i), value) for value in constants for i in range(9)]
    for pair, *interval in values(
        forecast(create_df(spark, bars), method), "asset_pair", *INTERVAL_COLUMNS
    ):
        assert interval == pytest.approx([float(pair)] * 3, rel=1e-12, abs=0)


@pytest.mark.parametrize("method", [*PRICE_METHODS, WeeklyLevel()])
def test_intervals_are_finite_and_ordered_with_nondecreasing_width(spark, method):
    choose = random.Random(5).choice
    edge_case_prices = [0.0, -1.0, 1e-8, 1.0, 1.1, 1e7, None]
    bars = [
        bar(f"pair {pair}", day(i * choose([1, 1, 900])), choose(edge_case_prices))
        for pair in range(300)
        for i in range(1, pair % 9)
    ]
    rows = collect_records(forecast(create_df(spark, bars), method, horizon=8))
    assert values(rows, "asset_pair") == sorted(list(get_fittable_series(bars)) * 8)
    widths = defaultdict(list)
    for pair, _, lower, predicted, upper in values(
        rows, "asset_pair", "step", *INTERVAL_COLUMNS
    ):
        assert math.isfinite(upper - lower) and lower <= predicted <= upper
        widths[pair].append(upper - lower)
    # Seasonal intervals scale with the daily level, so only compare widths for the same weekday.
    stride = 7 if isinstance(method, WeeklyLevel) else 1
    assert all(
        by_step[::stride] == sorted(by_step[::stride]) for by_step in widths.values()
    )


def test_momentum_extends_trend_and_ignores_trailing_outlier(spark):
    rising = [100 * 1.01**i for i in range(60)]
    bars = make_daily_series("rising", rising) + make_daily_series(
        "bad tick", [*rising, 10 * rising[-1]]
    )
    one_step_df = forecast(create_df(spark, bars), Momentum(), horizon=1)
    outlier_forecast, rising_forecast = values(one_step_df, "forecast")
    assert outlier_forecast == pytest.approx(rising[-1])
    assert rising[-1] * 1.001 < rising_forecast < rising[-1] * 1.01


def test_weekly_level_captures_seasonality_and_is_robust_to_spike(spark):
    def get_volume(day_offset):
        return 50.0 if day(day_offset).weekday() >= 5 else 100.0

    bars = make_daily_series(
        "A", [get_volume(i) * (20 if i == 190 else 1) for i in range(200)]
    )
    predicted = values(
        forecast(create_df(spark, bars), WeeklyLevel()), "step", "forecast"
    )
    expected = [get_volume(i) for i in range(200, 207)]
    assert [value for _, value in predicted] == pytest.approx(expected, rel=0.2)


@pytest.mark.parametrize("method", [*PRICE_METHODS, WeeklyLevel()])
def test_holdout_values_do_not_leak_into_training(spark, method):
    train_bars = make_daily_series("A", OPENS * 5)
    holdout_bars = make_daily_series(
        "A", [0.0, -5.0, 1e6, 17.0, 17.0, 3.0, 99.0], first_day=len(train_bars)
    )
    holdout_df = predict_holdout(create_df(spark, train_bars + holdout_bars), method)
    assert values(holdout_df, "ts", "actual") == values(
        holdout_bars, "time_period_start", "price_open"
    )
    assert_same_rows(
        holdout_df.drop("actual"), forecast(create_df(spark, train_bars), method)
    )


def test_daily_forecast_is_accurate_with_calibrated_intervals(spark, large_dir):
    series = get_fittable_series(
        read_dataset(spark, large_dir, "historical_data"), min_rows=37
    )
    train_series = {pair: opens[:-7] for pair, opens in series.items()}
    rows = collect_records(forecasts.forecast_holdout(spark, large_dir))
    assert len(rows) == 7 * len(train_series) >= 1000

    naive_error = compute_relative_error(
        rows, lambda row: train_series[row["asset_pair"]][-1]
    )
    assert compute_relative_error(rows, lambda row: row["forecast"]) <= naive_error
    assert 0.9 <= coverage(rows) <= 0.99
    step_sd = {
        pair: stdev(b - a for a, b in pairwise(opens))
        for pair, opens in train_series.items()
    }
    is_sharp = [
        upper - lower <= 8 * step_sd[pair] * math.sqrt(step)
        for pair, step, lower, _, upper in values(
            rows, "asset_pair", "step", *INTERVAL_COLUMNS
        )
    ]
    assert fmean(is_sharp) >= 0.85


def test_volume_forecast_outperforms_naive_baseline(spark, large_dir):
    bars = read_dataset(spark, large_dir, "historical_data")
    series = get_fittable_series(bars, "volume_traded", min_rows=37)
    rows = collect_records(forecasts.forecast_volume(spark, large_dir))
    assert len(rows) == 7 * len(series) >= 1000
    assert all(0 <= row["forecast"] < math.inf for row in rows)
    naive_error = compute_relative_error(
        rows, lambda row: series[row["asset_pair"]][-8]
    )
    assert (
        compute_relative_error(rows, lambda row: row["forecast"]) <= 0.8 * naive_error
    )


@pytest.mark.parametrize(
    "query, dataset, period, time, largest_move",
    [
        (jobs.job_forecast, "historical_data", DAY, "time_period_start", 0.15),
        (forecasts.forecast_hourly, "real_time_data", HOUR, "ts", 0.03),
    ],
)
def test_published_forecasts_start_near_last_open_and_cover_holdout(
    spark, large_dir, query, dataset, period, time, largest_move
):
    bars = read_dataset(spark, large_dir, dataset)
    published = query(spark, large_dir).dropna(subset="forecast")
    predicted = values(published, time, "asset_pair", "forecast")
    assert len(predicted) == 7 * len(get_fittable_series(bars))
    first_forecasts = {
        pair.replace('"', ""): value for _, pair, value in reversed(predicted)
    }
    within_tolerance = [
        abs(first_forecasts[pair.replace('"', "")] - opens[-1])
        <= largest_move * abs(opens[-1])
        for pair, opens in get_fittable_series(bars, min_rows=37).items()
    ]
    assert len(within_tolerance) >= 100 and fmean(within_tolerance) >= 0.95
    holdout_df = predict_holdout(bars, Momentum(period), min_rows=MIN_HISTORY_ROWS)
    assert coverage(collect_records(holdout_df)) >= 0.9


def test_compare_methods_matches_individual_evaluations(spark, awkward_dir):
    bars = read_dataset(spark, awkward_dir, "historical_data")
    expected = []
    for method in PRICE_METHODS:
        metrics_df = compute_accuracy_metrics(
            predict_holdout(bars, method, min_rows=MIN_HISTORY_ROWS), "step"
        )
        metric_rows = collect_records(metrics_df.select("step", "smape", "coverage"))
        expected += [{"method": method.name, **row} for row in metric_rows]
    assert len(expected) == 21
    assert_same_rows(compare_methods(bars, *PRICE_METHODS), expected)


def test_cross_validation_penalises_misses_and_skips_short_history_folds(spark):
    linear_prices = [float(i) for i in range(44)]
    bars = make_daily_series("line", linear_prices) + make_daily_series(
        "crash", [*linear_prices[:36], 0.0]
    )
    columns = (
        "asset_pair",
        "folds",
        "coverage",
        "direction_accuracy",
        "interval_score",
    )
    crash_metrics, linear_metrics = values(
        cross_validate(create_df(spark, bars), Drift()), *columns
    )
    assert linear_metrics == ("line", 2, 1, 1, 0)
    assert crash_metrics[1:] == pytest.approx((1, 6 / 7, 6 / 7, 40 * 36 / 7))


def fit_exponential_smoothing(opens, alpha):
    level, sse = opens[0], 0.0
    for value in opens[1:]:
        sse += (value - level) ** 2
        level += alpha * (value - level)
    return sse, level


@pytest.mark.parametrize("block_rows", [7, 100_000])
def test_tuned_smoothing_matches_reference_grid_search(
    spark, awkward_dir, monkeypatch, block_rows
):
    monkeypatch.setattr(exponential, "_BLOCK_ROWS", block_rows)
    series = get_fittable_series(read_dataset(spark, awkward_dir, "historical_data"))
    rows = collect_records(forecasts.forecast_smoothing_fit(spark, awkward_dir))
    assert values(rows, "asset_pair", "n") == sorted(
        (pair, len(s)) for pair, s in series.items()
    )
    for row in rows:
        opens = series[row["asset_pair"]]
        assert (row["sse"], row["forecast"]) == pytest.approx(
            fit_exponential_smoothing(opens, row["alpha"]), rel=1e-9
        )
        min_sse = min(
            fit_exponential_smoothing(opens, alpha_pct / 100)[0]
            for alpha_pct in range(1, 101)
        )
        assert row["sse"] == pytest.approx(min_sse, rel=1e-9, abs=0)


def test_training_records_skipped_pairs_and_holdout_metrics(
    spark, awkward_dir, tmp_path
):
    session = spark.newSession()
    null_opens_df = create_df(session, make_daily_series("no opens", [None] * 5))
    bars = read_dataset(session, awkward_dir, "historical_data").unionByName(
        null_opens_df
    )
    tables = train_model(bars, str(tmp_path))
    skipped_df = tables.skipped.read()
    validation_df = validate_series(bars)
    assert set(values(skipped_df, "status")) == {"too_short", "repeated_time"}
    assert_same_rows(
        skipped_df, validation_df.filter("status != 'ok'").select(skipped_df.columns)
    )
    assert values(tables.model.read(), "asset_pair") == sorted(
        get_fittable_series(bars)
    )
    assert_same_rows(
        tables.metrics.read(),
        compute_accuracy_metrics(predict_holdout(bars, Momentum())),
    )
    assert session.sql("SELECT price_open FROM training_view").count() == bars.count()


def test_abort_reports_unfittable_series_and_preserves_previous_model(spark, tmp_path):
    abort_settings = ForecastSettings(on_error="abort")
    valid_bars = make_daily_series("good", OPENS)
    tables = build_forecasts(
        create_df(spark, valid_bars), str(tmp_path), abort_settings
    )
    mixed_df = create_df(spark, valid_bars + make_daily_series("young", [1.0, 2.0]))
    with pytest.raises(UnfittableSeriesError, match=r"'young' \(too_short\)"):
        build_forecasts(mixed_df, str(tmp_path), abort_settings)
    with pytest.raises(UnfittableSeriesError, match="young"):
        validate_series(mixed_df, on_error="abort")
    assert tables.model.version() == 1


def test_stored_model_predicts_new_horizon_without_training_data(spark, tmp_path):
    bars = create_df(spark, make_daily_series('"A"', OPENS))
    build_forecasts(bars, str(tmp_path), ForecastSettings(Trend()))
    settings = ForecastSettings(Trend(), horizon=2, level=0.5)
    tables = build_forecasts(
        create_df(spark, []), str(tmp_path), settings, retrain=False
    )
    assert_same_rows(
        tables.forecasts.read(), forecast(bars, Trend(), horizon=2, level=0.5)
    )
    assert (
        values(tables.with_actuals.read(), "asset_pair", "actual") == [("A", None)] * 2
    )


def test_stored_model_persists_fit_settings_and_training_view(spark, tmp_path):
    bars = create_df(
        spark, [make_hourly_bar("A", i, 1.0, volume_traded=2.0 * i) for i in range(3)]
    )
    build_forecasts(
        bars, str(tmp_path), ForecastSettings(Trend(HOUR), target="volume_traded")
    )
    assert "hourly_model.training_view" in register_views(
        spark, str(tmp_path), "hourly_model"
    )
    extended_bars = bars.unionByName(
        create_df(spark, [make_hourly_bar("B", 0, 1.0, volume_traded=9.0)])
    )
    build_forecasts(
        extended_bars, str(tmp_path), ForecastSettings(horizon=2), retrain=False
    )
    session = spark.newSession()
    predicted = session.sql(
        "SELECT ts, round(forecast, 6) AS forecast FROM hourly_model.forecasts"
    )
    assert values(predicted, "ts", "forecast") == [(hour(3), 6), (hour(4), 8)]
    assert values(session.table("hourly_model.training_view"), "volume_traded") == [
        0,
        2,
        4,
        9,
    ]


@pytest.mark.parametrize("options", [{"horizon": 0}, {"level": 1.0}, {"level": 95}])
def test_invalid_settings_raise_on_construction(options):
    with pytest.raises(ValueError):
        ForecastSettings(**options)
