"""Test indicators against hand-calculated values on synthetic series."""

from datetime import date

import pytest

from tests.support import (
    bar,
    make_daily_series,
    day,
    create_df,
    collect_records,
    values,
)
from wickline.operators.indicators import (
    compute_daily_indicators,
    build_indicator_model,
)
from wickline.operators.prices import (
    get_daily_closes,
    to_daily_prices,
    forward_fill_closes,
)
from wickline.operators.smoothing import exponential_moving_averages, wilder_rsi

CLOSES = [10.0, 12.0, 11.0, 11.0, 15.0, 14.0, 18.0, 16.0]
EXPECTED = {
    "ma_7_day": [10, 11, 11, 11, 11.8, 12.166667, 13, 13.857143],
    "ma_30_day": [10, 11, 11, 11, 11.8, 12.166667, 13, 13.375],
    "volatility_7_day": [
        None,
        1.414214,
        1,
        0.816497,
        1.923538,
        1.940790,
        2.828427,
        2.672612,
    ],
    "volatility_30_day": [
        None,
        1.414214,
        1,
        0.816497,
        1.923538,
        1.940790,
        2.828427,
        2.825269,
    ],
    "avg_gain": [0, 1, 0.666667, 0.5, 1.2, 1, 1.428571, 1.25],
    "avg_loss": [0, 0, 0.333333, 0.25, 0.2, 0.333333, 0.285714, 0.5],
    "rsi_14_day": [100, 100, 66.666667, 66.666667, 85.714286, 75, 83.333333, 71.428571],
}


def get_pair_values(rows, pair, column):
    pair_rows = [row for row in rows if row["asset_pair"] == pair]
    return [value for _, value in values(pair_rows, "date", column)]


@pytest.fixture(scope="module")
def indicators(spark):
    bars = [
        *make_daily_series("plain", CLOSES),
        *make_daily_series("gap", CLOSES[:4]),
        *make_daily_series("gap", CLOSES[4:], first_day=11),
        *make_daily_series(None, CLOSES),
        *make_daily_series("rising", map(float, range(1, 36))),
        *make_daily_series("falling", map(float, range(35, 0, -1))),
        *make_daily_series("flat", [0.1] * 35),
        *make_daily_series("one loss", [10.0, *map(float, range(8, 23))]),
        *make_daily_series("null close", [10.0, None, 14.0, 13.0]),
    ]
    return collect_records(compute_daily_indicators(create_df(spark, bars[::-1])))


@pytest.mark.parametrize("pair", ["plain", "gap", None])
def test_windows_are_row_based_and_allow_partial_frames(indicators, pair):
    for column, expected in EXPECTED.items():
        assert get_pair_values(indicators, pair, column) == pytest.approx(
            expected, abs=1e-6
        )


def test_30_day_window_drops_oldest_row(indicators):
    assert get_pair_values(indicators, "rising", "ma_30_day")[29:31] == [15.5, 16.5]
    assert get_pair_values(indicators, "rising", "volatility_30_day")[
        29:31
    ] == pytest.approx([8.803408] * 2)


def test_rsi_is_100_without_losses_and_0_without_gains(indicators):
    assert get_pair_values(indicators, "rising", "rsi_14_day") == [100] * 35
    assert get_pair_values(indicators, "flat", "rsi_14_day") == [100] * 35
    assert get_pair_values(indicators, "falling", "rsi_14_day") == [100] + [0] * 34


def test_constant_series_has_exactly_zero_volatility(indicators):
    assert get_pair_values(indicators, "flat", "volatility_30_day") == [None] + [0] * 34


def test_rsi_window_drops_loss_after_14_rows(indicators):
    expected = [85.714286, 86.666667, 100]
    assert get_pair_values(indicators, "one loss", "rsi_14_day")[13:] == pytest.approx(
        expected
    )


def test_null_close_is_retained_but_excluded_from_averages(indicators):
    assert get_pair_values(indicators, "null close", "ma_7_day") == pytest.approx(
        [10, 10, 12, 12.333333]
    )
    assert get_pair_values(indicators, "null close", "rsi_14_day") == [100, 100, 100, 0]


def test_price_volume_ratio_is_null_for_zero_or_null_volume(spark):
    volumes = [5.0, 0.0, None, -2.0]
    bars = [
        bar("A", day(i), 10.0, volume_traded=volume) for i, volume in enumerate(volumes)
    ]
    rows = collect_records(
        build_indicator_model(create_df(spark, bars), "volume_trend")
    )
    assert get_pair_values(rows, "A", "price_volume_ratio") == [2, None, None, -5]


def test_bar_date_is_derived_from_period_end(spark):
    assert values(
        to_daily_prices(create_df(spark, [bar("A", day(0), 1.0)])), "date"
    ) == [date(2026, 3, 2)]


def test_gaps_are_forward_filled(spark):
    closes = get_daily_closes(
        create_df(spark, [bar("A", day(0), 1.0), bar("A", day(3), 5.0)])
    )
    filled = values(
        forward_fill_closes(closes),
        "date",
        "price_close",
        "days_stale",
        "ma_7_calendar",
    )
    assert [row[1:] for row in filled] == [(1, 0, 1), (1, 1, 1), (1, 2, 1), (5, 0, 2)]


def test_ema_matches_recursive_formula_on_long_volatile_series(spark):
    prices = [10.0 ** ((i * 7) % 16 - 8) for i in range(2500)]
    bars = make_daily_series("wild", prices) + make_daily_series("flat", [0.1] * 900)
    rows = collect_records(
        exponential_moving_averages(
            get_daily_closes(create_df(spark, bars)), spans=[2, 200]
        )
    )
    for span in (2, 200):
        alpha, expected = 2 / (span + 1), prices[:1]
        for price in prices[1:]:
            expected.append(alpha * price + (1 - alpha) * expected[-1])
        assert get_pair_values(rows, "wild", f"ema_{span}") == pytest.approx(
            expected, rel=1e-9
        )
        assert get_pair_values(rows, "flat", f"ema_{span}") == [0.1] * 900


def test_wilder_rsi_is_stable_over_long_flat_period(spark):
    bars = make_daily_series("A", [4.0, 7.0, 6.0] + [6.0] * 4000)
    rsi = get_pair_values(
        collect_records(wilder_rsi(get_daily_closes(create_df(spark, bars)))),
        "A",
        "rsi_wilder",
    )
    assert rsi[:14] == [None] * 14
    assert rsi[14:] == pytest.approx([75.0] * (len(bars) - 14))
