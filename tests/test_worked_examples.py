"""Query tests with hand-calculated results, covering ties, nulls and boundary conditions."""

from datetime import date

import pytest

from tests.support import (
    assert_same_rows,
    bar,
    make_daily_series,
    day,
    hour,
    make_hourly_bar,
    response,
    write_datasets,
)
from wickline.plans.catalog import all_queries
from wickline.schemas import BAR_COLUMNS


def date_at(offset):
    """Return 1 March 2026 plus ``offset`` days. The ``day(n)`` bar is dated ``date_at(n + 1)``."""
    return day(offset).date()


def volume_spikes():
    volumes = {
        "A": [1.0, 2.0, None, -5.0, 6.0],
        "idle": [0.0, 5.0],
        "B": [800.0, *[1.0] * 7, 3.0],
    }
    bars = [
        bar(pair, day(offset), 1.0, volume_traded=volume)
        for pair, series in volumes.items()
        for offset, volume in enumerate(series)
    ]
    bars.append(bar("A", day(4), 1.0, volume_traded=1.0))
    return {"historical_data": bars}, [
        ("A", date_at(5), 6.0, 1.5, 4.0),
        ("B", date_at(9), 3.0, 1.0, 3.0),
    ]


def top_movers():
    closes = {f"tie {letter}": [1.0, 2.0] for letter in "jihgfedcba"}
    closes |= {
        "up": [1.0, 3.0],
        "down": [4.0, 1.0],
        "flat": [1.0, 1.0],
        "zero": [1.0, 0.0],
    }
    bars = [
        row
        for pair, series in closes.items()
        for row in make_daily_series(pair, series)
    ]
    bars += [bar("gap", day(-1), 1.0), bar("gap", day(1), 9.0)]
    ranks = enumerate("abcdefghi", 2)
    ties = [
        (date_at(2), "gainer", rank, f"tie {letter}", 2.0, 1.0, 2.0)
        for rank, letter in ranks
    ]
    return {"historical_data": bars}, [
        (date_at(2), "gainer", 1, "up", 3.0, 1.0, 3.0),
        *ties,
        (date_at(2), "loser", 1, "down", 1.0, 4.0, 0.25),
    ]


def ma_crossovers():
    # The averages are equal at rows 30 and 32, first diverge at row 31, and cross at rows 33 and 34.
    closes = [1000.0] * 30 + [1210.0, 790.0, 790.0, 1420.0]
    return {"historical_data": make_daily_series("A", closes)}, [
        ("A", date_at(33), "down", 790.0, 970.0, 993.0),
        ("A", date_at(34), "up", 1420.0, 1030.0, 1007.0),
    ]


def band_breakouts():
    closes = {
        "up": [5.0] * 29 + [35.0],
        "young": [5.0] * 28 + [35.0],
        "flat": [5.0] * 31,
    }
    bars = [
        row
        for pair, series in closes.items()
        for row in make_daily_series(pair, series)
    ]
    return {"historical_data": bars}, [
        ("up", date_at(30), 35.0, 6.0, 30**0.5, 29 / 30**0.5)
    ]


def rsi_episodes():
    # Rows 15 to 19 have an RSI of 70, 70, 50, 30 and 21.
    closes = [100.0] * 13 + [121.0, 112.0, 112.0, 100.0, 72.0, 42.0]
    return {"historical_data": make_daily_series("A", closes)}, [
        ("A", "overbought", date_at(15), date_at(16), 2, 112.0, 112.0, False),
        ("A", "oversold", date_at(18), date_at(19), 2, 72.0, 42.0, True),
    ]


def period_returns():
    bars = [
        bar("A", day(offset), close)
        for offset, close in {0: 1.0, 22: 8.0, 24: 5.0, 30: 2.0}.items()
    ]
    return {"historical_data": bars + make_daily_series("from zero", [0.0, 1.0])}, [
        ("A", date_at(31), 2.0, -0.6, -0.75, 1.0, None, 0.75),
        ("from zero", date_at(2), 1.0, None, None, None, None, 0.0),
    ]


def activity_summary():
    bars = [
        bar("X_SPOT_A_USD", day(-1), 5.0),
        bar("X_SPOT_A_USD", day(-1), 4.0),
        bar("X_SPOT_A_USD", day(0), 1.0, volume_traded=None, trades_count=None),
        bar("Y_PERP_A_USD_EXTRA", day(0), 3.0),
        bar("Y_SPOT_A_USD", day(0), None),
        bar("X_SPOT_A", day(0), 9.0),
    ]
    february = date(2026, 2, 1)
    march = date(2026, 3, 1)
    return {"historical_data": bars}, [
        ("USD", "X", february, 1, 1, 3, 10.0),
        ("USD", "X", march, 1, 1, 0, 0.0),
        ("USD", "Y", march, 1, 1, 3, 6.0),
        ("USD", "X", None, 1, 2, 3, 10.0),
        ("USD", "Y", None, 1, 1, 3, 6.0),
        ("USD", None, february, 1, 1, 3, 10.0),
        ("USD", None, march, 2, 2, 3, 6.0),
        ("USD", None, None, 2, 3, 6, 16.0),
    ]


def coin_price_across_exchanges():
    listings = [
        ("Z_SPOT_A_USD", 2.0, 3.0),
        ("Y_SPOT_A_USD", 2.0, -1.0),
        ("X_SPOT_A_USD", 6.0, 1.0),
        ("X_SPOT_A_USD", 5.0, 9.0),
        ("W_PERP_A_USD", 9.0, 1.0),
        ("V_SPOT_A_USD", 0.0, 1.0),
        ("X_SPOT_A_EUR", 7.0, None),
    ]
    bars = [
        bar(pair, day(0), close, volume_traded=volume)
        for pair, close, volume in listings
    ]
    return {"historical_data": bars}, [
        ("A", "USD", date_at(1), 3, 2.0, "Y", 6.0, "X", 4.0, 3.0),
        ("A", "EUR", date_at(1), 1, 7.0, "X", 7.0, "X", 0.0, None),
    ]


def live_price_vs_averages():
    hourly_bars = [
        make_hourly_bar("A", offset, 6.0) for offset in (23, 24, 47, 500)
    ] + [make_hourly_bar("A", 24, 1.0)]
    return {
        "historical_data": make_daily_series("A", [2.0, 4.0]),
        "real_time_data": hourly_bars,
    }, [
        ("A", hour(23), 6.0, None, None, None, None),
        ("A", hour(24), 6.0, date_at(1), 2.0, 2.0, 3.0),
        ("A", hour(47), 6.0, date_at(1), 2.0, 2.0, 3.0),
        ("A", hour(500), 6.0, date_at(2), 3.0, 3.0, 2.0),
    ]


def _make_daily_bars(**offsets_by_pair):
    return [
        bar(pair, day(offset), 1.0)
        for pair, offsets in offsets_by_pair.items()
        for offset in offsets
    ]


def refetch_plan():
    bars = _make_daily_bars(
        whole=[7, 8, 9], holes=[0, 2, 2, 6, 7, 8, 9], stalled=[7], old=[-2000, 9]
    )
    return {"historical_data": bars}, [
        ("holes", day(1), day(6), 4),
        ("stalled", day(8), day(10), 2),
        ("old", day(-1085), day(9), 1094),
    ]


def missing_day_ranges():
    bars = _make_daily_bars(whole=[8, 9], hole=[0, 2, 2], old=[-1100, -1090, -1083])
    return {"historical_data": bars}, [
        ("hole", date_at(1), date_at(1), 1, 1),
        ("old", date_at(-1099), date_at(-1091), 9, 0),
        ("old", date_at(-1089), date_at(-1084), 6, 2),
    ]


def suspect_closes():
    closes = [1.0, 3.0, 1.0, 7.0, 2.0, 0.0, 2.0, 20.0, 20.0, 90.0]
    return {"historical_data": make_daily_series("A", closes)}, [
        ("A", date_at(4), 7.0, 1.0, 2.0, "spike"),
        ("A", date_at(6), 0.0, 2.0, 2.0, "dip"),
    ]


def purge_losses():
    stored_bars = [make_hourly_bar("A", offset, 1.0) for offset in (7, 8, 9)] + [
        make_hourly_bar("B", 9, 1.0)
    ]
    responses = [
        response(
            1,
            "A",
            hour(10),
            [make_hourly_bar("", 9, 1.0), make_hourly_bar("", 10, 1.0)],
        ),
        response(2, "A", hour(12), [make_hourly_bar("", 11, 1.0)]),
        response(3, "B", hour(10), []),
    ]
    return {"real_time_data": stored_bars, "latest_responses": responses}, [
        ("A", hour(8), True, 0),
        ("A", hour(10), False, 1),
    ]


def bar_consistency():
    daily_bars = [
        bar("fine", day(0), 1.0, volume_traded=0.0, time_open=day(0)),
        bar("null", day(0), 1.0, price_open=None, price_high=0.5),
        bar("zero", day(0), 0.0, trades_count=-1),
        bar("late", day(0), 1.0, time_close=day(1)),
    ]
    return {
        "historical_data": daily_bars,
        "real_time_data": [bar("long", day(0), 1.0)] * 2,
    }, [
        ("1DAY", "null", day(0), "missing_value"),
        ("1DAY", "null", day(0), "price_order"),
        ("1DAY", "zero", day(0), "price_not_positive"),
        ("1DAY", "zero", day(0), "negative_amount"),
        ("1DAY", "late", day(0), "trade_time"),
        *[("1HRS", "long", day(0), "period_length")] * 2,
    ]


def hourly_daily_reconcile():
    bar_counts = {"match": 2, "short": 23, "off": 24, "alone": 1}
    hourly_bars = [
        make_hourly_bar(pair, offset, 1.0)
        for pair, count in bar_counts.items()
        for offset in range(count)
    ]
    daily_bars = [
        bar(pair, day(0), 1.0, volume_traded=4.0) for pair in ("match", "short", "off")
    ]
    return {
        "real_time_data": hourly_bars + hourly_bars[:2],
        "historical_data": daily_bars,
    }, [
        ("match", date_at(0), 2, 1.0, 4.0, 1.0, 4.0, "match"),
        ("short", date_at(0), 23, 1.0, 46.0, 1.0, 4.0, "incomplete"),
        ("off", date_at(0), 24, 1.0, 48.0, 1.0, 4.0, "mismatch"),
        ("alone", date_at(0), 1, 1.0, 2.0, None, None, "no_daily_bar"),
    ]


def delete_overlap():
    stored_bars = [
        make_hourly_bar(pair, offset, 1.0)
        for pair, offset in [("A", 1), ("B", 1), (None, 1), ("A", 2)]
    ]
    stored_bars.append(make_hourly_bar("A", None, 1.0))
    incoming_bars = [
        make_hourly_bar(pair, offset, 2.0, run_at=day(1))
        for pair in ("A", None)
        for offset in (1, 1, None)
    ]
    expected = [
        (*map(row.get, BAR_COLUMNS), row["asset_pair"] == "A")
        for row in stored_bars[:3]
    ]
    return {"real_time_data": stored_bars, "hourly_batches": incoming_bars}, expected


def ignored_corrections():
    closes = {
        "undone": [1.0, 2.0, 1.0],
        "changed": [1.0, 1.0, 3.0],
        "null": [None, 1.0, None],
    }
    closes["filled"] = [None, None, 4.0]
    stored_bars = [bar(pair, day(0), series[0]) for pair, series in closes.items()]
    incoming_bars = [
        bar(pair, day(0), closes[pair][run_day], run_at=day(run_day))
        for pair in closes
        for run_day in (1, 2)
    ]
    return {"historical_data": stored_bars, "daily_batches": incoming_bars}, [
        ("changed", day(0), 1.0, 3.0, 2.0, 2.0, day(2)),
        ("filled", day(0), None, 4.0, 2.0, 2.0, day(2)),
    ]


def price_as_of_each_run():
    rows = [(1, "A", 5, 9.0), (2, None, 6, 1.0), (3, "A", 5, None)]
    rows += [(3, "B", 1, 2.0), (4, "A", 4, 7.0)]
    incoming_bars = [
        make_hourly_bar(pair, offset, close, run_at=day(run_day))
        for run_day, pair, offset, close in rows
    ]
    return {"hourly_batches": incoming_bars}, [
        *[(day(run_day), "A", hour(5), 9.0, day(1)) for run_day in (1, 2)],
        *[(day(run_day), "A", hour(5), None, day(3)) for run_day in (3, 4)],
        *[(day(run_day), "B", hour(1), 2.0, day(3)) for run_day in (3, 4)],
    ]


def bars_weekly_monthly():
    # 1 March 2026 is a Sunday.
    bars = make_daily_series("A", [5.0, 3.0, 4.0, None], first_day=-1) + [
        bar("A", day(0), 1.0)
    ]
    return {"historical_data": bars}, [
        ("week", "A", date_at(-6), 5.0, 5.0, 3.0, 3.0, 4.0, 6, 2),
        ("week", "A", date_at(1), 4.0, 4.0, 4.0, 4.0, 2.0, 3, 1),
        ("month", "A", date(2026, 2, 1), 5.0, 5.0, 5.0, 5.0, 2.0, 3, 1),
        ("month", "A", date_at(0), 3.0, 4.0, 3.0, 4.0, 4.0, 6, 2),
    ]


def forecast_vs_delivered():
    stored_bars = make_daily_series("A", [1.0, 2.0, 3.0]) + make_daily_series(
        "young", [1.0, 2.0]
    )
    incoming_bars = make_daily_series(
        "A", [4.0, 4.5, 6.5, None], first_day=3, run_at=day(8)
    )
    incoming_bars += [
        bar("A", day(3), 3.0, run_at=day(8)),
        bar("A", day(3), 99.0, run_at=day(9)),
    ]
    outcomes = [
        (4.0, "within"),
        (4.5, "below"),
        (6.5, "above"),
        *[(None, "pending")] * 4,
    ]
    return {"historical_data": stored_bars, "daily_batches": incoming_bars}, [
        ("A", step, day(2 + step), *[3.0 + step] * 3, *outcome)
        for step, outcome in enumerate(outcomes, 1)
    ]


def forecast_with_indicators():
    stored_bars = (
        make_daily_series("A", [2.0, 4.0, 12.0])
        + make_daily_series("repeats", [1.0, 2.0, 3.0]) * 2
    )
    return {"historical_data": stored_bars}, [
        ("A", day(0), 2.0, None, None),
        ("A", day(1), 4.0, None, 2.0),
        ("A", day(2), 12.0, None, 3.0),
        ("A", day(3), None, 17.0, 6.0),
        *[("A", day(2 + step), None, 12.0 + 5 * step, None) for step in range(2, 8)],
    ]


EXAMPLES = [
    volume_spikes,
    top_movers,
    ma_crossovers,
    band_breakouts,
    rsi_episodes,
    period_returns,
    activity_summary,
    coin_price_across_exchanges,
    live_price_vs_averages,
    refetch_plan,
    missing_day_ranges,
    suspect_closes,
    purge_losses,
    bar_consistency,
    hourly_daily_reconcile,
    delete_overlap,
    ignored_corrections,
    price_as_of_each_run,
    bars_weekly_monthly,
    forecast_vs_delivered,
    forecast_with_indicators,
]


@pytest.mark.parametrize("example", EXAMPLES)
def test_query_returns_expected_rows(spark, tmp_path, example):
    datasets, expected = example()
    result_df = all_queries()[example.__name__](
        spark, write_datasets(tmp_path, **datasets)
    )
    assert_same_rows(
        result_df, [dict(zip(result_df.columns, row, strict=True)) for row in expected]
    )
