"""Bar selection by time and rank, implementing the time ranges and row limits of the two feeds."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wickline.functions.utc import DAY, floor_time, timestamp_lit, shift_time
from wickline.operators.keyed import greatest_per_key, all_not_null, top_per_key
from wickline.operators.series import PairSeries
from wickline.schemas import (
    BAR_COLUMNS,
    BAR_KEY,
    BAR_VALUE_COLUMNS,
    PAIR_COL,
    PERIOD_START_COL,
)
from wickline.sources.responses import (
    ARRIVAL_ORDER,
    response_bars,
    filter_usable_responses,
)

# History request parameters: three years of daily bars, and the maximum number of bars returned.
LOOKBACK_DAYS = 1095
HISTORY_LIMIT = 2000


def _in_lookback(start: Column, as_of: Column, days: int) -> Column:
    as_of_day = floor_time(as_of, DAY)
    return (start >= shift_time(as_of_day, DAY, -days)) & (start < as_of_day)


def filter_to_lookback(
    bars: DataFrame, as_of: datetime | None, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Keep the bars that start in the ``days`` full UTC days before the day of ``as_of``."""
    return bars.filter(
        _in_lookback(F.col(PERIOD_START_COL), timestamp_lit(as_of), days)
    )


def get_earliest_bars(bars: DataFrame, limit: int = HISTORY_LIMIT) -> DataFrame:
    """Return each pair's first ``limit`` bars with their ``position``.

    ``truncated`` flags pairs that have more than ``limit`` bars.
    """

    def with_position(df: DataFrame, window: WindowSpec) -> DataFrame:
        unbounded_frame = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return df.withColumns(
            {
                "position": F.row_number().over(window),
                "truncated": F.count("*").over(unbounded_frame) > limit,
            }
        )

    order = [F.asc_nulls_last(name) for name in (PERIOD_START_COL, *BAR_VALUE_COLUMNS)]
    series = PairSeries.of(
        bars.filter(all_not_null(*BAR_KEY)), order, before=limit, after=limit
    )
    return series.apply(with_position).rows().filter(F.col("position") <= limit)


def get_latest_bars(bars: DataFrame, count: int = 1) -> DataFrame:
    """Return each pair's latest ``count`` bars, breaking ties by the greatest values."""
    order = [F.desc_nulls_last(name) for name in (PERIOD_START_COL, *BAR_VALUE_COLUMNS)]
    return top_per_key(
        bars.filter(all_not_null(*BAR_KEY)), [PAIR_COL], order, count
    ).drop("place")


def extract_requested_history(
    responses: DataFrame, days: int = LOOKBACK_DAYS, limit: int = HISTORY_LIMIT
) -> DataFrame:
    """Extract the requested bars from parsed history responses, truncating starts to the day.

    The range and limit apply per response, so no shuffle is needed. Only responses with more than
    ``limit`` bars are sorted.
    """

    def is_requested(start: Column) -> Column:
        return _in_lookback(start, F.col("fetched_at"), days)

    def with_sort_key(bar: Column, index: Column) -> Column:
        day = floor_time(bar[PERIOD_START_COL], DAY)
        return F.struct(day.alias("day"), index.alias("index"), bar.alias("bar"))

    bars_in_range = F.filter("bars", lambda bar: is_requested(bar[PERIOD_START_COL]))
    earliest_bars = F.slice(
        F.sort_array(F.transform(bars_in_range, with_sort_key)), 1, limit
    )["bar"]
    limited_bars = F.when(F.size("bars") > limit, earliest_bars).otherwise(
        F.col("bars")
    )
    bars = response_bars(responses.withColumn("bars", limited_bars)).drop("position")
    return bars.filter(is_requested(F.col(PERIOD_START_COL))).withColumn(
        PERIOD_START_COL, floor_time(PERIOD_START_COL, DAY)
    )


def get_latest_responses(responses: DataFrame) -> DataFrame:
    """Return each pair's latest parsed response that contains bars."""
    newest_first = [F.desc(name) for name in ARRIVAL_ORDER]
    return top_per_key(
        filter_usable_responses(responses), [PAIR_COL], newest_first, 1
    ).drop("place")


def get_latest_polled_bars(responses: DataFrame) -> DataFrame:
    """Return each pair's bar with the latest start across all polls, from its last delivery."""
    bars = response_bars(responses).filter(all_not_null(PERIOD_START_COL))
    latest_bars = greatest_per_key(
        bars,
        [PAIR_COL],
        [PERIOD_START_COL, *ARRIVAL_ORDER, "position", *BAR_VALUE_COLUMNS],
    )
    return latest_bars.select(*BAR_COLUMNS, "response_id", "fetched_at")
