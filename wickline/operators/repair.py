"""Identify the rows to remove so that the daily table passes its data quality checks."""

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from wickline.functions.utc import utc_date
from wickline.operators.balance import deduplication_order
from wickline.operators.keyed import all_not_null
from wickline.operators.series import PairSeries
from wickline.schemas import BAR_COLUMNS, CLOSE_COL, END, PAIR_COL, PERIOD_START_COL

_REQUIRED_COLUMNS = (PAIR_COL, PERIOD_START_COL, END, CLOSE_COL)
_RANKING_COLUMNS = (
    "time_close",
    *[name for name in BAR_COLUMNS if name not in ("time_close", PAIR_COL)],
)


def with_removal_reason(bars: DataFrame) -> DataFrame:
    """Add a removal ``reason`` to each bar, null for the one kept per pair and date.

    The reason is ``missing_<column>`` for a null required column, ``exact_repeat`` for a duplicate
    row, or ``superseded`` if a bar for the same date has a later last trade or greater values.
    """

    def with_duplicate_reason(df: DataFrame, window: WindowSpec) -> DataFrame:
        bar = F.struct("date", *_RANKING_COLUMNS)
        prev_bar = F.lag(bar).over(window)
        reason = F.when(bar == F.col("_before"), "exact_repeat").when(
            F.col("date") == F.col("_before.date"), "superseded"
        )
        return df.withColumn("_before", prev_bar).withColumn("reason", reason)

    valid_bars = bars.filter(all_not_null(*_REQUIRED_COLUMNS)).withColumn(
        "date", utc_date(END)
    )
    ranked = PairSeries.of(
        valid_bars, deduplication_order(["date"], _RANKING_COLUMNS), before=1
    ).apply(with_duplicate_reason)
    missing_reason = F.coalesce(
        *[F.when(F.col(name).isNull(), f"missing_{name}") for name in _REQUIRED_COLUMNS]
    )
    invalid_bars = bars.filter(~all_not_null(*_REQUIRED_COLUMNS)).select(
        *BAR_COLUMNS, missing_reason.alias("reason")
    )
    return ranked.rows().select(invalid_bars.columns).unionByName(invalid_bars)
