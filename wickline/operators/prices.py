"""Price series used as input for indicators and charts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.utc import utc_date
from wickline.operators.balance import deduplicate_by_time
from wickline.operators.keyed import all_not_null
from wickline.operators.series import pair_window, trailing
from wickline.schemas import CLOSE_COL, END, PAIR_COL, PERIOD_START_COL


def to_daily_prices(bars: DataFrame) -> DataFrame:
    """Replace each bar's period start and end with the UTC ``date`` on which the period ends.

    The bar for 1 March ends at midnight, so it is dated 2 March, the first day it is available.
    """
    return bars.select(
        utc_date(END).alias("date"), *bars.drop(PERIOD_START_COL, END).columns
    )


def filter_priced_bars(bars: DataFrame) -> DataFrame:
    """Keep the bars with a non-null pair, period end and close."""
    return bars.filter(all_not_null(PAIR_COL, END, CLOSE_COL))


def get_daily_closes(
    bars: DataFrame, *, per: Sequence[str] = (), ranking: Sequence[str] = (CLOSE_COL,)
) -> DataFrame:
    """Deduplicate closes by pair, date and any ``per`` columns, keeping the highest-ranked row."""
    return deduplicate_by_time(
        to_daily_prices(filter_priced_bars(bars)), [PAIR_COL], [*per, "date"], ranking
    )


def compute_daily_price_ratios(closes: DataFrame) -> DataFrame:
    """Compute ``price_ratio`` (close / ``prev_close``) for positive closes one calendar day apart."""
    window = pair_window("date")
    return (
        closes.filter(F.col(CLOSE_COL) > 0)
        .withColumns(
            {
                "prev_close": F.lag(CLOSE_COL).over(window),
                "_prev_date": F.lag("date").over(window),
            }
        )
        .filter(F.datediff("date", "_prev_date") == 1)
        .withColumn("price_ratio", F.col(CLOSE_COL) / F.col("prev_close"))
        .drop("_prev_date")
    )


def forward_fill_closes(closes: DataFrame) -> DataFrame:
    """Forward-fill closes over missing dates and add a moving average over seven calendar days.

    ``days_stale`` is the age of the close. No rows are added after a pair's last date.
    """
    window = pair_window("date")
    days_to_next = F.coalesce(F.datediff(F.lead("date").over(window), "date"), F.lit(1))
    return (
        closes.withColumn("_days", days_to_next)
        .withColumn("days_stale", F.explode(F.sequence(F.lit(0), F.col("_days") - 1)))
        .select(
            PAIR_COL,
            F.date_add("date", "days_stale").alias("date"),
            CLOSE_COL,
            "days_stale",
        )
        .withColumn("ma_7_calendar", F.avg(CLOSE_COL).over(trailing(window, 7)))
    )
