"""Run ordering for a delivered feed, and point-in-time snapshots as of each run."""

from dataclasses import dataclass
from datetime import datetime
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions.utc import from_micros, utc_date
from wickline.operators.keyed import lookup_join, all_not_null
from wickline.operators.series import pair_window, cumulative_frame
from wickline.schemas import BAR_KEY, CLOSE_COL, PAIR_COL, RUN_AT_COL, PERIOD_START_COL

_MAX_BROADCAST_RUNS = 200_000


@dataclass(frozen=True)
class RunCalendar:
    """The ordered runs of a feed.

    ``runs`` has one row per run, with ``run_at``, a 1-based ``run_number`` and ``next_run``.
    """

    runs: DataFrame
    count: int
    first: datetime | None
    last: datetime | None

    def attach(self, df: DataFrame, on: str = RUN_AT_COL) -> DataFrame:
        """Join the calendar to ``df`` on run time or run number, dropping unmatched rows."""
        if self.count <= _MAX_BROADCAST_RUNS:
            return df.join(F.broadcast(self.runs), on)
        return lookup_join(df, self.runs, [on], "inner")


def build_run_calendar(deliveries: DataFrame) -> RunCalendar:
    """Number the distinct runs within each day, then apply per-day offsets for a global order."""
    runs = (
        deliveries.select(RUN_AT_COL)
        .distinct()
        .withColumn("day", F.unix_date(utc_date(RUN_AT_COL)))
    )
    run_at_micros = F.unix_micros(RUN_AT_COL)
    daily_stats = runs.groupBy("day").agg(
        F.count("*").alias("runs"),
        F.min(run_at_micros).alias("first"),
        F.max(run_at_micros).alias("last"),
    )
    days = sorted(daily_stats.collect())
    *run_offsets, run_count = accumulate((day.runs for day in days), initial=0)
    first_run, *next_day_first_runs = [day.first for day in days] + [None]
    day_lookup = pa.table(
        {
            "day": pa.array([day.day for day in days], pa.int32()),
            "runs_before": pa.array(run_offsets, pa.int64()),
            "next_first": pa.array(next_day_first_runs, pa.int64()),
        }
    )
    # The lookup table has one row per calendar day, which bounds the broadcast size.
    day_window = Window.partitionBy("day").orderBy(RUN_AT_COL)
    numbered_runs = runs.join(
        F.broadcast(deliveries.sparkSession.createDataFrame(day_lookup)), "day"
    ).select(
        RUN_AT_COL,
        (F.col("runs_before") + F.row_number().over(day_window)).alias("run_number"),
        F.coalesce(
            F.lead(RUN_AT_COL).over(day_window), F.timestamp_micros("next_first")
        ).alias("next_run"),
    )
    last_run = days[-1].last if days else None
    return RunCalendar(
        numbered_runs, run_count, from_micros(first_run), from_micros(last_run)
    )


def get_latest_bars_as_of_runs(deliveries: DataFrame) -> DataFrame:
    """Return each pair's latest hourly bar as of every run.

    A pair's state changes only when it is delivered, so each state is computed once and then
    forward-filled across runs until the pair's next delivery.
    """
    calendar = build_run_calendar(deliveries)
    bar = F.struct(PERIOD_START_COL, F.col(RUN_AT_COL).alias("delivered_at"), CLOSE_COL)
    latest_per_run = (
        deliveries.filter(all_not_null(*BAR_KEY))
        .groupBy(PAIR_COL, RUN_AT_COL)
        .agg(F.max(bar).alias("bar"))
    )
    window = pair_window("run_number")
    valid_until = F.coalesce(
        F.lead("run_number").over(window) - 1, F.lit(calendar.count)
    )
    states = calendar.attach(latest_per_run).select(
        PAIR_COL,
        "run_number",
        valid_until.alias("until"),
        F.max("bar").over(cumulative_frame(window)).alias("bar"),
    )
    snapshots = states.select(
        PAIR_COL,
        "bar.*",
        F.explode(F.sequence("run_number", "until")).alias("run_number"),
    )
    return calendar.attach(snapshots, "run_number").select(
        F.col(RUN_AT_COL).alias("as_of"),
        PAIR_COL,
        PERIOD_START_COL,
        CLOSE_COL,
        "delivered_at",
    )
