"""End-to-end daily pipeline and a per-pair summary of its output."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.jobs.analytics import IndicatorTables, build_indicators
from wickline.jobs.forecasts import (
    DEFAULT_FORECAST_SETTINGS,
    ForecastSettings,
    ForecastTables,
    build_forecasts,
)
from wickline.jobs.loads import load_history
from wickline.operators.keyed import all_not_null, union_all
from wickline.operators.selection import LOOKBACK_DAYS
from wickline.runtime import run_concurrently
from wickline.schemas import PAIR_COL
from wickline.sources.table import Table


def run_daily_pipeline(
    responses: DataFrame,
    table: Table,
    output: str,
    run_at: datetime,
    *,
    lookback_days: int = LOOKBACK_DAYS,
    forecast: ForecastSettings = DEFAULT_FORECAST_SETTINGS,
) -> None:
    """Load new daily bars, then refresh indicators, checks, snapshots and forecasts from them.

    If the load fails, no downstream step runs. The indicator and forecast branches run
    concurrently, and an error in one is raised only after the other has finished.
    """
    bars = load_history(responses, table, lookback_days).read()
    run_concurrently(
        table.spark,
        lambda: build_indicators(bars, output, run_at),
        lambda: build_forecasts(bars, output, forecast),
    )


def summarize_daily_pipeline(
    table: Table, output: str, earlier_bars: DataFrame
) -> DataFrame:
    """Summarize the pipeline output per pair, with ``bars_added`` relative to ``earlier_bars``.

    The latest indicator values are null for pairs that failed a check.
    """
    indicator_tables = IndicatorTables(table.spark, output)
    forecasts = ForecastTables(table.spark, output).forecasts.read()
    count_inputs = {
        "bars": table.read(),
        "earlier_bars": earlier_bars,
        "failed_checks": indicator_tables.quality.failures.read(),
        "snapshot_rows": indicator_tables.snapshot("moving_avg").open_versions(),
    }
    # Union instead of joining so all seven inputs are partially aggregated before a single shuffle.
    unioned = union_all(
        *[
            df.select(PAIR_COL, F.lit(True).alias(name))
            for name, df in count_inputs.items()
        ],
        indicator_tables.table("moving_avg")
        .read()
        .select(PAIR_COL, "date", "ma_30_day"),
        indicator_tables.table("rsi")
        .read()
        .select(PAIR_COL, F.col("date").alias("rsi_date"), "rsi_14_day"),
        forecasts.select(PAIR_COL, "ts", "forecast"),
        pad=True,
    )
    checks_passed = F.count("failed_checks") == 0
    grouped_by_pair = unioned.filter(all_not_null(PAIR_COL)).groupBy(PAIR_COL)
    return grouped_by_pair.agg(
        F.count("bars").alias("bars"),
        (F.count("bars") - F.count("earlier_bars")).alias("bars_added"),
        checks_passed.alias("checks_passed"),
        F.count("snapshot_rows").alias("snapshot_rows"),
        F.max("date").alias("last_date"),
        F.when(checks_passed, F.max_by("ma_30_day", "date")).alias("ma_30_day"),
        F.when(checks_passed, F.max_by("rsi_14_day", "rsi_date")).alias("rsi_14_day"),
        F.count("ts").alias("forecast_rows"),
        F.min("ts").alias("next_time"),
        F.min_by("forecast", "ts").alias("next_forecast"),
    )
