"""Technical indicators at daily, hourly and trade grain."""

from pyspark.sql import DataFrame, SparkSession

from wickline.jobs.analytics import create_incremental_table, refresh_incrementally
from wickline.operators import indicators, prices, smoothing
from wickline.runtime import new_working_dir
from wickline.sources.datasets import read_dataset
from wickline.sources.partitioning import partition_by_month
from wickline.sources.table import Table


def daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every daily bar, labelled with its period end date.

    This is the input to all indicators. The bar for 1 March is dated 2 March; no rows are filtered.
    """
    return prices.to_daily_prices(read_dataset(spark, data_dir, "historical_data"))


def _publish_model(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    model_df = indicators.build_indicator_model(
        read_dataset(spark, data_dir, "historical_data"), model
    )
    return Table(spark, new_working_dir(spark, model)).replace(model_df).read()


def moving_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of 7- and 30-row moving averages of each pair's close price.

    Duplicates and nulls are retained so that the data quality checks can detect them. Window frames
    count rows, not days, and the first rows use partial windows.
    """
    return _publish_model(spark, data_dir, "moving_avg")


def volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of 7- and 30-row rolling standard deviations of each pair's close price.

    Volatility is computed on prices, not returns, and is null until the window has two closes.
    """
    return _publish_model(spark, data_dir, "volatility")


def rsi_14(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of each pair's 14-row relative strength index (RSI).

    Gains and losses use simple averages. With no losses the RSI is 100, as on a pair's first row.
    """
    return _publish_model(spark, data_dir, "rsi")


def volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of each daily bar's ratio of close price to volume.

    The ratio is null where the volume is zero or null.
    """
    return _publish_model(spark, data_dir, "volume_trend")


def price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each daily bar's change from the previous close.

    The previous close comes from the preceding row, regardless of date gaps. ``gain`` and ``loss``
    are the inputs to the RSI.
    """
    return indicators.price_changes(read_dataset(spark, data_dir, "historical_data"))


def hourly_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all four indicators over the stored hourly bars.

    Bars are deduplicated by pair and hour, keeping the highest close. Missing hours are not filled.
    """
    return indicators.hourly_indicators(read_dataset(spark, data_dir, "real_time_data"))


def trade_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages and volatility for every trade.

    Windows slide over each pair's full deduplicated history, ordered by timestamp and trade ID.
    Skewed pairs are split across tasks without affecting the results.
    """
    return indicators.trade_indicators(read_dataset(spark, data_dir, "trades"))


def indicators_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert and return the indicator rows added or changed by the daily batches.

    A new date affects its own row (``is_new``) and the next 29. Only those rows are recomputed, and
    the resulting table matches a full rebuild.
    """
    table = Table(
        spark, new_working_dir(spark, "rolling-indicators"), partition_by_month("date")
    )
    create_incremental_table(read_dataset(spark, data_dir, "historical_data"), table)
    return refresh_incrementally(read_dataset(spark, data_dir, "daily_batches"), table)


def rsi_wilder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-period RSI with Wilder's recursive smoothing, as used by charting tools.

    Unlike ``rsi_14``, it depends on the full history and is null for a pair's first 14 rows.
    """
    bars = read_dataset(spark, data_dir, "historical_data")
    return smoothing.wilder_rsi(prices.get_daily_closes(bars))


def exponential_moving_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 7- and 30-period exponential moving averages over each pair's full history.

    Each average is seeded with the first close and updated once per row, regardless of date gaps.
    """
    bars = read_dataset(spark, data_dir, "historical_data")
    return smoothing.exponential_moving_averages(prices.get_daily_closes(bars))
