"""Change history of bars and indicators across runs."""

from pyspark.sql import DataFrame, SparkSession

from wickline.jobs.snapshots import snapshot_bars, rebuild_and_snapshot
from wickline.operators.indicators import MODEL_KEY, MODELS
from wickline.operators.runs import get_latest_bars_as_of_runs
from wickline.runtime import new_working_dir
from wickline.schemas import BAR_KEY, CLOSE_COL, VOLUME_COL
from wickline.sources.datasets import read_dataset

_VALIDITY = ("valid_from", "valid_to")


def scd2_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each hourly bar.

    An incoming row creates a version only if its last trade is later than the current version's.
    Each bar has exactly one version with a null ``valid_to``.
    """
    batches = read_dataset(spark, data_dir, "hourly_batches")
    snapshot = snapshot_bars(
        batches, new_working_dir(spark, "hourly-versions"), hard_deletes=False
    )
    return snapshot.versions().select(
        *BAR_KEY, CLOSE_COL, VOLUME_COL, *_VALIDITY, "scd_id"
    )


def scd2_hard_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each daily bar from full extracts, tracking hard deletes.

    ``closed_by`` distinguishes a revised bar (update) from one missing from a run (delete). A bar
    that reappears gets a new version.
    """
    batches = read_dataset(spark, data_dir, "daily_batches")
    snapshot = snapshot_bars(
        batches, new_working_dir(spark, "daily-versions"), hard_deletes=True
    )
    return snapshot.versions().select(
        *BAR_KEY, CLOSE_COL, "opened_run", *_VALIDITY, "closed_by"
    )


def _build_model_history(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    batches = read_dataset(spark, data_dir, "daily_batches")
    snapshot = rebuild_and_snapshot(
        batches, model, new_working_dir(spark, f"snapshot-{model}")
    )
    return snapshot.versions().select(
        *MODEL_KEY, *MODELS[model], "opened_run", *_VALIDITY
    )


def snapshot_moving_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot each date's first published moving averages, rebuilding once per daily run.

    Revised values never update the current version. It is closed when its date is missing from a
    run, and a new one is created if the date reappears. The other indicator snapshots follow the
    same rules.
    """
    return _build_model_history(spark, data_dir, "moving_avg")


def snapshot_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot each date's first published volatility, rebuilding once per daily run."""
    return _build_model_history(spark, data_dir, "volatility")


def snapshot_rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot each date's first published RSI, rebuilding once per daily run."""
    return _build_model_history(spark, data_dir, "rsi")


def snapshot_volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot each date's first published price/volume ratio, rebuilding once per daily run."""
    return _build_model_history(spark, data_dir, "volume_trend")


def price_as_of_each_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest hourly bar for each pair as of each run.

    This is a point-in-time view: later runs never change it, and the last known bar is carried
    forward when a pair is missing from a run.
    """
    return get_latest_bars_as_of_runs(read_dataset(spark, data_dir, "hourly_batches"))
