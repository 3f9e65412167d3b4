"""Batch merges into copies of the stored tables, and audits of the rows they skip or delete."""

from pyspark.sql import DataFrame, SparkSession

from wickline.functions.utc import timestamp_lit, get_max_timestamp
from wickline.jobs import maintenance
from wickline.jobs.loads import daily_table, hourly_table
from wickline.operators import merge
from wickline.runtime import materialize, new_working_dir
from wickline.schemas import END, RUN_AT_COL
from wickline.sources.datasets import read_dataset
from wickline.sources.responses import parse_responses, filter_usable_responses
from wickline.sources.table import Table


def merge_insert_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily table after an insert-only merge of each batch.

    ``run_at`` identifies the batch that inserted a row. Existing bars are never updated and have a
    null ``run_at``. New keys are not deduplicated within a batch, and rows with a null pair or
    period start are always inserted.
    """
    existing_df = read_dataset(spark, data_dir, "historical_data").withColumn(
        RUN_AT_COL, timestamp_lit(None)
    )
    table = daily_table(spark, new_working_dir(spark, "daily-bars")).create_if_absent(
        existing_df
    )
    batches_df = read_dataset(spark, data_dir, "daily_batches")
    return maintenance.insert_deliveries(table, batches_df, [RUN_AT_COL]).read()


def upsert_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly table after upserting each batch.

    Each incoming pair and hour ends up with exactly the rows from its latest batch, even if they
    are stale. ``run_at`` is null for bars that no batch has modified.
    """
    existing_df = read_dataset(spark, data_dir, "real_time_data").withColumn(
        RUN_AT_COL, timestamp_lit(None)
    )
    table = hourly_table(spark, new_working_dir(spark, "hourly-bars")).create_if_absent(
        existing_df
    )
    batches_df = read_dataset(spark, data_dir, "hourly_batches")
    return maintenance.upsert_deliveries(table, batches_df, [RUN_AT_COL]).read()


def delete_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly bars that a delete keyed only on period start would remove.

    ``replaced`` flags the bars that a batch replaces. The others would be lost when another pair's
    batch is loaded, which is why the upsert key includes the pair.
    """
    existing_df = read_dataset(spark, data_dir, "real_time_data")
    return merge.find_overlap_by_start(
        existing_df, read_dataset(spark, data_dir, "hourly_batches")
    )


def purge_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly table after purging the two hours before its latest period end.

    Those bars are provisional and may have been incomplete when stored. Rows with a null period
    start are retained.
    """
    existing_df = read_dataset(spark, data_dir, "real_time_data")
    table = hourly_table(spark, new_working_dir(spark, "hourly-bars")).create_if_absent(
        existing_df
    )
    if as_of := get_max_timestamp(existing_df, END):
        maintenance.purge_recent(table, as_of)
    return table.read()


def purge_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours the refresh would purge permanently, to decide whether to keep purging."""
    parsed_df = parse_responses(read_dataset(spark, data_dir, "latest_responses"))
    polls_df = materialize(filter_usable_responses(parsed_df), "polls")
    return merge.find_purge_losses(
        read_dataset(spark, data_dir, "real_time_data"), polls_df
    )


def ignored_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored daily bars with upstream corrections that insert-only merges miss.

    Close and volume are compared with the bar's latest delivered version, so reverted corrections
    are excluded.
    """
    existing_df = read_dataset(spark, data_dir, "historical_data")
    return merge.find_ignored_corrections(
        existing_df, read_dataset(spark, data_dir, "daily_batches")
    )


def apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily table after replacing each corrected bar with its latest version.

    A correction is rejected if it introduces a null or a ``bar_consistency`` violation that the
    stored bar does not have, or if its period ends on a different date.
    """
    existing_df = read_dataset(spark, data_dir, "historical_data")
    table = daily_table(spark, new_working_dir(spark, "daily-bars")).create_if_absent(
        existing_df
    )
    batches_df = read_dataset(spark, data_dir, "daily_batches")
    return maintenance.apply_corrections(table, batches_df).read()


def dedupe_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the daily table to one valid bar per pair and date, and quarantine the rest.

    Use this to repair the table after failed checks. Among duplicates, the bar with the latest
    closing trade is kept because it is the most complete.
    """
    output_dir = new_working_dir(spark, "repair")
    repaired_table = maintenance.repair_history(
        read_dataset(spark, data_dir, "historical_data"),
        daily_table(spark, f"{output_dir}/daily_bars"),
        Table(spark, f"{output_dir}/quarantine"),
    )
    return repaired_table.read()
