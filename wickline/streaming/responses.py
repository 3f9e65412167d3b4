"""Streaming jobs over fetched responses: hourly feed health, hourly refresh and daily pipeline."""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.forecasting.training import DEFAULT_TARGET
from wickline.functions.utc import EPOCH, timestamp_lit
from wickline.jobs.analytics import update_indicators
from wickline.jobs.daily import summarize_daily_pipeline
from wickline.jobs.forecasts import build_forecasts
from wickline.jobs.loads import load_history, refresh_latest
from wickline.jobs.maintenance import upsert
from wickline.jobs.scope import FullScope, Scope, PairScope
from wickline.operators.audits import feed_health
from wickline.operators.merge import PROVISIONAL_PERIOD
from wickline.runtime import (
    cached,
    run_concurrently,
    scratch_tables,
    get_shuffle_partitions,
)
from wickline.schemas import (
    BAR_KEY,
    CLOSE_COL,
    END,
    PAIR_COL,
    RESPONSE_SCHEMA,
    RUN_AT_COL,
    VOLUME_COL,
)
from wickline.sources.partitioning import partition_by_day, partition_by_pair
from wickline.sources.responses import ARRIVAL_ORDER, parse_responses
from wickline.sources.table import Table, create_empty_df
from wickline.streaming.base import StreamingJob
from wickline.streaming.batches import MicroBatch

# Each micro-batch writes one file per bucket to each of a dozen tables, so keep buckets large to
# avoid small-file overhead.
_ROWS_PER_BUCKET = 1_000_000


def _compute_bucket_count(bars: DataFrame) -> int:
    """Derive the bucket count from the number of rows in ``bars``.

    The count is raised to the default parallelism, then capped at the shuffle partition count.
    """
    spark = bars.sparkSession
    required_buckets = math.ceil(bars.count() / _ROWS_PER_BUCKET)
    return min(
        max(required_buckets, spark.sparkContext.defaultParallelism),
        get_shuffle_partitions(spark),
    )


class FeedHealth(StreamingJob):
    """Counts failed, empty and stale hourly polls per exchange and hour as they arrive.

    There is no watermark, so late polls are never dropped. The state holds four counters per
    exchange and hour, regardless of the number of pairs.
    """

    input_schema = RESPONSE_SCHEMA
    output_mode = "update"

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        health_schema = self.transform(create_empty_df(spark, RESPONSE_SCHEMA)).schema
        self.health = self.table(
            "health", partition_by_day("hour_start")
        ).create_if_absent(health_schema)

    def transform(self, stream: DataFrame) -> DataFrame:
        return feed_health(parse_responses(stream))

    def apply(self, batch: MicroBatch) -> None:
        upsert(self.health, batch.rows, ["exchange", "hour_start"])

    def result(self) -> DataFrame:
        return self.health.read()


class HourlyRefresh(StreamingJob):
    """Runs the hourly refresh for each micro-batch of polls, starting from stored bars.

    The table records every processed poll, so replaying a micro-batch is idempotent.
    """

    input_schema = RESPONSE_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        stored_bars: DataFrame,
        purge: timedelta | None = PROVISIONAL_PERIOD,
    ) -> None:
        super().__init__(spark, output)
        self.purge = purge
        self.bars = self.table("hourly_bars", partition_by_day()).create_if_absent(
            stored_bars
        )

    def apply(self, batch: MicroBatch) -> None:
        refresh_latest(batch.rows, self.bars, self.purge)

    def result(self) -> DataFrame:
        return self.bars.read()


class DailyRefresh(StreamingJob):
    """Incrementally updates the daily pipeline's tables as history responses arrive.

    The stored bars are treated as an initial run at the epoch, and each response as another run
    for its pair, so snapshots are independent of micro-batch boundaries. All tables are
    partitioned by pair, and a micro-batch rebuilds only the pairs with new bars. Bars are tagged
    with their source batch and response, so a replayed micro-batch identifies the same pairs and
    completes the rebuild.
    """

    input_schema = RESPONSE_SCHEMA

    def __init__(
        self, spark: SparkSession, output: str, stored_bars: DataFrame
    ) -> None:
        super().__init__(spark, output)
        self.stored_bars = stored_bars
        null_arrival_cols = {
            name: F.lit(None).cast(RESPONSE_SCHEMA[name].dataType)
            for name in ARRIVAL_ORDER
        }
        initial_bars = stored_bars.withColumns(
            {**null_arrival_cols, "batch": F.lit("stored")}
        )
        table_exists = Table(spark, f"{output}/daily_bars").exists()
        partitioning = (
            None
            if table_exists
            else partition_by_pair(_compute_bucket_count(stored_bars))
        )
        self.bars = self.table("daily_bars", partitioning)
        self.bars.create_if_absent(initial_bars)

    def apply(self, batch: MicroBatch) -> None:
        batch_label = f"{batch.stream_id} batch {batch.number}"
        load_history(batch.rows, self.bars, batch=batch_label)
        is_new = F.col("batch") == batch_label
        run_order = F.struct(
            *[F.when(is_new, F.col(name)).alias(name) for name in ARRIVAL_ORDER]
        )
        if batch.number == 0:
            scope = FullScope(self.bars.partitioning())
            self._rebuild(self._runs(scope, run_order), scope)
            return
        new_bars = self.bars.read(self.bars.partitions_of(batch.rows)).filter(is_new)
        with scratch_tables(self.spark) as materialize:
            scope = PairScope.of(
                materialize(new_bars.select(PAIR_COL).distinct(), "pairs"), self.bars
            )
            if scope.partitions:
                with cached(
                    self._runs(scope, F.when(is_new, run_order)), eager=True
                ) as bars:
                    self._rebuild(bars, scope)

    def _runs(self, scope: Scope, run_order: Column) -> DataFrame:
        """Read the bar columns needed to rebuild ``scope``, adding run timestamp and run order."""
        run_at = F.coalesce("fetched_at", timestamp_lit(EPOCH)).alias(RUN_AT_COL)
        value_cols = (END, DEFAULT_TARGET, CLOSE_COL, VOLUME_COL)
        return scope.read(self.bars).select(
            *BAR_KEY, *value_cols, run_at, run_order.alias("turn")
        )

    def _rebuild(self, bars: DataFrame, scope: Scope) -> None:
        run_concurrently(
            self.spark,
            lambda: update_indicators(bars, F.col("turn"), self.output, scope),
            lambda: build_forecasts(bars, self.output, scope=scope),
        )

    def result(self) -> DataFrame:
        return summarize_daily_pipeline(self.bars, self.output, self.stored_bars)
