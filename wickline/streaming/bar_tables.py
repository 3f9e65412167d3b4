"""Streaming jobs that maintain the hourly and daily bar tables, indicators and forecasts."""

from abc import abstractmethod
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from wickline.forecasting.methods import Drift
from wickline.forecasting.model import forecast
from wickline.forecasting.training import DEFAULT_TARGET
from wickline.functions.utc import (
    subtract_clamped,
    get_min_timestamp,
    from_micros,
    timestamp_lit,
    to_epoch_micros,
)
from wickline.jobs.maintenance import improving, upsert_by_rank, upsert
from wickline.jobs.scope import PairScope
from wickline.operators.incremental import recompute_affected
from wickline.operators.indicators import (
    INTRADAY_COLUMNS,
    LOOKBACK_ROWS,
    with_intraday_indicators,
)
from wickline.operators.keyed import (
    greatest_per_key,
    semi_join,
    all_not_null,
    top_per_key,
    union_all,
)
from wickline.operators.merge import upsert_batch
from wickline.operators.series import PairSeries, trailing
from wickline.runtime import cached, run_concurrently, get_shuffle_partitions
from wickline.schemas import (
    BAR_COLUMNS,
    BAR_KEY,
    BAR_VALUE_COLUMNS,
    CLOSE_COL,
    DELIVERED_BAR_SCHEMA,
    PAIR_COL,
    RUN_AT_COL,
    PERIOD_START_COL,
)
from wickline.sources.partitioning import (
    Partitioning,
    partition_by_day,
    partition_by_month,
    partition_by_pair,
)
from wickline.streaming.base import StreamingJob
from wickline.streaming.batches import MicroBatch


def _latest_run_rank(*tie_breakers: str) -> Column:
    """Build a sort key that ranks the latest run highest. A null run time counts as earliest."""
    return F.struct(RUN_AT_COL, *tie_breakers)


def _earliest_run_rank(*tie_breakers: str) -> Column:
    """Build a sort key that ranks the earliest run highest. A null run time counts as earliest."""
    return F.struct(
        F.col(RUN_AT_COL).isNull(), -F.unix_micros(RUN_AT_COL), *tie_breakers
    )


def _select_delivered_prices(bars_df: DataFrame, price: str) -> DataFrame:
    return bars_df.filter(all_not_null(*BAR_KEY, price)).select(
        *BAR_KEY, price, RUN_AT_COL
    )


class _DeduplicatedBars(StreamingJob):
    """Deduplicates bars by key, keeping the top-ranked row. Rows with null keys are quarantined."""

    input_schema = DELIVERED_BAR_SCHEMA
    partitioning: Partitioning

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.bars = self.table("bars", self.partitioning).create_if_absent(
            DELIVERED_BAR_SCHEMA
        )
        self.quarantine = self.table("quarantine").create_if_absent(
            DELIVERED_BAR_SCHEMA
        )

    @abstractmethod
    def rank(self) -> Column:
        """Return the sort key for deduplication. The row with the highest value is kept."""

    def apply(self, batch: MicroBatch) -> None:
        has_key = all_not_null(*BAR_KEY)
        run_concurrently(
            self.spark,
            lambda: upsert_by_rank(
                self.bars, batch.rows.filter(has_key), BAR_KEY, self.rank()
            ),
            lambda: batch.append(self.quarantine, batch.rows.filter(~has_key)),
        )

    def result(self) -> DataFrame:
        return self.bars.read().select(*BAR_COLUMNS, RUN_AT_COL)


class UpsertBars(_DeduplicatedBars):
    """Upserts hourly bars, keeping the latest delivery of each."""

    partitioning = partition_by_day()

    def rank(self) -> Column:
        return _latest_run_rank(*BAR_VALUE_COLUMNS)


class InsertOnlyBars(_DeduplicatedBars):
    """Inserts daily bars, keeping the earliest delivery of each, however old its period is."""

    partitioning = partition_by_month()

    def rank(self) -> Column:
        return _earliest_run_rank(*BAR_VALUE_COLUMNS)


def _with_live_indicators(rows: DataFrame, window: WindowSpec) -> DataFrame:
    """Add the indicators and ``frame_start``, the earliest timestamp in their window frame."""
    frame_start = F.min(PERIOD_START_COL).over(trailing(window, LOOKBACK_ROWS + 1))
    return with_intraday_indicators(rows, window).withColumn("frame_start", frame_start)


class LiveIndicators(StreamingJob):
    """Bootstraps hourly indicators from stored bars and applies new, revised and late bars.

    Each close is stored with its indicators, so both update atomically. A batch reads the daily
    partitions since a cutoff, plus a lookback table of each pair's last rows before the cutoff.
    The cutoff only advances. For a bar older than the cutoff, the batch also reads the partitions
    back to the start of that bar's window frame.
    """

    input_schema = DELIVERED_BAR_SCHEMA

    _COLUMNS = (*BAR_KEY, CLOSE_COL, RUN_AT_COL, "frame_start", *INTRADAY_COLUMNS)
    # Set the cutoff this far before the batch's median bar time, so that few bars precede it.
    _CUT_MARGIN = timedelta(days=4)

    def __init__(
        self, spark: SparkSession, output: str, stored_bars: DataFrame
    ) -> None:
        super().__init__(spark, output)
        self.indicators = self.table("indicators", partition_by_day())
        self.before_cut = self.table("closes_before_cut")
        if not self.indicators.exists():
            closes_df = stored_bars.filter(all_not_null(*BAR_KEY, CLOSE_COL))
            series = PairSeries.of_greatest(
                closes_df, [PERIOD_START_COL], [CLOSE_COL], before=LOOKBACK_ROWS
            )
            indicators_df = (
                series.apply(_with_live_indicators)
                .rows()
                .withColumn(RUN_AT_COL, timestamp_lit(None))
            )
            self.indicators.replace(indicators_df.select(*self._COLUMNS))

    def apply(self, batch: MicroBatch) -> None:
        incoming_df = _select_delivered_prices(batch.rows, CLOSE_COL)
        time_micros = F.unix_micros(PERIOD_START_COL)
        time_stats = incoming_df.agg(
            F.min(time_micros), F.percentile_approx(time_micros, 0.5)
        ).first()
        min_time, median_time = map(from_micros, time_stats)
        if min_time is None:
            return
        cutoff = self._advance_cut(subtract_clamped(median_time, self._CUT_MARGIN))
        late_df = incoming_df.filter(F.col(PERIOD_START_COL) < timestamp_lit(cutoff))
        lookback_df = self.before_cut.read()
        if min_time < cutoff:
            lookback_df = self._latest_closes(
                lookback_df, self._frames_of(late_df, min_time, cutoff)
            )
        stored_df = lookback_df.unionByName(
            _select_delivered_prices(self.indicators.read_since(cutoff), CLOSE_COL)
        )
        updates_df = recompute_affected(
            stored_df,
            incoming_df,
            PERIOD_START_COL,
            [RUN_AT_COL, CLOSE_COL],
            _with_live_indicators,
        )
        upsert(self.indicators, updates_df.select(*self._COLUMNS), BAR_KEY)
        if min_time < cutoff:
            self._keep_aside(late_df, cutoff)

    def _advance_cut(self, target_cutoff: datetime) -> datetime:
        cutoff = from_micros(self.before_cut.mark("cut"))
        if cutoff is not None and target_cutoff - cutoff <= self._CUT_MARGIN:
            return cutoff
        self._keep_aside(
            self.indicators.read_since(cutoff or datetime.min, until=target_cutoff),
            target_cutoff,
        )
        return target_cutoff

    def _keep_aside(self, rows: DataFrame, cutoff: datetime) -> None:
        """Merge ``rows`` into the lookback table of each pair's last closes before ``cutoff``."""
        existing_dfs = [self.before_cut.read()] if self.before_cut.exists() else []
        lookback_df = top_per_key(
            self._latest_closes(rows, *existing_dfs),
            [PAIR_COL],
            [F.desc(PERIOD_START_COL)],
            LOOKBACK_ROWS,
        )
        self.before_cut.replace(
            lookback_df.drop("place"), marks={"cut": to_epoch_micros(cutoff)}
        )

    def _frames_of(
        self, late_df: DataFrame, min_time: datetime, cutoff: datetime
    ) -> DataFrame:
        """Read the late pairs' pre-cutoff history needed to recompute rows from ``min_time`` on."""
        following_df = semi_join(
            self.indicators.read_since(min_time, until=cutoff), late_df, [PAIR_COL]
        )
        lookback_start = get_min_timestamp(following_df, "frame_start") or min_time
        return semi_join(
            self.indicators.read_since(lookback_start, until=cutoff),
            late_df,
            [PAIR_COL],
        )

    @staticmethod
    def _latest_closes(*dfs: DataFrame) -> DataFrame:
        closes_df = union_all(*[_select_delivered_prices(df, CLOSE_COL) for df in dfs])
        return greatest_per_key(closes_df, BAR_KEY, [RUN_AT_COL, CLOSE_COL])

    def result(self) -> DataFrame:
        return self.indicators.read().drop(RUN_AT_COL, "frame_start")


class LiveForecasts(StreamingJob):
    """Bootstraps seven-day drift forecasts from stored bars and refits them as new bars arrive.

    The first open price delivered for each day is kept. Only pairs whose opens change are refitted.
    Both tables are hash-partitioned by pair, so a batch reads and rewrites only its pairs' buckets.
    """

    input_schema = DELIVERED_BAR_SCHEMA

    def __init__(
        self, spark: SparkSession, output: str, stored_bars: DataFrame
    ) -> None:
        super().__init__(spark, output)
        self.opens = self.table(
            "opens", partition_by_pair(get_shuffle_partitions(spark))
        )
        opens_df = greatest_per_key(
            stored_bars.filter(all_not_null(*BAR_KEY, DEFAULT_TARGET)),
            BAR_KEY,
            [DEFAULT_TARGET],
        )
        self.opens.create_if_absent(
            opens_df.withColumn(RUN_AT_COL, timestamp_lit(None))
        )
        self.forecasts = self.table("forecasts", self.opens.partitioning())
        if not self.forecasts.exists():
            self.forecasts.replace(forecast(self.opens.read(), Drift()))

    def apply(self, batch: MicroBatch) -> None:
        incoming_df = _select_delivered_prices(batch.rows, DEFAULT_TARGET)
        # Commit the opens last, so that a batch replayed after a failure still detects its changes.
        with improving(
            self.opens, incoming_df, BAR_KEY, _earliest_run_rank(DEFAULT_TARGET)
        ) as updates_df:
            changed_pairs = PairScope.of(
                updates_df.select(PAIR_COL).distinct(), self.opens
            )
            if changed_pairs.partitions:
                with cached(
                    upsert_batch(changed_pairs.read(self.opens), updates_df)
                ) as history_df:
                    changed_pairs.replace(self.forecasts, forecast(history_df, Drift()))

    def result(self) -> DataFrame:
        return self.forecasts.read()
