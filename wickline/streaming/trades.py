"""Streaming jobs over trades: live hourly bars, a ticker board and forecast alerts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.forecasting.methods import Drift
from wickline.forecasting.model import fit
from wickline.forecasting.reports import find_out_of_band_trades
from wickline.functions.utc import (
    DAY,
    HOUR,
    duration_to_micros,
    micros_between,
    utc_date,
)
from wickline.operators.bars import (
    TRADE_WATERMARK_DELAY,
    finalize_bars,
    with_period_start,
    merge_partial_bars,
    trades_to_partial_bars,
    filter_priced_trades,
)
from wickline.operators.keyed import greatest_per_key, lookup_join, union_all
from wickline.runtime import cached, run_concurrently
from wickline.schemas import (
    BAR_KEY,
    PAIR_COL,
    PERIOD_START_COL,
    TRADE_SCHEMA,
    VOLUME_COL,
)
from wickline.sources.partitioning import partition_by_day
from wickline.sources.table import create_empty_df
from wickline.streaming.base import StreamingJob
from wickline.streaming.batches import MicroBatch
from wickline.streaming.repeats import first_sightings


class LiveHourlyBars(StreamingJob):
    """Publishes in-progress hourly bars and updates them as trades arrive.

    A trade received more than ``allowed_lateness`` after its event time is routed to the
    ``too_late`` table instead. Lateness depends only on ``traded_at`` and ``received_at``, so each
    trade goes to exactly one of the two tables, regardless of batching or arrival order.
    """

    input_schema = TRADE_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        allowed_lateness: timedelta = TRADE_WATERMARK_DELAY,
    ) -> None:
        super().__init__(spark, output)
        self.wait = allowed_lateness
        partial_bar_schema = trades_to_partial_bars(
            with_period_start(create_empty_df(spark, TRADE_SCHEMA), HOUR)
        ).schema
        self.bars = self.table("bars", partition_by_day()).create_if_absent(
            partial_bar_schema
        )
        self.too_late = self.table("too_late").create_if_absent(TRADE_SCHEMA)
        self.ledger = self.table("seen_trades", partition_by_day("received_at"))

    def apply(self, batch: MicroBatch) -> None:
        is_late = micros_between("traded_at", "received_at") > duration_to_micros(
            self.wait
        )
        with first_sightings(
            batch, filter_priced_trades(batch.rows), self.ledger
        ) as new_trades:
            partial_bars = trades_to_partial_bars(
                with_period_start(new_trades.filter(~is_late), HOUR)
            )
            run_concurrently(
                self.spark,
                lambda: batch.accumulate(self.bars, partial_bars, merge_partial_bars),
                lambda: batch.append(self.too_late, new_trades.filter(is_late)),
            )

    def result(self) -> DataFrame:
        return finalize_bars(self.bars.read(), HOUR)


class LiveTicker(StreamingJob):
    """Tracks each pair's last price, along with the range and volume of its latest trading day."""

    input_schema = TRADE_SCHEMA

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        partial_bar_schema = trades_to_partial_bars(
            with_period_start(create_empty_df(spark, TRADE_SCHEMA), DAY)
        ).schema
        self.board = self.table("board").create_if_absent(partial_bar_schema)
        self.ledger = self.table("seen_trades", partition_by_day("received_at"))

    def apply(self, batch: MicroBatch) -> None:
        trades = with_period_start(filter_priced_trades(batch.rows), DAY)
        bar_keys = union_all(
            self.board.read().select(*BAR_KEY), trades.select(*BAR_KEY)
        )
        # Trades from earlier days cannot change the board, so they need no deduplication state.
        with cached(
            greatest_per_key(bar_keys, [PAIR_COL], [PERIOD_START_COL]), eager=True
        ) as latest_bar_keys:
            latest_day_trades = lookup_join(
                trades, latest_bar_keys, BAR_KEY, "left_semi"
            )
            with first_sightings(batch, latest_day_trades, self.ledger) as new_trades:
                batch.accumulate(
                    self.board, trades_to_partial_bars(new_trades), self._latest_days
                )

    @staticmethod
    def _latest_days(partial_bars: DataFrame) -> DataFrame:
        daily_bars = merge_partial_bars(partial_bars)
        return greatest_per_key(
            daily_bars,
            [PAIR_COL],
            [PERIOD_START_COL, *daily_bars.drop(PAIR_COL, PERIOD_START_COL).columns],
        )

    def result(self) -> DataFrame:
        return self.board.read().select(
            PAIR_COL,
            F.col("last_trade.traded_at").alias("last_time"),
            F.col("last_trade.price").alias("last_price"),
            F.col("first_trade.price").alias("day_open"),
            F.col("price_high").alias("day_high"),
            F.col("price_low").alias("day_low"),
            F.col(VOLUME_COL).alias("day_volume"),
            F.col("trades_count").alias("day_trades"),
        )


class ForecastAlerts(StreamingJob):
    """Counts trades outside the forecast band for the next daily open, per pair and day.

    The bands come from a drift model fitted to the stored bars when the job first starts. To
    retrain, overwrite the ``model`` table; the next micro-batch uses the new model.
    """

    input_schema = TRADE_SCHEMA

    def __init__(
        self, spark: SparkSession, output: str, stored_bars: DataFrame
    ) -> None:
        super().__init__(spark, output)
        self.model = self.table("model")
        if not self.model.exists():
            self.model.replace(fit(stored_bars, Drift()))
        alert_schema = self._as_alerts(
            find_out_of_band_trades(
                create_empty_df(spark, TRADE_SCHEMA), self.model.read()
            )
        ).schema
        self.alerts = self.table("alerts", partition_by_day("day")).create_if_absent(
            alert_schema
        )
        self.ledger = self.table("seen_breaches", partition_by_day("received_at"))

    def apply(self, batch: MicroBatch) -> None:
        breaches = find_out_of_band_trades(
            filter_priced_trades(batch.rows), self.model.read()
        )
        with first_sightings(batch, breaches, self.ledger) as new_breaches:
            batch.accumulate(
                self.alerts, self._as_alerts(new_breaches), self._merge_alerts
            )

    @staticmethod
    def _as_alerts(breaches: DataFrame) -> DataFrame:
        return breaches.select(
            PAIR_COL,
            utc_date("traded_at").alias("day"),
            *[
                (F.col("side") == side).cast("long").alias(side)
                for side in ("above", "below")
            ],
            F.col("traded_at").alias("first_breach"),
        )

    @staticmethod
    def _merge_alerts(alerts: DataFrame) -> DataFrame:
        return alerts.groupBy(PAIR_COL, "day").agg(
            F.sum("above").alias("above"),
            F.sum("below").alias("below"),
            F.min("first_breach").alias("first_breach"),
        )

    def result(self) -> DataFrame:
        return self.alerts.read()
