"""Jobs that build, validate, snapshot and refresh the indicator tables."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.functions.utc import DAY, get_max_timestamp, to_epoch_micros
from wickline.jobs.loads import daily_table
from wickline.jobs.maintenance import upsert
from wickline.jobs.receipts import (
    LAST_RUN,
    filter_new_runs,
    build_row_receipts,
    quarantine_late_runs,
)
from wickline.jobs.scope import FULL_SCOPE, Scope
from wickline.jobs.snapshots import Snapshot, get_model_snapshot
from wickline.operators.bars import bars_from_trades
from wickline.operators.checks import CHECKS, find_failures, summarize_failures
from wickline.operators.incremental import (
    compute_first_published_indicators,
    find_backfilled_pairs,
    recompute_affected,
)
from wickline.operators.indicators import (
    MODEL_KEY,
    MODELS,
    compute_daily_indicators,
    split_indicator_models,
    with_indicators,
    with_moving_averages,
)
from wickline.operators.keyed import lookup_join, all_not_null
from wickline.operators.merge import upsert_batch
from wickline.operators.prices import (
    get_daily_closes,
    to_daily_prices,
    filter_priced_bars,
)
from wickline.operators.series import pair_window
from wickline.runtime import cached, materialize, run_concurrently, scratch_tables
from wickline.schemas import CLOSE_COL, PAIR_COL, RUN_AT_COL
from wickline.sources.partitioning import Partitioning
from wickline.sources.table import Table

log = logging.getLogger(__name__)

_INCREMENTAL_COLUMNS = (
    CLOSE_COL,
    "ma_7_day",
    "ma_30_day",
    "volatility_7_day",
    "volatility_30_day",
)


@dataclass(frozen=True)
class QualityReport:
    """Data quality check results stored under the ``output`` directory."""

    spark: SparkSession
    output: str

    @property
    def failures(self) -> Table:
        """Table of failures by check and pair."""
        return Table(self.spark, f"{self.output}/check_failures")

    @property
    def results(self) -> Table:
        """Summary table with the total failure count for each check."""
        return Table(self.spark, f"{self.output}/check_results")

    def passed(self) -> bool:
        """Return whether every check passed."""
        return self.failures.read().isEmpty()


@dataclass(frozen=True)
class IndicatorTables:
    """Indicator tables, check results and snapshots stored under the ``output`` directory."""

    spark: SparkSession
    output: str

    @property
    def quality(self) -> QualityReport:
        """Results of the latest data quality checks."""
        return QualityReport(self.spark, self.output)

    def table(self, model: str) -> Table:
        """Return the table for a model named in ``MODELS``."""
        return Table(self.spark, f"{self.output}/{model}")

    def snapshot(
        self, model: str, partitioning: Partitioning | None = None
    ) -> Snapshot:
        """Return a model's snapshot history. ``partitioning`` applies only to its first run."""
        return get_model_snapshot(
            self.spark, f"{self.output}/snapshot_{model}", partitioning
        )

    def read(self, scope: Scope = FULL_SCOPE) -> dict[str, DataFrame]:
        """Read all four indicator tables, keyed by model name."""
        return {model: scope.read(self.table(model)) for model in MODELS}

    def replace(
        self, models: Mapping[str, DataFrame], scope: Scope = FULL_SCOPE
    ) -> None:
        """Overwrite the in-scope rows of the given model tables concurrently."""
        writes = [
            partial(scope.replace, self.table(model), df)
            for model, df in models.items()
        ]
        run_concurrently(self.spark, *writes)


def join_indicator_tables(*models: DataFrame) -> DataFrame:
    """Join tables that are unique by pair and date, keeping the first copy of shared columns."""

    def join_model(joined: DataFrame, model: DataFrame) -> DataFrame:
        shared_columns = set(joined.columns).difference(MODEL_KEY)
        return joined.join(model.drop(*shared_columns), list(MODEL_KEY))

    return reduce(join_model, models)


def run_checks(
    spark: SparkSession,
    models: Mapping[str, DataFrame],
    output: str,
    scope: Scope = FULL_SCOPE,
) -> QualityReport:
    """Run all data quality checks on ``models`` without failing fast, and store the results."""
    report = QualityReport(spark, output)
    scope.replace(report.failures, find_failures(models))
    results = report.results.replace(summarize_failures(report.failures.read())).read()
    for failed_check in results.filter(~F.col("passed")).drop("passed").collect():
        log.warning("the check of %s.%s for %s has %d failures", *failed_check)
    return report


def build_indicators(bars: DataFrame, output: str, run_at: datetime) -> IndicatorTables:
    """Rebuild and validate the indicator tables, then snapshot the pairs that pass.

    A pair that fails a check stays in the tables for inspection, but its snapshots are not
    updated. Snapshot versions whose date is no longer in the source are closed at ``run_at``.
    """
    spark = bars.sparkSession
    tables = IndicatorTables(spark, output)
    with cached(compute_daily_indicators(bars), eager=True) as indicators:
        models = split_indicator_models(indicators)
        tables.replace(models)
        report = run_checks(spark, tables.read(), output)
        snapshot_writes = [
            partial(
                tables.snapshot(model).record, df, run_at, frozen=report.failures.read()
            )
            for model, df in models.items()
        ]
        run_concurrently(spark, *snapshot_writes)
    return tables


def update_indicators(
    bars: DataFrame, load_order: Column, output: str, scope: Scope
) -> IndicatorTables:
    """Update indicators for the pairs in ``scope`` as if a build had run after each load.

    ``bars`` holds the full history of those pairs, each bar with the ``run_at`` of its load.
    ``load_order`` orders the loads and is null for those processed by an earlier build. Bars are
    append-only, so no snapshot version is closed. Historical states are recomputed only for
    failing or backfilled pairs; for all others, the current rows equal the first published ones.
    """
    spark = bars.sparkSession
    tables = IndicatorTables(spark, output)
    indicators = compute_daily_indicators(
        bars.withColumn("turn", load_order), RUN_AT_COL, "turn"
    )

    def update_snapshot(model: str, published: DataFrame) -> None:
        source_rows = published.select(*MODEL_KEY, *MODELS[model], RUN_AT_COL)
        tables.snapshot(model, scope.partitioning).open_unseen(source_rows, scope)

    with cached(indicators, eager=True), scratch_tables(spark) as write_scratch:
        tables.replace(split_indicator_models(indicators), scope)
        failed_pairs = (
            run_checks(spark, tables.read(scope), output, scope)
            .failures.read()
            .select(PAIR_COL)
        )
        pairs_to_rebuild = write_scratch(
            failed_pairs.union(find_backfilled_pairs(indicators, "turn")).distinct(),
            "revised",
        )
        rebuilt = compute_first_published_indicators(
            bars.join(pairs_to_rebuild, PAIR_COL, "left_semi"), load_order
        )
        unchanged = indicators.filter(all_not_null("turn")).join(
            pairs_to_rebuild, PAIR_COL, "left_anti"
        )
        columns = unchanged.drop("turn").columns
        published = unchanged.select(columns).union(
            write_scratch(rebuilt.select(columns), "first-published")
        )
        run_concurrently(
            spark, *[partial(update_snapshot, model, published) for model in MODELS]
        )
    return tables


def build_indicators_from_trades(trades: DataFrame, output: str) -> IndicatorTables:
    """Aggregate raw trades into ``<output>/daily_bars`` and build the indicator tables from it."""
    tables = IndicatorTables(trades.sparkSession, output)
    bars_table = daily_table(tables.spark, f"{output}/daily_bars").replace(
        bars_from_trades(trades, DAY)
    )
    with cached(compute_daily_indicators(bars_table.read()), eager=True) as indicators:
        tables.replace(split_indicator_models(indicators))
    return tables


def create_incremental_table(bars: DataFrame, table: Table) -> Table:
    """Create the table maintained by ``refresh_incrementally`` if it does not exist."""
    if table.exists():
        return table
    indicators = with_indicators(get_daily_closes(bars), pair_window("date"))
    return table.replace(indicators.select(*MODEL_KEY, *_INCREMENTAL_COLUMNS))


def refresh_incrementally(runs: DataFrame, table: Table) -> DataFrame:
    """Upsert and return the moving averages and volatilities affected by new dates in ``runs``.

    Each new date uses the close from its earliest run. The resulting table matches a full rebuild.
    New dates are appended, and only partitions with updated rows are rewritten.
    """
    existing = table.read().select(*MODEL_KEY, CLOSE_COL)
    first_close = F.min_by(CLOSE_COL, F.struct(RUN_AT_COL, -F.col(CLOSE_COL))).alias(
        CLOSE_COL
    )
    incoming = (
        to_daily_prices(filter_priced_bars(runs)).groupBy(*MODEL_KEY).agg(first_close)
    )
    with cached(
        incoming.join(existing, list(MODEL_KEY), "left_anti"), eager=True
    ) as new_closes:
        affected = recompute_affected(
            existing, new_closes, "date", [CLOSE_COL], with_indicators
        )
        affected = materialize(
            affected.select(*MODEL_KEY, "is_new", *_INCREMENTAL_COLUMNS), "affected"
        )
    stale_partitions = table.partitions_of(affected.filter(~F.col("is_new")))
    merged = upsert_batch(
        table.read(stale_partitions), affected.drop("is_new"), MODEL_KEY
    )
    table.rewrite(stale_partitions, merged)
    return affected


def publish_validated_averages(
    runs: DataFrame, target_table: Table, failure_log: Table
) -> Table:
    """Publish each pair's moving averages from its latest run that passes the checks.

    Failing or missing pairs keep their existing rows. Failures are logged by run, pair and check.
    Averages are computed only for the runs selected for publishing. Rows that arrive after their
    run was validated go to the table returned by ``get_late_run_quarantine``.
    """
    quarantine_late_runs(runs, target_table)
    pending = filter_new_runs(runs, target_table)
    last_run = get_max_timestamp(pending, RUN_AT_COL)
    if last_run is None and target_table.exists():
        return target_table
    marks = {LAST_RUN: to_epoch_micros(last_run)} if last_run else None
    prices = to_daily_prices(pending.filter(all_not_null(PAIR_COL))).select(
        RUN_AT_COL, *MODEL_KEY, CLOSE_COL
    )

    checks = [check for check in CHECKS if check.model == "moving_avg"]
    unchecked_models = {"moving_avg": filter_new_runs(prices, failure_log)}
    failure_log.append(
        find_failures(unchecked_models, checks, scope=[RUN_AT_COL, PAIR_COL]),
        marks=marks,
    )

    valid_runs = (
        prices.select(RUN_AT_COL, PAIR_COL)
        .distinct()
        .join(failure_log.read(), [RUN_AT_COL, PAIR_COL], "left_anti")
    )
    latest_valid_runs = valid_runs.groupBy(PAIR_COL).agg(
        F.max(RUN_AT_COL).alias(RUN_AT_COL)
    )
    selected_prices = lookup_join(
        prices, latest_valid_runs, [PAIR_COL, RUN_AT_COL], "left_semi"
    )
    averages = with_moving_averages(selected_prices, pair_window("date")).select(
        *MODEL_KEY, *MODELS["moving_avg"], F.col(RUN_AT_COL).alias("published_run")
    )
    return upsert(
        target_table,
        averages,
        [PAIR_COL],
        marks=marks,
        receipts=build_row_receipts(pending, RUN_AT_COL),
    )
