"""Persisted SCD Type 2 snapshots, updated incrementally by successive runs."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cached_property
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wickline.functions.utc import timestamp_lit, to_epoch_micros, utc_midnight
from wickline.jobs.receipts import (
    LAST_RUN,
    filter_new_runs,
    build_row_receipts,
    quarantine_late_runs,
)
from wickline.jobs.scope import Scope
from wickline.operators.balance import deduplicate_by_time
from wickline.operators.indicators import (
    MODEL_KEY,
    MODELS,
    with_indicators,
    with_price_volume_ratio,
)
from wickline.operators.keyed import greatest_per_key, all_not_null
from wickline.operators.prices import get_daily_closes
from wickline.operators.runs import build_run_calendar
from wickline.operators.versions import (
    DELETE,
    advance_versions,
    as_open_versions,
    find_changed_keys,
    version_id,
)
from wickline.runtime import cached
from wickline.schemas import BAR_KEY, CLOSE_COL, PAIR_COL, RUN_AT_COL, VOLUME_COL
from wickline.sources.partitioning import Partitioning, partition_by_month
from wickline.sources.table import NULL_PARTITION, Table


@dataclass(frozen=True)
class Snapshot:
    """SCD Type 2 history of rows identified by ``key`` and versioned when ``updated_at`` advances.

    Open versions use ``partitioning``, which must be based on a key column. Closed versions are
    appended to a separate partition, so a run never reads them and rewrites only the partitions
    in which a version closes.
    """

    spark: SparkSession
    path: str
    key: Sequence[str]
    updated_at: Column
    hard_deletes: bool
    partitioning: Partitioning

    @cached_property
    def table(self) -> Table:
        """The table that stores the versions."""
        return Table(
            self.spark, self.path, replace(self.partitioning, unless="valid_to")
        )

    def versions(self) -> DataFrame:
        """Return all versions with their ``scd_id``, opening run, validity and close reason."""
        return self.table.read().withColumn("scd_id", version_id(self.key))

    def open_versions(self) -> DataFrame:
        """Return the current version of each key."""
        return self.table.read(self.table.partitions() - {NULL_PARTITION})

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return the versions that were open after the last run at or before ``timestamp``."""
        cutoff = timestamp_lit(timestamp)
        history_df = self.table.read().filter(F.col("opened_run") <= cutoff)
        ranking = ["opened_run", *history_df.drop(*self.key, "opened_run").columns]
        is_deleted = (F.col("closed_by") == DELETE) & (F.col("valid_to") <= cutoff)
        return greatest_per_key(history_df, self.key, ranking).filter(
            ~is_deleted.eqNullSafe(True)
        )

    def record(
        self, source: DataFrame, run_at: datetime, frozen: DataFrame | None = None
    ) -> Self:
        """Record a single run idempotently. ``source`` must have one row per key.

        Pairs listed in ``frozen`` are excluded from the run, leaving their versions unchanged.
        Only keys and update times are compared. The run is append-only unless a version closes.
        """

        def exclude_frozen(df: DataFrame) -> DataFrame:
            return (
                df
                if frozen is None
                else df.join(frozen.select(PAIR_COL), PAIR_COL, "left_anti")
            )

        run_df = source.withColumns(
            {RUN_AT_COL: timestamp_lit(run_at), "next_run": timestamp_lit(None)}
        )
        # Frozen pairs may have unbounded duplicates of a key, so drop them before the outer join.
        deliveries = exclude_frozen(self._as_deliveries(run_df))
        if not self.table.exists():
            self.table.append(as_open_versions(deliveries))
            return self

        current_df = self.open_versions()
        changes_df = find_changed_keys(
            current_df, deliveries, self.key, hard_deletes=self.hard_deletes
        )
        with cached(exclude_frozen(changes_df)) as changed_keys:
            changed_count, closing_count = changed_keys.agg(
                F.count("*"), F.count_if("closes")
            ).first()
            upserts_df = deliveries.join(changed_keys, list(self.key), "left_semi")
            if closing_count:
                outdated_df = current_df.join(changed_keys, list(self.key), "left_semi")
                self._publish(
                    self._advance(outdated_df, upserts_df, run_at),
                    changed_keys.filter("closes"),
                )
            elif changed_count:
                self.table.append(as_open_versions(upserts_df))
        return self

    def open_unseen(self, sources: DataFrame, scope: Scope) -> Self:
        """Open a version at each row's ``run_at`` if its key has no open version in ``scope``."""
        versions = as_open_versions(self._as_deliveries(sources))
        if self.table.exists():
            existing_df = scope.read(self.table).filter(F.col("valid_to").isNull())
            versions = versions.join(existing_df, list(self.key), "left_anti")
        self.table.append(versions)
        return self

    def record_runs(self, sources: DataFrame, feed: DataFrame) -> Self:
        """Record all runs in ``feed`` after the last recorded run, in a single pass.

        ``sources`` has one row per key and ``run_at``. Runs are derived from the raw ``feed``
        because a run with no source rows still triggers deletes. Unseen rows from runs at or before
        the last recorded run are quarantined; see ``get_late_run_quarantine``.
        """
        quarantine_late_runs(feed, self.table)
        pending_df = filter_new_runs(feed, self.table)
        calendar = build_run_calendar(pending_df)
        sources_with_runs = calendar.attach(filter_new_runs(sources, self.table)).drop(
            "run_number"
        )
        deliveries = self._as_deliveries(sources_with_runs)
        self.table.create_if_absent(as_open_versions(deliveries).schema)
        if not calendar.count:
            return self
        versions = self._advance(self.open_versions(), deliveries, calendar.first)
        watermarks = {LAST_RUN: to_epoch_micros(calendar.last)}
        receipts = build_row_receipts(pending_df, RUN_AT_COL)
        if not self.table.partitions():
            self.table.append(versions, marks=watermarks, receipts=receipts)
            return self
        was_stored = F.col("opened_run") < timestamp_lit(calendar.first)
        with cached(
            versions.filter(~was_stored | all_not_null("valid_to"))
        ) as changed_df:
            self._publish(
                changed_df,
                changed_df.filter(was_stored),
                marks=watermarks,
                receipts=receipts,
            )
        return self

    def _publish(
        self, versions: DataFrame, closing_keys: DataFrame, **commit_metadata: Any
    ) -> None:
        """Write ``versions``, replacing the open versions of the keys in ``closing_keys``."""
        affected_partitions = self.table.partitions_of(closing_keys.select(*self.key))
        unchanged_df = self.table.read(affected_partitions).join(
            closing_keys, list(self.key), "left_anti"
        )
        self.table.rewrite(
            affected_partitions, unchanged_df.unionByName(versions), **commit_metadata
        )

    def _as_deliveries(self, df: DataFrame) -> DataFrame:
        valid_df = df.filter(all_not_null(*self.key))
        return valid_df.withColumnRenamed(RUN_AT_COL, "opened_run").withColumn(
            "valid_from", self.updated_at
        )

    def _advance(
        self, current_df: DataFrame, deliveries: DataFrame, first_run: datetime
    ) -> DataFrame:
        return advance_versions(
            current_df,
            deliveries,
            self.key,
            first_run=timestamp_lit(first_run),
            hard_deletes=self.hard_deletes,
        )


def snapshot_bars(runs: DataFrame, path: str, *, hard_deletes: bool) -> Snapshot:
    """Record every revision of each bar's close and volume, effective from its last trade time.

    Set ``hard_deletes`` if each run is a full refresh, so that missing bars are treated as deleted.
    """
    valid_df = runs.filter(all_not_null(*BAR_KEY, "time_close"))
    sources = deduplicate_by_time(
        valid_df, BAR_KEY, [RUN_AT_COL], ["time_close", CLOSE_COL, VOLUME_COL]
    )
    spark = runs.sparkSession
    snapshot = Snapshot(
        spark, path, BAR_KEY, F.col("time_close"), hard_deletes, partition_by_month()
    )
    return snapshot.record_runs(sources, runs)


def get_model_snapshot(
    spark: SparkSession, path: str, partitioning: Partitioning | None = None
) -> Snapshot:
    """Return the snapshot of an indicator table.

    A row's date is also its update time, so inserted, deleted and reinserted dates are recorded but
    revised values are not. Each version holds the values first published for its date.
    """
    resolved_partitioning = partitioning or partition_by_month("date")
    updated_at = utc_midnight("date")
    return Snapshot(
        spark,
        path,
        MODEL_KEY,
        updated_at,
        hard_deletes=True,
        partitioning=resolved_partitioning,
    )


def rebuild_and_snapshot(runs: DataFrame, model: str, path: str) -> Snapshot:
    """Rebuild an indicator table from each run of daily bars, and snapshot every rebuild."""
    if model == "volume_trend":
        indicators_df = with_price_volume_ratio(
            get_daily_closes(runs, per=[RUN_AT_COL], ranking=[CLOSE_COL, VOLUME_COL])
        )
    else:
        window = Window.partitionBy(PAIR_COL, RUN_AT_COL).orderBy("date")
        indicators_df = with_indicators(
            get_daily_closes(runs, per=[RUN_AT_COL]), window
        )
    snapshot = get_model_snapshot(runs.sparkSession, path)
    return snapshot.record_runs(
        indicators_df.select(*MODEL_KEY, *MODELS[model], RUN_AT_COL), runs
    )
