"""Merge operations that apply a sequence of deliveries to a table in a single batch.

A delivery is a run, a response or a file; ``arrival_cols`` identify and order it. Applying
deliveries sequentially would take one table scan each. The result for a key depends only on its
first or last delivery, so one aggregation and one join produce the same rows.

As in SQL, keys containing null never match, and rows within a delivery are not deduplicated.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from wickline.functions.utc import get_min_timestamp, timestamp_lit, shift_time
from wickline.operators.keyed import (
    greatest_per_key,
    lookup_join,
    semi_join,
    anti_join,
    all_not_null,
)
from wickline.operators.series import PairSeries
from wickline.schemas import (
    BAR_COLUMNS,
    BAR_KEY,
    BAR_VALUE_COLUMNS,
    CLOSE_COL,
    PAIR_COL,
    RUN_AT_COL,
    PERIOD_START_COL,
    VOLUME_COL,
)
from wickline.sources.responses import ARRIVAL_ORDER, response_bars

# Hourly bars more recent than this may still change, and are purged before each refresh.
PROVISIONAL_PERIOD = timedelta(hours=2)


def _arrival_order(arrival_cols: Sequence[str]) -> Column:
    return F.struct(*arrival_cols) if len(arrival_cols) > 1 else F.col(arrival_cols[0])


def _select_delivery_rows(
    deliveries: DataFrame,
    selected_arrivals: DataFrame,
    arrival_cols: Sequence[str],
    key: Sequence[str],
) -> DataFrame:
    should_keep = ~all_not_null(*key) | (
        F.col("_winner") == _arrival_order(arrival_cols)
    )
    return (
        lookup_join(deliveries, selected_arrivals, key)
        .filter(should_keep)
        .drop("_winner")
    )


def get_new_deliveries(
    stored: DataFrame,
    deliveries: DataFrame,
    arrival_cols: Sequence[str],
    key: Sequence[str] = BAR_KEY,
) -> DataFrame:
    """Return each new key's earliest delivery and all null-key rows (insert-only semantics)."""
    first_arrivals = deliveries.groupBy(*key).agg(
        F.min(_arrival_order(arrival_cols)).alias("_winner")
    )
    new_arrivals = first_arrivals.join(
        stored.select(*key).distinct(), list(key), "left_anti"
    )
    # Few rows are new, so rebalance to avoid appending one small file per task.
    return _select_delivery_rows(deliveries, new_arrivals, arrival_cols, key).hint(
        "rebalance"
    )


def get_latest_deliveries(
    deliveries: DataFrame, arrival_cols: Sequence[str], key: Sequence[str] = BAR_KEY
) -> DataFrame:
    """Return each key's latest delivery and all null-key rows (upsert semantics)."""
    latest_arrivals = deliveries.groupBy(*key).agg(
        F.max(_arrival_order(arrival_cols)).alias("_winner")
    )
    return _select_delivery_rows(deliveries, latest_arrivals, arrival_cols, key)


def split_updates_and_inserts(
    latest: DataFrame,
    applied: DataFrame,
    arrival_cols: Sequence[str],
    key: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Return the rows that replace their key's stored rows, and all rows to insert.

    ``latest`` is the output of ``get_latest_deliveries``, and ``applied`` holds the keys delivered
    by earlier calls. Rows older than a key's last applied delivery are dropped, and rows from that
    same delivery are appended without replacing the stored rows.
    """
    applied_arrivals = applied.groupBy(*key).agg(
        F.max(_arrival_order(arrival_cols)).alias("_winner")
    )
    joined = lookup_join(latest, applied_arrivals, key)
    last_applied = F.col("_winner")
    inserts = joined.filter(
        last_applied.isNull() | (_arrival_order(arrival_cols) >= last_applied)
    )
    return (
        inserts.filter(~last_applied.eqNullSafe(_arrival_order(arrival_cols))),
        inserts,
    )


def upsert_batch(
    stored: DataFrame, batch: DataFrame, key: Sequence[str] = BAR_KEY
) -> DataFrame:
    """Drop the ``stored`` rows whose key exists in ``batch``, then append the whole batch."""
    return anti_join(stored, batch, key).unionByName(batch)


def select_ranked_upserts(
    stored: DataFrame, batch: DataFrame, key: Sequence[str], rank: Column
) -> DataFrame:
    """Select each key's highest-ranked ``batch`` row, unless the stored row ranks at least as high.

    ``stored`` has one row per key. The added ``displaces`` column flags keys already stored.
    """
    value_cols = batch.drop(*key).columns
    top_ranked = batch.groupBy(*key).agg(
        F.max_by(F.struct(*value_cols), rank).alias("_best")
    )
    return (
        top_ranked.select(*key, "_best.*")
        .join(stored.select(*key, rank.alias("_stored")), list(key), "left")
        .filter(F.col("_stored").isNull() | (rank > F.col("_stored")))
        .select(*batch.columns, F.col("_stored").isNotNull().alias("displaces"))
    )


def _is_provisional(as_of: Column, purge_period: timedelta) -> Column:
    return F.coalesce(
        F.col(PERIOD_START_COL) >= shift_time(as_of, -purge_period), F.lit(False)
    )


def purge_provisional(
    bars: DataFrame, as_of: Column, purge_period: timedelta = PROVISIONAL_PERIOD
) -> DataFrame:
    """Drop the bars that start at or after ``as_of - purge_period``. Nulls never cause a purge."""
    return bars.filter(~_is_provisional(as_of, purge_period))


def _polled_bars_with_next_poll(polls: DataFrame) -> DataFrame:
    """Return the polled bars with the time of their pair's next poll.

    Only the next poll matters, because it purges further back than any later one.
    """

    def with_next_poll(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn("next_poll", F.lead("fetched_at").over(window))

    series = PairSeries.of(
        polls.select(PAIR_COL, *ARRIVAL_ORDER, "bars"), ARRIVAL_ORDER, after=1
    )
    return response_bars(series.apply(with_next_poll).rows(), "next_poll")


def replay_polls(polls: DataFrame, purge_period: timedelta | None) -> DataFrame:
    """Return the bars left after each usable poll purges, deletes overlapping bars and inserts."""
    if purge_period is None:
        bars = response_bars(polls)
    else:
        # Purging first is safe: if a key's latest delivery is purged, so are all earlier ones.
        bars = purge_provisional(
            _polled_bars_with_next_poll(polls), F.col("next_poll"), purge_period
        )
    return get_latest_deliveries(bars, ARRIVAL_ORDER).select(*BAR_COLUMNS)


def find_polls_to_replay(applied: DataFrame, new_polls: DataFrame) -> DataFrame:
    """Return the ``applied`` polls that sort after any of the ``new_polls`` for the same pair.

    Replaying them after the new polls gives the same table as in-order processing. Their bars with
    a null start are excluded, because those are never deleted and would be duplicated.
    """
    first_arrivals = new_polls.groupBy(PAIR_COL).agg(
        F.min(_arrival_order(ARRIVAL_ORDER)).alias("_first")
    )
    later_polls = lookup_join(applied, first_arrivals, [PAIR_COL], "inner").filter(
        _arrival_order(ARRIVAL_ORDER) > F.col("_first")
    )
    bars_with_start = F.filter("bars", lambda bar: bar[PERIOD_START_COL].isNotNull())
    return later_polls.withColumn("bars", bars_with_start).drop("_first")


def purge_polled_pairs(
    stored: DataFrame, polls: DataFrame, purge_period: timedelta
) -> DataFrame:
    """Drop the ``stored`` bars that were provisional at their pair's first poll."""
    first_polls = polls.groupBy(PAIR_COL).agg(F.min("fetched_at").alias("_first_poll"))
    joined = lookup_join(stored, first_polls, [PAIR_COL])
    return purge_provisional(joined, F.col("_first_poll"), purge_period).drop(
        "_first_poll"
    )


def find_purge_losses(
    stored: DataFrame, polls: DataFrame, purge_period: timedelta = PROVISIONAL_PERIOD
) -> DataFrame:
    """Find the hourly bars that were stored or polled but are missing after refreshes that purge.

    Each was purged by a poll that did not redeliver it. ``was_stored`` flags bars that existed
    before the first poll, and ``deliveries`` counts how many times polls delivered the bar.
    """
    polled_bars = _polled_bars_with_next_poll(polls).select(
        *BAR_KEY, "next_poll", "response_id"
    )
    first_polls = polls.groupBy(PAIR_COL).agg(F.min("fetched_at").alias("next_poll"))
    existing_bars = lookup_join(
        stored.select(*BAR_KEY), first_polls, [PAIR_COL], "inner"
    )
    return (
        polled_bars.unionByName(existing_bars, allowMissingColumns=True)
        .groupBy(*BAR_KEY)
        .agg(
            F.bool_or(F.col("response_id").isNull()).alias("was_stored"),
            F.count("response_id").alias("deliveries"),
            F.bool_and(_is_provisional(F.col("next_poll"), purge_period)).alias(
                "_lost"
            ),
        )
        .filter("_lost")
        .drop("_lost")
    )


def find_overlap_by_start(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Find the stored bars that a delete keyed only on period start would remove.

    Bars not marked ``replaced`` would be lost: the batch has that hour only for other pairs.
    """
    batch_keys = batch.select(*BAR_KEY).distinct().withColumn("replaced", F.lit(True))
    recent_bars = stored.filter(
        F.col(PERIOD_START_COL)
        >= timestamp_lit(get_min_timestamp(batch, PERIOD_START_COL))
    )
    overlapping_bars = lookup_join(
        semi_join(recent_bars, batch, [PERIOD_START_COL]), batch_keys, BAR_KEY
    )
    return overlapping_bars.fillna({"replaced": False})


def find_ignored_corrections(stored: DataFrame, runs: DataFrame) -> DataFrame:
    """Find the stored bars whose close or volume differs from the source's latest delivery."""
    stored_values = greatest_per_key(
        stored, BAR_KEY, [CLOSE_COL, VOLUME_COL]
    ).withColumnsRenamed({CLOSE_COL: "stored_close", VOLUME_COL: "stored_volume"})
    delivered_values = greatest_per_key(
        runs, BAR_KEY, [RUN_AT_COL, CLOSE_COL, VOLUME_COL]
    ).withColumnsRenamed({CLOSE_COL: "delivered_close", VOLUME_COL: "delivered_volume"})
    same_close = F.col("stored_close").eqNullSafe(F.col("delivered_close"))
    same_volume = F.col("stored_volume").eqNullSafe(F.col("delivered_volume"))
    corrections = stored_values.join(delivered_values, list(BAR_KEY)).filter(
        ~(same_close & same_volume)
    )
    return corrections.select(
        *BAR_KEY,
        "stored_close",
        "delivered_close",
        "stored_volume",
        "delivered_volume",
        RUN_AT_COL
    )


def get_corrected_bars(stored: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the latest full record for each bar reported by ``find_ignored_corrections``."""
    candidates = lookup_join(
        runs,
        find_ignored_corrections(stored, runs),
        [*BAR_KEY, RUN_AT_COL],
        "left_semi",
    )
    ranking = [
        CLOSE_COL,
        VOLUME_COL,
        *[name for name in BAR_VALUE_COLUMNS if name not in (CLOSE_COL, VOLUME_COL)],
    ]
    return greatest_per_key(candidates, BAR_KEY, ranking).select(*BAR_COLUMNS)
