"""Incremental recomputation of the indicator rows affected by new or revised closes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wickline.operators.indicators import (
    LOOKBACK_ROWS,
    with_indicators,
    with_price_volume_ratio,
)
from wickline.operators.keyed import lookup_join, all_not_null, top_per_key, union_all
from wickline.operators.prices import to_daily_prices
from wickline.operators.series import (
    PairSeries,
    WindowStep,
    preceding_frame,
    cumulative_frame,
    trailing,
)
from wickline.schemas import CLOSE_COL, PAIR_COL, RUN_AT_COL, VOLUME_COL


def recompute_affected(
    stored: DataFrame,
    updates: DataFrame,
    time_col: str,
    ranking: Sequence[str],
    step: WindowStep,
    lookback_rows: int = LOOKBACK_ROWS,
) -> DataFrame:
    """Recompute ``step`` for changed rows (``is_new``) and the ``lookback_rows`` rows after each.

    ``stored`` has one row per pair and time, which is replaced only by an update that ranks higher
    on the ``ranking`` columns. Pairs without ``updates`` are skipped. History before a pair's first
    update is limited to the last ``lookback_rows`` rows, regardless of their age.
    """

    def with_affected_flags(df: DataFrame, window: WindowSpec) -> DataFrame:
        is_new = ~F.col("_is_stored")
        is_affected = F.max(is_new).over(trailing(window, lookback_rows + 1))
        return df.withColumns({"is_new": is_new, "_affected": is_affected})

    def select_candidates(df: DataFrame, *, is_stored: bool) -> DataFrame:
        return df.select(
            PAIR_COL, time_col, *ranking, F.lit(is_stored).alias("_is_stored")
        )

    first_updates = updates.groupBy(PAIR_COL).agg(
        F.min(time_col).alias("_first_arrival")
    )
    history = lookup_join(stored, first_updates, [PAIR_COL], "inner")
    is_before_updates = F.col(time_col) < F.col("_first_arrival")
    lookback_history = top_per_key(
        history.filter(is_before_updates), [PAIR_COL], [F.desc(time_col)], lookback_rows
    )
    series = PairSeries.of_greatest(
        union_all(
            select_candidates(lookback_history, is_stored=True),
            select_candidates(history.filter(~is_before_updates), is_stored=True),
            select_candidates(updates, is_stored=False),
        ),
        [time_col],
        [*ranking, "_is_stored"],
        before=lookback_rows,
        sized_by=union_all(stored.select(PAIR_COL), updates.select(PAIR_COL)),
    )
    recomputed = series.apply(step, with_affected_flags).rows()
    return recomputed.filter("_affected").drop("_affected", "_is_stored")


def find_backfilled_pairs(prices: DataFrame, load_order_col: str) -> DataFrame:
    """Return the pairs for which a load added a date earlier than one already loaded."""
    loads = prices.groupBy(PAIR_COL, load_order_col).agg(
        F.min("date").alias("from"), F.max("date").alias("to")
    )
    prev_max_date = F.max("to").over(
        preceding_frame(Window.partitionBy(PAIR_COL).orderBy(load_order_col))
    )
    return (
        loads.withColumn("had", prev_max_date)
        .filter(F.col("from") < F.col("had"))
        .select(PAIR_COL)
        .distinct()
    )


def _select_with_preceding_rows(
    df: DataFrame, is_target: Column, window: WindowSpec
) -> DataFrame:
    """Select each partition's target rows and the ``LOOKBACK_ROWS`` rows before each of them."""
    newest_first = window.orderBy(F.desc("date"))
    return (
        df.withColumn("_age", F.row_number().over(newest_first))
        .withColumn(
            "_next",
            F.max(F.when(is_target, F.col("_age"))).over(
                cumulative_frame(newest_first)
            ),
        )
        .filter(F.col("_age") - F.col("_next") <= LOOKBACK_ROWS)
        .drop("_age", "_next")
    )


def compute_first_published_indicators(
    bars: DataFrame, load_order: Column
) -> DataFrame:
    """Compute each date's indicators and ``run_at`` as of the load that added it.

    ``load_order`` orders the loads that added ``bars``. A pair fails validation and is excluded
    from its first load with a null date, null close or duplicate date onward. Processing all loads
    takes two shuffles. Bars with a null load order are already published: they provide lookback
    for the window frames but are not returned.
    """
    prices = to_daily_prices(bars.filter(all_not_null(PAIR_COL))).withColumn(
        "_turn", load_order
    )
    daily_prices = prices.groupBy(PAIR_COL, "date", "_turn").agg(
        *[F.max(name).alias(name) for name in (CLOSE_COL, VOLUME_COL, RUN_AT_COL)],
        F.count("*").alias("_copies")
    )
    by_pair = Window.partitionBy(PAIR_COL)
    is_duplicate = (
        F.row_number().over(Window.partitionBy(PAIR_COL, "date").orderBy("_turn")) > 1
    )
    is_invalid = (
        is_duplicate | (F.col("_copies") > 1) | ~all_not_null("date", CLOSE_COL)
    )
    source_load = F.col("_turn")
    snapshot_loads = F.filter(
        "_turns", lambda load: source_load.isNull() | (load >= source_load)
    )
    snapshots = (
        daily_prices.repartition(PAIR_COL)
        .withColumn("_fails", is_invalid)
        .withColumn("_failing", F.bool_or("_fails").over(by_pair.orderBy("_turn")))
        .filter(~F.col("_failing"))
        .withColumn("_turns", F.collect_set("_turn").over(by_pair))
        .withColumn("_rebuild", F.explode(snapshot_loads))
    )
    by_snapshot = Window.partitionBy(PAIR_COL, "_rebuild")
    is_new = F.col("_rebuild") == source_load
    indicators = with_indicators(
        _select_with_preceding_rows(snapshots, is_new, by_snapshot),
        by_snapshot.orderBy("date"),
    )
    return with_price_volume_ratio(indicators.filter(is_new))
