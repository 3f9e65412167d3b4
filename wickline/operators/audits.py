"""Audit raw data for invalid bars, gaps, feed mismatches and failed fetches."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.symbols import extract_exchange
from wickline.functions.utc import (
    DAY,
    HOUR,
    get_min_timestamp,
    floor_time,
    timestamp_lit,
    duration_to_micros,
    micros_between,
    shift_time,
    utc_date,
    utc_midnight,
)
from wickline.operators.balance import deduplicate_by_time
from wickline.operators.keyed import greatest_per_key, lookup_join, all_not_null
from wickline.operators.merge import PROVISIONAL_PERIOD
from wickline.operators.selection import LOOKBACK_DAYS
from wickline.operators.series import pair_window
from wickline.schemas import (
    BAR_COLUMNS,
    BAR_KEY,
    CLOSE_COL,
    END,
    PAIR_COL,
    PRICE_COLUMNS,
    PERIOD_START_COL,
    VOLUME_COL,
)
from wickline.sources.responses import ARRIVAL_ORDER, EMPTY, OK

_VOLUME_TOLERANCE = 1e-9


def _value_rule_violations(period: timedelta) -> dict[str, Column]:
    """Map each value rule's name to a condition that is true when a bar violates it."""

    def is_outside_period(time_col: str) -> Column:
        return (F.col(time_col) < F.col(PERIOD_START_COL)) | (
            F.col(time_col) >= F.col(END)
        )

    max_price = F.greatest(*PRICE_COLUMNS)
    min_price = F.least(*PRICE_COLUMNS)
    closes_before_open = F.col("time_open") > F.col("time_close")
    return {
        "price_order": (F.col("price_high") < max_price)
        | (F.col("price_low") > min_price),
        "price_not_positive": min_price <= 0,
        "negative_amount": (F.col(VOLUME_COL) < 0) | (F.col("trades_count") < 0),
        "trade_time": is_outside_period("time_open")
        | is_outside_period("time_close")
        | closes_before_open,
        "period_length": micros_between(PERIOD_START_COL, END)
        != duration_to_micros(period),
    }


def _violated_rule_names(rules: dict[str, Column]) -> Column:
    return F.array(*[F.when(is_violated, name) for name, is_violated in rules.items()])


def find_rule_violations(bars: DataFrame, period: timedelta) -> DataFrame:
    """Return one row per bar and violated rule. A comparison with null is not a violation."""
    rule_names = _violated_rule_names(
        {"missing_value": ~all_not_null(*BAR_COLUMNS), **_value_rule_violations(period)}
    )
    return bars.select(*BAR_KEY, F.explode(rule_names).alias("rule_name")).filter(
        all_not_null("rule_name")
    )


def with_rejection_reason(
    corrections: DataFrame, stored_bars: DataFrame, period: timedelta
) -> DataFrame:
    """Add a rejection ``reason`` to each correction that would degrade its stored bar.

    ``corrections`` must have one row per key. The reason lists missing values and rule violations
    that a stored copy does not have, plus ``other_date`` if the correction ends on a different day,
    which could create a duplicate date. It is null if there are no regressions.
    """
    null_rules = {f"missing_{name}": F.col(name).isNull() for name in BAR_COLUMNS}
    violations = F.array_compact(
        _violated_rule_names(null_rules | _value_rule_violations(period))
    )
    state = F.struct(violations.alias("faults"), utc_date(END).alias("date"))
    old, new = F.col("old"), F.col("new")
    new_states = corrections.select(*BAR_KEY, state.alias("new"))
    joined = lookup_join(
        stored_bars.select(*BAR_KEY, state.alias("old")), new_states, BAR_KEY, "inner"
    )
    date_change = F.when(old["date"] != new["date"], "other_date")
    regression = F.explode(
        F.array_append(F.array_except(new["faults"], old["faults"]), date_change)
    )
    reason = F.concat_ws(", ", F.sort_array(F.collect_set("harm"))).alias("reason")
    regressions = joined.select(*BAR_KEY, regression.alias("harm")).filter(
        all_not_null("harm")
    )
    return lookup_join(corrections, regressions.groupBy(*BAR_KEY).agg(reason), BAR_KEY)


def missing_day_ranges(
    bars: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return the date gaps in each pair's history and how many of their days can be refetched.

    Assumes the fetch runs on the day after the latest bar across all pairs.
    """
    days = bars.filter(all_not_null(*BAR_KEY)).select(
        PAIR_COL, utc_date(PERIOD_START_COL).alias("day")
    )
    lookback_start = days.agg(F.date_add(F.max("day"), 1 - lookback_days)).scalar()
    gaps = deduplicate_by_time(days, [PAIR_COL], ["day"], []).select(
        PAIR_COL,
        F.date_add(F.lag("day").over(pair_window("day")), 1).alias("gap_start"),
        F.date_sub("day", 1).alias("gap_end"),
    )
    refetchable_days = (
        F.datediff("gap_end", F.greatest("gap_start", lookback_start)) + 1
    )
    return gaps.filter(F.col("gap_start") <= F.col("gap_end")).withColumns(
        {
            "missing_days": F.datediff("gap_end", "gap_start") + 1,
            "refetchable_days": F.greatest(refetchable_days, F.lit(0)),
        }
    )


def build_refetch_plan(
    bars: DataFrame, as_of: datetime | None, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return the smallest request range per pair that covers all days that can be backfilled.

    These are the days without a bar, from the later of the pair's first day and the lookback start
    through the day before ``as_of``. ``time_end`` is exclusive. Pairs without gaps are omitted.
    """
    as_of_date = utc_date(timestamp_lit(as_of))
    days = bars.filter(all_not_null(*BAR_KEY)).select(
        PAIR_COL, utc_date(PERIOD_START_COL).alias("day")
    )
    next_day = F.least(F.lead("day").over(pair_window("day")), as_of_date)
    gaps = deduplicate_by_time(
        days.filter(F.col("day") < as_of_date), [PAIR_COL], ["day"], []
    ).select(
        PAIR_COL,
        F.greatest(F.date_add("day", 1), F.date_sub(as_of_date, lookback_days)).alias(
            "first"
        ),
        next_day.alias("until"),
    )
    return (
        gaps.filter(F.col("first") < F.col("until"))
        .groupBy(PAIR_COL)
        .agg(
            utc_midnight(F.min("first")).alias("time_start"),
            utc_midnight(F.max("until")).alias("time_end"),
            F.sum(F.datediff("until", "first")).alias("missing_days"),
        )
    )


def find_suspect_closes(closes: DataFrame, factor: float = 3.0) -> DataFrame:
    """Find daily closes that look like bad ticks, each of which distorts 30 indicator rows.

    A ``spike`` or ``dip`` differs from both adjacent closes, which must be positive, by more than
    ``factor``. A sustained price jump is not flagged.
    """
    window = pair_window("date")
    close = F.col(CLOSE_COL)
    neighbours = {
        "prev_close": F.lag(CLOSE_COL).over(window),
        "next_close": F.lead(CLOSE_COL).over(window),
    }
    outlier_type = F.when(close > factor * F.greatest(*neighbours), "spike").when(
        close * factor < F.least(*neighbours), "dip"
    )
    return (
        closes.withColumns(neighbours)
        .filter((F.col("prev_close") > 0) & (F.col("next_close") > 0))
        .withColumn("kind", outlier_type)
        .filter(all_not_null("kind"))
    )


def reconcile_feeds(hourly_bars: DataFrame, daily_bars: DataFrame) -> DataFrame:
    """Roll hourly bars up to days and compare close and volume with the daily bars."""
    is_valid = all_not_null(*BAR_KEY, CLOSE_COL, VOLUME_COL)
    valid_hourly = hourly_bars.filter(is_valid).withColumn(
        "hour", floor_time(PERIOD_START_COL, HOUR)
    )
    rolled_up = (
        greatest_per_key(valid_hourly, [PAIR_COL, "hour"], [CLOSE_COL, VOLUME_COL])
        .groupBy(PAIR_COL, utc_date("hour").alias("day"))
        .agg(
            F.count("*").alias("hours"),
            F.max_by(CLOSE_COL, "hour").alias("hourly_close"),
            F.sum(VOLUME_COL).alias("hourly_volume"),
        )
    )
    # Hourly bars span weeks while daily bars span years, so avoid scanning the older daily bars.
    first_day = floor_time(
        timestamp_lit(get_min_timestamp(hourly_bars, PERIOD_START_COL)), DAY
    )
    valid_daily = daily_bars.filter(
        is_valid & (F.col(PERIOD_START_COL) >= first_day)
    ).withColumn("day", utc_date(PERIOD_START_COL))
    deduplicated_daily = greatest_per_key(
        valid_daily, [PAIR_COL, "day"], [CLOSE_COL, VOLUME_COL]
    ).withColumnsRenamed({CLOSE_COL: "daily_close", VOLUME_COL: "daily_volume"})
    volume_diff = F.abs(F.col("hourly_volume") - F.col("daily_volume"))
    volume_matches = volume_diff <= _VOLUME_TOLERANCE * F.abs("daily_volume")
    status = (
        F.when(F.col("daily_close").isNull(), "no_daily_bar")
        .when((F.col("hourly_close") == F.col("daily_close")) & volume_matches, "match")
        .when(F.col("hours") < 24, "incomplete")
        .otherwise("mismatch")
    )
    return rolled_up.join(deduplicated_daily, [PAIR_COL, "day"], "left").withColumn(
        "status", status
    )


def audit_responses(responses: DataFrame) -> DataFrame:
    """Return each parsed response's ``feed``, outcome and whether it still needs a retry."""
    arrival_order = F.struct(*ARRIVAL_ORDER)
    is_ok = F.col("outcome") == OK
    outcomes = responses.select(
        "feed", *ARRIVAL_ORDER, PAIR_COL, "outcome", "bar_count"
    )
    last_successes = (
        outcomes.filter(is_ok)
        .groupBy("feed", PAIR_COL)
        .agg(F.max(arrival_order).alias("_last"))
    )
    needs_refetch = ~is_ok & F.coalesce(arrival_order > F.col("_last"), F.lit(True))
    return lookup_join(outcomes, last_successes, ["feed", PAIR_COL]).select(
        "feed",
        "response_id",
        PAIR_COL,
        "outcome",
        F.col("bar_count").alias("bars"),
        needs_refetch.alias("needs_refetch"),
    )


def feed_health(
    responses: DataFrame, stale_after: timedelta = PROVISIONAL_PERIOD
) -> DataFrame:
    """Count total, rejected, empty and stale (only old bars) hourly polls per exchange and hour."""
    outcome = F.col("outcome")
    freshness_cutoff = shift_time("fetched_at", -stale_after)
    is_fresh = F.coalesce(
        F.array_max(F.col("bars")[PERIOD_START_COL]) >= freshness_cutoff, F.lit(False)
    )
    return responses.groupBy(
        extract_exchange().alias("exchange"),
        floor_time("fetched_at", HOUR).alias("hour_start"),
    ).agg(
        F.count("*").alias("polls"),
        F.count_if(~outcome.isin(OK, EMPTY)).alias("rejected"),
        F.count_if(outcome == EMPTY).alias("empty"),
        F.count_if((outcome == OK) & ~is_fresh).alias("stale"),
    )
