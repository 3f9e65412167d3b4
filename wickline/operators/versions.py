"""Slowly changing dimension (SCD) Type 2 history: row versions and their validity intervals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wickline.functions.utc import timestamp_lit
from wickline.operators.keyed import union_all
from wickline.operators.series import preceding_frame

UPDATE = "update"
DELETE = "delete"


def as_open_versions(source_df: DataFrame) -> DataFrame:
    """Convert a single run's records to open versions for the initial load."""
    return source_df.drop("next_run").withColumns(
        {"valid_to": timestamp_lit(None), "closed_by": F.lit(None).cast("string")}
    )


def find_changed_keys(
    open_versions: DataFrame,
    source_df: DataFrame,
    key: Sequence[str],
    *,
    hard_deletes: bool,
) -> DataFrame:
    """Return the keys changed by a single run; ``closes`` flags those with a version to close."""
    source_time = F.col("_delivered")
    valid_from = F.col("valid_from")
    joined_df = open_versions.select(*key, valid_from).join(
        source_df.select(*key, valid_from.alias("_delivered")),
        list(key),
        "full" if hard_deletes else "right",
    )
    changes = joined_df.filter(F.coalesce(source_time > valid_from, F.lit(True)))
    return changes.select(*key, valid_from.isNotNull().alias("closes"))


def advance_versions(
    open_versions: DataFrame,
    source_df: DataFrame,
    key: Sequence[str],
    *,
    first_run: Column,
    hard_deletes: bool,
) -> DataFrame:
    """Apply any number of runs to the open versions and return them with any new versions.

    ``source_df`` has one row per key and run: the values, their update time ``valid_from``, the
    run as ``opened_run``, and the ``next_run`` of the whole feed. A record opens a version if the
    key has none open or its update time is strictly later. With ``hard_deletes``, a key missing
    from a run has its version closed. All runs share one shuffle, with one row per run per key.
    """
    # Treat each open version as an event before all runs, with its key next expected in first_run.
    existing_events = open_versions.drop("valid_to", "closed_by").withColumn(
        "next_run", first_run
    )
    events = union_all(
        source_df.withColumn("_run", F.col("opened_run")), existing_events, pad=True
    )
    window = Window.partitionBy(*key).orderBy(F.asc_nulls_first("_run"))
    versions = _opened_versions(_with_deletions(events, window, hard_deletes), window)
    return versions.select(*source_df.drop("next_run").columns, "_closing.*")


def _with_deletions(
    events: DataFrame, window: WindowSpec, hard_deletes: bool
) -> DataFrame:
    """Add ``_deleted_at`` (the next run, if it lacks the key) and ``_life`` (prior delete count)."""
    if not hard_deletes:
        return events.withColumns(
            {"_deleted_at": timestamp_lit(None), "_life": F.lit(0)}
        )
    missing_from_next_run = ~F.lead("_run").over(window).eqNullSafe(F.col("next_run"))
    flagged_events = events.withColumn(
        "_deleted_at", F.when(missing_from_next_run, F.col("next_run"))
    )
    return flagged_events.withColumn(
        "_life", F.count("_deleted_at").over(preceding_frame(window))
    )


def _opened_versions(events: DataFrame, window: WindowSpec) -> DataFrame:
    """Return the events that open a version, with a ``_closing`` struct (null if still open)."""
    # Reinserting a deleted key starts a new generation; update times are only compared within one.
    sequence_key = F.struct("_life", "valid_from")
    opens_version = F.coalesce(
        sequence_key > F.max(sequence_key).over(preceding_frame(window)), F.lit(True)
    )
    is_deleted = F.col("_deleted_at").isNotNull()
    change_events = events.withColumn("_opens", opens_version).filter(
        F.col("_opens") | is_deleted
    )

    # Unless deleted in the next run, a version is closed by the next update or delete event.
    closed_by_delete = _closing(F.col("_deleted_at"), DELETE)
    closed_by_update = _closing(F.col("valid_from"), UPDATE)
    next_change = F.lead(
        F.when(F.col("_opens"), closed_by_update).otherwise(closed_by_delete)
    ).over(window)
    closing = F.when(is_deleted, closed_by_delete).otherwise(next_change)
    return change_events.withColumn("_closing", closing).filter("_opens")


def _closing(valid_to: Column, reason: str) -> Column:
    return F.struct(valid_to.alias("valid_to"), F.lit(reason).alias("closed_by"))


def version_id(key: Sequence[str]) -> Column:
    """Build a deterministic surrogate key for a version.

    It includes ``opened_run`` because a reinserted key may repeat an earlier update time.
    """
    json_options = {
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    }
    return F.md5(F.to_json(F.struct(*key, "valid_from", "opened_run"), json_options))
