"""Test SCD Type 2 snapshots against a sequential Python replay of the same runs."""

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    bar,
    day,
    create_df,
    hour,
    collect_records,
    values,
)
from wickline.functions.utc import timestamp_lit
from wickline.jobs.snapshots import Snapshot, snapshot_bars
from wickline.schemas import BAR_KEY, DELIVERED_BAR_SCHEMA, RUN_AT_COL
from wickline.sources.datasets import read_dataset
from wickline.sources.partitioning import partition_by_pair

VALUE_COLUMNS = ("time_close", "price_close", "volume_traded")


def replay_in_python(deliveries, hard_deletes):
    """Build the expected history by applying each run in order to a dict of open versions."""
    versions, open_versions = [], {}
    for run_at in sorted({row[RUN_AT_COL] for row in deliveries}):
        rows = [row for row in deliveries if row[RUN_AT_COL] == run_at]
        rows.sort(
            key=lambda row: [
                (row[name] is not None, row[name]) for name in VALUE_COLUMNS
            ]
        )
        source = {
            (row["asset_pair"], row["time_period_start"]): row
            for row in rows
            if None
            not in (row["asset_pair"], row["time_period_start"], row["time_close"])
        }
        for key in set(open_versions) - set(source) if hard_deletes else ():
            open_versions.pop(key).update(valid_to=run_at, closed_by="delete")
        for key, row in source.items():
            if key in open_versions:
                if row["time_close"] <= open_versions[key]["valid_from"]:
                    continue
                open_versions[key].update(
                    valid_to=row["time_close"], closed_by="update"
                )
            open_versions[key] = {
                name: row[name] for name in (*BAR_KEY, *VALUE_COLUMNS)
            }
            open_versions[key].update(
                opened_run=run_at,
                valid_from=row["time_close"],
                valid_to=None,
                closed_by=None,
            )
            versions.append(open_versions[key])
    return versions


@pytest.mark.parametrize("hard_deletes", [False, True])
@pytest.mark.parametrize("stops", [[5], [0, 1, 1, 3, 5, 5]])
def test_history_is_independent_of_run_batching(
    spark, awkward_dir, tmp_path, hard_deletes, stops
):
    runs = read_dataset(spark, awkward_dir, "daily_batches")
    run_times = sorted(set(values(runs, RUN_AT_COL)))
    for run_index in stops:
        batch = runs.filter(F.col(RUN_AT_COL) <= timestamp_lit(run_times[run_index]))
        snapshot = snapshot_bars(batch, str(tmp_path), hard_deletes=hard_deletes)
    expected = replay_in_python(collect_records(runs), hard_deletes)
    assert_same_rows(snapshot.versions().drop("scd_id"), expected)
    assert len(set(values(snapshot.versions(), "scd_id"))) == len(expected)

    as_of_history = replay_in_python(
        [r for r in collect_records(runs) if r[RUN_AT_COL] <= run_times[2]],
        hard_deletes,
    )
    open_versions = [
        version for version in as_of_history if version["valid_to"] is None
    ]
    version_key = ("asset_pair", "time_period_start", "opened_run")
    assert values(snapshot.as_of(run_times[2]), *version_key) == values(
        open_versions, *version_key
    )


def test_run_without_valid_rows_applies_hard_deletes(spark, tmp_path):
    rows = [bar("A", day(0), 1.0, run_at=day(1)), bar(None, day(0), 1.0, run_at=day(2))]
    snapshot = snapshot_bars(
        create_df(spark, rows, DELIVERED_BAR_SCHEMA), str(tmp_path), hard_deletes=True
    )
    assert values(snapshot.versions(), "valid_to", "closed_by") == [(day(2), "delete")]


@pytest.mark.parametrize("hard_deletes", [False, True])
def test_sequential_runs_insert_ignore_update_delete_and_reopen(
    spark, tmp_path, hard_deletes
):
    key = ["asset_pair"]
    updated_at = F.col("time_close")
    snapshot = Snapshot(
        spark, str(tmp_path), key, updated_at, hard_deletes, partition_by_pair(2)
    )
    sources = [
        [("a", 1.0, 1), ("b", 2.0, 1)],
        [("a", 9.0, 1), ("b", 2.0, 1)],
        [("a", 9.0, 2), ("b", 2.0, 1)],
        [("a", 9.0, 2)],
        [("a", 8.0, 1), ("b", 3.0, 1)],
    ]
    for run, source in enumerate(sources, start=1):
        rows = [
            bar(pair, day(0), price, time_close=hour(close_hour))
            for pair, price, close_hour in source
        ]
        snapshot.record(create_df(spark, rows), day(run))
    history_of_b = [("b", 2, day(1), day(4), "delete"), ("b", 3, day(5), None, None)]
    columns = ("asset_pair", "price_close", "opened_run", "valid_to", "closed_by")
    assert values(snapshot.versions(), *columns) == [
        ("a", 1, day(1), hour(2), "update"),
        ("a", 9, day(3), None, None),
        *(history_of_b if hard_deletes else [("b", 2, day(1), None, None)]),
    ]
