"""Test merge, upsert, purge and repair operations on stored tables."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import (
    BASE_TIME,
    assert_same_rows,
    bar,
    day,
    create_df,
    hour,
    make_hourly_bar,
    values,
)
from wickline.functions.utc import HOUR, timestamp_lit
from wickline.jobs.loads import daily_table, hourly_table
from wickline.jobs.maintenance import (
    insert_deliveries,
    upsert_by_rank,
    purge_recent,
    repair_history,
    upsert_deliveries,
)
from wickline.plans import merges
from wickline.schemas import BAR_KEY, DELIVERED_BAR_SCHEMA, RUN_AT_COL, PERIOD_START_COL
from wickline.sources.datasets import read_dataset
from wickline.sources.table import Table

STORED_ROWS = [("A", 8, 10.0), ("A", 9, 11.0), ("B", 9, 50.0)]


@pytest.fixture
def table(spark, tmp_path):
    stored = create_df(spark, [make_hourly_bar(*row) for row in STORED_ROWS])
    return hourly_table(spark, str(tmp_path / "bars")).create_if_absent(stored)


def create_runs_df(spark, *batches):
    rows = [
        make_hourly_bar(*row, run_at=day(i))
        for i, batch in enumerate(batches)
        for row in batch
    ]
    return create_df(spark, rows, DELIVERED_BAR_SCHEMA)


def read_table_rows(table):
    rows = values(table.read(), *BAR_KEY, "price_close")
    return [
        (pair, start and (start - BASE_TIME) // HOUR, close)
        for pair, start, close in rows
    ]


def test_insert_ignores_updates_and_keeps_in_batch_duplicates_of_new_key(spark, table):
    runs = create_runs_df(
        spark, [("A", 9, 99.0), ("C", 1, 12.0), ("C", 1, 13.0)], [("C", 1, 99.0)]
    )
    assert read_table_rows(insert_deliveries(table, runs, [RUN_AT_COL])) == [
        *STORED_ROWS,
        ("C", 1, 12),
        ("C", 1, 13),
    ]


@pytest.mark.parametrize("apply", [insert_deliveries, upsert_deliveries])
def test_null_key_rows_are_inserted_once_per_run(spark, table, apply):
    runs = create_runs_df(spark, [("A", None, 1.0)], [("A", None, 1.0)])
    apply(table, runs, [RUN_AT_COL])
    assert (
        read_table_rows(apply(table, runs, [RUN_AT_COL]))
        == [("A", None, 1)] * 2 + STORED_ROWS
    )


@pytest.mark.parametrize("apply", [insert_deliveries, upsert_deliveries])
def test_empty_batch_is_noop(spark, table, apply):
    assert (
        read_table_rows(apply(table, create_runs_df(spark), [RUN_AT_COL]))
        == STORED_ROWS
    )


def test_upsert_replaces_only_matching_key(spark, table):
    upsert_deliveries(
        table, create_runs_df(spark, [("A", 9, 98.0)], [("A", 9, 97.0)]), [RUN_AT_COL]
    )
    assert read_table_rows(table) == [("A", 8, 10), ("A", 9, 97), ("B", 9, 50)]


def test_upsert_keyed_only_on_timestamp_deletes_other_pairs(spark, table):
    upsert_deliveries(
        table,
        create_runs_df(spark, [("A", 9, 99.0)]),
        [RUN_AT_COL],
        key=[PERIOD_START_COL],
    )
    assert read_table_rows(table) == [("A", 8, 10), ("A", 9, 99)]


@pytest.mark.parametrize(
    "apply, query, stored, feed",
    [
        (
            insert_deliveries,
            merges.merge_insert_only,
            "historical_data",
            "daily_batches",
        ),
        (upsert_deliveries, merges.upsert_replace, "real_time_data", "hourly_batches"),
    ],
)
def test_incremental_merges_match_single_batch_merge(
    spark, awkward_dir, tmp_path, apply, query, stored, feed
):
    table = Table(spark, str(tmp_path))
    table.replace(
        read_dataset(spark, awkward_dir, stored).withColumn(
            RUN_AT_COL, timestamp_lit(None)
        )
    )
    runs = read_dataset(spark, awkward_dir, feed)
    for run_at in sorted(set(values(runs, RUN_AT_COL))):
        apply(
            table, runs.filter(F.col(RUN_AT_COL) <= timestamp_lit(run_at)), [RUN_AT_COL]
        )
    assert_same_rows(table.read(), query(spark, awkward_dir))


def test_purge_cutoff_is_inclusive(table):
    assert read_table_rows(
        purge_recent(table, hour(10) + timedelta(microseconds=1))
    ) == [("A", 8, 10)]
    assert read_table_rows(purge_recent(table, hour(10))) == []


def test_new_keys_are_appended_without_rewriting_existing_files(spark, table):
    original_folders = set(table.folders())
    batch = create_df(
        spark, [make_hourly_bar("A", 9, 1.0), make_hourly_bar("C", 9, 2.0)]
    )
    upsert_by_rank(table, batch, BAR_KEY, F.col("price_close"))
    assert read_table_rows(table) == [*STORED_ROWS, ("C", 9, 2)]
    assert original_folders < set(table.folders())


def test_repair_quarantines_removed_rows_with_reason(spark, tmp_path):
    partial_bar = bar("A", day(0), 9.0, time_close=hour(3))
    bars_with_nulls = [bar("A", day(1), None), bar(None, day(1), 2.0)]
    bars = create_df(
        spark, [bar("A", day(0), 1.0)] * 3 + [partial_bar, *bars_with_nulls]
    )
    repaired = Table(spark, f"{tmp_path}/bars")
    quarantine = Table(spark, f"{tmp_path}/removed")
    assert values(repair_history(bars, repaired, quarantine).read(), "price_low") == [1]
    assert values(quarantine.read(), "reason", "price_close") == [
        ("exact_repeat", 1),
        ("exact_repeat", 1),
        ("missing_asset_pair", 2),
        ("missing_price_close", None),
        ("superseded", 9),
    ]


def test_in_place_repair_recovers_from_interruptions_without_data_loss(
    spark, awkward_dir, tmp_path, stop_at_every_step
):
    original = read_dataset(spark, awkward_dir, "historical_data")
    table = daily_table(spark, f"{tmp_path}/bars").create_if_absent(original)
    quarantine = Table(spark, f"{tmp_path}/removed")
    interruption_count = stop_at_every_step(
        tmp_path, lambda: repair_history(table.read(), table, quarantine)
    )
    assert interruption_count == 4
    assert_same_rows(table.read(), merges.dedupe_history(spark, awkward_dir))
    assert_same_rows(
        table.read().unionByName(quarantine.read().drop("reason")), original
    )
