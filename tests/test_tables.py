"""Tests for published tables, CSV staging and working directories."""

import gzip
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import (
    bar,
    make_daily_series,
    day,
    count_files_read,
    get_executed_plan,
    create_df,
    hour,
    collect_records,
    values,
)
from wickline.runtime import (
    run_concurrently,
    scratch_tables,
    get_shared_dir,
    new_working_dir,
)
from wickline.schemas import BAR_SCHEMA, BAR_COLUMNS
from wickline.sources.csv_stage import CsvStage
from wickline.sources.files import FileSystem
from wickline.sources.partitioning import partition_by_day, partition_by_month
from wickline.sources.table import NULL_PARTITION, Table
from wickline.sources.views import register_views


@pytest.fixture
def table(spark, tmp_path):
    bars = [*make_daily_series("A", [1.0, 2.0, 3.0]), bar("A", None, 4.0)]
    return Table(spark, str(tmp_path / "bars"), partition_by_day()).create_if_absent(
        create_df(spark, bars)
    )


def closes(df):
    return values(df, "price_close")


def test_missing_table_raises_on_read_and_can_be_created_empty(spark, tmp_path):
    missing_table = Table(spark, str(tmp_path / "missing"))
    with pytest.raises(FileNotFoundError):
        missing_table.read()
    df = missing_table.create_if_absent(BAR_SCHEMA).read()
    assert (df.schema, df.count()) == (BAR_SCHEMA, 0)


def test_optimizer_eliminates_union_with_empty_table(spark, table, tmp_path):
    empty_df = Table(spark, str(tmp_path / "new")).create_if_absent(BAR_SCHEMA).read()
    assert "Union" not in get_executed_plan(table.read().unionByName(empty_df))


def test_create_if_absent_preserves_existing_table(table):
    assert closes(table.create_if_absent(BAR_SCHEMA).read()) == [1, 2, 3, 4]


def test_replace_from_same_table_preserves_reader_snapshot(table):
    snapshot_df = table.read()
    table.replace(
        snapshot_df.filter("price_close > 2").select("time_period_start", "price_close")
    )
    assert closes(table.read()) == [3, 4]
    assert closes(snapshot_df) == [1, 2, 3, 4]


def test_rewrite_overwrites_only_specified_partitions(spark, table):
    original_dirs = set(table.folders())
    table.rewrite(
        {"2026-03-02", "2026-03-03"}, create_df(spark, [bar("A", day(1), 9.0)])
    )
    assert closes(table.read()) == [1, 4, 9]
    assert len(original_dirs.intersection(table.folders())) == 2


def test_reopened_table_uses_stored_partitioning(spark, table):
    reopened_table = Table(spark, table.path, partition_by_month())
    df = create_df(spark, [bar("B", hour(47), 1.0), bar("B", None, 1.0)])
    assert reopened_table.partitions_of(df) == {"2026-03-02", NULL_PARTITION}
    assert reopened_table.partitions_since(hour(47)) == {"2026-03-02", "2026-03-03"}


def test_failed_write_leaves_data_and_progress_unchanged(spark, table):
    failing_df = table.read().withColumn("price_close", 1 / (F.col("price_close") - 3))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.rewrite(
            {NULL_PARTITION}, failing_df, receipts=spark.range(1), marks={"step": 1}
        )
    assert closes(table.read()) == [1, 2, 3, 4]
    assert table.mark("step") is None
    assert table.receipts(spark.range(1).schema) is None


def test_append_enforces_table_schema(table):
    table.append(table.read().select(*BAR_COLUMNS[::-1]))
    assert closes(table.read()) == [1, 1, 2, 2, 3, 3, 4, 4]
    with pytest.raises(ValueError, match="expected the columns"):
        table.append(table.read().withColumn("trades_count", F.lit("3")))


def test_compaction_preserves_data_and_progress(spark, table):
    for batch_id in range(2):
        receipt_df = spark.range(batch_id, batch_id + 1)
        table.append(
            create_df(spark, [bar("B", day(0), 5.0)]),
            receipts=receipt_df,
            marks={"n": batch_id},
        )
    original_dirs = set(table.folders())
    table.compact()
    assert closes(table.read()) == [1, 2, 3, 4, 5, 5]
    assert (table.mark("n"), values(table.receipts(receipt_df.schema), "id")) == (
        1,
        [0, 1],
    )
    assert len(table.folders()) == 4
    unused_dirs = table.unused_folders()
    assert {path for path in unused_dirs if "/rows/" in path} == original_dirs - set(
        table.folders()
    )
    assert sum("/receipts/" in path for path in unused_dirs) == 2


def test_version_cannot_be_published_twice(spark, table):
    with pytest.raises(FileExistsError):
        FileSystem(spark, table.path).create_text(
            f"{table.path}/versions/00000001.json", "{}"
        )


def test_table_reads_commits_from_other_writers(spark, table):
    other_writer = Table(spark, table.path)
    other_writer.append(other_writer.read()).append(other_writer.read())
    assert (table.version(), table.read().count()) == (3, 16)


def test_glob_characters_in_paths_are_treated_literally(spark, tmp_path):
    base_dir = f"{tmp_path}/run[1] {{a,b}}*?"
    table = Table(spark, f"{base_dir}/bars", partition_by_day())
    table.append(
        create_df(spark, make_daily_series("A", [1.0, 2.0])), receipts=spark.range(1)
    ).compact()
    assert closes(Table(spark, table.path).read()) == [1, 2]
    assert table.receipts(spark.range(1).schema).count() == 1
    assert register_views(spark, base_dir, "brackets") == ["brackets.bars"]
    assert closes(spark.table("brackets.bars")) == [1, 2]


def test_views_reflect_table_updates_and_support_partition_pruning(
    spark, table, tmp_path
):
    Table(spark, str(tmp_path / "empty")).create_if_absent(BAR_SCHEMA)
    CsvStage(spark, str(tmp_path / "export")).replace(table.read())
    assert register_views(spark, str(tmp_path), "market") == [
        "market.bars",
        "market.empty",
    ]
    assert spark.table("market.empty").dtypes == spark.table("market.bars").dtypes[:-1]
    assert closes(spark.table("market.bars")) == [1, 2, 3, 4]
    Table(spark, table.path).rewrite(
        {NULL_PARTITION}, create_df(spark, [bar("B", day(0), 9.0)])
    )
    assert closes(spark.table("market.bars")) == [1, 2, 3, 9]
    recent_df = spark.sql(
        "SELECT * FROM market.bars WHERE partition_start >= '2026-03-03'"
    )
    assert closes(recent_df) == [3]
    assert (
        count_files_read(recent_df),
        count_files_read(spark.table("market.bars")),
    ) == (1, 4)


def test_csv_round_trip_is_lossless(spark, tmp_path):
    pairs = [
        'a,"b"',
        " outer ",
        "line\nbreak",
        "crlf\r\nbreak",
        "end\r",
        "back\\",
        '\\"',
        "É猫𝄞",
    ]
    pairs += ["#hash", "null", '""', "\t", "﻿mark", "nul\x00inside", None]
    prices = [0.1 + 0.2, 5e-324, 1.7976931348623157e308, -0.0, 1e-8, 2e23, None]
    rows = [
        bar(pair, hour(24 * 7 + i), prices[i % len(prices)], trades_count=2**63 - 1 - i)
        for i, pair in enumerate(pairs)
    ]
    rows += [rows[0], dict.fromkeys(BAR_COLUMNS)]
    original_df = create_df(spark, rows)
    stage = CsvStage(spark, str(tmp_path), compressed=True).replace(original_df)
    assert sorted(map(repr, collect_records(stage.read()))) == sorted(
        map(repr, collect_records(original_df))
    )


def test_csv_export_includes_header_and_replaces_previous_export(spark, tmp_path):
    stage = CsvStage(
        spark, str(tmp_path), compressed=True, date_only=["time_period_start"]
    )
    stage.replace(create_df(spark, make_daily_series("old", [1.0, 2.0])))
    stage.replace(
        create_df(spark, [bar("", day(0), 1.5, volume_traded=None)]).coalesce(1)
    )
    (csv_file,) = Path(*stage.folders()).glob("*.csv.gz")
    assert gzip.decompress(csv_file.read_bytes()).decode().splitlines() == [
        ",".join(BAR_COLUMNS),
        "2026-03-01,2026-03-02T00:00:00.000000Z,2026-03-01T00:00:00.000107Z,"
        "2026-03-01T23:59:59.000000Z,1.5,1.5,1.5,1.5,,3,",
    ]
    assert values(stage.read(), "time_period_start", "asset_pair") == [(day(0), None)]


def test_malformed_staged_csv_row_fails_load(spark, tmp_path):
    stage = CsvStage(spark, str(tmp_path)).replace(
        create_df(spark, [bar("A", day(0), 1.0)])
    )
    # Synthetic test file, deliberately malformed.
    Path(*stage.folders(), "broken.csv").write_text(
        "header\n2026-03-01,,,,n/a,,,,,,A\n"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        stage.read().collect()


def test_working_dirs_are_unique_and_under_shared_dir(spark):
    first_dir = new_working_dir(spark, "test")
    second_dir = new_working_dir(spark, "test")
    assert first_dir != second_dir
    assert first_dir.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_cleanup_removes_only_scratch_tables(spark):
    unrelated_dir = Path(new_working_dir(spark, "other"))
    unrelated_dir.mkdir(parents=True)
    with scratch_tables(spark) as materialize:
        (file_uri,) = materialize(spark.range(3).coalesce(1), "test").inputFiles()
        assert Path(file_uri.removeprefix("file:")).exists()
    assert (
        unrelated_dir.exists()
        and not Path(file_uri.removeprefix("file:")).parents[1].exists()
    )


def test_shared_dir_must_be_configured_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_failed_step_does_not_cancel_concurrent_steps(spark):
    row_counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: row_counts.append(spark.range(3).count())
        )
    assert row_counts == [3]


def test_version_metadata_is_cached_and_new_commits_are_visible(
    spark, table, monkeypatch
):
    original_read_text = FileSystem.read_text
    read_paths = []

    def spy_read_text(fs, path):
        read_paths.append(path)
        return original_read_text(fs, path)

    monkeypatch.setattr(FileSystem, "read_text", spy_read_text)
    reader = Table(spark, table.path)
    assert closes(reader.read(reader.partitions())) == [1.0, 2.0, 3.0, 4.0]
    table.append(create_df(spark, [bar("B", day(0), 5.0)]))
    assert closes(reader.read(reader.partitions())) == [1.0, 2.0, 3.0, 4.0, 5.0]
    assert [Path(path).name for path in read_paths] == [
        "00000001.json",
        "00000002.json",
    ]
