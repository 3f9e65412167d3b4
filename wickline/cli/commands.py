"""CLI command handlers. Each reads its inputs, runs one job, and returns an exit code or None."""

from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from wickline.cli.options import STREAMING_JOBS, STREAMING_JOBS_WITH_STORED_BARS
from wickline.forecasting.methods import FORECAST_METHODS
from wickline.functions.utc import DAY, HOUR
from wickline.jobs import (
    analytics,
    daily,
    extracts,
    forecasts,
    loads,
    maintenance,
    snapshots,
)
from wickline.jobs.dashboard import publish_dashboard
from wickline.operators.dashboard import MarketFilter
from wickline.plans.catalog import all_queries
from wickline.schemas import (
    BAR_SCHEMA,
    DELIVERED_BAR_SCHEMA,
    RESPONSE_SCHEMA,
    RUN_AT_COL,
    STAGED_FILE_SCHEMA,
    TRADE_SCHEMA,
)
from wickline.sources.csv_stage import CsvStage
from wickline.sources.datasets import read_input
from wickline.sources.landing import read_response_files, read_staged_csv_files
from wickline.sources.partitioning import partition_by_month
from wickline.sources.table import Table, create_empty_df
from wickline.sources.views import register_views
from wickline.streaming.base import StreamingJob
from wickline.streaming.feeds import read_landing_stream, read_raw_response_stream

Command = Callable[[SparkSession, Namespace], int | None]

COMMANDS: dict[Command, Sequence[str]] = {}


def register_command(*options: str) -> Callable[[Command], Command]:
    """Register a command handler with the given ``OPTIONS`` keys. Its docstring is the help text."""

    def register(handler: Command) -> Command:
        COMMANDS[handler] = options
        return handler

    return register


def _read_responses(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.raw:
        return read_response_files(spark.read, args.responses)
    return read_input(spark, args.responses, RESPONSE_SCHEMA)


def _read_bars_or_empty(spark: SparkSession, path: str | None) -> DataFrame:
    return (
        read_input(spark, path, BAR_SCHEMA)
        if path
        else create_empty_df(spark, BAR_SCHEMA)
    )


def _get_run_time(args: Namespace) -> datetime:
    return args.run_at or datetime.now(UTC)


def _show_or_save(result_df: DataFrame, args: Namespace) -> None:
    if args.save_as:
        Table(result_df.sparkSession, args.save_as).replace(result_df)
    else:
        result_df.show(truncate=False)


@register_command("responses", "raw", "lookback-days", "table")
def load_history(spark: SparkSession, args: Namespace) -> None:
    """Insert new bars from history responses into the daily table."""
    table = loads.daily_table(spark, args.table)
    loads.load_history(_read_responses(spark, args), table, args.lookback_days)


@register_command("responses", "raw", "table", "purge-hours", "no-purge")
def refresh_latest(spark: SparkSession, args: Namespace) -> None:
    """Refresh the hourly table from hourly poll responses."""
    purge_period = None if args.no_purge else args.purge_hours * HOUR
    loads.refresh_latest(
        _read_responses(spark, args),
        loads.hourly_table(spark, args.table),
        purge_period,
    )


@register_command("files", "raw", "daily-table", "hourly-table", "quarantine")
def load_files(spark: SparkSession, args: Namespace) -> None:
    """Validate staged CSV files and load them into the daily and hourly tables."""
    if args.raw:
        files_df = read_staged_csv_files(spark.read, args.files)
    else:
        files_df = read_input(spark, args.files, STAGED_FILE_SCHEMA)
    loads.load_staged_files(
        files_df,
        loads.daily_table(spark, args.daily_table),
        loads.hourly_table(spark, args.hourly_table),
        Table(spark, args.quarantine),
    )


@register_command("runs", "table", "hourly")
def load_runs(spark: SparkSession, args: Namespace) -> None:
    """Load batches of typed bars: insert new daily bars or upsert hourly bars."""
    runs_df = read_input(spark, args.runs, DELIVERED_BAR_SCHEMA)
    if args.hourly:
        table = loads.hourly_table(spark, args.table).create_if_absent(BAR_SCHEMA)
        maintenance.upsert_deliveries(table, runs_df, [RUN_AT_COL])
    else:
        table = loads.daily_table(spark, args.table).create_if_absent(BAR_SCHEMA)
        maintenance.insert_deliveries(table, runs_df, [RUN_AT_COL])


@register_command("bars", "table", "hourly")
def import_bars(spark: SparkSession, args: Namespace) -> None:
    """Create a table from the input bars if the table does not already exist."""
    table_factory = loads.hourly_table if args.hourly else loads.daily_table
    table_factory(spark, args.table).create_if_absent(
        read_input(spark, args.bars, BAR_SCHEMA)
    )


@register_command("bars", "output")
def export_csv(spark: SparkSession, args: Namespace) -> None:
    """Export bars as compressed CSV files and print the output directory."""
    bars_df = read_input(spark, args.bars, BAR_SCHEMA, spread=True)
    print(*CsvStage(spark, args.output, compressed=True).replace(bars_df).folders())


@register_command("responses", "raw", "lookback-days", "output")
def extract_history(spark: SparkSession, args: Namespace) -> None:
    """Export each pair's latest valid history response as CSV."""
    extracts.extract_history(
        _read_responses(spark, args), args.output, args.lookback_days
    )


@register_command("responses", "raw", "output")
def extract_latest(spark: SparkSession, args: Namespace) -> None:
    """Export each pair's latest polled bar as CSV."""
    extracts.extract_latest(_read_responses(spark, args), args.output)


@register_command("responses", "raw", "hourly", "output")
def audit_responses(spark: SparkSession, args: Namespace) -> None:
    """Publish each response's outcome and the failed fetches that still need a retry."""
    feeds = {"latest" if args.hourly else "history": _read_responses(spark, args)}
    Table(spark, f"{args.output}/response_audit").replace(
        extracts.audit_feeds(feeds, args.output)
    )


@register_command("bars", "output", "run-at")
def build_indicators(spark: SparkSession, args: Namespace) -> None:
    """Rebuild and validate the four indicator tables, then snapshot the pairs that pass."""
    analytics.build_indicators(
        read_input(spark, args.bars, BAR_SCHEMA), args.output, _get_run_time(args)
    )


@register_command("output")
def check_indicators(spark: SparkSession, args: Namespace) -> int:
    """Run data quality checks on the stored indicator tables; exit with code 1 if any fail."""
    indicator_dfs = analytics.IndicatorTables(spark, args.output).read()
    report = analytics.run_checks(spark, indicator_dfs, args.output)
    report.results.read().show()
    return 0 if report.passed() else 1


@register_command("bars", "runs", "table")
def refresh_indicators(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update moving averages and volatility for new dates, initializing from --bars."""
    table = Table(spark, args.table, partition_by_month("date"))
    analytics.create_incremental_table(read_input(spark, args.bars, BAR_SCHEMA), table)
    analytics.refresh_incrementally(
        read_input(spark, args.runs, DELIVERED_BAR_SCHEMA), table
    )


@register_command("runs", "output")
def publish_checked(spark: SparkSession, args: Namespace) -> None:
    """Publish each pair's moving averages from its latest run that passes validation."""
    analytics.publish_validated_averages(
        read_input(spark, args.runs, DELIVERED_BAR_SCHEMA),
        Table(spark, f"{args.output}/checked_moving_avg"),
        Table(spark, f"{args.output}/failure_log"),
    )


@register_command("runs", "table", "hard-deletes")
def snapshot_bars(spark: SparkSession, args: Namespace) -> None:
    """Update the SCD Type 2 bar history from the input runs."""
    runs_df = read_input(spark, args.runs, DELIVERED_BAR_SCHEMA)
    snapshots.snapshot_bars(runs_df, args.table, hard_deletes=args.hard_deletes)


@register_command("trades", "output")
def trades_to_indicators(spark: SparkSession, args: Namespace) -> None:
    """Aggregate raw trades into daily bars, then build the indicator tables."""
    analytics.build_indicators_from_trades(
        read_input(spark, args.trades, TRADE_SCHEMA), args.output
    )


@register_command(
    "bars",
    "output",
    "hourly",
    "method",
    "target",
    "on-error",
    "stored-model",
    "horizon",
    "level",
)
def forecast(spark: SparkSession, args: Namespace) -> None:
    """Train a model per pair, and publish its metrics and forecasts."""
    method = FORECAST_METHODS[args.method](period=HOUR if args.hourly else DAY)
    settings = forecasts.ForecastSettings(
        method, args.target, args.horizon, args.level, args.on_error
    )
    bars_df = read_input(spark, args.bars, BAR_SCHEMA)
    forecasts.build_forecasts(
        bars_df, args.output, settings, retrain=not args.stored_model
    )


@register_command(
    "responses", "raw", "lookback-days", "table", "output", "run-at", "horizon", "level"
)
def daily_chain(spark: SparkSession, args: Namespace) -> None:
    """Load history responses, then refresh indicators, checks, snapshots and forecasts."""
    daily.run_daily_pipeline(
        _read_responses(spark, args),
        loads.daily_table(spark, args.table),
        args.output,
        _get_run_time(args),
        lookback_days=args.lookback_days,
        forecast=forecasts.ForecastSettings(horizon=args.horizon, level=args.level),
    )


@register_command(
    "bars", "hourly-bars", "output", "exchanges", "coins", "first-date", "last-date"
)
def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the dashboard tables, optionally filtered by exchange, coin or date range."""
    market_filter = MarketFilter(
        args.exchanges, args.coins, args.first_date, args.last_date
    )
    bars_df = read_input(spark, args.bars, BAR_SCHEMA)
    publish_dashboard(
        bars_df,
        _read_bars_or_empty(spark, args.hourly_bars),
        args.output,
        market_filter,
    )


@register_command("runs", "table")
def apply_corrections(spark: SparkSession, args: Namespace) -> None:
    """Update stored daily bars with corrections from later runs."""
    runs_df = read_input(spark, args.runs, DELIVERED_BAR_SCHEMA)
    maintenance.apply_corrections(Table(spark, args.table), runs_df)


@register_command("table", "quarantine")
def repair(spark: SparkSession, args: Namespace) -> None:
    """Move duplicate and invalid rows from the daily table to a quarantine table."""
    table = Table(spark, args.table)
    maintenance.repair_history(table.read(), table, Table(spark, args.quarantine))


@register_command("table", "run-at", "purge-hours")
def purge(spark: SparkSession, args: Namespace) -> None:
    """Delete the provisional bars from the hourly table."""
    maintenance.purge_recent(
        Table(spark, args.table), _get_run_time(args), args.purge_hours * HOUR
    )


@register_command("table")
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a table's data files and print the directories it no longer references."""
    for unused_dir in Table(spark, args.table).compact().unused_folders():
        print(unused_dir)


def _create_streaming_job(spark: SparkSession, args: Namespace) -> StreamingJob:
    if args.job in STREAMING_JOBS:
        return STREAMING_JOBS[args.job](spark, args.output)
    stored_bars_df = _read_bars_or_empty(spark, args.stored_bars)
    return STREAMING_JOBS_WITH_STORED_BARS[args.job](spark, args.output, stored_bars_df)


@register_command(
    "job", "landing", "raw", "output", "stored-bars", "interval", "max-files"
)
def stream(spark: SparkSession, args: Namespace) -> None:
    """Start or resume a streaming job that reads from a landing directory."""
    if args.job == "alerts" and not args.stored_bars:
        raise SystemExit("alerts need --stored-bars to fit their model to")
    job = _create_streaming_job(spark, args)
    if not args.raw:
        stream_df = read_landing_stream(
            spark, args.landing, job.input_schema, args.max_files
        )
    elif job.input_schema == RESPONSE_SCHEMA:
        stream_df = read_raw_response_stream(spark, args.landing, args.max_files)
    else:
        raise SystemExit(
            f"--raw is for responses, which the job {args.job} does not read"
        )
    job.start(stream_df, args.interval).awaitTermination()


@register_command("name", "data", "save-as")
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a directory of input datasets."""
    _show_or_save(all_queries()[args.name](spark, args.data), args)


@register_command("database", "statement", "save-as")
def sql(spark: SparkSession, args: Namespace) -> None:
    """Register catalog views that track published tables, and optionally run SQL on them."""
    for database, tables_dir in args.database:
        register_views(spark, tables_dir, database)
    if args.statement:
        _show_or_save(spark.sql(args.statement), args)
