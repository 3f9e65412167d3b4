"""CLI option definitions shared across commands."""

from datetime import date, datetime

from wickline.forecasting.methods import FORECAST_METHODS
from wickline.functions.utc import HOUR
from wickline.jobs.forecasts import DEFAULT_FORECAST_SETTINGS
from wickline.operators.merge import PROVISIONAL_PERIOD
from wickline.operators.selection import LOOKBACK_DAYS
from wickline.plans.catalog import all_queries
from wickline.schemas import PRICE_COLUMNS, VOLUME_COL
from wickline.streaming.bar_tables import (
    InsertOnlyBars,
    LiveForecasts,
    LiveIndicators,
    UpsertBars,
)
from wickline.streaming.responses import DailyRefresh, FeedHealth, HourlyRefresh
from wickline.streaming.trades import ForecastAlerts, LiveHourlyBars, LiveTicker

STREAMING_JOBS = {
    "upsert": UpsertBars,
    "insert-only": InsertOnlyBars,
    "hourly-bars": LiveHourlyBars,
    "ticker": LiveTicker,
    "feed-health": FeedHealth,
}
STREAMING_JOBS_WITH_STORED_BARS = {
    "indicators": LiveIndicators,
    "forecasts": LiveForecasts,
    "alerts": ForecastAlerts,
    "hourly": HourlyRefresh,
    "daily": DailyRefresh,
}

OPTIONS = {
    "responses": {"required": True, "help": "landed responses"},
    "files": {"required": True, "help": "staged CSV files"},
    "raw": {"action": "store_true", "help": "the input is a folder of raw files"},
    "bars": {"required": True, "help": "bars to read"},
    "hourly-bars": {"help": "hourly bars, for live prices"},
    "runs": {"required": True, "help": "delivered bars, each with the time of its run"},
    "trades": {"required": True, "help": "trades to read"},
    "table": {"required": True, "help": "the table to change"},
    "daily-table": {"required": True, "help": "the table of daily bars"},
    "hourly-table": {"required": True, "help": "the table of hourly bars"},
    "quarantine": {
        "required": True,
        "help": "the table for what is refused or removed",
    },
    "output": {"required": True, "help": "the folder for the results"},
    "lookback-days": {
        "type": int,
        "default": LOOKBACK_DAYS,
        "help": "days of history to accept",
    },
    "purge-hours": {
        "type": float,
        "default": PROVISIONAL_PERIOD / HOUR,
        "help": "provisional hours",
    },
    "no-purge": {
        "action": "store_true",
        "help": "only replace bars that are delivered again",
    },
    "hard-deletes": {
        "action": "store_true",
        "help": "a bar that a run lacks has been deleted",
    },
    "run-at": {
        "type": datetime.fromisoformat,
        "help": "the run's UTC time, if not now",
    },
    "method": {
        "choices": FORECAST_METHODS,
        "default": DEFAULT_FORECAST_SETTINGS.method.name,
        "help": "how to forecast",
    },
    "target": {
        "choices": (*PRICE_COLUMNS, VOLUME_COL),
        "default": DEFAULT_FORECAST_SETTINGS.target,
        "help": "its column",
    },
    "hourly": {"action": "store_true", "help": "the feed is hourly, not daily"},
    "horizon": {
        "type": int,
        "default": DEFAULT_FORECAST_SETTINGS.horizon,
        "help": "steps to forecast",
    },
    "level": {
        "type": float,
        "default": DEFAULT_FORECAST_SETTINGS.level,
        "help": "coverage of the intervals",
    },
    "on-error": {
        "choices": ("skip", "abort"),
        "default": "skip",
        "help": "for unfittable series",
    },
    "stored-model": {
        "action": "store_true",
        "help": "predict with the model as it was fitted",
    },
    "exchanges": {
        "nargs": "+",
        "default": (),
        "help": "only pairs on these, or in --coins",
    },
    "coins": {
        "nargs": "+",
        "default": (),
        "help": "only pairs in these, or on --exchanges",
    },
    "first-date": {"type": date.fromisoformat, "help": "the first date to chart"},
    "last-date": {"type": date.fromisoformat, "help": "the last date to chart"},
    "job": {
        "required": True,
        "choices": [*STREAMING_JOBS, *STREAMING_JOBS_WITH_STORED_BARS],
    },
    "landing": {"required": True, "help": "the folder in which files arrive"},
    "stored-bars": {
        "help": f"bars to start from, for {', '.join(STREAMING_JOBS_WITH_STORED_BARS)}"
    },
    "interval": {
        "help": "such as '1 minute'; without it the job stops once it has caught up"
    },
    "max-files": {"type": int, "help": "the most files in one batch"},
    "name": {
        "required": True,
        "choices": all_queries(),
        "metavar": "NAME",
        "help": "%(choices)s",
    },
    "data": {"required": True, "help": "the folder of input datasets"},
    "database": {
        "required": True,
        "action": "append",
        "nargs": 2,
        "metavar": ("NAME", "FOLDER"),
        "help": "a database to fill with views of the tables under a folder; may be repeated",
    },
    "statement": {"help": "SQL to run on those views"},
    "save-as": {
        "help": "publish the result as this table instead of showing its first rows"
    },
}
