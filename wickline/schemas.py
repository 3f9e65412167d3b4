"""Input dataset schemas and shared column name constants."""

from datetime import timedelta
from typing import NamedTuple

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PAIR_COL = "asset_pair"
PERIOD_START_COL = "time_period_start"
END = "time_period_end"
CLOSE_COL = "price_close"
VOLUME_COL = "volume_traded"
RUN_AT_COL = "run_at"


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


BAR_SCHEMA = _build_schema(
    time_period_start=TimestampType(),
    time_period_end=TimestampType(),
    time_open=TimestampType(),
    time_close=TimestampType(),
    price_open=DoubleType(),
    price_high=DoubleType(),
    price_low=DoubleType(),
    price_close=DoubleType(),
    volume_traded=DoubleType(),
    trades_count=LongType(),
    asset_pair=StringType(),
)
BAR_COLUMNS = tuple(BAR_SCHEMA.names)
BAR_KEY = (PAIR_COL, PERIOD_START_COL)
BAR_VALUE_COLUMNS = tuple(name for name in BAR_COLUMNS if name not in BAR_KEY)
PRICE_COLUMNS = ("price_open", "price_high", "price_low", "price_close")

DELIVERED_BAR_SCHEMA = StructType(
    [StructField(RUN_AT_COL, TimestampType()), *BAR_SCHEMA.fields]
)

RESPONSE_SCHEMA = _build_schema(
    response_id=LongType(),
    asset_pair=StringType(),
    fetched_at=TimestampType(),
    status_code=IntegerType(),
    payload=StringType(),
)

STAGED_FILE_SCHEMA = _build_schema(
    file_id=LongType(),
    file_name=StringType(),
    feed=StringType(),
    staged_at=TimestampType(),
    content=StringType(),
)

TRADE_SCHEMA = _build_schema(
    trade_id=LongType(),
    asset_pair=StringType(),
    traded_at=TimestampType(),
    received_at=TimestampType(),
    price=DoubleType(),
    quantity=DoubleType(),
)

DATASET_SCHEMAS = {
    "historical_data": BAR_SCHEMA,
    "real_time_data": BAR_SCHEMA,
    "daily_batches": DELIVERED_BAR_SCHEMA,
    "hourly_batches": DELIVERED_BAR_SCHEMA,
    "history_responses": RESPONSE_SCHEMA,
    "latest_responses": RESPONSE_SCHEMA,
    "staged_files": STAGED_FILE_SCHEMA,
    "trades": TRADE_SCHEMA,
}


class Grain(NamedTuple):
    """A bar granularity: its market-data API period ID, its duration and its dataset."""

    period_id: str
    period: timedelta
    dataset: str


GRAINS = (
    Grain("1DAY", timedelta(days=1), "historical_data"),
    Grain("1HRS", timedelta(hours=1), "real_time_data"),
)
