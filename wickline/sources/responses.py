"""Validate and flatten raw JSON responses from the market-data service."""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from wickline.functions.parsing import null_if_infinite, parse_timestamp
from wickline.schemas import BAR_SCHEMA, PAIR_COL

OK = "ok"
EMPTY = "empty"
ARRIVAL_ORDER = ("fetched_at", "response_id")

_FIELDS = [field for field in BAR_SCHEMA if field.name != PAIR_COL]
_RAW_BAR_SCHEMA = StructType(
    [
        (
            StructField(field.name, StringType())
            if field.dataType == TimestampType()
            else field
        )
        for field in _FIELDS
    ]
)
_ANY_OBJECT_SCHEMA = StructType([StructField("time_open", StringType())])
# Randomized so that a payload cannot spoof the sentinel.
_END_SENTINEL = secrets.token_hex(16)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def _parse_envelope(payload: Column, element_schema: StructType) -> Column:
    """Wrap ``payload`` in a JSON envelope with a trailing sentinel, and parse it.

    On its own, ``from_json`` accepts a single object as an array, ignores trailing text and nulls
    out type mismatches. In the envelope, each of these causes an error or displaces the sentinel.
    """
    document = F.concat(
        F.lit('{"enveloped":['),
        payload,
        F.lit(f',[{{"time_open":"{_END_SENTINEL}"}}]]}}'),
    )
    schema = (
        StructType()
        .add("enveloped", ArrayType(ArrayType(element_schema)))
        .add("unreadable", StringType())
    )
    return F.from_json(document, schema, _STRICT_JSON_OPTIONS)


def _get_elements(envelope: Column) -> Column:
    return F.get(envelope["enveloped"], 0)


def _is_well_formed(envelope: Column) -> Column:
    """Check that the payload is exactly one array of objects matching the element schema."""
    return (
        envelope["unreadable"].isNull()
        & (F.array_size(envelope["enveloped"]) == 2)
        & (F.get(F.get(envelope["enveloped"], 1), 0)["time_open"] == _END_SENTINEL)
        & F.forall(_get_elements(envelope), lambda element: element.isNotNull())
    )


def _cast_bar(raw: Column) -> Column:
    """Cast a raw bar to its target types. Invalid values become null."""

    def cast_field(field: StructField) -> Column:
        if field.dataType == TimestampType():
            return parse_timestamp(raw[field.name])
        return (
            null_if_infinite(raw[field.name])
            if field.dataType == DoubleType()
            else raw[field.name]
        )

    return F.struct(*[cast_field(field).alias(field.name) for field in _FIELDS])


def _has_cast_failure(raw: Column, typed: Column) -> Column:
    cast_failures = [
        raw[field.name].isNotNull() & typed[field.name].isNull() for field in _FIELDS
    ]
    return F.greatest(*cast_failures)


def parse_responses(responses_df: DataFrame) -> DataFrame:
    """Parse and validate each response as a whole, without a shuffle. Supports streaming input.

    ``outcome`` is the first match among ``no_answer``, ``http_error``, ``malformed`` (not one
    complete array of objects), ``bad_value`` (a field of the wrong type), ``empty`` and ``ok``.
    The last two populate typed ``bars`` and ``bar_count``. All except ``ok`` retain the payload.
    Counts must be integer literals; ``12.0`` and ``1e3`` are bad values, as in staged files.
    """
    status = F.col("status_code")
    payload = F.col("payload")
    envelope = F.col("_envelope")
    any_cast_failed = F.array_contains(
        F.zip_with(_get_elements(envelope), "_bars", _has_cast_failure), True
    )
    outcome = (
        F.when(status.isNull(), "no_answer")
        .when(status != 200, "http_error")
        .when(any_cast_failed | _is_well_formed(F.col("_untyped")), "bad_value")
        .when(F.col("_bars").isNull(), "malformed")
        .when(F.size("_bars") == 0, EMPTY)
        .otherwise(OK)
    )
    bars = F.when(F.col("_outcome").isin(OK, EMPTY), F.col("_bars"))
    validation_result = F.struct(
        F.col("_outcome").alias("outcome"),
        bars.alias("bars"),
        F.array_size(bars).cast("long").alias("bar_count"),
        F.when(F.col("_outcome") != OK, payload).alias("payload"),
    )
    parsed_columns = {
        "_bars": F.when(
            _is_well_formed(envelope), F.transform(_get_elements(envelope), _cast_bar)
        ),
        # Reparse only the failures, without types, to distinguish bad values from syntax errors.
        "_untyped": F.when(
            envelope["unreadable"].isNotNull(),
            _parse_envelope(payload, _ANY_OBJECT_SCHEMA),
        ),
    }
    return (
        responses_df.withColumn(
            "_envelope",
            F.when(status == 200, _parse_envelope(payload, _RAW_BAR_SCHEMA)),
        )
        .withColumns(parsed_columns)
        .withColumn("_outcome", outcome)
        # The generator blocks predicate pushdown, so downstream filters do not repeat the parsing.
        .select(
            *responses_df.drop("payload").columns, F.inline(F.array(validation_result))
        )
    )


def response_bars(parsed_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode to one row per bar, with its response id, fetch time and 1-based position."""
    exploded_df = parsed_df.select(
        *ARRIVAL_ORDER,
        *passthrough_cols,
        PAIR_COL,
        F.posexplode("bars").alias("index", "bar"),
    )
    return exploded_df.select(
        *ARRIVAL_ORDER,
        *passthrough_cols,
        (F.col("index") + 1).alias("position"),
        "bar.*",
        PAIR_COL,
    )


def filter_usable_responses(parsed_df: DataFrame) -> DataFrame:
    """Return the valid responses that contain bars."""
    return parsed_df.filter(F.col("outcome") == OK)


def filter_unusable_responses(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected and empty responses, with their outcome and payload."""
    return parsed_df.filter(F.col("outcome") != OK).drop("bars", "bar_count")
