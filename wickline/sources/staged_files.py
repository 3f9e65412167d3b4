"""Validate and flatten staged CSV files, stored as one row per file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, TimestampType

from wickline.functions.parsing import (
    parse_decimal,
    parse_instant_or_date,
    parse_whole,
    split_csv_line,
)
from wickline.schemas import BAR_SCHEMA, BAR_COLUMNS

LOADABLE = "loadable"
REJECTED = "rejected"
ARRIVAL = ("staged_at", "file_id")

_PARSERS = {
    TimestampType(): parse_instant_or_date,
    DoubleType(): parse_decimal,
    LongType(): parse_whole,
    StringType(): lambda text: F.when(text != "", text),
}


def _split_data_lines(content: Column) -> Column:
    """Return the line number and fields of each non-empty line after the header."""

    def parse_line(text: Column, index: Column) -> Column:
        line = F.struct(
            (index + 1).alias("number"), split_csv_line(text).alias("fields")
        )
        return F.when((index > 0) & (text != ""), line)

    return F.array_compact(F.transform(F.split(content, r"\r?\n"), parse_line))


def _parse_bar(line: Column) -> Column:
    """Parse a line's fields into bar columns by position. Invalid values become null."""
    values = [
        _PARSERS[field.dataType](F.get(line["fields"], index)).alias(field.name)
        for index, field in enumerate(BAR_SCHEMA)
    ]
    return F.struct(line["number"].alias("line_number"), *values)


def _get_line_error(line: Column, bar: Column) -> Column:
    """Return the line's first validation error, or null if it is valid."""

    def build_error(error_code: str, column: str | None) -> Column:
        return F.struct(
            line["number"].alias("line"),
            F.lit(error_code).alias("error"),
            F.lit(column).cast("string").alias("column"),
        )

    fields = line["fields"]
    first_error = F.when(
        ~F.array_size(fields).eqNullSafe(len(BAR_SCHEMA)),
        build_error("field_count", None),
    )
    for index, name in enumerate(BAR_COLUMNS):
        parse_failed = bar[name].isNull() & (F.get(fields, index) != "")
        first_error = first_error.when(parse_failed, build_error("bad_value", name))
    return first_error


def parse_files(files_df: DataFrame) -> DataFrame:
    """Parse and validate each file as a whole, without a shuffle.

    ``status`` is ``empty``, ``rejected`` (any invalid line) or ``loadable``. Other added columns
    report line counts and the first error. ``bars`` holds the typed rows of a loadable file.
    """
    first_error = F.get("_faults", 0)
    status = (
        F.when(F.size("_lines") == 0, "empty")
        .when(first_error.isNotNull(), REJECTED)
        .otherwise(LOADABLE)
    )
    validation_result = F.struct(
        status.alias("status"),
        F.size("_lines").cast("long").alias("data_lines"),
        F.size("_faults").cast("long").alias("bad_lines"),
        first_error["line"].alias("first_bad_line"),
        first_error["error"].alias("first_error"),
        first_error["column"].alias("first_bad_column"),
        F.when(first_error.isNull(), F.col("_bars")).alias("bars"),
    )
    return (
        files_df.withColumn("_lines", _split_data_lines(F.col("content")))
        .withColumn("_bars", F.transform("_lines", _parse_bar))
        .withColumn(
            "_faults", F.array_compact(F.zip_with("_lines", "_bars", _get_line_error))
        )
        # The generator blocks predicate pushdown, so downstream filters do not repeat the parsing.
        .select(*files_df.drop("content").columns, F.inline(F.array(validation_result)))
    )


def file_bars(parsed_df: DataFrame) -> DataFrame:
    """Explode loadable files to one row per data line, with the file id and staging time."""
    return parsed_df.select(*ARRIVAL, F.inline("bars"))


def rejection_reason() -> Column:
    """Return a file's rejection reason, such as ``bad_value price_low``, or null if not rejected."""
    reason = F.concat_ws(" ", "first_error", "first_bad_column")
    return F.when(F.col("status") == REJECTED, reason)
