"""Declarative data quality checks for the indicator tables."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from wickline.operators.indicators import MODEL_KEY, MODELS
from wickline.operators.keyed import all_not_null, union_all
from wickline.schemas import CLOSE_COL, PAIR_COL

LABEL_COLUMNS = ("model", "column_name", "check_name")

_DAYS_PER_GROUP = 16


@dataclass(frozen=True)
class Check(ABC):
    """A data quality check on one column of a model."""

    name: ClassVar[str]
    model: str
    column: str

    @abstractmethod
    def violations(self, df: DataFrame, scope: Sequence[str]) -> DataFrame:
        """Return one row per failure, with at least the ``scope`` columns."""

    def labels(self) -> list[Column]:
        """Return the literal columns that identify this check in results."""
        values = (self.model, self.column, self.name)
        return [
            F.lit(value).alias(label)
            for label, value in zip(LABEL_COLUMNS, values, strict=True)
        ]


class NotNull(Check):
    """Reports one failure for each row where the column is null."""

    name = "not_null"

    def violations(self, df: DataFrame, scope: Sequence[str]) -> DataFrame:
        return df.filter(F.col(self.column).isNull())


class Unique(Check):
    """Reports one failure for each non-null value that is duplicated within a scope."""

    name = "unique"

    def violations(self, df: DataFrame, scope: Sequence[str]) -> DataFrame:
        non_null_rows = df.filter(all_not_null(self.column))
        if not isinstance(df.schema[self.column].dataType, DateType):
            return (
                non_null_rows.groupBy(*scope, self.column)
                .count()
                .filter(F.col("count") > 1)
            )
        # Bucket consecutive dates, with one counter per date, to shuffle far fewer rows.
        epoch_day = F.unix_date(self.column)
        offset = F.pmod(epoch_day, F.lit(_DAYS_PER_GROUP))
        counts = F.array(*[F.count_if(offset == i) for i in range(_DAYS_PER_GROUP)])
        date = F.date_from_unix_date(F.col("_first") + F.col("_offset")).alias(
            self.column
        )
        return (
            non_null_rows.groupBy(*scope, (epoch_day - offset).alias("_first"))
            .agg(counts.alias("_counts"))
            .select(*scope, "_first", F.posexplode("_counts").alias("_offset", "count"))
            .filter(F.col("count") > 1)
            .select(*scope, date, "count")
        )


NOT_NULL_CHECKS = (
    *[NotNull(model, "date") for model in MODELS],
    NotNull("moving_avg", CLOSE_COL),
)
UNIQUE_CHECKS = tuple(Unique(model, "date") for model in MODELS)
CHECKS = (*NOT_NULL_CHECKS, *UNIQUE_CHECKS)


def find_failures(
    models: Mapping[str, DataFrame],
    checks: Sequence[Check] = CHECKS,
    scope: Sequence[str] = (PAIR_COL,),
) -> DataFrame:
    """Count ``failures`` per check and scope, omitting those with no failures."""

    def count_failures(check: Check) -> DataFrame:
        violations = check.violations(models[check.model], scope)
        counts = violations.groupBy(*scope).agg(F.count("*").alias("failures"))
        # End with a small shuffle so Spark's exchange reuse shares identical checks across models.
        return counts.hint("rebalance", *scope).select(*check.labels(), *counts.columns)

    return union_all(*map(count_failures, checks))


def summarize_failures(
    failures: DataFrame, checks: Sequence[Check] = CHECKS
) -> DataFrame:
    """Return one row for every check, with its total ``failures`` and whether it ``passed``."""
    check_labels = F.array(*[F.struct(*check.labels()) for check in checks])
    zero_counts = failures.sparkSession.range(1, numPartitions=1).select(
        F.inline(check_labels), F.lit(0).alias("failures")
    )
    by_check = (
        failures.select(zero_counts.columns)
        .unionByName(zero_counts)
        .groupBy(*LABEL_COLUMNS)
    )
    total = F.sum("failures")
    return by_check.agg(total.alias("failures"), (total == 0).alias("passed"))


def find_null_failures(prices: DataFrame) -> DataFrame:
    """Count not-null check failures per pair in one scan of the prices shared by all models."""
    counts = [
        F.struct(
            *check.labels(), F.count_if(F.col(check.column).isNull()).alias("failures")
        )
        for check in NOT_NULL_CHECKS
    ]
    rows_with_nulls = prices.filter(
        ~all_not_null(*[check.column for check in NOT_NULL_CHECKS])
    )
    null_counts = rows_with_nulls.groupBy(PAIR_COL).agg(F.inline(F.array(*counts)))
    return null_counts.filter(F.col("failures") > 0).select(
        "model", "column_name", PAIR_COL, "failures"
    )


def find_duplicate_dates(prices: DataFrame) -> DataFrame:
    """Return each pair's duplicate dates, with their record and distinct close counts."""
    close_counts = (
        prices.filter(all_not_null("date")).groupBy(*MODEL_KEY, CLOSE_COL).count()
    )
    date_counts = close_counts.groupBy(*MODEL_KEY).agg(
        F.sum("count").alias("n_records"), F.count("*").alias("distinct_closes")
    )
    return date_counts.filter(F.col("n_records") > 1)
