"""Skew-resistant joins and per-key row selection."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_KEY_HASH = "_key_hash"


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this is pushed down to Parquet."""
    return reduce(and_, [F.col(name).isNotNull() for name in columns])


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its mapping key, for use in ``select``, ``agg`` or ``struct``."""
    return [column.alias(name) for name, column in columns.items()]


def union_all(*dfs: DataFrame, pad: bool = False) -> DataFrame:
    """Union DataFrames by column name. With ``pad``, missing columns are filled with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=pad), dfs)


def lookup_join(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, which may have skewed keys, to a ``lookup`` table with one row per key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle, which is not the case when ``lookup`` was just aggregated by the key. Adding the key's
    hash to the join keys forces a separate shuffle on each side. Keys containing null never match.
    """
    key_hash = F.xxhash64(*key)
    joined = rows.withColumn(_KEY_HASH, key_hash).join(
        lookup.withColumn(_KEY_HASH, key_hash), [_KEY_HASH, *key], how
    )
    lookup_cols = [
        name for name in joined.columns if name not in (*rows.columns, _KEY_HASH)
    ]
    return joined.select(*rows.columns, *lookup_cols)


def semi_join(rows: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``other``."""
    return lookup_join(rows, other.select(*key).distinct(), key, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key is missing from ``other`` or contains null."""
    return lookup_join(rows, other.select(*key).distinct(), key, "left_anti")


def greatest_per_key(
    rows: DataFrame, key: Sequence[str], ranking: Sequence[str]
) -> DataFrame:
    """Return the key and ranking columns of each key's highest-ranked row. Nulls rank lowest.

    Uses an aggregation so that duplicates are reduced before the shuffle.
    """
    if not ranking:
        return rows.select(*key).distinct()
    if len(ranking) == 1:
        return rows.groupBy(*key).agg(F.max(ranking[0]).alias(ranking[0]))
    max_per_key = rows.groupBy(*key).agg(F.max(F.struct(*ranking)).alias("_best"))
    return max_per_key.select(*key, "_best.*")


def top_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key, with a 1-based row number in ``place``.

    Intended for small limits: up to 1,000, Spark applies the limit per task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return rows.withColumn("place", row_number).filter(F.col("place") <= limit)
