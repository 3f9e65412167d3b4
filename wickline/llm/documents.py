"""Document keys and helpers for joining results to documents with arbitrary extra columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.operators.keyed import lookup_join


def build_document_key(content_hash: Column) -> Column:
    """Build a composite key from ``doc_id`` and a content hash.

    The key has exactly the type it would have when read back from storage. Otherwise a join with
    stored keys would add a cast and reshuffle rows that are already partitioned by the key.
    """
    return F.struct("doc_id", content_hash).cast(
        "struct<doc_id:long,content_hash:long>"
    )


def document_key() -> Column:
    """Return a document key that tolerates null or reused ids. Duplicate rows share a key."""
    return build_document_key(F.xxhash64("text"))


def shuffle_join(
    left: DataFrame, right: DataFrame, on: Column | str | list[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two tables that both scale with the corpus, regardless of their size.

    Neither side is ever broadcast. Adaptive query execution splits a skewed key across tasks,
    provided that neither side has just been aggregated by that key; see ``join_aggregate``.
    """
    return left.join(right.hint("merge"), on, how)


def join_aggregate(
    df: DataFrame, aggregated_df: DataFrame, key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Like ``shuffle_join``, but handles skew when the right side was just aggregated by ``key``."""
    return lookup_join(
        df, aggregated_df.hint("merge"), [key] if isinstance(key, str) else key, how
    )


def get_unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` as a column, overwriting any column of the same name."""
    temp_col = get_unique_column_name(df, "_result")
    df = df.withColumn(temp_col, struct_col)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def join_document_results(
    docs: DataFrame, results_df: DataFrame, build_result: Callable[[Column], Column]
) -> DataFrame:
    """Left join ``results_df`` to ``docs`` and add the fields from ``build_result`` as columns.

    ``results_df`` must have at most one row per ``document`` key. ``build_result`` receives that
    row as a struct, or null for an unmatched document.
    """
    key = get_unique_column_name(docs, "_document")
    result_col = get_unique_column_name(docs, "_finding")
    packed_df = results_df.select(
        F.col("document").alias(key), F.struct("*").alias(result_col)
    )
    joined_df = shuffle_join(
        docs.withColumn(key, document_key()), packed_df, key, "left"
    )
    return with_struct_fields(joined_df, build_result(F.col(result_col))).drop(
        key, result_col
    )


def exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose key is not in the ``document`` column of ``excluded_df``."""
    key = get_unique_column_name(docs, "_document")
    excluded_keys = excluded_df.select(F.col("document").alias(key))
    return shuffle_join(
        docs.withColumn(key, document_key()), excluded_keys, key, "left_anti"
    ).drop(key)
