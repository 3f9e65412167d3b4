"""Distinguish the first occurrence of a text segment from its later duplicates.

A segment is a row with two hashes that jointly identify it (``fingerprint`` and ``content``) and
the ``LOCATION_COLUMNS`` (its document key and span). Each segment is compared only with the
earliest identical one. Segments are numerous, so they use flat columns, which are cheaper to store,
shuffle and sort than nested ones.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.llm import arrays
from wickline.llm.documents import build_document_key
from wickline.runtime import Store

DOCUMENT_KEY_COLUMNS = ("doc_id", "content_hash")
LOCATION_COLUMNS = (*DOCUMENT_KEY_COLUMNS, "start", "end")


def _find_duplicate_keys(
    df: DataFrame, keys: list[str], store: Store, *aggregations: Column
) -> DataFrame:
    """Return keys that occur more than once, materialized so Spark can split skewed join keys.

    These rows are distinct and narrow, so a shuffle hash join is used to avoid sorting the segments.
    """
    counts_df = df.groupBy(keys).agg(F.count("*").alias("copies"), *aggregations)
    return store(counts_df.filter("copies > 1").drop("copies"), "repeated").hint(
        "shuffle_hash"
    )


def filter_to_duplicate_keys(df: DataFrame, key: str, store: Store) -> DataFrame:
    """Return the rows whose ``key`` value occurs more than once."""
    return df.join(_find_duplicate_keys(df, [key], store), key)


def flag_later_duplicates(segments: DataFrame, store: Store) -> DataFrame:
    """Return each segment's fingerprint and location, with ``is_later`` set if it occurs earlier."""
    # Many segments share a fingerprint, and sorting is fastest with a high-cardinality first key.
    join_keys = ["content", "fingerprint"]
    location = F.struct(*LOCATION_COLUMNS)
    earliest_df = _find_duplicate_keys(
        segments, join_keys, store, F.min(location).alias("earliest")
    )
    is_later = F.coalesce(location > F.col("earliest"), F.lit(False))
    joined_df = segments.join(earliest_df, join_keys, "left")
    return joined_df.select(
        "fingerprint", *LOCATION_COLUMNS, is_later.alias("is_later")
    )


def collect_items_by_document(segments: DataFrame, item: Column) -> DataFrame:
    """Collect the distinct values of ``item`` into ``items`` for each ``document`` key."""
    key = build_document_key(F.col("content_hash")).alias("document")
    return (
        segments.groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(F.collect_set(item).alias("items"))
        .select(key, "items")
    )


def collect_spans_by_document(segments: DataFrame) -> DataFrame:
    """Collect the sorted, distinct segment ``spans`` for each ``document`` key."""

    def unpack_span(span: Column) -> Column:
        start = F.shiftright(span, 32)
        end = span.bitwiseAND((1 << 32) - 1)
        return arrays.span(start.cast("int"), end.cast("int"))

    # Pack each span into a long, which is much cheaper to collect and sort than a struct.
    packed_span = F.shiftleft(F.col("start").cast("long"), 32) + F.col("end")
    spans = F.transform(F.sort_array("items"), unpack_span).alias("spans")
    return collect_items_by_document(segments, packed_span).select("document", spans)
