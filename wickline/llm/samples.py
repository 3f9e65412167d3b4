"""Bounded, deterministic sampling of labelled texts for classifier training."""

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.llm.batches import sanitize_text
from wickline.runtime import scratch_tables

MAX_LABELS = 256


def is_held_out() -> Column:
    """Flag a fixed 25% of ids as held out for evaluation. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def label_counts(df: DataFrame) -> dict:
    """Return the row count for each non-null ``label``, ordered by label."""
    counts_df = df.dropna(subset="label").groupBy("label").count()
    counts = dict(counts_df.orderBy("label").limit(MAX_LABELS + 1).collect())
    if len(counts) > MAX_LABELS:
        raise ValueError(f"cannot learn more than {MAX_LABELS} labels")
    return counts


def sample_balanced(
    df: DataFrame, counts: dict, key_col: str, sample_size: int
) -> DataFrame:
    """Sample about ``sample_size`` rows, balanced across labels as far as ``counts`` allows.

    Rows are selected by a hash of ``key_col``. Those with the lowest ``draw`` values also form a
    balanced sample.
    """
    if not counts:
        return df.withColumn("draw", F.lit(0.0)).limit(0)
    label_count = F.create_map(
        *(F.lit(item) for pair in counts.items() for item in pair)
    )[F.col("label")]
    uniform = F.shiftrightunsigned(F.xxhash64(key_col), 11) / float(1 << 53)
    return df.withColumn("draw", uniform * label_count).filter(
        F.col("draw") < sample_size / len(counts)
    )


def collect_texts(
    sampled_df: DataFrame, max_texts: int, max_bytes: int
) -> tuple[pa.Array, pa.Array]:
    """Collect distinct (text, label) pairs in ``draw`` order, within the count and byte limits.

    Texts larger than one eighth of ``max_bytes`` are skipped.
    """
    size = F.octet_length("text")
    texts = sampled_df.select(sanitize_text().alias("text"), "label", "draw").filter(
        size <= max_bytes / 8
    )
    with scratch_tables(sampled_df.sparkSession) as store:
        texts = store(
            texts.groupBy("text", "label").agg(F.min("draw").alias("draw")), "sample"
        )
        sizes = texts.select("draw", size.alias("size"))
        candidates = sizes.orderBy("draw").limit(max_texts + 1).collect()
        cumulative_bytes = accumulate(row.size for row in candidates[:max_texts])
        num_within_limits = sum(total <= max_bytes for total in cumulative_bytes)
        if num_within_limits < len(candidates):
            texts = texts.filter(F.col("draw") < candidates[num_within_limits].draw)
        sample = texts.toArrow()
    sample = sample.sort_by([(name, "ascending") for name in ("draw", "label", "text")])
    return sample["text"].combine_chunks(), sample["label"].combine_chunks()
