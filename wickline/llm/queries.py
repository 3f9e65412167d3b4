"""Queries that apply each text operator to a full table, as functions of ``(spark, data_dir)``."""

from datetime import UTC, datetime
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.llm.decontamination import mark_contamination
from wickline.llm.language_id import fit_languages, identify_languages
from wickline.llm.line_dedup import remove_repeated_runs
from wickline.llm.minhash import SimilarityConfig
from wickline.llm.mixing import MixPlan, plan_mix, list_sources
from wickline.llm.near_dedup import find_near_duplicate_groups
from wickline.llm.quality import clean_lines
from wickline.llm.samples import is_held_out
from wickline.llm.sharding import stored_size, write_shards
from wickline.llm.tables import read_table
from wickline.llm.token_files import read_tokens, resolve_tokenizer_path, write_tokens
from wickline.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from wickline.llm.warc_reader import assemble_captures, extract_pages, read_records
from wickline.llm.warc_writer import write_archives
from wickline.runtime import new_working_dir

END_OF_DOCUMENT = 2
NEAR_DUPLICATE = SimilarityConfig(percent=85)
SHARDS = 16
# Weights assigned cyclically to the sources, sorted by name.
SOURCE_WEIGHTS = (3, 1, 2)


def build_training_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5x the corpus by ``SOURCE_WEIGHTS``, using each document at most twice."""
    weights = dict(zip(list_sources(docs), cycle(SOURCE_WEIGHTS)))
    return plan_mix(docs, weights, budget_share=1.5, max_epochs=2)


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the ``labels`` table, excluding held-out ids."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return fit_toxicity(docs, labels.filter(~is_held_out()))


def round_trip_tokens(docs: DataFrame) -> DataFrame:
    """Write ``docs`` as token files in a new working directory and read them back."""
    output_dir = new_working_dir(docs.sparkSession, "tokens")
    write_tokens(docs, output_dir, resolve_tokenizer_path(), END_OF_DOCUMENT)
    checksum = F.crc32("ids").alias("ids_crc32")
    return read_tokens(docs.sparkSession, output_dir).select(
        "doc_id", "start", "n_tokens", checksum
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's held-out flag, toxicity score and prediction."""
    model = train_toxicity_model(read_table(spark, data_dir, "documents"), data_dir)
    scored = score_toxicity(
        read_table(spark, data_dir, "documents", spread=True), model
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def token_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's offset in the token files, token count and token id checksum."""
    return round_trip_tokens(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip pages through new WARC archives; return payload size, digest and record info."""
    output_dir = new_working_dir(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), output_dir, datetime.now(UTC))
    captures = assemble_captures(read_records(spark, output_dir, payloads=False))
    return extract_pages(captures).drop("url", "payload")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, filter result and amount of text removed."""
    return clean_lines(read_table(spark, data_dir, "documents", spread=True)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.size("removed_lines").cast("long").alias("n_removed_lines"),
        "removed_chars",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in benchmark 10-grams and hash the matching item ids."""
    docs = read_table(spark, data_dir, "documents", spread=True)
    return mark_contamination(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        "contaminated",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate line runs (three lines or five words) and duplicate 50-word passages."""
    docs = read_table(spark, data_dir, "documents", spread=True)
    return remove_repeated_runs(docs).select(
        "doc_id",
        "n_removed_lines",
        F.size("removed_runs").cast("long").alias("n_removed_runs"),
        F.col("clean_text").alias("text"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at 85% Jaccard similarity of 5-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), NEAR_DUPLICATE
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write 16 shards balanced by byte size and return each document's location.

    The shard key is a hash of the text, so identical texts share a shard unless that causes skew.
    """
    docs = read_table(spark, data_dir, "documents")
    sharded = write_shards(
        docs, new_working_dir(spark, "shards"), SHARDS, key=F.xxhash64("text")
    )
    return sharded.select(
        "doc_id",
        stored_size(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's held-out flag, main language and share, and language switch count."""
    model = fit_languages(
        read_table(spark, data_dir, "documents").filter(~is_held_out())
    )
    predictions = identify_languages(
        read_table(spark, data_dir, "documents", spread=True), model
    )
    num_switches = F.greatest(F.size("spans") - 1, F.lit(0)).alias("n_switches")
    held_out = is_held_out().alias("held_out")
    return predictions.select("doc_id", held_out, "lang_pred", "score", num_switches)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's source target and sampled word count from ``build_training_mix``."""
    return build_training_mix(read_table(spark, data_dir, "documents")).report()
