"""Five-stage pipeline that converts raw documents into a token stream for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All but the last preserve the columns of ``docs``.
"""

from pyspark.sql import DataFrame, SparkSession

from wickline.llm.decontamination import drop_contaminated
from wickline.llm.near_dedup import drop_near_duplicates
from wickline.llm.queries import (
    round_trip_tokens,
    train_toxicity_model,
    build_training_mix,
)
from wickline.llm.tables import read_table
from wickline.llm.toxicity import drop_toxic
from wickline.runtime import materialize, scratch_tables


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on ``labels``.

    Predictions use only the text, so duplicate rows get the same result. Null text counts as empty.
    """
    return drop_toxic(docs, train_toxicity_model(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of near-duplicates.

    Documents match if their five-word shingles have a Jaccard similarity of at least 80 percent.
    Texts without words never match. Rows with the same id and text are deduplicated.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a ten-word passage with ``benchmark``. Rows with null text are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to two times to match the source weights. Null counts as a source."""
    return build_training_mix(docs).documents(positions=False)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files, then read them back and return doc_id, start, n_tokens and ids_crc32.

    Upsampled rows are written once per occurrence. Null or empty text encodes to just the EOS id.
    """
    return round_trip_tokens(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("token_ids", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet in shared storage.

    Each intermediate table is about as large as the corpus and is deleted at the end of the run.
    """
    *intermediate_stages, (final_name, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with scratch_tables(spark) as write_scratch:
        for name, stage in intermediate_stages:
            docs = write_scratch(stage(spark, docs, sf_dir), name)
        return materialize(final_stage(spark, docs, sf_dir), final_name)
