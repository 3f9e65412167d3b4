"""Read raw files from the landing zone, each containing one response or one CSV document.

A file's id is a hash of its path and modification time, so a reused file name counts as a new
delivery. Files may be compressed. Pass ``spark.read``, or ``spark.readStream`` for streaming.
"""

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from wickline.schemas import PAIR_COL

Reader = DataFrameReader | DataStreamReader


def _read_whole_files(reader: Reader, folder: str, partition_col: str) -> DataFrame:
    files_df = reader.schema(f"value string, {partition_col} string").text(
        folder, wholetext=True
    )
    landed_at = F.col("_metadata.file_modification_time")
    return files_df.select(
        F.xxhash64("_metadata.file_path", landed_at).alias("id"),
        F.col("_metadata.file_name"),
        landed_at.alias("landed_at"),
        partition_col,
        "value",
    )


def read_response_files(reader: Reader, folder: str) -> DataFrame:
    """Read the payloads at ``<folder>/asset_pair=<pair>/<name>`` as responses with status 200."""
    return _read_whole_files(reader, folder, PAIR_COL).select(
        F.col("id").alias("response_id"),
        PAIR_COL,
        F.col("landed_at").alias("fetched_at"),
        F.lit(200).alias("status_code"),
        F.col("value").alias("payload"),
    )


def read_staged_csv_files(reader: Reader, folder: str) -> DataFrame:
    """Read the CSV files at ``<folder>/feed=<daily or hourly>/<name>`` as staged files."""
    return _read_whole_files(reader, folder, "feed").select(
        F.col("id").alias("file_id"),
        "file_name",
        "feed",
        F.col("landed_at").alias("staged_at"),
        F.col("value").alias("content"),
    )
