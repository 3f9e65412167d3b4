"""Input table schemas and reader for the text jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wickline.sources.datasets import read_input

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``. ``spread`` repartitions a small file across all cores."""
    schema = StructType.fromDDL(TABLE_SCHEMAS[name])
    return read_input(spark, f"{data_dir}/{name}.parquet", schema, spread=spread)
