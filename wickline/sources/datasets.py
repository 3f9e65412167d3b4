"""Read input datasets with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wickline.schemas import DATASET_SCHEMAS, RESPONSE_SCHEMA, STAGED_FILE_SCHEMA
from wickline.sources.files import FileSystem, literal_path
from wickline.sources.table import Table

_ROW_GROUP_BYTES = 128 * 1024 * 1024


def read_input(
    spark: SparkSession, path: str, schema: StructType, *, spread: bool = False
) -> DataFrame:
    """Read ``path``, which may be a published table, plain Parquet or a glob pattern.

    Read parallelism for plain Parquet is limited by the number of row groups. With ``spread``, a
    small input is repartitioned across all cores, which is worth the shuffle when per-row work is
    expensive. This is always enabled for responses and staged files, which need parsing.
    """
    table = Table(spark, path)
    if table.exists():
        return table.read().select(schema.names)
    fs = FileSystem(spark, path)
    pattern = literal_path(path) if fs.exists(path) else path
    df = spark.read.schema(schema).parquet(pattern)
    if spread or schema in (RESPONSE_SCHEMA, STAGED_FILE_SCHEMA):
        num_cores = spark.sparkContext.defaultParallelism
        is_small = fs.size(pattern) < num_cores * _ROW_GROUP_BYTES
        if is_small and len(df.inputFiles()) < num_cores:
            return df.repartition(num_cores)
    return df


def read_dataset(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``. See ``schemas.DATASET_SCHEMAS`` for valid names."""
    return read_input(
        spark, f"{data_dir}/{name}.parquet", DATASET_SCHEMAS[name], spread=spread
    )
