"""Spark catalog views over a list of Parquet directories."""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from wickline.sources.files import literal_path


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def partition_discovery_options(base_path: str) -> dict[str, str]:
    """Return reader options to discover one partition column across multiple write directories."""
    return {"basePath": base_path, "ignoreInvalidPartitionPaths": "true"}


def build_folders_query(
    base_path: str,
    folders: Sequence[str],
    schema: StructType,
    partition_column: str | None,
) -> str:
    """Build a query over ``folders`` under ``base_path``, with any partition column for pruning."""
    if not folders:
        null_columns = [
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {_quote_identifier(field.name)}"
            for field in schema
        ]
        null_columns += [f"NULL AS {partition_column}"] if partition_column else []
        return f"SELECT {', '.join(null_columns)} WHERE false"
    folder_glob = folders[0] if len(folders) == 1 else "{" + ",".join(folders) + "}"
    quoted_path = _quote_identifier(f"{literal_path(base_path)}/{folder_glob}")
    columns = ", ".join(map(_quote_identifier, schema.names))
    if not partition_column:
        return f"SELECT {columns} FROM parquet.{quoted_path}"
    options = ", ".join(
        f"{name} = {_quote_literal(value)}"
        for name, value in partition_discovery_options(base_path).items()
    )
    return f"SELECT {columns}, {partition_column} FROM parquet.{quoted_path} WITH ({options})"


def create_or_replace_view(
    spark: SparkSession, database: str, name: str, query: str
) -> None:
    """Create or replace the view ``database.name``, creating the database if needed."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
    spark.sql(
        f"CREATE OR REPLACE VIEW {_quote_identifier(database)}.{_quote_identifier(name)} AS {query}"
    )
