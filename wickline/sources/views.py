"""Expose published tables as catalog views for SQL users and dashboards."""

from pyspark.sql import SparkSession

from wickline.sources.files import FileSystem
from wickline.sources.table import Table


def register_views(spark: SparkSession, folder: str, database: str) -> list[str]:
    """Register views in ``database`` for each Parquet table directly under ``folder``.

    Returns the view names. Only needs to run once: any later write to a table updates its views.
    """
    tables = [
        Table(spark, f"{folder}/{name}")
        for name in FileSystem(spark, folder).names(folder)
    ]
    return [
        f"{database}.{name}"
        for table in tables
        if table.exists() and table.stored_format() == Table.FORMAT
        for name in table.show_in(database)
    ]
