"""A CSV staging area with lossless round trips."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession

from wickline.functions.utc import utc_date
from wickline.sources.table import Table

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "timeZone": "UTC",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Gzip files are not splittable and are each read by a single task, so cap the rows per file.
_ROWS_PER_FILE = 1_000_000


class CsvStage(Table):
    """A table stored as CSV files, each with one header line.

    ``replace`` overwrites the entire previous export. ``read`` maps fields by position to the
    exported schema and fails on malformed records. Empty strings are read back as null.
    Timestamp columns listed in ``date_only`` are written as dates.
    """

    FORMAT = "csv"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        compressed: bool = False,
        date_only: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path)
        self._compression = "gzip" if compressed else "none"
        self._date_only = date_only

    def _reader(self) -> DataFrameReader:
        return self.spark.read.options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        export_df = df.withColumns({name: utc_date(name) for name in self._date_only})
        return export_df.write.options(
            **_CSV_OPTIONS,
            timestampFormat=_TIMESTAMP_FORMAT,
            emptyValue="",
            compression=self._compression,
            maxRecordsPerFile=_ROWS_PER_FILE,
        )
