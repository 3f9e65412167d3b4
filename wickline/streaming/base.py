"""Base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wickline.sources.table import Partitioning, Table
from wickline.streaming.batches import MicroBatch


class StreamingJob(ABC):
    """Updates tables from a stream. The tables and checkpoint are stored under ``output``."""

    input_schema: StructType
    output_mode = "append"
    # Every append adds a folder, so the job's tables are compacted after this many batches.
    compact_every = 100

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark = spark
        self.output = output
        self._tables: list[Table] = []

    def table(self, name: str, partitioning: Partitioning | None = None) -> Table:
        """Return the output table ``name`` and register it for periodic compaction."""
        table = Table(self.spark, f"{self.output}/{name}", partitioning)
        self._tables.append(table)
        return table

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply streaming transformations, such as stateful operations, before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def apply(self, batch: MicroBatch) -> None:
        """Apply one micro-batch to the tables. Must be idempotent, as batches can be replayed."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current snapshot of the job's main output."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on ``stream_df``, resuming from the checkpoint if there is one.

        With a ``trigger_interval`` such as ``"1 minute"``, the job keeps running. Otherwise it
        processes all available data and stops.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            self.apply(MicroBatch(batch_df, f"stream {query_id}", batch_id))
            if (batch_id + 1) % self.compact_every == 0:
                for table in filter(Table.exists, self._tables):
                    table.compact()

        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.output}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(process_batch)
            .start()
        )
