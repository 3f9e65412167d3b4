"""Exactly-once micro-batch writes to published tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from wickline.sources.table import Table


@dataclass(frozen=True)
class MicroBatch:
    """A single micro-batch. After a failure, Spark replays it with the same number and rows.

    To make a write idempotent, check ``is_in`` first and commit ``marks`` along with the data.
    """

    rows: DataFrame
    stream_id: str
    number: int

    @property
    def marks(self) -> dict[str, int]:
        """The progress marker (stream id to batch number) to commit with this batch's writes."""
        return {self.stream_id: self.number}

    def is_in(self, table: Table) -> bool:
        """Return whether this batch has already been committed to ``table``."""
        last_batch_id = table.mark(self.stream_id)
        return last_batch_id is not None and last_batch_id >= self.number

    def append(self, table: Table, df: DataFrame) -> None:
        """Idempotently append ``df`` to ``table``, skipping the write if ``df`` is empty."""
        if not self.is_in(table) and not df.isEmpty():
            table.append(df, marks=self.marks)

    def accumulate(
        self,
        table: Table,
        partials_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Idempotently merge partial aggregates into the affected partitions using ``merge_fn``."""
        if self.is_in(table):
            return
        affected_partitions = table.partitions_of(partials_df)
        if affected_partitions:
            merged_df = merge_fn(
                table.read(affected_partitions).unionByName(partials_df)
            )
            table.rewrite(affected_partitions, merged_df, marks=self.marks)
