"""Scopes that define what a build overwrites: entire tables or only the rows of selected pairs."""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame

from wickline.schemas import PAIR_COL
from wickline.sources.partitioning import Partitioning
from wickline.sources.table import Table


@dataclass(frozen=True)
class FullScope:
    """Scope covering entire tables. Missing tables are created with ``partitioning``."""

    partitioning: Partitioning | None = None

    def read(self, table: Table) -> DataFrame:
        """Read all rows of ``table``."""
        return table.read()

    def replace(
        self, table: Table, df: DataFrame, properties: dict | None = None
    ) -> None:
        """Overwrite all rows of ``table`` with ``df``."""
        Table(table.spark, table.path, self.partitioning).replace(
            df, properties=properties
        )


@dataclass(frozen=True)
class PairScope:
    """Scope covering distinct ``pairs``, stored in ``partitions`` of tables partitioned by pair."""

    pairs: DataFrame
    partitioning: Partitioning
    partitions: set[str]

    @classmethod
    def of(cls, pairs: DataFrame, table: Table) -> Self:
        """Create a scope for ``pairs`` that applies to any table partitioned like ``table``."""
        return cls(pairs, table.partitioning(), table.partitions_of(pairs))

    def _stored(self, table: Table) -> DataFrame:
        table_partitioning = table.partitioning()
        if (
            not table_partitioning
            or replace(table_partitioning, unless=None) != self.partitioning
        ):
            raise ValueError(f"{table.path} is not partitioned as {self.partitioning}")
        return table.read(self.partitions)

    def read(self, table: Table) -> DataFrame:
        """Read the in-scope rows of ``table``."""
        return self._stored(table).join(self.pairs, PAIR_COL, "left_semi")

    def replace(
        self, table: Table, df: DataFrame, properties: dict | None = None
    ) -> None:
        """Overwrite the in-scope rows of ``table`` with ``df``."""
        out_of_scope_rows = self._stored(table).join(self.pairs, PAIR_COL, "left_anti")
        table.rewrite(
            self.partitions, out_of_scope_rows.unionByName(df), properties=properties
        )


Scope = FullScope | PairScope
FULL_SCOPE = FullScope()
