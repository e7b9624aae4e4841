"""Keyed tables that grow by batches and are merged when they are read.

Each batch writes only its own rows, already merged with each other, to a
folder ``batch=N``; readers merge the rows of all batches. The cost of a write
therefore follows the size of the batch, not of the table. Now and then the
batches so far are merged into a folder ``merged=N``, so that readers open few
files. A batch that is replayed after a failure rewrites its own folder, which
is what makes it count once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from episcope.sources.sinks import committed, write_parquet


@dataclass(frozen=True)
class BatchTable:
    """The columns of a table and the rule that merges its rows.

    ``merge`` takes and returns rows of ``schema``. It must give the same
    result whether rows are merged at once or in groups first, as sums and
    maxima per key do.
    """

    schema: T.StructType
    merge: Callable[[DataFrame], DataFrame]
    merge_every: int = 100

    def add(self, rows: DataFrame, root: str, batch: int) -> None:
        """Write the rows of one batch, replacing an earlier attempt at it."""
        write_parquet(self._merged(rows), f"{root}/batch={batch}")
        if (batch + 1) % self.merge_every == 0:
            write_parquet(self.read(rows.sparkSession, root, batch), f"{root}/merged={batch}")

    def since(self, spark: SparkSession, root: str, first: int) -> DataFrame:
        """The rows of the batches from ``first`` on, not merged with each other."""
        return self._rows(spark, [f"{root}/batch={n}" for n in committed(spark, root, "batch") if n >= first])

    def parts(self, spark: SparkSession, root: str, last: int | None = None) -> DataFrame:
        """The rows of all batches, or of those up to ``last``, not yet merged with each other."""
        return self._rows(spark, self._folders(spark, root, last))

    def read(self, spark: SparkSession, root: str, last: int | None = None) -> DataFrame:
        """The table after all batches, or after batch ``last``; empty before the first.

        Rows that are all in one folder are merged already.
        """
        folders = self._folders(spark, root, last)
        rows = self._rows(spark, folders)
        return self._merged(rows) if len(folders) > 1 else rows

    def next_batch(self, spark: SparkSession, root: str) -> int:
        return max(committed(spark, root, "batch"), default=-1) + 1

    def _folders(self, spark: SparkSession, root: str, last: int | None) -> list[str]:
        """The newest merged folder, and the batches after it."""
        batches, merged = (
            [n for n in committed(spark, root, kind) if last is None or n <= last] for kind in ("batch", "merged"))
        folders = [f"{root}/merged={n}" for n in merged[-1:]]
        return folders + [f"{root}/batch={n}" for n in batches if not merged or n > merged[-1]]

    def _rows(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        return spark.read.schema(self.schema).parquet(*folders) if folders else spark.createDataFrame([], self.schema)

    def _merged(self, rows: DataFrame) -> DataFrame:
        names = self.schema.fieldNames()
        return self.merge(rows.select(*names)).select(*names)
