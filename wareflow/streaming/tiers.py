"""A store of micro-batches that is read from few folders however many have arrived.

Every batch gets a folder of its own.  Each time ``fan_in`` folders of one tier are
complete, their rows are written once more as one folder of the next tier, so after
``n`` batches at most ``(fan_in - 1) * log(n)`` folders are read and each row has been
written ``log(n)`` times.  Which folders count follows from the number of the last
batch alone: a replayed batch rewrites its own folders, and nothing has to be listed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wareflow.session import remove_folder
from wareflow.sources.history import path_exists


def current_folders(last: int, fan_in: int) -> list[tuple[int, int]]:
    """Tier and number of the folders that together hold the batches 0 to ``last``."""
    found, tier, complete = [], 0, last + 1
    while complete:
        found += [(tier, number) for number in range(complete - complete % fan_in, complete)]
        tier, complete = tier + 1, complete // fan_in
    return found


class TieredStore:
    """Rows of a stream below ``path``, partitioned by ``partition``; ``tier`` and ``number`` can't be columns."""

    def __init__(self, spark: SparkSession, path: str, partition: str, fan_in: int = 8):
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2")
        self.spark, self.path, self.partition, self.fan_in = spark, path, partition, fan_in
        self._written: set[str] = set()
        self._merged: list[str] = []

    def _folder(self, tier: int, number: int) -> str:
        return f"{self.path}/tier={tier}/number={number}"

    def _write(self, rows: DataFrame, folder: str) -> None:
        rows.write.mode("overwrite").partitionBy(self.partition).parquet(folder)
        self._written.add(folder)

    def _read(self, folders: list[str], schema) -> DataFrame:
        """Rows of ``folders``; a batch without rows may have none."""
        present = [f for f in folders if path_exists(self.spark, f)]
        if not present:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self.path).parquet(*present).select(schema.names)

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Store the rows of a batch, and merge the tiers that it completes.

        Merged folders stay until the next batch, since this one may be replayed;
        then those that this store wrote itself are removed.
        """
        for folder in self._merged:
            remove_folder(self.spark, folder)
        self._merged = []
        self._write(rows, self._folder(0, batch_id))
        tier, complete = 1, batch_id + 1
        while complete % self.fan_in == 0:
            parts = [self._folder(tier - 1, n) for n in range(complete - self.fan_in, complete)]
            complete //= self.fan_in
            self._write(self._read(parts, rows.schema).hint("rebalance", self.partition), self._folder(tier, complete - 1))
            self._merged += [p for p in parts if p in self._written]
            tier += 1

    def read(self, last: int, schema) -> DataFrame:
        """All rows of the batches 0 to ``last``."""
        return self._read([self._folder(*f) for f in current_folders(last, self.fan_in)], schema)
