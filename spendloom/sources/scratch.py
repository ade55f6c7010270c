"""Intermediate tables in the cluster's shared checkpoint folder.

A materialized table survives executor loss, supports column pruning, and has size statistics that the planner checks
before broadcasting it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from spendloom.sources.filesystem import Folder, TemporaryFolder, escape_glob

DENSE_PARQUET = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}


def resolve_shared_folder(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``, or where that is unset the warehouse, if executors can share it."""
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return checkpoint_dir
    warehouse_dir = Folder(spark, spark.conf.get("spark.sql.warehouse.dir")).path
    if warehouse_dir.startswith("file:") and not spark.sparkContext.master.startswith(
        "local"
    ):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return warehouse_dir


class ScratchSpace:
    """A private temporary folder for intermediate tables, written with the given Parquet ``options``.

    When used as a context manager, it is removed on exit. Otherwise it is kept until the application ends, so
    DataFrames that read from it can be returned to the caller.
    """

    def __init__(
        self, spark: SparkSession, options: Mapping[str, str] | None = None
    ) -> None:
        self.spark, self._options = spark, options or {}
        self._folder = TemporaryFolder(spark, resolve_shared_folder(spark))

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()

    def new_path(self, prefix: str = "rows") -> str:
        """Return a unique path that does not exist yet."""
        return self._folder / f"{prefix}-{uuid.uuid4().hex}"

    def materialize(self, df: DataFrame) -> DataFrame:
        """Compute ``df`` once and return it with its lineage truncated."""
        return self.materialize_all([df])

    def materialize_all(self, dfs: Iterable[DataFrame]) -> DataFrame:
        """Append one or more DataFrames sequentially to a single table, keeping the query plan size constant."""
        path = self.new_path()
        for df in dfs:
            df.write.options(**self._options).parquet(path, mode="append")
        return self.spark.read.schema(df.schema).parquet(escape_glob(path))
