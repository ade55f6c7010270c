"""Helpers for operators that compute results on narrow projections and then join them back to the texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.sources.scratch import ScratchSpace

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


class Steps(ScratchSpace):
    """Scratch space that cleans up a step's shuffle files as soon as its output is materialized."""

    def __init__(self, spark: SparkSession, batch_bytes: int | None = None) -> None:
        """``batch_bytes`` limits the size of each Arrow batch passed to a Python UDF."""
        super().__init__(spark)
        self._settings = {
            _SHUFFLE_CLEANUP_CONF: "true",
            **({_ARROW_BATCH_BYTES_CONF: str(batch_bytes)} if batch_bytes else {}),
        }

    def materialize(self, df: DataFrame) -> DataFrame:
        previous_settings = self._configure(self._settings)
        try:
            return super().materialize(df)
        finally:
            self._configure(previous_settings)

    def _configure(self, settings: dict[str, str]) -> dict[str, str]:
        previous_settings = {key: self.spark.conf.get(key) for key in settings}
        for key, value in settings.items():
            self.spark.conf.set(key, value)
        return previous_settings


def document_key() -> Column:
    """Build a non-null join key that distinguishes texts with the same id and sorts by id, nulls last.

    Duplicate texts with different ids get different keys. All rows with the same id and text share one key.
    """
    doc_id = F.col("doc_id")
    return F.struct(
        doc_id.isNull().alias("anonymous"),
        doc_id.alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def prepare_lookup_table(lookup_df: DataFrame) -> DataFrame:
    """Prepare a materialized lookup table for joining to the texts without a sort-merge join.

    Spark broadcasts it if it is within the session's broadcast threshold; otherwise it gets a shuffle hash join hint.
    """
    broadcast_threshold = (
        lookup_df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    size_bytes = lookup_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        lookup_df
        if size_bytes <= broadcast_threshold
        else lookup_df.hint("shuffle_hash")
    )


def hash_sample(df: DataFrame, hash_col: Column, limit: int) -> DataFrame:
    """Return the ``limit`` rows with the smallest ``hash_col``, a 64-bit hash.

    Rows that are very unlikely to qualify are filtered out first, so that every task need not send ``limit`` rows
    to be merged.
    """
    fraction = (2 * limit + 100) / max(df.count(), 1)
    candidates = (
        df.filter(hash_col < int((2 * fraction - 1) * 2**63)) if fraction < 1 else df
    )
    return candidates.orderBy(hash_col).limit(limit)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
