"""Recursive file listing for any path the session can access.

Spark's file index holds the whole listing in memory and omits empty and hidden files, which operators need to see.
This module walks the folder with Hadoop's paginated listings instead and converts each page to a DataFrame.
The traversal (``FolderWalk.java``) runs in Spark's JVM, because Python would need several Py4J calls per file.
"""

from __future__ import annotations

from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from spendloom.model import DELIVERIES
from spendloom.sources.filesystem import get_hadoop_conf, java_class
from spendloom.sources.paging import ROWS_PER_PAGE, combine_pages
from spendloom.sources.scratch import ScratchSpace


def list_deliveries(
    spark: SparkSession,
    folder: str,
    scratch: ScratchSpace | None = None,
    page_rows: int = ROWS_PER_PAGE,
) -> DataFrame:
    """List files recursively with their relative ``file_name``, ``size_bytes`` and mtime as ``arrived_at``."""
    return combine_pages(_pages(spark, folder, page_rows), scratch)


def with_content_types(deliveries: DataFrame) -> DataFrame:
    """Return a manifest of ``file_name``, ``size_bytes`` and a ``content_type`` inferred from the file extension."""
    is_csv = r"file_name RLIKE r'(?i)\.csv\z'"
    return deliveries.selectExpr(
        "file_name",
        "size_bytes",
        f"IF({is_csv}, 'text/csv', 'application/octet-stream') AS content_type",
    )


def folder_digest(spark: SparkSession, folder: str) -> int:
    """Return a digest that changes when a file is added, replaced or removed. Runs no Spark job and writes nothing."""
    return _create_folder_walk(spark, folder).digest()


def _pages(spark: SparkSession, folder: str, page_rows: int) -> Iterator[DataFrame]:
    schema = getattr(spark._jvm, "org.apache.spark.sql.types.StructType").fromDDL(
        DELIVERIES.schema
    )
    walker = _create_folder_walk(spark, folder)
    page = walker.nextPage(page_rows)
    while True:
        yield DataFrame(spark._jsparkSession.createDataFrame(page, schema), spark)
        if (page := walker.nextPage(page_rows)).isEmpty():
            return


def _create_folder_walk(spark: SparkSession, folder: str) -> JavaObject:
    gateway = spark.sparkContext._gateway
    args = gateway.new_array(getattr(gateway.jvm, "java.lang.Object"), 2)
    args[0], args[1] = get_hadoop_conf(spark), getattr(
        gateway.jvm, "org.apache.hadoop.fs.Path"
    )(folder)
    return java_class(gateway, "FolderWalk").getConstructors()[0].newInstance(args)
