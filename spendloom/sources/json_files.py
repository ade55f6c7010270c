"""Read and write the report as JSON Lines, the format the dashboard consumes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendloom.model import AUDIT_COLUMNS, REPORT, REPORT_VALUES, Table
from spendloom.sources.filesystem import escape_glob

REPORT_JSON = Table(
    "report_json",
    {**REPORT_VALUES, **dict.fromkeys(["date", *AUDIT_COLUMNS], "string")},
    key=REPORT.key,
)


def write_report_json(report: DataFrame, folder: str) -> None:
    """Write the report to a new folder, including null fields. Timestamps are ISO 8601 in UTC."""
    report.selectExpr(*REPORT_JSON.columns).write.option("timeZone", "UTC").json(
        folder,
        ignoreNullFields=False,
        dateFormat="yyyy-MM-dd'T00:00:00'",
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss",
    )


def read_report_json(spark: SparkSession, folder: str) -> DataFrame:
    """Read an exported report, leaving dates and timestamps as strings."""
    return spark.read.schema(REPORT_JSON.schema).json(
        escape_glob(folder), mode="FAILFAST"
    )
