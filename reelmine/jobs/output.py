"""Job result type and report writer."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class JobOutput:
    """A job's stored result and optional stored report."""

    rows: DataFrame
    report: DataFrame | None = None


def write_report(report: DataFrame, output: str) -> DataFrame:
    """Write summary metrics as CSV and read them back as a DataFrame."""
    path = f"{output}/report"
    report.write.csv(path, header=True)
    return report.sparkSession.read.csv(path, schema=report.schema, header=True)
