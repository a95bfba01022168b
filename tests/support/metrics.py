"""Helpers for reading Spark query execution metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame


def count_scanned_rows(df: DataFrame, folder: str) -> int:
    """Execute ``df`` and count the rows scanned from Parquet files under ``folder``. AQE must be disabled."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    return sum(
        scan.metrics().apply("numOutputRows").value()
        for scan in scans
        if scan.nodeName().startswith("Scan parquet")
        and folder in scan.relation().location().rootPaths().toString()
    )
