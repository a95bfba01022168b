"""Reader for external exchange rate files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eurotally.operators.grouping import summarize


def read_rates(spark: SparkSession, path: str) -> DataFrame:
    """Read ``currency``, ``rate_date`` and ``rate``, in units per EUR, from Parquet or a ``.csv`` file.

    Accepts long format with those columns, or the wide format that central banks publish: a date followed
    by one column per currency. Non-numeric rates, such as 'N/A', are dropped. Conflicting rates
    for the same currency and date raise an error.
    """
    raw_rates = (
        spark.read.csv(path, header=True)
        if path.lower().endswith(".csv")
        else spark.read.parquet(path)
    )
    if "currency" not in raw_rates.columns:
        currencies = [name.strip().upper() for name in raw_rates.columns[1:]]
        raw_rates = raw_rates.toDF("rate_date", *currencies).unpivot(
            "rate_date", None, "currency", "rate"
        )
    rates = raw_rates.selectExpr(
        "currency",
        "CAST(rate_date AS date) AS rate_date",
        "try_cast(rate AS double) AS rate",
    )
    conflict_error = (
        "raise_error(concat('Conflicting rates for ', currency, ' on ', rate_date))"
    )
    return summarize(
        rates.dropna(),
        ["currency", "rate_date"],
        f"if(min(rate) = max(rate), min(rate), {conflict_error}) AS rate",
    )
