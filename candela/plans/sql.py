"""Ad-hoc SQL over bar tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql_over_bars(spark: SparkSession, bars: DataFrame, query: str, **tables: DataFrame) -> DataFrame:
    """Run Spark SQL where `{bars}` (and any other named `{table}`) refers to a DataFrame.

    Subqueries over the same series can be written per symbol, e.g.
    ``SELECT * FROM {bars} b WHERE b.high = (SELECT max(high) FROM {bars} x WHERE x.symbol = b.symbol)``;
    Catalyst decorrelates them into joins.
    """
    return spark.sql(query, bars=bars, **tables)
