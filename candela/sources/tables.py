"""Parquet tables as the feeds deliver them (raw text, nothing cleaned)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The raw tables the jobs consume, by name; each is stored as <dir>/<name>.parquet.
RAW_TABLES = (
    "exchanges",
    "symbol_catalog",
    "trade_ticks",
    "candle_rows",
    "quote_rows",
    "history_responses",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table. Projections and filters of callers reach the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))


def _hadoop(spark: SparkSession, path: str) -> tuple:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop(spark, path)
    return fs.exists(hpath)


def leave_mark(spark: SparkSession, path: str) -> None:
    """Create an empty file that tells later runs that a step is complete."""
    fs, hpath = _hadoop(spark, path)
    fs.createNewFile(hpath)


def stream_source(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """(folder, file glob) from which to stream a table.

    A table stored as a folder of part files is streamed from that folder; a
    table stored as one file is streamed from its parent folder, filtered to it.
    """
    path = table_path(data_dir, name)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return path, "*.parquet"
    return data_dir.rstrip("/"), f"{name}.parquet"
