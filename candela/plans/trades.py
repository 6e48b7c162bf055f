"""Trade feed jobs: de-duplication and bars at a chosen period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.functions.parse import exact_mean
from candela.operators import series as S
from candela.operators import trades as T
from candela.session import new_run_dir, use_utc
from candela.sources.sinks import write_table
from candela.sources.tables import read_table

# Jobs of this module that take (spark, data_dir), for the command line.
JOBS = (
    "dedupe_trade_ticks",
    "daily_bars_from_trades",
    "hourly_bars_from_trades",
    "monthly_bars_from_trades",
    "bars_at_period",
    "rank_peaks_from_trades",
    "rank_troughs_from_trades",
    "avg_daily_close_from_trades",
    "avg_lowest_close_by_day_from_trades",
)



# What bars are made of.
BAR_SOURCES = ("trade_id", "symbol_id", "ts", "price", "size")


def load_trades(spark: SparkSession, data_dir: str, columns: tuple[str, ...] = T.TRADE_COLUMNS) -> DataFrame:
    """Trades with each trade_id once (the earliest delivery)."""
    use_utc(spark)
    return T.distinct_trades(read_table(spark, data_dir, "trade_ticks"), columns)


def dedupe_trade_ticks(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the de-duplicated trades table and return it as written."""
    out = out_dir or new_run_dir(spark, "dedupe_trade_ticks")
    write_table(load_trades(spark, data_dir).select(*T.TRADE_COLUMNS), f"{out}/trades")
    return spark.read.parquet(f"{out}/trades")


def bars(spark: SparkSession, data_dir: str, period: str = "1DAY") -> DataFrame:
    """Bars per symbol_id at `period`, such as 5MIN or 1DAY, from de-duplicated trades."""
    return T.bars_from_trades(load_trades(spark, data_dir, BAR_SOURCES), period)


def bars_at_period(spark: SparkSession, data_dir: str,
                   periods: Sequence[str] = ("5MIN", "4HRS", "7DAY", "3MTH")) -> DataFrame:
    """Bars at each of the named periods, labelled period_id; trades are de-duplicated once."""
    for period in periods:
        T.parse_period(period)
    return T.bars_at_periods(load_trades(spark, data_dir, BAR_SOURCES), periods)


def daily_bars_from_trades(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the daily bars table and return it as written."""
    out = out_dir or new_run_dir(spark, "daily_bars_from_trades")
    write_table(bars(spark, data_dir, "1DAY"), f"{out}/bars")
    return spark.read.parquet(f"{out}/bars")


def hourly_bars_from_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return bars(spark, data_dir, "1HRS")


def monthly_bars_from_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return bars(spark, data_dir, "1MTH")


def rank_peaks_from_trades(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Symbols by highest daily high (one row per daily bar at it), top n."""
    peaks = S.rows_at_extreme(bars(spark, data_dir), "high", largest=True, key="symbol_id")
    return S.top_n(peaks.select("symbol_id", F.col("high").alias("max_high")),
                   [F.col("max_high").desc(), F.col("symbol_id").asc()], n) \
        .select("position", "symbol_id", "max_high")


def rank_troughs_from_trades(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Symbols by lowest daily low (one row per daily bar at it), bottom n."""
    troughs = S.rows_at_extreme(bars(spark, data_dir), "low", largest=False, key="symbol_id")
    return S.top_n(troughs.select("symbol_id", F.col("low").alias("min_low")),
                   [F.col("min_low").asc(), F.col("symbol_id").asc()], n) \
        .select("position", "symbol_id", "min_low")


def avg_daily_close_from_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol_id, the exact mean of its daily closes."""
    return bars(spark, data_dir).groupBy("symbol_id").agg(exact_mean("close").alias("avg_close"))


def avg_lowest_close_by_day_from_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars from trades, each symbol's lowest daily closes, averaged by day of month."""
    daily = bars(spark, data_dir)
    lowest = S.lowest_close_days(daily, key="symbol_id")
    return S.mean_lowest_close_by_day(lowest)
