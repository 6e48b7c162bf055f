"""Candle feed jobs: typed bars from candle file lines and the symbol comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.operators import bars as B
from candela.operators import series as S
from candela.session import materialize, new_run_dir, use_utc
from candela.sources.sinks import write_table
from candela.sources.tables import read_table

# Jobs of this module that take (spark, data_dir), for the command line.
JOBS = (
    "normalize_candle_files",
    "validate_candle_rows",
    "peak_high",
    "trough_low",
    "lowest_close_day",
    "price_extremes",
    "avg_close",
    "avg_high",
    "avg_low",
    "avg_lowest_close_by_day",
    "rank_by_peak",
    "rank_by_trough",
    "rank_by_avg_high",
    "rank_by_avg_low",
    "rank_by_lowest_close",
    "rank_days_by_lowest_close",
    "series_row_index",
    "candle_history_to_peak",
    "candle_closes_at_or_above_mean",
    "candle_avg_close_monthly",
    "candle_bars_at_min_close",
    "first_bars_per_symbol",
)


OHLC_OUT = ["symbol", "bar_start", "open", "high", "low", "close"]


def load_candle_bars(spark: SparkSession, data_dir: str, columns: list[str] | None = None,
                     keep_source_file: bool = False) -> DataFrame:
    """Typed candle bars, one per (symbol, bar_start), from the candle_rows table.

    Pass the value columns a job needs so the scan reads only their sources.
    """
    use_utc(spark)
    return B.candle_bars(read_table(spark, data_dir, "candle_rows"), columns=columns,
                         keep_source_file=keep_source_file)


def normalize_candle_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the typed candle bars table and return it as written."""
    out = out_dir or new_run_dir(spark, "normalize_candle_files")
    write_table(load_candle_bars(spark, data_dir), f"{out}/candle_bars")
    return spark.read.parquet(f"{out}/candle_bars")


def validate_candle_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine rejected candle lines with their reason; accepted lines go on unchanged.

    Writes <out>/quarantine (rejected lines) and <out>/accepted (the raw
    lines that passed, untouched) and returns the quarantine table.
    """
    use_utc(spark)
    out = out_dir or new_run_dir(spark, "validate_candle_rows")
    rows = read_table(spark, data_dir, "candle_rows")
    rejects = B.candle_line_rejects(rows)
    write_table(rejects, f"{out}/quarantine")
    quarantined = spark.read.parquet(f"{out}/quarantine")
    accepted = rows.join(quarantined.select("source_file", "line_no"), ["source_file", "line_no"], "left_anti")
    write_table(accepted, f"{out}/accepted")
    return quarantined


def peak_high(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, its highest high, one row per bar that reached it."""
    bars = load_candle_bars(spark, data_dir, ["high"])
    return S.rows_at_extreme(bars, "high", largest=True).select("symbol", F.col("high").alias("max_high"))


def trough_low(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, its lowest low, one row per bar that reached it."""
    bars = load_candle_bars(spark, data_dir, ["low"])
    return S.rows_at_extreme(bars, "low", largest=False).select("symbol", F.col("low").alias("min_low"))


def lowest_close_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, its lowest close and the day of month of each bar that closed there."""
    return S.lowest_close_days(load_candle_bars(spark, data_dir, ["close"]))


def price_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, whole-series max high, min low, max close and min close."""
    return S.series_extremes(load_candle_bars(spark, data_dir, ["high", "low", "close"]))


def avg_close(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.series_means(load_candle_bars(spark, data_dir, ["close"]), ["close"])


def avg_high(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.series_means(load_candle_bars(spark, data_dir, ["high"]), ["high"])


def avg_low(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.series_means(load_candle_bars(spark, data_dir, ["low"]), ["low"])


def avg_lowest_close_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-symbol lowest closes averaged across symbols by day of month (ties all count)."""
    return S.mean_lowest_close_by_day(S.lowest_close_days(load_candle_bars(spark, data_dir, ["close"])))


def rank_by_peak(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Top n peak rows: highest max_high first, ties by symbol."""
    peaks = peak_high(spark, data_dir)
    return S.top_n(peaks, [F.col("max_high").desc(), F.col("symbol").asc()], n) \
        .select("position", "symbol", "max_high")


def rank_by_trough(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Bottom n trough rows: lowest min_low first, ties by symbol."""
    troughs = trough_low(spark, data_dir)
    return S.top_n(troughs, [F.col("min_low").asc(), F.col("symbol").asc()], n) \
        .select("position", "symbol", "min_low")


def rank_by_avg_high(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The n symbols with the lowest mean high, ascending."""
    means = avg_high(spark, data_dir).where(F.col("avg_high").isNotNull())
    return S.top_n(means, [F.col("avg_high").asc(), F.col("symbol").asc()], n) \
        .select("position", "symbol", "avg_high")


def rank_by_avg_low(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The n symbols with the highest mean low, descending."""
    means = avg_low(spark, data_dir).where(F.col("avg_low").isNotNull())
    return S.top_n(means, [F.col("avg_low").desc(), F.col("symbol").asc()], n) \
        .select("position", "symbol", "avg_low")


def rank_by_lowest_close(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The n lowest per-symbol lowest closes with their day of month."""
    rows = lowest_close_day(spark, data_dir)
    return S.top_n(rows, [F.col("min_close").asc(), F.col("symbol").asc(), F.col("day").asc()], n) \
        .select("position", "symbol", "min_close", "day")


def rank_days_by_lowest_close(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Days of month by the average lowest close that fell on them, ascending."""
    days = avg_lowest_close_by_day(spark, data_dir)
    return S.top_n(days, [F.col("avg_min_close").asc(), F.col("day").asc()], n) \
        .select("position", "day", "avg_min_close")


def series_row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each candle bar's zero-based position in its series, oldest first."""
    bars = materialize(spark, load_candle_bars(spark, data_dir, ["close"]), "candle_bars")
    return S.series_ordinal(bars, newest_first=False).select("symbol", "bar_start", "close", "idx")


def candle_history_to_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, bars from the first through the first bar at the highest high."""
    bars = materialize(spark, load_candle_bars(spark, data_dir, list(B.OHLC)), "candle_bars")
    return S.history_to_extreme(bars, "high", largest=True).select(*OHLC_OUT)


def candle_closes_at_or_above_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, the bars closing at or above its exact mean close."""
    bars = load_candle_bars(spark, data_dir, ["close"])
    return S.at_or_above_mean(bars, "close").select("symbol", "bar_start", "close")


def candle_avg_close_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and calendar month, the exact mean close."""
    return S.monthly_means(load_candle_bars(spark, data_dir, ["close"]))


def candle_bars_at_min_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, the full bars at its lowest close (ties kept)."""
    bars = materialize(spark, load_candle_bars(spark, data_dir, list(B.OHLC)), "candle_bars")
    return S.rows_at_extreme(bars, "close", largest=False).select(*OHLC_OUT)


def first_bars_per_symbol(spark: SparkSession, data_dir: str,
                          start: str = "2021-01-01T00:00:00Z", n: int = 100) -> DataFrame:
    """Per symbol, the n earliest bars at or after `start`."""
    bars = (load_candle_bars(spark, data_dir, list(B.OHLC))
            .where(F.col("bar_start") >= F.lit(start).cast("timestamp")))
    return S.top_n_per_series(bars, [F.col("bar_start").asc()], n).select(*OHLC_OUT)
