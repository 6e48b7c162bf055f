"""End-to-end reports: several comparisons stacked into one labelled result.

Reports that derive many results from one bars table write that table once
(materialized in the shared folder) so each result reads it instead of
re-running the normalization, and a lost executor does not recompute it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.operators import bars as B
from candela.operators import series as S
from candela.plans.candles import load_candle_bars
from candela.plans.catalog import (
    HISTORY_PERIOD,
    HISTORY_START,
    candles_of_pairs,
    download_selected_history,
    select_new_pairs,
    selected_history,
)
from candela.plans.quotes import load_quote_bars
from candela.session import materialize, new_run_dir, use_utc
from candela.sources.files import scan_candle_csv

# Jobs of this module that take (spark, data_dir), for the command line.
JOBS = (
    "symbol_extremes_report",
    "symbol_averages_report",
    "candle_report",
    "downloaded_candles_report",
    "quote_report",
)


SYMBOL_REPORT_COLUMNS = ["result", "position", "symbol", "day", "value"]


def _stack(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def _part(df: DataFrame, result: str, value: str, position: str | None = "position",
          symbol: str | None = "symbol", day: str | None = None) -> DataFrame:
    return df.select(
        F.lit(result).alias("result"),
        (F.col(position) if position else F.lit(None)).cast("int").alias("position"),
        (F.col(symbol) if symbol else F.lit(None)).cast("string").alias("symbol"),
        (F.col(day) if day else F.lit(None)).cast("int").alias("day"),
        F.col(value).cast("double").alias("value"))


def extremes_parts(bars: DataFrame, n: int = 20) -> list[DataFrame]:
    """Top peaks, bottom troughs and every symbol's mean close."""
    peaks = S.rows_at_extreme(bars, "high", largest=True).select("symbol", F.col("high").alias("v"))
    troughs = S.rows_at_extreme(bars, "low", largest=False).select("symbol", F.col("low").alias("v"))
    means = S.series_means(bars, ["close"])
    return [
        _part(S.top_n(peaks, [F.col("v").desc(), F.col("symbol").asc()], n), "peak", "v"),
        _part(S.top_n(troughs, [F.col("v").asc(), F.col("symbol").asc()], n), "trough", "v"),
        _part(means, "avg_close", "avg_close", position=None),
    ]


def averages_parts(bars: DataFrame, n: int = 20) -> list[DataFrame]:
    """Lowest mean highs, highest mean lows, lowest closes and their day-of-month averages."""
    means = S.series_means(bars, ["high", "low"])
    highs = means.where(F.col("avg_high").isNotNull())
    lows = means.where(F.col("avg_low").isNotNull())
    lowest = S.lowest_close_days(bars)
    by_day = S.mean_lowest_close_by_day(lowest)
    return [
        _part(S.top_n(highs, [F.col("avg_high").asc(), F.col("symbol").asc()], n), "avg_high", "avg_high"),
        _part(S.top_n(lows, [F.col("avg_low").desc(), F.col("symbol").asc()], n), "avg_low", "avg_low"),
        _part(S.top_n(lowest, [F.col("min_close").asc(), F.col("symbol").asc(), F.col("day").asc()], n),
              "lowest_close", "min_close", day="day"),
        _part(S.top_n(by_day, [F.col("avg_min_close").asc(), F.col("day").asc()], n),
              "day_avg", "avg_min_close", symbol=None, day="day"),
    ]


def symbol_extremes_report(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """First comparison run: top peaks, bottom troughs, every symbol's mean close."""
    bars = materialize(spark, load_candle_bars(spark, data_dir, list(B.OHLC)), "candle_bars")
    return _stack(extremes_parts(bars, n)).select("result", "position", "symbol", "value")


def symbol_averages_report(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Second comparison run: mean highs, mean lows, lowest closes and day averages."""
    bars = materialize(spark, load_candle_bars(spark, data_dir, list(B.OHLC)), "candle_bars")
    return _stack(averages_parts(bars, n)).select(*SYMBOL_REPORT_COLUMNS)


def report_bars(spark: SparkSession, data_dir: str, start: str = HISTORY_START, limit: int | None = None,
                period: str = HISTORY_PERIOD, **selection) -> DataFrame:
    """Bars of the selected new pairs, bounded in time and count.

    A pair's latest valid download of `period` wins (bounded by `start` and its
    request limit); a pair whose download has no bars, or that has none, falls back
    to its candle file, which holds daily bars. `limit` keeps each pair's earliest
    bars, all by default. `selection` takes the venues, year and quotes of select_new_pairs.
    """
    use_utc(spark)
    chosen = materialize(spark, select_new_pairs(spark, data_dir, **selection), "new_pairs")
    downloaded = (materialize(spark, selected_history(spark, data_dir, start, period, chosen), "downloads")
                  .select(F.regexp_replace("symbol_id", "^BINANCE_SPOT_", "").alias("symbol"),
                          "bar_start", *B.OHLC))
    fallback = downloaded.limit(0)
    if period == HISTORY_PERIOD:
        files = candles_of_pairs(spark, data_dir, chosen) \
            .where(F.col("bar_start") >= F.lit(start).cast("timestamp")).select("symbol", "bar_start", *B.OHLC)
        fallback = S.join_per_series(files, downloaded.select("symbol").distinct(), "symbol", "left_anti")
    bars = downloaded.unionByName(fallback)
    return bars if limit is None else S.top_n_per_series(bars, [F.col("bar_start").asc()], limit).select(*bars.columns)


def candle_report(spark: SparkSession, data_dir: str, n: int = 20, start: str = HISTORY_START,
                  limit: int | None = None, period: str = HISTORY_PERIOD, **selection) -> DataFrame:
    """Candle comparison end to end: pick new pairs, bound their history, seven comparisons.

    The settings are those of report_bars; `n` cuts the ranked comparisons.
    """
    bars = materialize(spark, report_bars(spark, data_dir, start, limit, period, **selection), "report_bars")
    return _stack([*extremes_parts(bars, n), *averages_parts(bars, n)]).select(*SYMBOL_REPORT_COLUMNS)


def downloaded_candles_report(spark: SparkSession, data_dir: str, out_dir: str | None = None, n: int = 20) -> DataFrame:
    """Candle comparison from files: write each selected pair's download as CSV, read the files back, compare.

    The files stay in <out>/candles, so the comparison can be repeated without the downloads.
    """
    out = out_dir or new_run_dir(spark, "downloaded_candles_report")
    download_selected_history(spark, data_dir, out_dir=out)
    bars = B.candle_bars(scan_candle_csv(spark, f"{out}/candles"), columns=list(B.OHLC))
    bars = materialize(spark, bars, "candle_bars")
    return _stack([*extremes_parts(bars, n), *averages_parts(bars, n)]).select(*SYMBOL_REPORT_COLUMNS)


# Column types of the stacked quote report; each part fills the columns it has.
QUOTE_REPORT_TYPES = {
    "result": "string", "symbol": "string", "position": "int", "bar_start": "timestamp",
    "idx": "bigint", "year": "int", "month": "int", "day": "int",
    "open": "decimal(18,8)", "high": "decimal(18,8)", "low": "decimal(18,8)",
    "close": "decimal(18,8)", "change_text": "string", "value": "double",
}


def _conform(df: DataFrame) -> DataFrame:
    """All report columns in order and type; columns a part lacks are null."""
    return df.select(*[(F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c)
                       for c, t in QUOTE_REPORT_TYPES.items()])


def _quote_rows(df: DataFrame, result: str, n: int) -> DataFrame:
    """Bars of one result, newest first (ascending idx), cut to n per instrument."""
    cut = S.top_n_per_series(B.with_calendar(df), [F.col("idx").asc()], n)
    return _conform(cut.withColumn("result", F.lit(result)))


def quote_report(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Quote analysis end to end: nine result tables per instrument, each cut to n rows.

    Bar results (rows at the four extremes, history to peak and to trough,
    closes at or above the mean) list bars newest first; avg_close has one
    row per instrument; avg_close_monthly lists the newest n months.
    """
    bars = load_quote_bars(spark, data_dir)
    mean = S.series_means(bars, ["close"]).select(
        F.lit("avg_close").alias("result"), "symbol", F.lit(1).alias("position"),
        F.col("avg_close").alias("value"))
    monthly = S.top_n_per_series(S.monthly_means(bars), [F.col("year").desc(), F.col("month").desc()], n) \
        .select(F.lit("avg_close_monthly").alias("result"), "symbol", "position", "year", "month",
                F.col("avg_close").alias("value"))
    return _stack([
        _quote_rows(S.rows_at_extreme(bars, "close", True), "max_close", n),
        _quote_rows(S.rows_at_extreme(bars, "close", False), "min_close", n),
        _quote_rows(S.rows_at_extreme(bars, "high", True), "max_high", n),
        _quote_rows(S.rows_at_extreme(bars, "low", False), "min_low", n),
        _quote_rows(S.history_to_extreme(bars, "high", True), "history_to_peak", n),
        _quote_rows(S.history_to_extreme(bars, "low", False), "history_to_trough", n),
        _conform(mean),
        _conform(monthly),
        _quote_rows(S.at_or_above_mean(bars, "close"), "closes_at_or_above_mean", n),
    ])
