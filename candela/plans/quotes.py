"""Quote feed jobs: staging, number conversion, typed bars and per-instrument analyses.

Quote bars carry idx, the bar's position in its instrument's history
counted from the newest bar (0), whatever the line order of the file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.operators import bars as B
from candela.operators import series as S
from candela.plans.sql import sql_over_bars
from candela.session import materialize, new_run_dir, use_utc
from candela.sources.files import scan_staged_quotes
from candela.sources.sinks import write_staged_quotes, write_table
from candela.sources.tables import read_table

# Jobs of this module that take (spark, data_dir), for the command line.
JOBS = (
    "stage_quote_files",
    "convert_quote_numbers",
    "stage_then_convert_quote_files",
    "query_quote_bars",
    "normalize_quote_files",
    "unified_bars",
    "bars_at_max_close",
    "bars_at_min_close",
    "bars_at_max_high",
    "bars_at_min_low",
    "history_to_peak",
    "history_to_trough",
    "closes_at_or_above_mean",
    "avg_close_all_time",
    "avg_close_monthly",
    "quote_price_extremes",
    "rank_instruments_by_peak",
    "recent_closes_above_mean",
    "recent_monthly_avg_close",
    "recent_history_to_peak",
    "recent_history_to_trough",
)


BAR_DETAIL = ["symbol", "bar_start", "idx", "open", "high", "low", "close", "change_text",
              "year", "month", "day"]


def load_quote_bars(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Typed quote bars with idx (newest first), one per (symbol, bar_start).

    Pass the value columns a job needs so the scan reads only their sources. The
    bars are written once, for jobs that read them from several branches.
    """
    return materialize(spark, _numbered_bars(spark, data_dir, columns), "quote_bars")


def _numbered_bars(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    use_utc(spark)
    return S.series_ordinal(B.quote_bars(read_table(spark, data_dir, "quote_rows"), columns), newest_first=True)


def _detail(df: DataFrame) -> DataFrame:
    return B.with_calendar(df).select(*BAR_DETAIL)


def stage_quote_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """First stage: one staged output per instrument; fails if the stage target exists."""
    use_utc(spark)
    out = out_dir or new_run_dir(spark, "stage_quote_files")
    staged = B.staged_quote_lines(read_table(spark, data_dir, "quote_rows"))
    write_staged_quotes(staged, f"{out}/staged", mode="errorifexists")
    return staged


def convert_quote_numbers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Second stage: locale price texts to decimals, overwriting the second-stage output."""
    use_utc(spark)
    out = out_dir or new_run_dir(spark, "convert_quote_numbers")
    converted = B.converted_quote_lines(B.staged_quote_lines(read_table(spark, data_dir, "quote_rows")))
    write_table(converted, f"{out}/converted", mode="overwrite", partition_by=["symbol"])
    return spark.read.schema(converted.schema).parquet(f"{out}/converted").select(*converted.columns)


def convert_staged_files(spark: SparkSession, staged_folder: str, out_dir: str) -> DataFrame:
    """Second stage over written first-stage files: read them back, convert, overwrite <out_dir>/converted."""
    use_utc(spark)
    converted = B.converted_quote_lines(scan_staged_quotes(spark, staged_folder))
    write_table(converted, f"{out_dir}/converted", mode="overwrite", partition_by=["symbol"])
    return spark.read.schema(converted.schema).parquet(f"{out_dir}/converted").select(*converted.columns)


def stage_then_convert_quote_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Both stages as one job: the second one computes from the files that the first one wrote.

    Stage one keeps a folder per instrument below <out_dir>/staged and fails if that exists.
    It is stored as Parquet, so null, empty and any other text comes back unchanged.
    """
    use_utc(spark)
    out = out_dir or new_run_dir(spark, "stage_then_convert_quote_files")
    staged = B.staged_quote_lines(read_table(spark, data_dir, "quote_rows"))
    write_table(staged.withColumn("instrument", F.col("symbol")).repartitionByRange("symbol", "idx"),
                f"{out}/staged", mode="errorifexists", partition_by=["instrument"])
    converted = B.converted_quote_lines(spark.read.schema(staged.schema).parquet(f"{out}/staged"))
    write_table(converted, f"{out}/converted")
    return spark.read.parquet(f"{out}/converted")


# Each instrument's worst fall from an earlier close, with the first peak and trough it has. The highest close
# so far comes from the months before and from the month itself, so no window holds more than a month of bars.
WORST_FALL_SQL = """
WITH closes AS (
  SELECT symbol, bar_start, close, date_trunc('month', bar_start) AS month,
         struct(close, -unix_micros(bar_start) AS earliest) AS top
  FROM bars WHERE close > 0),
months AS (
  SELECT symbol, month, max(max(top)) OVER (
           PARTITION BY symbol ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS top
  FROM closes GROUP BY symbol, month),
falls AS (
  SELECT symbol, bar_start, close, greatest(peak_of_month, top) AS peak
  FROM (SELECT symbol, month, bar_start, close,
               max(top) OVER (PARTITION BY symbol, month ORDER BY bar_start) AS peak_of_month FROM closes)
  JOIN months USING (symbol, month)),
worst AS (
  SELECT symbol, max(struct(1 - CAST(close AS DOUBLE) / CAST(peak.close AS DOUBLE) AS fall,
                            -unix_micros(bar_start) AS earliest, peak, bar_start, close)) AS w
  FROM falls GROUP BY symbol)
SELECT symbol, timestamp_micros(-w.peak.earliest) AS peak_start, w.peak.close AS peak_close,
       w.bar_start AS trough_start, w.close AS trough_close, w.fall AS drawdown
FROM worst
"""


def query_quote_bars(spark: SparkSession, data_dir: str, query: str = WORST_FALL_SQL) -> DataFrame:
    """Answer any SQL query over the normalized quote bars, a table that it names bars."""
    bars = _numbered_bars(spark, data_dir).select(*B.QUOTE_BAR_COLUMNS, "idx")
    text = query.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    return sql_over_bars(spark, bars, f"WITH bars AS (SELECT * FROM {{bars}}) SELECT * FROM ({text})")


def normalize_quote_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the typed quote bars table and return it as written."""
    out = out_dir or new_run_dir(spark, "normalize_quote_files")
    bars = _numbered_bars(spark, data_dir).select(*B.QUOTE_BAR_COLUMNS, "idx")
    write_table(bars, f"{out}/quote_bars")
    return spark.read.parquet(f"{out}/quote_bars")


def unified_bars(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one bars table holding both feeds, labelled candle or quote."""
    use_utc(spark)
    out = out_dir or new_run_dir(spark, "unified_bars")
    candles = B.candle_bars(read_table(spark, data_dir, "candle_rows"), columns=list(B.OHLC))
    quotes = B.quote_bars(read_table(spark, data_dir, "quote_rows"), list(B.OHLC))
    both = B.unified_bars(candles, quotes)
    write_table(both, f"{out}/bars", partition_by=["feed"])
    return spark.read.schema(both.schema).parquet(f"{out}/bars").select(*both.columns)


def bars_at_max_close(spark: SparkSession, data_dir: str) -> DataFrame:
    return _detail(S.rows_at_extreme(load_quote_bars(spark, data_dir), "close", largest=True))


def bars_at_min_close(spark: SparkSession, data_dir: str) -> DataFrame:
    return _detail(S.rows_at_extreme(load_quote_bars(spark, data_dir), "close", largest=False))


def bars_at_max_high(spark: SparkSession, data_dir: str) -> DataFrame:
    return _detail(S.rows_at_extreme(load_quote_bars(spark, data_dir), "high", largest=True))


def bars_at_min_low(spark: SparkSession, data_dir: str) -> DataFrame:
    return _detail(S.rows_at_extreme(load_quote_bars(spark, data_dir), "low", largest=False))


def history_to_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per instrument, its history through the first bar at the highest high."""
    return _detail(S.history_to_extreme(load_quote_bars(spark, data_dir), "high", largest=True))


def history_to_trough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per instrument, its history through the first bar at the lowest low."""
    return _detail(S.history_to_extreme(load_quote_bars(spark, data_dir), "low", largest=False))


def closes_at_or_above_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per instrument, the days closing at or above its exact mean close."""
    rows = S.at_or_above_mean(load_quote_bars(spark, data_dir, ["close"]), "close")
    return B.with_calendar(rows).select("symbol", "bar_start", "idx", "year", "month", "day", "close")


def avg_close_all_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.series_means(B.quote_bars(_rows(spark, data_dir), ["close"]), ["close"])


def avg_close_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.monthly_means(B.quote_bars(_rows(spark, data_dir), ["close"]))


def quote_price_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.series_extremes(B.quote_bars(_rows(spark, data_dir), ["high", "low", "close"]))


def rank_instruments_by_peak(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Instruments by their highest high, top n."""
    peaks = (B.quote_bars(_rows(spark, data_dir), ["high"]).groupBy("symbol")
             .agg(F.max("high").alias("max_high")).where(F.col("max_high").isNotNull()))
    return S.top_n(peaks, [F.col("max_high").desc(), F.col("symbol").asc()], n) \
        .select("position", "symbol", "max_high")


def recent_closes_above_mean(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Per instrument, the n most recent days closing at or above its mean close."""
    rows = S.at_or_above_mean(load_quote_bars(spark, data_dir, ["close"]), "close")
    return S.top_n_per_series(rows, [F.col("bar_start").desc()], n) \
        .select("symbol", "position", "bar_start", "idx", "close")


def recent_monthly_avg_close(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Per instrument, the mean close of its n most recent calendar months, newest first."""
    months = S.monthly_means(B.quote_bars(_rows(spark, data_dir), ["close"]))
    return S.top_n_per_series(months, [F.col("year").desc(), F.col("month").desc()], n) \
        .select("symbol", "position", "year", "month", "avg_close")


def recent_history_to_peak(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Per instrument, the n bars up to and including the first highest high, newest first."""
    bars = materialize(spark, B.quote_bars(_rows(spark, data_dir), ["high", "close"]), "quote_bars")
    rows = S.history_to_extreme(bars, "high", largest=True)
    return S.top_n_per_series(rows, [F.col("bar_start").desc()], n) \
        .select("symbol", "position", "bar_start", "high", "close")


def recent_history_to_trough(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Per instrument, the n bars up to and including the first lowest low, newest first."""
    bars = materialize(spark, B.quote_bars(_rows(spark, data_dir), ["low", "close"]), "quote_bars")
    rows = S.history_to_extreme(bars, "low", largest=False)
    return S.top_n_per_series(rows, [F.col("bar_start").desc()], n) \
        .select("symbol", "position", "bar_start", "low", "close")


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "quote_rows")
