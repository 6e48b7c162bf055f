"""Jobs over whole folders of price files: what each file is worth, and refreshing it from downloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.functions.parse import exact_mean
from candela.operators import audit as A
from candela.operators import bars as B
from candela.operators.series import series_ordinal
from candela.plans.catalog import HISTORY_PERIOD, HISTORY_START, bars_of_downloads, latest_downloads, select_new_pairs
from candela.session import new_run_dir, use_utc
from candela.sources.files import scan_candle_csv, scan_quote_csv
from candela.sources.sinks import candle_texts, write_line_files
from candela.sources.tables import leave_mark, path_exists, read_table

# Jobs of this module that take (spark, data_dir), for the command line.
JOBS = (
    "audit_price_files",
    "compare_refreshed_candle_files",
)

_SAME_NAMES = {c: c for c in B.CANDLE_FILE_COLUMNS}


def audit_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per candle and quote file, how many lines become bars, which are lost and why, and what the bars lack."""
    use_utc(spark)
    candles = A.audit_lines(A.candle_price_lines(read_table(spark, data_dir, "candle_rows")))
    quotes = A.audit_lines(A.quote_price_lines(read_table(spark, data_dir, "quote_rows")))
    return candles.select(F.lit("candle").alias("feed"), "*").unionByName(quotes.select(F.lit("quote").alias("feed"), "*"))


def refresh_candle_files(bars: DataFrame, symbols: DataFrame, folder: str) -> None:
    """Replace the files <symbol_id>.csv of the given symbols by their bars, oldest first; other files stay.

    A symbol without bars gets a file without bars: one line of empty fields below the header.
    """
    lines = bars.select("symbol_id", F.unix_micros("bar_start").alias("line_no"), *candle_texts())
    rows = symbols.select("symbol_id").distinct().join(lines, "symbol_id", "left")
    write_line_files(rows.withColumn("source_file", F.concat("symbol_id", F.lit(B.FILE_SUFFIX))), folder, _SAME_NAMES)


def compare_candle_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per candle file with bars: their number, first and last time, extremes and exact means."""
    bars = B.bars_of_each_file(scan_candle_csv(spark, folder), ["high", "low", "close"])
    return bars.groupBy("source_file").agg(
        F.count("*").alias("bars"), F.min("bar_start").alias("first_bar"), F.max("bar_start").alias("last_bar"),
        F.max("high").alias("max_high"), F.min("low").alias("min_low"), F.min("close").alias("min_close"),
        *[exact_mean(c).alias(f"avg_{c}") for c in ("high", "low", "close")])


def compare_refreshed_candle_files(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                   start: str = HISTORY_START, period: str = HISTORY_PERIOD) -> DataFrame:
    """Write new downloads into the folder of candle files, read every file back and compare all of them.

    The folder is <out_dir>/candles. If it isn't there yet, it begins with the files of the candle_rows table.
    `refreshed` marks the files that this run wrote. A run that is repeated writes the same files again.
    """
    use_utc(spark)
    folder = f"{out_dir or new_run_dir(spark, 'compare_refreshed_candle_files')}/candles"
    if not path_exists(spark, f"{folder}/_begun"):
        write_line_files(read_table(spark, data_dir, "candle_rows"), folder, _SAME_NAMES)
        leave_mark(spark, f"{folder}/_begun")
    responses = read_table(spark, data_dir, "history_responses")
    latest = latest_downloads(spark, responses, select_new_pairs(spark, data_dir), period)
    refresh_candle_files(bars_of_downloads(responses, latest, start), latest, folder)
    written = latest.select(F.concat("symbol_id", F.lit(B.FILE_SUFFIX)).alias("source_file"), F.lit(True).alias("refreshed"))
    compared = compare_candle_files(spark, folder).join(written, "source_file", "left")
    return compared.select("source_file", F.coalesce("refreshed", F.lit(False)).alias("refreshed"),
                           *[c for c in compared.columns if c not in ("source_file", "refreshed")])


def bars_of_quote_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Typed bars of a folder of Spanish-locale quote CSV files, numbered from the newest."""
    use_utc(spark)
    bars = series_ordinal(B.quote_bars(scan_quote_csv(spark, folder)), newest_first=True)
    return bars.select(*B.QUOTE_BAR_COLUMNS, "idx")
