"""Catalog and acquisition jobs: export, pair selection, saved downloads, history merge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.functions.parse import exact_mean, strip_affixes
from candela.operators import catalog as C
from candela.operators import history as H
from candela.operators.bars import CANDLE_PREFIX, FILE_SUFFIX, candle_bars
from candela.operators.series import join_per_series, performance_by_age
from candela.session import materialize, new_run_dir, use_utc
from candela.sources.files import scan_catalog_json, scan_history_json
from candela.sources.sinks import (save_catalog_responses, save_history_responses, write_candle_files,
                                   write_catalog_export, write_table)
from candela.sources.tables import read_table

# Jobs of this module that take (spark, data_dir), for the command line.
JOBS = (
    "export_symbol_catalog",
    "select_new_pairs",
    "pairs_by_base",
    "catalog_incomplete_records",
    "candles_for_pairs",
    "avg_close_of_new_pairs",
    "flatten_history_responses",
    "failed_history_requests",
    "download_selected_history",
    "acquire_market_data",
    "plan_history_requests",
    "new_listing_performance",
    "rebuild_from_saved_responses",
)


# Default start (inclusive) and period of the history taken for selected pairs.
HISTORY_START = "2021-01-01T00:00:00Z"
HISTORY_PERIOD = "1DAY"
DOWNLOAD_COLUMNS = ["symbol_id", *H.HISTORY_BAR_COLUMNS]


def _catalog(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    return read_table(spark, data_dir, "symbol_catalog"), read_table(spark, data_dir, "exchanges")


def export_symbol_catalog(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the exchange,id,data_start CSV of all records with a listing date, overwriting."""
    catalog, _ = _catalog(spark, data_dir)
    export = C.catalog_export(catalog)
    out = out_dir or new_run_dir(spark, "export_symbol_catalog")
    write_catalog_export(export, f"{out}/symbols_csv")
    return export


def select_new_pairs(spark: SparkSession, data_dir: str, venues=C.DEFAULT_EXCHANGES,
                     year: str = C.DEFAULT_YEAR, quotes=C.STABLE_QUOTES) -> DataFrame:
    """Per base asset, the first pair listed in `year` and quoted in a stable coin."""
    catalog, exchanges = _catalog(spark, data_dir)
    return C.select_new_pairs(catalog, exchanges, venues, year, quotes).drop("exchange")


def pairs_by_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pairs grouped by base asset in catalog order, across venues."""
    catalog, exchanges = _catalog(spark, data_dir)
    return C.pairs_by_base(catalog, exchanges)


def catalog_incomplete_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine records lacking a field pair selection needs; complete ones stay usable.

    Writes <out>/quarantine and <out>/complete; returns the quarantine table.
    """
    catalog, _ = _catalog(spark, data_dir)
    out = out_dir or new_run_dir(spark, "catalog_incomplete_records")
    write_table(C.incomplete_records(catalog), f"{out}/quarantine")
    complete = catalog.where(F.col("asset_id_base").isNotNull() & F.col("asset_id_quote").isNotNull()
                             & F.col("data_start").isNotNull())
    write_table(complete, f"{out}/complete")
    return spark.read.parquet(f"{out}/quarantine")


def candles_of_pairs(spark: SparkSession, data_dir: str, chosen: DataFrame) -> DataFrame:
    """Candle bars whose file is exactly '<chosen symbol_id>.csv'.

    Lines of other symbols go before bars are de-duplicated. A chosen symbol keeps the lines
    of all its files until then, so its bars are those of the whole table.
    """
    def symbol(name: Column) -> Column:
        return strip_affixes(name, CANDLE_PREFIX, FILE_SUFFIX)

    pairs = chosen.select(F.concat("symbol_id", F.lit(FILE_SUFFIX)).alias("source_file"), "symbol_id")
    lines = read_table(spark, data_dir, "candle_rows").withColumn("_symbol", symbol(F.col("source_file")))
    symbols = pairs.select(symbol(F.col("source_file")).alias("_symbol")).distinct()
    bars = candle_bars(join_per_series(lines, symbols, "_symbol", "left_semi", spread_by=("line_no",)),
                       keep_source_file=True, columns=["open", "high", "low", "close"])
    return join_per_series(bars, pairs, "source_file")


def _pair_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    return candles_of_pairs(spark, data_dir, select_new_pairs(spark, data_dir))


def candles_for_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The candle history of the selected new pairs only."""
    return _pair_candles(spark, data_dir).select("symbol", "bar_start", "open", "high", "low", "close")


def avg_close_of_new_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean close of each selected new pair from its candle file."""
    return _pair_candles(spark, data_dir).groupBy("symbol_id").agg(exact_mean("close").alias("avg_close"))


def flatten_history_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed candle rows, one per bar object of every valid download."""
    use_utc(spark)
    return H.flatten_responses(read_table(spark, data_dir, "history_responses"))


def failed_history_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the downloads that yield no bars, with the reason, to a quarantine table."""
    use_utc(spark)
    out = out_dir or new_run_dir(spark, "failed_history_requests")
    write_table(H.failed_requests(read_table(spark, data_dir, "history_responses")), f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def latest_downloads(spark: SparkSession, responses: DataFrame, pairs: DataFrame,
                     period: str = HISTORY_PERIOD) -> DataFrame:
    """symbol_id and response_id of each pair's latest valid download, found without moving any response body."""
    chosen = join_per_series(H.latest_valid_response(responses, period), pairs.select("symbol_id"), "symbol_id",
                             "left_semi", spread_by=("response_id",))
    return materialize(spark, chosen.select("symbol_id", "response_id"), "latest_downloads")


def bars_of_downloads(responses: DataFrame, latest: DataFrame, start: str = HISTORY_START) -> DataFrame:
    """Bars of the downloads that latest_downloads found, bounded by start and each request's limit.

    `latest` is stored, so Spark knows how small it is when it joins it to the bodies.
    """
    bars = H.flatten_responses(responses.join(latest, ["symbol_id", "response_id"]), keep=("symbol_id", "limit_n"))
    return H.bounded_history(bars, start).select(*DOWNLOAD_COLUMNS)


def selected_history(spark: SparkSession, data_dir: str, start: str = HISTORY_START,
                     period: str = HISTORY_PERIOD, pairs: DataFrame | None = None) -> DataFrame:
    """Bars of each selected pair from its latest valid download, bounded by start and the request limit."""
    responses = read_table(spark, data_dir, "history_responses")
    pairs = select_new_pairs(spark, data_dir) if pairs is None else pairs
    return bars_of_downloads(responses, latest_downloads(spark, responses, pairs, period), start)


def download_selected_history(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              start: str = HISTORY_START, period: str = HISTORY_PERIOD) -> DataFrame:
    """Write one candle CSV per selected pair from saved downloads; record failed downloads.

    Writes <out>/bars (the typed rows), <out>/candles/symbol_id=<id>/ files and
    <out>/failed (selected pairs' downloads that yield no bars); returns the bars.
    """
    out = out_dir or new_run_dir(spark, "download_selected_history")
    bars = selected_history(spark, data_dir, start, period)
    write_table(bars, f"{out}/bars")
    written = spark.read.parquet(f"{out}/bars")
    write_candle_files(written, f"{out}/candles")
    pairs = select_new_pairs(spark, data_dir).select("symbol_id")
    # Failures are found first: only their narrow rows meet the pairs, not the response bodies.
    failed = join_per_series(H.failed_requests(read_table(spark, data_dir, "history_responses")), pairs,
                             "symbol_id", "left_semi", spread_by=("response_id",))
    write_table(failed, f"{out}/failed")
    return written


def acquire_market_data(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole acquisition run: catalog export, pair selection, candle files, failure log."""
    out = out_dir or new_run_dir(spark, "acquire_market_data")
    catalog, _ = _catalog(spark, data_dir)
    write_catalog_export(C.catalog_export(catalog), f"{out}/symbols_csv")
    return download_selected_history(spark, data_dir, out_dir=out)


def plan_history_requests(spark: SparkSession, data_dir: str, period: str = HISTORY_PERIOD,
                          start: str = HISTORY_START) -> DataFrame:
    """The next history request of every selected new pair: continue, or start again."""
    pairs = select_new_pairs(spark, data_dir)
    return H.next_requests(read_table(spark, data_dir, "history_responses"), pairs, period, start.removesuffix("Z"))


def new_listing_performance(spark: SparkSession, data_dir: str, start: str = HISTORY_START) -> DataFrame:
    """Closes of the selected new pairs relative to their first day, averaged by days since then."""
    bars = candles_for_pairs(spark, data_dir).where(F.col("bar_start") >= F.lit(start).cast("timestamp"))
    return performance_by_age(bars)


def rebuild_from_saved_responses(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep the services' raw answers as JSON files and rebuild all venues' new pairs, with their history, from them.

    Catalog answers go to <out>/catalog, one file per venue, and history answers to <out>/history, one file each.
    Everything after that reads only those files. A record that lacks a field, or a broken answer, costs only itself.
    """
    catalog, exchanges = _catalog(spark, data_dir)
    out = out_dir or new_run_dir(spark, "rebuild_from_saved_responses")
    save_catalog_responses(catalog, f"{out}/catalog")
    save_history_responses(read_table(spark, data_dir, "history_responses"), f"{out}/history")

    saved = scan_catalog_json(spark, f"{out}/catalog")
    pairs = materialize(spark, C.select_new_pairs(saved, exchanges, venues=None), "new_pairs")
    responses = scan_history_json(spark, f"{out}/history")
    bars = bars_of_downloads(responses, latest_downloads(spark, responses, pairs))
    history = bars.groupBy("symbol_id").agg(
        F.count("*").alias("bars"), F.min("bar_start").alias("first_bar"), F.max("bar_start").alias("last_bar"),
        F.max("high").alias("max_high"), F.min("low").alias("min_low"), exact_mean("close").alias("avg_close"))
    found = pairs.join(history, "symbol_id", "left")
    return found.select("base", "exchange", "symbol_id", F.coalesce("bars", F.lit(0)).alias("bars"),
                        "first_bar", "last_bar", "max_high", "min_low", "avg_close")
