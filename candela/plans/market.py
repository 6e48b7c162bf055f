"""Jobs over the market as a whole, across feeds and venues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candela.operators import market as M
from candela.operators.series import daily_closes
from candela.plans.candles import load_candle_bars
from candela.plans.history_merge import upsert_candle_history
from candela.plans.trades import bars, load_trades
from candela.session import materialize, new_run_dir
from candela.sources.sinks import write_table
from candela.sources.tables import read_table

# Jobs of this module that take (spark, data_dir), for the command line.
JOBS = (
    "merge_daily_history",
    "compare_coins_with_market",
    "turnover_by_market",
)


def merge_daily_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one daily history per symbol from downloads, candle files and trades, and return it as written.

    Downloads go before files, and files before bars built from trades.
    """
    out = out_dir or new_run_dir(spark, "merge_daily_history")
    write_table(M.merge_sources({
        "download": upsert_candle_history(spark, data_dir).where("period_id = '1DAY'"),
        "file": load_candle_bars(spark, data_dir, ["symbol_id", *M.BAR_VALUES]),
        "trades": bars(spark, data_dir, "1DAY"),
    }), f"{out}/history")
    return spark.read.parquet(f"{out}/history")


def compare_coins_with_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per candle symbol, how closely and how strongly its daily returns follow the mean of all symbols."""
    closes = materialize(spark, daily_closes(load_candle_bars(spark, data_dir, ["close"])), "daily_closes")
    return M.follow_market(materialize(spark, M.day_returns(closes), "daily_returns"))


def turnover_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each quote asset is traded: pairs, trades, turnover and buying share per venue and month, with subtotals."""
    return M.market_turnover(load_trades(spark, data_dir), read_table(spark, data_dir, "symbol_catalog"))
