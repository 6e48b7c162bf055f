"""The market as a whole: one history from several sources, coins against the market, turnover by venue."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.operators.bars import OHLC

BAR_VALUES = (*OHLC, "volume", "trades")
# Returns that differ by no more than this are equal but for rounding.
SAME_RETURN = 1e-12
# Amounts of money are added up as decimals, so sums don't depend on the order of rows. A price times a size of
# this type is exact; for larger sizes the nearest double has to do.
AMOUNT, EXACT_SIZE = "decimal(38,16)", "decimal(19,8)"


def merge_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    """One bar per (symbol_id, bar_start) that any source has, whole from the first source with all four prices.

    `sources` maps names to bars in order of preference, each with one row per (symbol_id, bar_start).
    If none has all prices, the first source that has the bar gives it. `sources` counts them, and
    `close_spread` tells how far the highest close above zero is from the lowest.
    """
    rows = [bars.where(F.col("bar_start").isNotNull())
            .select("symbol_id", "bar_start", F.lit(rank).alias("rank"), F.lit(name).alias("source"), *BAR_VALUES)
            for rank, (name, bars) in enumerate(sources.items())]
    unpriced = reduce(Column.__or__, [F.col(c).isNull() for c in OHLC]).alias("unpriced")
    close = F.when(F.col("close") > 0, F.col("close").cast("double"))
    merged = reduce(DataFrame.unionByName, rows).groupBy("symbol_id", "bar_start").agg(
        F.min(F.struct(unpriced, "rank", "source", *BAR_VALUES)).alias("best"), F.count("*").cast("int").alias("sources"),
        F.when(F.count(close) > 1, F.max(close) / F.min(close) - 1).alias("close_spread"))
    return merged.select("symbol_id", "bar_start", "best.source", *[f"best.{c}" for c in BAR_VALUES], "sources", "close_spread")


def day_returns(closes: DataFrame) -> DataFrame:
    """symbol, day and gain on the previous calendar day's close; none after a missing day.

    `closes` has one close above zero per (symbol, day). Both sides are joined by symbol and day, so no
    task needs a whole series.
    """
    before = closes.select("symbol", F.date_add("day", 1).alias("day"), F.col("close").alias("before"))
    gain = F.col("close").cast("double") / F.col("before").cast("double") - 1
    return closes.join(before, ["symbol", "day"]).select("symbol", "day", gain.alias("gain"))


def follow_market(returns: DataFrame) -> DataFrame:
    """Per symbol, how its returns go with the market's: the mean of all returns of a day.

    beta is null where the market's returns are all the same, correlation where either side's are.
    """
    market = returns.groupBy("day").agg(F.avg("gain").alias("market"))

    def varies(c: str) -> Column:
        return F.max(c) - F.min(c) > SAME_RETURN

    shared = F.covar_pop("gain", "market")
    return returns.join(market, "day").groupBy("symbol").agg(
        F.count("*").alias("days"), F.avg("gain").alias("avg_return"), F.avg("market").alias("market_return"),
        F.when(varies("market"), F.try_divide(shared, F.var_pop("market"))).alias("beta"),
        F.when(varies("market") & varies("gain"),
               F.try_divide(shared, F.stddev_pop("gain") * F.stddev_pop("market"))).alias("correlation"))


def market_turnover(trades: DataFrame, catalog: DataFrame) -> DataFrame:
    """Turnover per quote asset, per venue and per month of these, from trades that count once each.

    Trades are added up per symbol and month first, so only these sums meet the catalog. A symbol takes
    the venue and quote asset of its first catalog record; without one, both are null and form a group.
    """
    value = F.coalesce((F.col("price") * F.col("size").try_cast(EXACT_SIZE)).cast(AMOUNT),
                       (F.col("price").cast("double") * F.col("size").cast("double")).cast(AMOUNT))
    side = F.upper("taker_side")
    months = trades.groupBy("symbol_id", F.trunc("ts", "month").alias("month")).agg(
        F.count("*").alias("trades"), F.sum(value).alias("turnover"),
        F.sum(F.when(side == "BUY", value).otherwise(0)).alias("bought"),
        F.sum(F.when(side.isin("BUY", "SELL"), value).otherwise(0)).alias("sided"))
    records = catalog.groupBy("symbol_id").agg(F.min(F.struct("exchange", "pos", "asset_id_quote")).alias("first")) \
        .select("symbol_id", "first.exchange", F.upper(F.trim("first.asset_id_quote")).alias("quote"))
    levels = [["quote"], ["quote", "exchange"], ["quote", "exchange", "month"]]
    # The grouping number has a bit for each column that a level leaves out.
    level = F.when(F.grouping_id() == 3, "quote").when(F.grouping_id() == 1, "exchange").otherwise("month")
    return months.join(records, "symbol_id", "left").groupingSets(levels, "quote", "exchange", "month").agg(
        level.alias("level"), F.count_distinct("symbol_id").alias("pairs"), F.sum("trades").alias("trades"),
        F.sum("turnover").cast("double").alias("turnover"),
        F.try_divide(F.sum("bought").cast("double"), F.sum("sided").cast("double")).alias("buy_share")) \
        .select("level", "quote", "exchange", "month", "pairs", "trades", "turnover", "buy_share")
