"""What happens to every line of a price file on its way to a bar."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.functions.parse import day_first_date, locale_decimal
from candela.operators.bars import OHLC, typed_candle_lines

_LINE = ("source_file", "line_no", "bar_start", *OHLC)


def candle_price_lines(rows: DataFrame) -> DataFrame:
    """Candle lines with their file, number, time and four prices."""
    return typed_candle_lines(rows).select(*_LINE)


def quote_price_lines(rows: DataFrame) -> DataFrame:
    """Quote lines with their file, number, date and four prices."""
    return rows.select("source_file", "line_no", day_first_date("fecha").alias("bar_start"),
                       *[locale_decimal(c).alias(n) for c, n in
                         zip(("apertura", "maximo", "minimo", "ultimo"), OHLC)])


def audit_lines(lines: DataFrame) -> DataFrame:
    """One row per source_file: each of its lines is undated, repeated or a bar, and some bars have faults.

    A dated line is repeated if a lower line of its file has the same time; the lowest one is the bar.
    Lines are first reduced to one row per file and time. Lines without a time are only counted, so they
    combine before the shuffle, and a file that holds most of the lines spreads over its times.
    """
    times = lines.groupBy("source_file", "bar_start").agg(
        F.count("*").alias("lines"), *[F.min_by(c, "line_no").alias(c) for c in OHLC])
    dated = F.col("bar_start").isNotNull()
    o, h, lo, c = (F.col(n) for n in OHLC)
    unpriced = o.isNull() | h.isNull() | lo.isNull() | c.isNull()
    inconsistent = ~unpriced & ((h < o) | (h < lo) | (h < c) | (lo > o) | (lo > c))
    per_file = times.groupBy("source_file").agg(
        F.sum("lines").alias("lines"),
        F.coalesce(F.sum(F.when(~dated, F.col("lines"))), F.lit(0)).alias("undated"),
        F.count("bar_start").alias("bars"),
        F.count_if(dated & unpriced).alias("unpriced"),
        F.count_if(dated & inconsistent).alias("inconsistent"),
        F.min("bar_start").alias("first_bar"), F.max("bar_start").alias("last_bar"))
    return per_file.select("source_file", "lines", "undated",
                           (F.col("lines") - F.col("undated") - F.col("bars")).alias("repeated"),
                           "bars", "unpriced", "inconsistent", "first_bar", "last_bar")
