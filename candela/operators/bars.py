"""Normalize the candle and quote feeds into typed bar tables.

A bar table is keyed by (symbol, bar_start) and carries open, high, low and
close as decimal(18,8). Both feeds arrive as text lines; these operators
type them with native expressions and keep one bar per key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType

from candela.functions.parse import (
    VOLUME_TYPE,
    day_first_date,
    is_number,
    lenient_timestamp,
    locale_decimal,
    strip_affixes,
    text_decimal,
    text_int_at,
)

# A candle file is named <symbol_id>.csv; the symbol is that name without this
# venue-and-type prefix (other prefixes stay) and without the suffix.
CANDLE_PREFIX = "BINANCE_SPOT_"
FILE_SUFFIX = ".csv"

# Columns of a candle file, in file order.
CANDLE_FILE_COLUMNS = (
    "time_period_start", "time_period_end", "time_open", "time_close",
    "price_open", "price_high", "price_low", "price_close",
    "volume_traded", "trades_count",
)

OHLC = ("open", "high", "low", "close")
CANDLE_BAR_COLUMNS = (
    "symbol", "symbol_id", "bar_start", "bar_end", "first_trade_at", "last_trade_at",
    "open", "high", "low", "close", "volume", "trades",
)
# Checks compare prices of any size that a feed may hold.
_WIDE_PRICE = DecimalType(38, 12)
QUOTE_BAR_COLUMNS = ("symbol", "bar_start", "open", "high", "low", "close", "change_text")


def _first_by_line(df: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Keep, per key, the values of the row with the lowest line_no.

    Fixed-width values use min_by(value, line_no), which hash-aggregates;
    text values need a min over a struct led by line_no, which sort-aggregates.
    Either way the values of one chosen row are kept together, and only the
    requested columns are read.
    """
    fixed = all(not isinstance(df.schema[v].dataType, StringType) for v in values)
    if fixed:
        return df.groupBy(*keys).agg(*[F.min_by(v, "line_no").alias(v) for v in values])
    picked = F.min(F.struct("line_no", *values)).alias("_first")
    return (df.groupBy(*keys).agg(picked)
            .select(*keys, *[F.col(f"_first.{v}").alias(v) for v in values]))


def _line_order(prefix: str = "") -> Column:
    """Orders lines of one symbol: by line, then by how its file is named.

    'BINANCE_SPOT_X.csv' and 'X.csv' both hold symbol X, so their lines tie otherwise.
    """
    name = F.col("source_file")
    plain = F.lit(0) if not prefix else F.when(name.startswith(prefix), 0).otherwise(2)
    return F.col("line_no") * 4 + plain + F.when(name.endswith(FILE_SUFFIX), 0).otherwise(1)


def typed_candle_lines(rows: DataFrame, prefix: str = CANDLE_PREFIX) -> DataFrame:
    """Type every candle line; rows keep source_file and line_no."""
    return rows.select(
        "source_file", "line_no",
        strip_affixes("source_file", prefix, FILE_SUFFIX).alias("symbol"),
        strip_affixes("source_file", "", FILE_SUFFIX).alias("symbol_id"),
        lenient_timestamp("time_period_start").alias("bar_start"),
        lenient_timestamp("time_period_end").alias("bar_end"),
        lenient_timestamp("time_open").alias("first_trade_at"),
        lenient_timestamp("time_close").alias("last_trade_at"),
        text_decimal("price_open").alias("open"),
        text_decimal("price_high").alias("high"),
        text_decimal("price_low").alias("low"),
        text_decimal("price_close").alias("close"),
        text_decimal("volume_traded", VOLUME_TYPE).alias("volume"),
        F.col("trades_count").try_cast("bigint").alias("trades"),
    )


def candle_bars(rows: DataFrame, prefix: str = CANDLE_PREFIX, keep_source_file: bool = False,
                columns: list[str] | None = None) -> DataFrame:
    """Candle file lines to one typed bar per (symbol, bar_start).

    Lines whose period start does not parse (stray headers included) are
    dropped; a repeated (symbol, bar_start) keeps its lowest line_no. Where two
    files hold one symbol, the file named with the prefix goes first.
    `columns` limits the value columns carried (default: all bar columns).
    """
    typed = typed_candle_lines(rows, prefix).where(F.col("bar_start").isNotNull()) \
        .withColumn("line_no", _line_order(prefix))
    values = list(columns) if columns is not None else \
        [c for c in CANDLE_BAR_COLUMNS if c not in ("symbol", "bar_start")]
    if keep_source_file and "source_file" not in values:
        values.append("source_file")
    out = ["symbol", "bar_start", *values] if columns is not None else \
        [*CANDLE_BAR_COLUMNS, *(["source_file"] if keep_source_file else [])]
    return _first_by_line(typed, ["symbol", "bar_start"], values).select(*out)


def bars_of_each_file(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Candle file lines to one typed bar per (source_file, bar_start), from its lowest line; files aren't merged."""
    typed = typed_candle_lines(rows).where(F.col("bar_start").isNotNull())
    return _first_by_line(typed, ["source_file", "bar_start"], columns)


def candle_line_rejects(rows: DataFrame) -> DataFrame:
    """Candle lines that cannot become a clean bar, with the first reason that applies.

    unparsable: period start is not a timestamp or a price is blank or not a number;
    duplicate: a lower line of the same file has the same period-start text;
    inconsistent: high below open, close or low, or low above open or close.
    """
    texts = ("price_open", "price_high", "price_low", "price_close")
    numbers = reduce(Column.__and__, [is_number(c) for c in texts])
    typed = rows.select("source_file", "line_no", "time_period_start", numbers.alias("_numbers"),
                        lenient_timestamp("time_period_start").alias("bar_start"),
                        *[text_decimal(c, _WIDE_PRICE).alias(n) for c, n in zip(texts, OHLC)])
    # The lowest line per (file, period text) is the one that is not a duplicate.
    # Each window partition holds the copies of one period of one file, so it stays small.
    # Lines without a period can't be duplicates and are spread by line.
    no_period = F.when(F.col("time_period_start").isNull(), F.col("line_no"))
    same_period = Window.partitionBy("source_file", "time_period_start", no_period)
    first_line = F.when(F.col("time_period_start").isNotNull(),
                        F.min("line_no").over(same_period))
    o, h, lo, c = (F.col(n) for n in OHLC)
    unparsable = F.col("bar_start").isNull() | ~F.col("_numbers")
    duplicate = F.col("line_no") > F.col("_first_line")
    inconsistent = (h < o) | (h < c) | (h < lo) | (lo > o) | (lo > c)
    reason = (F.when(unparsable, "unparsable")
              .when(duplicate, "duplicate")
              .when(inconsistent, "inconsistent"))
    return (typed.withColumn("_first_line", first_line)
            .select("source_file", "line_no", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def staged_quote_lines(rows: DataFrame) -> DataFrame:
    """First quote stage: index each file's lines, plain column names, date text cut into parts.

    Nothing is validated here: '31.02.2020' gives year 2020, month 2, day 31.
    """
    fecha = F.col("fecha")
    return rows.select(
        strip_affixes("source_file", "", FILE_SUFFIX).alias("symbol"),
        (F.col("line_no") - 1).alias("idx"),
        "fecha", "ultimo", "apertura", "maximo", "minimo",
        F.col("var_pct").alias("var"),
        text_int_at(fecha, 7, 4).alias("year"),
        text_int_at(fecha, 4, 2).alias("month"),
        text_int_at(fecha, 1, 2).alias("day"),
    )


def converted_quote_lines(staged: DataFrame) -> DataFrame:
    """Second quote stage: the four locale price texts become decimals (applied once)."""
    return staged.select(
        "symbol", "idx", "fecha",
        *[locale_decimal(c).alias(c) for c in ("ultimo", "apertura", "maximo", "minimo")],
        "var", "year", "month", "day",
    )


def quote_bars(rows: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Quote file lines to one typed bar per (symbol, bar_start).

    Impossible dates drop the line; a repeated (symbol, bar_start) keeps its
    lowest line_no. The result does not depend on line order. `columns`
    limits the value columns carried (default: open, high, low, close, change_text).
    """
    typed = rows.select(
        _line_order().alias("line_no"),
        strip_affixes("source_file", "", FILE_SUFFIX).alias("symbol"),
        day_first_date("fecha").alias("bar_start"),
        locale_decimal("apertura").alias("open"),
        locale_decimal("maximo").alias("high"),
        locale_decimal("minimo").alias("low"),
        locale_decimal("ultimo").alias("close"),
        F.col("var_pct").alias("change_text"),
    ).where(F.col("bar_start").isNotNull())
    values = list(columns) if columns is not None else [*OHLC, "change_text"]
    return _first_by_line(typed, ["symbol", "bar_start"], values).select("symbol", "bar_start", *values)


def unified_bars(candles: DataFrame, quotes: DataFrame) -> DataFrame:
    """Both feeds in one bars table, labelled by feed."""
    cols = ["symbol", "bar_start", *OHLC]
    return (candles.select(F.lit("candle").alias("feed"), *cols)
            .unionByName(quotes.select(F.lit("quote").alias("feed"), *cols)))


def with_calendar(df: DataFrame, ts: str = "bar_start") -> DataFrame:
    """Append year, month and day of month of a timestamp column."""
    t: Column = F.col(ts)
    return df.withColumns({"year": F.year(t), "month": F.month(t), "day": F.dayofmonth(t)})
