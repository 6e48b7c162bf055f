"""Hand-checked cases on small invented rows: ties, bounds, locale numbers, catalog order."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from candela.functions.parse import day_first_date, locale_decimal
from candela.operators import bars as B
from candela.operators import series as S

CANDLE_COLS = ("source_file line_no time_period_start time_period_end time_open time_close "
               "price_open price_high price_low price_close volume_traded trades_count").split()

# Invented candle bars: symbol, day, open, high, low, close.
CANDLES = [
    ("AAA_BUSD", "2021-03-30", "10", "12", "9", "11"),
    ("AAA_BUSD", "2021-03-31", "11", "15", "6", "9"),
    ("AAA_BUSD", "2021-04-01", "9", "15", "9", "13"),
    ("BBB_UST", "2021-01-31", "2", "4", "1", "2"),
    ("BBB_UST", "2021-02-01", "2", "3", "1", "2"),
    ("CCC_USDT", "2021-05-01", "7e-05", "9e-05", "6e-05", "8e-05"),
]


def _iso(day: str) -> str:
    return f"{day}T00:00:00.0000000Z"


@pytest.fixture()
def candle_rows(spark):
    rows, line = [], {}
    for sym, day, o, h, lo, c in CANDLES:
        f = f"BINANCE_SPOT_{sym}.csv"
        line[f] = line.get(f, 0) + 1
        rows.append((f, line[f], _iso(day), _iso(day), _iso(day), _iso(day), o, h, lo, c, "1.0", "3"))
    return spark.createDataFrame(rows, ", ".join(f"{c} {'bigint' if c == 'line_no' else 'string'}"
                                               for c in CANDLE_COLS))


def _pairs(df, *cols):
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


def test_peaks_and_troughs_keep_ties(spark, candle_rows):
    bars = B.candle_bars(candle_rows)
    peaks = S.rows_at_extreme(bars, "high", largest=True)
    assert _pairs(peaks, "symbol", "high") == Counter(
        {("AAA_BUSD", D("15")): 2, ("BBB_UST", D("4")): 1, ("CCC_USDT", D("0.00009")): 1})
    troughs = S.rows_at_extreme(bars, "low", largest=False)
    assert _pairs(troughs, "symbol", "low") == Counter(
        {("CCC_USDT", D("0.00006")): 1, ("BBB_UST", D("1")): 2, ("AAA_BUSD", D("6")): 1})


def test_lowest_close_days_and_day_averages(spark, candle_rows):
    lowest = S.lowest_close_days(B.candle_bars(candle_rows))
    assert _pairs(lowest, "symbol", "min_close", "day") == Counter(
        {("CCC_USDT", D("0.00008"), 1): 1, ("BBB_UST", D("2"), 1): 1, ("BBB_UST", D("2"), 31): 1,
         ("AAA_BUSD", D("9"), 31): 1})
    by_day = {r.day: r.avg_min_close for r in S.mean_lowest_close_by_day(lowest).collect()}
    assert by_day == pytest.approx({1: 1.00004, 31: 5.5})


def test_means(spark, candle_rows):
    means = {r.symbol: r for r in S.series_means(B.candle_bars(candle_rows), ["close", "high", "low"]).collect()}
    assert means["AAA_BUSD"].avg_close == pytest.approx(11)
    assert means["BBB_UST"].avg_high == pytest.approx(3.5)
    assert means["AAA_BUSD"].avg_high == pytest.approx(14)
    assert means["AAA_BUSD"].avg_low == pytest.approx(8)
    assert means["CCC_USDT"].avg_close == pytest.approx(0.00008)


def test_history_to_first_tied_peak_and_trough(spark, candle_rows):
    bars = B.candle_bars(candle_rows)
    peak = _pairs(S.history_to_extreme(bars, "high", largest=True), "symbol", "bar_start")
    trough = _pairs(S.history_to_extreme(bars, "low", largest=False), "symbol", "bar_start")
    expected = Counter({("AAA_BUSD", dt.datetime(2021, 3, 30)): 1, ("AAA_BUSD", dt.datetime(2021, 3, 31)): 1,
                        ("BBB_UST", dt.datetime(2021, 1, 31)): 1, ("CCC_USDT", dt.datetime(2021, 5, 1)): 1})
    assert peak == expected
    assert trough == expected


def test_rankings_order_and_number(spark, candle_rows):
    bars = B.candle_bars(candle_rows)
    means = S.series_means(bars, ["high"])
    ranked = S.top_n(means, [F.col("avg_high").asc(), F.col("symbol").asc()], 2).collect()
    assert [(r.position, r.symbol) for r in ranked] == [(1, "CCC_USDT"), (2, "BBB_UST")]


def test_duplicate_lines_and_stray_header(spark):
    # Invented lines: a repeated bar at a later line, a stray header, a blank price.
    rows = [
        ("BINANCE_SPOT_X_USDT.csv", 1, _iso("2021-01-01"), "", "", "", "1", "2", "0.5", "1.5", "", "7"),
        ("BINANCE_SPOT_X_USDT.csv", 2, "time_period_start", "time_period_end", "time_open", "time_close",
         "price_open", "price_high", "price_low", "price_close", "volume_traded", "trades_count"),
        ("BINANCE_SPOT_X_USDT.csv", 3, _iso("2021-01-01"), "", "", "", "9", "9", "9", "9", "", ""),
        ("BINANCE_SPOT_X_USDT.csv", 4, _iso("2021-01-02"), "", "", "", "", "3", "2", "2", "", ""),
        ("OTHER_SPOT_Y_USDT.csv", 1, _iso("2021-01-02"), "", "", "", "3", "2", "1", "2", "", ""),
    ]
    df = spark.createDataFrame(rows, ", ".join(f"{c} {'bigint' if c == 'line_no' else 'string'}"
                                               for c in CANDLE_COLS))
    bars = {(r.symbol, r.bar_start.day): r for r in B.candle_bars(df).collect()}
    assert set(bars) == {("X_USDT", 1), ("X_USDT", 2), ("OTHER_SPOT_Y_USDT", 2)}
    assert bars[("X_USDT", 1)].close == D("1.5") and bars[("X_USDT", 1)].trades == 7
    assert bars[("X_USDT", 2)].open is None
    rejects = {r.line_no if r.source_file.startswith("B") else -1: r.reason
               for r in B.candle_line_rejects(df).collect()}
    assert rejects == {2: "unparsable", 3: "duplicate", 4: "unparsable", -1: "inconsistent"}


# Invented quote lines, newest first.
QUOTES = [
    ("02.02.2020", "1.100,0", "1.300,0", "1.350,0", "1.050,0", "-15,38%"),
    ("01.02.2020", "1.300,0", "1.000,0", "1.400,5", "990,0", "30,00%"),
    ("31.01.2020", "1.000,0", "1.000,0", "1.020,0", "850,25", "0,00%"),
    ("30.01.2020", "1.000,0", "950,0", "1.010,0", "940,0", "5,26%"),
]


@pytest.fixture()
def quote_bars(spark):
    rows = [("Instrumento - Datos históricos.csv", i + 1, *q, "1,00K") for i, q in enumerate(QUOTES)]
    df = spark.createDataFrame(rows, "source_file string, line_no bigint, fecha string, ultimo string, "
                                     "apertura string, maximo string, minimo string, var_pct string, vol string")
    return S.series_ordinal(B.quote_bars(df), newest_first=True)


def _idx(df):
    return sorted(r.idx for r in df.collect())


def test_quote_extremes_by_index(spark, quote_bars):
    assert _idx(S.rows_at_extreme(quote_bars, "close", True)) == [1]
    assert _idx(S.rows_at_extreme(quote_bars, "close", False)) == [2, 3]
    assert _idx(S.rows_at_extreme(quote_bars, "high", True)) == [1]
    assert _idx(S.rows_at_extreme(quote_bars, "low", False)) == [2]
    assert _idx(S.history_to_extreme(quote_bars, "high", True)) == [1, 2, 3]
    assert _idx(S.history_to_extreme(quote_bars, "low", False)) == [2, 3]
    assert _idx(S.at_or_above_mean(quote_bars, "close")) == [0, 1]


def test_quote_means(spark, quote_bars):
    assert S.series_means(quote_bars, ["close"]).first().avg_close == pytest.approx(1100)
    monthly = {(r.year, r.month): r.avg_close for r in S.monthly_means(quote_bars).collect()}
    assert monthly == pytest.approx({(2020, 2): 1200, (2020, 1): 1000})
    assert quote_bars.where("idx = 1").first().symbol == "Instrumento - Datos históricos"


def test_three_equal_closes_all_at_or_above_mean(spark):
    df = spark.createDataFrame([("S", dt.datetime(2021, 1, d), D("0.1")) for d in (1, 2, 3)],
                               "symbol string, bar_start timestamp, close decimal(18,8)")
    assert S.at_or_above_mean(df, "close").count() == 3


def test_locale_numbers_and_day_first_dates(spark):
    df = spark.createDataFrame([("48.123,5",), ("0,8312",), ("1.200",), ("-",), ("",), (None,)], "t string")
    assert [r[0] for r in df.select(locale_decimal("t")).collect()] == [
        D("48123.5"), D("0.8312"), D("1200"), None, None, None]
    dates = spark.createDataFrame([("09.03.2020",), ("09/03/2020",), ("09-03-2020",), ("9.3.2020",),
                                   ("31.02.2020",), ("2020-03-09",), (None,)], "t string")
    assert [r[0] for r in dates.select(day_first_date("t")).collect()] == [
        dt.datetime(2020, 3, 9)] * 4 + [None, None, None]


def test_all_null_closes_give_null_mean_and_no_extreme_rows(spark):
    df = spark.createDataFrame([("S", dt.datetime(2021, 1, d), None) for d in (1, 2)],
                               "symbol string, bar_start timestamp, close decimal(18,8)")
    assert S.series_means(df, ["close"]).first().avg_close is None
    assert S.rows_at_extreme(df, "close", False).count() == 0
    assert S.at_or_above_mean(df, "close").count() == 0


# Invented catalog records of one venue, in response order.
CATALOG = [
    ("BINANCE_SPOT_AAA_BTC", "AAA", "BTC", "2021-02-01"),
    ("BINANCE_SPOT_AAA_USDT", "AAA", "USDT", "2020-11-01"),
    ("BINANCE_SPOT_AAA_BUSD", "AAA", "BUSD", "2021-03-30"),
    ("BINANCE_SPOT_AAA_USDC", "AAA", "USDC", "2021-01-05"),
    ("BINANCE_SPOT_BBB_UST", "BBB", "UST", "2021-01-31"),
    ("BINANCE_SPOT_CCC_USDT", "CCC", "USDT", None),
    ("BINANCE_SPOT_DDD_USDT", "DDD", "USDT", "2021-05-01"),
    ("BINANCE_SPOT_EEE_USDT", "EEE", "usdt", "2021-05-01"),
]
