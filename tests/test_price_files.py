"""Small cases worked out by hand: file audit, request planning, performance by age, worst falls."""

from __future__ import annotations

import datetime as dt
import json
import os

from candela.operators import audit as A
from candela.operators import series as S
from candela.plans import price_files, quotes
from candela.plans.oracle_sql import by_query

from tests.compare import assert_same, bag

CANDLES = ("source_file string, line_no bigint, time_period_start string, time_period_end string, time_open string, "
           "time_close string, price_open string, price_high string, price_low string, price_close string, "
           "volume_traded string, trades_count string")


def _line(name: str, number: int, start: str | None, *prices: str | None) -> tuple:
    return (name, number, start, None, None, None, *prices, None, None)


def test_every_candle_line_has_one_fate(spark):
    # Invented lines: a stray header, half a date, a repeat at a lower and a higher line, and faulty prices.
    rows = [
        _line("a.csv", 5, "2021-01-02T00:00:00Z", "9", "9", "9", "9"),  # repeats line 3
        _line("a.csv", 1, "time_period_start", "price_open", "price_high", "price_low", "price_close"),
        _line("a.csv", 2, "2021", "1", "1", "1", "1"),
        _line("a.csv", 3, "2021-01-02T00:00:00Z", "2", "3", "1", "x"),  # no close
        _line("a.csv", 4, "2021-01-03T00:00:00Z", "4", "3", "1", "2"),  # opens above its high
        _line("a.csv", 6, "2021-01-04T00:00:00Z", "2", "3", "1", "2"),
        _line("A.csv", 1, None, "1", "1", "1", "1"),
    ]
    found = {r["source_file"]: tuple(r)[1:] for r in
             A.audit_lines(A.candle_price_lines(spark.createDataFrame(rows, CANDLES))).collect()}
    assert found == {"a.csv": (6, 2, 1, 3, 1, 1, dt.datetime(2021, 1, 2), dt.datetime(2021, 1, 4)),
                     "A.csv": (1, 1, 0, 0, 0, 0, None, None)}


def test_every_quote_line_has_one_fate(spark):
    rows = [("q.csv", 1, "31.02.2020", "1", "1", "1", "1"), ("q.csv", 2, "02/03/2020", "1.000,5", "1.000,5", "2.000", "999,9"),
            ("q.csv", 3, "02.03.2020", "1", "1", "1", "1"), ("q.csv", 4, "01.03.2020", "-", "1", "1", "1")]
    lines = spark.createDataFrame(rows, "source_file string, line_no bigint, fecha string, ultimo string, "
                                        "apertura string, maximo string, minimo string")
    assert [tuple(r) for r in A.audit_lines(A.quote_price_lines(lines)).collect()] == [
        ("q.csv", 4, 1, 1, 2, 1, 0, dt.datetime(2020, 3, 1), dt.datetime(2020, 3, 2))]


def _body(*days: int) -> str:
    return json.dumps([{"time_period_start": f"2021-05-{d:02}T00:00:00.0000000Z", "price_open": 1} for d in days])


def test_series_line_up_by_age(spark):
    # A starts a month before B, misses its second day and has two bars on its third.
    rows = [("A", "2021-01-01 00:00", 10), ("A", "2021-01-03 00:00", 1), ("A", "2021-01-03 12:00", 5),
            ("B", "2021-02-01 00:00", 0), ("B", "2021-02-02 00:00", 4), ("B", "2021-02-03 00:00", 8),
            ("B", "2021-02-04 00:00", 6), ("C", "2021-02-04 00:00", None)]
    bars = spark.createDataFrame(rows, "symbol string, at string, close int") \
        .selectExpr("symbol", "CAST(at AS timestamp) AS bar_start", "CAST(close AS decimal(18,8)) AS close")
    found = {tuple(r) for r in S.performance_by_age(bars).collect()}
    assert found == {(0, 2, 1.0, 0), (1, 1, 2.0, 0), (2, 2, 1.0, 1)}


def test_worst_fall_spans_months(spark, scratch):
    # The peak of 8 in January is reached again in February; the lowest close after it is in April.
    closes = ["05.01.2021 8", "20.01.2021 6", "10.02.2021 8", "11.02.2021 7", "01.04.2021 2", "02.04.2021 9", "03.05.2021 3"]
    rows = [("A.csv", len(closes) - i, *x.split()) for i, x in enumerate(closes)]
    spark.createDataFrame(rows, "source_file string, line_no long, fecha string, ultimo string") \
        .selectExpr("*", "'1' apertura", "'1' maximo", "'1' minimo", "'' var_pct").write.parquet(f"{scratch}/quote_rows.parquet")
    fall = quotes.query_quote_bars(spark, scratch).first()
    assert (fall["peak_start"], fall["trough_start"], fall["drawdown"]) == (dt.datetime(2021, 1, 5), dt.datetime(2021, 4, 1), 0.75)
    plan = quotes.query_quote_bars(spark, scratch)._jdf.queryExecution().optimizedPlan().toString()
    bars_windows = [x for x in plan.splitlines() if "max(top" in x and "windowspec" in x and "peak_of_month" in x]
    assert bars_windows and all("month" in x.split("windowspecdefinition(")[1].split(" ASC")[0] for x in bars_windows)


def test_refreshing_replaces_single_files(spark, data_root, scratch):
    data = f"{data_root}/odd"
    first = bag(price_files.compare_refreshed_candle_files(spark, data, scratch).collect())
    stamps = {n: sorted(os.listdir(f"{scratch}/candles/{n}")) for n in os.listdir(f"{scratch}/candles") if "=" in n}
    again = price_files.compare_refreshed_candle_files(spark, data, scratch)
    assert bag(again.collect()) == first
    assert_same(again, data, by_query()["compare_refreshed_candle_files"])
    rewritten = {n for n, names in stamps.items() if sorted(os.listdir(f"{scratch}/candles/{n}")) != names}
    refreshed = {f"source_file={r.source_file}" for r in again.where("refreshed").collect()}
    assert refreshed <= rewritten and len(rewritten) < len(stamps)


def test_a_download_without_bars_leaves_a_file_without_bars(spark, scratch):
    # Invented files of X and Y; X is refreshed by a download without bars.
    line = ("2021-01-02T00:00:00Z", None, None, None, "1", "1", "1", "1", None, None)
    rows = spark.createDataFrame([("X.csv", 1, *line), ("X (1).csv", 1, *line), ("Y.csv", 1, *line)], CANDLES)
    price_files.write_line_files(rows, f"{scratch}/f", {c: c for c in rows.columns[2:]})
    typed = price_files.B.typed_candle_lines(rows)
    price_files.refresh_candle_files(typed.where("false"), spark.createDataFrame([("X",)], "symbol_id string"), f"{scratch}/f")
    assert {r.source_file for r in price_files.compare_candle_files(spark, f"{scratch}/f").collect()} == {"X (1).csv", "Y.csv"}
