"""Small cases with answers worked out by hand: periods, overwriting, strict text, limits and SQL."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from candela.operators import bars as B
from candela.plans import quotes, reports
from candela.plans import trades as trade_jobs
from candela.session import use_utc
from candela.sources.files import scan_quote_csv
from candela.sources.sinks import write_table

CANDLE = "source_file string, line_no long, " + ", ".join(f"{c} string" for c in B.CANDLE_FILE_COLUMNS)


def candle(file, line, start, *prices):
    return (file, line, start, None, None, None, *(prices or ("1", "1", "1", "1")), "1", "1")


@pytest.mark.parametrize("text", ["", "MIN", "0MIN", "5min", "5 MIN", "5MINS", "-1DAY", "1.5HRS"])
def test_other_period_texts_are_errors(spark, text):
    with pytest.raises(ValueError):
        trade_jobs.bars_at_period(spark, "unused", ["1DAY", text])


def test_overwriting_replaces_all_partitions(spark, scratch):
    write_table(spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int"), f"{scratch}/t", partition_by=["k"])
    write_table(spark.createDataFrame([("a", 3)], "k string, v int"), f"{scratch}/t", partition_by=["k"])
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/t").select("k", "v").collect()] == [("a", 3)]


def test_only_whole_timestamps_and_real_numbers_pass(spark):
    use_utc(spark)
    good = "2021-07-23T00:00:00.0000000Z"
    rows = spark.createDataFrame([
        candle("f", 1, "12:30"), candle("f", 2, "2021"), candle("f", 3, "2021-07-23"), candle("f", 4, None),
        candle("f", 5, good, "20000000000", "20000000000", "1e-7", "1"), candle("f", 6, good), candle("f", 7, good, "1", "x", "1", "1"),
        candle("f", 8, "2021-07-24T00:00:00Z", "5", "20000000000", "6", "7")], CANDLE)
    assert {r["line_no"]: r["reason"] for r in B.candle_line_rejects(rows).collect()} == {
        1: "unparsable", 2: "unparsable", 3: "unparsable", 4: "unparsable", 6: "duplicate", 7: "unparsable", 8: "inconsistent"}
    assert B.candle_bars(rows).count() == 2


def test_two_files_of_one_symbol_give_the_same_bar_in_any_order(spark):
    use_utc(spark)
    start = "2021-07-23T00:00:00Z"
    rows = [candle("BINANCE_SPOT_X.csv", 1, start, *"3333"), candle("X.csv", 1, start, *"5555"), candle("X", 1, start, *"7777")]
    for order in (rows, rows[::-1]):
        for columns in (["close"], ["close", "symbol_id"]):
            found = B.candle_bars(spark.createDataFrame(order, CANDLE).coalesce(1), columns=columns).collect()
            assert [r["close"] for r in found] == [Decimal(3)]


def test_quote_files_of_any_width(spark, tmp_path):
    header = [f"x{i}" for i in range(18)] + ["Fecha", "Último", "Último", "Vol."]
    values = ["0"] * 18 + ["09.03.2020", '"70.858,35"', "2", '"a ""b"""']
    (tmp_path / "Wide.csv").write_text(",".join(header) + "\n" + ",".join(values) + "\n", encoding="utf-8")
    row = scan_quote_csv(spark, str(tmp_path)).first()
    assert (row["fecha"], row["ultimo"], row["vol"], row["apertura"]) == ("09.03.2020", "70.858,35", 'a "b"', None)


def test_report_keeps_long_histories_unless_limited(spark, scratch):
    # Invented pair with 1,500 daily bars in its file and no download.
    day = dt.date(2021, 1, 1)
    rows = [candle("BINANCE_SPOT_NEW_USDT.csv", i + 1, f"{day + dt.timedelta(i)}T00:00:00Z") for i in range(1500)]
    spark.createDataFrame(rows, CANDLE).write.parquet(f"{scratch}/candle_rows.parquet")
    spark.createDataFrame([("BINANCE", 1)], "exchange_id string, list_pos int").write.parquet(f"{scratch}/exchanges.parquet")
    spark.createDataFrame([("BINANCE_SPOT_NEW_USDT", "BINANCE", 1, "NEW", "USDT", "2021-01-01")],
                          "symbol_id string, exchange string, pos long, asset_id_base string, asset_id_quote string, data_start string") \
        .write.parquet(f"{scratch}/symbol_catalog.parquet")
    spark.createDataFrame([], "response_id long, symbol_id string, period_id string, limit_n int, status_code int, "
                              "fetched_at timestamp, body string").write.parquet(f"{scratch}/history_responses.parquet")
    assert reports.report_bars(spark, scratch).count() == 1500
    assert reports.report_bars(spark, scratch, limit=10).agg(F.max("bar_start").cast("date")).first()[0] == dt.date(2021, 1, 10)
    assert reports.report_bars(spark, scratch, start="2022-01-01T00:00:00Z").count() == 1500 - 365
    assert reports.report_bars(spark, scratch, year="2020").count() == 0


@pytest.fixture()
def quote_dir(spark, scratch):
    closes = {"A": ["4", "8", "2", "8", "2"], "B": ["1", "2"], "C,\"é": ["-", "3"]}
    rows = [(f"{s}.csv", len(c) - i, f"{i + 1:02}.01.2021", x, "1", "1", "", None) for s, c in closes.items() for i, x in enumerate(c)]
    spark.createDataFrame(rows, "source_file string, line_no long, fecha string, ultimo string, apertura string, "
                                "maximo string, minimo string, var_pct string").write.parquet(f"{scratch}/quote_rows.parquet")
    return scratch


def test_worst_fall_of_each_instrument(spark, quote_dir):
    found = quotes.query_quote_bars(spark, quote_dir).collect()
    assert {r["symbol"]: (r["peak_start"].day, r["trough_start"].day, r["drawdown"]) for r in found} == {
        "A": (2, 3, 0.75), "B": (1, 1, 0.0), "C,\"é": (2, 2, 0.0)}
    text = "WITH x AS (SELECT symbol FROM bars WHERE symbol RLIKE '^[AB]{1}$') SELECT count(*) AS n FROM x;"
    assert quotes.query_quote_bars(spark, quote_dir, text).first()["n"] == 7


def test_second_stage_reads_the_first_one(spark, quote_dir, tmp_path):
    out = str(tmp_path / "out")
    rows = quotes.stage_then_convert_quote_files(spark, quote_dir, out).collect()
    assert len(rows) == 9 and {r["symbol"] for r in rows} == {"A", "B", "C,\"é"}
    assert {(r["minimo"], r["var"]) for r in rows} == {(None, None)}
    assert sorted(r["idx"] for r in rows if r["symbol"] == "A") == [0, 1, 2, 3, 4]
    with pytest.raises(Exception, match="(?i)exist"):
        quotes.stage_then_convert_quote_files(spark, quote_dir, out)
