"""Saved downloads: resumable history merge, per-pair candle files and failure records."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F
from candela.plans import catalog, history_merge, reports
from candela.sources.tables import read_table
from tests.compare import bag


def _bar(day: int, close: float) -> dict:
    t = f"2021-01-{day:02d}T00:00:00.0000000Z"
    return {"time_period_start": t, "time_period_end": t, "time_open": t, "time_close": t,
            "price_open": close, "price_high": close, "price_low": close, "price_close": close,
            "volume_traded": 1.0, "trades_count": 1}


def _responses(spark):
    # Invented downloads: a later response revises the last bar of an earlier one;
    # then an error, an empty array and a cut-off body.
    rows = [
        (1, "P", "1DAY", 100, 200, "2022-07-01 00:00:00", json.dumps([_bar(1, 1.0), _bar(2, 2.0)])),
        (2, "P", "1DAY", 100, 200, "2022-07-02 00:00:00", json.dumps([_bar(2, 2.5), _bar(3, 3.0)])),
        (3, "P", "1DAY", 100, 429, "2022-07-03 00:00:00", '{"error": "Too many requests"}'),
        (4, "Q", "1DAY", 100, 200, "2022-07-03 00:00:00", "[]"),
        (5, "Q", "1DAY", 100, 200, "2022-07-04 00:00:00", json.dumps([_bar(1, 9.0)])[:-5]),
    ]
    return spark.createDataFrame(rows, "response_id bigint, symbol_id string, period_id string, limit_n int, "
                                       "status_code int, fetched_at string, body string") \
        .withColumn("fetched_at", F.col("fetched_at").cast("timestamp")) \
        .withColumn("time_start", F.lit("2021-01-01T00:00:00"))


def test_a_run_that_stopped_before_its_ledger_is_applied_again(spark, scratch):
    responses = _responses(spark)
    store = f"{scratch}/store"
    history_merge.apply_responses(spark, responses, store)
    # Simulate a stop after the bars batch but before the ledger batch: drop the ledger.
    stopped = f"{scratch}/stopped"
    spark.read.parquet(f"{store}/bars").drop("batch_id").write.parquet(f"{stopped}/bars/batch_id=0")
    history_merge.apply_responses(spark, responses, stopped)
    assert bag(history_merge.current_bars(spark, stopped).collect()) == \
        bag(history_merge.current_bars(spark, store).collect())


def test_report_from_written_files_equals_one_from_the_bars(spark, data_root, scratch):
    found = reports.downloaded_candles_report(spark, f"{data_root}/sf0.01", out_dir=scratch)
    bars = spark.read.parquet(f"{scratch}/bars") \
        .withColumn("symbol", F.regexp_replace("symbol_id", "^BINANCE_SPOT_", ""))
    expected = reports._stack([*reports.extremes_parts(bars), *reports.averages_parts(bars)])
    rows = found.collect()
    assert {r.result for r in rows} == {"peak", "trough", "avg_close", "avg_high", "avg_low", "lowest_close", "day_avg"}
    assert bag(rows) == bag(expected.collect())


def test_a_data_folder_keeps_its_own_history(spark, data_root, scratch):
    data = f"{scratch}/tables"
    responses = read_table(spark, f"{data_root}/sf0.001", "history_responses")
    responses.where("response_id % 2 = 0").write.parquet(f"{data}/history_responses.parquet")
    history_merge.upsert_candle_history(spark, data)
    responses.where("response_id % 2 = 1").write.mode("append").parquet(f"{data}/history_responses.parquet")
    spark.catalog.refreshByPath(data)
    found = history_merge.upsert_candle_history(spark, data)
    assert [r for r in found.inputFiles() if "upto=1" in r]
    at_once = history_merge.upsert_candle_history(spark, data, store=f"{scratch}/at_once")
    assert bag(found.collect()) == bag(at_once.collect())
