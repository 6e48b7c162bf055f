"""Trade bars at each period, and plan shapes that must hold at any scale."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from candela.plans import candles, catalog, quotes, trades

SCHEMA = ("trade_id bigint, symbol_id string, ts timestamp, price decimal(18,8), "
          "size decimal(28,8), taker_side string, received_at timestamp")

# Invented trades: two at the same instant (trade_id decides order), one exactly
# on a day boundary, and an exact re-delivery.
TRADES = [
    (10, "S", dt.datetime(2021, 1, 31, 23, 0), D("5"), D("1"), "BUY", dt.datetime(2021, 1, 31, 23, 0)),
    (12, "S", dt.datetime(2021, 1, 31, 23, 30), D("7"), D("1"), "BUY", dt.datetime(2021, 1, 31, 23, 30)),
    (11, "S", dt.datetime(2021, 1, 31, 23, 30), D("6"), D("2"), "SELL", dt.datetime(2021, 1, 31, 23, 30)),
    (13, "S", dt.datetime(2021, 2, 1, 0, 0), D("9"), D("1"), "buy", dt.datetime(2021, 2, 1, 0, 0)),
    (13, "S", dt.datetime(2021, 2, 1, 0, 0), D("9"), D("1"), "buy", dt.datetime(2021, 2, 3, 0, 0)),
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    candles.peak_high, candles.candle_history_to_peak, candles.series_row_index,
    candles.rank_by_lowest_close, candles.first_bars_per_symbol, quotes.history_to_peak,
    quotes.recent_closes_above_mean, catalog.select_new_pairs, catalog.pairs_by_base,
    catalog.flatten_history_responses, trades.rank_peaks_from_trades,
])
def test_plans_stay_native_and_partitioned(spark, data_root, job):
    plan = _plan(job(spark, f"{data_root}/sf0.001"))
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_top_n_per_series_limits_before_shuffle(spark, data_root):
    df = quotes.recent_closes_above_mean(spark, f"{data_root}/sf0.001")
    plan = _plan(df)
    assert "WindowGroupLimit" in plan


def test_scans_read_only_needed_columns(spark, data_root):
    df = candles.peak_high(spark, f"{data_root}/sf0.001")
    scans = [line for line in _plan(df).splitlines() if "FileScan parquet" in line]
    assert scans and all("price_low" not in s and "volume_traded" not in s for s in scans)


def _nodes(plan):
    """All nodes of a physical plan (initial plan of an adaptive one)."""
    if plan.getClass().getSimpleName() == "AdaptiveSparkPlanExec":
        plan = plan.inputPlan()
    out, stack = [], [plan]
    while stack:
        node = stack.pop()
        out.append(node)
        children = node.children()
        stack.extend(children.apply(i) for i in range(children.size()))
        if node.getClass().getSimpleName() == "AdaptiveSparkPlanExec":
            stack.append(node.inputPlan())
    return out


def _bounded(node) -> bool:
    names = {n.getClass().getSimpleName() for n in _nodes(node)}
    return bool(names & {"TakeOrderedAndProjectExec", "GlobalLimitExec", "CollectLimitExec"})


@pytest.mark.parametrize("job", [
    candles.rank_by_peak, candles.rank_days_by_lowest_close, candles.series_row_index,
    quotes.recent_monthly_avg_close, quotes.history_to_trough, trades.rank_troughs_from_trades,
])
def test_windows_without_partition_only_over_limited_input(spark, data_root, job):
    plan = job(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan()
    for node in _nodes(plan):
        if node.getClass().getSimpleName() == "WindowExec" and node.partitionSpec().isEmpty():
            assert _bounded(node), node.toString()
