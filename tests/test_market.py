"""Market-wide jobs on small rows with answers worked out by hand, and bar revisions over stops and restarts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from candela.operators import market as M
from tests.compare import bag

D = Decimal
BARS = ("symbol_id string, bar_start timestamp, open decimal(18,8), high decimal(18,8), low decimal(18,8), "
        "close decimal(18,8), volume decimal(28,8), trades bigint")
TRADES = ("trade_id bigint, symbol_id string, ts timestamp, price decimal(18,8), size decimal(18,8), "
          "taker_side string, received_at timestamp")


def _at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2021, 3, day, hour)


def _bar(symbol: str, day: int | None, *prices: int | None) -> tuple:
    return (symbol, day and _at(day), *[None if p is None else D(p) for p in prices], D(1), 1)


def test_history_takes_each_bar_whole_from_one_source(spark):
    # Invented bars. Day 1: the first source lacks a price. Day 2: no source has all. Day 3: a close of zero.
    first = [_bar("A", 1, 9, None, 9, 9), _bar("A", 2, None, 1, 1, 1), _bar("A", 3, 0, 0, 0, 0), _bar("A", None, 1, 1, 1, 1)]
    second = [_bar("A", 1, 6, 6, 6, 6), _bar("A", 2, 2, 2, 2, None), _bar("A", 3, 5, 5, 5, 5), _bar("B", 1, 7, 7, 7, 7)]
    merged = M.merge_sources({"x": spark.createDataFrame(first, BARS), "y": spark.createDataFrame(second, BARS)})
    assert {(r.symbol_id, r.bar_start.day): (r.source, r.open, r.sources, r.close_spread) for r in merged.collect()} == {
        ("A", 1): ("y", 6, 2, 0.5), ("A", 2): ("x", None, 2, None), ("A", 3): ("x", 0, 2, None), ("B", 1): ("y", 7, 1, None)}


def test_coins_follow_the_market(spark):
    # Invented closes. UP doubles its market's moves around the mean; GAP misses day 3, so only day 2 has a return.
    closes = {"UP": [100, 120, 120, 144], "FLAT": [50, 50, 50, 50], "GAP": [10, 11, None, 12]}
    rows = [(s, _at(i + 1).date(), D(c)) for s, series in closes.items() for i, c in enumerate(series) if c]
    returns = M.day_returns(spark.createDataFrame(rows, "symbol string, day date, close decimal(18,8)"))
    found = {r.symbol: r for r in M.follow_market(returns).collect()}
    # The market gains 10 % on day 2 (20, 0 and 10), nothing on day 3 and 10 % on day 4.
    assert {s: r.days for s, r in found.items()} == {"UP": 3, "FLAT": 3, "GAP": 1}
    assert found["UP"].beta == pytest.approx(2) and found["UP"].correlation == pytest.approx(1)
    assert found["UP"].market_return == pytest.approx(0.2 / 3)
    assert found["FLAT"].beta == pytest.approx(0) and found["FLAT"].correlation is None
    assert found["GAP"].beta is None and found["GAP"].correlation is None


def test_turnover_adds_up_over_levels(spark):
    # Invented trades; C has no catalog record, and A's first record counts.
    rows = [(1, "A", _at(1), D(2), D(3), "buy", _at(1)), (2, "A", _at(2), D(1), D(2), "SELL", _at(2)),
            (3, "A", dt.datetime(2021, 4, 1), D(5), D(1), "", _at(2)), (4, "B", _at(1), D(1), D(1), None, _at(1)),
            (5, "C", _at(1), D(7), D(1), "SELL", _at(1))]
    records = [("V", 2, "A", "EUR"), ("V", 1, "A", " usdt "), ("V", 1, "A", " usdt "), ("W", 1, "B", "USDT")]
    found = M.market_turnover(spark.createDataFrame(rows, TRADES),
                              spark.createDataFrame(records, "exchange string, pos int, symbol_id string, asset_id_quote string"))
    march, april = dt.date(2021, 3, 1), dt.date(2021, 4, 1)
    assert bag(found.collect()) == bag([
        ("quote", "USDT", None, None, 2, 4, 14.0, 0.75), ("quote", None, None, None, 1, 1, 7.0, 0.0),
        ("exchange", "USDT", "V", None, 1, 3, 13.0, 0.75), ("exchange", "USDT", "W", None, 1, 1, 1.0, None),
        ("exchange", None, None, None, 1, 1, 7.0, 0.0),
        ("month", "USDT", "V", march, 1, 2, 8.0, 0.75), ("month", "USDT", "V", april, 1, 1, 5.0, None),
        ("month", "USDT", "W", march, 1, 1, 1.0, None), ("month", None, None, march, 1, 1, 7.0, 0.0)])


def _trade(number: int, price: int, received: dt.datetime, symbol: str = "X") -> tuple:
    return (number, symbol, _at(1, number), D(price), D(1), None, received)


# Invented trades of one day, by file. Trade 1 is delivered again, first with a later and then, before its day
# of receipt is over, with an earlier time. Trade 4 comes on two days.
FILES = [[_trade(1, 50, _at(1, 9)), _trade(2, 12, _at(1, 10))],
         [_trade(1, 99, _at(1, 12)), _trade(1, 10, _at(1, 8)), _trade(3, 11, _at(1, 13))],
         [_trade(4, 8, _at(2, 9)), _trade(2, 77, _at(2, 9)), _trade(1, 1, _at(2, 1), "Y")],
         [_trade(4, 66, _at(3, 9)), _trade(5, 20, _at(4, 9))]]
REVISIONS = [(1, 1, 10, 12, 10, 11, 3, 3), (2, 2, 10, 12, 8, 8, 4, 1), (3, 4, 10, 20, 8, 20, 5, 1)]


def _short(revisions) -> list[tuple]:
    return sorted((r.revision, r.received_day.day, int(r.open), int(r.high), int(r.low), int(r.close), r.trades, r.new_trades)
                  for r in revisions.collect())
