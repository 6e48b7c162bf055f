"""Property tests: series operators against brute-force Python on random small bar sets."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from candela.operators import series as S

SCHEMA = "symbol string, bar_start timestamp, high decimal(18,8), close decimal(18,8)"

# Random made-up series: few symbols, days spread over several months, prices
# from a small set so ties are common, and some null prices.
price = st.one_of(st.none(), st.sampled_from([Decimal("0.1"), Decimal("1"), Decimal("2.5"), Decimal("7")]))
bar = st.tuples(st.sampled_from(["A", "B", "C"]), st.integers(0, 120), price, price)
bar_sets = st.lists(bar, min_size=1, max_size=40, unique_by=lambda b: (b[0], b[1]))


def _rows(bars):
    start = dt.datetime(2021, 1, 1)
    return [(s, start + dt.timedelta(days=d), h, c) for s, d, h, c in bars]


def _brute(rows):
    by_symbol: dict[str, list] = {}
    for r in rows:
        by_symbol.setdefault(r[0], []).append(r)
    newest_first, to_peak, above = {}, set(), set()
    for sym, rs in by_symbol.items():
        for i, r in enumerate(sorted(rs, key=lambda r: r[1], reverse=True)):
            newest_first[(sym, r[1])] = i
        highs = [r[2] for r in rs if r[2] is not None]
        if highs:
            first = min(r[1] for r in rs if r[2] == max(highs))
            to_peak |= {(sym, r[1]) for r in rs if r[1] <= first}
        closes = [r[3] for r in rs if r[3] is not None]
        if closes:
            total = sum(closes)
            above |= {(sym, r[1]) for r in rs if r[3] is not None and r[3] * len(closes) >= total}
    return newest_first, to_peak, above


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(bars=bar_sets)
def test_series_operators_match_brute_force(spark, bars):
    rows = _rows(bars)
    df = spark.createDataFrame(rows, SCHEMA)
    newest_first, to_peak, above = _brute(rows)
    got_idx = {(r.symbol, r.bar_start): r.idx for r in S.series_ordinal(df, newest_first=True).collect()}
    assert got_idx == newest_first
    got_peak = {(r.symbol, r.bar_start) for r in S.history_to_extreme(df, "high", True).collect()}
    assert got_peak == to_peak
    got_above = {(r.symbol, r.bar_start) for r in S.at_or_above_mean(df, "close").collect()}
    assert got_above == above
