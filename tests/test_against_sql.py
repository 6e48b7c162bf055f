"""Every job with a reference SQL statement returns the same rows as DuckDB.

Runs at sf0.001, sf0.01 and on the odd tables (nulls, repeated rows and keys).
"""

from __future__ import annotations

import pytest

from candela.plans import candles, catalog, history_merge, market, price_files, quotes, reports, trades
from candela.plans import oracle_sql as O
from tests.compare import assert_same

JOBS = {
    "peak_high": candles.peak_high,
    "trough_low": candles.trough_low,
    "lowest_close_day": candles.lowest_close_day,
    "price_extremes": candles.price_extremes,
    "avg_close": candles.avg_close,
    "avg_high": candles.avg_high,
    "avg_low": candles.avg_low,
    "avg_lowest_close_by_day": candles.avg_lowest_close_by_day,
    "rank_by_peak": candles.rank_by_peak,
    "rank_by_trough": candles.rank_by_trough,
    "rank_by_avg_high": candles.rank_by_avg_high,
    "rank_by_avg_low": candles.rank_by_avg_low,
    "rank_by_lowest_close": candles.rank_by_lowest_close,
    "rank_days_by_lowest_close": candles.rank_days_by_lowest_close,
    "series_row_index": candles.series_row_index,
    "candle_history_to_peak": candles.candle_history_to_peak,
    "candle_closes_at_or_above_mean": candles.candle_closes_at_or_above_mean,
    "candle_avg_close_monthly": candles.candle_avg_close_monthly,
    "candle_bars_at_min_close": candles.candle_bars_at_min_close,
    "first_bars_per_symbol": candles.first_bars_per_symbol,
    "normalize_candle_files": candles.normalize_candle_files,
    "validate_candle_rows": candles.validate_candle_rows,
    "symbol_extremes_report": reports.symbol_extremes_report,
    "symbol_averages_report": reports.symbol_averages_report,
    "stage_quote_files": quotes.stage_quote_files,
    "convert_quote_numbers": quotes.convert_quote_numbers,
    "normalize_quote_files": quotes.normalize_quote_files,
    "unified_bars": quotes.unified_bars,
    "bars_at_max_close": quotes.bars_at_max_close,
    "bars_at_min_close": quotes.bars_at_min_close,
    "bars_at_max_high": quotes.bars_at_max_high,
    "bars_at_min_low": quotes.bars_at_min_low,
    "history_to_peak": quotes.history_to_peak,
    "history_to_trough": quotes.history_to_trough,
    "closes_at_or_above_mean": quotes.closes_at_or_above_mean,
    "avg_close_all_time": quotes.avg_close_all_time,
    "avg_close_monthly": quotes.avg_close_monthly,
    "quote_price_extremes": quotes.quote_price_extremes,
    "rank_instruments_by_peak": quotes.rank_instruments_by_peak,
    "recent_closes_above_mean": quotes.recent_closes_above_mean,
    "recent_monthly_avg_close": quotes.recent_monthly_avg_close,
    "recent_history_to_peak": quotes.recent_history_to_peak,
    "recent_history_to_trough": quotes.recent_history_to_trough,
    "export_symbol_catalog": catalog.export_symbol_catalog,
    "select_new_pairs": catalog.select_new_pairs,
    "pairs_by_base": catalog.pairs_by_base,
    "catalog_incomplete_records": catalog.catalog_incomplete_records,
    "candles_for_pairs": catalog.candles_for_pairs,
    "avg_close_of_new_pairs": catalog.avg_close_of_new_pairs,
    "flatten_history_responses": catalog.flatten_history_responses,
    "failed_history_requests": catalog.failed_history_requests,
    "download_selected_history": catalog.download_selected_history,
    "acquire_market_data": catalog.acquire_market_data,
    "plan_history_requests": catalog.plan_history_requests,
    "new_listing_performance": catalog.new_listing_performance,
    "audit_price_files": price_files.audit_price_files,
    "compare_refreshed_candle_files": price_files.compare_refreshed_candle_files,
    "rebuild_from_saved_responses": catalog.rebuild_from_saved_responses,
    "sql_over_bars": quotes.query_quote_bars,
    "upsert_candle_history": history_merge.upsert_candle_history,
    "dedupe_trade_ticks": trades.dedupe_trade_ticks,
    "daily_bars_from_trades": trades.daily_bars_from_trades,
    "hourly_bars_from_trades": trades.hourly_bars_from_trades,
    "monthly_bars_from_trades": trades.monthly_bars_from_trades,
    "rank_peaks_from_trades": trades.rank_peaks_from_trades,
    "rank_troughs_from_trades": trades.rank_troughs_from_trades,
    "avg_daily_close_from_trades": trades.avg_daily_close_from_trades,
    "avg_lowest_close_by_day_from_trades": trades.avg_lowest_close_by_day_from_trades,
    "merge_daily_history": market.merge_daily_history,
    "compare_coins_with_market": market.compare_coins_with_market,
    "turnover_by_market": market.turnover_by_market,
}

SQL = O.by_query()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, data_root, name, scale):
    data_dir = f"{data_root}/{scale}"
    assert_same(JOBS[name](spark, data_dir), data_dir, SQL[name])
