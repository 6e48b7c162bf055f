"""Invariants: order and partitioning do not matter, series do not interfere."""

from __future__ import annotations

from pyspark.sql import functions as F

from candela.operators import bars as B
from candela.operators import series as S
from candela.plans import candles, quotes, reports
from candela.plans.oracle_sql import by_query
from candela.sources.tables import read_table
from tests.compare import bag


def _quote_results(rows):
    bars = S.series_ordinal(B.quote_bars(rows), newest_first=True)
    return {
        "max_high": S.rows_at_extreme(bars, "high", True),
        "to_peak": S.history_to_extreme(bars, "high", True),
        "above_mean": S.at_or_above_mean(bars, "close"),
        "monthly": S.monthly_means(bars),
    }


def test_line_order_and_partitioning_do_not_matter(spark, data_root):
    rows = read_table(spark, f"{data_root}/odd", "quote_rows")
    shuffled = rows.orderBy(F.rand(7)).repartition(5)
    a, b = _quote_results(rows), _quote_results(shuffled)
    for name in a:
        assert bag(a[name].collect()) == bag(b[name].collect()), name


def test_adding_an_instrument_leaves_others_unchanged(spark, data_root):
    rows = read_table(spark, f"{data_root}/sf0.01", "quote_rows")
    names = [r.source_file for r in rows.select("source_file").distinct().orderBy("source_file").collect()]
    without = rows.where(F.col("source_file") != names[0])
    full, part = _quote_results(rows), _quote_results(without)
    for name in full:
        kept = full[name].where(F.col("symbol") != names[0].removesuffix(".csv"))
        assert bag(kept.collect()) == bag(part[name].collect()), name


def test_history_to_peak_ends_on_a_bar_at_the_highest_high(spark, data_root):
    data = f"{data_root}/sf0.01"
    last = quotes.history_to_peak(spark, data).groupBy("symbol").agg(F.max("bar_start").alias("bar_start"))
    at_max = quotes.bars_at_max_high(spark, data).select("symbol", "bar_start")
    assert last.join(at_max, ["symbol", "bar_start"], "left_anti").count() == 0


def test_report_parts_equal_the_standalone_jobs(spark, data_root):
    data = f"{data_root}/sf0.01"
    report = reports.symbol_averages_report(spark, data)
    lows = report.where("result = 'avg_low'").select("position", "symbol", F.col("value").alias("avg_low"))
    assert bag(lows.collect()) == bag(candles.rank_by_avg_low(spark, data).collect())
    q = reports.quote_report(spark, data)
    mine = q.where("result = 'max_high'").select("symbol", "bar_start")
    want = quotes.bars_at_max_high(spark, data).select("symbol", "bar_start")
    assert bag(mine.collect()) == bag(want.collect())
    means = q.where("result = 'avg_close'").select("symbol", "value")
    assert bag(means.collect()) == bag(quotes.avg_close_all_time(spark, data).collect())
    parts = {r.result for r in reports.candle_report(spark, data).select("result").distinct().collect()}
    assert parts == {"peak", "trough", "avg_close", "avg_high", "avg_low", "lowest_close", "day_avg"}


def test_sql_over_bars_matches_the_operator(spark, data_root):
    from candela.plans.sql import sql_over_bars

    bars = candles.load_candle_bars(spark, f"{data_root}/sf0.01", ["high"])
    via_sql = sql_over_bars(spark, bars, "SELECT symbol, high FROM {bars} b WHERE b.high = "
                                         "(SELECT max(high) FROM {bars} x WHERE x.symbol = b.symbol)")
    assert bag(via_sql.collect()) == bag(S.rows_at_extreme(bars, "high", True).select("symbol", "high").collect())


def test_command_line_knows_every_job():
    from candela.jobs import all_jobs

    jobs = all_jobs()
    assert {"query_quote_bars", "quote_report", "candle_report", "bars_at_period"} <= set(jobs)
    assert set(by_query()) - {"sql_over_bars"} <= set(jobs)


def test_command_line_runs_a_job_into_a_folder(spark, data_root, scratch, capsys):
    from candela.__main__ import main

    assert main(["list"]) == 0
    assert "rank_by_peak" in capsys.readouterr().out.split()
    assert main(["run", "no_such_job", f"{data_root}/sf0.001"]) == 2
    assert main(["run", "rank_by_peak", f"{data_root}/sf0.001", "--out", f"{scratch}/peaks"]) == 0
    written = spark.read.parquet(f"{scratch}/peaks")
    assert bag(written.collect()) == bag(candles.rank_by_peak(spark, f"{data_root}/sf0.001").collect())


def test_validation_splits_lines_into_quarantine_and_accepted(spark, data_root, scratch):
    data = f"{data_root}/odd"
    rejected = candles.validate_candle_rows(spark, data, out_dir=scratch)
    accepted = spark.read.parquet(f"{scratch}/accepted")
    rows = read_table(spark, data, "candle_rows")
    keys = ["source_file", "line_no"]
    assert accepted.count() + rejected.count() == rows.count()
    assert accepted.select(*keys).intersect(rejected.select(*keys)).count() == 0
    assert bag(accepted.collect()) == bag(rows.join(rejected.select(*keys), keys, "left_anti").collect())


def test_catalog_quarantine_and_complete_records_cover_the_catalog(spark, data_root, scratch):
    from candela.plans import catalog

    data = f"{data_root}/odd"
    quarantined = catalog.catalog_incomplete_records(spark, data, out_dir=scratch)
    complete = spark.read.parquet(f"{scratch}/complete")
    records = read_table(spark, data, "symbol_catalog")
    assert quarantined.count() + complete.count() == records.count()
    assert complete.where("asset_id_base IS NULL OR asset_id_quote IS NULL OR data_start IS NULL").count() == 0
