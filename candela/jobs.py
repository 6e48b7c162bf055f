"""Names of the runnable jobs, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]


def all_jobs() -> dict[str, Job]:
    """Every job that takes (spark, data_dir), by name."""
    from candela.plans import candles, catalog, history_merge, market, price_files, quotes, reports, trades
    from candela.streaming import trades as streams

    modules = (candles, quotes, catalog, history_merge, price_files, trades, market, reports, streams)
    found: dict[str, Job] = {}
    for module in modules:
        for name in getattr(module, "JOBS", ()):
            found[name] = getattr(module, name)
    return found
