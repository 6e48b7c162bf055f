"""candela: market price history analytics on Spark.

Reads symbol catalogs, candle files, locale-formatted quote files, raw candle
history downloads and trade ticks; normalizes them into typed bar tables; and
answers per-instrument questions (extremes, means, history up to a peak,
rankings) for every instrument at once with DataFrame operators.
"""

__version__ = "0.1.0"
