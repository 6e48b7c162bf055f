"""DataFrame-to-DataFrame operators: bar normalization, per-series analytics,
catalog selection, history downloads and trade bars."""
