"""Per-series analytics over a bar table keyed by (series key, bar_start).

Design for skew: one series may hold a large share of all rows, so no
operator here puts a whole series into one task. Per-series values come
from aggregates that Spark combines map-side; rows are matched back to
them by equi-joins whose keys include the matched value, or by salted
joins (join_per_series), so a hot series spreads over many partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.functions.parse import exact_mean

Keys = Sequence[str]


def _keys(key: str | Keys) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


# Buckets a series is spread over when rows are joined to one-row-per-series values.
SALT_BUCKETS = 32


def join_per_series(rows: DataFrame, per_series: DataFrame, key: str | Keys = "symbol",
                    how: str = "inner", spread_by: Sequence[str] = ("bar_start",),
                    buckets: int = SALT_BUCKETS) -> DataFrame:
    """Join rows to a table with one row per series, without one task per series.

    Each row gets a salt from its own columns (hash of `spread_by` mod
    `buckets`); the per-series side is repeated once per salt; the join runs
    on (series, salt). A dominant series is so spread over `buckets`
    partitions whatever the join strategy. Adaptive execution may still
    broadcast the per-series side when it measures small. Works for inner,
    left outer, left semi and left anti joins.
    """
    keys = _keys(key)
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(*spread_by), F.lit(buckets)))
    repeated = per_series.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(buckets - 1).cast("bigint"))))
    return salted.join(repeated, [*keys, "_salt"], how).drop("_salt")


def series_extremes(bars: DataFrame, key: str | Keys = "symbol") -> DataFrame:
    """Whole-series max high, min low, max close and min close (nulls skipped)."""
    return bars.groupBy(*_keys(key)).agg(
        F.max("high").alias("max_high"), F.min("low").alias("min_low"),
        F.max("close").alias("max_close"), F.min("close").alias("min_close"))


def rows_at_extreme(bars: DataFrame, value: str, largest: bool,
                    key: str | Keys = "symbol") -> DataFrame:
    """Every row whose `value` equals its series' largest (or smallest) non-null value.

    Ties all survive; null values never match. The semi-join is keyed on
    (series, value), so even a dominant series is spread across partitions.
    """
    keys = _keys(key)
    agg = F.max(value) if largest else F.min(value)
    extreme = bars.groupBy(*keys).agg(agg.alias(value)).where(F.col(value).isNotNull())
    return bars.join(extreme, [*keys, value], "left_semi")


def series_means(bars: DataFrame, columns: Sequence[str], key: str | Keys = "symbol",
                 prefix: str = "avg_") -> DataFrame:
    """Exact means of the given price columns per series (null when all are null)."""
    return bars.groupBy(*_keys(key)).agg(*[exact_mean(c).alias(prefix + c) for c in columns])


def first_reach(bars: DataFrame, value: str, largest: bool,
                key: str | Keys = "symbol", ts: str = "bar_start") -> DataFrame:
    """Per series, the earliest `ts` at which `value` hit its extreme, as column `reach_ts`.

    One aggregate: the max of (value, -time) picks the extreme value and,
    among its ties, the earliest time. Series with only null values give no row.
    """
    keys = _keys(key)
    v = F.col(value) if largest else -F.col(value)
    candidate = F.when(F.col(value).isNotNull(), F.struct(v.alias("v"), (-F.unix_micros(ts)).alias("t")))
    return (bars.groupBy(*keys).agg(F.max(candidate).alias("_best"))
            .where(F.col("_best").isNotNull())
            .select(*keys, F.timestamp_micros(-F.col("_best.t")).alias("reach_ts")))


def history_to_extreme(bars: DataFrame, value: str, largest: bool,
                       key: str | Keys = "symbol", ts: str = "bar_start") -> DataFrame:
    """Bars from the series start through the first bar where `value` reached its extreme."""
    keys = _keys(key)
    reach = first_reach(bars, value, largest, keys, ts)
    return (join_per_series(bars, reach, keys, spread_by=(ts,))
            .where(F.col(ts) <= F.col("reach_ts"))
            .drop("reach_ts"))


def at_or_above_mean(bars: DataFrame, value: str = "close", key: str | Keys = "symbol") -> DataFrame:
    """Rows whose non-null `value` is at or above the series mean, compared exactly.

    value >= sum / n is tested as value * n >= sum in decimals, so three
    closes of 0.1 all qualify (a double mean would exceed 0.1).
    """
    keys = _keys(key)
    stats = (bars.groupBy(*keys)
             .agg(F.sum(value).alias("_total"), F.count(value).cast("decimal(19,0)").alias("_n"))
             .where(F.col("_n") > 0))
    return (join_per_series(bars, stats, keys)
            .where(F.col(value).isNotNull() & (F.col(value) * F.col("_n") >= F.col("_total")))
            .drop("_total", "_n"))


def series_ordinal(bars: DataFrame, key: str | Keys = "symbol", ts: str = "bar_start",
                   newest_first: bool = False, out: str = "idx",
                   bucket: str = "month") -> DataFrame:
    """Zero-based position of each row within its series ordered by `ts`.

    `ts` must be unique within a series. Instead of one window over the whole
    series, rows are counted per (series, calendar bucket); a window over those
    small counts gives each bucket's offset, and a window within the bucket
    numbers the rows. No task ever holds more than one bucket of one series.
    """
    keys = _keys(key)
    b = F.date_trunc(bucket, F.col(ts))
    with_bucket = bars.withColumn("_bucket", b)
    order_bucket = F.col("_bucket").desc() if newest_first else F.col("_bucket").asc()
    counts = with_bucket.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy(order_bucket) \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_bucket",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    order_ts = F.col(ts).desc() if newest_first else F.col(ts).asc()
    within = Window.partitionBy(*keys, "_bucket").orderBy(order_ts)
    return (with_bucket.join(offsets, [*keys, "_bucket"])
            .withColumn(out, F.col("_offset") + F.row_number().over(within) - 1)
            .drop("_bucket", "_offset"))


def top_n(df: DataFrame, order: Sequence[Column], n: int = 20, position: str = "position") -> DataFrame:
    """The first n rows in `order`, numbered 1..n.

    Plans as a distributed top-k (TakeOrderedAndProject); the numbering runs
    on the n survivors only.
    """
    head = df.orderBy(*order).limit(n)
    return head.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_n_per_series(df: DataFrame, order: Sequence[Column], n: int = 20,
                     key: str | Keys = "symbol", position: str = "position") -> DataFrame:
    """The first n rows of each series in `order`, numbered 1..n per series.

    A row_number filter with a literal bound plans as a WindowGroupLimit that
    also runs before the shuffle, so each map task sends at most n rows per series.
    """
    w = Window.partitionBy(*_keys(key)).orderBy(*order)
    return (df.withColumn(position, F.row_number().over(w).cast("int"))
            .where(F.col(position) <= n))


def monthly_means(bars: DataFrame, value: str = "close", key: str | Keys = "symbol",
                  ts: str = "bar_start", out: str = "avg_close") -> DataFrame:
    """Exact mean of `value` per series and calendar month of `ts`."""
    keys = _keys(key)
    return (bars.groupBy(*keys, F.year(ts).alias("year"), F.month(ts).alias("month"))
            .agg(exact_mean(value).alias(out)))


def lowest_close_days(bars: DataFrame, key: str | Keys = "symbol") -> DataFrame:
    """Per series, one row per bar at the lowest close: key, min_close and its day of month."""
    keys = _keys(key)
    return (rows_at_extreme(bars, "close", largest=False, key=keys)
            .select(*keys, F.col("close").alias("min_close"),
                    F.dayofmonth("bar_start").alias("day")))


def mean_lowest_close_by_day(lowest: DataFrame) -> DataFrame:
    """Average the per-series lowest closes by day of month; every tied row counts."""
    return lowest.groupBy("day").agg(exact_mean("min_close").alias("avg_min_close"))


def daily_closes(bars: DataFrame, key: str | Keys = "symbol", ts: str = "bar_start") -> DataFrame:
    """One close above zero per series and calendar day: that of the day's latest bar with one."""
    return (bars.where(F.col("close") > 0).groupBy(*_keys(key), F.to_date(ts).alias("day"))
            .agg(F.max_by("close", ts).alias("close")))


def performance_by_age(bars: DataFrame, key: str | Keys = "symbol", ts: str = "bar_start") -> DataFrame:
    """How all series fare with age: closes relative to each series' first day, by days since then.

    Only closes above zero count, and of several bars on one day the latest. Days without a bar leave a
    gap. `pairs` series have a bar at an age, and `below_start` of them closed below their first day.
    """
    keys = _keys(key)
    days = daily_closes(bars, keys, ts).withColumnRenamed("day", "_day")
    starts = days.groupBy(*keys).agg(F.min("_day").alias("_first"), F.min_by("close", "_day").alias("_start"))
    aged = join_per_series(days, starts, keys, spread_by=("_day",))
    ratio = F.col("close").cast("double") / F.col("_start").cast("double")
    return aged.groupBy(F.date_diff("_day", "_first").alias("age_days")).agg(
        F.count("*").alias("pairs"), F.avg(ratio).alias("avg_ratio"),
        F.count_if(F.col("close") < F.col("_start")).alias("below_start"))
