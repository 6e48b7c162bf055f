"""Merge candle-history downloads into one persistent bars table.

The store holds two batch tables (see candela.sources.batches):
<store>/bars, the bars of each applied response with its fetched_at and
response_id, and <store>/applied, the ids of the responses each run applied.
A run applies only valid responses whose ids are not in <store>/applied,
writing the bars batch first and the ledger batch second, both under the
same new batch id. A run that stops before its ledger batch commits leaves
its responses unrecorded, so the next run applies them again; that is
harmless, because the current bar of each (symbol_id, period_id, bar_start)
is the one from the latest applied response in (fetched_at, response_id)
order, the state that applying responses one by one in that order leaves.
Those bars, one row per key, are published in <store>/bars_published/upto=<n>.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.operators import history as H
from candela.session import materialize, shared_root, use_utc
from candela.sources.batches import compact_if_needed, next_batch_id, publish, read_batches, read_or_none
from candela.sources.tables import read_table

# Jobs of this module that take (spark, data_dir), for the command line.
JOBS = (
    "upsert_candle_history",
)

KEY = ("symbol_id", "period_id", "bar_start")
MERGED_COLUMNS = ("symbol_id", "period_id", *H.HISTORY_BAR_COLUMNS, "response_id")
_VALUES = tuple(c for c in H.HISTORY_BAR_COLUMNS if c != "bar_start")


def latest_per_key(rows: DataFrame) -> DataFrame:
    """Per key, the row of the latest response (fetched_at, then response_id); keeps all columns."""
    latest = F.max(F.struct("fetched_at", "response_id", *_VALUES)).alias("_v")
    return (rows.groupBy(*KEY).agg(latest)
            .select(*KEY, *[F.col(f"_v.{c}").alias(c) for c in ("fetched_at", "response_id", *_VALUES)]))


def apply_responses(spark: SparkSession, responses: DataFrame, store: str) -> int | None:
    """Apply valid responses not applied before as one new batch; returns its id (None if none)."""
    fresh = responses.where(H.is_valid())
    applied = read_or_none(spark, f"{store}/applied")
    if applied is not None:
        # Only ids meet the ledger. The new ones are stored, so Spark knows their size when it joins them to the bodies.
        asked = responses.where(F.col("status_code") == 200).select("response_id").distinct()
        new = asked.join(applied.select("response_id"), "response_id", "left_anti")
        fresh = fresh.join(materialize(spark, new, "new_responses"), "response_id", "left_semi")
        if fresh.isEmpty():
            return None
    fresh_ids = fresh.select("response_id").distinct()
    batch = next_batch_id(spark, f"{store}/applied")
    bars = H.flatten_responses(fresh).select(*KEY, "fetched_at", "response_id", *_VALUES)
    bars.write.mode("overwrite").parquet(f"{store}/bars/batch_id={batch}")
    fresh_ids.write.mode("overwrite").parquet(f"{store}/applied/batch_id={batch}")
    return batch


def merged_bars(rows: DataFrame) -> DataFrame:
    """Per key, the bar of the latest applied response containing it."""
    return latest_per_key(rows).select(*MERGED_COLUMNS)


def current_bars(spark: SparkSession, store: str) -> DataFrame:
    """The merged bars of all batches in the store."""
    return merged_bars(read_batches(spark, f"{store}/bars"))


def upsert_candle_history(spark: SparkSession, data_dir: str, store: str | None = None,
                          compact_after: int | None = None) -> DataFrame:
    """Apply every valid history download to the bars table at `store` and return the table.

    Without `store`, each data folder has one of its own below the shared folder, so a
    later run applies only responses that came since.
    With `compact_after`, the bars batches are folded into a new generation
    once more than that many are uncompacted.
    """
    use_utc(spark)
    name = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    store = store or f"{shared_root(spark)}/candela/candle_history/{name}"
    apply_responses(spark, read_table(spark, data_dir, "history_responses"), store)
    compact_if_needed(spark, f"{store}/bars", latest_per_key, compact_after)
    return publish(spark, f"{store}/bars", merged_bars)
