"""Session settings and the shared working folder of a job."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"

# Settings the jobs are designed around; applied by build_session and
# recommended for any session that runs them.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": UTC,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The runtime size check behind every per-series join: a side whose shuffle
    # output is measured below this is broadcast; anything larger stays a shuffle join.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "candela",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Calendar parts (day of month, month, day boundaries) are UTC in every job."""
    spark.conf.set("spark.sql.session.timeZone", UTC)


@contextmanager
def session_settings(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    """Session settings for what runs inside; afterwards the earlier ones hold again."""
    before = {key: spark.conf.get(key) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by spark.checkpoint.dir.

    Jobs write their persistent tables, streaming checkpoints and lineage
    cuts below it, so the folder must be visible to every executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, below the shared root."""
    return f"{shared_root(spark)}/candela/{job}/{uuid.uuid4().hex}"


def materialize(spark: SparkSession, df: DataFrame, job: str, **options: str) -> DataFrame:
    """Write `df` once below the shared folder, with these Parquet options, and read it back.

    Used where a job reads the same derived table from several branches that
    need different columns (so their shuffles cannot be reused): the raw
    scan and its shuffle then run once, branches read a compact columnar
    table, and the lineage is cut, so a lost executor does not recompute it.
    """
    path = f"{new_run_dir(spark, job)}/stage"
    df.write.options(**options).parquet(path)
    return spark.read.parquet(path)
