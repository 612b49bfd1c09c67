"""Session helpers: time zone, JSON rules and durable work folders."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "postpulse",
                  shuffle_partitions: int = 8) -> SparkSession:
    """Session with the settings the jobs assume: UTC, AQE on, no UI."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.variant.allowDuplicateKeys", "true")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    return spark


def use_utc(spark: SparkSession) -> None:
    """Event times are stored and reported in UTC; pin the session zone to it.

    Also lets JSON objects repeat a key, of which the last counts, as feeds may do.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``."""
    sc_dir = spark.sparkContext.getCheckpointDir()
    if sc_dir:
        return sc_dir.rstrip("/")
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        spark.sparkContext.setCheckpointDir(conf_dir)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; jobs need a shared folder for checkpoints "
        "and staged tables")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, inside the shared checkpoint folder."""
    return f"{shared_dir(spark)}/postpulse-{name}-{uuid.uuid4().hex[:12]}"

