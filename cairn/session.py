"""Session helpers: building a session, shared work folders."""

from __future__ import annotations

import contextlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app: str = "cairn", shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC clock, AQE on, UI off."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", os.environ.get("CAIRN_DRIVER_MEMORY", "8g"))
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder). Only when neither is set, as in a local test session, a fresh
    local folder is made and registered.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not (sc.master == "local" or sc.master.startswith("local[")):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="cairn-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one job's outputs."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/cairn/{name}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    """Location of one input table (one Parquet file or folder) in ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")


@contextlib.contextmanager
def session_conf(spark: SparkSession, settings: dict[str, str]):
    """Set SQL settings for the duration of a block, then restore them."""
    saved = {}
    for conf_key, value in settings.items():
        saved[conf_key] = spark.conf.get(conf_key, None)
        spark.conf.set(conf_key, value)
    try:
        yield
    finally:
        for conf_key, value in saved.items():
            if value is None:
                spark.conf.unset(conf_key)
            else:
                spark.conf.set(conf_key, value)
