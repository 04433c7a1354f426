"""Readers for the landed and log tables, and the shared working folder.

Every table lives as Parquet under one root folder (`{root}/{name}.parquet`).
Readers return lazy DataFrames so that Catalyst prunes columns and pushes
filters into the scan.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

LANDED_BARS = "landed_bars"
LANDED_INTRADAY = "landed_intraday"
TICKS = "ticks"
FX_RATES = "fx_rates"
TICKER_CONFIG = "ticker_config"
ALERTS = "model_health_alerts"
RETRAINING_JOBS = "retraining_jobs"
RUN_LOG = "run_log"
MANUAL_RETRAINS = "manual_retrains"
TRADING_SESSIONS = "trading_sessions"

# Default evaluation instant for time-relative questions (freshness, cooldowns,
# health windows). Jobs take it as a parameter; nothing reads the wall clock.
DEFAULT_AS_OF = datetime(2025, 1, 1, 0, 0, 0, tzinfo=timezone.utc)

_run_dirs: set[str] = set()


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from `spark.checkpoint.dir`.

    Only a local-mode session without the setting gets a fresh folder of its
    own, which is then registered as its checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="marketweave-")
    sc.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run's outputs."""
    path = os.path.join(shared_dir(spark), "marketweave", f"{label}-{uuid.uuid4().hex[:12]}")
    _run_dirs.add(path)
    return path


def remove_run_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder that new_run_dir gave to this process; any other is refused."""
    _run_dirs.remove(path)
    made = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    made.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(made, True)


@contextmanager
def scratch_dir(spark: SparkSession, label: str) -> Iterator[str]:
    """A fresh folder for a step's intermediates; it goes when the step is over, whatever its outcome."""
    path = new_run_dir(spark, label)
    try:
        yield path
    finally:
        remove_run_dir(spark, path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute df once into the shared checkpoint folder and return the stored copy.

    Used for intermediates that a plan reads several times; it also cuts the
    lineage, so a lost executor recomputes from the stored copy, not from the
    landed tables.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
