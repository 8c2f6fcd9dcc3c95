"""Session settings and the shared work folder.

Every job in this package runs in UTC: bar times are epoch based and the
daily queries bucket by UTC calendar date.  Tables that jobs write, stream
checkpoints and lineage cuts go under one shared folder, taken from the
session (``spark.tickframe.outputDir`` or else ``spark.checkpoint.dir``).
Only a local session without either setting gets a fresh folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.tickframe.outputDir"


def build_session(master: str = "local[*]", app: str = "tickframe",
                  shuffle_partitions: int = 8, extra: dict | None = None,
                  driver_memory: str = "8g") -> SparkSession:
    """Session with the settings the jobs assume: UTC, ANSI, AQE on, no UI.

    ``driver_memory`` applies when this call starts the JVM (in local mode
    the driver's heap is the executors' heap).
    """
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_root(spark: SparkSession) -> str:
    """Shared folder for written tables, checkpoints and lineage cuts.

    A cluster must name it (``spark.tickframe.outputDir`` or
    ``spark.checkpoint.dir``); a machine-local folder is used only when the
    session runs in local mode and names none.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            root = root.rstrip("/") + "/tickframe"
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir (or spark.tickframe.outputDir) to a shared folder")
        root = tempfile.mkdtemp(prefix="tickframe-")
        spark.conf.set(OUTPUT_DIR_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/checkpoints")
    return root


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """Folder of one job over given inputs; the same inputs give the same folder,
    so a rerun resumes (streams) or replaces (batch tables) its own output."""
    from tickframe import __version__

    tag = hashlib.sha1("|".join(os.path.abspath(p) if "://" not in p else p
                                for p in inputs).encode()).hexdigest()[:12]
    return f"{work_root(spark).rstrip('/')}/{job}/v{__version__}/{tag}"


def run_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A new folder for one run of a batch job; earlier runs are left as they are."""
    import uuid

    return f"{job_dir(spark, job, *inputs)}/run-{uuid.uuid4().hex[:12]}"
