"""Session settings and the shared working folder.

All times in this library are UTC instants; dates are UTC calendar dates.
Jobs that write (loads, refreshes, exports) put their tables under a folder
that every executor can reach.  On a cluster that is the folder named by
``spark.checkpoint.dir``; only a local session without that setting gets a
fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def utc_session(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC, which every date derivation assumes.

    A JSON object that repeats a key counts with the key's last value.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def at_once(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent jobs side by side and return their results.

    A small job leaves most of a cluster idle, so several take hardly longer than
    one.  All have ended when this returns or raises the first failure.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        started = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [job.result() for job in started]


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "remitlake") -> SparkSession:
    """A session configured the way the library expects (UTC, AQE on, UI off)."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide scratch folder: ``spark.checkpoint.dir`` of the session.

    When the setting is absent and the session is local, a new temporary
    folder is created and registered as the checkpoint folder.  A cluster
    session without the setting is an error, because a machine-local folder
    is not visible to the executors.
    """
    root = spark.sparkContext.getCheckpointDir()
    if root is None:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if root is None:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="remitlake-")
        spark.sparkContext.setCheckpointDir(root)
        return spark.sparkContext.getCheckpointDir() or root
    return root


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, never-used folder below the shared root for one job run.

    The root keeps its scheme, and the folder is made through Hadoop's file
    system API, so any store that the cluster can write to will do.
    """
    path = f"{shared_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    system.mkdirs(folder)
    return system.makeQualified(folder).toString()
