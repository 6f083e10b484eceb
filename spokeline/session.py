"""Session helpers: a sensible local session and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "spokeline") -> SparkSession:
    """A session for local runs and tests.

    On a cluster, use the session the platform gives you; every analysis only
    needs a ``SparkSession`` and leaves its settings as they were.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and state, as the cluster names it.

    Reads ``spark.checkpoint.dir`` from the session.  Only a local session may
    leave it unset: then a fresh local folder is created and recorded in the
    session so that later calls agree.  On a cluster a machine-local folder
    would lose data, so an unset folder is an error there.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        master = spark.sparkContext.master
        if not (master == "local" or master.startswith("local[")):
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder that all executors share (master is {master})")
        root = tempfile.mkdtemp(prefix="spokeline-ckpt-")
        spark.conf.set(CHECKPOINT_KEY, root)
    spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return root
