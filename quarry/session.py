"""Session helpers: where jobs keep checkpoints and outputs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "quarry.output.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder: ``spark.checkpoint.dir``, or the context's checkpoint folder.

    A cluster must name a shared folder there. Only a local session without the setting gets a
    fresh folder of its own, because a machine-local folder is useless to remote executors.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        path = tempfile.mkdtemp(prefix="quarry-ckpt-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path


def output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``.

    Outputs go under ``quarry.output.dir`` when set, else under the checkpoint folder.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None) or os.path.join(checkpoint_dir(spark), "outputs")
    return os.path.join(root, f"{job}-{uuid.uuid4().hex[:12]}")


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "quarry",
                  checkpoint: str | None = None, driver_memory: str = "8g") -> SparkSession:
    """A session with adaptive execution on, the UI off and UTC time."""
    builder = SparkSession.builder.config("spark.driver.memory", driver_memory)
    if checkpoint:
        builder = builder.config("spark.checkpoint.dir", checkpoint)
    spark = (
        builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark
