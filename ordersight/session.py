"""Session settings and the shared work folder.

Jobs that store tables or keep progress need a folder every executor can
reach. It is taken from the session's `spark.checkpoint.dir`, which a cluster
points at shared storage. Only a local session without that setting gets a
fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job of this library expects; any of them can be overridden.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "ordersight", driver_memory: str = "8g") -> SparkSession:
    """A local session with the settings above, for laptops and tests.

    In local mode the driver JVM runs every task, so it gets the memory a
    broadcast table or a sort needs; the setting only applies when this call
    starts the JVM.
    """
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
               .config("spark.driver.memory", driver_memory))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    A local session without the setting gets a new temporary folder, which is
    then also used for RDD/DataFrame checkpoints. On a cluster the setting is
    required, since a machine-local folder would not be shared.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
            current = sc.getCheckpointDir() or current
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ordersight-ckpt-"))
        current = sc.getCheckpointDir()
    return current.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job`, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/ordersight/{job}/{uuid.uuid4().hex}"


def export_dir(spark: SparkSession, job: str) -> str:
    """Where `job` exports to if it is given no folder: always the same one, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/ordersight/exports/{job}"
