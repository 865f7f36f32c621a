"""Session settings and shared folders.

``spark.checkpoint.dir`` names the shared folder used for checkpoints and for
tables the jobs write. Only a local session may leave it out.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[8]", shuffle_partitions: int = 8, app: str = "tabstat") -> SparkSession:
    """A session with the settings the operators assume (UTC, AQE, Arrow)."""
    builder = SparkSession.builder.master(master).appName(app)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    On a cluster it must be named by ``spark.checkpoint.dir`` when the session
    starts, since executors cannot see a folder that is private to one machine.
    A local session that names none gets a fresh temporary folder.
    """
    context = spark.sparkContext
    conf = spark.conf.get("spark.checkpoint.dir", None) or context.getConf().get("spark.checkpoint.dir", None)
    if conf:
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(conf)
        return conf
    if context.getCheckpointDir() is None:
        if not context.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share before starting the session")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="tabstat-ckpt-"))
    return context.getCheckpointDir()


def settled(df: DataFrame) -> DataFrame:
    """The rows computed once and stored in the shared checkpoint folder, so later reads survive lost executors."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def output_dir(spark: SparkSession, name: str) -> str:
    """Folder for a table a job writes: ``tabstat.output.dir`` or a folder under the checkpoint dir."""
    root = spark.conf.get("tabstat.output.dir", None)
    if not root:
        root = checkpoint_dir(spark).rstrip("/") + "/tabstat-tables"
    return root.rstrip("/") + "/" + name


def read_table(spark: SparkSession, folder: str, name: str):
    """One of the given Parquet tables, ``<folder>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
