"""Session settings and the shared working folder for materialised tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: ANSI arithmetic is left on (bad casts go through
# try_ functions), adaptive execution re-plans joins and partition counts at run
# time and splits skewed shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# The JVM interprets methods longer than this many bytes instead of compiling them.  Spark then evaluates wide rows
# operator by operator, in short methods, and not in a single long one.
METHOD_LIMIT = ("spark.sql.codegen.hugeMethodLimit", "8000")


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "merchwatch",
                  extra: dict | None = None) -> SparkSession:
    """A local session for tests and single-machine runs (no web UI)."""
    b = SparkSession.builder.master(f"local[{cores}]").appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.driver.memory"] = "8g"
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def compile_wide_rows(spark: SparkSession) -> None:
    """Keep the code for wide rows compiled, unless the session has a method limit of its own."""
    name, limit = METHOD_LIMIT
    if spark.conf.get(name, None) is None:
        spark.conf.set(name, limit)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder named in ``spark.checkpoint.dir`` (or set on the context)."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if d:
        return d
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, creating a private one only
    when none is configured and the session runs in local mode."""
    d = checkpoint_dir(spark)
    if d:
        spark.sparkContext.setCheckpointDir(d)
        return d
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder on shared storage for this cluster"
        )
    d = tempfile.mkdtemp(prefix="merchwatch-checkpoints-")
    spark.conf.set("spark.checkpoint.dir", d)
    spark.sparkContext.setCheckpointDir(d)
    return d


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's materialised tables under the shared checkpoint
    folder; never reused, so a rerun cannot read a half-written earlier result."""
    base = ensure_checkpoint_dir(spark)
    return os.path.join(base, "merchwatch", f"{name}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, name: str = "table", compression: str = "snappy") -> DataFrame:
    """Write a table to a new folder under spark.checkpoint.dir and read it from there.

    The table outlives the executors that made it, and later steps read only the columns they need."""
    path = work_folder(df.sparkSession, name)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
