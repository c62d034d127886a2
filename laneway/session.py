"""Session helpers: building a local session, scratch folders and session-scoped settings."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def local_session(app: str = "laneway", cores: int | str = "*", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A local session for tests and command-line runs; on a cluster, pass the cluster's session instead."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names, if any."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None) or None


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder; only when none is set, set ``fallback`` (as tests do)."""
    found = checkpoint_dir(spark)
    if found:
        return found
    spark.sparkContext.setCheckpointDir(fallback)
    return spark.sparkContext.getCheckpointDir()


def shared_root(spark: SparkSession) -> str:
    """A folder every executor can reach: the checkpoint folder, else the warehouse folder.

    Raises an error where that would be a local folder of each machine of a cluster.
    """
    root = checkpoint_dir(spark)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        if _on_local_disk(spark, root) and not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return root.rstrip("/")


def qualified_path(spark: SparkSession, path: str) -> str:
    """A path with its file system's scheme, as Spark reports the paths of files."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(found).toString()


def _on_local_disk(spark: SparkSession, path: str) -> bool:
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path).getFileSystem(hadoop).getUri().getScheme() == "file"


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared root for one run of a job (outputs, stream checkpoints)."""
    return f"{shared_root(spark)}/laneway-runs/{name}-{uuid.uuid4().hex[:12]}"


def unique_name(prefix: str) -> str:
    """A unique identifier-safe name, for per-run tables and databases."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def enable_legacy_charsets(spark: SparkSession) -> None:
    """Allow GBK and other legacy Java charsets in ``decode``/``encode``; bad bytes become U+FFFD.

    The settings are runtime SQL settings and must still hold when a lazy plan executes, so they stay on.
    """
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    spark.conf.set("spark.sql.legacy.codingErrorAction", "true")
