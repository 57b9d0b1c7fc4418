"""Session helpers shared by all jobs.

Jobs never pick a scratch location on their own when running on a cluster: they
use the shared folder named by ``spark.checkpoint.dir``.  Only a local session
without that setting (tests, a laptop) gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """All timestamps in the logs are UTC; pin the session time zone to match."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    conf_value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf_value:
        return conf_value
    try:
        value = spark.conf.get("spark.checkpoint.dir", None)
    except Exception:
        value = None
    return value or None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    Reads ``spark.checkpoint.dir``.  When it is unset and the session runs in
    local mode, a fresh temporary folder is used and registered as the
    checkpoint dir; on a cluster an unset value is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = _configured_checkpoint_dir(spark)
    if root is None:
        existing = sc.getCheckpointDir()
        if existing:
            return existing.rstrip("/") + "/adlogkit"
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster"
            )
        root = tempfile.mkdtemp(prefix="adlogkit-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    User functions defined in the package are sent to tasks by reference, so
    the workers need the package itself.  When the checkpoint folder is a
    local or mounted path, the package is zipped there and added with
    ``addPyFile``; with a remote file system, submit the package with
    ``--py-files`` (or install it on the workers) instead.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    target = f"{checkpoint_root(spark)}/adlogkit-{uuid.uuid4().hex[:8]}.zip"
    local = target[len("file:"):] if target.startswith("file:") else target
    if "://" not in local:
        os.makedirs(os.path.dirname(local), exist_ok=True)
        with zipfile.ZipFile(local, "w") as zf:
            for root, _, files in os.walk(pkg_dir):
                for f in files:
                    if f.endswith(".py") or f.endswith(".sql"):
                        full = os.path.join(root, f)
                        zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
        sc.addPyFile(local)
    _SHIPPED.add(app)


def stage(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write a table under the checkpoint root and return it read back.

    This cuts the lineage like a reliable checkpoint, computes the table only
    once (a plain checkpoint evaluates it a second time to write it), and the
    files outlive any executor.  With ``path`` the table replaces what that
    folder held, which lets iterations reuse two folders in turn.
    """
    if path is None:
        path = scratch_path(df.sparkSession, name)
        df.write.parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def recommended_settings(shuffled_bytes: int, streaming_state: bool = False) -> dict[str, str]:
    """Session settings for jobs whose largest shuffle moves ``shuffled_bytes``.

    Shuffle partitions are sized for about 256 MB each before adaptive
    execution merges small ones.  The reports shuffle partial aggregates, a small
    part of their input, so size this by what is shuffled and not by the input; adaptive execution also splits skewed join
    partitions and turns joins with a small side (measured at run time) into
    broadcasts.  With ``streaming_state`` the state store keeps its keys in
    RocksDB, so large running counts spill to local disk instead of the heap.
    """
    target = 256 * 1024 * 1024
    # A stream keeps one state store per partition for ever, so it gets a fixed, modest number.
    partitions = 200 if streaming_state else max(200, -(-shuffled_bytes // target))
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.sql.session.timeZone": "UTC",
    }
    if streaming_state:
        settings["spark.sql.streaming.stateStore.providerClass"] = (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        )
    return settings
