"""Session helpers: where a job may write intermediate and output tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_ROOT_CONF = "walltrace.output.root"


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder the cluster names for checkpoints.

    On a cluster ``spark.checkpoint.dir`` must be set to a folder all
    executors can reach.  Only a local session without that setting gets a
    fresh folder of its own, which is then registered as checkpoint dir.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if current:
        return current
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return conf_dir
    master = sc.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster run needs a shared folder")
    local = tempfile.mkdtemp(prefix="walltrace-ckpt-")
    sc.setCheckpointDir(local)
    return local


def output_root(spark: SparkSession) -> str:
    """Folder under which query runs write their tables.

    ``walltrace.output.root`` wins; otherwise a sub-folder of the shared
    checkpoint folder is used.
    """
    root = spark.conf.get(OUTPUT_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    return shared_dir(spark).rstrip("/") + "/walltrace-output"


def local_path(path: str) -> str | None:
    """The local file-system path of a ``file:`` URI or plain path; None for other schemes."""
    if path.startswith("file:"):
        rest = path[len("file:"):]
        return "/" + rest.lstrip("/")
    if "://" in path:
        return None
    return path


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder for one run of the named job."""
    path = f"{output_root(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"
    local = local_path(path)
    if local is not None:
        os.makedirs(local, exist_ok=True)
        return local
    return path
