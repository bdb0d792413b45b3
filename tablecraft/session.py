"""Session-level helpers: where a job may put the files it writes."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[int, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach, so it is where
    jobs write their tables, stream checkpoints and lineage cuts, and it must be set.
    Only a local-mode session without it gets a fresh local folder, created once per
    session and registered as the checkpoint folder so ``DataFrame.checkpoint`` works too.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to shared storage; jobs write their tables and checkpoints there")
    key = id(spark.sparkContext)
    if key not in _LOCAL_FALLBACK:
        local = tempfile.mkdtemp(prefix="tablecraft-")
        spark.sparkContext.setCheckpointDir(local)
        _LOCAL_FALLBACK[key] = local
    return _LOCAL_FALLBACK[key]


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a folder, using :func:`shared_dir`."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/lineage")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder under the shared folder that no other run uses."""
    return f"{shared_dir(spark)}/tablecraft-runs/{label}-{uuid.uuid4().hex[:12]}"


def new_name(label: str) -> str:
    """A catalog-safe unique name, used for per-run databases."""
    return f"{label}_{uuid.uuid4().hex[:10]}"
