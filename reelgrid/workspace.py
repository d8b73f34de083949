"""Where jobs put the tables they write and their stream checkpoints.

A cluster names one shared folder in ``spark.checkpoint.dir``; every job of
this library writes below it, so written tables and checkpoints survive the
loss of any executor.  Only a local-mode session without that setting gets a
private folder of its own, registered as its checkpoint folder.
"""

from __future__ import annotations

import tempfile
import threading
import time
import uuid

from pyspark.sql import SparkSession

_lock = threading.Lock()
_last_prefix = [0]


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, without a trailing slash."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="reelgrid-")
        sc.setCheckpointDir(path)
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder shared by the cluster; "
        "jobs write their tables and checkpoints there")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of `job` below the shared folder."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_dir(spark)}/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def id_prefix() -> int:
    """Seconds since the epoch for new document ids, strictly increasing.

    Two loads started in the same second by this process still get distinct
    prefixes, so their document ids never collide.
    """
    with _lock:
        now = int(time.time())
        prefix = max(now, _last_prefix[0] + 1)
        _last_prefix[0] = prefix
        return prefix
