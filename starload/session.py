"""Session set-up and the shared work folder.

Jobs that write tables or stream state keep them under the folder the
cluster names in ``spark.checkpoint.dir``. Each run takes a fresh sub-folder,
so reruns never see one another's state.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session time (dates and hours are UTC
# calendar values) and adaptive execution for partition sizing and skew.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "starload", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job tables.

    Read from ``spark.checkpoint.dir``. When it is unset on a local session a
    private temporary folder is taken and registered as the checkpoint folder;
    on a cluster an unset folder is an error, because a machine-local folder
    would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="starload-")
    sc.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique sub-folder of the work root for one run of a job."""
    return f"{work_root(spark)}/starload/{label}-{uuid.uuid4().hex}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def send_small_batches(spark: SparkSession) -> None:
    """Let the session send rows to Python workers a few megabytes at a time.
    Both sides hold a batch in memory, and texts are long."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


@contextmanager
def early_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Let queries built and run in this block remove their shuffle files as they
    end. Otherwise those of all steps of a job stay on disk until the driver
    collects garbage. The session's own setting holds again afterwards."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)
