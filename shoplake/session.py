"""Where jobs put their own output when the caller gives no location.

Jobs that land files or register tables need a folder every executor can
reach.  That is the folder the cluster names in ``spark.checkpoint.dir``
(also the folder ``DataFrame.checkpoint()`` uses), so each run takes a fresh
sub-folder of it.  A machine-local temporary folder would be invisible to the
other executors of a real cluster and is never used here.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint folder).

    A cluster session must name one; only a single-machine session
    (``local`` master) without one gets a fresh temporary folder, since there
    every task runs on the same machine.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a folder that every executor can reach")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shoplake-"))
        d = spark.sparkContext.getCheckpointDir()
    return d.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write to the shared folder named by ``spark.checkpoint.dir``.

    A session may carry the setting as a runtime option only; the Spark
    context then has no checkpoint folder yet and is pointed at that one.
    """
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/shoplake-runs/{job}-{uuid.uuid4().hex[:12]}"


def run_tag() -> str:
    """A short unique tag for names (databases, staging folders) of one run."""
    return uuid.uuid4().hex[:10]


# Settings these jobs are designed for on a large cluster.  They are a starting
# point for the cluster's own configuration; the jobs never change session
# settings themselves.
SCALE_CONF = {
    # Runtime re-planning: coalesce small shuffle partitions, turn joins whose
    # measured side is small into broadcast joins, split skewed partitions
    # (one shop can hold a large share of all rows).
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Broadcast only sides measured below this size.
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    # Enough shuffle partitions for terabytes; AQE coalesces them when data is small.
    "spark.sql.shuffle.partitions": "4000",
    # Scan splits of ~256 MB; row-per-file inputs (archives, CSV bytes) get
    # roughly that many bytes per task and per Arrow batch.
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.optimizer.dynamicPartitionPruning.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.session.timeZone": "UTC",
}


def scale_builder(builder):
    """Apply :data:`SCALE_CONF` to a ``SparkSession.Builder``."""
    for k, v in SCALE_CONF.items():
        builder = builder.config(k, v)
    return builder
