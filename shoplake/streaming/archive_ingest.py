"""Continuous landing: archives are landed to bronze as they arrive.

Uploads arrive as Parquet files of archive rows (``archive_id, archive_name,
uploaded_at, size, content``) in an arrivals folder.  A Structured Streaming
file source reads them in arrival order; ``foreachBatch`` lands each
micro-batch exactly as :mod:`shoplake.plans.landing` does and keeps the
landing manifest as a versioned Parquet table (one version per batch id).

* The stream checkpoint records which arrival files were consumed, so after a
  stop and restart no archive is processed twice.
* A batch replaces a key only when its winner is newer (greater
  ``uploaded_at, archive_name, position``) than the key's current winner, so a
  late upload of an old backup never overwrites a newer copy.
* A batch that is replayed after a failure writes the same manifest version
  again from the version before it, so replays are harmless.
"""

from __future__ import annotations

from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shoplake.operators.archive_reports import WINNER_ORDER, accepted_members, pick_winners
from shoplake.plans.landing import manifest_columns, mover
from shoplake.session import ensure_checkpoint_dir, run_tag
from shoplake.sources import files
from shoplake.sources.archives import explode_archives

ARCHIVE_SCHEMA = "archive_id bigint, archive_name string, uploaded_at timestamp_ntz, size bigint, content binary"
MANIFEST_DIR = "_state/landing_manifest"


def _versions(root: str) -> list[int]:
    fs, base = files.resolve(files.join(root, MANIFEST_DIR))
    if fs.get_file_info(base).type == pafs.FileType.NotFound:
        return []
    infos = fs.get_file_info(pafs.FileSelector(base))
    out = []
    for i in infos:
        name = i.path.rsplit("/", 1)[-1]
        if i.type == pafs.FileType.Directory and name.startswith("v=") and files.exists(
                files.join(root, MANIFEST_DIR, name, "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def current_manifest(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """The newest complete manifest version (older than ``before`` when given), or None."""
    vs = [v for v in _versions(root) if before is None or v < before]
    if not vs:
        return None
    return spark.read.parquet(files.join(root, MANIFEST_DIR, f"v={vs[-1]:012d}"))


def land_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Land one micro-batch of archives and write manifest version ``batch_id``."""
    spark = batch.sparkSession
    stage = files.join(root, "_staging", f"stream-{batch_id}-{run_tag()}")
    try:
        staged = explode_archives(batch, stage_root=stage)
        winners = pick_winners(accepted_members(staged),
                               ["tenant", "entry_date", "file_name", "member", "size", "staged_path"])
        prev = current_manifest(spark, root, before=batch_id)
        if prev is not None:
            held = prev.select("key", F.struct(*WINNER_ORDER).alias("_held"))
            winners = winners.join(held, "key", "left").where(
                F.col("_held").isNull() | (F.struct(*WINNER_ORDER) > F.col("_held"))).drop("_held")
        ensure_checkpoint_dir(spark)
        winners = winners.checkpoint()
        schema = T.StructType([f for f in winners.schema.fields if f.name != "staged_path"])
        moved = winners.mapInArrow(mover(root), schema)
        new = moved if prev is None else prev.join(winners.select("key"), "key", "left_anti").unionByName(moved)
        new.write.mode("overwrite").parquet(files.join(root, MANIFEST_DIR, f"v={batch_id:012d}"))
    finally:
        files.delete_dir(stage)


def start_archive_ingest(spark: SparkSession, arrivals: str, root: str, checkpoint: str,
                         max_files_per_trigger: int = 1, available_now: bool = True,
                         schema: str = ARCHIVE_SCHEMA) -> StreamingQuery:
    """Start landing archives arriving under ``arrivals`` into ``root``; returns the running query.

    ``available_now`` processes what has arrived and stops (a restartable
    batch-style run); otherwise the query keeps polling every minute.
    """
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(arrivals))
    writer = stream.writeStream.foreachBatch(lambda df, bid: land_batch(df, bid, root)).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def landing_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The current landing manifest in its published column order."""
    m = current_manifest(spark, root)
    if m is None:
        return spark.createDataFrame([], "key string, tenant string, entry_date date, file_name string, "
                                         "archive_id bigint, member string, size bigint")
    return manifest_columns(m)
