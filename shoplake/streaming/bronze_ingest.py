"""Continuous silver loading: landed CSV files are loaded as they appear.

Landed files arrive as Parquet rows of a file table (``file_path, size,
modified_at, content``).  A Structured Streaming file source reads them in
arrival order and ``foreachBatch`` loads each micro-batch with
:func:`shoplake.plans.silver.bronze_to_silver`: dynamic partition overwrite
replaces just the snapshots of that batch, and the stream checkpoint makes
sure a file consumed before a restart is not loaded again.  Replaying a batch
after a failure rewrites the same partitions with the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoplake.functions.paths import ENTITIES
from shoplake.plans.silver import bronze_to_silver

FILE_SCHEMA = "file_path string, size bigint, modified_at timestamp_ntz, content binary"


def start_bronze_ingest(spark: SparkSession, arrivals: str, silver_root: str, work_root: str, checkpoint: str,
                        entities: Sequence[str] = ENTITIES, max_bytes_per_trigger: int = 1 << 30,
                        available_now: bool = True, schema: str = FILE_SCHEMA) -> StreamingQuery:
    """Start loading files arriving under ``arrivals`` into ``silver_root``; returns the running query.

    A batch is bounded by its bytes: every load has a fixed cost, which many small arrivals share.
    """
    stream = spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes_per_trigger).parquet(arrivals)

    def load(batch, batch_id):
        bronze_to_silver(spark, batch, silver_root, work_root, entities)

    writer = stream.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
