"""The whole chain from uploads to published tables, with a log of every object it touched.

A failure stops nothing else: a damaged archive, an unreadable file or a table
without any data is logged with its reason, and the rest goes on.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.plans import gold, landing, publish, silver
from shoplake.session import run_tag
from shoplake.sources import files

log = logging.getLogger(__name__)


def _entries(df: DataFrame, stage: str, name: str, n_items: str, reason: str) -> DataFrame:
    failed, n = F.col(reason).isNotNull(), F.col(n_items).cast("bigint")
    return df.select(
        F.lit(stage).alias("stage"), F.col(name).cast("string").alias("object"),
        F.when(failed, "failed").when(n > 0, "loaded").otherwise("empty").alias("status"),
        F.when(failed, F.lit(0)).otherwise(n).cast("bigint").alias("n_items"), F.col(reason).alias("reason"))


def run_lake(spark: SparkSession, archives: DataFrame, root: str) -> DataFrame:
    """Land, load, build and publish ``archives`` under ``root``; one row per object of each stage.

    ``stage`` is ``land`` (``object`` is an archive's id), ``silver`` (a landed file's key), ``gold`` or ``publish`` (a
    table).  ``n_items`` counts the members accepted, the rows of the file, or those of the table.  ``status`` is
    ``loaded``, ``empty`` or ``failed``, and ``reason`` the error of what failed.
    """
    manifest, archive_log = landing.land_archives(spark, archives, root)
    silver_root, gold_root = files.join(root, "silver"), files.join(root, "gold")
    _, file_log = silver.load_silver(spark, landing.read_landed(spark, root, manifest), silver_root, root)

    tag, tables = run_tag(), []
    for t in gold.GOLD_TABLES:
        try:
            counts = gold.silver_root_to_gold(spark, silver_root, f"gold_{tag}", gold_root, (t,))
            tables.append((t, counts.agg(F.sum("n_rows")).first()[0] or 0, None))
        except Exception as error:
            log.warning("building gold table %s failed: %s", t, error)
            tables.append((t, 0, f"{type(error).__name__}: {error}"))
    published = publish.publish_gold(spark, gold_root, f"published_{tag}", files.join(root, "published"))
    return (
        _entries(archive_log, "land", "archive_id", "n_accepted", "error")
        .unionByName(_entries(file_log, "silver", "file_path", "n_rows", "reason"))
        .unionByName(_entries(spark.createDataFrame(tables, "name string, n bigint, reason string"), "gold", "name", "n", "reason"))
        .unionByName(_entries(published, "publish", "table_name", "n_rows", "reason")))
