"""Rebuild a backup for every shop from the lake, for shops that lost their device.

Each shop gets one ZIP archive, laid out like the backups that its app writes,
so the app can restore it and landing could read it again.
"""

from __future__ import annotations

import sys
import zipfile
from itertools import groupby

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.paths import ENTITIES, entity_of, folder_date, member_parts
from shoplake.operators.bronze_reports import entity_files
from shoplake.sources import archive_files, files
from shoplake.sources.csv_files import with_data

# Ship these helpers to executors by value, so workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def newest_filled(files_df: DataFrame, entities: tuple[str, ...] = ENTITIES) -> DataFrame:
    """For every shop and entity, the file of the latest backup that holds any data row: ``file_path`` and ``member``."""
    filled = with_data(entity_files(files_df, entities), ("tenant", "entry_date", "entity"))
    newest = filled.groupBy("tenant", "entity").agg(
        F.max(F.struct(F.col("entry_date").cast("date").alias("entry_date"), "file_path")).alias("f"))
    folder = F.date_format(F.col("f")["entry_date"], "ddMMyyyy")
    return newest.select("tenant", F.col("f")["file_path"].alias("file_path"),
                         F.concat(F.concat_ws("/", "tenant", folder, "entity"), F.lit(".csv")).alias("member"))


def write_archives(members: DataFrame, root: str) -> DataFrame:
    """Write the members (``tenant``, ``member``, ``content``) of each tenant to ``<root>/<tenant>/backup.zip``.

    Returns ``tenant`` and ``path``, lazily: read it once.  An archive appears under its name only when it is whole.
    """
    def run(batches):
        fs, base = files.resolve(root)
        rows = (r for batch in batches for r in zip(*(batch.column(c) for c in ("tenant", "member", "content"))))
        for tenant, own in groupby(rows, lambda r: r[0].as_py()):
            path = files.join(base, tenant, "backup.zip")
            part = f"{path}.{files.unique_name()}"
            fs.create_dir(path.rsplit("/", 1)[0], recursive=True)
            with fs.open_output_stream(part) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
                for _, name, content in own:
                    zf.writestr(name.as_py(), content.as_py())
            fs.move(part, path)
            yield pa.RecordBatch.from_pylist([{"tenant": tenant, "path": files.join(root, tenant, "backup.zip")}])

    by_shop = members.select("tenant", "member", "content").repartition("tenant").sortWithinPartitions("tenant", "member")
    return by_shop.mapInArrow(run, "tenant string, path string")


def restore_archives(spark: SparkSession, files_df: DataFrame, root: str) -> DataFrame:
    """Write every shop's archive under ``root``; one row per member, as read back from the archives.

    ``files_df`` is a table of landed files.  Of each entity the newest file with data is restored, its bytes
    unchanged; a newer file that is empty or has only a header doesn't replace it.
    """
    chosen = newest_filled(files_df).join(files_df.select("file_path", "content"), "file_path")
    written = files.join(root, "_written")
    write_archives(chosen, files.join(root, "shops")).write.parquet(written)
    archives = spark.read.schema("tenant string, path string").parquet(written).select(
        F.xxhash64("path").alias("archive_id"), F.col("path").alias("archive_name"),
        F.current_timestamp().alias("uploaded_at"), "path")
    parts = member_parts("member")
    return archive_files.read_members(archive_files.directory(archives)).select(
        parts[0].alias("tenant"), entity_of(parts[2]).alias("entity"), folder_date(parts[1]).alias("entry_date"), "member",
        "size", F.col("content_hash").alias("sha256"))
