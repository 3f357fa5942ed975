"""The lake's Parquet layers, and named input tables.

Silver and gold are Hive-style partitioned Parquet datasets.  Partition
values are read back with pinned types: the tenant is text (partition type
inference would turn ``0123`` into ``123`` and merge two shops) and the
snapshot date is a date.  Silver grows by snapshots, so its schemas are
merged: a column that only newer backups have is kept and reads as null for
older ones.  A gold table is always written as a whole; one file tells its columns.

A lake has very many small partitions: for each, folders and files are made
when it is written, and listed whenever the table is opened.  That, not the
rows, is most of the work, so it is shared by all tasks and not repeated.  In
mounted folders Hadoop also starts processes for each file, to set permissions;
there the tasks write the files of new partitions themselves.
"""

from __future__ import annotations

import re
import sys

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs as pafs
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.functions.keys import quoted
from shoplake.session import new_run_dir, run_tag
from shoplake.sources import files

# Ship these helpers to executors by value, so workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TENANT_TYPES = {"mobile_number": T.StringType(), "source_system": T.StringType(), "entry_date": T.DateType()}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def by_partition(rows: DataFrame, *partition_cols: str) -> DataFrame:
    """``rows`` shuffled for a partitioned write: one file for each partition, and all tasks write about as many.

    A rebalance hint goes by bytes, and leaves thousands of small partitions to one task.  A snapshot comes from a
    file that one task has parsed, so one task can write it as well.
    """
    spark = rows.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return rows.repartition(n, *partition_cols)


def partition_folder(path: str, column: str, value: str | None) -> str:
    """The folder of one value of a partition column, with special characters, null and empty text written as Spark does."""
    name = re.sub(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""", lambda m: f"%{ord(m[0]):02X}", value or "__HIVE_DEFAULT_PARTITION__")
    return files.join(path, f"{column}={name}")


def _write_files(rows: DataFrame, folder: str, partition_cols: tuple[str, ...], report: str) -> DataFrame:
    """Write ``rows`` as a partitioned table into the new ``folder``; its files, listed in a table at ``report``.

    The list has the partition columns, the ``file`` within the table and its ``n_rows``, so that nobody needs to look
    through all folders for them.  A file appears under its name when it is complete, and a repeated task gives its
    files the same names.
    """
    data = [c for c in rows.columns if c not in partition_cols]
    target, unfinished = files.join(folder, "table"), files.join(folder, "unfinished")

    def run(batches):
        fs, place = files.resolve(unfinished)
        final, task = files.resolve(target)[1], TaskContext.get().partitionId()
        fs.create_dir(place, recursive=True)
        current = writer = draft = None
        n_rows, done = 0, []

        def finish():
            if writer:
                writer.close()
                where = final
                for column, value in zip(partition_cols, current):
                    where = partition_folder(where, column, value)
                fs.create_dir(where, recursive=True)
                # Numbered, since null and empty text share a folder.
                file = files.join(where, f"part-{task:05d}-{len(done)}.snappy.parquet")
                fs.move(draft, file)
                done.append((*(value or None for value in current), file[len(final) + 1:], n_rows))

        for batch in batches:
            keys = [pc.run_end_encode(batch.column(i)) for i in range(len(partition_cols))]
            ends = sorted({end for k in keys for end in k.run_ends.to_pylist()})
            starts = [0, *ends[:-1]]
            texts = [batch.column(i).take(pa.array(starts, pa.int64())).cast(pa.string()).to_pylist() for i in range(len(keys))]
            content = pa.RecordBatch.from_arrays(batch.columns[len(keys):], data)
            for start, end, values in zip(starts, ends, zip(*texts)):
                if values != current:
                    finish()
                    current, draft, n_rows = values, files.join(place, files.unique_name()), 0
                    writer = pq.ParquetWriter(draft, content.schema, filesystem=fs, store_schema=False)
                writer.write_batch(content.slice(start, end - start))
                n_rows += end - start
        finish()
        columns = list(zip(*done)) or [()] * len(listed)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int64() if f.name == "n_rows" else pa.string()) for c, f in zip(columns, listed)], listed.names)

    files.make_dir(target)
    listed = T.StructType([T.StructField(c, T.StringType()) for c in (*partition_cols, "file")] + [T.StructField("n_rows", T.LongType())])
    (rows.select(*partition_cols, *map(quoted, data)).sortWithinPartitions(*partition_cols)
     .mapInArrow(run, listed).write.parquet(report))
    written = rows.sparkSession.read.schema(listed).parquet(report)
    return written.select(*[F.col(c).cast(rows.schema[c].dataType).alias(c) for c in partition_cols], "file", "n_rows")


def _move_over(written: DataFrame, source: str, path: str) -> int:
    """Move new files of a table in ``source`` into the table at ``path``, each in place of its partition's only file.

    Returns the number of partitions that stay, since there are several files of them.  A file that is gone was moved by
    an earlier attempt.
    """
    def run(batches):
        fs, start = files.resolve(source)
        end = files.resolve(path)[1]
        for batch in batches:
            stay = 0
            for folder, new in zip(*(c.to_pylist() for c in batch.columns)):
                place = files.join(end, folder)
                old = fs.get_file_info(pafs.FileSelector(place, allow_not_found=True))
                if len(new) > 1 or len(old) > 1:
                    stay += 1
                elif fs.get_file_info(files.join(start, new[0])).type != pafs.FileType.NotFound:
                    fs.create_dir(place, recursive=True)
                    fs.move(files.join(start, new[0]), old[0].path if old else files.join(end, new[0]))
            yield pa.RecordBatch.from_pydict({"stay": pa.array([stay], pa.int64())})

    folders = written.groupBy(F.regexp_replace("file", "/[^/]*$", "").alias("folder")).agg(F.collect_list("file").alias("new"))
    n = written.sparkSession.sparkContext.defaultParallelism
    return folders.repartition(n).mapInArrow(run, "stay bigint").agg(F.sum("stay")).first()[0] or 0


def replace_partitions(rows: DataFrame, path: str, *partition_cols: str) -> None:
    """Replace those partitions of the table at ``path`` that ``rows`` has rows of.

    In mounted folders the tasks do that.  Spark replaces partitions one after the other, and gets only those of several files.
    """
    def save(df: DataFrame) -> None:
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_cols).parquet(path)

    if not files.is_mounted(path):
        save(rows)
        return
    stage = f"{path.rstrip('/')}-unfinished-{run_tag()}"
    try:
        table = files.join(stage, "table")
        written = _write_files(by_partition(rows, *partition_cols), stage, partition_cols, files.join(stage, "written"))
        if _move_over(written, table, path):
            save(rows.sparkSession.read.schema(rows.schema).parquet(table))
    finally:
        files.delete_dir(stage)


def write_new(rows: DataFrame, path: str, *partition_cols: str) -> None:
    """Write ``rows`` as a partitioned table to ``path``, where nothing is yet.  It appears there as a whole."""
    if not files.is_mounted(path):
        rows.write.partitionBy(*partition_cols).parquet(path)
        return
    stage = f"{path.rstrip('/')}-unfinished-{run_tag()}"
    try:
        _write_files(rows, stage, partition_cols, files.join(stage, "written"))
        files.move_dir(files.join(stage, "table"), path)
    finally:
        files.delete_dir(stage)


def replace_table(rows: DataFrame, table: str, path: str, *partition_cols: str) -> DataFrame:
    """Replace the whole external catalog table ``table`` at ``path``, its columns included; ``n_rows`` of each partition."""
    spark = rows.sparkSession

    def save(df: DataFrame) -> None:
        (df.write.mode("overwrite").format("parquet").option("partitionOverwriteMode", "static")
         .partitionBy(*partition_cols).option("path", path).saveAsTable(table))

    if not files.is_mounted(path):
        save(rows)
        return spark.table(table).groupBy(*partition_cols).agg(F.count(F.lit(1)).alias("n_rows"))
    stage = f"{path.rstrip('/')}-unfinished-{run_tag()}"
    try:
        written = _write_files(rows, stage, partition_cols, new_run_dir(spark, "written_files"))
        # Spark removes the earlier table and registers an empty one, which then gets the new partitions.
        save(rows.limit(0))
        files.move_children(files.join(stage, "table"), path)
        spark.catalog.recoverPartitions(table)
        return written.groupBy(*partition_cols).agg(F.sum("n_rows").alias("n_rows"))
    finally:
        files.delete_dir(stage)


def _partition_fields(partition_cols: list[str]) -> list[T.StructField]:
    return [T.StructField(c, TENANT_TYPES.get(c, T.StringType()), True) for c in partition_cols]


def partitioned_schema(spark: SparkSession, path: str, partition_cols: list[str], merge: bool = True,
                       folders: list[str] | None = None) -> T.StructType:
    """Data schema of a partitioned dataset with the partition columns typed by us.

    ``merge`` reads every footer, of the given ``folders`` only if there are any; otherwise a single file is opened.
    """
    sample = None if merge else files.first_file(path)
    reader = spark.read if sample else spark.read.option("mergeSchema", str(merge).lower()).option("basePath", path)
    found = reader.parquet(*([sample] if sample else folders or [path])).schema
    return T.StructType([f for f in found.fields if f.name not in partition_cols] + _partition_fields(partition_cols))


def read_partitioned(spark: SparkSession, path: str, partition_cols: list[str], merge: bool = True,
                     folders: list[str] | None = None) -> DataFrame:
    """Read a partitioned Parquet dataset, or some ``folders`` of it, with pinned partition types.

    Columns are merged unless told otherwise.
    """
    schema = partitioned_schema(spark, path, partition_cols, merge, folders)
    return spark.read.schema(schema).option("basePath", path).parquet(*(folders or [path]))


def read_partition_columns(spark: SparkSession, path: str, partition_cols: list[str],
                           folders: list[str] | None = None) -> DataFrame:
    """Only the partition columns of every row, for counting: no file is opened to learn the other columns."""
    return spark.read.schema(T.StructType(_partition_fields(partition_cols))).option("basePath", path).parquet(*(folders or [path]))


def read_silver(spark: SparkSession, silver_root: str, entity: str, columns: T.StructType | None = None) -> DataFrame:
    """All snapshots of one silver entity; ``columns``, if they are known, save opening every file to find them."""
    path, partitions = files.join(silver_root, entity), ["mobile_number", "entry_date"]
    if columns is None:
        return read_partitioned(spark, path, partitions)
    schema = T.StructType([f for f in columns if f.name not in partitions] + _partition_fields(partitions))
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def read_gold(spark: SparkSession, gold_root: str, table: str) -> DataFrame:
    """A gold table by path, without going through the catalog."""
    return read_partitioned(spark, f"{gold_root.rstrip('/')}/{table}", ["source_system", "entry_date"], merge=False)
