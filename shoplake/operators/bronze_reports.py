"""Reports over landed bronze files: inventory, snapshots, headers, dialect and schema drift.

Input is a file table ``(file_path, size, modified_at, content)`` with paths
relative to the lake root (``bronze/raw/...``), as
:func:`shoplake.plans.landing.read_landed` or an upload table provides it.
Listing reports never touch ``content``, so column pruning keeps the bytes
out of the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from shoplake.functions.paths import ENTITIES, entity_of, parse_bronze_path
from shoplake.session import new_run_dir
from shoplake.sources.csv_files import align_by_name, csv_rows, csv_stats, failures, readable


def _with_path_parts(files_df: DataFrame, entities: Sequence[str], extra: Sequence[str]) -> DataFrame:
    p = parse_bronze_path("file_path")
    inv = files_df.select("file_path", *extra, p["tenant"].alias("tenant"), p["entry_date"].alias("entry_date"),
                          p["file_name"].alias("file_name"))
    inv = inv.where(F.col("tenant").isNotNull())
    return inv.withColumn("entity", entity_of("file_name", entities))


def bronze_inventory(files_df: DataFrame, entities: Sequence[str] = ENTITIES) -> DataFrame:
    """Files that belong to a tenant snapshot, with tenant, date, file name and entity."""
    inv = _with_path_parts(files_df, entities, ["size"])
    return inv.select("file_path", "tenant", "entry_date", "file_name", "entity", "size")


def snapshot_folders(files_df: DataFrame) -> DataFrame:
    """Distinct (tenant, entry_date) of every file under ``bronze/raw/mobile_number=T/entry_date=D/`` (any depth)."""
    pat = r"^bronze/raw/mobile_number=([^/]+)/entry_date=([^/]+)/.+"
    d = F.regexp_extract("file_path", pat, 2)
    f = files_df.where(F.col("file_path").rlike(pat)).select(
        F.regexp_extract("file_path", pat, 1).alias("tenant"),
        F.when(d.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(d, "yyyy-MM-dd")).alias("entry_date"))
    return f.where(F.col("entry_date").isNotNull()).distinct()


def entity_files(files_df: DataFrame, entities: Sequence[str] = ENTITIES) -> DataFrame:
    """Snapshot files named ``<entity>.csv`` with their bytes and listing columns (no join: same rows)."""
    return _with_path_parts(files_df, entities, ["size", "modified_at", "content"]).where(F.col("entity").isNotNull())


def files_per_tenant(files_df: DataFrame) -> DataFrame:
    """Every file under ``bronze/raw/mobile_number=T/`` (any depth, any name) counted per T."""
    pat = r"^bronze/raw/mobile_number=([^/]*)/.+"
    t = files_df.where(F.col("file_path").rlike(pat)).select(F.regexp_extract("file_path", pat, 1).alias("tenant"))
    return t.groupBy("tenant").agg(F.count(F.lit(1)).alias("n_files"))


def snapshot_dates(files_df: DataFrame) -> DataFrame:
    """Distinct (tenant, entry_date) from ``entry_date=D`` path parts under a tenant folder, ranked per tenant."""
    pat = r"^bronze/raw/mobile_number=([^/]*)/(.+)$"
    f = files_df.where(F.col("file_path").rlike(pat)).select(
        "file_path", F.regexp_extract("file_path", pat, 1).alias("tenant"),
        F.explode(F.split(F.regexp_extract("file_path", pat, 2), "/")).alias("part"))
    d = f.where(F.col("part").startswith("entry_date=")).withColumn("d", F.substring("part", 12, 1 << 20))
    d = d.where(F.col("d").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z")).withColumn(
        "entry_date", F.try_to_date("d", "yyyy-MM-dd")).where(F.col("entry_date").isNotNull())
    g = d.groupBy("tenant", "entry_date").agg(F.countDistinct("file_path").alias("n_files"))
    w = Window.partitionBy("tenant").orderBy("entry_date")
    return g.select("tenant", "entry_date", F.row_number().over(w).cast("int").alias("rank"), "n_files")


def file_stats(files_df: DataFrame, entities: Sequence[str] = ENTITIES) -> DataFrame:
    """Dialect and header statistics of every entity file, with its listing columns."""
    stats = csv_stats(entity_files(files_df, entities), keep=("tenant", "entry_date", "entity"))
    return stats.withColumn("entry_date", F.col("entry_date").cast("date"))


def csv_header_groups(files_df: DataFrame, entities: Sequence[str] = ENTITIES) -> DataFrame:
    """Entity files grouped by their exact header line."""
    s = file_stats(files_df.where(F.col("size") > 0), entities).where(F.col("header_line").isNotNull())
    return s.groupBy("entity", F.col("header_line").alias("header")).agg(
        F.first("header").alias("columns"), F.count(F.lit(1)).alias("n_files"),
        F.countDistinct("tenant").alias("n_tenants"))


def csv_dialect_report(files_df: DataFrame, entities: Sequence[str] = ENTITIES) -> DataFrame:
    """Per entity file: BOM, CRLF, invalid UTF-8, header width and ragged or repeated-header rows."""
    s = file_stats(files_df, entities)
    return s.select("file_path", "has_bom", "crlf", "invalid_utf8", F.coalesce("n_fields", F.lit(0)).alias("n_fields"),
                    "n_data_rows", "n_short_rows", "n_long_rows", "n_header_repeats")


def schema_drift_report(files_df: DataFrame, entities: Sequence[str] = ENTITIES) -> DataFrame:
    """When each entity column appears in backups, and how many files lack it."""
    s = file_stats(files_df.where(F.col("size") > 0), entities).where(F.col("header").isNotNull())
    per_entity = s.groupBy("entity").agg(F.count(F.lit(1)).alias("_files"))
    cols = s.select("entity", "file_path", "entry_date", F.explode(F.array_distinct("header")).alias("column_name"))
    g = cols.groupBy("entity", "column_name").agg(
        F.min("entry_date").alias("first_date"), F.max("entry_date").alias("last_date"),
        F.countDistinct("file_path").alias("n_files"))
    return g.join(per_entity, "entity").select(
        "entity", "column_name", "first_date", "last_date", "n_files",
        (F.col("_files") - F.col("n_files")).alias("n_files_without"))


def merge_column_order(headers: Sequence[Sequence[str]]) -> list[str]:
    """Union of column names; a name new to the union is placed after its nearest predecessor in its header."""
    out: list[str] = []
    for h in headers:
        for i, name in enumerate(h):
            if name in out:
                continue
            prev = next((h[j] for j in range(i - 1, -1, -1) if h[j] in out), None)
            out.insert(out.index(prev) + 1 if prev is not None else 0, name)
    return out


def _header_order(r) -> tuple:
    """Most common header layout first, then the oldest."""
    return (-r["n"], str(r["f"]["entry_date"]), r["f"]["file_path"])


def entity_columns(rows: DataFrame) -> list[str]:
    """Union of the headers of parsed files (distinct headers only reach the driver).

    The most common layout sets the order; a column it lacks goes after its
    nearest predecessor in the next most common layout that has it.
    """
    return columns_by_entity(rows.withColumn("entity", F.lit("_")))["_"] if rows.take(1) else []


def columns_by_entity(rows: DataFrame) -> dict[str, list[str]]:
    """:func:`entity_columns` for every entity of parsed rows, in one job."""
    hs = rows.where(F.col("row_no") == 0).groupBy("entity", "header").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("entry_date", "file_path")).alias("f"))
    by: dict[str, list] = {}
    for r in hs.collect():
        by.setdefault(r["entity"], []).append(r)
    return {e: merge_column_order([r["header"] for r in sorted(rs, key=_header_order)]) for e, rs in by.items()}


def bronze_entity_rows(files_df: DataFrame, entity: str, entities: Sequence[str] = ENTITIES) -> DataFrame:
    """Every data row of the entity's files, aligned by header name, with lineage columns."""
    ef = entity_files(files_df, entities).where(F.col("entity") == entity)
    parsed = csv_rows(ef, keep=("tenant", "entry_date"))
    path = new_run_dir(files_df.sparkSession, "parsed")  # parsed once, read for the columns, failures and rows
    parsed.write.parquet(path)
    rows = files_df.sparkSession.read.schema(parsed.schema).parquet(path).withColumn(
        "entry_date", F.col("entry_date").cast("date"))
    return aligned_with_lineage(readable(rows, failures(rows, f"{path}-failed")), entity_columns(rows))


LINEAGE = ("retailer_id", "entry_date", "mobile_number")


def aligned_with_lineage(data: DataFrame, columns: Sequence[str]) -> DataFrame:
    """CSV columns by header name plus retailer_id, entry_date and mobile_number from the file's path.

    A CSV column whose name (any case) equals a lineage column is kept as ``source_<name>``.  Names that differ only
    in case are one column, under the first spelling: tables don't tell them apart, and no file has both.
    """
    tmp = align_by_name(data, [*columns], ["tenant", "entry_date"], prefix="__f")
    spellings: dict[str, list[int]] = {}
    for i, c in enumerate(columns):
        spellings.setdefault(c.lower(), []).append(i)
    out = [F.coalesce(*[F.col(f"__f{i}") for i in same]).alias(f"source_{columns[same[0]]}" if low in LINEAGE else columns[same[0]])
           for low, same in spellings.items()]
    return tmp.select(*out, F.col("tenant").alias("retailer_id"), "entry_date", F.col("tenant").alias("mobile_number"))
