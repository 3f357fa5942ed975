"""ZIP archives of any size, read where they lie.

An archive is a path here, not a value in a row.  A ZIP file ends with a
directory of its members, so one task reads just that, and the members are then
dealt to all tasks.  Each task seeks to its members and decompresses them in
chunks, so no process ever holds an archive, or a member, as a whole.
"""

from __future__ import annotations

import io
import sys
import zipfile
from contextlib import ExitStack, contextmanager

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.paths import rejection_reason
from shoplake.sources import files
from shoplake.sources.archives import read_member, stage_member

# Ship these helpers to executors by value, so workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BUFFER = 1 << 20


@contextmanager
def open_archive(path: str):
    fs, place = files.resolve(path)
    with fs.open_input_file(place) as f, zipfile.ZipFile(io.BufferedReader(f, _BUFFER)) as zf:
        yield zf


def directory(archives: DataFrame) -> DataFrame:
    """One row per entry of every archive, or one with an ``error`` for an archive that doesn't open.

    ``archives`` has ``archive_id, archive_name, uploaded_at, path``.  No member is read.
    """
    src = archives.select("archive_id", "archive_name", "uploaded_at", "path")

    def run(batches):
        for batch in batches:
            schema = pa.schema([*batch.schema, ("position", pa.int32()), ("member", pa.string()), ("is_dir", pa.bool_()),
                                ("size", pa.int64()), ("error", pa.string())])
            for archive in batch.to_pylist():
                try:
                    with open_archive(archive["path"]) as zf:
                        infos = zf.infolist()
                except Exception as e:
                    yield pa.RecordBatch.from_pylist([archive | {"error": f"{type(e).__name__}: {e}"}], schema=schema)
                    continue
                for i in range(0, len(infos), 10_000):
                    yield pa.RecordBatch.from_pylist([archive | {
                        "position": k, "member": m.filename, "is_dir": m.is_dir(), "size": m.file_size}
                        for k, m in enumerate(infos[i : i + 10_000], i)], schema=schema)

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in src.schema)
    return src.mapInArrow(run, f"{fields}, position int, member string, is_dir boolean, size bigint, error string")


def read_members(entries: DataFrame, stage_root: str | None = None) -> DataFrame:
    """``entries`` of :func:`directory` with ``content_hash``, ``staged_path`` and ``error`` after reading each member.

    Members are dealt to tasks one by one.  With ``stage_root``, those that landing accepts are written there while
    they are read; the others are only checked.
    """
    stage = F.lit(stage_root is not None) & rejection_reason("member").isNull()
    dealt = entries.withColumn("stage", F.coalesce(stage, F.lit(False))).repartition("archive_id", "position").sortWithinPartitions("path")

    def run(batches):
        fs, stage_dir = files.resolve(stage_root) if stage_root else (None, None)
        opened, zf, infos = None, None, []
        with ExitStack() as held:
            for batch in batches:
                rows = batch.to_pylist()
                for r in rows:
                    r["content_hash"] = r["staged_path"] = None
                    if r["error"] or r["is_dir"]:
                        continue
                    if r["path"] != opened:
                        held.close()
                        opened, zf = r["path"], held.enter_context(open_archive(r["path"]))
                        infos = zf.infolist()
                    info = infos[r["position"]]
                    if r["stage"]:
                        r["staged_path"] = files.join(stage_dir, str(r["archive_id"]), f"{r['position']}-{files.unique_name()}")
                        r["error"], r["content_hash"] = stage_member(zf, info, fs, r["staged_path"])
                    else:
                        r["error"], r["content_hash"] = read_member(zf, info)
                yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                    *batch.schema, ("content_hash", pa.string()), ("staged_path", pa.string())]))

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in dealt.schema)
    return dealt.mapInArrow(run, f"{fields}, content_hash string, staged_path string").drop("stage")
