"""ZIP backup archives as DataFrames.

An archive is one row (``archive_id, archive_name, uploaded_at, content``),
as ``spark.read.format("binaryFile")`` or an upload table provides it, and is
read by one task.  Each archive is opened with Python's ``zipfile`` inside
``mapInArrow`` and becomes one row per central-directory entry.  Every member
is decompressed once to check its CRC, so an archive whose bytes are damaged is
known as a whole before anything is landed.  For archives too large to be a
value in a row, see :mod:`shoplake.sources.archive_files`.
"""

from __future__ import annotations

import hashlib
import io
import sys
import zipfile

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.sources import files

# Ship these helpers to executors by value, so workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MEMBER_SCHEMA = (
    "archive_id bigint, readable boolean, archive_ok boolean, "
    "position int, member string, is_dir boolean, size bigint, crc32 bigint, "
    "content_hash string, staged_path string, error string"
)

_ARROW = pa.schema([
    ("archive_id", pa.int64()), ("readable", pa.bool_()), ("archive_ok", pa.bool_()), ("position", pa.int32()), ("member", pa.string()),
    ("is_dir", pa.bool_()), ("size", pa.int64()), ("crc32", pa.int64()),
    ("content_hash", pa.string()), ("staged_path", pa.string()), ("error", pa.string()),
])

_CHUNK = 1 << 20


def read_member(zf: zipfile.ZipFile, info: zipfile.ZipInfo, out=None) -> tuple[str | None, str | None]:
    """Decompress one member in chunks, into ``out`` if given; (error or None, SHA-256 of the content).

    ``zipfile`` checks the stored CRC when the member has been read to its end.
    """
    try:
        h = hashlib.sha256()
        with zf.open(info) as f:
            while chunk := f.read(_CHUNK):
                h.update(chunk)
                if out:
                    out.write(chunk)
        return None, h.hexdigest()
    except Exception as e:
        return f"{info.filename}: {type(e).__name__}: {e}", None


def stage_member(zf: zipfile.ZipFile, info: zipfile.ZipInfo, fs, path: str) -> tuple[str | None, str | None]:
    """:func:`read_member` into the object ``path``."""
    fs.create_dir(path.rsplit("/", 1)[0], recursive=True)
    with fs.open_output_stream(path) as out:
        return read_member(zf, info, out)


def _explode(batches, stage_root: str | None, check: bool):
    """mapInArrow body: one output row per archive entry (or one row for an unreadable archive).

    ``archive_name`` and ``uploaded_at`` are copied through with their input
    Arrow types, so no join back to the archive list is needed.
    """
    fs = stage_dir = None
    if stage_root:
        fs, stage_dir = files.resolve(stage_root)
    for batch in batches:
        schema = pa.schema([*_ARROW, batch.schema.field("archive_name"), batch.schema.field("uploaded_at")])
        for i in range(batch.num_rows):
            aid, name, up, content = (batch.column(c)[i].as_py() for c in ("archive_id", "archive_name", "uploaded_at", "content"))
            archive = {"archive_id": aid, "archive_name": name, "uploaded_at": up}
            rows = []
            try:
                zf = zipfile.ZipFile(io.BytesIO(content))
            except Exception as e:
                rows.append(archive | {"readable": False, "archive_ok": False, "error": f"{type(e).__name__}: {e}"})
                yield pa.RecordBatch.from_pylist(rows, schema=schema)
                continue
            for pos, info in enumerate(zf.infolist()):
                is_dir = info.filename.endswith("/")
                error = digest = staged = None
                if stage_root and not is_dir:
                    staged = files.join(stage_dir, str(aid), f"{pos}-{files.unique_name()}")
                    error, digest = stage_member(zf, info, fs, staged)
                elif check and not is_dir:
                    error, digest = read_member(zf, info)
                rows.append(archive | {
                    "readable": True, "position": pos, "member": info.filename, "is_dir": is_dir, "size": info.file_size,
                    "crc32": info.CRC & 0xFFFFFFFF, "content_hash": digest, "staged_path": staged, "error": error})
            ok = all(r["error"] is None for r in rows)
            yield pa.RecordBatch.from_pylist([r | {"archive_ok": ok} for r in rows], schema=schema)


def explode_archives(archives: DataFrame, stage_root: str | None = None, check: bool = True) -> DataFrame:
    """One row per entry of every archive, plus one row (position null) per unreadable archive.

    ``archive_ok`` is true when the archive opens and every file member
    decompresses with a matching CRC; ``error`` says what is wrong with a member
    or an unreadable archive.  With ``stage_root`` every file member is written
    there while it is checked, and ``staged_path`` names the copy.  Without
    ``check`` nothing is decompressed, and every archive that opens counts as ok.
    """
    src = archives.select("archive_id", "archive_name", "uploaded_at", "content")
    up_type = src.schema["uploaded_at"].dataType.simpleString()
    schema = f"{MEMBER_SCHEMA}, archive_name string, uploaded_at {up_type}"
    return src.mapInArrow(lambda it: _explode(it, stage_root, check), schema)


def entries(exploded: DataFrame) -> DataFrame:
    """Only real entries of readable archives."""
    return exploded.where(F.col("position").isNotNull())
