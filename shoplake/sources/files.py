"""Executor-side file access for raw objects (archive members, landed CSVs).

Spark has no sink for raw bytes, so landing writes objects itself, from
inside tasks, through ``pyarrow.fs`` (local disks, HDFS and object stores
alike).  Every write goes to a staging name first and is then moved to its
final key, so a reader never sees half an object and a retried task simply
writes the same bytes again.
"""

from __future__ import annotations

import sys
import uuid

from pyarrow import fs as pafs
from pyspark import cloudpickle

# Ship these helpers to executors by value, so workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def spread(df, *cols):
    """``df`` hash-partitioned on ``cols`` if it has fewer partitions than there are cores, else as it is.

    For tables of archives or landed files that come in a handful of large partitions.  A large table has enough
    partitions, and its bytes are not shuffled.  ``df`` must be a plain read: the plan of anything else may have to run
    before its partitions are known.
    """
    if df.rdd.getNumPartitions() >= df.sparkSession.sparkContext.defaultParallelism:
        return df
    return df.repartition(*cols)


def resolve(uri: str) -> tuple[pafs.FileSystem, str]:
    """File system and path for ``uri``; ``file:`` URIs and plain paths are local."""
    if uri.startswith("file:"):
        path = uri[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
        return pafs.LocalFileSystem(), path
    if "://" not in uri:
        return pafs.LocalFileSystem(), uri
    return pafs.FileSystem.from_uri(uri)


def join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *[p.strip("/") for p in parts]])


def write_bytes(fs: pafs.FileSystem, path: str, data: bytes) -> None:
    """Write ``data`` to ``path`` (parents created)."""
    parent = path.rsplit("/", 1)[0]
    fs.create_dir(parent, recursive=True)
    with fs.open_output_stream(path) as out:
        out.write(data)


def move_into_place(fs: pafs.FileSystem, src: str, dst: str, size: int) -> None:
    """Move a staged object to its final key, replacing what is there.

    When the source is already gone (a retried task moved it before it
    failed) and the destination has the expected size, the move counts as done.
    """
    info = fs.get_file_info(src)
    if info.type == pafs.FileType.NotFound:
        done = fs.get_file_info(dst)
        if done.type == pafs.FileType.File and done.size == size:
            return
        raise FileNotFoundError(f"staged object missing: {src}")
    parent = dst.rsplit("/", 1)[0]
    fs.create_dir(parent, recursive=True)
    fs.move(src, dst)


def is_mounted(uri: str) -> bool:
    """Whether ``uri`` is a folder of the machine's file system, shared or not, and no store of its own."""
    return isinstance(resolve(uri)[0], pafs.LocalFileSystem)


def make_dir(uri: str) -> None:
    fs, path = resolve(uri)
    fs.create_dir(path, recursive=True)


def move_dir(src: str, dst: str) -> None:
    """Move a folder this run created to ``dst``, where nothing is yet."""
    fs, path = resolve(src)
    fs.move(path, resolve(dst)[1])


def move_children(src: str, dst: str) -> None:
    """Move all that is in a folder this run created into the folder ``dst``."""
    fs, path = resolve(src)
    for info in fs.get_file_info(pafs.FileSelector(path)):
        fs.move(info.path, join(resolve(dst)[1], info.base_name))


def unique_name() -> str:
    return uuid.uuid4().hex


def delete_dir(uri: str) -> None:
    """Delete a folder this run created (missing folders are ignored)."""
    fs, path = resolve(uri)
    if fs.get_file_info(path).type != pafs.FileType.NotFound:
        fs.delete_dir(path)


def exists(uri: str) -> bool:
    fs, path = resolve(uri)
    return fs.get_file_info(path).type != pafs.FileType.NotFound


def first_file(uri: str) -> str | None:
    """Some data file of a partitioned table, found by opening one folder after the other; None if there is none."""
    fs, path = resolve(uri)

    def look(folder: str) -> str | None:
        found = fs.get_file_info(pafs.FileSelector(folder, allow_not_found=True))
        for info in sorted(found, key=lambda i: i.base_name):
            if not info.base_name.startswith(("_", ".")):
                data = info.path if info.type == pafs.FileType.File else look(info.path)
                if data:
                    return data
        return None

    data = look(path.rstrip("/"))
    return data and join(uri, data[len(path.rstrip("/")):])
