"""Whole files on shared storage, written by tasks.

Spark may run a task twice, or lose it half way. A file is therefore written
under a hidden temporary name beside its final one and moved there when it is
complete: readers see the old file or the new one, never a part, and a repeated
task replaces what it wrote before. Hidden names (a leading ``.``) are skipped by
Spark's readers.

Paths may lie in a mounted folder or in any store that Arrow knows (``s3://`` and
``s3a://``, ``gs://``, ``hdfs://``, ``abfss://``).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import NativeFile, fs

from recinto.session import local_path


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path, and the path within it."""
    if "://" not in path or path.startswith("file:"):
        return fs.LocalFileSystem(), local_path(path)
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


@contextmanager
def new_file(path: str, store: fs.FileSystem | None = None) -> Iterator[NativeFile]:
    """A file to write to, which appears at ``path`` when the block ends without an error.

    ``path`` is one within ``store``, if that is given.
    """
    store, target = (store, path) if store else locate(path)
    folder, _, name = target.rpartition("/")
    if folder:
        store.create_dir(folder, recursive=True)
    hidden = f"{folder}/.{name}.{uuid.uuid4().hex}.tmp" if folder else f".{name}.{uuid.uuid4().hex}.tmp"
    try:
        with store.open_output_stream(hidden) as out:
            yield out
        store.move(hidden, target)
    except BaseException:
        if store.get_file_info(hidden).type != fs.FileType.NotFound:
            store.delete_file(hidden)
        raise


def open_file(path: str) -> NativeFile:
    """A file to read from at any place."""
    store, target = locate(path)
    return store.open_input_file(target)
