"""Tables and files that a job keeps in the cluster's shared folder."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from shopmetrics.session import run_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` as Parquet in a new shared folder and read it back.

    Later steps then start from stored rows: the work before is done once,
    and a lost executor costs no more than its running tasks.
    """
    folder = run_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _located(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri if ":/" in uri else f"file://{uri}")


class SharedFile:
    """A binary file written by one task into a shared folder.

    Bytes go to a name of this attempt and the file gets its own name only
    when it is complete, so a repeated task replaces it with equal content
    and a broken one leaves nothing that readers would take for data.
    """

    def __init__(self, folder: str, name: str, attempt: int):
        self._fs, root = _located(folder)
        self._fs.create_dir(root)
        self._path, self._part = f"{root}/{name}", f"{root}/.{name}.{attempt}"
        self._out = self._fs.open_output_stream(self._part, compression=None)

    def write(self, data: bytes | np.ndarray) -> None:
        self._out.write(data if isinstance(data, bytes) else pa.py_buffer(np.ascontiguousarray(data)))

    def commit(self) -> None:
        self._out.close()
        self._fs.move(self._part, self._path)


def open_shared(folder: str, name: str) -> pa.NativeFile:
    """Open a shared file for reading: memory-mapped on a mounted file system."""
    store, root = _located(folder)
    if isinstance(store, fs.LocalFileSystem):
        return pa.memory_map(f"{root}/{name}", "r")
    return store.open_input_file(f"{root}/{name}")
