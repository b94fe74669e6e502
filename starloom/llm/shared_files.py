"""Files that tasks write to and read from a folder every machine sees.

Paths are URIs of any file system Arrow knows (file, hdfs, s3, gs) or absolute
paths. A file appears under its name only once it is complete, so a task that
is repeated after an executor was lost never leaves half a file behind.
"""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator

from pyarrow import NativeFile, fs
from pyspark.sql import DataFrame

from starloom.session import scratch_path


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path and the path within it."""
    if path.startswith("file:/"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


@contextlib.contextmanager
def writing(path: str) -> Iterator[NativeFile]:
    """Open a file for writing; it gets its name when the block ends without an error."""
    system, target = locate(path)
    folder, _, name = target.rpartition("/")
    system.create_dir(folder, recursive=True)
    unfinished = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with system.open_output_stream(unfinished, compression=None) as file:
        yield file
    system.move(unfinished, target)


def open_for_reading(path: str) -> NativeFile:
    """Open a file for random access; local files are memory-mapped."""
    system, target = locate(path)
    if isinstance(system, fs.LocalFileSystem):
        from pyarrow import memory_map

        return memory_map(target, "r")
    return system.open_input_file(target)


def stored(df: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
    """Write a result into the session's shared folder and read it back.

    Later steps then start from files that outlive any executor, and joins are
    planned with the table's true size.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
