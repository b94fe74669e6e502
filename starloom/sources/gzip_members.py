"""Load one large gzip file in many tasks.

A gzip file can consist of many members, one behind the other, as it does after
several files were joined or where a writer starts a new one now and then. Each
can be unpacked by itself, but nothing in the file says where they begin. A first
pass finds that out, each task within its own range of bytes, and checks that
the members found cover the file without gaps. A second pass loads them in
parallel. Every member must end with a whole row.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import csv, fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.session import cut_lineage

RANGE_BYTES = 64 << 20
READ_BYTES, PACKED_BYTES = 1 << 20, 1 << 16
MEMBER_START = b"\x1f\x8b\x08"
MEMBERS = "first long, behind long, unpacked long"


def open_file(path: str) -> pa.NativeFile:
    """Open a file of any file system Arrow knows, given as a URI or an absolute path."""
    if path.startswith("file:/"):
        return fs.LocalFileSystem().open_input_file("/" + path.removeprefix("file:").lstrip("/"))
    system, name = fs.FileSystem.from_uri(path)
    return system.open_input_file(name)


def member_end(file: pa.NativeFile, start: int) -> tuple[int, int] | None:
    """Where the member that begins at ``start`` ends and its unpacked size; None if no whole, undamaged one begins there."""
    file.seek(start)
    unpacker, at, size = zlib.decompressobj(wbits=31), start, 0
    while not unpacker.eof:
        packed = file.read(PACKED_BYTES)
        if not packed:
            return None
        at += len(packed)
        try:
            size += len(unpacker.decompress(packed))
        except zlib.error:
            return None
    return at - len(unpacker.unused_data), size


def next_start(file: pa.NativeFile, at: int, stop: int) -> int | None:
    """The first place from ``at`` on, before ``stop``, that looks like the start of a member."""
    while at < stop:
        file.seek(at)
        part = file.read(min(READ_BYTES, stop - at) + len(MEMBER_START) - 1)
        if (found := part.find(MEMBER_START)) >= 0:
            return at + found
        at += READ_BYTES
    return None


def find_members(spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The members of a gzip file: first byte, the byte behind the last, and unpacked size.

    Raises ValueError if they don't cover the file, because it is cut short or damaged.
    """
    with open_file(path) as file:
        size = file.size()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with open_file(path) as file:
            for low in (r * range_bytes for b in batches for r in b.column(0).to_pylist()):
                stop, found, at = min(size, low + range_bytes), [], low
                while (start := next_start(file, at, stop)) is not None:
                    end = member_end(file, start)
                    at = end[0] if end else start + 1
                    if end:
                        found.append((start, *end))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names=["first", "behind", "unpacked"])

    ranges = -(-size // range_bytes)
    members = cut_lineage(spark.range(0, ranges, 1, max(1, ranges)).mapInArrow(run, MEMBERS))
    # A chain from the first byte to the last that is as long as all members together is made of all of them.
    loose = members.join(members.select(F.col("first").alias("behind")), "behind", "left_anti").where(F.col("behind") != size).count()
    covered, first = members.agg(F.sum(F.col("behind") - F.col("first")), F.min("first")).first()
    if size and (loose or covered != size or first != 0):
        raise ValueError(f"{path} is cut short or damaged: its whole members cover {covered or 0} of {size} bytes")
    return members


def read_gzip_members(spark: SparkSession, path: str, schema: str, sep: str = ";", range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Rows of separated text in a large gzip file; a member is read in the task whose range of bytes it begins in.

    Quoted values may hold separators, line breaks and doubled quotes. An empty value is null, a quoted empty one is ''.
    """
    members = find_members(spark, path, range_bytes).where(F.col("unpacked") > 0)
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        named = csv.ReadOptions(column_names=arrow.names, block_size=READ_BYTES, use_threads=False)
        parse = csv.ParseOptions(delimiter=sep, newlines_in_values=True, ignore_empty_lines=False)
        convert = csv.ConvertOptions(column_types=arrow, null_values=[""], strings_can_be_null=True, quoted_strings_can_be_null=False)
        with open_file(path) as file:
            for member in (m for b in batches for m in b.to_pylist()):
                packed = file.get_stream(member["first"], member["behind"] - member["first"])
                yield from csv.open_csv(pa.CompressedInputStream(packed, "gzip"), named, parse, convert)

    return members.select("first", "behind").mapInArrow(run, schema)
