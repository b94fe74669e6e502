"""Helpers for tasks that stream Arrow record batches of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, StructType

# Text handled at a time, so that a batch of long texts does not multiply a task's memory.
SLICE_BYTES = 4 << 20


def text_slices(batches: Iterable[pa.RecordBatch], column: int, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into slices that hold at most ``limit`` bytes in a string column, or one row."""
    for batch in batches:
        texts, first = batch.column(column), 0
        sizes = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False))
        while first < batch.num_rows:
            done = sizes[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(sizes, done + limit, side="right")))
            yield batch.slice(first, last - first)
            first = last


def map_text(df: DataFrame, text: str, out: str, kind: DataType, make: Callable[[], Callable[[list], pa.Array]]) -> DataFrame:
    """Add column ``out``, computed from the string column ``text`` in slices.

    ``make`` runs once per task and returns the function from a list of texts
    (None where null) to an Arrow array of the same length. A column already
    named ``out`` is replaced.
    """
    kept = df.select(*[df[f"`{c}`"] for c in df.columns if c != out or c == text])
    at = kept.columns.index(text)
    passed = [i for i, c in enumerate(kept.columns) if c != out]
    schema = StructType([kept.schema.fields[i] for i in passed] + [StructField(out, kind)])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = make()
        for part in text_slices(batches, at):
            columns = [part.column(i) for i in passed]
            yield pa.RecordBatch.from_arrays([*columns, apply(part.column(at).to_pylist())], names=schema.names)

    return kept.mapInArrow(run, schema)


def replace_text(df: DataFrame, text: str, fields: list[StructField], make: Callable[[], Callable[[list], list[pa.Array]]], limit: int = SLICE_BYTES) -> DataFrame:
    """Replace the string column ``text`` by the columns ``fields``, all computed from it in one pass.

    ``make`` runs once per task and returns the function from a list of texts
    (None where null) to one Arrow array per field. Columns already named like
    the new ones are replaced.
    """
    names = {text, *(f.name for f in fields)}
    kept = [c for c in df.columns if c not in names]
    schema = StructType([df.schema[c] for c in kept] + fields)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = make()
        for part in text_slices(batches, len(kept), limit):
            columns = [part.column(i) for i in range(len(kept))]
            yield pa.RecordBatch.from_arrays([*columns, *apply(part.column(len(kept)).to_pylist())], names=schema.names)

    return df.select(*[f"`{c}`" for c in kept], f"`{text}`").mapInArrow(run, schema)


def list_array(parts: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """One Arrow list per numpy array."""
    offsets = np.zeros(len(parts) + 1, np.int32)
    np.cumsum([len(p) for p in parts], out=offsets[1:])
    values = np.concatenate(parts) if parts else np.empty(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))
