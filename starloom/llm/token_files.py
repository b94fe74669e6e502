"""Token ids as Arrow stream files of equal-length sequences.

Each file holds record batches with two fixed-size-list columns: ``tokens`` and
``mask`` (true for a token, false for the padding behind the last one). Mapped
into memory, any sequence is a slice of one flat buffer, with nothing to copy
or decode. Documents follow one another in ascending order of their ids, each
closed by an end id, across sequence borders. A second stream beside it, the
document list, names the documents of the file and their lengths.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.arrow_tasks import text_slices
from starloom.llm.bpe import BYTE_VOCABULARY, vocabulary_path
from starloom.llm.matrix_bpe import load_encoder
from starloom.llm.shared_files import open_for_reading, writing
from starloom.session import scratch_path
from starloom.sources.tables import read_table

SEQUENCES_PER_BATCH = 128
FILES_SCHEMA = "file string, first_id long, n_documents long, n_tokens long"
DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


class SequenceWriter:
    """Cuts a flow of ids into sequences of one length and writes them in batches."""

    def __init__(self, sink, length: int, kind: type):
        self.length, self.kind, self.waiting, self.held = length, kind, [], 0
        value = pa.from_numpy_dtype(kind)
        self.schema = pa.schema([("tokens", pa.list_(value, length)), ("mask", pa.list_(pa.bool_(), length))])
        self.stream = pa.ipc.new_stream(sink, self.schema)

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids.astype(self.kind))
        self.held += len(ids)
        if self.held >= self.length * SEQUENCES_PER_BATCH:
            self._write(self.held // self.length * self.length)

    def _write(self, size: int, padding: int = 0) -> None:
        ids = np.concatenate(self.waiting)
        self.waiting, self.held = [ids[size:]], len(ids) - min(size, len(ids))
        tokens = np.concatenate([ids[:size], np.zeros(padding, self.kind)])
        mask = np.arange(len(tokens)) < len(tokens) - padding
        step = self.length * SEQUENCES_PER_BATCH
        for at in range(0, len(tokens), step):
            columns = [pa.FixedSizeListArray.from_arrays(pa.array(x[at:at + step]), self.length) for x in (tokens, mask)]
            self.stream.write_batch(pa.RecordBatch.from_arrays(columns, schema=self.schema))

    def close(self) -> None:
        if self.held:
            self._write(self.held, -self.held % self.length)
        self.stream.close()


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, length: int = 2048, end_id: int = 0) -> DataFrame:
    """Encode the ``text`` of documents and write the ids in ascending order of ``doc_id``.

    Null and empty texts are documents of just the end id; rows that share a
    doc_id all stay, in order of their texts; rows without a doc_id come first.
    Returns one row per file: its path, first doc_id, documents and tokens. The
    rows are also stored in ``folder``/files, which ``read_token_files`` starts from.
    """
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = load_encoder(vocabulary), np.int32(end_id).tobytes()
        kind = np.uint16 if max(encoder.padding, end_id + 1) <= 1 << 16 else np.uint32
        path, first, documents, tokens = f"{folder}/tokens-{uuid.uuid4().hex}.arrows", None, 0, 0
        listed = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64())])
        parts = text_slices(batches, 1)
        part = next(parts, None)
        if part is None:
            return
        with writing(path) as sink, writing(path + ".documents") as list_sink:
            writer, names = SequenceWriter(sink, length, kind), pa.ipc.new_stream(list_sink, listed)
            first = part.column(0)[0].as_py()
            while part is not None:
                sizes = []
                for packed in encoder.encode(part.column(1).to_pylist()):
                    ids = np.frombuffer(packed + end, np.int32)
                    writer.add(ids)
                    sizes.append(len(ids))
                names.write_batch(pa.RecordBatch.from_arrays([part.column(0), pa.array(sizes, pa.int64())], schema=listed))
                documents, tokens = documents + len(sizes), tokens + sum(sizes)
                part = next(parts, None)
            writer.close()
            names.close()
        yield pa.RecordBatch.from_pylist([{"file": path, "first_id": first, "n_documents": documents, "n_tokens": tokens}])

    ordered.mapInArrow(run, FILES_SCHEMA).write.parquet(f"{folder}/files")
    return docs.sparkSession.read.parquet(f"{folder}/files")


def documents_of_file(path: str, start: int) -> Iterator[dict]:
    """The documents of one token file in order, each with the number of ids before it and its own ids."""
    with open_for_reading(path) as source, open_for_reading(path + ".documents") as listed:
        sequences = (b.column(0).flatten().to_numpy() for b in pa.ipc.open_stream(source))
        rest = np.empty(0, np.uint16)
        for names in pa.ipc.open_stream(listed):
            for doc_id, size in zip(names.column(0).to_pylist(), names.column(1).to_pylist()):
                parts, missing = [rest[:size]], size - len(rest)
                rest = rest[size:]
                while missing > 0:
                    batch = next(sequences)
                    parts.append(batch[:missing])
                    rest, missing = batch[missing:], missing - len(batch)
                yield {"doc_id": doc_id, "start": start, "n_tokens": size, "ids": np.concatenate(parts).astype("<u4").tobytes()}
                start += size


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a folder of token files: doc_id, start (ids of all documents before it), n_tokens, ids.

    ``ids`` holds unsigned 32-bit little-endian integers, the end id included.
    """
    files = spark.read.parquet(f"{folder}/files")
    before = Window.orderBy(F.col("first_id").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                rows, size = [], 0
                for document in documents_of_file(row["file"], row["start"]):
                    rows.append(document)
                    size += len(document["ids"])
                    if size > 8 << 20 or len(rows) >= 5000:
                        yield pa.RecordBatch.from_pylist(rows)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows)

    return placed.repartition(max(1, files.count())).mapInArrow(run, DOCUMENTS_SCHEMA)


def document_token_files_job(spark: SparkSession, root: str, vocabulary_folder: str | None = None) -> DataFrame:
    """Write all documents as token files and return what reading them back gives, with a checksum of each document's ids."""
    folder = scratch_path(spark, "token-files")
    write_token_files(read_table(spark, root, "documents"), folder, vocabulary_path(BYTE_VOCABULARY, vocabulary_folder))
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
