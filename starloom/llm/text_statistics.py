"""Per-document statistics of whole texts, the input of the outlier and classifier rules."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from starloom.llm.arrow_tasks import text_slices

BLANKS = np.array([32, 9, 10, 11, 12, 13])
SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)
WINDOW = 5
NAMES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_digits", "n_marks", "n_distinct_words"]


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a five-word window found twice or more, its first occurrence included."""
    if len(words) <= WINDOW:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    if len(numbers) == len(words):
        return 0
    grams = ids
    for step in range(1, WINDOW):  # number the windows of each length by those one word shorter
        _, grams = np.unique(grams[:-1] * len(numbers) + ids[step:], return_inverse=True)
        if len(grams) == 0 or grams.max() + 1 == len(grams):
            return 0
    twice = np.bincount(grams)[grams] > 1
    covered = np.zeros(len(words) + 1, np.int64)
    covered[:len(twice)] += twice
    covered[WINDOW:WINDOW + len(twice)] -= twice
    return int((np.cumsum(covered) > 0).sum())


def statistics(text: str | None) -> tuple[int, ...]:
    """The values of ``NAMES`` for a text; all zero for null. Words are separated by ASCII white space."""
    data = (text or "").encode()
    words = data.split()
    if not words:
        return (0,) * len(NAMES)
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    points = len(data) - int(counts[128:192].sum())
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (
        len(words), points - int(counts[BLANKS].sum()), int(counts[SYMBOLS].sum()), len(lines) - len(set(lines)), repeated_words(words),
        len(lines), int(counts[65:91].sum()), int(counts[48:58].sum()), int(counts[33] + counts[63]), len(set(words)),
    )


def text_statistics(docs: DataFrame, keys: list[str], text: str = "text", names: list[str] | None = None) -> DataFrame:
    """The ``keys`` columns of ``docs`` and the named statistics (all of them by default) of each whole text."""
    names = names or NAMES
    picked = [NAMES.index(n) for n in names]
    kept = docs.select(*keys, text)
    schema = StructType([*kept.schema.fields[:-1], *[StructField(n, LongType()) for n in names]])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, len(keys)):
            found = np.array([statistics(t) for t in part.column(len(keys)).to_pylist()], np.int64).reshape(part.num_rows, len(NAMES))
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], *[pa.array(found[:, i]) for i in picked]], names=schema.names)

    return kept.mapInArrow(run, schema)
