"""External merge of sorted capture runs into one ordered index.

Each run is an Arrow file of captures sorted by (URL key, time, id). Keys at
even steps through the runs set the borders of key ranges; a task takes one
range and merges the runs' shares of it with a loser tree, which finds the next
capture with one comparison per level. More runs than a tree should hold are
merged in several passes. In each, a group of runs gets key ranges of its own,
only as many as its captures fill, so that tasks and files grow in proportion to
the captures. The border keys include the
capture id, so the history of one much-visited URL spreads over several tasks.
"""

from __future__ import annotations

import bisect
import json
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.shared_files import open_for_reading, writing

SCHEMA = pa.schema([
    ("url_key", pa.string()), ("captured", pa.string()), ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
    ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64()),
])
FIELDS = SCHEMA.names
SPARK_SCHEMA = ", ".join(f"{f.name} {'long' if f.type == pa.int64() else 'string'}" for f in SCHEMA)
ROWS_PER_BATCH = 2048
RUNS_PER_MERGE = 64
RANGE_BATCHES = 16
SAMPLED_MARKS = 100_000


def sort_key(row: tuple) -> tuple:
    """URL key, time and id of a capture; one without an id comes first, and archive and offset settle the rest."""
    return row[0], row[1], -1 if row[2] is None else row[2], row[8], row[9]


def batches_of(rows: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == ROWS_PER_BATCH:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), SCHEMA)], schema=SCHEMA)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), SCHEMA)], schema=SCHEMA)


def write_sorted(path: str, rows: Iterable[tuple]) -> list[str]:
    """Write captures that are in order; returns the key of the first capture of each batch, as JSON."""
    marks = []
    with writing(path) as sink, pa.ipc.new_file(sink, SCHEMA) as file:
        for batch in batches_of(rows):
            marks.append(json.dumps(sort_key(tuple(c[0].as_py() for c in batch.columns))))
            file.write_batch(batch)
    return marks


def write_run(path: str, captures: list[dict]) -> list[str]:
    """Sort the captures of one archive and write them as a run."""
    return write_sorted(path, sorted((tuple(c[f] for f in FIELDS) for c in captures), key=sort_key))


def read_range(path: str, low: tuple | None, high: tuple | None) -> Iterator[tuple]:
    """Captures of a run from ``low`` up to, but without, ``high``; only the batches that can hold them are read."""
    with open_for_reading(path) as source:
        file = pa.ipc.open_file(source)
        first = lambda i: sort_key(tuple(c[0].as_py() for c in file.get_batch(i).columns))
        at = max(0, bisect.bisect_right(range(file.num_record_batches), low, key=first) - 1) if low else 0
        for i in range(at, file.num_record_batches):
            for row in zip(*(c.to_pylist() for c in file.get_batch(i).columns)):
                key = sort_key(row)
                if high is not None and key >= high:
                    return
                if low is None or key >= low:
                    yield row


class LoserTree:
    """Merges sorted sources: inner nodes keep the loser of each match, so the winner's replay is one path to the root."""

    def __init__(self, sources: list[Iterator], key: Callable):
        self.sources, self.key, self.size = sources, key, len(sources)
        self.heads = [next(s, None) for s in sources]
        self.keys = [None if h is None else key(h) for h in self.heads]
        self.losers = [-1] * self.size
        self.winner = -1
        for i in range(self.size):
            self._replay(i)

    def _beats(self, one: int, other: int) -> bool:
        """An exhausted source loses to all others; of equal keys the earlier source wins."""
        a, b = self.keys[one], self.keys[other]
        return b is None or (a is not None and (a, one) < (b, other))

    def _replay(self, player: int) -> None:
        node = (player + self.size) // 2
        while node > 0:
            if self.losers[node] < 0:  # first round: wait here for the other half's winner
                self.losers[node] = player
                return
            if self._beats(self.losers[node], player):
                self.losers[node], player = player, self.losers[node]
            node //= 2
        self.winner = player

    def __iter__(self) -> Iterator:
        while self.size and self.heads[self.winner] is not None:
            at = self.winner
            yield self.heads[at]
            self.heads[at] = head = next(self.sources[at], None)
            self.keys[at] = None if head is None else self.key(head)
            self._replay(at)


class Run(NamedTuple):
    """A sorted run: one file, or one for each range between its borders, with the range's number behind the name."""

    name: str
    borders: list[tuple] | None = None

    def read(self, low: tuple | None, high: tuple | None) -> Iterator[tuple]:
        if self.borders is None:
            yield from read_range(self.name, low, high)
            return
        first = bisect.bisect_right(self.borders, low) if low else 0
        last = bisect.bisect_left(self.borders, high) if high else len(self.borders)
        for part in range(first, last + 1):
            yield from read_range(f"{self.name}.{part}", low, high)


def range_borders(keys: list[tuple], batches: int) -> list[tuple]:
    """Keys that cut a run of so many batches into ranges of about ``RANGE_BATCHES``, chosen from a sample of its keys."""
    keys, ranges = sorted(keys), -(-batches // RANGE_BATCHES)
    return sorted({keys[len(keys) * i // ranges] for i in range(1, ranges)}) if keys else []


def merged(sources: list[Run], borders: list[tuple], part: int) -> Iterator[tuple]:
    """The captures of several runs in one of the ranges between borders, in order."""
    ends = [None, *borders, None]
    return iter(LoserTree([s.read(ends[part], ends[part + 1]) for s in sources], sort_key))


def merge_runs(runs: DataFrame, folder: str, runs_per_merge: int = RUNS_PER_MERGE) -> DataFrame:
    """Merge runs, given as rows (run, marks), into one index in global order over its partitions.

    Captures that repeat all stay. No runs give an empty index.
    """
    spark = runs.sparkSession
    batches = {r.run: r.batches for r in runs.select("run", F.size("marks").alias("batches")).collect()}
    count = sum(batches.values())
    marks = runs.select("run", F.explode("marks").alias("mark"))
    keys: dict[str, list[tuple]] = {name: [] for name in batches}
    for r in (marks if count <= SAMPLED_MARKS else marks.sample(SAMPLED_MARKS / count, seed=1)).collect():
        keys[r.run].append(tuple(json.loads(r.mark)))

    waiting, level = [Run(name) for name in sorted(batches)], 0
    while len(waiting) > runs_per_merge:
        groups = [waiting[i:i + runs_per_merge] for i in range(0, len(waiting), runs_per_merge)]
        longer = []
        for g, group in enumerate(groups):
            name = f"{folder}/pass-{level}-{g}"
            keys[name] = [k for run in group for k in keys.pop(run.name)]
            batches[name] = sum(batches[run.name] for run in group)
            longer.append(Run(name, range_borders(keys[name], batches[name])))
        tasks = [(g, part) for g, run in enumerate(longer) for part in range(len(run.borders) + 1)]

        def shorten(found: Iterable[pa.RecordBatch], groups=groups, longer=longer, tasks=tasks) -> Iterator[pa.RecordBatch]:
            for task in (t for b in found for t in b.column(0).to_pylist()):
                g, part = tasks[task]
                write_sorted(f"{longer[g].name}.{part}", merged(groups[g], longer[g].borders, part))
                yield pa.RecordBatch.from_pydict({"task": [task]})

        spark.range(0, len(tasks), 1, len(tasks)).mapInArrow(shorten, "task long").write.format("noop").mode("overwrite").save()
        waiting, level = longer, level + 1
    borders = range_borders([k for run in waiting for k in keys[run.name]], count)

    def finish(found: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (r for b in found for r in b.column(0).to_pylist()):
            yield from batches_of(merged(waiting, borders, part))

    return spark.range(0, len(borders) + 1, 1, len(borders) + 1).mapInArrow(finish, SPARK_SCHEMA)
